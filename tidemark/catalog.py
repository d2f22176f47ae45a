"""Register warehouse tables as Spark catalog views named ``<prefix><schema>.<table>``."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.files import Folder
from tidemark.functions.text import quote_name
from tidemark.manifest import Table
from tidemark.operators.evolution import build_cast_expressions

SCHEMAS = ("raw", "core", "mart")


class Catalog:
    """Manages views pinned to the directories of one table version, so reads always see a complete snapshot."""

    def __init__(self, spark: SparkSession, folder: Folder, prefix: str):
        self._spark = spark
        self._folder = folder
        self.prefix = prefix
        self._schemas: set[str] = set()
        self._queries: dict[str, str] = {}

    def view_name(self, table: str) -> str:
        schema, _, name = table.partition(".")
        return f"{quote_name(self.prefix + schema)}.{quote_name(name)}"

    def show(self, tables: dict[str, Table]) -> None:
        """Create or replace the view for each given table version, skipping those this instance already registered."""
        for schema in {
            *SCHEMAS,
            *(table.partition(".")[0] for table in tables),
        } - self._schemas:
            self._folder.make(schema)
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_name(self.prefix + schema)}"
            )
            self._schemas.add(schema)
        for table, entry in tables.items():
            if (query := self._query(entry)) != self._queries.get(table):
                self._spark.sql(
                    f"CREATE OR REPLACE VIEW {self.view_name(table)} AS {query}"
                )
                self._queries[table] = query

    def definition(self, table: str) -> str:
        """Return the view's current DDL from the catalog, regardless of who created it, or an empty string if absent."""
        view = self.view_name(table)
        return (
            self._spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
            if self._spark.catalog.tableExists(view)
            else ""
        )

    def _query(self, entry: Table) -> str:
        schema = entry.schema
        selects = [
            f"SELECT {', '.join(build_cast_expressions(StructType(), schema))} WHERE false"
        ]
        for stored_schema, paths in entry.scans():
            source_path = self._folder.resolve(
                paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
            )
            columns = ", ".join(build_cast_expressions(stored_schema, schema))
            selects.append(f"SELECT {columns} FROM parquet.{quote_name(source_path)}")
        return " UNION ALL ".join(selects)
