"""Named Parquet tables under one location, with atomic multi-table commits.

Spark writes every change to a new directory. A small versioned manifest then records the directories that
make up each table, along with job bookmarks. Readers see the previous snapshot until that manifest exists,
so a job can safely stop at any point and can read the table it is overwriting. Files are never deleted.
"""

import copy
import logging
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.catalog import Catalog
from tidemark.files import Folder
from tidemark.manifest import Manifest, Table
from tidemark.operators.constraints import Constraint, enforce_constraints
from tidemark.operators.evolution import build_cast_expressions
from tidemark.operators.relational import create_literal_df, union_all
from tidemark.parallel import run_concurrently
from tidemark.scratch import new_scratch_path

log = logging.getLogger(__name__)

ADOPTED_PART = "adopted"
MANIFESTS_DIR = "_manifests"
PART_COLUMN = "table_part"
WRITE_PREFIX = "write-"


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``, optionally partitioned by a column."""

    table: str
    rows: DataFrame
    partition_by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` with schema evolution (new columns, type widening). Existing files are not rewritten."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class ReplaceParts:
    """Overwrite the parts named in ``replaced`` with ``rows``, partitioned by ``part``. Other parts are unchanged."""

    table: str
    rows: DataFrame
    part: Column
    replaced: Collection[str]
    max_file_rows: int | None = None


WriteOperation = Replace | Append | ReplaceParts


@dataclass(frozen=True)
class TableReport:
    table: str
    row_count: int
    column_types: dict[str, str]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. Nothing was committed; rerun the job."""


class Warehouse:
    """A snapshot of tables named ``schema.table``, as of this instance's creation or last commit.

    Once the warehouse is published, every commit also refreshes its tables in the session catalog.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._lock = threading.Lock()
        self._manifest = Manifest()
        if version := self._newest_version():
            self._manifest = Manifest.from_json(
                self.folder.read_text(_manifest_path(version))
            )
        prefix = self._manifest.catalog_prefix
        self.catalog = None if prefix is None else Catalog(spark, self.folder, prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, for one-off runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        return sorted(self._manifest.tables)

    def exists(self, table: str) -> bool:
        return table in self._manifest.tables

    def parts(self, table: str) -> list[str]:
        return list(self._table(table).parts) if self.exists(table) else []

    def contents(self, table: str) -> dict[str, str]:
        """Return a fingerprint per part that changes whenever the part does, even if a file is added externally."""
        parts = self._table(table).parts if self.exists(table) else {}
        return {
            name: self.folder.summary(part.path) if part.is_adopted else part.path
            for name, part in parts.items()
        }

    def bookmark(self, name: str):
        """Return the bookmark value last committed under ``name``, or None."""
        return self._manifest.bookmarks.get(name)

    def read(
        self,
        table: str,
        parts: Collection[str] | None = None,
        file_column: str | None = None,
    ) -> DataFrame:
        """Read the table or the given parts with the latest schema, optionally adding each row's source file path."""
        metadata = self._table(table)
        schema = metadata.schema
        file_exprs = [f"_metadata.file_path AS {file_column}"] if file_column else []
        scans = [
            self.spark.read.schema(stored_schema)
            .parquet(*map(self.folder.resolve, paths))
            .selectExpr(*build_cast_expressions(stored_schema, schema), *file_exprs)
            for stored_schema, paths in metadata.scans(parts)
        ]
        if scans:
            return union_all(scans)
        return create_literal_df(
            self.spark, schema.add(file_column, "string") if file_column else schema, []
        )

    def read_or_empty(
        self, table: str, schema: StructType | str, parts: Collection[str] | None = None
    ) -> DataFrame:
        return (
            self.read(table, parts)
            if self.exists(table)
            else create_literal_df(self.spark, schema, [])
        )

    def report(self, table: str, row_count: int | None = None) -> TableReport:
        """Log and return the table's row count and ordered column types. Pass ``row_count`` if it is already known."""
        metadata = self._table(table)
        if row_count is None:
            row_count = (
                self.read(table).count()
                if metadata.row_count is None
                else metadata.row_count
            )
        column_types = {
            field.name: field.dataType.simpleString() for field in metadata.schema
        }
        log.info(
            "%s: %d rows, %d columns %s",
            table,
            row_count,
            len(column_types),
            column_types,
        )
        return TableReport(table, row_count, column_types)

    def parts_holding(self, table: str, files: Iterable[str]) -> set[str]:
        """Return the names of the parts that contain the given file paths, as reported by ``read``."""
        part_by_path = {
            self.folder.resolve(part.path): name
            for name, part in self._table(table).parts.items()
        }
        split_paths = (self.folder.decode(file).split("/") for file in files)
        return {
            part_by_path[prefix]
            for segments in split_paths
            for prefix in accumulate(segments, "{}/{}".format)
            if prefix in part_by_path
        }

    def split_into_files(self, table: str, parts: Collection[str]) -> None:
        """Split the given parts into one part per file, so files can be replaced individually. No data is rewritten."""
        files_by_part = {name: self.read(table, [name]).inputFiles() for name in parts}
        with self._changing([table]) as manifest:
            table_parts = manifest.tables[table].parts
            for name, part_files in files_by_part.items():
                part = table_parts.pop(name)
                paths = (
                    self.folder.decode(file).removeprefix(f"{self.folder.uri}/")
                    for file in sorted(part_files)
                )
                table_parts |= {
                    f"{name}-{index}": replace(part, path=path)
                    for index, path in enumerate(paths)
                }

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or aborted writes. They are safe to delete while no job or reader is running.

        A directory is still in use if a catalog entry references it, which can happen after an interrupted commit.
        """
        references = [
            part.path
            for table in self._manifest.tables.values()
            for part in table.parts.values()
        ]
        references += (
            [self.catalog.definition(table) for table in self.tables()]
            if self.catalog
            else []
        )
        in_use = set(
            re.findall(
                rf"({WRITE_PREFIX}\w+)(/{PART_COLUMN}=[\w-]+)?", " ".join(references)
            )
        )
        used_as_whole, used_by_part = (
            {write_id for write_id, part in in_use if bool(part) == has_part}
            for has_part in (False, True)
        )
        unused = []
        for folder in self.folder.find(f"*/*/{WRITE_PREFIX}*"):
            write_id = folder.rpartition("/")[2]
            if write_id in used_by_part:
                parts = self.folder.find(f"{folder}/{PART_COLUMN}=*")
                unused += [
                    part
                    for part in parts
                    if (write_id, part.removeprefix(folder)) not in in_use
                ]
            elif write_id not in used_as_whole:
                unused.append(folder)
        return unused

    def publish(self, prefix: str | None = None) -> Catalog:
        """Register every table in the session catalog, now and after every later commit by any job.

        The schema name ``prefix`` namespaces the warehouse. It is persisted, so a new session needs only the location.
        """
        if prefix is None:
            prefix = self._manifest.catalog_prefix or ""
        if prefix == self._manifest.catalog_prefix:
            self.catalog.show(self._manifest.tables)
        else:
            with self._changing([]) as manifest:
                manifest.catalog_prefix, self.catalog = prefix, Catalog(
                    self.spark, self.folder, prefix
                )
        return self.catalog

    def adopt(
        self, table: str, path: str, schema: StructType, part: str = ADOPTED_PART
    ) -> None:
        """Create a table from existing Parquet files, which are read in place and never modified."""
        with self._changing([table]) as manifest:
            if table in manifest.tables:
                raise ValueError(f"Table {table} exists already")
            manifest.tables[table] = Table()
            manifest.tables[table].add(
                {part: Folder(self.spark, path).uri}, schema, None, partitioned=True
            )

    def commit(
        self, *writes: WriteOperation, bookmarks: Mapping[str, object] | None = None
    ) -> dict[str, int | None]:
        """Run the writes concurrently, then commit them and the bookmarks atomically.

        Returns the number of rows that each ``Replace`` or ``Append`` wrote, by table.
        """
        results = run_concurrently(
            self.spark, [partial(self._write, write) for write in writes]
        )
        with self._changing({write.table for write in writes}) as manifest:
            for write, (paths, row_count) in zip(writes, results):
                table = manifest.tables.get(write.table, Table())
                if isinstance(write, ReplaceParts):
                    table.parts = {
                        name: part
                        for name, part in table.parts.items()
                        if name not in write.replaced
                    }
                if isinstance(write, Replace) or (
                    isinstance(write, ReplaceParts) and not table.parts
                ):
                    table = Table()
                manifest.tables[write.table] = table
                table.add(
                    paths,
                    write.rows.schema,
                    row_count,
                    partitioned=_get_partition_column(write) is not None,
                )
            manifest.bookmarks.update(bookmarks or {})
        return {
            write.table: row_count for write, (_, row_count) in zip(writes, results)
        }

    def replace(
        self, *writes: Replace, rules: Sequence[Constraint] = ()
    ) -> list[TableReport]:
        """Overwrite tables and return a report for each. Nothing is written if a constraint in ``rules`` is violated."""
        if rules:
            enforce_constraints(rules)
        self.commit(*writes)
        return [self.report(write.table) for write in writes]

    def _table(self, table: str) -> Table:
        if not self.exists(table):
            raise LookupError(
                f"No table {table} in {self.folder.uri}; run the job that builds it first"
            )
        return self._manifest.tables[table]

    def _write(self, write: WriteOperation) -> tuple[dict[str, str], int | None]:
        """Write the rows to a new directory. Return the path of each part and the row count, if known."""
        schema_name, _, table_name = write.table.partition(".")
        write_id = f"{WRITE_PREFIX}{uuid.uuid4().hex}"
        path = f"{schema_name}/{quote(table_name, safe='')}/{write_id}"
        target_uri = self.folder.resolve(path)
        if isinstance(write, ReplaceParts):
            options = (
                {"maxRecordsPerFile": write.max_file_rows}
                if write.max_file_rows
                else {}
            )
            output_df = write.rows.withColumn(PART_COLUMN, write.part)
            output_df.write.options(**options).parquet(
                target_uri, partitionBy=PART_COLUMN
            )
            parts = (
                folder.rpartition("=")[2]
                for folder in self.folder.find(f"{path}/{PART_COLUMN}=*")
            )
            return {part: f"{path}/{PART_COLUMN}={part}" for part in parts}, None
        observation = Observation()
        write.rows.observe(observation, F.expr("count(*) AS n")).write.parquet(
            target_uri, partitionBy=_get_partition_column(write)
        )
        row_count = observation.get["n"]
        return ({write_id: path} if row_count else {}), row_count

    @contextmanager
    def _changing(self, tables: Collection[str]) -> Iterator[Manifest]:
        """Yield a copy of the manifest for the caller to modify, then commit it as the next version."""
        with self._lock:
            manifest = copy.deepcopy(self._manifest)
            yield manifest
            for schema_name in {table.partition(".")[0] for table in tables}:
                self.folder.make(schema_name)
            manifest.version += 1
            try:
                self.folder.create_text(
                    _manifest_path(manifest.version), manifest.to_json()
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"Another writer has changed {self.folder.uri}"
                ) from error
            self._manifest = manifest
            if self.catalog:
                self.catalog.show(manifest.tables)

    def _newest_version(self) -> int:
        """Find the latest manifest version by exponential search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_path(version))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def _manifest_path(version: int) -> str:
    return f"{MANIFESTS_DIR}/{version:012d}.json"


def _get_partition_column(write: WriteOperation) -> str | None:
    return write.partition_by if isinstance(write, Replace) else None
