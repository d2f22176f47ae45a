"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.corpus import SCHEMAS
from tidemark.statements import get_statement

# Extra input columns whose names collide with columns that the operators create internally.
CONFLICTING_COLUMNS = (
    "shard text_key fingerprint component_id is_first row copy count kept spans language host declared vote keys "
    "item_id similarity words ids length start turns rendered ends payload content original toxic _salt"
).split()


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named corpus table. Omitted trailing columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        [(column, arrow_types[type_name]) for column, type_name in fields]
    )
    if not rows:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    duplicate_text = random_text(901, 70)
    texts = [
        None,
        "",
        " \t\r\n ",
        "x",
        "😀 日本語のテキスト  \x00 İß",
        "a" * 150_000,
        random_text(900, 40_000),
        duplicate_text,
    ]
    last_id = first_id + len(texts) - 1
    return [
        *enumerate(texts, first_id),
        (last_id, duplicate_text),
        (last_id, random_text(902, 60)),
        (None, duplicate_text),
        (None, None),
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def run_statement(name: str, **inputs: DataFrame) -> Counter:
    with duckdb.connect() as connection:
        for table_name, df in inputs.items():
            connection.register(
                table_name,
                df.select(StructType.fromDDL(SCHEMAS[table_name]).names).toArrow(),
            )
        return Counter(connection.execute(get_statement(name)).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
