"""General-purpose relational helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select expressions or source columns under the given names, in the given order."""
    return df.select(*columns.values()).toDF(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a typed, single-partition DataFrame from literal rows. Uses Arrow so that the planner knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return df.coalesce(1) if records else df.limit(0)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the column ``rank`` if given.

    Spark also applies the limit in each map task, so even a very large group shuffles few rows.
    """
    rank_col = rank or "_position"
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_df = ranked_df.where(F.col(rank_col) <= limit)
    return top_df if rank else top_df.drop(rank_col)


def join_through_aliases(
    df: DataFrame,
    name_col: str,
    aliases_df: DataFrame,
    master_df: DataFrame,
    master_key: str,
) -> DataFrame:
    """Left-join ``master_df`` on the canonical name for ``name_col``, falling back to the name itself.

    ``aliases_df`` maps ``source_name`` to ``canonical_name``. Aliases are not resolved recursively, and matching is exact.
    """
    resolved_df = df.join(aliases_df, F.col(name_col) == F.col("source_name"), "left")
    joined_df = resolved_df.join(
        master_df, F.coalesce("canonical_name", name_col) == F.col(master_key), "left"
    )
    return joined_df.drop("source_name", "canonical_name")


def explode_variants(
    label_col: str, variants: Mapping[object, Mapping[str, Column | str]]
) -> Column:
    """Return a generator expression that emits one row per variant: its name in ``label_col``, then its columns."""

    def to_struct(name: object, columns: Mapping[str, Column | str]) -> Column:
        fields = {label_col: F.lit(name), **columns}
        return F.named_struct(
            *(arg for field, value in fields.items() for arg in (F.lit(field), value))
        )

    return F.inline(
        F.array(*(to_struct(name, columns) for name, columns in variants.items()))
    )
