"""Compute conditional counts over a fact-to-dimension join.

The dimension is pre-aggregated to one row per join key and group, so duplicate keys multiply the counts without
fanning out the join. ``counts`` always maps output column names to SQL conditions on a fact row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import find_hot_keys
from tidemark.scratch import stage


def count_where(
    df: DataFrame, keys: Sequence[str], counts: Mapping[str, str]
) -> DataFrame:
    """Count the rows in each group that satisfy each SQL condition. A null condition is treated as false."""
    return df.groupBy(*keys).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in counts.items()
        )
    )


def count_join_pairs_with_distinct(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    attributes: Sequence[str],
    keys: Sequence[str],
    counts: Mapping[str, str],
    distinct: Mapping[str, str] | None = None,
    on: str = "id",
) -> DataFrame:
    """Count the row pairs of an inner join, grouped by dimension ``attributes`` and fact ``keys``.

    ``distinct`` maps additional output columns to one of the counts; each gives the exact number of distinct join
    keys that contributed to that count. Facts are pre-aggregated by join key and group, so even a key holding a
    third of the facts enters the join as only a few rows.
    """
    fact_counts_df = count_where(fact_df, [on, *keys], counts)
    # Repartition by the join key first, so that the dimension's aggregation and the join share one shuffle.
    dimension_counts_df = count_where(
        dimension_df.repartition(on), [on, *attributes], {"_copies": "true"}
    )
    total_aggs = [
        F.expr(f"coalesce(sum({name} * _copies), 0) AS {name}") for name in counts
    ]
    distinct_aggs = [
        F.expr(f"count_if({count_col} > 0) AS {name}")
        for name, count_col in (distinct or {}).items()
    ]
    return (
        fact_counts_df.join(dimension_counts_df, on)
        .groupBy(*attributes, *keys)
        .agg(*total_aggs, *distinct_aggs)
    )


def count_join_pairs(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    attributes: Sequence[str],
    keys: Sequence[str],
    counts: Mapping[str, str],
    how: str = "inner",
    on: str = "id",
) -> DataFrame:
    """Like ``count_join_pairs_with_distinct``, but without distinct counts.

    Intended for groups in which a typical join key has few facts. Pre-aggregating those keys would cost a shuffle
    for almost no gain, so only hot keys are pre-aggregated. If the dimension is small enough to broadcast, no large
    shuffle is needed at all.
    """
    # Stage the dimension so that its size is known and Spark can pick the join strategy before shuffling the facts.
    dimension_counts_df = stage(
        count_where(dimension_df, [on, *attributes], {"_copies": "true"})
    )
    fact_counts_df = fact_df.selectExpr(
        on,
        *keys,
        *(f"if({condition}, 1L, 0L) AS {name}" for name, condition in counts.items()),
    )
    if hot_keys := find_hot_keys(fact_df, on):
        is_hot = F.col(on).isin(hot_keys)
        hot_counts_df = count_where(fact_df.where(is_hot), [on, *keys], counts)
        fact_counts_df = fact_counts_df.where(~is_hot | F.isnull(on)).unionByName(
            hot_counts_df
        )
    total_aggs = [
        F.expr(f"sum({name} * coalesce(_copies, 1)) AS {name}") for name in counts
    ]
    return (
        fact_counts_df.join(dimension_counts_df, on, how)
        .groupBy(*attributes, *keys)
        .agg(*total_aggs)
    )
