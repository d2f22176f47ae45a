"""Compute time-ordered running aggregates per key without sending a hot key to a single task.

A hot key's rows are split into daily slices that are scanned in parallel. Each slice is seeded with a carry row
holding the aggregate of all earlier days, so the result matches a single sequential scan. ``combine`` maps each
column to ``sum``, ``min`` or ``max``: aggregates that can be reapplied to their own partial results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_HOUR
from tidemark.operators.relational import union_all
from tidemark.operators.skew import salted_join, get_shuffle_partitions
from tidemark.scratch import checkpoint

SLICE_MICROS = 24 * MICROS_PER_HOUR
MAX_RANGES = 256

Combiners = Mapping[str, Callable[[str], Column]]


def over_earlier_rows(
    rows: DataFrame,
    key: str,
    micros: str,
    combine: Combiners,
    hot: Sequence,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Replace each column in ``combine`` with its aggregate over the key's preceding rows, excluding the current row.

    Rows are ordered by the time column ``micros`` and then by the tie-breakers ``ties``, which together must be
    unique within a key. Negate the time to aggregate over the following rows instead.
    """
    return _prefix_scan(rows, key, micros, combine, hot, ties, last_row=-1)


def up_to_each_time(
    rows: DataFrame, key: str, micros: str, combine: Combiners, hot: Sequence
) -> DataFrame:
    """Replace each column in ``combine`` with its aggregate over the key's rows at or before the current row's time.

    Timestamps need not be unique. Hot keys are pre-aggregated to one row per timestamp before the scan.
    """
    running_window = (
        Window.partitionBy(key)
        .orderBy(micros)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggs = {
        name: agg_func(name).over(running_window) for name, agg_func in combine.items()
    }
    if not hot:
        return rows.withColumns(running_aggs)
    is_hot = F.col(key).isin(*hot)
    hot_df = rows.where(is_hot)
    hot_aggs_df = _prefix_scan(
        _aggregate_by_keys(hot_df, [key, micros], combine),
        key,
        micros,
        combine,
        hot,
        (),
        last_row=0,
    )
    non_hot_df = rows.where(~is_hot | F.isnull(key)).withColumns(running_aggs)
    hot_base_df = hot_df.drop(*combine)
    return non_hot_df.unionByName(
        salted_join(
            hot_base_df,
            hot_aggs_df,
            [key, micros],
            spread_by=hot_base_df.columns,
            how="inner",
        )
    )


def accumulate_all_preceding_rows(
    rows: DataFrame, order_col: str, combine: Combiners
) -> DataFrame:
    """Like ``over_earlier_rows``, but over the whole table, ordered by the unique, non-null ``order_col``.

    The table is range-partitioned, and each partition is seeded with the aggregates of the preceding partitions.
    """
    n_ranges = min(MAX_RANGES, get_shuffle_partitions(rows))
    # Spark samples the range boundaries at random, so checkpoint before anything depends on them.
    partitioned_df = checkpoint(
        rows.repartitionByRange(n_ranges, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    later_range_ids = F.explode(F.sequence(F.col("_slice") + 1, F.lit(n_ranges)))
    carry_df = _aggregate_by_keys(partitioned_df, ["_slice"], combine).withColumn(
        "_slice", later_range_ids
    )
    scanned_df = _aggregate_over_window(
        union_all([partitioned_df, carry_df]),
        ["_slice"],
        [order_col],
        combine,
        last_row=-1,
    )
    return scanned_df.where(F.isnotnull(order_col)).drop("_slice")


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    combine: Combiners,
    last_row: int,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    return rows.withColumns(
        {name: agg_func(name).over(window) for name, agg_func in combine.items()}
    )


def _aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], combine: Combiners
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in combine.items())
    )


def _prefix_scan(
    rows: DataFrame,
    key: str,
    micros: str,
    combine: Combiners,
    hot: Sequence,
    ties: Sequence[str],
    last_row: int,
) -> DataFrame:
    if not hot:
        return _aggregate_over_window(rows, [key], [micros, *ties], combine, last_row)
    is_hot = F.col(key).isin(*hot)
    sliced_df = rows.withColumn(
        "_slice", F.when(is_hot, F.expr(f"{micros} div {SLICE_MICROS}"))
    )
    daily_aggs_df = _aggregate_by_keys(
        sliced_df.where(is_hot), [key, "_slice"], combine
    )
    carry_df = _aggregate_over_window(
        daily_aggs_df, [key], ["_slice"], combine, last_row=-1
    )
    # Carry rows have a null time, so they sort first in their slice and are easy to filter out afterwards.
    scanned_df = _aggregate_over_window(
        union_all([sliced_df, carry_df]),
        [key, "_slice"],
        [micros, *ties],
        combine,
        last_row,
    )
    return scanned_df.where(F.isnotnull(micros)).drop("_slice")
