"""Compute exact quantiles from histograms.

Callers first count rows per group and value, which benefits from map-side aggregation. Only a group's distinct
values then need sorting, regardless of its row count. Positions use integer arithmetic, so a quantile that falls
midway between two values is not shifted by floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts used by the aggregates below. Grouping by ``keys`` then needs no shuffle."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "_so_far": F.sum(count_col).over(running_window),
            "_total": F.sum(count_col).over(full_window),
        }
    )


def interpolated_percentile(value_col: str, percentile: int) -> Column:
    """Return an aggregate for the linearly interpolated value at zero-based position ``p * (n - 1)``, as a double."""
    position_x100 = f"(_total - 1) * {percentile}"
    lower_value = (
        f"double(min({value_col}) FILTER (WHERE _so_far > {position_x100} div 100))"
    )
    upper_value = f"double(min({value_col}) FILTER (WHERE _so_far > ({position_x100} + 99) div 100))"
    return F.expr(
        f"{lower_value} + ({upper_value} - {lower_value}) * max({position_x100} % 100) / 100"
    )


def nearest_rank_percentile(value_col: str, percentile: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percentile`` percent of the rows at or below it."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE _so_far * 100 >= _total * {percentile})"
    )
