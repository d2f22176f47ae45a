"""Merge time intervals into sessions, and match events to intervals without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import END_OF_TIME_MICROS
from tidemark.operators.relational import explode_variants, union_all
from tidemark.operators.running import over_earlier_rows, up_to_each_time
from tidemark.operators.skew import find_hot_keys, salted_join
from tidemark.scratch import checkpoint


def merge_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart, summing ``sum_cols``.

    The output is valid input, so sessions can be extended incrementally. Intervals that start in the same
    time bucket of width ``gap`` always merge, so they are pre-aggregated map-side, leaving at most one
    row per key and bucket to sort.
    """
    gap_micros = gap // timedelta(microseconds=1)
    aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    bucket = F.unix_micros(start_col) - F.pmod(
        F.unix_micros(start_col), F.lit(gap_micros)
    )
    window = Window.partitionBy(key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(key, bucket.alias("_slot"))
        .agg(*aggs)
        .withColumn(
            "_after_gap",
            F.unix_micros(start_col) - F.unix_micros(prev_max_end) > gap_micros,
        )
        .withColumn("_session", F.count_if("_after_gap").over(window))
        .groupBy(key, "_session")
        .agg(*aggs)
        .drop("_session")
    )


def sum_events_in_intervals(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    events: DataFrame,
    time_col: str,
    key: str,
    hot_keys: Sequence,
) -> DataFrame:
    """For each distinct interval, sum the value columns of its key's events with ``start_col <= time_col < end_col``.

    A null end is unbounded. Each sum is the difference between the key's running totals at the interval's
    boundaries, so the cost stays linear regardless of how many intervals cover the same events.
    """
    value_cols = [name for name in events.columns if name not in (key, time_col)]
    start_micros = F.unix_micros(start_col)
    end_micros = F.greatest(
        start_micros, F.coalesce(F.unix_micros(end_col), F.lit(END_OF_TIME_MICROS))
    )
    boundaries = intervals.select(
        "*",
        explode_variants(
            "_sign", {-1: {"_micros": start_micros - 1}, 1: {"_micros": end_micros - 1}}
        ),
    )
    timeline = union_all(
        [
            boundaries,
            events.select(key, F.unix_micros(time_col).alias("_micros"), *value_cols),
        ]
    )
    return (
        up_to_each_time(
            timeline, key, "_micros", dict.fromkeys(value_cols, F.sum), hot_keys
        )
        .where("_sign IS NOT NULL")
        .groupBy(*intervals.columns)
        .agg(
            *(
                F.expr(f"coalesce(sum(_sign * {name}), 0) AS {name}")
                for name in value_cols
            )
        )
    )


def with_first_covered_time(
    events: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    key: str,
    output: str,
) -> DataFrame:
    """Add ``output``, the earliest timestamp at or after each event that falls within an interval of its key.

    This is the event time if an interval covers it, and otherwise the start of the next interval. Both cases
    use running aggregates over one timeline. A null end is unbounded, and ``output`` is null if no
    interval covers or follows the event.
    """
    interval_bounds = (
        intervals.groupBy(key, F.unix_micros(start_col).alias("_micros"))
        .agg(
            F.max(F.coalesce(F.unix_micros(end_col), F.lit(END_OF_TIME_MICROS))).alias(
                "_reach"
            )
        )
        .where("_micros < _reach")
        .withColumn("_start", F.col("_micros"))
    )
    event_times = events.select(
        key, time_col, F.unix_micros(time_col).alias("_micros")
    ).distinct()
    timeline = checkpoint(
        union_all([interval_bounds, event_times]).withColumn(
            "_backwards", -F.col("_micros")
        )
    )
    hot_keys = find_hot_keys(timeline, key)
    # Interval rows have a null ``time_col``, so they sort before events with the same timestamp.
    with_max_end = over_earlier_rows(
        timeline, key, "_micros", {"_reach": F.max}, hot_keys, ties=[time_col]
    )
    with_next_start = over_earlier_rows(
        with_max_end, key, "_backwards", {"_start": F.min}, hot_keys, ties=[time_col]
    )
    covered_time = F.timestamp_micros(
        F.expr("if(_micros < _reach, _micros, _start)")
    ).alias(output)
    return salted_join(
        events,
        with_next_start.select(key, time_col, covered_time),
        [key, time_col],
        spread_by=events.columns,
    )
