"""Bathing season bounds per region and water type, derived from sampling dates.

The season bounds and both marts are built from the output of ``build_weekly_counts``, which has at most one
row per region, water type and week. The fact table is scanned only once, to compute that aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quantiles import interpolated_percentile, with_cumulative_counts
from tidemark.operators.tallies import count_join_pairs_with_distinct
from tidemark.plans.dimension import read_sites_with_geography
from tidemark.plans.fact import HAS_OBSERVATION, RISK_COUNTS, read_fact
from tidemark.scratch import checkpoint

SEASON_GROUP_KEYS = ("nuts2_name", "water_type_status_code")

# Percentiles of the sampling weeks that mark the start and the end of a season.
START_PERCENTILE, END_PERCENTILE = 10, 90


def build_weekly_counts(fact_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Count samples, risk events and distinct sites per region, water type and week number.

    Uses inner join semantics: samples without a current site are dropped, and samples whose site has two
    dimension rows are counted twice.
    """
    return count_join_pairs_with_distinct(
        fact_df.where(HAS_OBSERVATION),
        dimension_df,
        attributes=SEASON_GROUP_KEYS,
        keys=["sample_week"],
        counts={
            "n_samples": "true",
            **RISK_COUNTS,
            "bacteria_warnings": "is_bacteria_warning",
        },
        distinct={
            "algae_locations": "algae_samples",
            "bacteria_locations": "bacteria_samples",
        },
    )


def build_season_bounds(
    weekly_counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the first and last week of each season.

    A season starts at the 10th percentile of the sampling weeks. It ends one week after the 90th
    percentile, the last bloom or the last failed test, whichever is latest. A group with a null region or
    water type does not represent a real location, so its events do not extend its season.
    """
    group_keys = [*SEASON_GROUP_KEYS, *by]
    start_week, end_week = (
        F.rint(interpolated_percentile("sample_week", percentile)).cast("int")
        for percentile in (START_PERCENTILE, END_PERCENTILE)
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in SEASON_GROUP_KEYS)
    last_event_week = F.expr(
        f"max(sample_week) FILTER (WHERE {keys_not_null} AND bloom_events + bacteria_fails > 0)"
    )
    return (
        with_cumulative_counts(weekly_counts_df, group_keys, "sample_week", "n_samples")
        .groupBy(*group_keys)
        .agg(
            start_week.alias("effective_start_week"),
            (F.greatest(end_week, last_event_week) + 1).alias("effective_end_week"),
            F.sum("n_samples").alias("n_samples"),
        )
    )


def filter_within_season(
    weekly_counts_df: DataFrame, bounds_df: DataFrame
) -> DataFrame:
    """Keep the weeks within their group's season. Groups without bounds or with a null join key are dropped."""
    # Safe to broadcast: at most one row per master list region and water type.
    seasons_df = F.broadcast(
        bounds_df.select(
            *SEASON_GROUP_KEYS, "effective_start_week", "effective_end_week"
        )
    )
    return weekly_counts_df.join(seasons_df, list(SEASON_GROUP_KEYS)).where(
        "sample_week BETWEEN effective_start_week AND effective_end_week"
    )


def read_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data directory's weekly counts, checkpointed for reuse in computing and applying season bounds."""
    return checkpoint(
        build_weekly_counts(
            read_fact(spark, data_dir), read_sites_with_geography(spark, data_dir)
        )
    )
