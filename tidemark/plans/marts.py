"""Weekly risk marts: the weeks of the season in which each region's water is most likely to be unfit for bathing.

Data is aggregated across all years. A rolling rate is a ratio of sums over the current week and the previous
and next sampled weeks; weeks without samples are skipped, not imputed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import confidence_tier, rounded_percent
from tidemark.names import BACTERIA_MART, BLOOM_MART
from tidemark.operators.relational import explode_variants, project, union_all
from tidemark.plans.fact import build_fact
from tidemark.plans.seasons import SEASON_GROUP_KEYS, filter_within_season

RATE_DIGITS = 2


def build_bacteria_mart(tallies: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute fail and warning rates from ``build_weekly_counts`` output. The season bounds may be stale."""
    measures = {
        "fail_rate_pct": _rolling_rate("bacteria_fails", "bacteria_samples"),
        "warning_rate_pct": _rolling_rate("bacteria_warnings", "bacteria_samples"),
        "n_samples": "bacteria_samples",
        "n_fails": "bacteria_fails",
        "n_warnings": "bacteria_warnings",
        "fail_rate_week_pct": rounded_percent(
            "bacteria_fails", "bacteria_samples", RATE_DIGITS
        ),
        "warning_rate_week_pct": rounded_percent(
            "bacteria_warnings", "bacteria_samples", RATE_DIGITS
        ),
    }
    return _build_mart(tallies, bounds, measures, "bacteria_locations")


def build_bloom_mart(tallies: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute algae bloom rates from ``build_weekly_counts`` output. The season bounds may be stale."""
    measures = {
        "bloom_rate_pct": _rolling_rate("bloom_events", "algae_samples"),
        "n_samples": "algae_samples",
        "n_blooms": "bloom_events",
        "bloom_rate_week_pct": rounded_percent(
            "bloom_events", "algae_samples", RATE_DIGITS
        ),
    }
    return _build_mart(tallies, bounds, measures, "algae_locations")


MART_BUILDERS = {BACTERIA_MART: build_bacteria_mart, BLOOM_MART: build_bloom_mart}


def _rolling_rate(events_col: str, samples_col: str) -> Column:
    window = (
        Window.partitionBy(*SEASON_GROUP_KEYS).orderBy("sample_week").rowsBetween(-1, 1)
    )
    return rounded_percent(
        F.sum(events_col).over(window), F.sum(samples_col).over(window), RATE_DIGITS
    )


def _build_mart(
    tallies: DataFrame,
    bounds: DataFrame,
    measures: dict[str, Column | str],
    sites_col: str,
) -> DataFrame:
    in_season_df = filter_within_season(tallies.where(F.col(sites_col) > 0), bounds)
    key_cols = {
        "region": "nuts2_name",
        "water_type": "water_type_status_code",
        "week": "sample_week",
    }
    coverage_cols = {
        "n_locations": sites_col,
        "confidence": confidence_tier(F.col(sites_col)),
    }
    return project(in_season_df, key_cols | measures | coverage_cols).orderBy(*key_cols)


def union_marts(
    bacteria_df: DataFrame, bloom_df: DataFrame, *bacteria_only_cols: str
) -> DataFrame:
    """Union both marts in long format, mapping each mart's primary event to common column names."""

    def to_common_schema(
        mart_df: DataFrame, mart_name: str, event: str, *extra_cols: str
    ) -> DataFrame:
        return mart_df.selectExpr(
            f"'{mart_name}' AS mart",
            "region",
            "water_type",
            "week",
            "n_samples",
            f"n_{event}s AS n_events",
            f"{event}_rate_pct AS rate_pct",
            f"{event}_rate_week_pct AS rate_week_pct",
            "n_locations",
            "confidence",
            *extra_cols,
        )

    return union_all(
        [
            to_common_schema(bacteria_df, "bacteria", "fail", *bacteria_only_cols),
            to_common_schema(bloom_df, "bloom", "bloom"),
        ]
    )


def get_latest_load_per_cell(
    appended_df: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Return the latest ``load_ts`` of the appended results for each mart, region, water type and week."""
    samples_df = build_fact(appended_df, lineage=["load_ts"])
    mart_flags = {
        "bacteria": {"counts": "has_bacteria_data"},
        "bloom": {"counts": "has_algae_data"},
    }
    flagged_df = samples_df.select(
        "id",
        F.col("sample_week").alias("week"),
        "load_ts",
        explode_variants("mart", mart_flags),
    )
    per_site_df = (
        flagged_df.where("counts")
        .groupBy("id", "mart", "week")
        .agg(F.max("load_ts").alias("load_ts"))
    )
    sites_df = dimension_df.selectExpr(
        "id", "nuts2_name AS region", "water_type_status_code AS water_type"
    )
    grouped = per_site_df.join(sites_df, "id").groupBy(
        "mart", "region", "water_type", "week"
    )
    return grouped.agg(F.max("load_ts").alias("last_load_ts"))
