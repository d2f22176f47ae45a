"""Cluster sites by bloom, warning and fail rates to support monitoring plans."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.kmeans import with_segments
from tidemark.operators.tallies import count_where
from tidemark.plans.fact import RISK_COUNTS
from tidemark.plans.source import open_source

N_SEGMENTS = 5
MIN_SAMPLES = 10


def build_risk_profiles(fact: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Compute bloom, warning and fail rates for sites with at least ``min_samples`` of both algae and bacteria."""
    counts = count_where(
        fact, ["id"], {**RISK_COUNTS, "bacteria_warnings": "is_bacteria_warning"}
    )
    return counts.where(
        f"least(algae_samples, bacteria_samples) >= {min_samples}"
    ).selectExpr(
        "id",
        "bloom_events / algae_samples AS bloom_share",
        "bacteria_warnings / bacteria_samples AS warning_share",
        "bacteria_fails / bacteria_samples AS fail_share",
    )


def site_risk_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = N_SEGMENTS,
    location: str | None = None,
) -> DataFrame:
    """Return the rates and segment of each site with enough samples. Segments are numbered by increasing risk."""
    risk_profiles = build_risk_profiles(open_source(spark, data_dir, location).fact())
    return with_segments(
        risk_profiles, ["bloom_share", "warning_share", "fail_share"], segments
    )
