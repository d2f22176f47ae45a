"""Algae bloom episodes and recovery times after failed bacteria tests, per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import hours_between
from tidemark.operators.running import over_earlier_rows
from tidemark.operators.skew import find_hot_keys, salted_join
from tidemark.plans.source import open_source
from tidemark.scratch import stage


def find_bloom_episodes(fact: DataFrame) -> DataFrame:
    """Return one row per run of bloom days for each site and year. Only a day observed as clear ends a run.

    Bloom days are grouped into episodes by their next clear day. Samples are aggregated map-side into sets of
    dates per site and year, each bounded at 366 elements.
    """
    site_years = (
        fact.where("has_algae_data")
        .groupBy("id", "sample_year")
        .agg(
            F.collect_set("sample_date").alias("observed_days"),
            F.collect_set(F.when(F.col("is_bloom"), F.col("sample_date"))).alias(
                "bloom_days"
            ),
        )
    )
    return (
        site_years.where(F.size("bloom_days") > 0)
        .withColumn("clear_days", F.array_except("observed_days", "bloom_days"))
        .withColumn("sample_date", F.explode("bloom_days"))
        .withColumn(
            "cleared_date",
            F.array_min(F.filter("clear_days", lambda day: day > F.col("sample_date"))),
        )
        .groupBy("id", "sample_year", "cleared_date")
        .agg(
            F.expr("min(sample_date) AS start_date"),
            F.expr("max(sample_date) AS end_date"),
            F.expr("count(*) AS n_bloom_days"),
        )
        .select("id", "start_date", "end_date", "n_bloom_days", "cleared_date")
    )


def compute_recovery_times(fact: DataFrame) -> DataFrame:
    """For each failed test, find the site's next sampling time and its next sampling time with no failures."""
    # Stage a narrow projection so the passes below scan the fact table only once.
    projection = (
        "id",
        "taken_at",
        "is_bacteria_fail",
        "if(is_bacteria_fail, _row_id, NULL) AS _row_id",
    )
    tests = stage(fact.where("has_bacteria_data").selectExpr(*projection))
    # Negate the timestamp so that aggregating over preceding rows covers the later sampling events.
    tests = tests.withColumn("backwards", -F.unix_micros("taken_at"))
    sampling_events = tests.groupBy("id", "backwards").agg(
        F.expr("timestamp_micros(-backwards) AS resampled_at"),
        F.expr(
            "if(count_if(is_bacteria_fail) = 0, timestamp_micros(-backwards), NULL) AS cleared_at"
        ),
    )
    aggregations = {"resampled_at": F.min, "cleared_at": F.min}
    follow_ups = over_earlier_rows(
        sampling_events.withColumn("failed", F.isnull("cleared_at")),
        "id",
        "backwards",
        aggregations,
        find_hot_keys(tests, "id"),
    )
    failed_tests = tests.where("is_bacteria_fail")
    return salted_join(
        failed_tests,
        follow_ups.where("failed"),
        ["id", "backwards"],
        spread_by=["_row_id"],
    ).select(
        "_row_id",
        "id",
        "taken_at",
        "resampled_at",
        "cleared_at",
        hours_between("taken_at", "resampled_at").alias("hours_to_resample"),
        hours_between("taken_at", "cleared_at").alias("hours_to_clear"),
    )


def bloom_episodes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each site's algae bloom episodes with their start, end and cleared dates."""
    return find_bloom_episodes(open_source(spark, data_dir, location).fact())


def fail_recovery_times(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the time to resample and the time to recover for each failed bacteria test."""
    return compute_recovery_times(open_source(spark, data_dir, location).fact())
