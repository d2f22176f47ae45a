"""Load audits: completeness, lineage and records dropped by the high-water mark."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import percent
from tidemark.operators.cursor import advance_high_water_marks, get_high_water_mark
from tidemark.operators.relational import union_all
from tidemark.operators.running import accumulate_all_preceding_rows
from tidemark.operators.skew import salted_join
from tidemark.operators.tallies import count_where
from tidemark.plans.source import open_source
from tidemark.scratch import checkpoint, stage
from tidemark.sources.listings import extract_listed_sites
from tidemark.sources.responses import flag_valid_responses
from tidemark.sources.results import MIN_SAMPLE_TIME, parse_result_records
from tidemark.sources.tables import (
    RESOURCES,
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    SITE_RESOURCES,
    read_responses,
    read_table,
)


def compute_load_completeness(
    listings: DataFrame, responses: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the listed sites that succeeded, failed or were never requested, per resource and load.

    An SCD Type 2 merge treats a missing site as a deletion, so check this before merging a snapshot.
    """
    requested = (
        _validate_responses(responses)
        .groupBy("resource", "load_ts", "_waters_id")
        .agg(F.expr("bool_or(good) AS good"))
    )
    listed = extract_listed_sites(listings)
    outcomes = count_where(
        requested.join(
            listed.withColumn("listed", F.lit(True)), ["load_ts", "_waters_id"], "left"
        ),
        ["resource", "load_ts"],
        {
            "n_good": "listed AND good",
            "n_failed": "listed AND NOT good",
            "n_unlisted": "listed IS NULL",
        },
    )
    listed_counts = count_where(listed, ["load_ts"], {"n_listed": "true"})
    return (
        outcomes.join(listed_counts, "load_ts", "left")
        .fillna({"n_listed": 0})
        .selectExpr(
            "resource",
            "load_ts",
            "n_listed",
            "n_good",
            "n_failed",
            "n_listed - n_good - n_failed AS n_missing",
            "n_unlisted",
            "n_listed > 0 AND n_listed = n_good AS complete",
        )
    )


def count_response_outcomes(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Count responses per resource, load and outcome (success or failure type)."""
    outcome_expr = """CASE WHEN good THEN 'good' WHEN status IS NULL THEN 'timeout'
                      WHEN status = 200 THEN 'unreadable_body' ELSE concat('http_', status) END AS outcome"""
    outcomes = (
        _validate_responses(responses)
        .selectExpr("resource", "load_ts", outcome_expr, "response_id")
        .distinct()
    )
    counts = count_where(
        outcomes, ["resource", "load_ts", "outcome"], {"n_responses": "true"}
    )
    load_total = F.sum("n_responses").over(Window.partitionBy("resource", "load_ts"))
    return counts.withColumn("share_pct", percent("n_responses", load_total))


def _validate_responses(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Union all responses, keeping duplicates, and add the ``resource`` name and ``good`` validity flag."""
    return union_all(
        flag_valid_responses(df).withColumn("resource", F.lit(resource))
        for resource, df in responses.items()
    )


def build_load_lineage(results: DataFrame) -> DataFrame:
    """Summarize each past load: rows added, the high-water mark at its start, and rows older than that mark."""
    load_stats = results.groupBy("_load_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("_waters_id").alias("n_sites"),
        F.min("taken_at").alias("first_taken_at"),
        F.max("taken_at").alias("last_taken_at"),
    )
    running_inputs = load_stats.withColumns(
        {"mark_before": F.col("last_taken_at"), "rows_before": F.col("n_rows")}
    )
    # Staging gives the marks a known size, so Spark can choose a broadcast join before shuffling the samples.
    marks = stage(
        accumulate_all_preceding_rows(
            running_inputs, "_load_id", {"mark_before": F.max, "rows_before": F.sum}
        )
    )
    is_late = F.col("taken_at") < F.col("mark_before")
    late_rows = salted_join(
        results, marks, ["_load_id"], ["_row_id"], "inner", is_late, size="n_rows"
    )
    return marks.join(
        late_rows.groupBy("_load_id").count(), "_load_id", "left"
    ).selectExpr(
        *load_stats.columns,
        "mark_before",
        "coalesce(count, 0) AS n_behind_mark",
        "coalesce(rows_before, 0) + n_rows AS total_rows",
    )


def find_dropped_results(results: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct samples that an incremental load of ``responses`` into ``results`` would drop.

    The high-water mark never decreases, so a record ends up stored if and only if it is already stored or is
    at or above the mark of the first load that delivers it. This avoids replaying the loads.
    """
    first_deliveries = (
        parse_result_records(responses, keep_copies=True)
        .groupBy(*SAMPLE_COLUMNS)
        .agg(F.min("load_ts"))
    )
    records = stage(first_deliveries.toDF(*SAMPLE_COLUMNS, "load_ts")).where(
        "taken_at IS NOT NULL"
    )
    marks = advance_high_water_marks(
        records, "taken_at", get_high_water_mark(results, "taken_at", MIN_SAMPLE_TIME)
    )
    # Loads redeliver one season while the table holds decades, so filtering by key leaves few stored rows to compare.
    matched_results = salted_join(
        results,
        records.select(*SAMPLE_KEY).distinct(),
        SAMPLE_KEY,
        ["_row_id"],
        how="inner",
    )
    combined_records = union_all(
        [
            records.withColumn("stored", F.col("taken_at") >= marks.met_by("load_ts")),
            checkpoint(matched_results.selectExpr(*SAMPLE_COLUMNS, "true AS stored")),
        ]
    )
    dropped = (
        combined_records.groupBy(*SAMPLE_COLUMNS)
        .agg(
            F.expr("min(load_ts) AS first_load_ts"),
            F.expr("bool_or(stored) AS ever_stored"),
        )
        .where("NOT ever_stored")
    )
    stored_keys = (
        combined_records.where("stored").select(*SAMPLE_KEY, "stored").distinct()
    )
    reason = (
        F.when(F.col("taken_at") < MIN_SAMPLE_TIME, "before_start")
        .when(F.col("stored"), "correction")
        .otherwise("late")
    )
    joined = salted_join(
        dropped, stored_keys, SAMPLE_KEY, spread_by=SAMPLE_COLUMNS, probe=records
    )
    return joined.select(*SAMPLE_COLUMNS, "first_load_ts", reason.alias("reason"))


def load_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed load for completeness against the site listing from the same run."""
    responses = {name: read_responses(spark, data_dir, name) for name in SITE_RESOURCES}
    return compute_load_completeness(
        read_table(spark, data_dir, "listing_responses"), responses
    )


def service_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API response outcomes per load, including timeouts, HTTP errors and malformed bodies."""
    return count_response_outcomes(
        {name: read_responses(spark, data_dir, name) for name in RESOURCES}
    )


def load_lineage_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the per-load lineage of the stored results."""
    return build_load_lineage(
        open_source(spark, data_dir, location).table("raw_results")
    )


def cursor_lost_results(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the late-arriving samples and corrections dropped by the high-water mark."""
    source = open_source(spark, data_dir, location)
    return find_dropped_results(
        source.table("raw_results"), source.table("result_responses")
    )
