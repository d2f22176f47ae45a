"""Streaming ingestion of landed responses into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import open_warehouse
from tidemark.jobs.histories import PROFILES, load_profiles
from tidemark.jobs.results import RESULTS, read_appended_results, load_results
from tidemark.sources.results import MIN_SAMPLE_TIME, parse_result_records
from tidemark.sources.tables import SAMPLE_COLUMNS, stream_table
from tidemark.streaming.runner import run_available_now, run_exactly_once
from tidemark.warehouse import Append

DISTINCT_RESULTS_TABLE = "raw.distinct_results"


def results_ingest_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append newly landed results using the high-water mark, and return all rows appended by loads so far.

    Loads must arrive complete and in order. Each micro-batch goes through the batch loader, which separates
    its loads and skips those already processed, so the result does not depend on how loads are split across runs.
    """
    warehouse = open_warehouse(spark, location)
    responses_df = stream_table(spark, data_dir, "result_responses")
    run_available_now(
        responses_df,
        warehouse,
        RESULTS,
        lambda batch_df, _: load_results(warehouse, batch_df),
    )
    return read_appended_results(warehouse)


def profiles_history_stream(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge newly landed profile snapshots, which must arrive complete and in order, and return the history."""
    warehouse = open_warehouse(spark, location)
    responses_df = stream_table(spark, data_dir, "profile_responses")
    run_available_now(
        responses_df,
        warehouse,
        PROFILES.table,
        lambda batch_df, _: load_profiles(warehouse, batch_df),
    )
    return PROFILES.summary(warehouse)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. In a streaming query, ``current_timestamp`` is the micro-batch timestamp, which is stable on replay.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def distinct_results_stream(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store each distinct sample exactly once, including late arrivals and corrections, and return the table."""
    warehouse = open_warehouse(spark, location)
    records_df = parse_result_records(
        stream_table(spark, data_dir, "result_responses", files_per_batch),
        keep_copies=True,
    )
    deduplicated_df = deduplicate_stream(
        records_df.where(F.col("taken_at") >= MIN_SAMPLE_TIME).select(*SAMPLE_COLUMNS)
    )
    run_exactly_once(
        deduplicated_df,
        warehouse,
        DISTINCT_RESULTS_TABLE,
        lambda batch_df: Append(DISTINCT_RESULTS_TABLE, batch_df),
        mode="update",
    )
    return warehouse.read_or_empty(DISTINCT_RESULTS_TABLE, deduplicated_df.schema)
