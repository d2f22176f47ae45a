"""Parse sample results. Every response repeats all of the site's year-to-date samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lineage import content_hash, load_id
from tidemark.functions.times import start_of_year, parse_instant
from tidemark.functions.variants import JSON_OBJECT
from tidemark.operators.nested import flatten_struct_columns
from tidemark.sources.responses import explode_records, parse_bodies
from tidemark.sources.tables import SAMPLE_COLUMNS, read_table

# Samples taken before this instant are never loaded.
MIN_SAMPLE_TIME = start_of_year(2000)

BODY_SCHEMA = """struct<results: array<struct<
    takenAt: string,
    algalId: bigint,
    escherichiaColiAssessId: bigint,
    escherichiaColiCount: bigint,
    escherichiaColiPrefix: string,
    intestinalEnterococciAssessId: bigint,
    intestinalEnterococciCount: bigint,
    intestinalEnterococciPrefix: string,
    waterTemp: string>>>"""

UNTYPED_BODY_SCHEMA = f"struct<results: array<{JSON_OBJECT}>>"


def parse_result_records(
    responses_df: DataFrame, keep_copies: bool = False, keep_failed: bool = False
) -> DataFrame:
    """Return one typed row per reported sample, with the response's columns and the load id.

    The raw timestamp is kept in ``taken_at_text``; ``taken_at`` is null if it is not an ISO 8601 instant.
    """
    parsed_df = parse_bodies(responses_df, BODY_SCHEMA, keep_copies).withColumn(
        "_load_id", load_id()
    )
    records_df = explode_records(parsed_df, "results", keep_failed)
    return (
        records_df.select("*", *flatten_struct_columns(records_df, "record"))
        .withColumns(
            {
                "taken_at_text": F.col("taken_at"),
                "taken_at": parse_instant(F.col("taken_at")),
            }
        )
        .drop("record")
    )


def with_sample_id(samples_df: DataFrame) -> DataFrame:
    """Set ``_row_id`` to a content hash of the site, sample time and all measurements."""
    return samples_df.withColumn("_row_id", content_hash(*SAMPLE_COLUMNS))


def parse_untyped_result_records(responses_df: DataFrame) -> DataFrame:
    """Return the samples of each distinct response, with all fields, including unknown ones, in the ``record`` map."""
    return explode_records(parse_bodies(responses_df, UNTYPED_BODY_SCHEMA), "results")


def result_records_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample in the landed result responses as a typed row with its site and lineage ids."""
    records_df = with_sample_id(
        parse_result_records(read_table(spark, data_dir, "result_responses"))
    )
    return records_df.select(
        "response_id", "_list_idx", "load_ts", *SAMPLE_COLUMNS, "_load_id", "_row_id"
    )
