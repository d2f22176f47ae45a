"""Parse and validate the site listing, which contains every bathing site and its advisories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import parse_instant
from tidemark.sources.responses import explode_records, parse_bodies
from tidemark.sources.tables import read_landed_json

BODY_SCHEMA = """struct<waters: array<struct<
    bathingWater: struct<id: string, name: string>,
    advisories: array<struct<typeId: bigint, startsAt: string, endsAt: string, description: string>>>>>"""

ADVISORIES_SCHEMA = "array<struct<type_id: bigint, starts_at: string, ends_at: string, description: string>>"


def parse_listing_records(
    responses_df: DataFrame, keep_copies: bool = False, keep_failed: bool = False
) -> DataFrame:
    """Return one row per site record, with the nested site id promoted to ``id``.

    A record without a valid id has a null ``id`` and a reason code in ``problem``. With ``keep_failed``,
    each invalid response also produces one row, with ``problem`` set to ``failed_response``.
    """
    records_df = explode_records(
        parse_bodies(responses_df, BODY_SCHEMA, keep_copies), "waters", keep_failed
    )
    return records_df.selectExpr(
        "* EXCEPT (record)",
        "nullif(record.bathingWater.id, '') AS id",
        "record.bathingWater.name AS name",
        f"coalesce(CAST(record.advisories AS {ADVISORIES_SCHEMA}), array()) AS advisories",
        """CASE WHEN _list_idx IS NULL THEN 'failed_response'
                WHEN record.bathingWater IS NULL THEN 'no_object'
                WHEN record.bathingWater.id IS NULL THEN 'no_id'
                WHEN record.bathingWater.id = '' THEN 'empty_id'
           END AS problem""",
    )


def validate_listing_keys(responses_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each record's site id or validation problem.

    In strict mode, an invalid record fails the job with an error that identifies the record.
    """
    records_df = parse_listing_records(responses_df).select(
        "response_id", "_list_idx", "load_ts", "id", "name", "problem"
    )
    if not strict:
        return records_df
    error_message = F.format_string(
        "Record %d of listing response %d (%s) has no site id: %s",
        "_list_idx",
        "response_id",
        "name",
        "problem",
    )
    return records_df.where(F.isnull(F.assert_true(F.isnull("problem"), error_message)))


def validate_landed_listings(
    spark: SparkSession, landing_dir: str, strict: bool = False
) -> DataFrame:
    """Run ``validate_listing_keys`` on a directory of listing responses landed as JSON Lines."""
    return validate_listing_keys(
        read_landed_json(spark, landing_dir, "listing_responses"), strict
    )


def extract_listed_sites(responses_df: DataFrame) -> DataFrame:
    """Return the distinct sites in each load, as ``load_ts`` and ``_waters_id``."""
    records_df = parse_listing_records(responses_df, keep_copies=True).where(
        "id IS NOT NULL"
    )
    return records_df.selectExpr("load_ts", "id AS _waters_id").distinct()


def extract_listed_advisories(responses_df: DataFrame) -> DataFrame:
    """Return the advisories, including duplicates. Rows without a site id or a parseable start time are dropped."""
    records_df = parse_listing_records(responses_df, keep_copies=True).where(
        "id IS NOT NULL"
    )
    advisories_df = records_df.select("load_ts", "id", F.inline("advisories"))
    parsed_df = advisories_df.withColumns(
        {name: parse_instant(F.col(name)) for name in ("starts_at", "ends_at")}
    )
    return parsed_df.where("starts_at IS NOT NULL")
