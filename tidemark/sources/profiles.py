"""Parse site profiles: each site's attributes, location and most recent annual quality classifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.nested import flatten_struct_columns
from tidemark.sources.responses import parse_bodies

BODY_SCHEMA = """struct<
    bathingWater: struct<
        name: string,
        waterTypeId: bigint,
        euType: boolean,
        municipality: struct<name: string>,
        samplingPointPosition: struct<longitude: string, latitude: string>>,
    algae: boolean,
    cyano: boolean,
    lastFourClassifications: array<struct<year: bigint, qualityClassId: bigint>>>"""

CLASSIFICATIONS_SCHEMA = "array<struct<year: bigint, quality_class_id: bigint>>"


def parse_profile_responses(
    responses_df: DataFrame, keep_copies: bool = False
) -> DataFrame:
    """Return one row per response with its ``good`` flag, flattened profile fields and ``classifications``."""
    parsed_df = parse_bodies(responses_df, BODY_SCHEMA, keep_copies)
    classifications = F.coalesce(
        F.col("doc.lastFourClassifications").cast(CLASSIFICATIONS_SCHEMA), F.array()
    )
    is_valid = F.isnotnull("doc").alias("good")
    flattened_df = parsed_df.select(
        "*",
        is_valid,
        *flatten_struct_columns(parsed_df, "doc"),
        classifications.alias("classifications")
    )
    return flattened_df.drop("doc")
