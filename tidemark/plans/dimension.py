"""Build the site dimension in three layers, so that a query joins only the tables it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import QUALITY_CLASS, WATER_TYPE
from tidemark.functions.numbers import parse_number
from tidemark.functions.text import trim_spaces
from tidemark.operators.history import get_open_versions
from tidemark.operators.relational import join_through_aliases, project, top_n_per_group
from tidemark.sources.tables import read_table

GEOGRAPHY_COLUMNS = (
    "municipality",
    "county",
    "county_name",
    "land",
    "nuts1_name",
    "nuts2_name",
)

DIMENSION_COLUMNS = (
    "id",
    "name",
    "water_type_id",
    "water_type_status_code",
    "is_eu_designated",
    "classification_year",
    "quality_status_code",
    "algae_bloom_risk",
    "cyanobacteria_risk",
    "municipality_raw",
    *GEOGRAPHY_COLUMNS,
    "longitude",
    "latitude",
    "_load_id",
    "_row_id",
)


def get_current_sites(profiles_df: DataFrame) -> DataFrame:
    """Return one decoded row per open profile version. Sites with multiple open versions are not deduplicated."""
    return project(
        get_open_versions(profiles_df),
        {
            "id": "_waters_id",
            "name": "bathing_water__name",
            "water_type_id": WATER_TYPE.known_id("bathing_water__water_type_id"),
            "water_type_status_code": WATER_TYPE.status("bathing_water__water_type_id"),
            "is_eu_designated": "bathing_water__eu_type",
            "algae_bloom_risk": "algae",
            "cyanobacteria_risk": "cyano",
            "municipality_raw": trim_spaces("bathing_water__municipality__name"),
            "longitude": parse_number(
                F.col("bathing_water__sampling_point_position__longitude")
            ),
            "latitude": parse_number(
                F.col("bathing_water__sampling_point_position__latitude")
            ),
            "_load_id": "_load_id",
            "_row_id": "_row_id",
        },
    )


def with_geography(
    sites_df: DataFrame, municipalities_df: DataFrame, aliases_df: DataFrame
) -> DataFrame:
    """Add the municipality, county and region columns, which are null if the municipality name has no match.

    Matching is case- and accent-sensitive, because some municipality names differ by a single accent.
    """
    master_df = municipalities_df.select(*GEOGRAPHY_COLUMNS)
    return join_through_aliases(
        sites_df, "municipality_raw", aliases_df, master_df, "municipality"
    )


def filter_settled_classifications(classifications_df: DataFrame) -> DataFrame:
    """Keep classifications whose quality class is settled, meaning neither pending nor null."""
    return classifications_df.where(
        F.col("quality_class_id") != QUALITY_CLASS.id_of("pending")
    )


def with_quality_class(sites_df: DataFrame, classifications_df: DataFrame) -> DataFrame:
    """Add each profile version's latest settled quality class, so a pending year falls back to an earlier one."""
    latest_df = top_n_per_group(
        filter_settled_classifications(classifications_df),
        ["_parent_id"],
        [F.desc_nulls_last("year"), "_list_idx"],
    )
    decoded_df = project(
        latest_df,
        {
            "_row_id": "_parent_id",
            "classification_year": "year",
            "quality_status_code": QUALITY_CLASS.status("quality_class_id"),
        },
    )
    return sites_df.join(decoded_df, "_row_id", "left")


def build_dimension(
    profiles_df: DataFrame,
    classifications_df: DataFrame,
    municipalities_df: DataFrame,
    aliases_df: DataFrame,
) -> DataFrame:
    """Return the current sites with their water type, latest settled quality class, geography and coordinates."""
    classified_df = with_quality_class(
        get_current_sites(profiles_df), classifications_df
    )
    return with_geography(classified_df, municipalities_df, aliases_df).select(
        *DIMENSION_COLUMNS
    )


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current sites from a data directory, without geography or quality class."""
    return get_current_sites(read_table(spark, data_dir, "raw_profiles"))


def read_sites_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current sites from a data directory, with geography but without quality class."""
    municipalities_df = read_table(spark, data_dir, "municipality_master")
    aliases_df = read_table(spark, data_dir, "municipality_aliases")
    return with_geography(read_sites(spark, data_dir), municipalities_df, aliases_df)
