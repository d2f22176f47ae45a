"""Schemas and readers for the input tables. Each table is a Parquet file or directory named ``<table>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.codes import ALGAL, ASSESS, QUALITY_CLASS, WATER_TYPE

# Lab-reported fields of a sample, excluding its site and timestamp.
MEASUREMENT_FIELDS = {
    "algal_id": "bigint",
    "escherichia_coli_assess_id": "bigint",
    "escherichia_coli_count": "bigint",
    "escherichia_coli_prefix": "string",
    "intestinal_enterococci_assess_id": "bigint",
    "intestinal_enterococci_count": "bigint",
    "intestinal_enterococci_prefix": "string",
    "water_temp": "string",
}
SAMPLE_KEY = ("_waters_id", "taken_at")
SAMPLE_COLUMNS = (*SAMPLE_KEY, *MEASUREMENT_FIELDS)

PROFILE_FIELDS = {
    "bathing_water__name": "string",
    "bathing_water__water_type_id": "bigint",
    "bathing_water__eu_type": "boolean",
    "bathing_water__municipality__name": "string",
    "bathing_water__sampling_point_position__longitude": "string",
    "bathing_water__sampling_point_position__latitude": "string",
    "algae": "boolean",
    "cyano": "boolean",
}

# Raw columns that hold status codes, and raw columns that hold numbers as strings.
CODED_COLUMNS = {
    "raw_results": {
        "algal_id": ALGAL,
        "escherichia_coli_assess_id": ASSESS,
        "intestinal_enterococci_assess_id": ASSESS,
    },
    "raw_profiles": {"bathing_water__water_type_id": WATER_TYPE},
    "raw_classifications": {"quality_class_id": QUALITY_CLASS},
}
NUMERIC_TEXT_COLUMNS = {
    "raw_results": ("water_temp",),
    "raw_profiles": (
        "bathing_water__sampling_point_position__longitude",
        "bathing_water__sampling_point_position__latitude",
    ),
}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_SITE_RESPONSES_SCHEMA = (
    "response_id bigint, load_ts timestamp, _waters_id string, status int, body string"
)

SCHEMAS = {
    "raw_results": (
        f"_row_id string, _waters_id string, taken_at timestamp, {_to_ddl(MEASUREMENT_FIELDS)}, _load_id string"
    ),
    "raw_profiles": (
        f"_row_id string, _waters_id string, {_to_ddl(PROFILE_FIELDS)}, _load_id string,"
        " _valid_from timestamp, _valid_to timestamp"
    ),
    "raw_classifications": "_parent_id string, _list_idx int, year bigint, quality_class_id bigint",
    "municipality_master": (
        "municipality string, municipality_code bigint, county string, county_name string, county_code bigint,"
        " land string, nuts1_code string, nuts1_name string, nuts2_code string, nuts2_name string,"
        " nuts3_code string"
    ),
    "municipality_aliases": "source_name string, canonical_name string",
    "listing_responses": "response_id bigint, load_ts timestamp, status int, body string",
    "profile_responses": _SITE_RESPONSES_SCHEMA,
    "result_responses": _SITE_RESPONSES_SCHEMA,
    "forecast_responses": _SITE_RESPONSES_SCHEMA,
    "service_replies": "request_path string, attempt int, status int, retry_after_s int, body string",
}


class Resource(NamedTuple):
    path: str
    responses_table: str


# API endpoints (%s is a placeholder for the site id) and the landing tables for their responses.
RESOURCES = {
    "waters": Resource("bathing-waters/", "listing_responses"),
    "profiles": Resource("bathing-waters/%s/profiles/", "profile_responses"),
    "results": Resource("bathing-waters/%s/results/", "result_responses"),
    "forecasts": Resource("forecasts/?bathingWaterId=%s", "forecast_responses"),
}
SITE_RESOURCES = ("profiles", "results", "forecasts")


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_responses(spark: SparkSession, data_dir: str, resource: str) -> DataFrame:
    return read_table(spark, data_dir, RESOURCES[resource].responses_table)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream. By default, all new files are processed in one micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def read_landed_json(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read responses landed as JSON Lines, one line per request. Fail on malformed lines."""
    return spark.read.schema(SCHEMAS[table]).json(str(landing_dir), mode="FAILFAST")


def read_municipality_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the municipality master list from a UTF-8 CSV file. Fail on a header mismatch or malformed row."""
    return spark.read.schema(SCHEMAS["municipality_master"]).csv(
        str(path),
        header=True,
        enforceSchema=False,
        encoding="UTF-8",
        escape='"',
        multiLine=True,
        # With the default nullValue, quoted empty strings would also be read as null.
        nullValue="\0",
        mode="FAILFAST",
    )
