"""Parse water temperature and wind forecasts for the coming days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import parse_instant
from tidemark.operators.nested import flatten_struct_columns
from tidemark.sources.responses import explode_records, parse_bodies

BODY_SCHEMA = "struct<forecasts: array<struct<validAt: string, waterTemp: string, windSpeed: double>>>"


def parse_forecast_records(
    responses_df: DataFrame, keep_copies: bool = False
) -> DataFrame:
    """Return one row per forecast in the valid responses. ``valid_at`` is null unless it is an ISO 8601 instant."""
    records_df = explode_records(
        parse_bodies(responses_df, BODY_SCHEMA, keep_copies), "forecasts"
    )
    flattened_df = records_df.select(
        "_waters_id", "load_ts", *flatten_struct_columns(records_df, "record")
    )
    return flattened_df.withColumn("valid_at", parse_instant(F.col("valid_at")))
