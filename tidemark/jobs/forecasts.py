"""Full refresh of the forecasts table. Forecasts go stale quickly, so each load overwrites the whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import timestamp_literal
from tidemark.jobs.common import open_warehouse, responses_checksum
from tidemark.sources.forecasts import parse_forecast_records
from tidemark.sources.tables import read_table
from tidemark.warehouse import Replace, Warehouse

FORECASTS = "raw.forecasts"
_STORED_LOAD_KEY = f"{FORECASTS}:stored_load"
_SCHEMA = "_waters_id string, load_ts timestamp, valid_at timestamp, water_temp string, wind_speed double"


def load_forecasts(warehouse: Warehouse, responses: DataFrame) -> None:
    """Overwrite the table with the latest load, even if it has no records.

    The load is reprocessed if more of its responses land. Older loads are never parsed.
    """
    load_checksums = responses.groupBy(F.unix_micros("load_ts").alias("micros")).agg(
        responses_checksum()
    )
    if latest_load := load_checksums.orderBy(F.desc("micros")).first():
        stored_load = warehouse.bookmark(_STORED_LOAD_KEY)
        if stored_load is None or (
            latest_load.micros >= stored_load[0] and list(latest_load) != stored_load
        ):
            records = parse_forecast_records(
                responses.where(
                    F.col("load_ts") == timestamp_literal(latest_load.micros)
                )
            )
            warehouse.commit(
                Replace(FORECASTS, records),
                bookmarks={_STORED_LOAD_KEY: list(latest_load)},
            )


def forecasts_replace_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replace the stored forecasts with those of the latest landed load, and return them."""
    warehouse = open_warehouse(spark, location)
    load_forecasts(warehouse, read_table(spark, data_dir, "forecast_responses"))
    return warehouse.read_or_empty(FORECASTS, _SCHEMA)
