"""Accuracy metrics for the API's water temperature forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import parse_number, plausible_temperature
from tidemark.functions.times import utc_date
from tidemark.sources.forecasts import parse_forecast_records
from tidemark.sources.results import parse_result_records
from tidemark.sources.tables import read_table


def score_forecasts(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Compute errors by lead time in days, against the site's mean observed temperature on the forecast's UTC date."""
    observed = (
        _deduplicate_readings(results, "taken_at")
        .groupBy("_waters_id", "date")
        .agg(F.avg("celsius").alias("observed"))
    )
    return (
        _deduplicate_readings(forecasts, "valid_at", "load_ts")
        .join(observed, ["_waters_id", "date"])
        .groupBy(F.datediff("date", utc_date("load_ts")).alias("lead_days"))
        .agg(
            F.expr("count(*) AS n_forecasts"),
            F.expr("avg(celsius) AS mean_forecast"),
            F.expr("avg(observed) AS mean_observed"),
            F.expr("avg(abs(celsius - observed)) AS mean_abs_error"),
            F.expr("sqrt(avg(pow(celsius - observed, 2))) AS rms_error"),
        )
    )


def _deduplicate_readings(
    records: DataFrame, time_col: str, *extra_key_cols: str
) -> DataFrame:
    """Return plausible temperature readings, dropping duplicates caused by repeated polling."""
    celsius = plausible_temperature(parse_number(F.col("water_temp"))).alias("celsius")
    return (
        records.select("_waters_id", time_col, *extra_key_cols, celsius)
        .distinct()
        .dropna()
        .withColumn("date", utc_date(time_col))
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ingested forecasts against the observed temperatures in the ingested results."""
    forecasts = parse_forecast_records(
        read_table(spark, data_dir, "forecast_responses"), keep_copies=True
    )
    results = parse_result_records(
        read_table(spark, data_dir, "result_responses"), keep_copies=True
    )
    return score_forecasts(forecasts, results)
