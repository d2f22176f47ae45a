"""Impute missing or invalid water temperature readings from location and season.

The model is additive, and each effect is the mean residual after the preceding ones: week of year, week
within a specific year, region and water type, and site. Each mean is shrunk towards zero, so predictions
fall back on the broader effects where there are few or no readings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import (
    COLDEST_WATER,
    WARMEST_WATER,
    plausible_temperature,
)
from tidemark.operators.skew import salted_join
from tidemark.plans.source import open_source
from tidemark.scratch import checkpoint, stage, stage_with_metric

# Prior strength: an effect estimated from this many readings is shrunk by half.
PRIOR_READINGS = 2

# Default prediction when there are no training readings.
FALLBACK_CELSIUS = 15.0

# Readings from every fifth day of the month are held out as the test set.
HOLDOUT_MODULUS = 5

_PERIOD_COLUMNS = ["sample_year", "sample_week"]


@dataclass(frozen=True)
class TemperatureModel:
    mean: float
    periods: DataFrame
    sites: DataFrame

    def predict(
        self, samples: DataFrame, output_col: str, as_fitted: bool = False
    ) -> DataFrame:
        """Add the predicted temperature as ``output_col``. It is never null and is clamped to the plausible range.

        Set ``as_fitted`` when ``samples`` are the rows the model was fitted on, so the salted join can reuse the
        per-site row counts to identify hot keys.
        """
        joined = salted_join(
            samples,
            self.sites,
            ["id"],
            spread_by=["_row_id"],
            size="_n_rows" if as_fitted else None,
        )
        estimate = F.col("seasonal") + F.coalesce("local_effect", F.lit(0.0))
        clamped = F.least(
            F.greatest(estimate, F.lit(COLDEST_WATER)), F.lit(WARMEST_WATER)
        )
        return _with_seasonal_baseline(joined, self.mean, self.periods).select(
            *samples.columns, clamped.alias(output_col)
        )


def fit_temperature_model(
    readings: DataFrame, target_col: str, site_dim: DataFrame
) -> TemperatureModel:
    """Fit the model in two passes on the fact rows where ``target_col`` (in Celsius) is not null."""
    period_totals, mean = stage_with_metric(
        readings.groupBy(*_PERIOD_COLUMNS).agg(
            F.sum(target_col).alias("total"), F.count(target_col).alias("n")
        ),
        F.coalesce(F.try_divide(F.sum("total"), F.sum("n")), F.lit(FALLBACK_CELSIUS)),
    )
    total = F.col("total")
    n = F.col("n")
    week_window = Window.partitionBy("sample_week")
    periods = period_totals.withColumn(
        "week_effect",
        _shrunk_mean(
            F.sum(total - n * mean).over(week_window), F.sum(n).over(week_window)
        ),
    ).select(
        *_PERIOD_COLUMNS,
        "week_effect",
        _shrunk_mean(total - n * (F.col("week_effect") + mean), n).alias("year_effect"),
    )

    residual = F.col(target_col) - F.col("seasonal")
    site_residuals = (
        _with_seasonal_baseline(readings, mean, periods)
        .groupBy("id")
        .agg(
            F.sum(residual).alias("total"),
            F.count(target_col).alias("n"),
            F.count("*").alias("_n_rows"),
        )
    )
    site_areas = site_dim.groupBy("id").agg(
        F.expr("max(struct(nuts2_name, water_type_id)) AS area")
    )
    sites = checkpoint(
        site_residuals.join(site_areas, "id", "full").fillna({"total": 0.0, "n": 0})
    )
    # Aggregate to one row per region and water type, weighting sites equally regardless of sample count.
    sampled_sites = sites.where("n > 0")
    area_effects = sampled_sites.groupBy("area").agg(
        _shrunk_mean(F.sum(total / n), F.count("*")).alias("effect")
    )
    area_effect = F.coalesce("effect", F.lit(0.0))
    local_effects = sites.join(F.broadcast(area_effects), "area", "left").select(
        "id",
        "_n_rows",
        (area_effect + _shrunk_mean(total - n * area_effect, n)).alias("local_effect"),
    )
    return TemperatureModel(mean, periods, stage(local_effects))


def _shrunk_mean(total: Column, n: Column) -> Column:
    return total / (n + PRIOR_READINGS)


def _with_seasonal_baseline(
    samples: DataFrame, mean: float, periods: DataFrame
) -> DataFrame:
    # Both lookup tables are small enough to broadcast: one row per week, and one per year and week.
    week_effects = periods.select("sample_week", "week_effect").distinct()
    return (
        samples.join(F.broadcast(week_effects), "sample_week", "left")
        .join(F.broadcast(periods.drop("week_effect")), _PERIOD_COLUMNS, "left")
        .withColumn(
            "seasonal",
            F.expr("coalesce(week_effect, 0) + coalesce(year_effect, 0)") + mean,
        )
    )


def impute_temperatures(fact: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Return each sample's measured, predicted and filled temperature, and its ``role``: train, test or missing."""
    role_expr = f"""CASE WHEN measured_temp IS NULL THEN 'missing'
                    WHEN day(sample_date) % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS role"""
    samples = fact.withColumn(
        "measured_temp", plausible_temperature(F.col("water_temp"))
    ).selectExpr("_row_id", "id", *_PERIOD_COLUMNS, role_expr, "measured_temp")
    training = samples.withColumn(
        "known_temp", F.expr("if(role = 'train', measured_temp, NULL)")
    )
    model = fit_temperature_model(training, "known_temp", site_dim)
    return model.predict(samples, "predicted_temp", as_fitted=True).selectExpr(
        "_row_id",
        "role",
        "measured_temp",
        "predicted_temp",
        "coalesce(measured_temp, predicted_temp) AS filled_temp",
    )


def water_temp_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return a water temperature for every sample, imputing missing or invalid readings."""
    source = open_source(spark, data_dir, location)
    return impute_temperatures(source.fact(), source.placed_sites())
