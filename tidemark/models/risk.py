"""Predict the probability that a visit finds a bloom, or that a sample gets a bacteria warning or fail.

Both models have two components. A logistic regression estimates the odds from season, water temperature,
water type and the site's declared risks. A site effect then adjusts those odds by how far the site's
history deviates from them, and shrinks towards zero for sites with few samples.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import WATER_TYPE
from tidemark.functions.numbers import temperature_band
from tidemark.operators.relational import create_literal_df, explode_variants
from tidemark.operators.skew import salted_join
from tidemark.operators.tallies import count_where
from tidemark.plans.fact import filter_by_year_range
from tidemark.plans.source import open_source
from tidemark.scratch import checkpoint, stage

LAST_TRAINING_YEAR = 2023

# Prior strength: at this many samples, a site's observed rate has the same weight as the regression estimate.
PRIOR_SAMPLES = 15

_VISIT_COLUMNS = ("sample_week", "temp_band")
_SITE_COLUMNS = ("water_type_id", "algae_bloom_risk", "cyanobacteria_risk")
_WEEK_ANGLE = f"sample_week * {2 * math.pi / 52.18}D"
_VISIT_FEATURES = (
    f"sin({_WEEK_ANGLE})",
    f"cos({_WEEK_ANGLE})",
    "coalesce(temp_band, 0) / 10D",
    "if(temp_band IS NULL, 1D, 0D)",
)
_SITE_FEATURES = (
    *(f"if(water_type_id = {water_type}, 1D, 0D)" for water_type in WATER_TYPE.ids),
    "if(algae_bloom_risk, 1D, 0D)",
    "if(cyanobacteria_risk, 1D, 0D)",
)
_FEATURES = (*_VISIT_FEATURES, *_SITE_FEATURES)
_L2_PENALTY = 1e-4
_TOLERANCE = 1e-4
_ROUNDING_DECIMALS = 6


@dataclass(frozen=True)
class RiskModel:
    """Regression weights by feature, and one row per known site with its ``effect`` on the log odds."""

    intercept: float
    weights: dict[str, float]
    sites: DataFrame

    def score(self, samples: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``, using only the sample's site, week and temperature."""
        visits = salted_join(
            _with_temperature_band(samples), self.sites, ["id"], spread_by=["_row_id"]
        )
        log_odds = (
            self.intercept
            + _weighted_sum(_VISIT_FEATURES, self.weights)
            + F.coalesce("effect", F.lit(0.0))
        )
        return visits.select(
            *samples.columns,
            F.round(_sigmoid(log_odds), _ROUNDING_DECIMALS).alias(output_col),
        )


def fit_risk_model(
    samples: DataFrame, label_col: str, site_dim: DataFrame
) -> RiskModel:
    """Fit a model of the boolean ``label_col`` in one pass over fact rows. Unprofiled sites have null attributes."""
    # Pre-aggregate to one row per site, week and temperature band, regardless of how often a site is sampled.
    visit_counts = stage(
        count_where(
            _with_temperature_band(samples),
            ["id", *_VISIT_COLUMNS],
            {"n": "true", "events": label_col},
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "events")]
    site_attrs = stage(
        site_dim.groupBy("id").agg(*(F.max(name).alias(name) for name in _SITE_COLUMNS))
    )
    intercept, weights = _fit_weighted_regression(
        visit_counts.join(site_attrs, "id", "left")
        .groupBy(*_SITE_COLUMNS, *_VISIT_COLUMNS)
        .agg(*sum_exprs)
    )

    odds = F.exp(intercept + _weighted_sum(_VISIT_FEATURES, weights))
    site_stats = visit_counts.groupBy("id").agg(
        (F.sum(F.col("n") * odds) / F.sum("n")).alias("mean_odds"), *sum_exprs
    )
    attr_effect = _weighted_sum(_SITE_FEATURES, weights)
    expected_rate = _sigmoid(F.log("mean_odds") + attr_effect)
    smoothed_rate = (F.col("events") + PRIOR_SAMPLES * expected_rate) / (
        F.col("n") + PRIOR_SAMPLES
    )
    effect = F.coalesce(_logit(smoothed_rate) - F.log("mean_odds"), attr_effect)
    return RiskModel(
        intercept,
        weights,
        stage(
            site_attrs.join(site_stats, "id", "full").select(
                "id", effect.alias("effect")
            )
        ),
    )


def _fit_weighted_regression(counts: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit on one weighted row per feature combination and label, which is equivalent to fitting on the raw samples."""
    outcomes = explode_variants(
        "label", {1.0: {"weight": "events"}, 0.0: {"weight": F.expr("n - events")}}
    )
    observed = counts.select(
        F.expr(f"array({', '.join(_FEATURES)}) AS features"), outcomes
    ).where("weight > 0")
    # Add one pseudo-observation per class so the fit is defined even when a class never occurs.
    prior = create_literal_df(
        counts.sparkSession,
        observed.schema,
        [([0.0] * len(_FEATURES), y, 1) for y in (0.0, 1.0)],
    )
    # Feature cardinality limits this to about 100,000 rows. A single sorted partition makes the fit deterministic.
    training = checkpoint(
        observed.union(prior).repartition(1).sortWithinPartitions(*observed.columns)
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=_L2_PENALTY, tol=_TOLERANCE
    )
    model = regression.fit(training.withColumn("features", array_to_vector("features")))
    return model.intercept, dict(zip(_FEATURES, model.coefficients.toArray().tolist()))


def _with_temperature_band(samples: DataFrame) -> DataFrame:
    return samples.withColumn("temp_band", temperature_band(F.col("water_temp")))


def _weighted_sum(features: tuple[str, ...], weights: dict[str, float]) -> Column:
    return F.expr(
        " + ".join(f"{weights[feature]}D * ({feature})" for feature in features)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def score_later_seasons(
    samples: DataFrame,
    label_col: str,
    site_dim: DataFrame,
    output_col: str,
    train_until: int,
) -> DataFrame:
    """Train on samples through the year ``train_until`` and return the label and probability of each later sample."""
    model = fit_risk_model(
        filter_by_year_range(samples, last=train_until), label_col, site_dim
    )
    return model.score(
        filter_by_year_range(samples, first=train_until + 1), output_col
    ).select("_row_id", "id", label_col, output_col)


def bloom_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_until: int = LAST_TRAINING_YEAR,
    location: str | None = None,
) -> DataFrame:
    """Train a bloom probability model on seasons through ``train_until`` and score later visits."""
    source = open_source(spark, data_dir, location)
    samples = source.fact().where("has_algae_data")
    return score_later_seasons(
        samples, "is_bloom", source.sites(), "bloom_probability", train_until
    )


def bacteria_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_until: int = LAST_TRAINING_YEAR,
    location: str | None = None,
) -> DataFrame:
    """Predict the probability of a bacteria warning or fail from features available before the lab result."""
    source = open_source(spark, data_dir, location)
    is_exceedance = F.expr("(is_bacteria_fail OR is_bacteria_warning) IS TRUE")
    samples = (
        source.fact()
        .where("has_bacteria_data")
        .withColumn("is_exceedance", is_exceedance)
    )
    return score_later_seasons(
        samples, "is_exceedance", source.sites(), "probability", train_until
    )
