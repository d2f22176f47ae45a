"""Approximate distinct site counts from stored sketches, and bootstrap confidence intervals."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import percent
from tidemark.jobs.common import open_warehouse
from tidemark.operators.relational import union_all
from tidemark.operators.sketches import (
    build_sketches,
    estimate_cardinality,
    merge_sketches,
)
from tidemark.operators.tallies import count_where, count_join_pairs_with_distinct
from tidemark.plans.fact import HAS_OBSERVATION, read_fact
from tidemark.plans.source import open_source
from tidemark.scratch import checkpoint
from tidemark.warehouse import Replace

SITE_SKETCHES = "mart.weekly_site_sketches"

BOOTSTRAP_REPLICATES = 1_000
MIN_BOOTSTRAP_SITES = 20
CONFIDENCE_INTERVAL_QUANTILES = (0.025, 0.975)


def weekly_site_sketches(fact: DataFrame) -> DataFrame:
    """Count the samples with an observation and build a mergeable sketch of their site IDs, per year and week."""
    return build_sketches(
        fact.where(HAS_OBSERVATION), ["sample_year", "sample_week"], "id"
    )


def estimate_coverage_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up sample counts and approximate distinct sites by week, year and total, without rescanning the samples."""
    yearly_sketches = merge_sketches(sketches, ["sample_year"])
    sketches_by_level = {
        "week": sketches,
        "year": yearly_sketches,
        "total": merge_sketches(yearly_sketches, []),
    }
    rollup = union_all(
        df.withColumn("level", F.lit(level)) for level, df in sketches_by_level.items()
    )
    metrics = F.col("n_rows").alias("n_samples"), estimate_cardinality("sketch").alias(
        "approx_locations"
    )
    return rollup.select("level", "sample_year", "sample_week", *metrics)


def bootstrap_fail_rates(
    fact: DataFrame, dimension: DataFrame, replicates: int = BOOTSTRAP_REPLICATES
) -> DataFrame:
    """Compute the failure rate per region and water type, with a 95% confidence interval from resampling sites.

    Uses the Poisson bootstrap: each site gets an independent Poisson(1) weight in each replicate, so no task
    needs an entire group. Sites with identical counts are interchangeable and share one combined draw, which
    requires far fewer draws than sites. Seeds are derived from the data, so the interval is deterministic.
    """
    group_cols = ["region", "water_type"]
    site_attributes = dimension.selectExpr(
        "id",
        "id AS site",
        "nuts2_name AS region",
        "water_type_status_code AS water_type",
    )
    count_conditions = {"samples": "true", "fails": "is_bacteria_fail"}
    site_counts = count_join_pairs_with_distinct(
        fact.where("has_bacteria_data"),
        site_attributes.dropna(),
        [*group_cols, "site"],
        [],
        count_conditions,
    )
    site_histogram = checkpoint(
        count_where(site_counts, [*group_cols, *count_conditions], {"sites": "true"})
    )

    @F.pandas_udf("array<bigint>")
    def draw_weights(seeds: pd.Series, means: pd.Series) -> pd.Series:
        draws = [
            np.random.default_rng(seed % 2**64).poisson(mean, replicates)
            for seed, mean in zip(seeds, means)
        ]
        return pd.Series(draws, dtype=object)

    weights = draw_weights(F.xxhash64(*group_cols, *count_conditions), "sites")
    intervals = (
        site_histogram.repartition(
            site_histogram.sparkSession.sparkContext.defaultParallelism
        )
        .select("*", F.posexplode(weights).alias("replicate", "weight"))
        .groupBy(*group_cols, "replicate")
        .agg(
            percent(
                F.expr("sum(weight * fails)"), F.expr("sum(weight * samples)")
            ).alias("rate")
        )
        .groupBy(*group_cols)
        .agg(F.percentile("rate", list(CONFIDENCE_INTERVAL_QUANTILES)).alias("ends"))
    )
    totals = site_histogram.groupBy(*group_cols).agg(
        F.expr("sum(sites) AS n_locations"),
        F.expr("sum(sites * samples) AS n_samples"),
        F.expr("sum(sites * fails) AS n_fails"),
    )
    ci_bounds = F.when(F.col("n_locations") >= MIN_BOOTSTRAP_SITES, F.col("ends"))
    return totals.join(intervals, group_cols).select(
        *totals.columns,
        percent("n_fails", "n_samples").alias("fail_rate_pct"),
        F.get(ci_bounds, 0).alias("low_pct"),
        F.get(ci_bounds, 1).alias("high_pct"),
    )


def approx_site_coverage(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write weekly sketches to the warehouse and use them to estimate the distinct sites sampled per period."""
    warehouse = open_warehouse(spark, location)
    warehouse.replace(
        Replace(SITE_SKETCHES, weekly_site_sketches(read_fact(spark, data_dir)))
    )
    return estimate_coverage_from_sketches(warehouse.read(SITE_SKETCHES))


def fail_rate_bootstrap(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return regional failure rates with confidence intervals that account for within-site correlation."""
    source = open_source(spark, data_dir, location)
    return bootstrap_fail_rates(source.fact(), source.placed_sites())
