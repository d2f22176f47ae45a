"""Risk rates broken down by geography, test verdict and water temperature."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import confidence_tier, percent, temperature_band
from tidemark.operators.relational import explode_variants, top_n_per_group
from tidemark.operators.tallies import count_join_pairs_with_distinct
from tidemark.plans.fact import RISK_COUNTS, risk_aggregations
from tidemark.plans.source import open_source

GEOGRAPHY_LEVELS = ("municipality", "county", "land", "nuts2_name", "nuts1_name")


def compute_rates_by_area(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute yearly totals and rates per area at each geography level, plus a national ``total`` level.

    Lands cross NUTS region boundaries, so the levels do not form a single rollup hierarchy.
    """
    levels = {level: {"area": level} for level in GEOGRAPHY_LEVELS} | {
        "total": {"area": F.lit(None).cast("string")}
    }
    areas = dimension.select("id", explode_variants("level", levels))
    counts = {"n_samples": "true", **RISK_COUNTS}
    totals = count_join_pairs_with_distinct(
        fact,
        areas,
        ["level", "area"],
        ["sample_year"],
        counts,
        {"n_locations": "n_samples"},
    )
    return totals.select(
        "level", "area", "sample_year", "n_samples", "n_locations", *risk_aggregations()
    )


def build_verdict_crosstab(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross-tabulate E. coli and enterococci verdicts per water type, with each pair's share and risk flags."""
    status_cols = ["ecoli_status_code", "enterococci_status_code"]
    flag_cols = ["has_bacteria_data", "is_bacteria_fail", "is_bacteria_warning"]
    sites = dimension.withColumnRenamed("water_type_status_code", "water_type")
    crosstab = count_join_pairs_with_distinct(
        fact, sites, ["water_type"], status_cols + flag_cols, {"n_samples": "true"}
    )
    share = percent(
        "n_samples", F.sum("n_samples").over(Window.partitionBy("water_type"))
    )
    return crosstab.select(
        "water_type", *status_cols, "n_samples", share.alias("share_pct"), *flag_cols
    )


def compute_bloom_rates_by_temperature(
    fact: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute bloom rates per water type, declared cyanobacteria risk and two-degree temperature band."""
    band_counts = count_join_pairs_with_distinct(
        fact.where("has_algae_data").withColumn(
            "temp_band", temperature_band(F.col("water_temp"))
        ),
        dimension.withColumnRenamed("water_type_status_code", "water_type"),
        attributes=["water_type", "cyanobacteria_risk"],
        keys=["temp_band"],
        counts={"n_samples": "true", "n_blooms": "is_bloom"},
        distinct={"n_locations": "n_samples"},
    )
    return band_counts.withColumns(
        {
            "bloom_rate_pct": percent("n_blooms", "n_samples"),
            "confidence": confidence_tier(F.col("n_locations")),
        }
    )


def rank_failing_sites(
    fact: DataFrame, dimension: DataFrame, top_n: int = 10, min_samples: int = 5
) -> DataFrame:
    """Return the ``top_n`` sites per region by fail rate, breaking ties by highest sample count."""
    failing_sites = (
        fact.where("has_bacteria_data")
        .groupBy("id")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("count_if(is_bacteria_fail) AS n_fails"),
            F.expr("max(taken_at) FILTER (WHERE is_bacteria_fail) AS last_fail_at"),
        )
        .where(f"n_samples >= {min_samples} AND n_fails > 0")
        .withColumn("fail_rate_pct", percent("n_fails", "n_samples"))
    )
    regions = (
        dimension.where("nuts2_name IS NOT NULL")
        .selectExpr("id", "nuts2_name AS region")
        .distinct()
    )
    sort_order = [F.desc("fail_rate_pct"), F.desc("n_samples"), "id"]
    ranked = top_n_per_group(
        failing_sites.join(regions, "id"),
        ["region"],
        sort_order,
        top_n,
        rank="site_rank",
    )
    return ranked.select(
        "region",
        "site_rank",
        "id",
        "n_samples",
        "n_fails",
        "fail_rate_pct",
        "last_fail_at",
    )


def geography_rollup_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return yearly sample totals and risk rates, from municipality to national level."""
    source = open_source(spark, data_dir, location)
    return compute_rates_by_area(source.fact(), source.placed_sites())


def indicator_agreement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report which of the two bacteria indicators drives the failures and warnings for each water type."""
    source = open_source(spark, data_dir, location)
    return build_verdict_crosstab(source.fact(), source.sites())


def bloom_rate_by_temperature(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report how the bloom rate varies with water temperature."""
    source = open_source(spark, data_dir, location)
    return compute_bloom_rates_by_temperature(source.fact(), source.sites())


def worst_sites_per_region(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the ten sites per region with the highest bacteria fail rate."""
    source = open_source(spark, data_dir, location)
    return rank_failing_sites(source.fact(), source.placed_sites())
