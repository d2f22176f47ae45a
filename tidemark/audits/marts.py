"""Reconciliation of sample counts between the fact table and the marts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import percent
from tidemark.operators.relational import explode_variants
from tidemark.operators.tallies import count_where
from tidemark.plans.seasons import SEASON_GROUP_KEYS
from tidemark.plans.source import open_source

# Outcomes for a sample that has the data a mart needs, ordered from earliest exclusion to counted.
SAMPLE_DISPOSITIONS = (
    "no_current_site",
    "no_region",
    "no_water_type",
    "out_of_season",
    "counted",
)

_MART_DATA_FLAGS = {"bacteria": "has_bacteria_data", "bloom": "has_algae_data"}


def reconcile_marts(
    fact: DataFrame, dimension: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Count samples per mart and disposition (``fate``), and how many times the mart counts them.

    For each mart, ``n_samples`` sums to the fact table's row count and ``n_in_mart`` to the mart's own total.
    A site with multiple dimension rows is classified by the row that passes the most filters, while
    ``n_in_mart`` includes the join fan-out across all of its rows.
    """
    site_week_counts = count_where(
        fact, ["id", "sample_week", *_MART_DATA_FLAGS.values()], {"n": "true"}
    )
    dimension_counts = count_where(
        dimension, ["id", *SEASON_GROUP_KEYS], {"copies": "true"}
    )
    # Safe to broadcast: the bounds have at most one row per master-list region and water type.
    site_seasons = dimension_counts.join(
        F.broadcast(bounds.drop("n_samples")), list(SEASON_GROUP_KEYS), "left"
    )
    in_season = F.col("sample_week").between(
        F.col("effective_start_week"), F.col("effective_end_week")
    )
    disposition_index = (
        F.when(F.isnull("copies"), SAMPLE_DISPOSITIONS.index("no_current_site"))
        .when(F.isnull("nuts2_name"), SAMPLE_DISPOSITIONS.index("no_region"))
        .when(
            F.isnull("water_type_status_code"),
            SAMPLE_DISPOSITIONS.index("no_water_type"),
        )
        .when(in_season, SAMPLE_DISPOSITIONS.index("counted"))
        .otherwise(SAMPLE_DISPOSITIONS.index("out_of_season"))
    )
    classified = (
        site_week_counts.join(site_seasons, "id", "left")
        .groupBy(*site_week_counts.columns)
        .agg(
            F.max(disposition_index).alias("progress"),
            F.sum(F.when(in_season, F.col("copies")).otherwise(0)).alias("times"),
        )
    )
    disposition = F.when(
        F.col("has_data"), F.get(F.lit(list(SAMPLE_DISPOSITIONS)), F.col("progress"))
    ).otherwise("no_data")
    return (
        classified.select(
            "*",
            explode_variants(
                "mart",
                {mart: {"has_data": flag} for mart, flag in _MART_DATA_FLAGS.items()},
            ),
        )
        .groupBy("mart", disposition.alias("fate"))
        .agg(
            F.sum("n").alias("n_samples"),
            F.expr("sum(if(has_data, n * times, 0)) AS n_in_mart"),
        )
        .withColumn(
            "share_pct",
            percent("n_samples", F.sum("n_samples").over(Window.partitionBy("mart"))),
        )
    )


def mart_sample_reconciliation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reconcile mart totals with the number of samples taken, accounting for every sample."""
    source = open_source(spark, data_dir, location)
    return reconcile_marts(source.fact(), source.placed_sites(), source.bounds())
