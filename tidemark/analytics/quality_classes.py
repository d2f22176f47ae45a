"""Year-over-year transitions and predictive value of the official quality classes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import percent
from tidemark.operators.relational import top_n_per_group
from tidemark.operators.tallies import count_where
from tidemark.plans.dimension import filter_settled_classifications
from tidemark.plans.source import FolderSource, open_source


def get_yearly_classes(profiles: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return each site's settled class per year, from the latest profile version that has one.

    A profile lists only the last four years, so earlier years must come from historical versions.
    """
    settled_classes = filter_settled_classifications(classifications).where(
        "year IS NOT NULL"
    )
    versions = profiles.selectExpr(
        "_waters_id AS id", "_row_id AS _parent_id", "_valid_from"
    )
    latest_first = [F.desc("_valid_from"), F.desc("_parent_id"), "_list_idx"]
    latest_classes = top_n_per_group(
        versions.join(settled_classes, "_parent_id"), ["id", "year"], latest_first
    )
    return latest_classes.select("id", "year", "quality_class_id")


def count_class_transitions(classes: DataFrame) -> DataFrame:
    """Count sites per year for each class-to-class transition. Only consecutive years are compared."""
    prior_year_window = Window.partitionBy("id").orderBy("year").rangeBetween(-1, -1)
    transitions = classes.select(
        "year",
        F.max("quality_class_id").over(prior_year_window).alias("from_class_id"),
        F.col("quality_class_id").alias("to_class_id"),
    ).where("from_class_id IS NOT NULL")
    from_class_total = F.sum("n_sites").over(
        Window.partitionBy("year", "from_class_id")
    )
    return count_where(
        transitions, transitions.columns, {"n_sites": "true"}
    ).withColumn("share_pct", percent("n_sites", from_class_total))


def compute_rates_by_prior_class(fact: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute yearly failure and warning rates by prior-year class, which is null for sites that had none."""
    count_conditions = {
        "n_samples": "true",
        "n_fails": "is_bacteria_fail",
        "n_warnings": "is_bacteria_warning",
    }
    site_years = count_where(
        fact.where("has_bacteria_data"), ["id", "sample_year"], count_conditions
    )
    return (
        site_years.withColumn("year", F.expr("bigint(sample_year - 1)"))
        .join(classes, ["id", "year"], "left")
        .groupBy("sample_year", F.col("quality_class_id").alias("prior_class_id"))
        .agg(
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("count(*) AS n_locations"),
            F.expr("sum(n_fails) AS n_fails"),
            F.expr("sum(n_warnings) AS n_warnings"),
        )
        .withColumns(
            {
                "fail_rate_pct": percent("n_fails", "n_samples"),
                "warning_rate_pct": percent("n_warnings", "n_samples"),
            }
        )
    )


def read_yearly_classes(source: FolderSource) -> DataFrame:
    profiles = source.table("raw_profiles")
    return get_yearly_classes(profiles, source.table("raw_classifications"))


def quality_class_transitions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the number and share of sites for each year-over-year quality class transition."""
    return count_class_transitions(
        read_yearly_classes(open_source(spark, data_dir, location))
    )


def quality_class_fail_rates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return failure and warning rates by prior-year official class, to show how well the class predicts them."""
    source = open_source(spark, data_dir, location)
    return compute_rates_by_prior_class(source.fact(), read_yearly_classes(source))
