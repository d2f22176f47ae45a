"""Consistency checks of lab verdicts against reported bacteria counts. The marts use only the verdict."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import explode_variants
from tidemark.plans.source import open_source

VERDICTS = ("pass", "warning", "fail")

# Swedish single-sample (warning, fail) thresholds per 100 ml. Each applies to counts strictly above it.
SAMPLE_LIMITS = {"ecoli": (100, 1000), "enterococci": (100, 300)}


def compare_verdicts_with_counts(fact: DataFrame) -> DataFrame:
    """Count checked verdicts and those too lenient or strict for their bacteria count, per year, indicator and verdict.

    A count prefixed with ``<`` or ``>`` is a censored value and is treated as the whole range below or above it.
    """
    indicators = {
        name: {
            "status_code": f"{name}_status_code",
            "value": f"{name}_count",
            "prefix": f"{name}_count_prefix",
            "warning_limit": F.lit(warning_limit),
            "fail_limit": F.lit(fail_limit),
        }
        for name, (warning_limit, fail_limit) in SAMPLE_LIMITS.items()
    }
    value, prefix = F.col("value"), F.col("prefix")
    lower_bound = (
        F.when(prefix == "<", 0.0).when(prefix == ">", value + 1.0).otherwise(value)
    )
    upper_bound = (
        F.when(prefix == ">", float("inf"))
        .when(prefix == "<", value - 1.0)
        .otherwise(value)
    )
    reported_severity = (
        F.array_position(F.lit(list(VERDICTS)), F.col("status_code")) - 1
    )
    return (
        fact.select("sample_year", explode_variants("indicator", indicators))
        .where(F.col("status_code").isin(*VERDICTS) & (value >= 0))
        .groupBy("sample_year", "indicator", "status_code")
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(reported_severity < _count_limits_exceeded(lower_bound)).alias(
                "n_too_mild"
            ),
            F.count_if(reported_severity > _count_limits_exceeded(upper_bound)).alias(
                "n_too_harsh"
            ),
        )
    )


def _count_limits_exceeded(count: Column) -> Column:
    return (count > F.col("warning_limit")).cast("int") + (
        count > F.col("fail_limit")
    ).cast("int")


def verdict_count_check(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report how often a pass, warning or fail verdict contradicts its reported bacteria count."""
    return compare_verdicts_with_counts(open_source(spark, data_dir, location).fact())
