"""Quality classification and sampling plan checks under the EU Bathing Water Directive (2006/7/EC).

Authorities may discard samples taken during short-term pollution, which the data does not flag. A computed
class that differs from the official one therefore warrants investigation but is not necessarily an error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.counts import (
    ASSESSMENT_SEASONS,
    INDICATORS,
    filter_to_assessment_period,
)
from tidemark.analytics.quality_classes import read_yearly_classes
from tidemark.functions.codes import QUALITY_CLASS
from tidemark.plans.fact import DEFAULT_AS_OF, filter_by_year_range
from tidemark.plans.source import open_source

MIN_SAMPLES = 16

# Z-scores the directive specifies for each percentile, in standard deviations above the mean log count.
Z_SCORES = {90: 1.282, 95: 1.65}

# Annex I thresholds, best class first: (percentile, E. coli limit, enterococci limit), with limits per 100 ml.
INLAND_LIMITS = {
    "excellent": (95, 500, 200),
    "good": (95, 1000, 400),
    "satisfactory": (90, 900, 330),
}
COASTAL_LIMITS = {
    "excellent": (95, 250, 100),
    "good": (95, 500, 200),
    "satisfactory": (90, 500, 185),
}
COASTAL_TYPES = ("sea", "delta")

# Annex IV: minimum sampling days per season, including the pre-season sample, and the maximum gap between them.
MIN_SAMPLING_DAYS = 4
MIN_SAMPLING_DAYS_IF_SHORT = 3
SHORT_SEASON_DAYS = 56
MAX_GAP_DAYS = 31

# Default bathing season for sampling plan checks: 21 June to 20 August.
SEASON_OPENS, SEASON_DAYS = (6, 21), 61


def assess_sites(
    samples: DataFrame, dimension: DataFrame, official_classes: DataFrame
) -> DataFrame:
    """Return percentiles, computed class and official class for each current, sampled site with a known water type.

    Only samples with counts for both indicators are used, and a count of zero is treated as one. A site with
    both a coastal and an inland profile is assessed against the stricter coastal limits.
    """
    percentile_exprs = [
        F.expr(
            f"pow(10, avg(log_{name}) + {z}D * stddev(log_{name})) AS {name}_p{percentile}"
        )
        for name in INDICATORS
        for percentile, z in Z_SCORES.items()
    ]
    site_percentiles = (
        samples.where(" AND ".join(f"{name}_count >= 0" for name in INDICATORS))
        .selectExpr(
            "id",
            *(f"log10(greatest({name}_count, 1)) AS log_{name}" for name in INDICATORS),
        )
        .groupBy("id")
        .agg(F.expr("count(*) AS n_samples"), *percentile_exprs)
    )
    is_coastal = F.bool_or(F.col("water_type_status_code").isin(*COASTAL_TYPES))
    water_types = dimension.groupBy("id").agg(is_coastal.alias("is_coastal")).dropna()
    computed_class = (
        F.when(F.col("n_samples") < MIN_SAMPLES, "insufficient_data")
        .when(F.col("is_coastal"), _best_quality_class(COASTAL_LIMITS))
        .otherwise(_best_quality_class(INLAND_LIMITS))
    )
    official_labels = official_classes.select(
        "id", QUALITY_CLASS.status("quality_class_id").alias("official_class")
    )
    return (
        water_types.join(site_percentiles, "id")
        .withColumn("computed_class", computed_class)
        .join(official_labels, "id", "left")
    )


def _best_quality_class(limits: dict[str, tuple[int, int, int]]) -> Column:
    """Return the best class whose limits are met. Percentiles are rounded so that constant counts at a limit pass."""
    when_clauses = " ".join(
        f"WHEN round(ecoli_p{p}) <= {ecoli_limit} AND round(enterococci_p{p}) <= {enterococci_limit} THEN '{name}'"
        for name, (p, ecoli_limit, enterococci_limit) in limits.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'poor' END")


def check_sampling_plans(
    fact: DataFrame,
    dimension: DataFrame,
    years: range,
    season_start: tuple[int, int] = SEASON_OPENS,
    season_days: int = SEASON_DAYS,
) -> DataFrame:
    """Check bacteria sampling frequency for each current EU-designated site and year, including unsampled years.

    A compliant season has a test in the month before it starts, enough sampling days, and no gap of more than a
    month between that test and the last day of the season. ``season_start`` is a ``(month, day)`` tuple.
    """
    day_offset = F.datediff(
        "sample_date", F.make_date("sample_year", *map(F.lit, season_start))
    )
    sampling_days = (
        filter_by_year_range(fact, years[0], years[-1])
        .where("has_bacteria_data")
        .select("id", "sample_year", day_offset.alias("day"))
        .where(F.col("day").between(-MAX_GAP_DAYS, season_days - 1))
        .groupBy("id", "sample_year")
        .agg(
            F.expr("max(day) FILTER (WHERE day < 0) AS day_before"),
            F.expr("sort_array(collect_set(day) FILTER (WHERE day >= 0)) AS days"),
        )
    )
    sites = dimension.where("is_eu_designated").select("id").distinct()
    site_years = sites.withColumn("sample_year", F.explode(F.lit(list(years))))

    days = F.coalesce("days", F.array())
    has_preseason_test = F.isnotnull("day_before")
    gap_starts = F.array_prepend(days, F.coalesce("day_before", F.lit(0)))
    longest_gap = F.array_max(
        F.zip_with(
            gap_starts, F.array_append(days, season_days - 1), lambda a, b: b - a
        )
    )
    n_days = F.size(days) + has_preseason_test.cast("int")
    required_days = (
        MIN_SAMPLING_DAYS
        if season_days > SHORT_SEASON_DAYS
        else MIN_SAMPLING_DAYS_IF_SHORT
    )
    return site_years.join(sampling_days, ["id", "sample_year"], "left").select(
        "id",
        "sample_year",
        has_preseason_test.alias("tested_before_season"),
        n_days.alias("n_sampling_days"),
        longest_gap.alias("longest_gap_days"),
        (
            has_preseason_test
            & (n_days >= required_days)
            & (longest_gap <= MAX_GAP_DAYS)
        ).alias("compliant"),
    )


def sampling_plan_compliance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return sampling plan compliance for each EU bathing water and each season in the assessment period."""
    source = open_source(spark, data_dir, location)
    years = range(as_of.year - ASSESSMENT_SEASONS, as_of.year)
    return check_sampling_plans(source.fact(), source.sites(), years)


def directive_quality_classes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return each site's class computed from the last four full seasons, alongside last year's official class."""
    source = open_source(spark, data_dir, location)
    official_classes = read_yearly_classes(source).where(
        F.col("year") == as_of.year - 1
    )
    return assess_sites(
        filter_to_assessment_period(source.fact(), as_of),
        source.sites(),
        official_classes,
    )
