"""Statistics on bacteria counts per 100 ml. Counts are used as reported, regardless of their prefix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import MICROS_PER_HOUR
from tidemark.operators.quantiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    with_cumulative_counts,
)
from tidemark.operators.relational import explode_variants
from tidemark.operators.running import up_to_each_time
from tidemark.operators.skew import find_hot_keys
from tidemark.operators.tallies import count_join_pairs, count_where
from tidemark.plans.fact import DEFAULT_AS_OF, filter_by_year_range
from tidemark.plans.source import open_source
from tidemark.scratch import stage

INDICATORS = ("ecoli", "enterococci")
ASSESSMENT_SEASONS = 4
GEOMEAN_WINDOW_HOURS = 720
MIN_TREND_YEARS = 5

_LOG_SCALE_FACTOR = 10**15


def bacteria_counts(fact: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot valid counts to one row per sample and ``indicator``, with ``id_cols``, ``value`` and ``prefix``."""
    indicator_columns = {
        name: {"value": f"{name}_count", "prefix": f"{name}_count_prefix"}
        for name in INDICATORS
    }
    return fact.select(
        *id_cols, explode_variants("indicator", indicator_columns)
    ).where("value >= 0")


def filter_to_assessment_period(fact: DataFrame, as_of: date) -> DataFrame:
    """Filter to the last full seasons before ``as_of``, which determine a site's quality class."""
    return filter_by_year_range(fact, as_of.year - ASSESSMENT_SEASONS, as_of.year - 1)


def compute_site_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact percentiles per site and indicator, and the number of counts censored at a detection limit."""
    keys = ["id", "indicator"]
    histogram = count_where(
        bacteria_counts(fact, "id"),
        [*keys, "value"],
        {"n": "true", "cut": "prefix IN ('<', '>')"},
    )
    return (
        with_cumulative_counts(histogram, keys, "value", "n")
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("sum(cut) AS n_censored"),
            *(interpolated_percentile("value", p).alias(f"p{p}") for p in (50, 90, 95)),
        )
    )


def compute_regional_quantiles(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute nearest-rank quantiles per region, year and indicator. Each is a value observed in its group.

    Counts are low-cardinality integers, so a histogram is smaller than a quantile sketch would be.
    It also supports weights: duplicate dimension rows multiply a site's frequencies instead of fanning out the join.
    """
    keys = ["region", "sample_year", "indicator"]
    counts = bacteria_counts(fact, "id", "sample_year")
    regions = dimension.withColumnRenamed("nuts2_name", "region")
    histogram = count_join_pairs(
        counts,
        regions,
        ["region"],
        ["sample_year", "indicator", "value"],
        {"n": "true"},
    )
    return (
        with_cumulative_counts(histogram, keys, "value", "n")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.max("value").alias("max_count"),
            *(
                nearest_rank_percentile("value", p).alias(f"p{p}")
                for p in (50, 90, 95, 99)
            ),
        )
    )


def compute_rolling_geomean(
    fact: DataFrame, window_hours: int = GEOMEAN_WINDOW_HOURS
) -> DataFrame:
    """Compute the site's trailing-window geometric mean at each sample with a positive E. coli count.

    Each log count is added to the site's running total at its sample time and subtracted when it leaves the
    window, so the cost is independent of the number of samples per window. Logarithms are summed as scaled
    integers so that additions and subtractions cancel exactly.
    """
    scaled_log_sql = f"CAST(bigint(rint(ln(ecoli_count) * {_LOG_SCALE_FACTOR})) AS decimal(18, 0)) AS log"
    # Hot keys need several passes. Stage a narrow projection so the fact table is scanned only once.
    samples = stage(
        fact.where("ecoli_count > 0").selectExpr(
            "_row_id", "id", "unix_micros(taken_at) AS taken", scaled_log_sql
        )
    )
    entry_event_sql = "struct(_row_id, taken AS micros, 1 AS n_window, log AS logs)"
    expiry_sql = f"taken + {window_hours * MICROS_PER_HOUR + 1}"
    exit_event_sql = f"struct(string(NULL) AS _row_id, {expiry_sql} AS micros, -1 AS n_window, -log AS logs)"
    deltas = samples.selectExpr(
        "id", f"inline(array({entry_event_sql}, {exit_event_sql}))"
    )
    running_totals = up_to_each_time(
        deltas,
        "id",
        "micros",
        {"n_window": F.sum, "logs": F.sum},
        find_hot_keys(samples, "id"),
    )
    return running_totals.where("_row_id IS NOT NULL").selectExpr(
        "_row_id",
        "id",
        "timestamp_micros(micros) AS taken_at",
        "n_window",
        f"exp(double(logs) / n_window / {_LOG_SCALE_FACTOR}) AS geomean",
    )


def compute_ecoli_trends(
    fact: DataFrame, min_years: int = MIN_TREND_YEARS
) -> DataFrame:
    """Compute the Theil-Sen slope and Mann-Kendall score of each site's yearly median E. coli counts.

    Both statistics compare years pairwise, after aggregating each site to one median per calendar year.
    """
    keys = ["id", "sample_year"]
    histogram = count_where(
        fact.where("ecoli_count >= 0"), [*keys, "ecoli_count"], {"n": "true"}
    )
    yearly_medians = (
        with_cumulative_counts(histogram, keys, "ecoli_count", "n")
        .groupBy(*keys)
        .agg(interpolated_percentile("ecoli_count", 50).alias("level"))
    )
    series = yearly_medians.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(sample_year AS year, level))) AS years")
    )
    slopes_sql = """sort_array(flatten(transform(years, (later, i) ->
        transform(slice(years, 1, i), earlier -> (later.level - earlier.level) / (later.year - earlier.year)))))"""
    return (
        series.where(F.size("years") >= min_years)
        .selectExpr("id", "years", f"{slopes_sql} AS slopes")
        .selectExpr(
            "id",
            "size(years) AS n_years",
            "array_min(years.year) AS first_year",
            "array_max(years.year) AS last_year",
            "(get(slopes, int((size(slopes) - 1) / 2)) + get(slopes, int(size(slopes) / 2))) / 2 AS slope_per_year",
            "aggregate(slopes, 0L, (score, slope) -> score + bigint(sign(slope))) AS trend_score",
        )
    )


def bacteria_count_percentiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return each site's count percentiles over the last four full seasons, the basis for its quality class."""
    return compute_site_percentiles(
        filter_to_assessment_period(
            open_source(spark, data_dir, location).fact(), as_of
        )
    )


def approx_count_quantiles(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return quantiles that summarize the distribution of bacteria counts per region and year."""
    source = open_source(spark, data_dir, location)
    return compute_regional_quantiles(source.fact(), source.placed_sites())


def site_rolling_geomean(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return each site's trailing 30-day E. coli geometric mean at every sample with a positive count."""
    return compute_rolling_geomean(open_source(spark, data_dir, location).fact())


def site_quality_trends(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the trend in each site's yearly median E. coli count, which is robust to outliers."""
    return compute_ecoli_trends(open_source(spark, data_dir, location).fact())
