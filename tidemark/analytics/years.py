"""Year-over-year analyses. Unlike the marts, which aggregate across all years, these group by year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import percent
from tidemark.operators.relational import explode_variants
from tidemark.operators.tallies import count_join_pairs
from tidemark.plans.fact import (
    DEFAULT_AS_OF,
    HAS_OBSERVATION,
    RISK_COUNTS,
    filter_by_year_range,
    risk_aggregations,
)
from tidemark.plans.seasons import (
    SEASON_GROUP_KEYS,
    build_season_bounds,
    filter_within_season,
)
from tidemark.plans.source import FolderSource, open_source
from tidemark.scratch import checkpoint

LAST_WEEK = 53

# Anomaly thresholds: standard deviations above the baseline, and the minimum baseline sample count.
ANOMALY_DEVIATIONS, MIN_BASE_SAMPLES = 3, 20
_ROUNDING_MARGIN = 1e-6


def compare_season_to_date(
    fact: DataFrame, dimension: DataFrame, as_of: date
) -> DataFrame:
    """Compute rates per region and year up to the month and day of ``as_of``, alongside the previous year's."""
    year_to_date = filter_by_year_range(fact, last=as_of.year).where(
        f"sample_month * 100 + day(sample_date) <= {as_of:%m%d}"
    )
    regions = dimension.withColumnRenamed("nuts2_name", "region")
    yearly_counts = count_join_pairs(
        year_to_date, regions, ["region"], ["sample_year"], RISK_COUNTS
    )
    previous_year_window = (
        Window.partitionBy("region").orderBy("sample_year").rangeBetween(-1, -1)
    )
    return yearly_counts.select(
        "region", "sample_year", *risk_aggregations()
    ).withColumns(
        {
            f"previous_{rate}": F.max(rate).over(previous_year_window)
            for rate in ("bloom_rate_pct", "bacteria_fail_rate_pct")
        }
    )


def build_yearly_tallies(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count samples and risk events per region, water type, year and week."""
    counts = {"n_samples": "true", **RISK_COUNTS}
    return count_join_pairs(
        fact.where(HAS_OBSERVATION),
        dimension,
        SEASON_GROUP_KEYS,
        ["sample_year", "sample_week"],
        counts,
    )


def compute_yearly_season_shifts(yearly_tallies: DataFrame) -> DataFrame:
    """Compute each year's season bounds and their offset in weeks from the all-years bounds (positive is later)."""
    pooled_bounds = build_season_bounds(yearly_tallies).selectExpr(
        *SEASON_GROUP_KEYS,
        "effective_start_week AS pooled_start",
        "effective_end_week AS pooled_end",
    )
    yearly_bounds = build_season_bounds(yearly_tallies, by=["sample_year"])
    return yearly_bounds.join(pooled_bounds, list(SEASON_GROUP_KEYS)).selectExpr(
        *yearly_bounds.columns,
        "effective_start_week - pooled_start AS start_shift",
        "effective_end_week - pooled_end AS end_shift",
    )


def fill_weekly_series(yearly_tallies: DataFrame, bounds: DataFrame) -> DataFrame:
    """Zero-fill missing weeks in each sampled season and compute rates over a centered three-week window."""
    series_keys = [*SEASON_GROUP_KEYS, "sample_year"]
    in_season_tallies = filter_within_season(yearly_tallies, bounds)
    week_map_expr = f"map_from_entries(collect_list(struct(sample_week, struct({', '.join(RISK_COUNTS)})))) AS weeks"
    filled = (
        in_season_tallies.groupBy(
            *series_keys, "effective_start_week", "effective_end_week"
        )
        .agg(F.expr(week_map_expr))
        .selectExpr(
            "*",
            f"explode(sequence(effective_start_week, least(effective_end_week, {LAST_WEEK}))) AS week",
        )
        .selectExpr(
            *series_keys,
            "week",
            *(
                f"coalesce(try_element_at(weeks, week).{name}, 0) AS {name}"
                for name in RISK_COUNTS
            ),
        )
    )
    rolling_window = Window.partitionBy(*series_keys).orderBy("week").rowsBetween(-1, 1)
    rolling_sums = {name: F.sum(name).over(rolling_window) for name in RISK_COUNTS}
    return filled.withColumns(
        {
            "bloom_rate_pct": percent(
                rolling_sums["bloom_events"], rolling_sums["algae_samples"]
            ),
            "fail_rate_pct": percent(
                rolling_sums["bacteria_fails"], rolling_sums["bacteria_samples"]
            ),
        }
    ).withColumnsRenamed(
        {"nuts2_name": "region", "water_type_status_code": "water_type"}
    )


def find_weekly_anomalies(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build a control chart per indicator, county and week, using the same week of all prior years as the baseline.

    The baseline rate uses Laplace (add-one) smoothing, so a history with no events still has a nonzero rate.
    """
    counties = dimension.where("county IS NOT NULL")
    tallies = count_join_pairs(
        fact.where(HAS_OBSERVATION),
        counties,
        ["county"],
        ["sample_year", "sample_week"],
        RISK_COUNTS,
    )
    indicators = {
        "bloom": {"n_samples": "algae_samples", "n_events": "bloom_events"},
        "bacteria": {"n_samples": "bacteria_samples", "n_events": "bacteria_fails"},
    }
    prior_years_window = (
        Window.partitionBy("indicator", "county", "sample_week")
        .orderBy("sample_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_cols = {
        f"base_{name}": F.coalesce(
            F.sum(f"n_{name}").over(prior_years_window), F.lit(0)
        )
        for name in ("samples", "events")
    }
    baseline_rate = F.expr("(base_events + 1) / (base_samples + 2)")
    expected = F.col("n_samples") * baseline_rate
    upper_limit = expected + ANOMALY_DEVIATIONS * F.sqrt(expected * (1 - baseline_rate))
    is_anomaly = (F.col("base_samples") >= MIN_BASE_SAMPLES) & (
        F.col("n_events") - upper_limit > _ROUNDING_MARGIN
    )
    return (
        tallies.select(
            "county",
            "sample_year",
            "sample_week",
            explode_variants("indicator", indicators),
        )
        .where("n_samples > 0")
        .select(
            "indicator", "county", "sample_year", "sample_week", "n_samples", "n_events"
        )
        .withColumns(baseline_cols)
        .withColumns(
            {
                "expected_events": expected,
                "upper_limit": upper_limit,
                "is_anomaly": is_anomaly,
            }
        )
    )


def read_yearly_tallies(source: FolderSource) -> DataFrame:
    """Build and checkpoint the yearly tallies so the all-years bounds and per-year results can share them."""
    return checkpoint(build_yearly_tallies(source.fact(), source.placed_sites()))


def season_to_date_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Compare each region's season-to-date rates with the same period in every prior year."""
    source = open_source(spark, data_dir, location)
    return compare_season_to_date(source.fact(), source.placed_sites(), as_of)


def season_bounds_by_year(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report how the bathing season shifts from year to year for each region and water type."""
    return compute_yearly_season_shifts(
        read_yearly_tallies(open_source(spark, data_dir, location))
    )


def weekly_rates_filled(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return gap-filled weekly risk series per year, suitable for line charts."""
    source = open_source(spark, data_dir, location)
    tallies = read_yearly_tallies(source)
    return fill_weekly_series(tallies, source.bounds(tallies))


def weekly_rate_anomalies(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return weekly counts per county, flagging blooms or failures far above that week's historical baseline."""
    source = open_source(spark, data_dir, location)
    return find_weekly_anomalies(source.fact(), source.placed_sites())
