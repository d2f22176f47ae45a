"""Build the dashboard datasets: season KPIs, two heatmaps and the site map."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import rounded_percent
from tidemark.functions.text import capitalize
from tidemark.names import BACTERIA_MART, BLOOM_MART
from tidemark.operators.relational import create_literal_df, explode_variants, union_all
from tidemark.operators.tallies import count_join_pairs_with_distinct
from tidemark.plans.fact import DEFAULT_AS_OF, RISK_COUNTS, filter_by_year_range
from tidemark.plans.source import FolderSource, open_source

# Minimum number of samples required to show a low-confidence heatmap cell.
MIN_CELL_SAMPLES = 5

PANELS = (
    "season_kpis",
    "bloom_risk_cells",
    "bacteria_risk_cells",
    "site_map_points",
    "site_map_center",
)
PANEL_SCHEMA = (
    "panel string, region string, water_type string, week int, n_locations bigint, n_samples bigint, n_events bigint,"
    " rate_pct double, rate_week_pct double, warning_rate_pct double, confidence string, id string, name string,"
    " municipality string, county string, latitude double, longitude double"
)

# For each of the three KPI rows, maps panel columns to the KPI columns that populate them.
_KPI_ROWS = {
    "kpi_total": {"n_locations": "total_locations", "n_samples": "total_samples"},
    "kpi_bloom": {
        "n_samples": "algae_samples",
        "n_events": "bloom_events",
        "rate_pct": "bloom_rate_pct",
    },
    "kpi_bacteria": {
        "n_samples": "bacteria_samples",
        "n_events": "bacteria_fails",
        "rate_pct": "bacteria_fail_rate_pct",
    },
}


def compute_season_kpis(
    fact_df: DataFrame, dimension_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return one row of totals and rates for the full calendar year of ``as_of``, which defaults to today."""
    year = (as_of or datetime.now(UTC)).year
    totals_df = count_join_pairs_with_distinct(
        filter_by_year_range(fact_df, year, year),
        dimension_df,
        attributes=[],
        keys=[],
        counts={"total_samples": "true", **RISK_COUNTS},
        distinct={"total_locations": "total_samples"},
    )
    return totals_df.select(
        "total_locations",
        "total_samples",
        "algae_samples",
        "bloom_events",
        rounded_percent("bloom_events", "algae_samples", 1).alias("bloom_rate_pct"),
        "bacteria_samples",
        "bacteria_fails",
        rounded_percent("bacteria_fails", "bacteria_samples", 1).alias(
            "bacteria_fail_rate_pct"
        ),
    )


def filter_reliable_cells(
    mart_df: DataFrame, min_samples: int = MIN_CELL_SAMPLES
) -> DataFrame:
    """Keep mart rows with medium or high confidence or enough samples, and capitalize the water type for display."""
    is_reliable = F.col("confidence").isin("medium", "high") | (
        F.col("n_samples") >= min_samples
    )
    return mart_df.where(is_reliable).withColumn("water_type", capitalize("water_type"))


def filter_with_coordinates(sites_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN latitude or longitude. Coordinate ranges are not validated."""
    return sites_df.dropna(subset=["latitude", "longitude"])


def build_map_points(dimension_df: DataFrame) -> DataFrame:
    return filter_with_coordinates(dimension_df).selectExpr(
        "id",
        "name",
        "municipality",
        "county",
        "nuts2_name AS region",
        "water_type_status_code AS water_type",
        "latitude",
        "longitude",
    )


def compute_map_center(dimension_df: DataFrame) -> DataFrame:
    return filter_with_coordinates(dimension_df).selectExpr(
        "avg(latitude) AS latitude", "avg(longitude) AS longitude"
    )


def build_panels(
    source: FolderSource, panels: Collection[str] = PANELS, as_of: date | None = None
) -> DataFrame:
    """Union the requested panels into one long-format table.

    Each panel reads only the tables it needs and leaves unused columns null. ``season_kpis`` expands to the three
    KPI rows, which can also be requested individually.
    """
    if unknown_panels := set(panels) - {*PANELS, *_KPI_ROWS}:
        raise ValueError(
            f"Unknown panels {sorted(unknown_panels)}; choose from {PANELS}"
        )

    def build_heatmap(mart_name: str, event: str) -> DataFrame:
        renames = {
            f"n_{event}s": "n_events",
            f"{event}_rate_pct": "rate_pct",
            f"{event}_rate_week_pct": "rate_week_pct",
        }
        return filter_reliable_cells(source.mart(mart_name)).withColumnsRenamed(renames)

    panel_builders = {
        "bloom_risk_cells": lambda: build_heatmap(BLOOM_MART, "bloom"),
        "bacteria_risk_cells": lambda: build_heatmap(BACTERIA_MART, "fail"),
        "site_map_points": lambda: build_map_points(source.placed_sites()),
        "site_map_center": lambda: compute_map_center(source.sites()),
    }
    panel_dfs = [
        builder().withColumn("panel", F.lit(name))
        for name, builder in panel_builders.items()
        if name in panels
    ]
    if kpis := {
        name: row
        for name, row in _KPI_ROWS.items()
        if name in panels or "season_kpis" in panels
    }:
        null_defaults = {column: F.lit(None) for row in kpis.values() for column in row}
        kpi_rows = explode_variants(
            "panel", {name: null_defaults | row for name, row in kpis.items()}
        )
        panel_dfs.append(
            compute_season_kpis(source.fact(), source.sites(), as_of).select(kpi_rows)
        )
    empty_df = create_literal_df(source.spark, PANEL_SCHEMA, [])
    return union_all([empty_df, *panel_dfs]).select(empty_df.columns)


def season_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return the sampling totals, bloom rate and bacteria fail rate for the year of ``as_of``."""
    source = open_source(spark, data_dir, location)
    return compute_season_kpis(source.fact(), source.sites(), as_of)


def bacteria_risk_cells(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the cells of the bacteria heatmap."""
    return filter_reliable_cells(
        open_source(spark, data_dir, location).mart(BACTERIA_MART)
    )


def bloom_risk_cells(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the cells of the algal bloom heatmap."""
    return filter_reliable_cells(
        open_source(spark, data_dir, location).mart(BLOOM_MART)
    )


def site_map_points(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return a map point for every current site that has coordinates."""
    return build_map_points(open_source(spark, data_dir, location).placed_sites())


def site_map_center(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the mean coordinates of the mapped sites, used as the map's initial center."""
    return compute_map_center(open_source(spark, data_dir, location).sites())
