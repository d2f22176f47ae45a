"""Geospatial analyses of sites and their neighbours. All distances are great-circle distances."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.geo import to_cartesian
from tidemark.operators.clusters import with_clusters
from tidemark.operators.neighbours import find_nearest_neighbours
from tidemark.operators.propagation import propagate_labels
from tidemark.operators.skew import salted_join
from tidemark.plans.fact import DEFAULT_AS_OF, filter_by_year_range, get_latest_findings
from tidemark.plans.source import open_source
from tidemark.scratch import checkpoint

ZOOM_LEVELS = (1, 8, 64)
SAFE_CHOICES, SAFE_RADIUS_KM = 3, 10.0
SHORE_RADIUS_KM = 0.5
OUTBREAK_RADIUS_KM, OUTBREAK_DAYS = 2.0, 14
REGION_RADIUS_KM = 1.0

_VALID_COORDINATES_SQL = "abs(latitude) <= 90 AND abs(longitude) <= 180"


def get_site_positions(dimension: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one ``point`` per site with valid coordinates, using the minimum (latitude, longitude) if it has several.

    ``agg_exprs`` are SQL aggregate expressions evaluated over all of the site's rows and returned as extra columns.
    """
    min_position = F.expr(
        f"min(struct(latitude, longitude)) FILTER (WHERE {_VALID_COORDINATES_SQL}) AS position"
    )
    sites = (
        dimension.groupBy("id")
        .agg(min_position, *map(F.expr, agg_exprs))
        .where("position IS NOT NULL")
    )
    return sites.withColumn(
        "point", to_cartesian("position.latitude", "position.longitude")
    ).drop("position")


def aggregate_grid_cells(
    dimension: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute the point count and centroid per grid cell at each zoom level, given in cells per degree."""
    return (
        dimension.where(_VALID_COORDINATES_SQL)
        .select(
            "id",
            "latitude",
            "longitude",
            F.explode(F.lit(list(zoom_levels))).alias("cells_per_degree"),
        )
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(latitude * cells_per_degree)) AS cell_row"),
            F.expr("int(floor(longitude * cells_per_degree)) AS cell_col"),
        )
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("avg(latitude) AS latitude"),
            F.expr("avg(longitude) AS longitude"),
            F.expr("min(id) AS first_id"),
        )
    )


def find_safe_alternatives(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find the nearest safe sites for each unsafe site, meaning one whose latest samples show a bloom or a failure."""
    site_status = get_latest_findings(fact).selectExpr(
        "id", "is_bloom OR is_bacteria_fail AS unsafe"
    )
    sites = checkpoint(get_site_positions(dimension).join(site_status, "id"))
    neighbours = find_nearest_neighbours(
        sites.where("unsafe"),
        sites.where("NOT unsafe").drop("unsafe"),
        SAFE_CHOICES,
        SAFE_RADIUS_KM,
    )
    return neighbours.selectExpr(
        "id", "rank AS choice", "target.id AS safe_id", "distance_km"
    )


def cluster_shorelines(
    dimension: DataFrame, radius_km: float = SHORE_RADIUS_KM
) -> DataFrame:
    """Label each site with the minimum ID and size of its connected component, linking sites within ``radius_km``."""
    clustered_sites = checkpoint(
        with_clusters(get_site_positions(dimension), radius_km).drop("point")
    )
    cluster_stats = clustered_sites.groupBy("cluster").agg(
        F.expr("min(id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return salted_join(
        clustered_sites, cluster_stats, ["cluster"], spread_by=["id"]
    ).drop("cluster")


def find_outbreaks(
    fact: DataFrame,
    dimension: DataFrame,
    radius_km: float = OUTBREAK_RADIUS_KM,
    max_days: int = OUTBREAK_DAYS,
) -> DataFrame:
    """Return one row per spatiotemporal cluster of bloom sightings, deduplicated by site and day."""
    sightings = (
        fact.where("is_bloom")
        .select("id", "sample_date")
        .distinct()
        .join(get_site_positions(dimension), "id")
    )
    return (
        with_clusters(sightings, radius_km, F.unix_date("sample_date"), max_days)
        .groupBy("cluster", "id")
        .agg(
            F.expr("min(sample_date) AS first"),
            F.expr("max(sample_date) AS last"),
            F.expr("count(*) AS n"),
        )
        .groupBy("cluster")
        .agg(
            F.expr("min(struct(first, id)).id AS first_id"),
            F.expr("min(first) AS start_date"),
            F.expr("max(last) AS end_date"),
            F.expr("sum(n) AS n_sightings"),
            F.expr("count(*) AS n_sites"),
        )
        .drop("cluster")
    )


def propagate_regions(
    dimension: DataFrame, radius_km: float = REGION_RADIUS_KM
) -> DataFrame:
    """Iteratively assign unmapped sites the region of their nearest labelled neighbour within ``radius_km``.

    ``round_no`` is the number of hops from a mapped site. Unreachable sites have a null region and ``round_no``.
    """
    regions = propagate_labels(
        get_site_positions(dimension, "min(nuts2_name) AS label"), radius_km
    )
    return regions.withColumnsRenamed({"label": "region", "wave": "round_no"})


def map_grid_cells(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate sites into grid cells at three zoom levels, for maps with too many sites to render individually."""
    return aggregate_grid_cells(open_source(spark, data_dir, location).sites())


def nearest_safe_sites(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return up to three safe sites within 10 km of each site that is unsafe in the ``as_of`` year."""
    source = open_source(spark, data_dir, location)
    return find_safe_alternatives(
        filter_by_year_range(source.fact(), as_of.year, as_of.year), source.sites()
    )


def shoreline_groups(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Group sites into connected stretches of shoreline that share the same water."""
    return cluster_shorelines(open_source(spark, data_dir, location).sites())


def bloom_outbreaks(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return algae outbreaks across neighbouring sites, with their extent and duration."""
    source = open_source(spark, data_dir, location)
    return find_outbreaks(source.fact(), source.sites())


def unmapped_site_regions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Infer a region for sites with an unknown municipality, which would allow including them in the marts."""
    return propagate_regions(open_source(spark, data_dir, location).placed_sites())
