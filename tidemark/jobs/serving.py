"""Serving jobs: query the dashboard panels and publish the warehouse tables to the catalog."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.catalog import Catalog
from tidemark.jobs.common import open_warehouse
from tidemark.jobs.refresh import (
    RefreshRunner,
    core_dimensions_refresh,
    core_facts_refresh,
    mart_analytics_refresh,
)
from tidemark.jobs.seeds import LOOKUP_TABLES
from tidemark.names import (
    ALIASES,
    BACTERIA_MART,
    BLOOM_MART,
    DIMENSION,
    FACT,
    MUNICIPALITIES,
    SEASON_BOUNDS,
)
from tidemark.operators.relational import union_all
from tidemark.parallel import run_concurrently
from tidemark.plans.dashboard import PANELS, build_panels
from tidemark.plans.fact import DEFAULT_AS_OF
from tidemark.plans.source import StoredSource
from tidemark.scratch import new_scratch_path, stage
from tidemark.warehouse import Warehouse

_LOOKUP_TABLE_NAMES = tuple(table for table, _ in LOOKUP_TABLES.values())
_TABLES_WITH_SAMPLE_COUNTS = (SEASON_BOUNDS, BACTERIA_MART, BLOOM_MART)
MODEL_TABLES = (
    MUNICIPALITIES,
    ALIASES,
    *_LOOKUP_TABLE_NAMES,
    DIMENSION,
    FACT,
    *_TABLES_WITH_SAMPLE_COUNTS,
)


def collect_catalog_stats(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Snapshot the size and freshness of the core and mart tables, queried through their catalog views."""

    def query_table_stats(table: str) -> DataFrame:
        schema_name, _, table_name = table.partition(".")
        total_expr = (
            "coalesce(sum(n_samples), 0)"
            if table in _TABLES_WITH_SAMPLE_COUNTS
            else "bigint(NULL)"
        )
        latest_expr = "max(taken_at)" if table == FACT else "timestamp(NULL)"
        return spark.sql(
            f"""SELECT '{schema_name}' AS schema_name, '{table_name}' AS table_name, count(*) AS row_count,
                       {total_expr} AS total_samples, {latest_expr} AS last_taken_at
                FROM {catalog.view_name(table)}"""
        )

    return stage(union_all(map(query_table_stats, MODEL_TABLES)))


def warehouse_catalog_publish(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and publish a warehouse, run both daily jobs, and return the catalog stats after each of the three steps.

    The jobs need no explicit publish step: they keep the catalog views up to date automatically. To publish without
    running any jobs, call ``Warehouse.publish``. A scratch warehouse gets its own schemas, with a random prefix.
    """
    warehouse = open_warehouse(spark, location)
    runner = RefreshRunner(warehouse, data_dir)
    lookup_tasks = (
        [] if all(map(warehouse.exists, _LOOKUP_TABLE_NAMES)) else [runner.code_lookups]
    )
    run_concurrently(spark, [runner.build_missing, *lookup_tasks])
    catalog = warehouse.publish(
        None if location else f"scratch_{uuid.uuid4().hex[:12]}_"
    )
    snapshots = [collect_catalog_stats(spark, catalog)]
    for job in (core_facts_refresh, mart_analytics_refresh):
        job(spark, data_dir, warehouse.folder.uri)
        snapshots.append(collect_catalog_stats(spark, catalog))
    return union_all(
        stats_df.selectExpr(f"{step} AS stage", "*")
        for step, stats_df in enumerate(snapshots, 1)
    )


def warehouse_dashboard(
    spark: SparkSession,
    data_dir: str | None,
    location: str | None = None,
    panels: Collection[str] = PANELS,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the dashboard panels from the stored tables. A given warehouse is the only input and is not modified.

    Without a ``location``, the daily mart job and the weekly dimension job first populate a scratch warehouse.
    """
    if not location:
        location = new_scratch_path(spark, "warehouse")
        mart_analytics_refresh(spark, data_dir, location)
        core_dimensions_refresh(spark, data_dir, location)
    return build_panels(StoredSource(Warehouse(spark, location)), panels, as_of)
