"""Scheduled jobs that turn landed responses into marts, and the entry point that runs them in dependency order.

Loads track their progress with bookmarks, and derived tables are rebuilt from stored ones. To resume after
an interruption, rerun the same jobs.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.audits.coverage import build_coverage_report
from tidemark.jobs.common import (
    has_input,
    open_warehouse,
    read_landed_responses,
    bootstrap_table,
)
from tidemark.jobs.forecasts import FORECASTS, load_forecasts
from tidemark.jobs.histories import (
    PROFILES,
    WATERS,
    load_waters,
    bootstrap_profiles,
    update_profiles,
)
from tidemark.jobs.results import read_appended_results, update_results
from tidemark.jobs.seeds import load_seed_file, store_geography, store_lookups
from tidemark.jobs.star import (
    update_weekly_tallies,
    store_dimension,
    store_fact,
    store_marts,
    store_dimension_from_raw,
    store_season_bounds,
    update_marts,
)
from tidemark.names import (
    ALIASES,
    BACTERIA_MART,
    BLOOM_MART,
    DIMENSION,
    FACT,
    MUNICIPALITIES,
    RESULTS,
    SEASON_BOUNDS,
)
from tidemark.parallel import run_concurrently
from tidemark.plans.fact import read_fact
from tidemark.plans.marts import get_latest_load_per_cell, union_marts
from tidemark.plans.seasons import build_season_bounds
from tidemark.sources.tables import read_table
from tidemark.warehouse import Replace, TableReport, Warehouse

log = logging.getLogger(__name__)

# Independent job chains, followed by the jobs downstream of all of them. Each job is a RefreshRunner method.
_CORE_CHAINS = (
    ("seed_data", "core_dimensions"),
    ("core_facts",),
    ("waters",),
    ("forecasts",),
    ("code_lookups",),
)
_ANALYTICS_CHAIN = ("season_bounds", "mart_analytics")
JOBS = (*(job for chain in _CORE_CHAINS for job in chain), *_ANALYTICS_CHAIN)

# Forecasts have no downstream tables, so they are loaded only when explicitly requested.
DEFAULT_JOBS = tuple(job for job in JOBS if job != "forecasts")


@dataclass
class RefreshRunner:
    """Runs refresh jobs against a warehouse, using the input tables in ``data_dir``.

    An ``incremental`` run produces the same tables, but decodes only new samples and reaggregates only their weeks.
    """

    warehouse: Warehouse
    data_dir: str
    seed_file: str | None = None
    incremental: bool = False

    def run(self, jobs: Collection[str] = DEFAULT_JOBS) -> list[TableReport]:
        """Run only the named jobs, in dependency order."""
        if unknown := set(jobs) - set(JOBS):
            raise ValueError(f"Unknown jobs {sorted(unknown)}; choose from {JOBS}")

        def run_chain(chain: tuple[str, ...]) -> list[TableReport]:
            return [
                report
                for job in chain
                if job in jobs
                for report in getattr(self, job)()
            ]

        core_reports = run_concurrently(
            self.warehouse.spark, [partial(run_chain, chain) for chain in _CORE_CHAINS]
        )
        return [report for reports in core_reports for report in reports] + run_chain(
            _ANALYTICS_CHAIN
        )

    def start(self) -> None:
        """Bootstrap missing raw and geography tables from ``data_dir``, without applying any loads."""
        bootstrap_table(self.warehouse, RESULTS, self.data_dir, "raw_results")
        bootstrap_profiles(self.warehouse, self.data_dir)
        if not self.warehouse.exists(MUNICIPALITIES):
            self.seed_data()

    def build_missing(self) -> None:
        """Run ``start``, then build any missing dimension, fact, season bounds or mart tables."""
        warehouse = self.warehouse
        self.start()
        layers = {DIMENSION: rebuild_dimension, FACT: store_fact}, {
            SEASON_BOUNDS: rebuild_season_bounds
        }
        for layer in layers:
            build_tasks = [
                partial(build, warehouse)
                for table, build in layer.items()
                if not warehouse.exists(table)
            ]
            run_concurrently(warehouse.spark, build_tasks)
        if not (warehouse.exists(BACTERIA_MART) and warehouse.exists(BLOOM_MART)):
            update_marts(warehouse)

    def seed_data(self) -> list[TableReport]:
        """Load the geography from the seed file or master table, along with the aliases. Runs on demand."""
        aliases = (
            self._input("municipality_aliases")
            if self._has_input("municipality_aliases")
            else None
        )
        if self.seed_file:
            return load_seed_file(self.warehouse, self.seed_file, aliases)
        return store_geography(
            self.warehouse, self._input("municipality_master"), aliases
        )

    def code_lookups(self) -> list[TableReport]:
        """Rebuild the four status code lookup tables. Runs on demand."""
        return store_lookups(self.warehouse)

    def waters(self) -> list[TableReport]:
        """Update the history of listed sites and their advisories. Runs daily."""
        load_waters(
            self.warehouse,
            read_landed_responses(
                self.warehouse.spark, self.data_dir, "listing_responses"
            ),
        )
        return self._reports(WATERS.table, WATERS.child_table)

    def forecasts(self) -> list[TableReport]:
        """Load the latest forecasts. Runs daily in deployments that fetch forecasts."""
        load_forecasts(self.warehouse, self._input("forecast_responses"))
        return self._reports(FORECASTS)

    def core_dimensions(self) -> list[TableReport]:
        """Merge the profiles, rebuild the dimension and warn about sites without a municipality. Runs weekly."""
        warehouse = self.warehouse
        update_profiles(warehouse, self.data_dir)
        reports = rebuild_dimension(warehouse)
        coverage = build_coverage_report(warehouse.read(DIMENSION)).first()
        if not coverage.passed:
            log.warning("Some sites map to no municipality: %s", coverage.asDict())
        return self._reports(PROFILES.table, PROFILES.child_table) + reports

    def core_facts(self) -> list[TableReport]:
        """Append new samples and rebuild the fact table. Runs daily."""
        update_results(self.warehouse, self.data_dir)
        (fact_report,) = store_fact(self.warehouse, self.incremental)
        # The fact table has one row per result, so reuse the row count collected during its write.
        return [*self._reports(RESULTS, row_count=fact_report.row_count), fact_report]

    def season_bounds(self) -> list[TableReport]:
        """Derive the season bounds from the stored fact and dimension tables. Runs weekly."""
        return rebuild_season_bounds(self.warehouse)

    def mart_analytics(self) -> list[TableReport]:
        """Rebuild both marts from the stored fact and dimension tables, within the stored season bounds. Runs daily."""
        if self.incremental:
            return update_marts(self.warehouse)
        return store_marts(
            self.warehouse,
            update_weekly_tallies(self.warehouse),
            self.warehouse.read(SEASON_BOUNDS),
        )

    def _input(self, table: str) -> DataFrame:
        return read_table(self.warehouse.spark, self.data_dir, table)

    def _has_input(self, table: str) -> bool:
        return has_input(self.warehouse.spark, self.data_dir, table)

    def _reports(self, *tables: str, row_count: int | None = None) -> list[TableReport]:
        return [
            self.warehouse.report(table, row_count)
            for table in tables
            if self.warehouse.exists(table)
        ]


def rebuild_dimension(warehouse: Warehouse) -> list[TableReport]:
    geography = warehouse.read(MUNICIPALITIES), warehouse.read(ALIASES)
    return store_dimension(
        warehouse,
        PROFILES.open_part(warehouse),
        PROFILES.children(warehouse),
        *geography,
    )


def rebuild_season_bounds(warehouse: Warehouse) -> list[TableReport]:
    return warehouse.replace(
        Replace(SEASON_BOUNDS, build_season_bounds(update_weekly_tallies(warehouse)))
    )


def read_stored_marts(warehouse: Warehouse, *bacteria_only_columns: str) -> DataFrame:
    return union_marts(
        warehouse.read(BACTERIA_MART),
        warehouse.read(BLOOM_MART),
        *bacteria_only_columns,
    )


def core_dimensions_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the weekly dimension job, seeding a new warehouse first, and return the dimension table."""
    warehouse = open_warehouse(spark, location)
    seed_jobs = [] if warehouse.exists(MUNICIPALITIES) else ["seed_data"]
    RefreshRunner(warehouse, data_dir).run([*seed_jobs, "core_dimensions"])
    return warehouse.read(DIMENSION)


def core_facts_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the daily fact job and return the fact table."""
    warehouse = open_warehouse(spark, location)
    RefreshRunner(warehouse, data_dir).core_facts()
    return warehouse.read(FACT)


def core_intermediate_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the weekly season job, building any missing upstream tables first, and return the season bounds."""
    warehouse = open_warehouse(spark, location)
    job_by_table = {
        MUNICIPALITIES: "seed_data",
        DIMENSION: "core_dimensions",
        FACT: "core_facts",
    }
    upstream_jobs = [
        job for table, job in job_by_table.items() if not warehouse.exists(table)
    ]
    RefreshRunner(warehouse, data_dir).run([*upstream_jobs, "season_bounds"])
    return warehouse.read(SEASON_BOUNDS)


def mart_analytics_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run the daily mart job and return both marts.

    A new warehouse is first initialized to the state between weekly runs: the dimension and season bounds
    are built from the raw tables, while the fact table also includes the results landed since.
    """
    warehouse = open_warehouse(spark, location)
    runner = RefreshRunner(warehouse, data_dir)

    def bootstrap_weekly_tables() -> None:
        if not warehouse.exists(DIMENSION):
            store_dimension_from_raw(warehouse, data_dir)
        store_season_bounds(
            warehouse, read_fact(spark, data_dir), warehouse.read(DIMENSION)
        )

    builders: dict[str, Callable] = {
        SEASON_BOUNDS: bootstrap_weekly_tables,
        FACT: runner.core_facts,
    }
    run_concurrently(
        spark,
        [build for table, build in builders.items() if not warehouse.exists(table)],
    )
    runner.mart_analytics()
    return read_stored_marts(warehouse)


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the landed results, reaggregate only their weeks, and return both marts with each cell's latest load.

    The dimension and season bounds are not refreshed. Missing tables are first built from the raw tables.
    """
    warehouse = open_warehouse(spark, location)
    runner = RefreshRunner(warehouse, data_dir, incremental=True)
    runner.build_missing()
    runner.run(["core_facts", "mart_analytics"])
    marts = read_stored_marts(
        warehouse, "n_warnings", "warning_rate_pct", "warning_rate_week_pct"
    )
    latest_loads = get_latest_load_per_cell(
        read_appended_results(warehouse), warehouse.read(DIMENSION)
    )
    return marts.join(latest_loads, ["mart", "region", "water_type", "week"], "left")


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    jobs: Collection[str] = DEFAULT_JOBS,
) -> DataFrame | None:
    """Build the whole warehouse, or run the named jobs. Return both marts, or None if either does not exist yet."""
    warehouse = open_warehouse(spark, location)
    RefreshRunner(warehouse, data_dir).run(jobs)
    return (
        read_stored_marts(warehouse)
        if warehouse.exists(BACTERIA_MART) and warehouse.exists(BLOOM_MART)
        else None
    )
