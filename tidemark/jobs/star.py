"""Build and write the star schema tables: dimension, fact, season bounds and marts."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date
from tidemark.jobs.common import open_warehouse, bootstrap_table
from tidemark.names import (
    BACTERIA_MART,
    BLOOM_MART,
    DIMENSION,
    FACT,
    RESULTS,
    SEASON_BOUNDS,
)
from tidemark.operators.skew import (
    TASK_COLUMN,
    PeriodPartitioner,
    repartition_for_write,
)
from tidemark.plans.dimension import build_dimension, read_sites_with_geography
from tidemark.plans.fact import build_fact, read_fact
from tidemark.plans.marts import MART_BUILDERS
from tidemark.plans.seasons import (
    build_season_bounds,
    read_weekly_counts,
    build_weekly_counts,
)
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.warehouse import ADOPTED_PART, Append, Replace, TableReport, Warehouse

WEEKLY_TALLIES = "core.int_weekly_tallies"

# Each fact write task first sorts all its rows by year. This many rows take about 200 MB.
FACT_ROWS_PER_TASK = 500_000

# Bookmark keys that record the state of the source tables each derived table was built from.
_FACT_SOURCE_KEY = f"{FACT}:built_from"
_TALLIES_SOURCE_KEY = f"{WEEKLY_TALLIES}:built_from"
_MARTS_SOURCE_KEY = "marts:built_from"


def store_dimension(
    warehouse: Warehouse,
    profiles_df: DataFrame,
    classifications_df: DataFrame,
    municipalities_df: DataFrame,
    aliases_df: DataFrame,
) -> list[TableReport]:
    return warehouse.replace(
        Replace(
            DIMENSION,
            build_dimension(
                profiles_df, classifications_df, municipalities_df, aliases_df
            ),
        )
    )


def store_dimension_from_raw(warehouse: Warehouse, data_dir: str) -> list[TableReport]:
    """Build the dimension directly from the raw tables in ``data_dir``, without merging any loads."""
    source_tables = (
        "raw_profiles",
        "raw_classifications",
        "municipality_master",
        "municipality_aliases",
    )
    return store_dimension(
        warehouse,
        *(read_table(warehouse.spark, data_dir, table) for table in source_tables),
    )


def store_fact(warehouse: Warehouse, incremental: bool = False) -> list[TableReport]:
    """Rebuild the fact table from the stored results, partitioned by year.

    Each fact row depends only on its own result row, so ``incremental`` produces the same table by decoding only
    the results appended since the last build. Run one full rebuild after changing the decoding rules.
    """
    current_parts = warehouse.contents(RESULTS)
    processed_parts = warehouse.bookmark(_FACT_SOURCE_KEY)
    if not (
        incremental
        and processed_parts is not None
        and processed_parts.items() <= current_parts.items()
    ):
        results_df = _read_results_for_decoding(warehouse)
        warehouse.commit(
            Replace(FACT, build_fact(results_df), partition_by="sample_year"),
            bookmarks={_FACT_SOURCE_KEY: current_parts},
        )
    elif new_parts := current_parts.keys() - processed_parts.keys():
        warehouse.commit(
            Append(FACT, build_fact(warehouse.read(RESULTS, new_parts))),
            bookmarks={_FACT_SOURCE_KEY: current_parts},
        )
    return [warehouse.report(FACT)]


def _read_results_for_decoding(warehouse: Warehouse) -> DataFrame:
    """All stored results, in tasks that meet few years and hold at most about ``FACT_ROWS_PER_TASK`` rows.

    Spark sizes splits by their compressed bytes, and gathering by year cannot cut a split that is all of one year.
    Many results are therefore cut into stretches of time by their number. Few need gathering only if some were
    adopted: those may lie in any order, whereas loaded ones lie in load order.
    """
    results_df = warehouse.read_or_empty(RESULTS, SCHEMAS["raw_results"])
    epoch_day = F.coalesce(F.unix_date(utc_date("taken_at")), F.lit(0))
    counts_by_day = dict(results_df.groupBy(epoch_day).count().collect())
    n_tasks = math.ceil(sum(counts_by_day.values()) / FACT_ROWS_PER_TASK)
    if n_tasks > 1:
        n_cores = warehouse.spark.sparkContext.defaultParallelism
        # ``repartitionByRange`` would rescan all rows and columns to estimate a distribution we have already counted.
        partitioner = PeriodPartitioner(
            counts_by_day, ["taken_at", "_row_id"], max(n_tasks, n_cores)
        )
        return repartition_for_write(results_df, epoch_day, partitioner).drop(
            TASK_COLUMN
        )
    if ADOPTED_PART in warehouse.parts(RESULTS):
        return repartition_for_write(results_df, F.year(utc_date("taken_at")))
    return results_df


@contextmanager
def moving_results(warehouse: Warehouse) -> Iterator[None]:
    """Keep an up-to-date fact bookmark valid across a rewrite of the results files that changes no rows."""
    parts_before = warehouse.contents(RESULTS)
    yield
    if (
        warehouse.bookmark(_FACT_SOURCE_KEY)
        == parts_before
        != warehouse.contents(RESULTS)
    ):
        warehouse.commit(bookmarks={_FACT_SOURCE_KEY: warehouse.contents(RESULTS)})


def update_weekly_tallies(warehouse: Warehouse) -> DataFrame:
    """Refresh the stored weekly counts from the stored fact and dimension tables, and return them.

    A week's counts depend only on the samples with that week number. If the dimension is unchanged and the
    fact table has only been appended to, only the weeks with new samples are recomputed.
    """
    current_parts = {
        table: sorted(warehouse.parts(table)) for table in (FACT, DIMENSION)
    }
    processed_parts = warehouse.bookmark(_TALLIES_SOURCE_KEY)
    if processed_parts != current_parts:
        fact_df = warehouse.read(FACT)
        dimension_df = warehouse.read(DIMENSION)
        if (
            processed_parts
            and processed_parts[DIMENSION] == current_parts[DIMENSION]
            and set(processed_parts[FACT]) <= set(current_parts[FACT])
        ):
            new_samples_df = warehouse.read(
                FACT, set(current_parts[FACT]) - set(processed_parts[FACT])
            )
            is_stale = F.col("sample_week").isin(
                [
                    week
                    for (week,) in new_samples_df.select("sample_week")
                    .distinct()
                    .collect()
                ]
            )
            unchanged_df = warehouse.read(WEEKLY_TALLIES).where(~is_stale)
            weekly_counts_df = unchanged_df.unionByName(
                build_weekly_counts(fact_df.where(is_stale), dimension_df)
            )
        else:
            weekly_counts_df = build_weekly_counts(fact_df, dimension_df)
        warehouse.commit(
            Replace(WEEKLY_TALLIES, weekly_counts_df),
            bookmarks={_TALLIES_SOURCE_KEY: current_parts},
        )
    return warehouse.read(WEEKLY_TALLIES)


def store_season_bounds(
    warehouse: Warehouse, fact_df: DataFrame, dimension_df: DataFrame
) -> list[TableReport]:
    return warehouse.replace(
        Replace(
            SEASON_BOUNDS,
            build_season_bounds(build_weekly_counts(fact_df, dimension_df)),
        )
    )


def store_marts(
    warehouse: Warehouse,
    weekly_counts_df: DataFrame,
    bounds_df: DataFrame,
    marts: tuple[str, ...] = tuple(MART_BUILDERS),
) -> list[TableReport]:
    """Build the marts from weekly counts and season bounds, and replace them together."""
    return warehouse.replace(
        *(
            Replace(mart, MART_BUILDERS[mart](weekly_counts_df, bounds_df))
            for mart in marts
        )
    )


def update_marts(warehouse: Warehouse) -> list[TableReport]:
    """Refresh both marts from the stored fact, dimension and season bounds. Write nothing if they are up to date."""

    def get_table_state() -> dict[str, dict[str, str]]:
        return {
            table: warehouse.contents(table)
            for table in (FACT, DIMENSION, SEASON_BOUNDS, *MART_BUILDERS)
        }

    if warehouse.bookmark(_MARTS_SOURCE_KEY) != get_table_state():
        store_marts(
            warehouse, update_weekly_tallies(warehouse), warehouse.read(SEASON_BOUNDS)
        )
        warehouse.commit(bookmarks={_MARTS_SOURCE_KEY: get_table_state()})
    return [warehouse.report(mart) for mart in MART_BUILDERS]


def dim_bathing_waters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the site dimension, built from the raw tables in ``data_dir``."""
    warehouse = open_warehouse(spark, location)
    store_dimension_from_raw(warehouse, data_dir)
    return warehouse.read(DIMENSION)


def fact_water_samples(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the sample fact table, built from the raw results in ``data_dir``."""
    warehouse = open_warehouse(spark, location)
    bootstrap_table(warehouse, RESULTS, data_dir, "raw_results")
    store_fact(warehouse)
    return warehouse.read(FACT)


def season_bounds(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the first and last bathing week of each region and water type."""
    warehouse = open_warehouse(spark, location)
    store_season_bounds(
        warehouse,
        read_fact(spark, data_dir),
        read_sites_with_geography(spark, data_dir),
    )
    return warehouse.read(SEASON_BOUNDS)


def mart_weekly_bacteria_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the in-season weekly and rolling bacteria rates, built from the raw tables in ``data_dir``."""
    return _build_mart(open_warehouse(spark, location), data_dir, BACTERIA_MART)


def mart_weekly_bloom_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the in-season weekly and rolling bloom rates, built from the raw tables in ``data_dir``."""
    return _build_mart(open_warehouse(spark, location), data_dir, BLOOM_MART)


def _build_mart(warehouse: Warehouse, data_dir: str, mart: str) -> DataFrame:
    weekly_counts_df = read_weekly_counts(warehouse.spark, data_dir)
    store_marts(
        warehouse, weekly_counts_df, build_season_bounds(weekly_counts_df), (mart,)
    )
    return warehouse.read(mart)
