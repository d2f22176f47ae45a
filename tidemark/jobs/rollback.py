"""Point-in-time rollback: undo every load after a timestamp so that bad loads can be corrected and reapplied."""

import logging
import uuid
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import reset_loads_after, open_warehouse
from tidemark.jobs.histories import OPEN_PART, PROFILES
from tidemark.jobs.refresh import (
    RefreshRunner,
    rebuild_dimension,
    rebuild_season_bounds,
)
from tidemark.jobs.results import reset_watermark, stored_results
from tidemark.jobs.star import store_fact, update_marts
from tidemark.names import DIMENSION, FACT, RESULTS
from tidemark.operators.relational import union_all
from tidemark.parallel import run_concurrently
from tidemark.warehouse import Replace, ReplaceParts, Warehouse

log = logging.getLogger(__name__)

# Default restore point for the raw tables from a data directory.
DEFAULT_RESTORE_TO = datetime(2024, 7, 28, 3, tzinfo=UTC)

_REBUILT_KEY = "rollback:rebuilt"


class RollbackReport(NamedTuple):
    table: str
    n_removed: int
    n_reopened: int = 0


def roll_back(warehouse: Warehouse, restore_to: datetime) -> list[RollbackReport]:
    """Restore the results, the profile history and its classifications, and rebuild the tables derived from them.

    Landed responses are not modified, and those after ``restore_to`` become pending again, so remove or correct
    the bad ones before the next load. Rerun to resume after an interruption; rerunning after completion is a no-op.
    """
    restore_to = restore_to.astimezone(UTC)
    reports = [
        _restore_results(warehouse, restore_to),
        *_restore_profiles(warehouse, restore_to),
    ]
    for report in reports:
        log.info("%s: removed %d rows and reopened %d", *report)

    def get_warehouse_state() -> dict[str, dict[str, str]]:
        return {table: warehouse.contents(table) for table in warehouse.tables()}

    if warehouse.bookmark(_REBUILT_KEY) != get_warehouse_state():
        run_concurrently(
            warehouse.spark,
            [partial(rebuild_dimension, warehouse), partial(store_fact, warehouse)],
        )
        rebuild_season_bounds(warehouse)
        update_marts(warehouse)
        warehouse.commit(bookmarks={_REBUILT_KEY: get_warehouse_state()})
    return reports


def _restore_results(warehouse: Warehouse, restore_to: datetime) -> RollbackReport:
    """Delete the results loaded after ``restore_to``, rewriting only the partitions that contain them."""
    is_retained = F.col("_load_id") <= f"{restore_to:%Y%m%dT%H%M%SZ}"
    writes, bookmarks = reset_loads_after(warehouse, RESULTS, restore_to)
    removed_per_file = {}
    if warehouse.exists(RESULTS):
        removed_per_file = dict(
            warehouse.read(RESULTS, file_column="file")
            .where(~is_retained)
            .groupBy("file")
            .count()
            .collect()
        )
    if removed_per_file:
        affected_partitions = warehouse.parts_holding(RESULTS, removed_per_file)
        restored_partition = F.lit(f"restored-{uuid.uuid4().hex}")
        watermark_write, watermark_bookmark = reset_watermark(
            stored_results(warehouse).where(is_retained)
        )
        writes += [
            ReplaceParts(
                RESULTS,
                warehouse.read(RESULTS, affected_partitions).where(is_retained),
                restored_partition,
                affected_partitions,
            ),
            watermark_write,
        ]
        bookmarks |= watermark_bookmark
    if writes:
        warehouse.commit(*writes, bookmarks=bookmarks)
    return RollbackReport(RESULTS, sum(removed_per_file.values()))


def _restore_profiles(
    warehouse: Warehouse, restore_to: datetime
) -> list[RollbackReport]:
    versions = PROFILES.versions(warehouse)
    children = PROFILES.children(warehouse)
    is_retained = F.col("_valid_from") <= restore_to
    should_reopen = F.col("_valid_to") > restore_to
    # Versions already closed at bootstrap have no content hash, so drop the column to make the next merge rehash all.
    remaining = (
        versions.where(is_retained)
        .withColumn("_valid_to", F.when(~should_reopen, F.col("_valid_to")))
        .drop("_content_id")
    )
    parent_ids = remaining.selectExpr("_row_id AS _parent_id")
    n_removed, n_reopened = versions.agg(
        F.count_if(~is_retained), F.count_if(is_retained & should_reopen)
    ).first()
    n_orphans = children.join(parent_ids, "_parent_id", "left_anti").count()

    writes, bookmarks = reset_loads_after(warehouse, PROFILES.table, restore_to)
    if n_removed or n_reopened:
        partition = F.when(F.isnull("_valid_to"), OPEN_PART).otherwise(
            "closed-restored"
        )
        writes.append(
            ReplaceParts(
                PROFILES.table, remaining, partition, warehouse.parts(PROFILES.table)
            )
        )
    if n_orphans:
        writes.append(
            Replace(
                PROFILES.child_table,
                children.join(parent_ids, "_parent_id", "left_semi"),
            )
        )
    if writes:
        warehouse.commit(*writes, bookmarks=bookmarks)
    return [
        RollbackReport(PROFILES.table, n_removed, n_reopened),
        RollbackReport(PROFILES.child_table, n_orphans),
    ]


def build_site_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row counts and the latest profile, classification year and sample time per site with stored data."""
    site_dfs = [
        PROFILES.versions(warehouse).selectExpr(
            "_waters_id AS id", "true AS is_version"
        ),
        warehouse.read(DIMENSION).selectExpr(
            "id", "true AS is_current", "_row_id", "classification_year"
        ),
        warehouse.read(FACT)
        .groupBy("id")
        .agg(F.count("*").alias("n_samples"), F.max("taken_at").alias("taken_at")),
    ]
    return (
        union_all(site_dfs)
        .groupBy("id")
        .agg(
            F.expr("count(is_version) AS n_versions"),
            F.expr("count(is_current) AS n_current"),
            F.expr("coalesce(sum(n_samples), 0) AS n_samples"),
            F.expr("max(_row_id) AS profile_row_id"),
            F.expr("max(classification_year) AS classification_year"),
            F.expr("max(taken_at) AS last_taken_at"),
        )
    )


def warehouse_rollback(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    restore_to: datetime = DEFAULT_RESTORE_TO,
) -> DataFrame:
    """Roll back to ``restore_to`` and return the site inventory. A new warehouse is bootstrapped from raw tables."""
    warehouse = open_warehouse(spark, location)
    RefreshRunner(warehouse, data_dir).start()
    roll_back(warehouse, restore_to)
    return build_site_inventory(warehouse)
