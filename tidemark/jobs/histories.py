"""SCD Type 2 history tables for the site listing and site profiles, each with a child table for its array column.

Each history has one partition of open rows, plus one partition of closed rows per merge. Closed rows are
immutable, so a merge reads and rewrites only the open partition. Open rows store a content hash, so
their arrays are rebuilt from the child table only once, on the first merge into the history.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import (
    LOADS_PER_COMMIT,
    commit_loads,
    open_warehouse,
    iter_pending_loads,
    read_landed_responses,
    bootstrap_table,
)
from tidemark.names import PROFILE_CLASSIFICATIONS, PROFILE_HISTORY
from tidemark.operators.history import merge_snapshots, get_open_versions
from tidemark.operators.nested import explode_child_rows, nest_child_rows
from tidemark.operators.relational import union_all
from tidemark.scratch import checkpoint
from tidemark.sources.listings import parse_listing_records
from tidemark.sources.profiles import parse_profile_responses
from tidemark.sources.tables import PROFILE_FIELDS, SCHEMAS, read_table
from tidemark.warehouse import Append, ReplaceParts, Warehouse, WriteOperation

log = logging.getLogger(__name__)

OPEN_PART = "open"


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 table that tracks changes to the ``fields`` columns and the ordered array column ``items``."""

    table: str
    schema: str
    fields: tuple[str, ...]
    items: str
    child_table: str
    child_schema: str

    def versions(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read_or_empty(self.table, self.schema)

    def open_part(self, warehouse: Warehouse) -> DataFrame:
        """Read the open partition. Until the first merge, it also holds a bootstrapped history's closed versions."""
        return warehouse.read_or_empty(self.table, self.schema, [OPEN_PART])

    def children(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read_or_empty(self.child_table, self.child_schema)

    def summary(self, warehouse: Warehouse) -> DataFrame:
        """Return each version's fields, child row count and validity interval."""
        child_counts = (
            self.children(warehouse)
            .groupBy(F.col("_parent_id").alias("_row_id"))
            .count()
        )
        return (
            self.versions(warehouse)
            .join(child_counts, "_row_id", "left")
            .selectExpr(
                *self.fields,
                f"int(coalesce(count, 0)) AS n_{self.items}",
                "_valid_from",
                "_valid_to",
            )
        )

    def merge(
        self,
        warehouse: Warehouse,
        records: DataFrame,
        load_times: Sequence[datetime],
        failed_keys: DataFrame | None = None,
    ) -> list[WriteOperation]:
        """Return the writes that merge these snapshots. A version that reverts to old content reuses its child rows."""
        stored = self.open_part(warehouse)
        children = self.children(warehouse)
        open_rows = get_open_versions(stored)
        if "_content_id" not in stored.columns:
            open_rows = nest_child_rows(open_rows, children, self.items)
        merged = checkpoint(
            merge_snapshots(
                open_rows, records, [*self.fields, self.items], load_times, failed_keys
            )
        )

        versions = union_all(
            [stored.where("_valid_to IS NOT NULL"), merged.drop(self.items, "_is_new")]
        )
        partition = F.when(F.isnull("_valid_to"), OPEN_PART).otherwise(
            f"closed-{load_times[-1]:%Y%m%dT%H%M%S%f}"
        )
        new_arrays = (
            merged.where("_is_new")
            .selectExpr("_row_id AS _parent_id", self.items)
            .distinct()
        )
        missing_arrays = new_arrays.join(
            children.where("_list_idx = 0"), "_parent_id", "left_anti"
        )
        new_children = explode_child_rows(missing_arrays, self.items, ["_parent_id"])
        return [
            ReplaceParts(self.table, versions, partition, [OPEN_PART]),
            Append(self.child_table, new_children),
        ]


WATERS = HistoryTable(
    table="raw.waters",
    schema="_row_id string, id string, name string, _load_id string, _valid_from timestamp, _valid_to timestamp",
    fields=("id", "name"),
    items="advisories",
    child_table="raw.waters__advisories",
    child_schema=(
        "_parent_id string, _list_idx int, type_id bigint, starts_at string, ends_at string, description string"
    ),
)

PROFILES = HistoryTable(
    table=PROFILE_HISTORY,
    schema=SCHEMAS["raw_profiles"],
    fields=("_waters_id", *PROFILE_FIELDS),
    items="classifications",
    child_table=PROFILE_CLASSIFICATIONS,
    child_schema=SCHEMAS["raw_classifications"],
)


def load_waters(
    warehouse: Warehouse, responses: DataFrame, loads_per_commit: int = LOADS_PER_COMMIT
) -> None:
    """Merge the pending listing loads into the site history.

    A load with a failed response or a record without a site ID is rejected entirely, because merging a
    partial listing would close sites that still exist.
    """
    for batch in iter_pending_loads(
        warehouse, WATERS.table, responses, loads_per_commit
    ):
        records = checkpoint(
            parse_listing_records(batch.responses, keep_copies=True, keep_failed=True)
        )
        invalid_records = records.where("problem IS NOT NULL").withColumnsRenamed(
            {"problem": "reason", "name": "detail"}
        )
        reasons_by_load = invalid_records.groupBy("load_ts").agg(
            F.sort_array(F.collect_set("reason"))
        )
        rejected = {
            load_ts.astimezone(UTC): reasons
            for load_ts, reasons in reasons_by_load.collect()
        }
        for load_ts, reasons in sorted(rejected.items()):
            log.warning("Refused the listing of %s: %s", load_ts, ", ".join(reasons))
        accepted = [load_ts for load_ts in batch.times if load_ts not in rejected]
        writes = (
            WATERS.merge(
                warehouse, records.where(F.col("load_ts").isin(accepted)), accepted
            )
            if accepted
            else []
        )
        commit_loads(warehouse, batch, writes, invalid_records)


def load_profiles(
    warehouse: Warehouse, responses: DataFrame, loads_per_commit: int = LOADS_PER_COMMIT
) -> None:
    """Merge pending profile loads. Sites whose requests all failed are unchanged; sites not requested are closed."""
    for batch in iter_pending_loads(
        warehouse, PROFILES.table, responses, loads_per_commit
    ):
        parsed = checkpoint(parse_profile_responses(batch.responses, keep_copies=True))
        valid = parsed.where("good")
        failed = parsed.where("NOT good")
        requested_sites = parsed.groupBy("_waters_id", "load_ts").agg(
            F.bool_or("good").alias("answered")
        )
        writes = PROFILES.merge(
            warehouse,
            valid,
            batch.times,
            requested_sites.where("NOT answered").drop("answered"),
        )
        commit_loads(
            warehouse,
            batch,
            writes,
            failed.withColumn("reason", F.lit("failed_response")),
        )


def bootstrap_profiles(warehouse: Warehouse, data_dir: str) -> None:
    """Bootstrap a missing profile history from the raw profiles and classifications in ``data_dir``."""
    bootstrap_table(warehouse, PROFILES.child_table, data_dir, "raw_classifications")
    bootstrap_table(warehouse, PROFILES.table, data_dir, "raw_profiles", OPEN_PART)


def update_profiles(warehouse: Warehouse, data_dir: str) -> None:
    """Merge the profile loads in ``data_dir``. The first run bootstraps from its raw profiles and classifications."""
    bootstrap_profiles(warehouse, data_dir)
    load_profiles(
        warehouse, read_landed_responses(warehouse.spark, data_dir, "profile_responses")
    )


def waters_history_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the landed listings and return every version of every site with its advisory count."""
    warehouse = open_warehouse(spark, location)
    load_waters(warehouse, read_table(spark, data_dir, "listing_responses"))
    return WATERS.summary(warehouse)


def profiles_history_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the landed profiles into the raw history and return all existing and new versions."""
    warehouse = open_warehouse(spark, location)
    update_profiles(warehouse, data_dir)
    return PROFILES.summary(warehouse)
