"""Shared helpers for load jobs: opening a warehouse, finding pending loads and quarantining rejected input."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files import Folder
from tidemark.functions.times import micros_to_datetime
from tidemark.operators.relational import create_literal_df
from tidemark.sources.tables import SCHEMAS, read_table, table_path
from tidemark.warehouse import ADOPTED_PART, Append, Replace, Warehouse, WriteOperation

log = logging.getLogger(__name__)

LOADED_RESPONSES = "raw.loaded_responses"
REJECTED = "raw.rejected"
_REJECTED_COLUMNS = {
    "load_ts": "timestamp",
    "response_id": "bigint",
    "_waters_id": "string",
    "status": "int",
    "_list_idx": "int",
    "reason": "string",
    "detail": "string",
}

# A backlog is processed in batches of whole loads, with one pass and one commit per batch.
LOADS_PER_COMMIT = 32


@dataclass(frozen=True)
class LoadBatch:
    """A batch of loads pending for ``table``, with their responses and the bookmarks to save on commit."""

    table: str
    times: list[datetime]
    responses: DataFrame
    bookmarks: Mapping[str, object]


def open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open a warehouse and refresh its catalog views, in case the previous job stopped before publishing them."""
    warehouse = Warehouse(spark, location) if location else Warehouse.scratch(spark)
    if warehouse.catalog:
        warehouse.publish()
    return warehouse


def has_input(spark: SparkSession, data_dir: str, source: str) -> bool:
    folder = Folder(spark, data_dir)
    return folder.exists(table_path(folder.uri, source))


def read_landed_responses(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a response table, or return an empty DataFrame if nothing has landed yet. ``data_dir`` must exist."""
    if has_input(spark, data_dir, source) or not Folder(spark, data_dir).exists(""):
        return read_table(spark, data_dir, source)
    log.warning("%s has no %s, so there is nothing to load", data_dir, source)
    return create_literal_df(spark, SCHEMAS[source], [])


def bootstrap_table(
    warehouse: Warehouse,
    table: str,
    data_dir: str,
    source: str,
    part: str = ADOPTED_PART,
) -> None:
    """On the first run, initialize ``table`` from the data folder's ``source``, if present. No data is copied."""
    if not warehouse.exists(table) and has_input(warehouse.spark, data_dir, source):
        warehouse.adopt(
            table,
            table_path(data_dir, source),
            StructType.fromDDL(SCHEMAS[source]),
            part,
        )


def last_load(warehouse: Warehouse, table: str) -> datetime | None:
    bookmark = warehouse.bookmark(f"{table}:last_load")
    return bookmark and datetime.fromisoformat(bookmark)


def responses_checksum() -> Column:
    """Return an aggregate checksum of response ids that changes whenever a new response lands."""
    return F.sum(F.pmod(F.xxhash64("response_id"), F.lit(2**20)) + 1)


def iter_pending_loads(
    warehouse: Warehouse,
    table: str,
    responses: DataFrame,
    batch_size: int,
    takes_late: bool = False,
) -> Iterator[LoadBatch]:
    """Yield batches of the loads after the last one ingested into ``table``, oldest first.

    A response is *late* if it lands after its load, or a later one, was ingested. With ``takes_late``, late
    responses are yielded first. Otherwise load order matters, so they are quarantined as ``late_response``.
    """
    watermark = last_load(warehouse, table)
    checksum_key = f"{table}:checksum"
    # Ingested loads share a null grouping key, so this collects one row per pending load and at most one more.
    pending_ts = (
        F.when(F.col("load_ts") > watermark, F.col("load_ts"))
        if watermark
        else F.col("load_ts")
    )
    checksum_rows = (
        responses.groupBy(F.unix_micros(pending_ts)).agg(responses_checksum()).collect()
    )
    checksums = {
        None if micros is None else micros_to_datetime(micros): checksum
        for micros, checksum in checksum_rows
    }

    checksum = checksums.pop(None, 0)
    if checksum and checksum != warehouse.bookmark(checksum_key):
        loaded_df = warehouse.read(LOADED_RESPONSES).where(F.col("target") == table)
        late_df = responses.where(F.col("load_ts") <= watermark).join(
            loaded_df, "response_id", "left_anti"
        )
        times = sorted(
            micros_to_datetime(micros)
            for (micros,) in late_df.select(F.unix_micros("load_ts"))
            .distinct()
            .collect()
        )
        late_batch = LoadBatch(table, times, late_df, {checksum_key: checksum})
        if takes_late:
            yield late_batch
        else:
            commit_loads(
                warehouse,
                late_batch,
                [],
                late_df.withColumn("reason", F.lit("late_response")),
            )

    pending_times = sorted(checksums)
    for times in (
        pending_times[start : start + batch_size]
        for start in range(0, len(pending_times), batch_size)
    ):
        checksum += sum(checksums[load_ts] for load_ts in times)
        bookmarks = {
            f"{table}:last_load": times[-1].isoformat(),
            checksum_key: checksum,
        }
        yield LoadBatch(
            table,
            times,
            responses.where(F.col("load_ts").between(times[0], times[-1])),
            bookmarks,
        )


def reset_loads_after(
    warehouse: Warehouse, table: str, cutoff: datetime
) -> tuple[list[WriteOperation], dict[str, object]]:
    """Return the writes and bookmarks that mark the loads after ``cutoff`` as pending again."""
    watermark = last_load(warehouse, table)
    if watermark is None or watermark <= cutoff:
        return [], {}
    retained_df = warehouse.read(LOADED_RESPONSES).where(
        (F.col("target") != table) | (F.col("load_ts") <= cutoff)
    )
    return [Replace(LOADED_RESPONSES, retained_df)], {
        f"{table}:last_load": cutoff.isoformat()
    }


def commit_loads(
    warehouse: Warehouse,
    batch: LoadBatch,
    writes: list[WriteOperation],
    rejected: DataFrame | None = None,
    bookmarks: Mapping[str, object] | None = None,
) -> None:
    """Atomically commit a batch's writes, rejected records, loaded response ids and bookmarks."""
    if rejected is not None:
        existing_columns = rejected.columns
        columns = [
            name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _REJECTED_COLUMNS.items()
        ]
        writes = [
            *writes,
            Append(
                REJECTED,
                rejected.selectExpr(f"'{batch.table}' AS target", *columns).distinct(),
            ),
        ]
    mark_loaded = Append(
        LOADED_RESPONSES,
        batch.responses.selectExpr(
            f"'{batch.table}' AS target", "load_ts", "response_id"
        ),
    )
    row_counts = warehouse.commit(
        *writes, mark_loaded, bookmarks={**batch.bookmarks, **(bookmarks or {})}
    )
    log.info(
        "%s: dealt with %d responses of %d loads",
        batch.table,
        row_counts[LOADED_RESPONSES],
        len(batch.times),
    )
    if row_counts.get(REJECTED):
        log.warning(
            "%s: set %d responses or records aside in %s",
            batch.table,
            row_counts[REJECTED],
            REJECTED,
        )
