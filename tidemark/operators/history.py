"""Slowly changing dimension (SCD) Type 2 history: every version of a key, with its validity interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.lineage import content_hash, load_id
from tidemark.operators.relational import union_all
from tidemark.operators.skew import salted_join
from tidemark.scratch import stage

# Each load in a merge uses one bit of a long bitmask.
MAX_LOADS_PER_MERGE = 63


def with_content_id(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Add ``_content_id``, the hash used to compare versions, unless it is already present from an earlier merge."""
    return (
        df
        if "_content_id" in df.columns
        else df.withColumn("_content_id", content_hash(*content_cols))
    )


def get_open_versions(history: DataFrame) -> DataFrame:
    return history.where("_valid_to IS NULL")


def merge_snapshots(
    open_versions: DataFrame,
    records: DataFrame,
    content_cols: Sequence[str],
    loads: Sequence[datetime],
    skipped_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge full snapshots, in the order of ``loads``, into the open versions of a history table.

    ``records`` has the ``content_cols`` and a ``load_ts``. Each load closes the open versions missing from its
    snapshot and opens a version for any content that has none open. ``skipped_keys`` lists, by key
    column and ``load_ts``, the keys that a load could not fetch; that load leaves their versions unchanged.

    Returns the existing versions with an updated ``_valid_to``, plus the new versions, flagged by ``_is_new``.
    Records are first aggregated to one row per content hash with a bitmask of the loads containing it, so
    many loads need only one merge, and duplicate records are combined before the shuffle.
    """
    if len(loads) > MAX_LOADS_PER_MERGE:
        raise ValueError(f"At most {MAX_LOADS_PER_MERGE} loads can be merged at once")
    candidates = _match_open_versions(records, open_versions, content_cols, loads)
    if skipped_keys is None:
        candidates = candidates.withColumn("_skipped_in", F.lit(0))
    else:
        join_keys = [name for name in skipped_keys.columns if name != "load_ts"]
        skipped_masks = skipped_keys.groupBy(*join_keys).agg(
            F.bit_or(_load_bit(loads)).alias("_skipped_in")
        )
        candidates = salted_join(
            candidates,
            skipped_masks,
            join_keys,
            spread_by=["_content_id"],
            probe=records,
        )

    present_or_skipped = F.col("_shown_in").bitwiseOR(
        F.coalesce("_skipped_in", F.lit(0))
    )
    decoded = candidates.withColumns(
        {
            "_shown": _decode_load_timestamps(F.col("_shown_in"), loads),
            "_absent": _decode_load_timestamps(
                F.bitwise_not(present_or_skipped), loads
            ),
        }
    )
    return decoded.select("*", F.inline(_validity_intervals())).select(
        F.coalesce("_row_id", "_content_id").alias("_row_id"),
        *content_cols,
        F.coalesce("_load_id", load_id("_from")).alias("_load_id"),
        F.col("_from").alias("_valid_from"),
        F.col("_to").alias("_valid_to"),
        "_content_id",
        "_is_new",
    )


def _load_bit(loads: Sequence[datetime]) -> Column:
    """Return a bitmask with only the bit for the row's load set."""
    load_index = F.array_position(F.lit(list(loads)), F.col("load_ts")) - 1
    return F.call_function("shiftleft", F.lit(1).cast("long"), load_index.cast("int"))


def _decode_load_timestamps(load_mask: Column, loads: Sequence[datetime]) -> Column:
    return F.filter(F.lit(list(loads)), lambda _, bit: F.bit_get(load_mask, bit) == 1)


def _match_open_versions(
    records: DataFrame,
    open_versions: DataFrame,
    content_cols: Sequence[str],
    loads: Sequence[datetime],
) -> DataFrame:
    """Return every open version and one row per incoming content hash, with its load bitmask and ``_was_open`` flag.

    Uses a single aggregation by content hash. A hash has multiple open versions only in an imported history.
    """
    stored_cols = [name for name in content_cols if name in open_versions.columns]
    lineage_expr = "struct(_row_id, _load_id, _valid_from) AS _stored"
    stored = with_content_id(open_versions, content_cols).selectExpr(
        "_content_id", *stored_cols, lineage_expr
    )
    incoming = with_content_id(records, content_cols).select(
        "_content_id", *content_cols, _load_bit(loads).alias("_bit")
    )
    grouped = (
        union_all([stored, incoming])
        .groupBy("_content_id")
        .agg(
            *(F.expr(f"first({name}) IGNORE NULLS AS {name}") for name in content_cols),
            F.expr("coalesce(bit_or(_bit), 0) AS _shown_in"),
            F.expr("collect_list(_stored) AS _all_stored"),
        )
    )
    explode_expr = "explode(if(_shown_in = 0, _all_stored, concat(_all_stored, array(NULL)))) AS _stored"
    flags = ("_stored IS NULL AS _is_new", "size(_all_stored) > 0 AS _was_open")
    return grouped.selectExpr("*", explode_expr).selectExpr(
        *content_cols, "_content_id", "_shown_in", "_stored.*", *flags
    )


def _validity_intervals() -> Column:
    """Compute a row's validity intervals from the loads in which its content was ``_shown`` and ``_absent``.

    A stored version is valid until the first load it is absent from. Incoming content opens a version when it
    first appears, unless one is already open, and another each time it reappears.
    """

    def first_after(timestamps_col: str, threshold: Column) -> Column:
        return F.array_min(F.filter(timestamps_col, lambda ts: ts > threshold))

    def build_interval(start: Column, end: Column) -> Column:
        return F.struct(start.alias("_from"), end.alias("_to"))

    first_seen = F.when(~F.col("_was_open"), F.array_min("_shown"))
    reappearances = F.transform(
        "_absent", lambda absent_ts: first_after("_shown", absent_ts)
    )
    start_times = F.array_distinct(
        F.array_compact(F.array_append(reappearances, first_seen))
    )
    new_intervals = F.transform(
        start_times,
        lambda start_ts: build_interval(start_ts, first_after("_absent", start_ts)),
    )
    return F.when(F.col("_is_new"), new_intervals).otherwise(
        F.array(build_interval(F.col("_valid_from"), F.array_min("_absent")))
    )


def build_validity_timeline(
    history: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Split each key's versions, which may overlap or have gaps, into non-overlapping segments.

    A segment runs from ``starts`` (inclusive) to ``ends`` (exclusive, null if open-ended), and ``version`` holds
    the valid version with the greatest ``_valid_from`` and ``_row_id``. An extra segment with a null
    start covers the time before the key's first version and holds that version.

    Versions open and close only at load times, so a key has at most one boundary per load. Boundaries are
    numbered, and each version is exploded to only the segments that it covers.
    """
    version = F.max(F.struct("_valid_from", "_row_id", *fields)).alias("version")
    clamped_valid_to = F.expr(
        "if(_valid_to < _valid_from, _valid_from, _valid_to) AS _valid_to"
    )
    intervals = history.groupBy(key, "_valid_from", clamped_valid_to).agg(version)
    window = Window.partitionBy(key).orderBy(F.asc_nulls_last("time"))
    endpoints = intervals.select(
        "*", F.explode(F.array("_valid_from", "_valid_to")).alias("time")
    )
    endpoints = stage(endpoints.withColumn("cut", F.dense_rank().over(window)))

    start_idx, end_idx = F.min("cut"), F.max("cut")
    covered_ids = F.when(
        F.expr("_valid_to IS NULL OR _valid_from < _valid_to"),
        F.sequence(start_idx, end_idx - 1),
    )
    leading_id = F.when(start_idx == 1, F.array(F.lit(0)))
    segment_ids = F.flatten(F.array_compact(F.array(covered_ids, leading_id))).alias(
        "cuts"
    )
    segment_versions = (
        endpoints.groupBy(intervals.columns)
        .agg(segment_ids)
        .select(key, "version", F.explode("cuts").alias("cut"))
    )
    bounds = endpoints.selectExpr(key, "cut", "time AS starts"), endpoints.selectExpr(
        key, "cut - 1 AS cut", "time AS ends"
    )
    segments = union_all([segment_versions, *bounds]).groupBy(key, "cut")
    max_aggs = (F.max(name).alias(name) for name in ("starts", "ends", "version"))
    return segments.agg(*max_aggs).where("version IS NOT NULL").drop("cut")
