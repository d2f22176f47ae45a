"""Load strategies for landed sample results: watermark-based append, upsert, and archive with schema evolution."""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType, TimestampType

from tidemark.functions.numbers import parse_number
from tidemark.functions.text import quote_name, quote_text, snake_case
from tidemark.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_DAY,
    timestamp_literal,
    parse_instant,
    utc_date,
)
from tidemark.jobs.common import (
    LOADS_PER_COMMIT,
    commit_loads,
    open_warehouse,
    iter_pending_loads,
    read_landed_responses,
    bootstrap_table,
)
from tidemark.names import RESULTS
from tidemark.operators.cursor import (
    advance_high_water_marks,
    get_high_water_mark,
    filter_new_records,
)
from tidemark.operators.evolution import RAW_VALUES_COLUMN, build_cast_expressions
from tidemark.operators.inference import infer_column_type, count_field_kinds
from tidemark.operators.nested import require_distinct_names
from tidemark.operators.relational import top_n_per_group
from tidemark.operators.skew import (
    TASK_COLUMN,
    PeriodPartitioner,
    repartition_for_write,
    find_hot_keys,
)
from tidemark.operators.upsert import init_upsert_state, upsert_with_action
from tidemark.scratch import checkpoint
from tidemark.sources.results import (
    MIN_SAMPLE_TIME,
    parse_result_records,
    parse_untyped_result_records,
    with_sample_id,
)
from tidemark.sources.tables import SAMPLE_COLUMNS, SAMPLE_KEY, SCHEMAS, read_table
from tidemark.warehouse import ADOPTED_PART, Append, Replace, ReplaceParts, Warehouse

log = logging.getLogger(__name__)

RESULTS_AT_WATERMARK = "raw.results_at_mark"
LATEST_RESULTS = "raw.latest_results"
ARCHIVE = "raw.results_archive"

# More fields than this in one load means that keys are being used as data.
ARCHIVE_COLUMNS_PER_LOAD = 10_000

# Upsert tasks sort their rows twice, by key and then by year, so they get fewer rows than other tasks.
UPSERT_ROWS_PER_TASK = 250_000
UPSERT_TASKS_PER_CORE = 4

_WATERMARK_KEY = f"{RESULTS}:mark_micros"
_ADOPTED_AT_WATERMARK_KEY = f"{RESULTS}:adopted_at_mark"
_REPORT_ORDER_TYPE = "struct<load_ts: timestamp, response_id: bigint, _list_idx: int>"
_ARCHIVE_LINEAGE_SCHEMA = (
    "response_id bigint, _list_idx int, load_ts timestamp, _waters_id string"
)


def stored_results(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_or_empty(RESULTS, SCHEMAS["raw_results"])


def read_appended_results(warehouse: Warehouse) -> DataFrame:
    """Return the result rows appended by loads, each with its load timestamp."""
    results = stored_results(warehouse)
    if "load_ts" not in results.columns:
        results = results.withColumn("load_ts", F.lit(None).cast("timestamp"))
    return results.where("load_ts IS NOT NULL").select(*SAMPLE_COLUMNS, "load_ts")


def load_results(
    warehouse: Warehouse, responses: DataFrame, loads_per_commit: int = LOADS_PER_COMMIT
) -> None:
    """Append new samples from the pending loads, using a single sampling-time watermark for all sites.

    Late-arriving samples and corrections fall below the watermark and are dropped; ``upsert_results`` keeps them.
    """
    taken_at = F.col("taken_at")
    for batch in iter_pending_loads(warehouse, RESULTS, responses, loads_per_commit):
        watermark, ids_at_watermark = _get_stored_watermark(warehouse)
        parsed = parse_result_records(
            batch.responses, keep_copies=True, keep_failed=True
        )
        records = with_sample_id(
            checkpoint(
                parsed.where(
                    F.coalesce(taken_at >= timestamp_literal(watermark), F.lit(True))
                )
            )
        )
        watermarks = advance_high_water_marks(records, "taken_at", watermark)
        # Most records are previously loaded samples, so filter those out before deduplicating repeated responses.
        new_records = filter_new_records(
            records, "taken_at", watermarks, ids_at_watermark
        ).distinct()
        ids_at_new_watermark = ids_at_watermark.unionByName(
            records.select(ids_at_watermark.columns)
        ).where(taken_at == timestamp_literal(watermarks.final))
        rejected = records.where(taken_at.isNull()).selectExpr(
            "*",
            "if(_list_idx IS NULL, 'failed_response', 'no_sampling_time') AS reason",
            "taken_at_text AS detail",
        )
        writes = [
            Append(
                RESULTS,
                new_records.select("_row_id", *SAMPLE_COLUMNS, "_load_id", "load_ts"),
            ),
            Replace(RESULTS_AT_WATERMARK, ids_at_new_watermark.distinct()),
        ]
        commit_loads(
            warehouse,
            batch,
            writes,
            rejected,
            {
                _WATERMARK_KEY: watermarks.final,
                _ADOPTED_AT_WATERMARK_KEY: _get_adopted_part(warehouse),
            },
        )
        if watermarks.final / 1e6 > datetime.now(UTC).timestamp() + SECONDS_PER_DAY:
            log.warning(
                "A sample from the future has moved the mark, so new samples are dropped. Roll its load back."
            )


def _get_adopted_part(warehouse: Warehouse) -> str | None:
    return warehouse.contents(RESULTS).get(ADOPTED_PART)


def _get_stored_watermark(warehouse: Warehouse) -> tuple[int, DataFrame]:
    """Return the watermark and its sample IDs.

    The results are scanned only on the first load, or after files were added to an adopted directory.
    """
    if warehouse.bookmark(_WATERMARK_KEY) and warehouse.bookmark(
        _ADOPTED_AT_WATERMARK_KEY
    ) == _get_adopted_part(warehouse):
        return warehouse.bookmark(_WATERMARK_KEY), warehouse.read(RESULTS_AT_WATERMARK)
    return _compute_watermark(stored_results(warehouse))


def _compute_watermark(results: DataFrame) -> tuple[int, DataFrame]:
    """Compute the watermark and the IDs of the samples taken at exactly that time."""
    watermark = get_high_water_mark(results, "taken_at", MIN_SAMPLE_TIME)
    return watermark, with_sample_id(
        results.where(F.col("taken_at") == timestamp_literal(watermark))
    ).select("_row_id", "taken_at")


def reset_watermark(remaining_results: DataFrame) -> tuple[Replace, dict[str, object]]:
    """Return the write and bookmark that reset the watermark to match ``remaining_results``."""
    watermark, ids_at_watermark = _compute_watermark(remaining_results)
    return Replace(RESULTS_AT_WATERMARK, ids_at_watermark.distinct()), {
        _WATERMARK_KEY: watermark
    }


def update_results(warehouse: Warehouse, data_dir: str) -> None:
    """Append the result loads in ``data_dir``. The first run bootstraps from its raw results."""
    bootstrap_table(warehouse, RESULTS, data_dir, "raw_results")
    load_results(
        warehouse, read_landed_responses(warehouse.spark, data_dir, "result_responses")
    )


def upsert_results(
    warehouse: Warehouse,
    responses: DataFrame,
    initial: DataFrame,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> DataFrame:
    """Upsert the last reported row per site and sampling time, regardless of arrival order, and return the table.

    The first run bootstraps from the latest row per key in the raw results ``initial``. The table is partitioned
    by sampling year, and only the years present in the loads are read and rewritten.
    """
    year = F.year(utc_date("taken_at")).cast("string")
    version_columns = StructType.fromDDL(_REPORT_ORDER_TYPE).names
    for batch in iter_pending_loads(
        warehouse, LATEST_RESULTS, responses, loads_per_commit, takes_late=True
    ):
        records = parse_result_records(batch.responses, keep_copies=True).where(
            F.col("taken_at") >= MIN_SAMPLE_TIME
        )
        latest_records = top_n_per_group(
            records, SAMPLE_KEY, [F.desc(name) for name in version_columns]
        )
        incoming = checkpoint(
            latest_records.select(
                *SAMPLE_COLUMNS, F.struct(*version_columns).alias("_version")
            )
        )
        if warehouse.exists(LATEST_RESULTS):
            years = [row[0] for row in incoming.select(year).distinct().collect()]
            merged = _upsert_by_year(warehouse.read(LATEST_RESULTS, years), incoming)
        else:
            years = []
            merged = _upsert_by_year(initial, incoming, is_raw=True)
        commit_loads(
            warehouse, batch, [ReplaceParts(LATEST_RESULTS, merged, year, years)]
        )
    if not warehouse.exists(LATEST_RESULTS):
        initial_state = init_upsert_state(
            _get_latest_results(initial).select(*SAMPLE_COLUMNS), _REPORT_ORDER_TYPE
        )
        warehouse.commit(
            ReplaceParts(
                LATEST_RESULTS, repartition_for_write(initial_state, year), year, []
            )
        )
    return latest_results(warehouse)


def _get_latest_results(
    results: DataFrame, keys: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    return top_n_per_group(results, keys, [F.desc("_load_id"), F.desc("_row_id")])


def _upsert_by_year(
    stored: DataFrame, incoming: DataFrame, is_raw: bool = False
) -> DataFrame:
    """Upsert within the tasks that write the year partitions, so the stored rows are shuffled only once.

    Both sides are co-partitioned. Including ``TASK_COLUMN`` in the keys tells Spark that each key's rows are
    colocated. If ``is_raw`` is set, ``stored`` may contain duplicate keys, and the latest row per key is kept.
    """
    year = F.coalesce(F.year(utc_date("taken_at")), F.lit(0))
    hour = F.expr(f"coalesce(unix_micros(taken_at) div {MICROS_PER_HOUR}, 0)")
    sample_times = stored.select("taken_at").union(incoming.select("taken_at"))
    hourly_counts = checkpoint(
        sample_times.groupBy(year.alias("year"), hour.alias("hour")).count()
    )
    rows_per_year = dict(hourly_counts.groupBy("year").sum("count").collect())
    min_tasks = (
        UPSERT_TASKS_PER_CORE * stored.sparkSession.sparkContext.defaultParallelism
    )
    partitioner = PeriodPartitioner(
        rows_per_year,
        SAMPLE_KEY,
        max(math.ceil(sum(rows_per_year.values()) / UPSERT_ROWS_PER_TASK), min_tasks),
    )
    if is_raw and (hot_hours := find_hot_keys(hourly_counts, "hour", size="count")):
        # A heavily duplicated sample would skew one task, so deduplicate the hot hours before repartitioning.
        stored = stored.where(~hour.isin(hot_hours)).unionByName(
            _get_latest_results(stored.where(hour.isin(hot_hours)))
        )

    keys = ["taken_at", "_waters_id", TASK_COLUMN]
    stored, incoming = (
        repartition_for_write(df, year, partitioner) for df in (stored, incoming)
    )
    if is_raw:
        stored = init_upsert_state(
            _get_latest_results(stored, keys).select(*SAMPLE_COLUMNS, TASK_COLUMN),
            _REPORT_ORDER_TYPE,
        )
    return (
        upsert_with_action(stored, incoming, keys)
        .select(stored.columns)
        .drop(TASK_COLUMN)
    )


def latest_results(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LATEST_RESULTS).select(*SAMPLE_COLUMNS, "action")


def archive_results(
    warehouse: Warehouse,
    responses: DataFrame,
    loads_per_commit: int = LOADS_PER_COMMIT,
    columns_per_load: int = ARCHIVE_COLUMNS_PER_LOAD,
) -> None:
    """Append every record with all its fields, including late arrivals. The schema is inferred separately per load.

    Casts to double and timestamp are lossy, so the original text is also kept in the ``_as_sent`` map.
    If a load has more than ``columns_per_load`` fields, the values of the least frequent ones go in that map too.
    """
    for batch in iter_pending_loads(
        warehouse, ARCHIVE, responses, loads_per_commit, takes_late=True
    ):
        records = checkpoint(parse_untyped_result_records(batch.responses))
        writes = [
            Append(
                ARCHIVE,
                _cast_records(
                    records.where(F.col("load_ts").isin(load_times)), dict(fields)
                ),
            )
            for fields, load_times in _group_loads_by_schema(
                records, batch.times, columns_per_load
            ).items()
        ]
        commit_loads(warehouse, batch, writes)


def _group_loads_by_schema(
    records: DataFrame, load_times: list[datetime], columns_per_load: int
) -> dict[tuple, list[datetime]]:
    frequency_order = [
        F.expr("aggregate(map_values(kinds), 0L, (total, n) -> total + n)").desc(),
        "path",
    ]
    top_fields = top_n_per_group(
        count_field_kinds(records, by=["load_ts"]),
        ["load_ts"],
        frequency_order,
        columns_per_load,
    )
    fields_by_load = {load_ts: [] for load_ts in load_times}
    for row_load_ts, (field,), kind_counts in top_fields.collect():
        fields_by_load[row_load_ts.astimezone(UTC)].append(
            (field, infer_column_type(kind_counts))
        )
    loads_by_schema = defaultdict(list)
    for load_ts, fields in fields_by_load.items():
        loads_by_schema[tuple(sorted(fields))].append(load_ts)
    return loads_by_schema


def _cast_records(records: DataFrame, fields: dict[str, DataType]) -> DataFrame:
    lineage_columns = StructType.fromDDL(_ARCHIVE_LINEAGE_SCHEMA).names
    reserved_names = [
        (name, "a column of the archive")
        for name in (*lineage_columns, RAW_VALUES_COLUMN)
    ]
    require_distinct_names(reserved_names + [(snake_case(key), key) for key in fields])
    cast_exprs = [
        f"CAST(try_element_at(record, {quote_text(key)}) AS {data_type.simpleString()}) AS {quote_name(snake_case(key))}"
        for key, data_type in fields.items()
    ]
    lossy_entries = [
        f"{quote_text(snake_case(key))}, string(try_element_at(record, {quote_text(key)}))"
        for key, data_type in fields.items()
        if isinstance(data_type, DoubleType | TimestampType)
    ]
    has_no_column = (
        f"key NOT IN ({', '.join(map(quote_text, fields))})" if fields else "true"
    )
    # The uppercase prefix prevents overflow keys from colliding with column names, which are lowercase.
    overflow_expr = f"transform_keys(map_filter(record, (key, _) -> {has_no_column}), (key, _) -> 'KEY ' || key)"
    raw_values_expr = f"map_concat(map({', '.join(lossy_entries)}), CAST({overflow_expr} AS map<string, string>))"
    return records.selectExpr(
        *lineage_columns,
        f"map_filter({raw_values_expr}, (_, text) -> text IS NOT NULL) AS {RAW_VALUES_COLUMN}",
        *cast_exprs,
    )


def results_incremental_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the landed results using the watermark, and return all rows appended by loads."""
    warehouse = open_warehouse(spark, location)
    update_results(warehouse, data_dir)
    return read_appended_results(warehouse)


def results_late_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the landed results and return one row per site and time, with its action relative to the raw results."""
    responses = read_table(spark, data_dir, "result_responses")
    initial = read_table(spark, data_dir, "raw_results")
    return upsert_results(open_warehouse(spark, location), responses, initial)


def results_evolving_append(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive the landed results and return each record with the laboratory fields added by schema evolution."""
    warehouse = open_warehouse(spark, location)
    archive_results(warehouse, read_table(spark, data_dir, "result_responses"))
    archive = warehouse.read_or_empty(ARCHIVE, _ARCHIVE_LINEAGE_SCHEMA)
    target_schema = StructType.fromDDL(
        f"{_ARCHIVE_LINEAGE_SCHEMA}, lab_code string, salinity string, analysed_at string"
    )
    return archive.selectExpr(
        *build_cast_expressions(archive.schema, target_schema)
    ).withColumns(
        {
            "salinity": parse_number(F.col("salinity")),
            "analysed_at": parse_instant(F.col("analysed_at")),
        }
    )
