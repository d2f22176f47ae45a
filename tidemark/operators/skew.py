"""Mitigate skew from hot keys that overload one task, and from inputs with too few splits for the cluster."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational import create_literal_df

# When set, this row count is the only threshold that decides whether a key is hot.
HOT_KEY_ROWS_CONF = "spark.tidemark.hotKeyRows"

# Up to this many rows, processing a key in one task is faster than redistributing it.
MIN_HOT_ROWS = 50_000
MAX_HOT_KEYS = 1_000
SAMPLES_PER_HOT_KEY = 200

MIN_SALTS = 64
MIN_SCAN_TASKS = 8

TASK_COLUMN = "_task"


@dataclass(frozen=True)
class PeriodPartitioner:
    """Partitioning of consecutive periods, such as days or years, into equal-sized tasks.

    ``sizes`` holds the row count of each period. A hash of ``keys`` determines a row's position within its period,
    so a large period can span several tasks while its rows with equal keys stay together.
    """

    sizes: Mapping[int, int]
    keys: Sequence[str]
    n_tasks: int


def repartition_small_scan(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a batch scan with too few partitions before expensive per-row work. Other inputs are unchanged.

    Spark sizes splits by compressed bytes, so a few megabytes of JSON would otherwise run on a single core.
    """
    n_tasks = min(MIN_SCAN_TASKS, df.sparkSession.sparkContext.defaultParallelism)
    if df.isStreaming or df.rdd.getNumPartitions() >= n_tasks:
        return df
    return df.repartition(n_tasks, *partition_cols)


def find_hot_keys(df: DataFrame, key: str, size: str | None = None) -> list:
    """Return the keys that would skew a shuffle because each has more rows than an average task.

    The list only affects how work is distributed, never the result, so estimated counts are sufficient. They come
    from a sample of the key column; exact counts would need nearly as large a shuffle as the one being optimised.
    If ``df`` already holds per-key counts, ``size`` names the count column.
    """
    configured_threshold = df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None)
    threshold = int(configured_threshold or MIN_HOT_ROWS)
    fraction = (
        1.0 if size else SAMPLES_PER_HOT_KEY / max(threshold, SAMPLES_PER_HOT_KEY)
    )
    sampled_df = df.select(
        key, (F.col(size) if size else F.lit(1)).alias("count")
    ).sample(fraction, seed=0)
    counts_df = sampled_df.rollup(key).agg(F.sum("count").alias("count"))
    candidates = (
        counts_df.where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    # The first row is the rollup's grand total, since that is the largest count.
    avg_rows_per_task = (
        0
        if configured_threshold or not candidates
        else candidates[0]["count"] / get_shuffle_partitions(df)
    )
    return [
        value
        for value, n_rows in candidates
        if value is not None and n_rows > avg_rows_per_task
    ]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_write(
    df: DataFrame, partition_expr: Column, partitioner: PeriodPartitioner | None = None
) -> DataFrame:
    """Co-locate the rows of each output partition, so that not every task writes to every partition directory.

    By default, Spark splits a large partition into normal-sized tasks. If a ``partitioner`` over the values of
    ``partition_expr`` is given, it assigns the tasks instead, and each row's task index is added as ``TASK_COLUMN``.
    """
    if partitioner is None:
        return (
            df.withColumn("_folder", partition_expr)
            .hint("rebalance", "_folder")
            .drop("_folder")
        )
    period_offsets, n_rows = [], 0
    for period, size in sorted(partitioner.sizes.items()):
        period_offsets.append((period, n_rows, size))
        n_rows += size
    # Safe to broadcast: there is at most one row per calendar period.
    offsets_df = F.broadcast(
        create_literal_df(
            df.sparkSession,
            "_period int, _rows_before bigint, _size bigint",
            period_offsets,
        )
    )
    position = f"_rows_before + pmod(xxhash64({', '.join(partitioner.keys)}), _size)"
    task_id = F.expr(f"int(({position}) * {partitioner.n_tasks} div {n_rows})")
    assigned_df = df.join(
        offsets_df, partition_expr == F.col("_period"), "left"
    ).select(*df.columns, task_id.alias(TASK_COLUMN))
    return assigned_df.repartitionById(partitioner.n_tasks, F.col(TASK_COLUMN))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    probe: DataFrame | None = None,
    size: str | None = None,
) -> DataFrame:
    """Perform an inner or left join on ``keys`` and an optional extra ``condition``, salting the hot keys of ``df``.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the lookup rows of hot
    keys are replicated, and Spark can still broadcast a small lookup. If ``df`` is expensive to compute, pass a
    cheaper ``probe`` with the same hot keys to detect them from. If the lookup holds each key's row count,
    ``size`` names that column, and ``df`` is read only for the join.
    """
    key_hash = F.xxhash64(*keys)
    if probe is None:
        probe = lookup_df if size else df
    if hot_keys := find_hot_keys(probe.withColumn("_key", key_hash), "_key", size):
        n_salts = (
            F.when(key_hash.isin(hot_keys), max(MIN_SALTS, get_shuffle_partitions(df)))
            .otherwise(1)
            .cast("long")
        )
        df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), n_salts))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())
