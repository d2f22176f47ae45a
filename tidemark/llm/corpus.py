"""Text corpus table schemas and helpers shared by all document operators.

A document is a row with a ``doc_id`` and a ``text``. Null text is treated as empty. Operators select the columns
they need first, so extra columns cannot cause name collisions. Empty input returns an empty result.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.skew import get_shuffle_partitions, repartition_small_scan
from tidemark.scratch import stage, stage_with_metric
from tidemark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Added to each row's text size, so that rows with empty text also count toward the shard size.
ROW_OVERHEAD_BYTES = 32


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
    return repartition_small_scan(df, df.columns[0])


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_key(text: Column | str) -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(null_to_empty(text))


def select_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Return the ``select_texts`` columns plus ``text_key``, which ``anti_join_docs`` uses as a join key."""
    return select_texts(docs_df).withColumn("text_key", text_key("text"))


def anti_join_docs(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df``, with all columns, whose (``doc_id``, ``text_key``) is not in ``excluded_df``.

    The keys are materialized first, so Spark knows their actual size and can broadcast a small key set instead of
    shuffling the text.
    """
    return _join_on_doc_keys(docs_df, excluded_df, "left_anti")


def semi_join_docs(docs_df: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose keys are in ``included_df``: the complement of ``anti_join_docs``."""
    return _join_on_doc_keys(docs_df, included_df, "left_semi")


def _join_on_doc_keys(docs_df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    keys_df = stage(other_df.select("doc_id", "text_key").distinct())
    join_condition = docs_df["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        text_key(docs_df["text"]) == keys_df["text_key"]
    )
    return docs_df.join(keys_df, join_condition, how)


class ShardedDocuments(NamedTuple):
    rows: DataFrame
    count: int


def assign_shards(docs_df: DataFrame, shard_bytes: int) -> ShardedDocuments:
    """Assign each document a ``shard`` so that every shard holds about ``shard_bytes`` of text.

    Assignment is by row hash, so it is deterministic across retries and spreads duplicate texts across shards. Rows
    with the same ID and text are distributed round-robin if there are enough of them to fill a shard.
    """
    keyed_df = select_texts(docs_df).withColumn("row_key", F.xxhash64("text", "doc_id"))
    size_bytes = F.sum(F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
    is_hot_key = (F.count("*") > 1) & (size_bytes > shard_bytes)
    key_sizes_df = keyed_df.groupBy("row_key").agg(
        size_bytes.alias("weight"), is_hot_key.alias("is_crowded")
    )
    by_hot_key = key_sizes_df.groupBy(
        F.when(F.col("is_crowded"), F.col("row_key")).alias("row_key")
    )
    totals_df, total_bytes = stage_with_metric(
        by_hot_key.agg(F.sum("weight").alias("weight")), F.sum("weight")
    )
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    hot_keys_df = totals_df.dropna()
    shard = F.pmod("row_key", F.lit(n_shards))
    if not hot_keys_df.isEmpty():
        unskewed_df = keyed_df.join(hot_keys_df, "row_key", "left_anti").withColumn(
            "copy", F.lit(0)
        )
        keyed_df = unskewed_df.unionByName(
            _add_copy_index(keyed_df.join(hot_keys_df, "row_key", "left_semi"))
        )
        shard = (shard + F.col("copy")) % n_shards
    return ShardedDocuments(
        keyed_df.select("doc_id", "text", shard.alias("shard")), n_shards
    )


def _add_copy_index(df: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to identical rows. They are counted map-side, then regenerated across tasks."""
    n_tasks = get_shuffle_partitions(df)
    last_index = F.col("count") - 1
    counts_df = df.groupBy(*df.columns).count()
    salted_df = counts_df.withColumn(
        "first",
        F.explode(F.sequence(F.lit(0), F.least(last_index, F.lit(n_tasks - 1)))),
    )
    copy_index = F.explode(F.sequence("first", last_index, F.lit(n_tasks))).alias(
        "copy"
    )
    return salted_df.repartition(n_tasks, "row_key", "first").select(
        *df.columns, copy_index
    )
