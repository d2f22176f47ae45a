"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidemark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root. Paths are grouped by application for cleanup after it ends."""
    return f"{get_scratch_root(spark)}/tidemark/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint so it can be reused without recomputation."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Iterative algorithms use this instead of ``checkpoint``: a table has accurate size statistics, whereas a
    checkpoint inherits the optimizer's estimate, which would compound with every join in every iteration.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float | None]:
    """Like ``stage``, but also compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    staged_df = stage(df.observe(observation, metric.alias("measure")))
    return staged_df, observation.get["measure"]
