"""Schema drift detection. The upstream API adds fields and changes their types without notice."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.inference import NESTED_KINDS, explode_leaves
from tidemark.sources.results import parse_untyped_result_records
from tidemark.sources.tables import read_table


def build_field_history(records: DataFrame) -> DataFrame:
    """Summarize untyped records per field and inferred type: value count, first and last load, and mixed-type flag."""
    inferred_type = F.when(F.col("kind").isin(*NESTED_KINDS), "json").otherwise(
        F.col("kind")
    )
    return (
        explode_leaves(records, ["load_ts"])
        .groupBy(F.get("path", 0).alias("field"), inferred_type.alias("inferred_type"))
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(load_ts) AS first_load_ts"),
            F.expr("max(load_ts) AS last_load_ts"),
        )
        .withColumn("mixed", F.count("*").over(Window.partitionBy("field")) > 1)
    )


def result_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of all landed result records and report when each first appeared."""
    return build_field_history(
        parse_untyped_result_records(read_table(spark, data_dir, "result_responses"))
    )
