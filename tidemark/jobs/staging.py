"""Staging jobs: flatten all landed API responses into tables, with no validation, merging or predefined schema.

Use these tables to investigate schema drift, such as new API fields that the load jobs do not read yet.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lineage import load_id
from tidemark.functions.variants import JSON_OBJECT, quote_json_numbers
from tidemark.jobs.common import open_warehouse
from tidemark.operators.nested import explode_child_rows
from tidemark.operators.normalize import FlatTable, flatten, unpivot_records, normalize
from tidemark.operators.relational import create_literal_df
from tidemark.parallel import run_concurrently
from tidemark.scratch import checkpoint
from tidemark.sources.profiles import parse_profile_responses
from tidemark.sources.responses import explode_records, parse_bodies
from tidemark.sources.tables import RESOURCES, read_responses, read_table
from tidemark.warehouse import Replace

CLASSIFICATIONS = "staging.profiles__last_four_classifications"
COLUMN_LIST = "staging.column_list"

_COLUMN_LIST_SCHEMA = (
    "table_name string, column_name string, n_rows bigint, n_values bigint"
)


def parse_root_records(
    resource: str, responses_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Parse a resource's valid responses into untyped records, checkpointed for reuse by all derived tables.

    A profile record is the whole response body; other resources nest their records in an array named after the
    resource. Lineage columns are prefixed with an underscore to avoid collisions with API field names.
    """
    is_whole_body = resource == "profiles"
    parsed_df = parse_bodies(
        responses_df,
        JSON_OBJECT if is_whole_body else f"struct<{resource}: array<{JSON_OBJECT}>>",
    )
    with_load_id_df = parsed_df.withColumn("_load_id", load_id())
    if is_whole_body:
        records_df = with_load_id_df.where("doc IS NOT NULL").selectExpr(
            "*", "0 AS _list_idx", "doc AS record"
        )
    else:
        records_df = explode_records(with_load_id_df, resource)
    site_id_expr = (
        "_waters_id"
        if "_waters_id" in records_df.columns
        else "string(NULL) AS _waters_id"
    )
    row_id_expr = "concat_ws('/', response_id, _list_idx) AS _row_id"
    return checkpoint(
        records_df.selectExpr(
            "_load_id",
            row_id_expr,
            "response_id AS _response_id",
            site_id_expr,
            "record",
            *passthrough_cols,
        )
    )


def nested_tables_normalize(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the responses of all four resources and return each staged column with its row and value counts."""
    warehouse = open_warehouse(spark, location)

    def normalize_resource(resource: str) -> list[FlatTable]:
        return normalize(
            parse_root_records(resource, read_responses(spark, data_dir, resource)),
            resource,
        )

    tables_per_resource = run_concurrently(
        spark, [partial(normalize_resource, resource) for resource in RESOURCES]
    )
    tables = [
        table for resource_tables in tables_per_resource for table in resource_tables
    ]
    reports = warehouse.replace(
        *(Replace(f"staging.{table.name}", table.rows) for table in tables)
    )
    column_stats = [
        (table.name, column, report.row_count, n_values)
        for table, report in zip(tables, reports)
        for column, n_values in table.n_values.items()
    ]
    warehouse.commit(
        Replace(
            COLUMN_LIST, create_literal_df(spark, _COLUMN_LIST_SCHEMA, column_stats)
        )
    )
    return warehouse.read(COLUMN_LIST)


def profile_struct_flatten(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the flattened profile table and return one row per response and value, keeping the source formatting."""
    responses_df = read_table(spark, data_dir, "profile_responses")
    records_df = parse_root_records(
        "profiles",
        responses_df.withColumn("protected", quote_json_numbers(F.col("body"))),
        "protected",
    )
    table = flatten(records_df.drop("protected"), "profiles")
    open_warehouse(spark, location).replace(
        Replace(f"staging.{table.name}", table.rows)
    )
    verbatim_df = records_df.select(
        F.col("_response_id").alias("response_id"),
        F.coalesce(F.from_json("protected", JSON_OBJECT), "record").alias("record"),
    )
    return unpivot_records(verbatim_df, table, ["response_id"])


def classification_child_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage only the profiles' classification arrays and return one row per element, with its response and site IDs."""
    warehouse = open_warehouse(spark, location)
    profiles_df = parse_profile_responses(
        read_table(spark, data_dir, "profile_responses")
    )
    classifications_df = explode_child_rows(
        profiles_df, "classifications", ["response_id", "_waters_id"]
    )
    warehouse.replace(
        Replace(
            CLASSIFICATIONS,
            classifications_df.select(
                "response_id", "_list_idx", "_waters_id", "year", "quality_class_id"
            ),
        )
    )
    return warehouse.read(CLASSIFICATIONS)
