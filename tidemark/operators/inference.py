"""Schema inference for JSON records. Records are JSON objects in a column named ``record``."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tidemark.functions.times import parse_instant
from tidemark.functions.variants import JSON_OBJECT
from tidemark.operators.evolution import widest_type

NESTED_KINDS = ("object", "empty_object", "list")

_COLUMN_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
    **dict.fromkeys(NESTED_KINDS, StringType()),
}


def explode_leaves(
    records: DataFrame, id_cols: Sequence[str] = (), max_depth: int = 1
) -> DataFrame:
    """Return one row per non-null leaf, with the ``id_cols`` and the leaf's key ``path``, ``value`` and ``kind``.

    Objects are expanded until a path has ``max_depth`` keys. Arrays are not expanded.
    """
    values = records.select(*id_cols, F.explode("record")).selectExpr(
        *id_cols, "array(key) AS path", "value"
    )
    for _ in range(max_depth - 1):
        members = F.explode_outer(F.col("value").try_cast(JSON_OBJECT)).alias(
            "key", "member"
        )
        values = values.select("*", members).selectExpr(
            *id_cols,
            "if(key IS NULL, path, array_append(path, key)) AS path",
            "if(key IS NULL, value, member) AS value",
        )
    return (
        values.where("value IS NOT NULL AND NOT is_variant_null(value)")
        .withColumn("kind", F.schema_of_variant("value"))
        .withColumn("kind", _infer_kind(F.col("value"), F.col("kind")))
    )


def _infer_kind(value: Column, variant_schema: Column) -> Column:
    """Classify a value. A number is a ``bigint`` only if it has no fraction or exponent and fits in 64 bits."""
    is_timestamp = parse_instant(value.cast("string")).isNotNull()
    return (
        F.when(variant_schema == "BIGINT", "bigint")
        .when(
            variant_schema == "STRING",
            F.when(is_timestamp, "timestamp").otherwise("string"),
        )
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "OBJECT<>", "empty_object")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "list")
        .otherwise("double")
    )


def count_field_kinds(
    records: DataFrame, by: Sequence[str] = (), max_depth: int = 1
) -> DataFrame:
    """Group by the ``by`` columns and ``path``, returning a ``kinds`` map of value counts per kind."""
    counts = explode_leaves(records, by, max_depth).groupBy(*by, "path", "kind").count()
    return counts.groupBy(*by, "path").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "count"))).alias("kinds")
    )


def infer_column_type(kinds: Collection[str]) -> DataType:
    """Return the narrowest column type that fits all ``kinds``. Objects and arrays are stored as JSON strings."""
    return widest_type(_COLUMN_TYPES[kind] for kind in kinds)
