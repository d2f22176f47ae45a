"""Upsert rows by key and track how each row has changed relative to the initial table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lineage import content_hash


def upsert_with_action(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``, keeping a matched target row only if it has a higher ``_version``.

    Both inputs must have unique, non-null keys. ``action`` is ``inserted``, ``updated`` or ``unchanged``, relative
    to the table before the first upsert. To support this, a replaced row keeps a hash of its initial values in
    ``_original``. The result is therefore independent of how the source rows are batched or ordered.
    """
    value_cols = [name for name in source_df.columns if name not in (*keys, "_version")]
    row_struct = F.struct(F.struct(*value_cols).alias("values"), "_version")
    joined_df = target_df.select(*keys, row_struct.alias("old"), "_original").join(
        source_df.select(*keys, row_struct.alias("new")), list(keys), "full"
    )
    is_first_replacement = F.expr(
        "old IS NOT NULL AND old._version IS NULL AND new IS NOT NULL"
    )
    merged_df = joined_df.withColumns(
        {
            "row": F.expr("if(new IS NULL OR old._version > new._version, old, new)"),
            "_original": F.when(
                is_first_replacement, _hash_row_values("old", value_cols)
            ).otherwise(F.col("_original")),
        }
    )
    action = (
        F.when(F.isnull("row._version"), "unchanged")
        .when(F.isnull("_original"), "inserted")
        .when(F.col("_original") == _hash_row_values("row", value_cols), "unchanged")
        .otherwise("updated")
    )
    return merged_df.select(
        *keys, "row.values.*", action.alias("action"), "row._version", "_original"
    )


def init_upsert_state(df: DataFrame, version_type: str) -> DataFrame:
    """Add the tracking columns needed to use ``df`` as the initial target of ``upsert_with_action``."""
    return df.selectExpr(
        "*",
        "'unchanged' AS action",
        f"CAST(NULL AS {version_type}) AS _version",
        "string(NULL) AS _original",
    )


def _hash_row_values(struct_col: str, value_cols: Sequence[str]) -> Column:
    return content_hash(
        *(F.col(f"{struct_col}.values.{name}").alias(name) for name in value_cols)
    )
