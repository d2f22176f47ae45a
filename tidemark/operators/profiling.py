"""Profile a table: row count, column types and null counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import quote_name


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return one profile row per column, computed in a single pass. Columns are listed even if the table is empty."""
    fields = df.schema.fields
    null_count_exprs = ", ".join(
        f"count_if({quote_name(field.name)} IS NULL)" for field in fields
    )
    totals_df = df.selectExpr(
        "count(*) AS row_count", f"array({null_count_exprs}) AS null_counts"
    )
    position = F.col("position")
    return totals_df.select(
        "row_count", F.posexplode("null_counts").alias("position", "n_nulls")
    ).select(
        F.lit(table_name).alias("table_name"),
        (position + 1).alias("ordinal"),
        F.get(F.lit([field.name for field in fields]), position).alias("column_name"),
        F.get(
            F.lit([field.dataType.simpleString() for field in fields]), position
        ).alias("data_type"),
        "row_count",
        F.lit(len(fields)).alias("column_count"),
        "n_nulls",
    )
