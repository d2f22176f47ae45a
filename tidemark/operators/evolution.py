"""Schema evolution: add columns and widen types while keeping previously written rows readable."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.functions.text import quote_name, quote_text
from tidemark.functions.times import iso_timestamp_sql

# Optional map column holding the raw text that each typed value was parsed from.
RAW_VALUES_COLUMN = "_as_sent"


def widest_type(types: Iterable[DataType]) -> DataType:
    """Return a common type: long for mixed integral types, double for mixed numeric types, string for other mixes."""
    distinct_types = set(types)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if all(isinstance(dtype, IntegralType) for dtype in distinct_types):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in distinct_types):
        return DoubleType()
    return StringType()


def widen_schema(older: StructType, newer: StructType) -> StructType:
    """Merge two schemas, listing the columns of ``older`` first and widening types that differ."""
    types_by_name: dict[str, list[DataType]] = {}
    for field in [*older, *newer]:
        types_by_name.setdefault(field.name, []).append(field.dataType)
    return StructType(
        [
            StructField(name, widest_type(dtypes))
            for name, dtypes in types_by_name.items()
        ]
    )


def build_cast_expressions(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Build SQL select expressions that cast rows from ``source_schema`` to the wider ``target_schema``.

    A column widened to string uses the raw text in ``RAW_VALUES_COLUMN``, if any, instead of reformatting its value.
    """
    source_types = {field.name: field.dataType for field in source_schema}

    def build_select_expr(name: str, target_type: DataType) -> str:
        expr = _cast_expression(quote_name(name), source_types.get(name), target_type)
        if (
            RAW_VALUES_COLUMN in source_types
            and target_type == StringType() != source_types.get(name)
        ):
            expr = f"coalesce(try_element_at({RAW_VALUES_COLUMN}, {quote_text(name)}), {expr})"
        return f"{expr} AS {quote_name(name)}"

    return [build_select_expr(field.name, field.dataType) for field in target_schema]


def _cast_expression(
    column: str, source_type: DataType | None, target_type: DataType
) -> str:
    if source_type == target_type:
        return column
    if source_type is None:
        return f"CAST(NULL AS {target_type.simpleString()})"
    if isinstance(source_type, TimestampType):
        return iso_timestamp_sql(column)
    if isinstance(source_type, DoubleType):
        # Format integers stored in a double column as "12" rather than "12.0" when widening to string.
        as_bigint = f"try_cast({column} AS bigint)"
        return f"if({as_bigint} = {column}, CAST({as_bigint} AS string), CAST({column} AS string))"
    return f"CAST({column} AS {target_type.simpleString()})"
