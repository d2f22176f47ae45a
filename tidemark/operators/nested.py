"""Flatten structs and convert arrays to and from child tables, for nested columns with a known schema."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.functions.text import quote_name, snake_case

# Maximum number of keys in a flattened column's path. Objects at this depth are kept as JSON.
MAX_DEPTH = 5


class NameCollision(ValueError):
    """Raised when two different paths map to the same column or table name."""


def path_name(path: Sequence[str]) -> str:
    """Convert a path to a snake-case name, e.g. ``("bathingWater", "euType")`` to ``bathing_water__eu_type``."""
    return "__".join(map(snake_case, path))


def require_distinct_names(name_source_pairs: Sequence[tuple[str, object]]) -> None:
    """Raise ``NameCollision`` if the same name is paired with different sources."""
    sources: dict[str, object] = {}
    for name, source in name_source_pairs:
        if sources.setdefault(name, source) != source:
            raise NameCollision(
                f"Both {sources[name]} and {source} would be named {name!r}"
            )


def flatten_struct_columns(
    df: DataFrame, struct_col: str, max_depth: int = MAX_DEPTH
) -> list[Column]:
    """Return one snake-case column per leaf of ``struct_col``. Arrays are skipped; see ``explode_child_rows``."""

    def iter_leaves(
        struct: StructType, path: tuple[str, ...]
    ) -> Iterator[tuple[tuple[str, ...], str]]:
        for field in struct:
            field_path = (*path, field.name)
            expr = ".".join(map(quote_name, (struct_col, *field_path)))
            if isinstance(field.dataType, StructType):
                yield from (
                    iter_leaves(field.dataType, field_path)
                    if len(field_path) < max_depth
                    else [(field_path, f"to_json({expr})")]
                )
            elif not isinstance(field.dataType, ArrayType):
                yield field_path, expr

    leaf_exprs = dict(iter_leaves(df.schema[struct_col].dataType, ()))
    require_distinct_names([(path_name(path), path) for path in leaf_exprs])
    return [
        F.expr(f"{expr} AS {quote_name(path_name(path))}")
        for path, expr in leaf_exprs.items()
    ]


def explode_child_rows(
    parents: DataFrame, array_col: str, parent_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode ``array_col`` to one row per struct, with the ``parent_cols``, ``_list_idx`` and the struct's fields."""
    exploded = parents.select(
        *parent_cols, F.posexplode(array_col).alias("_list_idx", "_item")
    )
    return exploded.select("*", "_item.*").drop("_item")


def nest_child_rows(
    parents: DataFrame, children: DataFrame, array_col: str
) -> DataFrame:
    """Collect each parent's child rows into the ordered array ``array_col``, which is empty if there are none.

    Each array originally came from a single response body, so it is small enough to fit in one row.
    """
    fields = ", ".join(
        name for name in children.columns if name not in ("_parent_id", "_list_idx")
    )
    collect_expr = f"sort_array(collect_list(struct(_list_idx, struct({fields}) AS item))).item AS {array_col}"
    child_arrays = children.groupBy(F.col("_parent_id").alias("_row_id")).agg(
        F.expr(collect_expr)
    )
    return parents.join(child_arrays, "_row_id", "left").withColumn(
        array_col, F.coalesce(array_col, F.array())
    )
