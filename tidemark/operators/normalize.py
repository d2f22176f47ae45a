"""Normalize JSON records with an unknown schema into a flat root table and linked child tables.

For each table, one aggregation infers the paths and their types, and one ``select`` flattens the records.
Each array is exploded into the records of a child table, which is normalized recursively.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.variants import (
    JSON_LIST,
    JSON_OBJECT,
    get_json_path,
    object_to_canonical_json,
    scalar_to_raw_text,
)
from tidemark.operators.inference import (
    infer_column_type,
    count_field_kinds,
    explode_leaves,
)
from tidemark.operators.nested import MAX_DEPTH, path_name, require_distinct_names
from tidemark.operators.relational import create_literal_df, project

Path = tuple[str, ...]

_NON_COLUMN_KINDS = {"list", "empty_object"}


@dataclass(frozen=True)
class FlatTable:
    """A flattened table. ``route`` is the root table's name followed by the array paths leading to this table.

    ``paths`` maps each data column to its JSON path, and ``n_values`` maps it to its non-null count.
    """

    route: tuple[Path, ...]
    paths: dict[str, Path]
    n_values: dict[str, int]
    rows: DataFrame

    @property
    def name(self) -> str:
        return "__".join(map(path_name, self.route))


def normalize(records: DataFrame, table_name: str) -> list[FlatTable]:
    """Return the root table for the JSON objects in ``record``, followed by the child tables at every depth.

    The other columns of ``records``, which must include a unique ``_row_id``, stay on the root table.
    Child rows get ``_row_id``, ``_parent_id`` and ``_list_idx``. Raises if two paths map to the same name.
    """
    tables = list(_tables(records, ((table_name,),)))
    require_distinct_names([(table.name, table.route) for table in tables])
    return tables


def flatten(records: DataFrame, table_name: str) -> FlatTable:
    """Return only the root table, without exploding its arrays into child tables."""
    return next(_tables(records, ((table_name,),)))


def unpivot_records(
    records: DataFrame, table: FlatTable, id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a table's columns to one row per non-null value: ``id_cols``, ``column_name`` and a string ``value``."""
    column_paths = create_literal_df(
        records.sparkSession,
        "column_name string, path array<string>",
        table.paths.items(),
    )
    leaves = explode_leaves(records, id_cols, MAX_DEPTH).join(column_paths, "path")
    value = F.col("value")
    text = F.when(
        F.size(value.try_cast(JSON_OBJECT)) > 0, object_to_canonical_json(value)
    ).when(
        value.try_cast(JSON_OBJECT).isNull() & value.try_cast(JSON_LIST).isNull(),
        scalar_to_raw_text(value),
    )
    # The explode blocks predicate pushdown, so the expression is not evaluated a second time for the filter.
    return leaves.select(
        *id_cols, "column_name", F.explode(F.array(text)).alias("value")
    ).where("value IS NOT NULL")


def _tables(records: DataFrame, route: tuple[Path, ...]) -> Iterator[FlatTable]:
    kinds_by_path = {
        tuple(path): kinds
        for path, kinds in count_field_kinds(records, max_depth=MAX_DEPTH).collect()
    }
    link_cols = {name: name for name in records.columns if name != "record"}
    column_paths = sorted(
        (path_name(path), path)
        for path, kinds in kinds_by_path.items()
        if kinds.keys() - _NON_COLUMN_KINDS
    )
    require_distinct_names(
        [(name, "a link column") for name in link_cols] + column_paths
    )

    parent_paths = {
        path[:depth] for path in kinds_by_path for depth in range(1, len(path))
    }
    data_cols = {
        name: _extract_typed_value(path, set(kinds_by_path[path]), path in parent_paths)
        for name, path in column_paths
    }
    n_values = {
        name: sum(
            n
            for kind, n in kinds_by_path[path].items()
            if kind not in _NON_COLUMN_KINDS
        )
        for name, path in column_paths
    }
    yield FlatTable(
        route, dict(column_paths), n_values, project(records, link_cols | data_cols)
    )
    for path in sorted(
        path for path, kinds in kinds_by_path.items() if "list" in kinds
    ):
        yield from _tables(_explode_child_records(records, path), (*route, path))


def _extract_typed_value(
    path: Path, kinds: set[str], has_nested_fields: bool
) -> Column:
    """Extract the value at ``path`` as its inferred type, or null where it is an array or a flattened object."""
    value = get_json_path("record", path)
    typed_value = value.try_cast(infer_column_type(kinds - _NON_COLUMN_KINDS))
    if not has_nested_fields and not kinds & _NON_COLUMN_KINDS:
        return typed_value
    excluded_type_pattern = (
        "^(ARRAY|OBJECT)" if has_nested_fields else "^(ARRAY|OBJECT<>)"
    )
    return F.when(~F.schema_of_variant(value).rlike(excluded_type_pattern), typed_value)


def _explode_child_records(parents: DataFrame, path: Path) -> DataFrame:
    """Explode the array at ``path`` to one record per element. Non-object elements are wrapped in a ``value`` field."""
    elements = F.posexplode(get_json_path("record", path).try_cast(JSON_LIST)).alias(
        "_list_idx", "element"
    )
    # An array directly inside another array has no key to name a child table after, so it is kept as a JSON string.
    value_expr = f"if(try_cast(element AS {JSON_LIST}) IS NULL, element, CAST(to_json(element) AS variant))"
    return parents.select(F.col("_row_id").alias("_parent_id"), elements).select(
        F.concat_ws("/", "_parent_id", F.lit(path_name(path)), "_list_idx").alias(
            "_row_id"
        ),
        "_parent_id",
        "_list_idx",
        F.expr(
            f"coalesce(try_cast(element AS {JSON_OBJECT}), map('value', {value_expr})) AS record"
        ),
    )
