"""Test helpers for building small input tables and comparing query results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tidemark.sources.tables import SCHEMAS, table_path
from tidemark.statements import inline_dependencies

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_row_id_counter = count(1)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def land(data_dir, table: str, rows: list[dict]) -> None:
    """Append rows to a table in ``data_dir`` as one Parquet file. Missing columns are written as null."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir`` and return its path. All other input tables are written empty."""
    for table in SCHEMAS:
        land(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def response(load_ts: str, site: str | None, body, status: int | None = 200) -> dict:
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": next(_row_id_counter),
        "load_ts": utc_timestamp(load_ts),
        "_waters_id": site,
        "status": status,
        "body": body_text,
    }


def sample(
    site: str, taken_at: str, algal=4, ecoli=1, enterococci=1, **overrides
) -> dict:
    return {
        "_row_id": f"r{next(_row_id_counter):06d}",
        "_load_id": "20250713T020000Z",
        "_waters_id": site,
        "taken_at": utc_timestamp(taken_at),
        "algal_id": algal,
        "escherichia_coli_assess_id": ecoli,
        "intestinal_enterococci_assess_id": enterococci,
        **overrides,
    }


def profile(
    site: str,
    municipality=None,
    water_type=3,
    longitude=None,
    latitude=None,
    **overrides,
) -> dict:
    return {
        "_row_id": f"p{next(_row_id_counter):06d}",
        "_load_id": "20220102T030000Z",
        "_valid_from": utc_timestamp("2022-01-02T03:00"),
        "_waters_id": site,
        "bathing_water__name": f"Beach {site}",
        "bathing_water__water_type_id": water_type,
        "bathing_water__municipality__name": municipality,
        "bathing_water__sampling_point_position__longitude": longitude,
        "bathing_water__sampling_point_position__latitude": latitude,
        **overrides,
    }


def municipality(name: str, region: str) -> dict:
    region_fields = dict.fromkeys(
        ("county", "county_name", "nuts2_code", "nuts2_name", "nuts3_code"), region
    )
    nuts1_fields = dict.fromkeys(("land", "nuts1_code", "nuts1_name"), "Mainland")
    return {
        "municipality": name,
        "municipality_code": next(_row_id_counter),
        "county_code": 1,
        **region_fields,
        **nuts1_fields,
    }


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``. It may reference the library's SQL statements by name."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(inline_dependencies(sql)).to_arrow_table()


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def side_by_side(
    run: Callable, cases: Iterable[tuple]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run`` to a thread pool for each distinct case, since one query on small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run, *case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples with timezone-aware timestamps, sorted by non-float columns, then floats, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    sort_column_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table.field(i).type)
    )

    def sort_key(value):
        return (0, 0) if value is None else (2, 0) if value != value else (1, value)

    return sorted(
        zip(*columns), key=lambda row: [sort_key(row[i]) for i in sort_column_indices]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
