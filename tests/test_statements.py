"""Check that every query runs on realistic, messy and empty tables, and matches its SQL statement if deterministic."""

import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_formatted_plan, side_by_side
from tidemark.operators.skew import HOT_KEY_ROWS_CONF
from tidemark.registry import discover_entry_points
from tidemark.statements import list_statement_names

QUERIES = discover_entry_points()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]

# Spark local properties are inherited by a query's threads and streams, so this one maps each plan to its query.
PLAN_RECORDING_KEY = "tests.recordPlansOf"


class QueryRun(NamedTuple):
    data_dir: str
    result: pa.Table
    plans: list[str]


@pytest.fixture(scope="module")
def runs(spark, request, realistic, messy, empty):
    """Start the query runs needed by the selected tests.

    Runs on the realistic tables also record the query plan of every materialized step.
    """
    data_dirs = {"realistic": realistic, "messy": messy, "empty": empty}
    low_skew_threshold_session = spark.newSession()
    low_skew_threshold_session.conf.set(HOT_KEY_ROWS_CONF, "5")
    plans_by_query = defaultdict(list)

    def record_plans(cls, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            if name := spark.sparkContext.getLocalProperty(PLAN_RECORDING_KEY):
                plans_by_query[name].append(get_formatted_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        patch.setattr(cls, method_name, wrapper)

    def run_query(tables: str, name: str) -> QueryRun:
        spark.sparkContext.setLocalProperty(
            PLAN_RECORDING_KEY, name if tables == "realistic" else None
        )
        session = low_skew_threshold_session if tables == "messy" else spark
        return QueryRun(
            data_dirs[tables],
            QUERIES[name](session, data_dirs[tables]).toArrow(),
            plans_by_query[name],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch:
        record_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
        for method_name in ("checkpoint", "toArrow"):
            record_plans(type(spark.range(0)), method_name, lambda df: df)
        with side_by_side(
            run_query, [(case["tables"], case["name"]) for case in selected_cases]
        ) as futures:
            yield futures


@pytest.fixture
def run(runs, tables, name) -> QueryRun:
    return runs[tables, name].result()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["realistic"])
def test_plans_avoid_cartesian_products_nested_loop_joins_and_row_udfs(run):
    assert run.plans and all(run.plans)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", "".join(run.plans)
    )
