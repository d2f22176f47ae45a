"""Tests for the warehouse lifecycle: serving, publishing, incremental marts, polling, rollback and compaction."""

import json
import math

import pytest

from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    land,
    read_rows,
    response,
    to_sorted_rows,
    run_sql,
    sample,
    write_tables,
)
from tidemark.catalog import Catalog
from tidemark.jobs import refresh
from tidemark.jobs.common import REJECTED
from tidemark.jobs.compaction import YearReport, compact_results, results_compaction
from tidemark.jobs.histories import WATERS, profiles_history_load
from tidemark.jobs.poll import service_poll_load
from tidemark.jobs.results import results_incremental_load
from tidemark.jobs.rollback import DEFAULT_RESTORE_TO, roll_back, warehouse_rollback
from tidemark.jobs.serving import warehouse_dashboard
from tidemark.names import BLOOM_MART, FACT, RESULTS
from tidemark.sources.service import HttpApiClient, HttpResponse
from tidemark.sources.tables import SCHEMAS
from tidemark.warehouse import Replace, Warehouse


@pytest.fixture
def before_result_loads(messy, tmp_path) -> str:
    tables = {
        name: read_rows(messy, name) for name in SCHEMAS if name != "result_responses"
    }
    return write_tables(tmp_path / "data", **tables)


def list_manifests(spark, location: str) -> list[str]:
    return Warehouse(spark, location).folder.find("_manifests/*.json")


def test_dashboard_reports_missing_table_and_unknown_query(spark, location):
    with pytest.raises(LookupError, match=BLOOM_MART):
        warehouse_dashboard(spark, None, location, ["bloom_risk_cells"])
    with pytest.raises(ValueError, match="weather"):
        warehouse_dashboard(spark, None, location, ["weather"])


def test_published_tables_stay_in_sync_and_can_be_republished(
    spark, messy, before_result_loads, location
):
    refresh.core_facts_refresh(spark, before_result_loads, location)
    Warehouse(spark, location).publish("lasting_")
    land(before_result_loads, "result_responses", read_rows(messy, "result_responses"))
    fact_df = refresh.core_facts_refresh(spark, before_result_loads, location)
    assert_tables_equal(spark.table(f"lasting_{FACT}"), fact_df)

    results_compaction(spark, before_result_loads, location)
    for schema in ("raw", "core", "mart"):
        spark.sql(f"DROP SCHEMA lasting_{schema} CASCADE")
    reopened = Warehouse(spark, location)
    reopened.publish()
    for table in reopened.tables():
        assert_tables_equal(spark.table(f"lasting_{table}"), reopened.read(table))


def test_stale_catalog_entry_retains_its_files_until_republished(
    spark, warehouse, location, monkeypatch
):
    warehouse.commit(Replace("core.t", spark.range(1)))
    warehouse.publish("stopped_")
    with monkeypatch.context() as patch:
        patch.setattr(Catalog, "show", lambda *_: None)
        warehouse.commit(Replace("core.t", spark.range(2)))
    reopened = Warehouse(spark, location)
    assert (
        spark.table("stopped_core.t").count() == 1 and reopened.unused_folders() == []
    )
    reopened.publish()
    assert (
        spark.table("stopped_core.t").count() == 2
        and len(reopened.unused_folders()) == 1
    )


def test_polling_populates_empty_warehouse_unless_listing_is_rejected(spark, location):
    def run_poll(*site_ids: str):
        # The host and its responses are synthetic.
        def fake_transport(url: str, _: float) -> HttpResponse:
            waters = [{"bathingWater": {"id": site_id}} for site_id in site_ids]
            body = {
                "waters": waters,
                "algae": True,
                "results": [{"takenAt": "2025-07-15T08:00Z"}],
            }
            return (
                HttpResponse(404)
                if url.endswith("B/results/")
                else HttpResponse(200, json.dumps(body))
            )

        client = HttpApiClient(
            "https://service.invalid", transport=fake_transport, sleep=lambda _: None
        )
        return [
            row[:-1]
            for row in to_sorted_rows(service_poll_load(spark, None, location, client))
        ]

    assert run_poll("A", "B") == [
        ("A", True, True, 1, 0, 1, 1),
        ("B", True, False, 1, 0, 0, 0),
    ]
    assert run_poll("A", "") == [
        ("A", None, None, 0, 0, 0, 1),
        ("B", None, None, 0, 0, 0, 0),
    ]
    assert run_poll("A") == [
        ("A", True, True, 0, 0, 0, 1),
        ("B", None, None, 0, 1, 0, 0),
    ]
    warehouse = Warehouse(spark, location)
    assert to_sorted_rows(warehouse.read(REJECTED).select("reason")) == [
        ("empty_id",),
        ("failed_response",),
    ]
    assert WATERS.versions(warehouse).where("_valid_to IS NULL").count() == 1


def test_interrupted_rollback_resumes_and_is_idempotent(
    spark, messy, location, stop_at_commit
):
    for commit_number in (6, 2, 4):
        with stop_at_commit(commit_number):
            warehouse_rollback(spark, messy, location)
    assert_tables_equal(
        warehouse_rollback(spark, messy, location),
        run_sql(messy, "FROM warehouse_rollback"),
    )
    manifests_before = list_manifests(spark, location)
    assert {
        report[1:]
        for report in roll_back(Warehouse(spark, location), DEFAULT_RESTORE_TO)
    } == {(0, 0)}
    assert list_manifests(spark, location) == manifests_before


def test_compaction_skips_already_compact_years_and_leaves_fact_table_unchanged(
    spark, tmp_path
):
    location = str(tmp_path / "a warehouse")
    data_dir = write_tables(
        tmp_path / "the data", raw_results=[sample("A", "2020-07-01")]
    )
    land(data_dir, "raw_results", [sample("A", "2025-07-01")])
    runner = refresh.RefreshRunner(
        Warehouse(spark, location), data_dir, incremental=True
    )
    for day in ("2025-07-16", "2025-07-17"):
        land(
            data_dir,
            "result_responses",
            [response(day, "A", {"results": [{"takenAt": f"{day}T00:00:00Z"}]})],
        )
        runner.core_facts()
    fact_parts = runner.warehouse.parts(FACT)
    result = compact_results(runner.warehouse)
    assert (
        result.years == [YearReport(2020, 1, 1, 1, 1), YearReport(2025, 3, 3, 3, 1)]
        and len(result.superseded) == 2
    )
    assert all(
        file.startswith(tuple(runner.warehouse.unused_folders()))
        for file in result.superseded
    )
    assert (
        sum(
            "/raw_results.parquet/" in file
            for file in runner.warehouse.read(RESULTS).inputFiles()
        )
        == 1
    )
    assert [report.row_count for report in runner.core_facts()] == [
        4,
        4,
    ] and runner.warehouse.parts(FACT) == fact_parts
