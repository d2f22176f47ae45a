"""End-to-end tests for the scheduled jobs and the CLI."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    land,
    response,
    to_sorted_rows,
    sample,
    write_tables,
)
from tidemark.cli import main
from tidemark.jobs import refresh
from tidemark.names import DIMENSION, FACT
from tidemark.registry import discover_entry_points
from tidemark.warehouse import Warehouse


def mask_generated_lineage_ids(df):
    """Set lineage IDs generated by a load to null, keeping those that came from the raw tables."""
    assert df.where("_load_id IS NULL OR _row_id IS NULL").isEmpty()
    return df.withColumns(
        {
            name: F.when(F.length("_row_id") != 64, F.col(name))
            for name in ("_load_id", "_row_id")
        }
    )


def test_incremental_refresh_detects_new_file_in_registered_source_directory(
    spark, tmp_path, warehouse
):
    def make_response(load_date: str, sample_date: str) -> dict:
        return response(
            load_date, "A", {"results": [{"takenAt": f"{sample_date}T00:00:00Z"}]}
        )

    initial_tables = {
        "raw_results": [sample("A", "2025-07-01")],
        "result_responses": [make_response("2025-07-16", "2025-07-02")],
    }
    data_dir = write_tables(tmp_path / "data", **initial_tables)
    runner = refresh.RefreshRunner(warehouse, data_dir, incremental=True)
    assert [report.row_count for report in runner.core_facts()] == [2, 2]
    land(data_dir, "raw_results", [sample("A", "2025-07-09")])
    land(data_dir, "result_responses", [make_response("2025-07-17", "2025-07-08")])
    assert [report.row_count for report in runner.core_facts()] == [3, 3]


def test_refresh_raises_on_unknown_job_or_missing_upstream_table(warehouse, empty):
    with pytest.raises(ValueError, match="Unknown jobs"):
        refresh.RefreshRunner(warehouse, empty).run(["marts"])
    with pytest.raises(LookupError, match=FACT):
        refresh.RefreshRunner(warehouse, empty).run(["season_bounds"])


def test_command_line(spark, messy, location, tmp_path, capsys):
    path_args = ["--data-dir", messy, "--warehouse", location]
    main(
        [
            "refresh",
            *path_args,
            "--jobs",
            "core_dimensions",
            "seed_data",
            "--catalog-prefix",
            "cli_",
        ]
    )
    warehouse = Warehouse(spark, location)
    assert not warehouse.exists(FACT)
    assert_tables_equal(spark.table(f"cli_{DIMENSION}"), warehouse.read(DIMENSION))

    with pytest.raises(LookupError, match=FACT):
        main(["run", "season_kpis", *path_args])
    with pytest.raises(SystemExit, match="no use for --warehouse"):
        main(["run", "service_failure_report", *path_args])
    main(["dashboard", *path_args[2:], "--panels", "site_map_center"])
    main(
        [
            "publish",
            *path_args[2:],
            "--sql",
            f"SELECT count(*) AS n_sites FROM cli_{DIMENSION}",
        ]
    )
    assert re.search("(?s)site_map_center.*n_sites", capsys.readouterr().out)

    main(
        [
            "run",
            "season_kpis",
            *path_args[:2],
            "--as-of",
            "1990-07-01",
            "--output",
            str(tmp_path / "kpis"),
        ]
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "kpis"))) == [
        (0, 0, 0, 0, None, 0, 0, None)
    ]
    main(["list"])
    assert "shoreline_groups" in capsys.readouterr().out


def test_every_job_and_report_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        "utf-8"
    )
    assert [
        name for name in discover_entry_points() if f"`{name}`" not in query_docs
    ] == []
