"""Check that streaming queries match the batch result when fed incrementally and restarted."""

import random

import pytest

from tests.support import utc_timestamp, land, to_sorted_rows, sample, write_tables
from tidemark.streaming import monitors
from tidemark.streaming.monitors import SITE_STATUS_TABLE

STATIC_TABLES = ("raw_profiles", "municipality_master", "municipality_aliases")


def batch_by_load(rows: list[dict]) -> list[list[dict]]:
    load_times = sorted({row["load_ts"] for row in rows})
    return [
        [row for row in rows if row["load_ts"] in group]
        for group in (load_times[:1], load_times[1:3], load_times[3:])
    ]


def batch_out_of_order(rows: list[dict]) -> list[list[dict]]:
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_late_arriving_sample_merges_sessions_across_year_boundary(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        raw_results=[sample("A", "2010-07-01"), sample("A", "2024-12-15")],
    )
    land(
        data_dir,
        "raw_results",
        [sample("A", "2025-02-13", ecoli=3), sample("A", "2025-03-15T00:00:00.000001")],
    )
    before_df = monitors.update_sampling_sessions(
        warehouse, monitors.stream_fact(spark, data_dir, files_per_batch=1)
    )
    assert before_df.count() == 4
    land(data_dir, "raw_results", [sample("A", "2025-01-14")])
    after_df = monitors.update_sampling_sessions(
        warehouse, monitors.stream_fact(spark, data_dir)
    )
    assert (
        to_sorted_rows(after_df)[1]
        == ("A", utc_timestamp("2024-12-15"), utc_timestamp("2025-02-13"), 3, 1)
        and after_df.count() == 3
    )
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_micro_batch_writes_only_changed_sites_until_compaction(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data", raw_results=[sample(site, "2025-07-01") for site in "BCDE"]
    )
    part_row_counts = []
    for day in (3, 2, 4):
        land(data_dir, "raw_results", [sample("A", f"2025-07-0{day}", algal=day)])
        status_df = monitors.update_site_status(
            warehouse, monitors.stream_fact(spark, data_dir), batches_per_compaction=2
        )
        part_row_counts.append(
            [
                warehouse.read(SITE_STATUS_TABLE, [part]).count()
                for part in warehouse.parts(SITE_STATUS_TABLE)
            ]
        )
    assert part_row_counts == [[5], [5, 1], [5]]
    assert to_sorted_rows(status_df.select("id", "n_samples", "algae_status"))[0] == (
        "A",
        3,
        "no_bloom",
    )
