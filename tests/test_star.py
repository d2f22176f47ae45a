"""Tests for the dimension, fact table, season bounds and marts, using a small hand-computed dataset."""

from datetime import date

import pytest

from tests.support import (
    utc_timestamp,
    municipality,
    profile,
    to_sorted_rows,
    sample,
    write_tables,
)
from tidemark.audits.coverage import municipality_coverage
from tidemark.jobs import star
from tidemark.operators.relational import create_literal_df
from tidemark.plans import dashboard
from tidemark.plans.fact import read_fact
from tidemark.plans.seasons import build_season_bounds

NO_DATA, PASS, WARNING, FAIL = range(4)


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    regions = {"Övre Ås": "East", "Habo": "East", "Håbo": "North"}
    classifications = {
        "a": [(2024, 7), (2023, 2), (2023, 4)],
        "old b": [(2022, 1)],
        "c": [(2024, 7)],
        "d": [(None, 1), (2024, 0)],
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        municipality_master=[
            municipality(name, region) for name, region in regions.items()
        ],
        municipality_aliases=[{"source_name": "Övre-Ås", "canonical_name": "Övre Ås"}],
        raw_profiles=[
            profile("A", " Övre-Ås ", 3, "18.0", "59.5", _row_id="a"),
            profile(
                "B",
                "Habo",
                1,
                "18.1",
                "59.5",
                _row_id="old b",
                _valid_to=utc_timestamp("2023-01-01"),
            ),
            profile("B", "Habo", 3, "18,1", "59.5"),
            profile("C", "Atlantis", 1, "12.0", "57.5", _row_id="c"),
            profile("D", "Håbo", 9, "15.0", "60.0", _row_id="d"),
        ],
        raw_classifications=[
            {
                "_parent_id": parent_id,
                "_list_idx": index,
                "year": year,
                "quality_class_id": class_id,
            }
            for parent_id, entries in classifications.items()
            for index, (year, class_id) in enumerate(entries)
        ],
        raw_results=[
            sample("A", "2024-05-13", 4, PASS, PASS),
            sample("A", "2024-06-03", 4, PASS, PASS),
            sample("B", "2023-06-05", 3, WARNING, PASS),
            sample("A", "2024-06-10", 4, FAIL, WARNING),
            sample("B", "2024-06-11", 5, WARNING, None),
            sample("A", "2024-07-01", 3, PASS, None),
            sample("B", "2024-07-02", 4, NO_DATA, NO_DATA),
            sample("B", "2024-07-22", None, None, FAIL),
            sample("A", "2024-08-26", 5, NO_DATA, NO_DATA),
            sample("C", "2024-06-10", 4, PASS, PASS),
            sample("C", "2024-08-19", 3, PASS, PASS),
            sample("Z", "2024-06-10", 3, FAIL, FAIL),
        ],
    )


def test_dimension(spark, worked):
    columns = [
        "id",
        "nuts2_name",
        "water_type_status_code",
        "classification_year",
        "quality_status_code",
        "longitude",
    ]
    assert to_sorted_rows(star.dim_bathing_waters(spark, worked).select(columns)) == [
        ("A", "East", "lake", 2023, "good", 18.0),
        ("B", "East", "lake", None, None, None),
        ("C", None, "sea", None, None, 12.0),
        ("D", "North", None, 2024, "not_classified", 15.0),
    ]


def test_late_failing_sample_extends_season_except_for_unmapped_sites(spark, worked):
    assert to_sorted_rows(star.season_bounds(spark, worked)) == [
        (None, "sea", 25, 34, 2),
        ("East", "lake", 22, 31, 8),
    ]


def test_bacteria_mart(spark, worked):
    assert to_sorted_rows(star.mart_weekly_bacteria_metrics(spark, worked)) == [
        ("East", "lake", 23, 25.0, 50.0, 2, 0, 1, 0.0, 50.0, 2, "low"),
        ("East", "lake", 24, 20.0, 40.0, 2, 1, 1, 50.0, 50.0, 2, "low"),
        ("East", "lake", 27, 50.0, 25.0, 1, 0, 0, 0.0, 0.0, 1, "low"),
        ("East", "lake", 30, 50.0, 0.0, 1, 1, 0, 100.0, 0.0, 1, "low"),
    ]


def test_bloom_mart(spark, worked):
    assert to_sorted_rows(star.mart_weekly_bloom_metrics(spark, worked)) == [
        ("East", "lake", 23, 33.33, 2, 1, 50.0, 2, "low"),
        ("East", "lake", 24, 40.0, 1, 0, 0.0, 1, "low"),
        ("East", "lake", 27, 33.33, 2, 1, 50.0, 2, "low"),
    ]


def test_dashboard(spark, worked):
    assert to_sorted_rows(dashboard.season_kpis(spark, worked, date(2024, 1, 1))) == [
        (3, 10, 7, 2, 28.6, 8, 2, 25.0)
    ]
    assert to_sorted_rows(dashboard.season_kpis(spark, worked, date(2030, 1, 1))) == [
        (0, 0, 0, 0, None, 0, 0, None)
    ]
    assert to_sorted_rows(dashboard.site_map_points(spark, worked).select("id")) == [
        ("A",),
        ("C",),
        ("D",),
    ]
    assert to_sorted_rows(dashboard.site_map_center(spark, worked)) == [(59.0, 15.0)]
    assert to_sorted_rows(municipality_coverage(spark, worked)) == [
        (4, 1, 75.0, False, "WARN")
    ]


def test_reliable_cells_require_five_samples_or_enough_sites(spark):
    cells = [("sea", 4, "low"), ("lake", 5, "low"), ("delta", 1, "medium")]
    mart_df = create_literal_df(
        spark, "water_type string, n_samples bigint, confidence string", cells
    )
    assert to_sorted_rows(dashboard.filter_reliable_cells(mart_df)) == [
        ("Delta", 1, "medium"),
        ("Lake", 5, "low"),
    ]


def test_stored_mart_is_sorted_by_key(spark, realistic):
    keys = [
        row[:3] for row in star.mart_weekly_bloom_metrics(spark, realistic).collect()
    ]
    assert keys == sorted(keys)


def test_combined_bacteria_flags_use_three_valued_logic(spark, tmp_path):
    expected_flags = {
        (FAIL, None): (True, True, False),
        (FAIL, WARNING): (True, True, False),
        (WARNING, NO_DATA): (True, False, True),
        (WARNING, None): (True, None, True),
        (PASS, NO_DATA): (True, False, False),
        (PASS, 9): (True, None, None),
        (NO_DATA, NO_DATA): (False, False, False),
        (NO_DATA, None): (None, None, None),
    }
    rows = [
        sample(str(pair), "2024-07-01", 4, *codes)
        for pair in expected_flags
        for codes in (pair, pair[::-1])
    ]
    fact_df = read_fact(spark, write_tables(tmp_path, raw_results=rows))
    flags_df = fact_df.select(
        "id", "has_bacteria_data", "is_bacteria_fail", "is_bacteria_warning"
    )
    assert set(to_sorted_rows(flags_df)) == {
        (str(pair), *flags) for pair, flags in expected_flags.items()
    }


def test_fact_uses_calendar_year_and_iso_week(spark, tmp_path):
    rows = [
        sample("A", taken_at)
        for taken_at in ("2021-01-01T00:00", "2024-06-30T23:30", "2024-12-30T12:00")
    ]
    fact_df = read_fact(spark, write_tables(tmp_path, raw_results=rows))
    date_parts_df = fact_df.select("sample_year", "sample_month", "sample_week")
    assert to_sorted_rows(date_parts_df) == [
        (2021, 1, 53),
        (2024, 6, 26),
        (2024, 12, 1),
    ]


def test_week_percentile_rounds_half_to_even(spark):
    schema = (
        "nuts2_name string, water_type_status_code string, sample_week int,"
        " n_samples bigint, bloom_events bigint, bacteria_fails bigint"
    )
    weeks = {"lake": (22, 27), "sea": (23, 28)}
    counts_df = create_literal_df(
        spark,
        schema,
        [
            ("East", water_type, week, 1, 0, 0)
            for water_type in weeks
            for week in weeks[water_type]
        ],
    )
    assert to_sorted_rows(build_season_bounds(counts_df)) == [
        ("East", "lake", 22, 27, 2),
        ("East", "sea", 24, 29, 2),
    ]
