"""Test history merges, high-water marks, upserts and the archive against sequential replays and interrupted runs."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    land,
    profile,
    response,
    to_sorted_rows,
    sample,
    write_tables,
)
from tidemark.audits.loads import cursor_lost_results
from tidemark.functions.times import micros_to_datetime
from tidemark.jobs import histories, results
from tidemark.jobs.common import REJECTED
from tidemark.jobs.forecasts import FORECASTS, forecasts_replace_load
from tidemark.jobs.histories import PROFILES, WATERS
from tidemark.operators.cursor import advance_high_water_marks, filter_new_records
from tidemark.operators.evolution import RAW_VALUES_COLUMN
from tidemark.operators.history import MAX_LOADS_PER_MERGE, merge_snapshots
from tidemark.operators.nested import NameCollision
from tidemark.operators.relational import create_literal_df
from tidemark.sources.tables import read_table
from tidemark.warehouse import Warehouse

DAY = timedelta(days=1)
START = utc_timestamp("2025-01-01")


def test_batch_snapshot_merge_matches_sequential_merges(spark):
    rng = random.Random(0)
    load_timestamps = [START + DAY * day for day in range(1, MAX_LOADS_PER_MERGE + 1)]
    existing_rows = [
        (key, value) for key in "abcd" for value in rng.choices(["x", "", None], k=2)
    ]
    versions = [[*row, START, None] for row in existing_rows]
    records, missing_responses = [], []
    for load_ts in load_timestamps:
        skipped_keys = {key for key in "abcdef" if rng.random() < 0.3}
        fetched_keys = [key for key in "abcdef" if key not in skipped_keys]
        snapshot = [
            (key, v)
            for key in fetched_keys
            for v in rng.choices(["x", "x", "", None], k=rng.randint(0, 3))
        ]
        records += [(*row, load_ts) for row in snapshot]
        missing_responses += [(key, load_ts) for key in skipped_keys]
        open_versions = [version for version in versions if version[3] is None]
        for version in open_versions:
            if version[0] not in skipped_keys and tuple(version[:2]) not in snapshot:
                version[3] = load_ts
        versions += [
            [*row, load_ts, None]
            for row in set(snapshot) - {tuple(v[:2]) for v in open_versions}
        ]

    history_schema = "k string, v string, _row_id string, _load_id string, _valid_from timestamp, _valid_to timestamp"
    merged_df = merge_snapshots(
        create_literal_df(
            spark,
            history_schema,
            [(*row, "old", "old", START, None) for row in existing_rows],
        ),
        create_literal_df(spark, "k string, v string, load_ts timestamp", records),
        ["k", "v"],
        load_timestamps,
        create_literal_df(spark, "k string, load_ts timestamp", missing_responses),
    )
    expected_df = create_literal_df(
        spark,
        "k string, v string, _valid_from timestamp, _valid_to timestamp",
        versions,
    )
    assert_tables_equal(merged_df.select(expected_df.columns), expected_df)


def test_batch_high_water_mark_filter_matches_sequential_loads(spark):
    rng = random.Random(0)
    existing_rows, records, expected_rows = [(f"{START}a", START)], [], []
    for load_index in range(40):
        load_ts = START + DAY * (100 + load_index)
        times = [
            START + DAY * rng.randint(load_index // 4 - 2, load_index // 4)
            for _ in range(rng.randint(0, 8))
        ]
        batch = [(f"{time}{rng.choice('abc')}", time) for time in times]
        high_water_mark = max(time for _, time in existing_rows)
        new_records = [
            record
            for record in batch
            if record[1] > high_water_mark
            or (record[1] == high_water_mark and record not in existing_rows)
        ]
        existing_rows += new_records
        records += [(*record, load_ts) for record in batch]
        expected_rows += [(*record, load_ts) for record in new_records]

    schema = "_row_id string, time timestamp, load_ts timestamp"
    incoming_df = create_literal_df(spark, schema, records)
    high_water_marks = advance_high_water_marks(
        incoming_df, "time", int(START.timestamp()) * 10**6
    )
    filtered_df = filter_new_records(
        incoming_df,
        "time",
        high_water_marks,
        create_literal_df(spark, "_row_id string", [existing_rows[0][:1]]),
    )
    assert_tables_equal(
        filtered_df.select(incoming_df.columns),
        create_literal_df(spark, schema, expected_rows),
    )
    assert micros_to_datetime(high_water_marks.final) == max(
        time for _, time in existing_rows
    )


def test_reverted_content_creates_new_version_and_reuses_child_rows(
    spark, tmp_path, location
):
    def make_response(load_date: str, site: str, class_id: int | None) -> dict:
        classifications = (
            [{"year": 2024, "qualityClassId": class_id}] if class_id else None
        )
        water = {"name": f"Beach {site}", "waterTypeId": 3}
        return response(
            load_date,
            site,
            {
                "bathingWater": water,
                "lastFourClassifications": classifications,
                "summary": load_date,
            },
        )

    data_dir = write_tables(
        tmp_path / "data",
        raw_profiles=[profile("still", _row_id="kept", _load_id="first")],
    )
    for load_date, class_id in [
        ("2025-07-20", 1),
        ("2025-07-27", 2),
        ("2025-08-03", 1),
    ]:
        land(
            data_dir,
            "profile_responses",
            [
                make_response(load_date, "moving", class_id),
                make_response(load_date, "still", None),
            ],
        )
        histories.profiles_history_load(spark, data_dir, location)

    warehouse = Warehouse(spark, location)
    versions_df = PROFILES.versions(warehouse).select(
        "_waters_id", "_load_id", "_row_id", "_valid_to"
    )
    first, second, third, unchanged = to_sorted_rows(versions_df)
    assert unchanged == ("still", "first", "kept", None)
    assert [first[1], second[1], third[1]] == [
        "20250720T000000Z",
        "20250727T000000Z",
        "20250803T000000Z",
    ]
    assert first[2] == third[2] != second[2]
    assert to_sorted_rows(PROFILES.children(warehouse)) == sorted(
        [(first[2], 0, 2024, 1), (second[2], 0, 2024, 2)]
    )


def test_listing_with_record_missing_its_id_is_rejected_and_logged(
    spark, tmp_path, location, caplog
):
    site = {
        "bathingWater": {"id": "A"},
        "advisories": [{"typeId": 2, "description": "Algae"}],
    }
    listings = [
        response("2025-07-16", None, {"waters": [site]}),
        response("2025-07-17", None, {"waters": [{}]}),
    ]
    data_dir = write_tables(tmp_path / "data", listing_responses=listings)
    history_df = histories.waters_history_load(spark, data_dir, location)
    assert to_sorted_rows(history_df) == [
        ("A", None, 1, utc_timestamp("2025-07-16"), None)
    ]
    assert "Refused the listing of 2025-07-17" in caplog.text
    warehouse = Warehouse(spark, location)
    assert to_sorted_rows(warehouse.read(REJECTED).select("load_ts", "reason")) == [
        (utc_timestamp("2025-07-17"), "no_object")
    ]
    assert to_sorted_rows(WATERS.children(warehouse).drop("_parent_id")) == [
        (0, 2, None, None, "Algae")
    ]


def test_invalid_results_are_written_to_rejected_table(spark, tmp_path, location):
    responses = [
        response("2025-07-16", "A", {"results": [{"takenAt": "unknown"}]}),
        response("2025-07-16", "B", "", 503),
    ]
    results.results_incremental_load(
        spark, write_tables(tmp_path / "data", result_responses=responses * 2), location
    )
    rejected_df = (
        Warehouse(spark, location)
        .read(REJECTED)
        .select("_waters_id", "status", "reason", "detail")
    )
    assert to_sorted_rows(rejected_df) == [
        ("A", 200, "no_sampling_time", "unknown"),
        ("B", 503, "failed_response", None),
    ]


def test_later_loads_deduplicate_at_high_water_mark_without_reading_stored_results(
    spark, tmp_path, location, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data", raw_results=[sample("A", "2025-07-12", 4, None, None)]
    )

    def run_load(load_date: str, *algal_ids: int) -> None:
        body = {
            "results": [
                {"takenAt": "2025-07-12T00:00:00Z", "algalId": algal_id}
                for algal_id in algal_ids
            ]
        }
        land(data_dir, "result_responses", [response(load_date, "A", body)])
        results.update_results(Warehouse(spark, location), data_dir)

    run_load("2025-07-16", 3)
    with monkeypatch.context() as patch:
        patch.delattr(results, "stored_results")
        run_load("2025-07-17")
        run_load("2025-07-18", 3, 4, 5)
    appended_df = results.read_appended_results(Warehouse(spark, location)).select(
        "algal_id", "load_ts"
    )
    assert to_sorted_rows(appended_df) == [
        (3, utc_timestamp("2025-07-16")),
        (5, utc_timestamp("2025-07-18")),
    ]


@pytest.mark.parametrize("loads_per_commit", [1, 2, 32, 40])
def test_upsert_action_does_not_depend_on_batch_size(
    spark, tmp_path, warehouse, loads_per_commit
):
    def make_response(day: int, site: str, algal_id: int) -> dict:
        body = {"results": [{"takenAt": "2024-07-01T00:00:00Z", "algalId": algal_id}]}
        return response(f"{START + DAY * day:%F}", site, body)

    last_day = max(2, min(loads_per_commit, 32))
    responses = [
        make_response(day, site, 3)
        for day in range(last_day)
        for site in ("new", "back", "changed")
    ]
    responses += [make_response(last_day, "new", 5), make_response(last_day, "back", 4)]
    existing_rows = [
        sample(site, "2024-07-01", 4, None, None)
        for site in ("back", "changed", "untouched")
    ]
    data_dir = write_tables(
        tmp_path / "data", raw_results=existing_rows, result_responses=responses
    )
    responses_df = read_table(spark, data_dir, "result_responses")
    initial_df = read_table(spark, data_dir, "raw_results")
    latest_df = results.upsert_results(
        warehouse, responses_df, initial_df, loads_per_commit
    )
    assert to_sorted_rows(latest_df.select("_waters_id", "algal_id", "action")) == [
        ("back", 4, "unchanged"),
        ("changed", 3, "updated"),
        ("new", 5, "inserted"),
        ("untouched", 4, "unchanged"),
    ]


def test_upsert_keeps_rows_with_null_keys_and_never_matches_them(spark, tmp_path):
    existing_rows = [sample(None, "2025-07-01", algal) for algal in (1, 2)]
    existing_rows += [
        sample("A", "2025-07-01", algal) | {"taken_at": None} for algal in (3, 4)
    ]
    existing_rows += [
        sample("A", "2024-07-01", 5),
        sample("A", "2024-07-01", 6, _load_id=None),
        sample("A", "2025-07-01", 7),
    ]
    body = {
        "results": [
            {"takenAt": "2025-07-01T00:00:00Z", "algalId": 8},
            {"algalId": 9},
            None,
        ]
    }
    responses = [response("2025-07-16", site, body) for site in (None, "A")]
    data_dir = write_tables(
        tmp_path / "data", raw_results=existing_rows * 2, result_responses=responses * 2
    )
    latest_df = results.results_late_upsert(spark, data_dir)
    assert to_sorted_rows(
        latest_df.select("_waters_id", "taken_at", "algal_id", "action")
    ) == [
        (None, utc_timestamp("2025-07-01"), 2, "unchanged"),
        (None, utc_timestamp("2025-07-01"), 8, "inserted"),
        ("A", None, 4, "unchanged"),
        ("A", utc_timestamp("2024-07-01"), 5, "unchanged"),
        ("A", utc_timestamp("2025-07-01"), 8, "updated"),
    ]


def test_upserting_empty_loads_leaves_table_empty(spark, tmp_path, location):
    data_dir = write_tables(tmp_path / "data")
    for load_date in ("2025-07-16", "2025-07-17"):
        land(data_dir, "result_responses", [response(load_date, "A", {"results": []})])
        assert (
            to_sorted_rows(results.results_late_upsert(spark, data_dir, location)) == []
        )


def test_upsert_rewrites_only_affected_year_partitions(
    spark, tmp_path, location, stop_at_commit
):
    data_dir = write_tables(
        tmp_path / "data",
        raw_results=[sample("A", "2020-07-01"), sample("A", "2025-07-01")],
    )
    before_df = results.results_late_upsert(spark, data_dir, location)
    correction = {"results": [{"takenAt": "2025-07-01T00:00:00Z", "algalId": 3}]}
    land(data_dir, "result_responses", [response("2025-07-16", "A", correction)])
    with stop_at_commit(1):
        results.results_late_upsert(spark, data_dir, location)
    assert_tables_equal(results.latest_results(Warehouse(spark, location)), before_df)

    after_df = results.results_late_upsert(spark, data_dir, location)
    values_df = after_df.select("algal_id", "escherichia_coli_assess_id", "action")
    assert to_sorted_rows(values_df) == [(3, None, "updated"), (4, 1, "unchanged")]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    land(data_dir, "result_responses", [response("2025-07-17", "A", correction)])
    assert_tables_equal(
        results.results_late_upsert(spark, data_dir, location), after_df
    )


def test_archive_preserves_existing_values_when_types_widen(spark, tmp_path, location):
    data_dir = write_tables(tmp_path / "data")

    def archive_and_get_dtypes(load_date: str, *records: dict) -> dict[str, str]:
        land(
            data_dir,
            "result_responses",
            [response(load_date, "A", {"results": records})],
        )
        results.results_evolving_append(spark, data_dir, location)
        return dict(Warehouse(spark, location).read(results.ARCHIVE).dtypes[5:])

    assert archive_and_get_dtypes("2025-07-01", {"labCode": 12, "salinity": 4}) == {
        "lab_code": "bigint",
        "salinity": "bigint",
    }
    archive_and_get_dtypes(
        "2025-07-02",
        {"salinity": 4.5, "analysedAt": "2025-07-02T02:00:00+02:00"},
        {"salinity": 5},
    )
    dtypes = archive_and_get_dtypes(
        "2025-07-03", {"labCode": "L7", "probe.id": {"n": [1]}}
    )
    assert dtypes == {
        "lab_code": "string",
        "salinity": "double",
        "analysed_at": "timestamp",
        "probe.id": "string",
    }
    assert [
        row[4:]
        for row in to_sorted_rows(
            Warehouse(spark, location).read(results.ARCHIVE).drop(RAW_VALUES_COLUMN)
        )
    ] == [
        ("12", 4.0, None, None),
        (None, 4.5, utc_timestamp("2025-07-02"), None),
        (None, 5.0, None, None),
        ("L7", None, None, '{"n":[1]}'),
    ]
    with pytest.raises(NameCollision):
        archive_and_get_dtypes("2025-07-04", {"labCode": 1}, {"lab_code": 2})


def test_forecasts_are_overwritten_even_by_an_empty_load(
    spark, tmp_path, location, stop_at_commit
):
    forecast = response(
        "2025-07-16", "A", {"forecasts": [{"validAt": "noon", "windSpeed": 3}]}
    )
    data_dir = write_tables(tmp_path / "data", forecast_responses=[forecast])
    expected_rows = [("A", utc_timestamp("2025-07-16"), None, None, 3.0)]
    assert (
        to_sorted_rows(forecasts_replace_load(spark, data_dir, location))
        == expected_rows
    )
    land(data_dir, "forecast_responses", [response("2025-07-17", "A", None, None)])
    with stop_at_commit(1):
        forecasts_replace_load(spark, data_dir, location)
    assert to_sorted_rows(Warehouse(spark, location).read(FORECASTS)) == expected_rows
    assert to_sorted_rows(forecasts_replace_load(spark, data_dir, location)) == []


def test_widening_to_string_preserves_source_formatting(spark, tmp_path, location):
    numbers = ["9007199254740993", "12345678.5", "0.0005"]
    timestamp = "2025-07-02T02:00:00+02:00"
    records_json = ", ".join(
        f'{{"labCode": {number}, "seenAt": "{timestamp}"}}' for number in numbers
    )
    responses = [response("2025-07-01", "A", f'{{"results": [{records_json}]}}')]
    responses += [
        response("2025-07-02", "A", {"results": [{"labCode": "L7", "seenAt": "soon"}]})
    ]
    archive_df = results.results_evolving_append(
        spark, write_tables(tmp_path / "data", result_responses=responses), location
    )
    assert [row[4] for row in to_sorted_rows(archive_df)] == [*numbers, "L7"]
    assert to_sorted_rows(
        Warehouse(spark, location).read(results.ARCHIVE).select("seen_at")
    ) == [(timestamp,)] * 3 + [("soon",)]


def test_archive_handles_records_with_thousands_of_fields(spark, tmp_path, location):
    record = {f"f{i}": i for i in range(5_000)} | {"labCode": 12}
    data_dir = write_tables(
        tmp_path / "data",
        result_responses=[response("2025-07-01", "A", {"results": [record]})],
    )
    assert to_sorted_rows(
        results.results_evolving_append(spark, data_dir, location).select("lab_code")
    ) == [("12",)]
    archive_df = Warehouse(spark, location).read(results.ARCHIVE)
    assert len(archive_df.columns) == 5 + len(record) and to_sorted_rows(
        archive_df.select("f0", "f4999")
    ) == [(0, 4999)]


@pytest.mark.parametrize("loads_per_commit", [1, 32])
def test_fields_over_column_limit_are_preserved_regardless_of_batch_size(
    spark, tmp_path, warehouse, loads_per_commit
):
    responses = [
        response(
            "2025-07-01", "A", {"results": [{"a": 1, "b": 2, "it's ${x}": 3}, {"b": 4}]}
        )
    ]
    responses += [response("2025-07-02", "A", {"results": [{"c": 5}]})]
    responses_df = read_table(
        spark,
        write_tables(tmp_path / "data", result_responses=responses),
        "result_responses",
    )
    results.archive_results(
        warehouse, responses_df, loads_per_commit, columns_per_load=1
    )
    assert [row[4:] for row in to_sorted_rows(warehouse.read(results.ARCHIVE))] == [
        ([("KEY a", "1"), ("KEY it's ${x}", "3")], 2, None),
        ([], 4, None),
        ([], None, 5),
    ]


def test_sentinel_timestamps_do_not_fail_incremental_load(
    spark, tmp_path, location, caplog
):
    times = [
        "9999-12-31T23:59:59Z",
        "9999-12-31T23:59:59-12:00",
        "0000-01-01T00:00:00+12:00",
    ]
    body = {"results": [{"takenAt": time} for time in times]}
    data_dir = write_tables(tmp_path / "data")
    for load_date in ("2025-07-16", "2025-07-17"):
        land(data_dir, "result_responses", [response(load_date, "A", body)])
        appended_df = results.results_incremental_load(spark, data_dir, location)
        assert to_sorted_rows(appended_df.select(F.unix_seconds("taken_at"))) == [
            (253_402_300_799,),
            (253_402_343_999,),
        ]
    assert "A sample from the future" in caplog.text
    assert to_sorted_rows(cursor_lost_results(spark, data_dir).select("reason")) == [
        ("before_start",)
    ]


def test_late_arriving_responses_are_loaded_or_rejected(spark, tmp_path, location):
    def make_response(load_date: str, site: str, algal_id: int) -> dict:
        body = {
            "results": [{"takenAt": "2025-07-01T00:00:00Z", "algalId": algal_id}],
            "forecasts": [{}],
        }
        return response(load_date, site, body)

    data_dir = write_tables(tmp_path / "data")
    jobs = [
        results.results_late_upsert,
        results.results_evolving_append,
        forecasts_replace_load,
    ]
    jobs += [results.results_incremental_load, histories.profiles_history_load]
    on_time_response = make_response("2025-07-17", "A", 4)
    for batch in (
        [on_time_response],
        [
            on_time_response,
            make_response("2025-07-16", "A", 3),
            make_response("2025-07-17", "B", 5),
        ],
        [],
    ):
        for table in ("result_responses", "profile_responses", "forecast_responses"):
            land(data_dir, table, batch)
        upserted_df, *other_dfs = (job(spark, data_dir, location) for job in jobs)
    assert to_sorted_rows(upserted_df.select("_waters_id", "algal_id")) == [
        ("A", 4),
        ("B", 5),
    ]
    assert [df.count() for df in other_dfs] == [3, 2, 1, 1]
    assert to_sorted_rows(
        Warehouse(spark, location)
        .read(REJECTED)
        .select("target", "_waters_id", "reason")
    ) == [
        (table, site, "late_response")
        for table in ("raw.profiles", "raw.results")
        for site in "AB"
    ]
