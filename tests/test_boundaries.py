"""Test ties, nulls and boundary conditions in the reports, using synthetic data and hand-computed expected results."""

from datetime import date

import pytest

from tests.support import (
    utc_timestamp,
    municipality,
    profile,
    response,
    to_sorted_rows,
    sample,
    write_tables,
)
from tidemark.analytics import advisories, counts
from tidemark.analytics.directive import directive_quality_classes
from tidemark.analytics.episodes import fail_recovery_times
from tidemark.analytics.forecasts import forecast_accuracy
from tidemark.analytics.years import weekly_rate_anomalies
from tidemark.audits.loads import cursor_lost_results, load_completeness_check
from tidemark.audits.profiles import profile_change_log, samples_point_in_time

BLOOM, NO_BLOOM, NO_ALGAE_DATA = 3, 4, 5
NO_DATA, PASS, WARNING, FAIL = 0, 1, 2, 3
HABO_MUNICIPALITIES = [municipality("Habo", "East")]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns the selected columns as sorted rows."""
    return lambda query, columns, **tables: to_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))[columns.split()]
    )


def july_timestamp(day: int | str | None):
    return f"2025-07-{day:02d}T00:00:00Z" if isinstance(day, int) else day


def listing(load_ts: str, **sites: list[tuple]) -> dict:
    """Build a listing response from each site's advisories, given as (type_id, start, end) tuples."""

    def build_record(site: str) -> dict:
        site_advisories = [
            {
                "typeId": type_id,
                "startsAt": july_timestamp(start),
                "endsAt": july_timestamp(end),
            }
            for type_id, start, end in sites[site]
        ]
        return {"bathingWater": {"id": site}, "advisories": site_advisories}

    return response(load_ts, None, {"waters": [build_record(site) for site in sites]})


def version(row_id: str, valid_from: str, valid_to: str | None, **fields) -> dict:
    return profile(
        "A",
        _row_id=row_id,
        _valid_from=utc_timestamp(valid_from),
        _valid_to=valid_to and utc_timestamp(valid_to),
        **fields,
    )


def counted(
    site: str, taken_at: str, ecoli: int | None, enterococci: int | None = 1
) -> dict:
    return sample(
        site,
        taken_at,
        escherichia_coli_count=ecoli,
        intestinal_enterococci_count=enterococci,
    )


def test_samples_and_advisories_use_same_as_of_date(report):
    sites = {
        "lifted_later": [(2, 9, 20)],
        "begun_later": [(2, 14, None)],
        "lifted": [(2, 9, 13)],
        "clean_later": [],
    }
    samples = [sample(site, "2025-07-08", BLOOM) for site in sites]
    samples += [
        sample("clean_later", "2025-07-14"),
        sample("bad_later", "2025-07-14", BLOOM),
    ]
    samples += [
        sample("cleared", "2025-07-08", BLOOM),
        sample("cleared", "2025-07-13T23:59"),
    ]
    assert report(
        lambda spark, data_dir: advisories.unsafe_sites_without_advisory(
            spark, data_dir, date(2025, 7, 13)
        ),
        "id",
        listing_responses=[
            listing("2025-07-27", **sites),
            listing("2025-08-10", lifted_later=[]),
        ],
        raw_results=samples,
        raw_profiles=[profile(site) for site in (*sites, "bad_later", "cleared")],
    ) == [("begun_later",), ("clean_later",), ("lifted",)]


def test_response_time_ignores_advisory_after_clean_sample(report):
    follow_ups = {
        "clean": [NO_BLOOM],
        "disputed": [NO_BLOOM, BLOOM],
        "untested": [NO_ALGAE_DATA],
    }
    samples = [sample(site, "2025-07-01", BLOOM, _row_id=site) for site in follow_ups]
    samples += [
        sample(site, "2025-07-03", algal_id)
        for site, algal_ids in follow_ups.items()
        for algal_id in algal_ids
    ]
    listing_response = listing(
        "2025-07-16", **dict.fromkeys(follow_ups, [(2, 3, None)])
    )
    response_times = report(
        advisories.advisory_response_times,
        "id hours_to_advisory",
        listing_responses=[listing_response],
        raw_results=samples,
    )
    assert response_times == [
        ("clean", None),
        ("disputed", 0),
        ("disputed", 48),
        ("untested", 48),
    ]


def test_current_advisories_use_half_open_interval(report):
    latest_listing = listing(
        "2025-07-20",
        A=[(1, 20, None), (1, 20, None), (2, 1, 20), (3, None, None)],
        B=[(None, 1, "soon")],
    )
    assert report(
        advisories.current_advisories,
        "id type_id ends_at region",
        listing_responses=[listing("2025-07-16", C=[(1, 1, None)]), latest_listing],
        raw_profiles=[profile("A", "Habo"), profile("A", "Atlantis")],
        municipality_master=HABO_MUNICIPALITIES,
    ) == [("A", 1, None, None), ("A", 1, None, "East"), ("B", None, None, None)]


def test_advisory_coverage_includes_start_and_excludes_latest_reported_end(report):
    listings = [listing("2025-07-16", A=[(1, 1, 30), (None, 5, None), (2, 9, 2)])]
    listings += [listing("2025-07-20", A=[(1, 1, 10), (1, 1, 4), (1, 1, None)])]
    samples = [sample("A", "2025-07-01", BLOOM), sample("A", "2025-07-10", ecoli=FAIL)]
    samples += [sample("A", "2025-07-05")] * 2
    assert report(
        advisories.samples_under_advisory,
        "type_id ends_at n_samples n_blooms n_fails",
        listing_responses=listings,
        raw_results=samples,
    ) == [
        (None, None, 3, 0, 1),
        (1, utc_timestamp("2025-07-10"), 3, 1, 0),
        (2, utc_timestamp("2025-07-02"), 0, 0, 0),
    ]


def test_quality_class_has_inclusive_threshold_and_requires_sixteen_samples(report):
    ecoli_by_site = {"lake": 500, "sea": 500, "over": 1001, "few": 0}
    samples = [
        counted(site, "2021-01-01", ecoli)
        for site, ecoli in ecoli_by_site.items()
        for _ in range(15)
    ]
    samples += [
        counted(site, "2024-12-31T23:59", ecoli_by_site[site])
        for site in ("lake", "sea", "over")
    ]
    samples += [
        counted("few", "2020-12-31", 1),
        counted("few", "2025-01-01", 1),
        counted("few", "2023-07-01", 1, None),
    ]
    profiles = [
        profile(site, water_type=1 if site == "sea" else 3) for site in ecoli_by_site
    ]
    assert report(
        directive_quality_classes,
        "id n_samples computed_class",
        raw_results=samples,
        raw_profiles=profiles,
    ) == [
        ("few", 15, "insufficient_data"),
        ("lake", 16, "excellent"),
        ("over", 16, "poor"),
        ("sea", 16, "good"),
    ]


def test_reports_results_skipped_by_watermark_with_reason(report):
    def build_response(load_ts: str, *records: tuple) -> dict:
        return response(
            load_ts,
            "A",
            {
                "results": [
                    {"takenAt": july_timestamp(day), "algalId": algal_id}
                    for day, algal_id in records
                ]
            },
        )

    first_response = build_response(
        "2025-07-16",
        (5, 4),
        (5, None),
        (7, 4),
        (10, 3),
        (12, 4),
        ("1999-12-31T23:59:59Z", 4),
        (None, 4),
    )
    assert report(
        cursor_lost_results,
        "taken_at algal_id first_load_ts reason",
        raw_results=[
            sample("A", f"2025-07-{day}", 4, None, None) for day in ("05", "10")
        ],
        result_responses=[
            first_response,
            build_response("2025-07-20", (7, 4), (10, 3), (10, 5), (11, 4), (12, 3)),
        ],
    ) == [
        (
            utc_timestamp("1999-12-31T23:59:59"),
            4,
            utc_timestamp("2025-07-16"),
            "before_start",
        ),
        (utc_timestamp("2025-07-05"), None, utc_timestamp("2025-07-16"), "correction"),
        (utc_timestamp("2025-07-07"), 4, utc_timestamp("2025-07-16"), "late"),
        (utc_timestamp("2025-07-10"), 5, utc_timestamp("2025-07-20"), "correction"),
        (utc_timestamp("2025-07-11"), 4, utc_timestamp("2025-07-20"), "late"),
    ]


def test_point_in_time_join_handles_overlaps_gaps_and_ties(report):
    versions = [
        version("a", "2022-01-01", "2022-06-01"),
        version("b", "2022-01-01", "2022-03-01"),
    ]
    versions += [
        version("A", "2022-04-01", "2022-05-01"),
        version("d", "2023-01-01", None),
    ]
    expected = {
        "2021-12-31": ("earliest", "b"),
        "2022-01-01": ("valid", "b"),
        "2022-03-01": ("valid", "a"),
        "2022-04-01": ("valid", "A"),
        "2022-05-01": ("valid", "a"),
        "2022-06-01": ("none", None),
        "2030-01-01": ("valid", "d"),
    }
    samples = [sample("A", day) for day in expected] + [sample("unknown", "2031-01-01")]
    matched = report(
        samples_point_in_time,
        "taken_at match_kind profile_row_id",
        raw_results=samples,
        raw_profiles=versions,
    )
    assert [row[1:] for row in matched] == [*expected.values(), ("none", None)]


def test_change_log_compares_consecutive_versions_by_valid_from_then_row_id(report):
    versions = [
        version("b", "2022-01-01", None, algae=False),
        version("a", "2022-01-01", "2022-02-01"),
    ]
    versions += [version("c", "2024-01-01", None, algae=False, municipality="")]
    entries = [(1, 2023, None), (0, 2024, 1)]
    classifications = [
        dict(_parent_id="c", _list_idx=index, year=year, quality_class_id=class_id)
        for index, year, class_id in entries
    ]
    assert report(
        profile_change_log,
        "_row_id field old_value new_value",
        raw_profiles=versions,
        raw_classifications=classifications,
    ) == [
        ("b", "algae", None, "false"),
        ("c", "bathing_water__municipality__name", None, ""),
        ("c", "classifications", None, "2024:1,2023:"),
    ]


def test_fail_is_cleared_by_warning_but_not_by_pass_tied_with_fail(report):
    assessments = [
        ("01", FAIL),
        ("01", FAIL),
        ("03", PASS),
        ("03", FAIL),
        ("04T12:00", WARNING),
        ("09", FAIL),
    ]
    samples = [
        sample("A", f"2025-07-{day}", ecoli=assessment)
        for day, assessment in assessments
    ]
    samples += [
        sample("A", "2025-07-02", ecoli=NO_DATA, enterococci=None),
        sample("B", "2025-07-10"),
    ]
    recovery_times = report(
        fail_recovery_times, "hours_to_resample hours_to_clear", raw_results=samples
    )
    assert recovery_times == [(None, None), (36, 36), (48, 84), (48, 84)]


def test_rolling_geomean_window_bounds_are_inclusive(report):
    readings = [
        ("07-01", 1000),
        ("07-31", 10),
        ("07-31", 100),
        ("07-31T00:00:00.000001", 1),
        ("07-15", 0),
    ]
    samples = [
        counted("A", f"2025-{time}", count)
        for time, count in [*readings, ("07-16", -1), ("07-17", None)]
    ]
    geomeans = report(
        counts.site_rolling_geomean, "taken_at n_window geomean", raw_results=samples
    )
    assert [(n, round(geomean, 6)) for _, n, geomean in geomeans] == [
        (1, 1000),
        (3, 100),
        (3, 100),
        (3, 10),
    ]


def test_trend_is_median_pairwise_slope_of_yearly_medians(report):
    counts_by_year = {
        2010: [0, 20],
        2011: [10],
        2012: [30, 30, 900],
        2014: [20],
        2020: [50, None, -1],
    }
    samples = [
        counted("A", f"{year}-07-01", count)
        for year, year_counts in counts_by_year.items()
        for count in year_counts
    ]
    samples += [
        counted("four years", f"{year}-07-01", 1 if year > 2010 else -1)
        for year in counts_by_year
    ]
    # The pairwise slopes are -5, 0, 2.5, 2.5, 10/3, 4, 40/9, 5, 10 and 20.
    assert report(
        counts.site_quality_trends,
        "id n_years slope_per_year trend_score",
        raw_results=samples,
    ) == [("A", 5, pytest.approx(11 / 3), 7)]


def test_forecast_accuracy_uses_mean_of_distinct_readings_per_utc_day(report):
    readings = [
        ("17T08:00:00Z", "18"),
        ("17T08:00:00Z", "18.0"),
        ("18T01:00:00+02:00", "20"),
        ("17T09:00:00Z", "41"),
    ]
    forecasts = [
        (17, "40"),
        (17, "40.0"),
        (17, "-2"),
        (17, "-2.1"),
        (17, "17,5"),
        (19, "15"),
        ("noon", "15"),
    ]
    results_body = {
        "results": [
            {"takenAt": f"2025-07-{time}", "waterTemp": water_temp}
            for time, water_temp in readings
        ]
    }
    forecasts_body = {
        "forecasts": [
            {"validAt": july_timestamp(day), "waterTemp": water_temp}
            for day, water_temp in forecasts
        ]
    }
    assert report(
        forecast_accuracy,
        "lead_days n_forecasts mean_forecast mean_observed mean_abs_error rms_error",
        result_responses=[response("2025-07-20", "A", results_body)],
        forecast_responses=[
            response(load_ts, "A", forecasts_body)
            for load_ts in ("2025-07-16T23:59", "2025-07-20")
        ],
    ) == [(-3, 2, 19, 19, 21, 21), (1, 2, 19, 19, 21, 21)]


def test_anomaly_requires_twenty_baseline_samples_from_prior_years(report):
    samples = [sample("A", "2023-07-05")] * 20 + [sample("A", "2023-07-12")] * 19
    samples += [
        sample(site, day, BLOOM)
        for site in "AAAB"
        for day in ("2024-07-03", "2024-07-10")
    ]
    weekly_rows = report(
        weekly_rate_anomalies,
        "indicator sample_year sample_week n_events base_samples expected_events is_anomaly",
        raw_results=samples,
        raw_profiles=[profile("A", "Habo"), profile("B", "Atlantis")],
        municipality_master=HABO_MUNICIPALITIES,
    )
    assert [row[1:] for row in weekly_rows if row[0] == "bloom"] == [
        (2023, 27, 0, 0, 10, False),
        (2023, 28, 0, 0, 9.5, False),
        (2024, 27, 3, 20, pytest.approx(3 / 22), True),
        (2024, 28, 3, 19, pytest.approx(3 / 21), False),
    ]


def test_load_completeness_requires_listing_with_same_load_timestamp(report):
    load_ts, valid_body = "2025-07-16", {}
    results = [
        response(load_ts, site, body)
        for site, body in [("A", valid_body), ("A", "{"), ("B", ""), ("a", valid_body)]
    ]
    assert report(
        load_completeness_check,
        "resource n_listed n_good n_failed n_missing n_unlisted complete",
        listing_responses=[listing(load_ts, A=[], B=[], C=[], **{"": []})] * 2,
        result_responses=results * 2,
        profile_responses=[response(load_ts, site, valid_body) for site in "ABC"],
        forecast_responses=[response("2025-07-17", "A", valid_body)],
    ) == [
        ("forecasts", 0, 0, 0, 0, 1, False),
        ("profiles", 3, 3, 0, 0, 0, True),
        ("results", 3, 1, 1, 1, 1, False),
    ]
