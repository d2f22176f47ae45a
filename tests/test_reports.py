"""Tests for the analytics and audit reports, using small hand-computed datasets."""

from datetime import date

from tests.support import (
    utc_timestamp,
    municipality,
    profile,
    response,
    to_sorted_rows,
    sample,
    write_tables,
)
from tidemark.analytics.advisories import advisory_response_times
from tidemark.analytics.directive import check_sampling_plans, sampling_plan_compliance
from tidemark.analytics.episodes import bloom_episodes
from tidemark.audits.marts import reconcile_marts
from tidemark.audits.verdicts import verdict_count_check
from tidemark.operators.relational import create_literal_df
from tidemark.plans.dimension import read_sites, read_sites_with_geography
from tidemark.plans.fact import read_fact

BLOOM, NO_BLOOM, NO_ALGAE_DATA = 3, 4, 5
PASS, WARNING, FAIL = 1, 2, 3


def test_response_time_uses_first_matching_advisory(spark, tmp_path):
    def make_advisory(type_id: int, start_day: int, end_day: int | None) -> dict:
        starts_at, ends_at = (
            day and f"2025-07-{day:02d}T00:00:00Z" for day in (start_day, end_day)
        )
        return {"typeId": type_id, "startsAt": starts_at, "endsAt": ends_at}

    advisories = [
        make_advisory(2, 1, 10),
        make_advisory(2, 2, 3),
        make_advisory(2, 11, 11),
        make_advisory(3, 12, 13),
        make_advisory(1, 6, None),
    ]
    listing = response(
        "2025-07-16",
        None,
        {"waters": [{"bathingWater": {"id": "A"}, "advisories": advisories}]},
    )
    samples = [sample("A", f"2025-07-{day}", BLOOM) for day in ("01", "10", "13")]
    samples += [
        sample("A", "2025-07-05", BLOOM, FAIL),
        sample("B", "2025-07-05", BLOOM),
    ]
    delays_df = advisory_response_times(
        spark, write_tables(tmp_path, listing_responses=[listing], raw_results=samples)
    )
    assert to_sorted_rows(
        delays_df.select("id", "taken_at", "finding", "hours_to_advisory")
    ) == [
        ("A", utc_timestamp("2025-07-01"), "bloom", 0),
        ("A", utc_timestamp("2025-07-05"), "bacteria_fail", 24),
        ("A", utc_timestamp("2025-07-05"), "bloom", 0),
        ("A", utc_timestamp("2025-07-10"), "bloom", 48),
        ("A", utc_timestamp("2025-07-13"), "bloom", None),
        ("B", utc_timestamp("2025-07-05"), "bloom", None),
    ]


def test_sampling_plan_is_non_compliant_if_any_rule_fails(spark, tmp_path):
    days_by_site = {
        "kept": ["05-21", "06-21", "07-22", "07-23"],
        "late start": ["05-20", "06-21", "07-01", "07-15", "08-01"],
        "long gap": ["06-20", "06-21", "07-23", "08-20"],
        "too few": ["06-10", "07-05", "07-05T12:00", "08-01", "08-21"],
        "unsampled": [],
    }
    data_dir = write_tables(
        tmp_path,
        raw_profiles=[
            profile(site, bathing_water__eu_type=True) for site in days_by_site
        ]
        + [profile("not designated")],
        raw_results=[
            sample(site, f"2024-{day}")
            for site in days_by_site
            for day in days_by_site[site]
        ],
    )
    compliance_df = sampling_plan_compliance(spark, data_dir, date(2025, 1, 1)).where(
        "sample_year = 2024"
    )
    assert to_sorted_rows(compliance_df.drop("sample_year")) == [
        ("kept", True, 4, 31, True),
        ("late start", False, 4, 19, False),
        ("long gap", True, 4, 32, False),
        ("too few", True, 3, 27, False),
        ("unsampled", False, 0, 60, False),
    ]
    fact_df = read_fact(spark, data_dir)
    sites_df = read_sites(spark, data_dir)
    short_season_df = check_sampling_plans(
        fact_df, sites_df, range(2024, 2025), season_days=56
    )
    assert to_sorted_rows(short_season_df.where("compliant").select("id")) == [
        ("kept",),
        ("too few",),
    ]


def test_count_at_detection_limit_allows_multiple_verdicts(spark, tmp_path):
    readings = [
        (PASS, None, 100),
        (PASS, None, 101),
        (PASS, "<", 500),
        (PASS, ">", 100),
        (PASS, None, -1),
    ]
    readings += [
        (WARNING, None, 100),
        (WARNING, ">", 1000),
        (FAIL, None, 1000),
        (FAIL, ">", 10),
        (FAIL, None, None),
    ]
    samples = [
        sample(
            "A",
            "2024-07-01",
            ecoli=verdict,
            escherichia_coli_prefix=prefix,
            escherichia_coli_count=count,
        )
        for verdict, prefix, count in readings
    ]
    audit_df = verdict_count_check(spark, write_tables(tmp_path, raw_results=samples))
    assert [row[2:] for row in to_sorted_rows(audit_df)] == [
        ("fail", 2, 0, 1),
        ("pass", 4, 2, 0),
        ("warning", 2, 1, 1),
    ]


def test_reconciliation_classifies_each_sample_once_despite_mart_duplicates(
    spark, tmp_path
):
    profiles = [
        profile("twice", "Habo"),
        profile("twice", "Habo"),
        profile("twice", "Atlantis"),
    ]
    profiles += [
        profile("unmapped", "Atlantis"),
        profile("untyped", "Habo", water_type=9),
    ]
    samples = [
        sample(site, "2024-07-01")
        for site in ("twice", "unmapped", "untyped", "unknown")
    ]
    samples += [
        sample("twice", "2024-01-10"),
        sample("twice", "2024-07-01", NO_ALGAE_DATA),
    ]
    master_rows = [municipality("Habo", "East")]
    data_dir = write_tables(
        tmp_path,
        municipality_master=master_rows,
        raw_profiles=profiles,
        raw_results=samples,
    )
    schema = "nuts2_name string, water_type_status_code string, effective_start_week int, effective_end_week int"
    bounds_df = create_literal_df(spark, schema, [("East", "lake", 22, 35)])
    reconciled_df = reconcile_marts(
        read_fact(spark, data_dir),
        read_sites_with_geography(spark, data_dir),
        bounds_df,
    )
    assert to_sorted_rows(
        reconciled_df.where("mart = 'bloom'").select("fate", "n_samples", "n_in_mart")
    ) == [
        ("counted", 1, 2),
        ("no_current_site", 1, 0),
        ("no_data", 1, 0),
        ("no_region", 1, 0),
        ("no_water_type", 1, 0),
        ("out_of_season", 1, 0),
    ]


def test_bloom_episode_ends_only_on_bloom_free_day_or_year_boundary(spark, tmp_path):
    readings = [
        ("07-01", BLOOM),
        ("07-05", NO_ALGAE_DATA),
        ("07-09", BLOOM),
        ("07-09T15:00", NO_BLOOM),
    ]
    readings += [("07-12", NO_BLOOM), ("07-20", NO_BLOOM), ("12-31", BLOOM)]
    samples = [sample("A", f"2024-{day}", algal) for day, algal in readings] + [
        sample("A", "2025-01-01", BLOOM)
    ]
    assert [
        row[1:]
        for row in to_sorted_rows(
            bloom_episodes(spark, write_tables(tmp_path, raw_results=samples))
        )
    ] == [
        (date(2024, 7, 1), date(2024, 7, 9), 2, date(2024, 7, 12)),
        (date(2024, 12, 31), date(2024, 12, 31), 1, None),
        (date(2025, 1, 1), date(2025, 1, 1), 1, None),
    ]
