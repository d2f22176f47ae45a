"""Analyses of the bathing advisories published in the site listing."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import timestamp_literal, hours_between
from tidemark.operators.intervals import (
    with_first_covered_time,
    sum_events_in_intervals,
)
from tidemark.operators.relational import explode_variants, top_n_per_group
from tidemark.operators.skew import find_hot_keys
from tidemark.operators.tallies import count_where
from tidemark.plans.fact import (
    DEFAULT_AS_OF,
    explode_findings,
    filter_by_year_range,
    get_latest_findings,
)
from tidemark.plans.source import open_source
from tidemark.scratch import stage, stage_with_metric
from tidemark.sources.listings import extract_listed_advisories
from tidemark.sources.responses import filter_latest_load

# Advisory type IDs that apply to each finding: 1 = bacteria, 2 = algae, 3 = whole season.
ADVISORY_TYPES_BY_FINDING = {"bacteria_fail": (1, 3), "bloom": (2, 3)}


def get_active_advisories(listings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the distinct advisories active at the latest listing load, with their municipality and region."""
    site_attributes = dimension.selectExpr("id", "municipality", "nuts2_name AS region")
    latest_advisories = extract_listed_advisories(filter_latest_load(listings))
    return (
        _filter_active_at(latest_advisories, F.col("load_ts"))
        .drop("load_ts")
        .distinct()
        .join(site_attributes, "id", "left")
    )


def summarize_samples_during_advisories(
    listings: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count the samples, blooms and failures during every advisory ever listed, using its last reported end time."""
    advisories, min_start_micros = stage_with_metric(
        _get_latest_advisories(listings), F.min(F.unix_micros("starts_at"))
    )
    # Listings cover one season while samples span decades, so this filter lets the scan skip most samples.
    samples = fact.where(
        F.col("taken_at") >= timestamp_literal(min_start_micros)
    ).selectExpr(
        "id",
        "taken_at",
        "1 AS n_samples",
        "int(is_bloom) AS n_blooms",
        "int(is_bacteria_fail) AS n_fails",
    )
    return sum_events_in_intervals(
        advisories,
        "starts_at",
        "ends_at",
        samples,
        "taken_at",
        "id",
        find_hot_keys(samples, "id"),
    )


def find_unsafe_sites_without_advisory(
    listings: DataFrame, fact: DataFrame, dimension: DataFrame, as_of: date
) -> DataFrame:
    """Return current sites whose latest samples show a bloom or a failed test but that have no active advisory.

    Samples and advisories are both evaluated at the end of the UTC day ``as_of``. Advisories use their last
    reported start and end times, so one that was lifted or delisted after that cutoff still counts as active.
    """
    cutoff_ts = datetime.combine(as_of, time.max, UTC)
    unsafe_sites = get_latest_findings(
        fact.where(F.col("taken_at") <= cutoff_ts)
    ).where("is_bloom OR is_bacteria_fail")
    sites_with_advisory = (
        _filter_active_at(_get_latest_advisories(listings), F.lit(cutoff_ts))
        .select("id")
        .distinct()
    )
    site_attributes = dimension.selectExpr(
        "id", "name", "municipality", "nuts2_name AS region"
    )
    return unsafe_sites.join(sites_with_advisory, "id", "left_anti").join(
        site_attributes, "id"
    )


def compute_advisory_delays(listings: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the delay from each bloom or failed test to the first active advisory of a matching type, if any.

    The delay is zero if an advisory was already active when the sample was taken. The search ends at ``cleared_at``,
    the site's next clean test for the same finding, because any later advisory relates to a different event.
    """
    type_matches = {
        finding: {"fits": F.col("type_id").isin(*type_ids)}
        for finding, type_ids in ADVISORY_TYPES_BY_FINDING.items()
    }
    advisories = (
        _get_latest_advisories(listings)
        .select("*", explode_variants("finding", type_matches))
        .where("fits")
    )
    events, advisories, clean_intervals = (
        df.withColumn("topic", F.concat_ws(":", "finding", "id"))
        for df in (explode_findings(fact), advisories, _clean_sample_intervals(fact))
    )
    with_cleared_at = stage(
        with_first_covered_time(
            events,
            "taken_at",
            clean_intervals,
            "taken_at",
            "ends_at",
            "topic",
            output="cleared_at",
        )
    )
    with_advised_at = with_first_covered_time(
        with_cleared_at,
        "taken_at",
        advisories,
        "starts_at",
        "ends_at",
        "topic",
        output="advised_at",
    )
    result = with_advised_at.withColumn(
        "advised_at", F.expr("if(advised_at >= cleared_at, NULL, advised_at)")
    )
    return result.drop("topic").withColumn(
        "hours_to_advisory", hours_between("taken_at", "advised_at")
    )


def _clean_sample_intervals(fact: DataFrame) -> DataFrame:
    """Return a one-microsecond interval for each time a site was tested for a finding and all samples were negative."""
    test_columns = {
        "bloom": {"tested": "has_algae_data", "found": "is_bloom"},
        "bacteria_fail": {"tested": "has_bacteria_data", "found": "is_bacteria_fail"},
    }
    test_results = fact.select(
        "id", "taken_at", explode_variants("finding", test_columns)
    ).where("tested")
    positive_counts = count_where(
        test_results, ["id", "finding", "taken_at"], {"n_found": "found"}
    )
    return positive_counts.where("n_found = 0").withColumn(
        "ends_at", F.timestamp_micros(F.unix_micros("taken_at") + 1)
    )


def _get_latest_advisories(listings: DataFrame) -> DataFrame:
    latest_first = [F.desc("load_ts"), F.desc_nulls_last("ends_at")]
    latest = top_n_per_group(
        extract_listed_advisories(listings),
        ["id", "type_id", "starts_at"],
        latest_first,
    )
    return latest.select("id", "type_id", "starts_at", "ends_at")


def _filter_active_at(advisories: DataFrame, timestamp: Column) -> DataFrame:
    return advisories.where(
        (F.col("starts_at") <= timestamp)
        & (F.isnull("ends_at") | (F.col("ends_at") > timestamp))
    )


def current_advisories(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the currently active bathing advisories."""
    source = open_source(spark, data_dir, location)
    listings = source.table("listing_responses")
    return get_active_advisories(listings, source.placed_sites())


def samples_under_advisory(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the number of samples, blooms and failed tests during each advisory."""
    source = open_source(spark, data_dir, location)
    return summarize_samples_during_advisories(
        source.table("listing_responses"), source.fact()
    )


def unsafe_sites_without_advisory(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return sites that, at the end of ``as_of``, had an unsafe latest sample that year and no active advisory."""
    source = open_source(spark, data_dir, location)
    current_year_fact = filter_by_year_range(source.fact(), as_of.year, as_of.year)
    listings = source.table("listing_responses")
    return find_unsafe_sites_without_advisory(
        listings, current_year_fact, source.placed_sites(), as_of
    )


def advisory_response_times(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    location: str | None = None,
) -> DataFrame:
    """Return the time to advisory for each bloom and failed test in the ``as_of`` year."""
    source = open_source(spark, data_dir, location)
    current_year_fact = filter_by_year_range(source.fact(), as_of.year, as_of.year)
    return compute_advisory_delays(source.table("listing_responses"), current_year_fact)
