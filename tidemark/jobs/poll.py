"""End-to-end polling job: fetch from the API and load the profile history and results tables."""

import logging
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files import Folder
from tidemark.functions.times import start_of_year
from tidemark.jobs.common import REJECTED, has_input, last_load, open_warehouse
from tidemark.jobs.fetch import fetch_listing, fetch_sites, read_replies_as_responses
from tidemark.jobs.histories import (
    PROFILES,
    WATERS,
    load_profiles,
    load_waters,
    update_profiles,
)
from tidemark.jobs.results import (
    read_appended_results,
    load_results,
    stored_results,
    update_results,
)
from tidemark.names import RESULTS
from tidemark.operators.relational import union_all
from tidemark.parallel import run_concurrently
from tidemark.sources.responses import (
    flag_valid_responses,
    filter_latest_load,
    get_latest_load_time,
)
from tidemark.sources.service import ReplayApiClient, ApiClient
from tidemark.sources.tables import read_table
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOADERS = {"profiles": load_profiles, "results": load_results}
_BEGUN, _FINISHED = "poll:begun", "poll:finished"


def poll_and_load(
    warehouse: Warehouse,
    client: ApiClient,
    load_ts: datetime,
    listing: DataFrame | None = None,
    num_batches: int = 1,
) -> None:
    """Fetch the profile and results of every listed site, land the responses, and load them as of ``load_ts``.

    If no ``listing`` responses are given, a listing is fetched and merged into the site history. The poll ends if that
    listing is rejected or there are no sites. Reruns fetch only responses that have not landed and load nothing twice.
    """
    warehouse.commit(bookmarks={_BEGUN: load_ts.isoformat()})
    listing = (
        _fetch_validated_listing(warehouse, client, load_ts)
        if listing is None
        else listing
    )
    fetch_sites(
        warehouse,
        client,
        listing.withColumn("load_ts", F.lit(load_ts)),
        load_ts,
        list(_LOADERS),
        num_batches,
    )
    load_tasks = [
        partial(
            loader, warehouse, read_replies_as_responses(warehouse, endpoint, load_ts)
        )
        for endpoint, loader in _LOADERS.items()
    ]
    run_concurrently(warehouse.spark, load_tasks)
    warehouse.commit(bookmarks={_FINISHED: load_ts.isoformat()})


def _fetch_validated_listing(
    warehouse: Warehouse, client: ApiClient, load_ts: datetime
) -> DataFrame:
    listing = fetch_listing(warehouse, client, load_ts)
    load_waters(warehouse, listing)
    if (
        warehouse.read(REJECTED)
        .where((F.col("target") == WATERS.table) & (F.col("load_ts") == load_ts))
        .isEmpty()
    ):
        return listing
    log.warning(
        "The poll of %s asks for no site, because its listing was refused", load_ts
    )
    return listing.limit(0)


def summarize_poll(warehouse: Warehouse, load_ts: datetime) -> DataFrame:
    """Summarize the poll for each site that was requested or had an open version just before it."""
    poll_ts = F.lit(load_ts)
    responses = union_all(
        flag_valid_responses(
            read_replies_as_responses(warehouse, endpoint, load_ts)
        ).withColumnRenamed("good", endpoint)
        for endpoint in _LOADERS
    )
    requested_sites = responses.groupBy("_waters_id").agg(*map(F.bool_or, _LOADERS))

    overlaps_poll = (F.col("_valid_from") <= poll_ts) & F.coalesce(
        F.col("_valid_to") >= poll_ts, F.lit(True)
    )
    change_aggs = (
        F.count_if(F.col(column) == poll_ts) for column in ("_valid_from", "_valid_to")
    )
    version_counts = (
        PROFILES.versions(warehouse)
        .where(overlaps_poll)
        .groupBy("_waters_id")
        .agg(*change_aggs)
    )
    appended_counts = (
        read_appended_results(warehouse)
        .where(F.col("load_ts") == poll_ts)
        .groupBy("_waters_id")
        .count()
    )
    result_stats = (
        stored_results(warehouse)
        .groupBy("_waters_id")
        .agg(F.count("*"), F.max("taken_at"))
    )
    return (
        requested_sites.toDF("_waters_id", "profile_good", "results_good")
        .join(
            version_counts.toDF("_waters_id", "n_opened", "n_closed"),
            "_waters_id",
            "full",
        )
        .join(appended_counts.toDF("_waters_id", "n_appended"), "_waters_id", "left")
        .join(
            result_stats.toDF("_waters_id", "n_results", "last_taken_at"),
            "_waters_id",
            "left",
        )
        .fillna(0)
    )


def _resolve_poll_timestamp(
    warehouse: Warehouse, earliest: datetime, reuse_finished: bool
) -> datetime:
    """Return an interrupted poll's timestamp unless a newer load exists; otherwise, a timestamp after all loads."""
    last_load_times = [
        ts
        for table in (PROFILES.table, RESULTS, WATERS.table)
        if (ts := last_load(warehouse, table))
    ]
    if (last_poll_ts := warehouse.bookmark(_BEGUN)) and (
        reuse_finished or warehouse.bookmark(_FINISHED) != last_poll_ts
    ):
        if all(ts <= datetime.fromisoformat(last_poll_ts) for ts in last_load_times):
            return datetime.fromisoformat(last_poll_ts)
    return max([earliest, *(ts + timedelta(seconds=1) for ts in last_load_times)])


def service_poll_load(
    spark: SparkSession,
    data_dir: str | None,
    location: str | None = None,
    client: ApiClient | None = None,
    num_batches: int = 1,
) -> DataFrame:
    """Poll the API, load the responses into the warehouse, and return the changes for each site.

    Any raw tables and landed loads in ``data_dir`` are ingested first; a live poll does not require them. A live
    client fetches a new listing. A replay client, by default backed by ``data_dir``, requests the sites in the latest
    landed listing, and repeated replays count as the same poll. Call this again to resume after an interruption.
    """
    warehouse = open_warehouse(spark, location)
    if data_dir and Folder(spark, data_dir).exists(""):
        run_concurrently(
            spark,
            [
                partial(update, warehouse, data_dir)
                for update in (update_profiles, update_results)
            ],
        )

    client = client or ReplayApiClient(read_table(spark, data_dir, "service_replies"))
    if (
        isinstance(client, ReplayApiClient)
        and data_dir
        and has_input(spark, data_dir, "listing_responses")
    ):
        listings = read_table(spark, data_dir, "listing_responses")
        change_times = PROFILES.versions(warehouse).select(
            F.greatest("_valid_from", "_valid_to").alias("load_ts")
        )
        latest_ts = get_latest_load_time(
            listings.select("load_ts").union(change_times)
        ) or start_of_year(1970)
        listing = filter_latest_load(listings)
        load_ts = _resolve_poll_timestamp(
            warehouse, latest_ts + timedelta(seconds=1), True
        )
    else:
        listing = None
        load_ts = _resolve_poll_timestamp(
            warehouse, datetime.now(UTC).replace(microsecond=0), False
        )
    poll_and_load(warehouse, client, load_ts, listing, num_batches)
    return summarize_poll(warehouse, load_ts)
