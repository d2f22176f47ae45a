"""Fetch every listed site from the service and persist the replies to the landing table before processing.

Requests are side effects, and Spark may run a task twice. Only committed replies are visible, so downstream
steps see exactly one reply per site and resource regardless of job restarts or task retries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import open_warehouse
from tidemark.operators.relational import create_literal_df, explode_variants
from tidemark.sources.listings import extract_listed_sites
from tidemark.sources.responses import get_latest_load_time
from tidemark.sources.service import ReplayApiClient, ApiClient
from tidemark.sources.tables import RESOURCES, SITE_RESOURCES, read_table, table_path
from tidemark.warehouse import Append, Warehouse

REPLIES = "landing.replies"
_REQUEST_SCHEMA = (
    "load_ts timestamp, _waters_id string, resource string, request_path string"
)
_REPLY_SCHEMA = f"{_REQUEST_SCHEMA}, attempts int, status int, body string"


def read_landed_replies(warehouse: Warehouse, load_ts: datetime | None) -> DataFrame:
    return warehouse.read_or_empty(REPLIES, _REPLY_SCHEMA).where(
        F.col("load_ts") == F.lit(load_ts)
    )


def fetch_listing(
    warehouse: Warehouse, service: ApiClient, load_ts: datetime
) -> DataFrame:
    """Fetch and land the site listing for ``load_ts`` if it is missing, and return it as a response."""
    request = create_literal_df(
        warehouse.spark,
        _REQUEST_SCHEMA,
        [(load_ts, None, "waters", RESOURCES["waters"].path)],
    )
    _fetch_missing_replies(warehouse, service, request, load_ts)
    return read_replies_as_responses(warehouse, "waters", load_ts)


def fetch_sites(
    warehouse: Warehouse,
    service: ApiClient,
    listing: DataFrame,
    load_ts: datetime | None,
    resources: Sequence[str] = SITE_RESOURCES,
    n_batches: int = 1,
) -> None:
    """Fetch and land one reply per resource for each site in the listing responses of ``load_ts``.

    Replies that have already landed are not refetched. Increase ``n_batches`` for long runs against the live
    service: each batch is committed separately, so an interruption loses at most one batch.
    """
    paths = {
        name: {"request_path": F.format_string(RESOURCES[name].path, "_waters_id")}
        for name in resources
    }
    sites = extract_listed_sites(listing.where(F.col("load_ts") == F.lit(load_ts)))
    requests = sites.select("*", explode_variants("resource", paths))
    site_batch = F.pmod(F.xxhash64("_waters_id"), F.lit(n_batches))
    for batch_index in range(1, n_batches):
        _fetch_missing_replies(
            warehouse, service, requests.where(site_batch == batch_index), load_ts
        )
    _fetch_missing_replies(warehouse, service, requests, load_ts)


def poll_service(
    warehouse: Warehouse,
    service: ApiClient,
    data_dir: str,
    load_ts: datetime,
    resources: Sequence[str] = SITE_RESOURCES,
    n_batches: int = 1,
) -> None:
    """Fetch the listing and every site for one load, and append the replies to the response tables in ``data_dir``.

    After an interruption, rerun with the same ``load_ts`` before the load jobs run. The rerun may append
    duplicate responses, which all load jobs ignore.
    """
    fetch_sites(
        warehouse,
        service,
        fetch_listing(warehouse, service, load_ts),
        load_ts,
        resources,
        n_batches,
    )
    for resource in ("waters", *resources):
        target_path = table_path(data_dir, RESOURCES[resource].responses_table)
        read_replies_as_responses(warehouse, resource, load_ts).write.parquet(
            target_path, mode="append"
        )


def _fetch_missing_replies(
    warehouse: Warehouse,
    service: ApiClient,
    requests: DataFrame,
    load_ts: datetime | None,
) -> None:
    missing_requests = requests.join(
        read_landed_replies(warehouse, load_ts), "request_path", "left_anti"
    )
    warehouse.commit(
        Append(REPLIES, service.answer(missing_requests.select(*requests.columns)))
    )


def read_replies_as_responses(
    warehouse: Warehouse, resource: str, load_ts: datetime
) -> DataFrame:
    """Return one resource's replies in the response schema that the load jobs expect."""
    site_columns = [] if resource == "waters" else ["_waters_id"]
    replies = read_landed_replies(warehouse, load_ts).where(
        F.col("resource") == resource
    )
    return replies.selectExpr(
        "xxhash64(load_ts, request_path) AS response_id",
        "load_ts",
        *site_columns,
        "status",
        "body",
    )


def site_fanout_fetch(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    service: ApiClient | None = None,
) -> DataFrame:
    """Fetch the profile, results and forecast for each site in the latest listing, and return the landed replies.

    Without a ``service``, the recorded replies in the data folder are replayed.
    """
    warehouse = open_warehouse(spark, location)
    listings = read_table(spark, data_dir, "listing_responses")
    load_ts = get_latest_load_time(listings)
    service = service or ReplayApiClient(read_table(spark, data_dir, "service_replies"))
    fetch_sites(warehouse, service, listings, load_ts)
    replies = read_landed_replies(warehouse, load_ts).where(
        F.col("resource").isin(*SITE_RESOURCES)
    )
    return replies.select("_waters_id", "resource", "attempts", "status", "body")
