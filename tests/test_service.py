"""Tests for API fetching with a mocked network and clock. The host and all responses are synthetic."""

import io
import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from urllib.error import HTTPError

import pytest

from tests.support import utc_timestamp, to_sorted_rows
from tidemark.jobs.fetch import poll_service
from tidemark.jobs.histories import waters_history_load
from tidemark.jobs.results import results_incremental_load
from tidemark.sources import service as service_module
from tidemark.sources.service import (
    HttpApiClient,
    HttpResponse,
    http_get,
    parse_retry_after,
)
from tidemark.sources.tables import read_table

BASE_URL = "https://service.invalid/v2"


def request_sequentially(
    responses: list[HttpResponse], paths: int = 1, **options
) -> tuple[list[tuple[int, HttpResponse]], list[float]]:
    """Make `paths` sequential calls and return their (attempts, response) pairs and the time of each attempt."""
    now = [0.0]
    request_times = []
    response_iter = iter(responses)

    def fake_transport(url: str, timeout_s: float) -> HttpResponse:
        assert (url, timeout_s) == (f"{BASE_URL}/sites/%C3%96%201/", 30.0)
        request_times.append(now[0])
        return next(response_iter)

    def fake_sleep(seconds: float) -> None:
        now[0] += seconds

    client = HttpApiClient(
        BASE_URL,
        transport=fake_transport,
        sleep=fake_sleep,
        clock=lambda: now[0],
        **options,
    )
    return [client.ask("sites/Ö 1/") for _ in range(paths)], request_times


def test_persistent_failure_is_attempted_six_times_with_exponential_backoff():
    results, request_times = request_sequentially(
        [HttpResponse(None)] * 3 + [HttpResponse(500, "down")] * 9
    )
    assert results == [(6, HttpResponse(500, "down"))] and request_times == [
        0,
        2,
        6,
        14,
        30,
        62,
    ]


def test_retry_after_is_honoured_without_exceeding_rate_limit():
    results, request_times = request_sequentially(
        [
            HttpResponse(429, None, 17),
            HttpResponse(503, None, 0),
            HttpResponse(200, "{}"),
        ]
    )
    assert results == [(3, HttpResponse(200, "{}"))] and request_times == [0, 17, 18]


@pytest.mark.parametrize(
    ("rate", "workers", "spacing"), [(8, 8, 1), (2.5, 2, 1), (0.25, 1, 4)]
)
def test_rate_limit_applies_across_all_workers(spark, rate, workers, spacing):
    results, request_times = request_sequentially(
        [HttpResponse(404)] * 5, paths=5, requests_per_second=rate
    )
    assert results == [(1, HttpResponse(404))] * 5 and request_times == [
        i * spacing for i in range(5)
    ]
    requests_df = spark.range(0, 100, 1, 20).selectExpr("string(id) AS request_path")
    assert (
        HttpApiClient(BASE_URL, rate).answer(requests_df).rdd.getNumPartitions()
        == workers
    )


def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url.endswith("slow"):
            raise TimeoutError
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"Retry-After": "7"},
            io.BytesIO("vänta".encode()),
        )

    monkeypatch.setattr(service_module, "urlopen", fake_urlopen)
    assert http_get(f"{BASE_URL}/busy", 30) == HttpResponse(429, "vänta", 7)
    assert http_get(f"{BASE_URL}/slow", 30) == HttpResponse(None)


def test_parse_retry_after_accepts_http_date():
    assert parse_retry_after(
        format_datetime(datetime.now(UTC) + timedelta(minutes=2))
    ) == pytest.approx(120, abs=5)
    assert parse_retry_after("later") is None


def test_repeated_poll_is_idempotent_for_downstream_loads(spark, warehouse, tmp_path):
    bodies_by_path = {
        "bathing-waters/": {"waters": [{"bathingWater": {"id": "A", "name": "Udden"}}]},
        "bathing-waters/A/results/": {"results": [{"takenAt": "2025-07-15T08:00:00Z"}]},
    }
    client = HttpApiClient(
        BASE_URL,
        transport=lambda url, _: HttpResponse(
            200, json.dumps(bodies_by_path[url.removeprefix(f"{BASE_URL}/")])
        ),
        sleep=lambda _: None,
    )
    data_dir = str(tmp_path / "data")
    load_ts = utc_timestamp("2025-07-16T02:00")
    for _ in range(2):
        poll_service(warehouse, client, data_dir, load_ts, ["results"])
    assert to_sorted_rows(waters_history_load(spark, data_dir)) == [
        ("A", "Udden", 0, load_ts, None)
    ]
    appended_df = results_incremental_load(spark, data_dir).select(
        "_waters_id", "taken_at", "load_ts"
    )
    assert to_sorted_rows(appended_df) == [
        ("A", utc_timestamp("2025-07-15T08:00"), load_ts)
    ]
