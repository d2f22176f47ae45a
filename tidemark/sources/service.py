"""Live and replay clients for the bathing-water API, sharing one retry policy.

A client takes a DataFrame with a ``request_path`` column and adds ``attempts`` and the final response's
``status`` and ``body``. Error statuses are returned as data, not raised. A null status indicates a timeout.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RESPONSE_SCHEMA = "attempts int, status int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    [("attempts", pa.int32()), ("status", pa.int32()), ("body", pa.string())]
)

# Response bodies can be large, so tasks return them to Spark in small batches.
_RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings. Timeouts and the listed ``statuses`` are retryable; any other status is final."""

    max_retries: int = 5
    backoff_factor: float = 2.0
    statuses: tuple[int, ...] = (429, 500, 502, 503, 504)


class HttpResponse(NamedTuple):
    status: int | None
    body: str | None = None
    retry_after_s: float | None = None


class ApiClient(Protocol):
    def answer(self, requests_df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class ReplayApiClient:
    """Replays recorded ``replies``: the nth request for a path gets the row with ``attempt`` n, or a 404 if absent."""

    replies: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def answer(self, requests_df: DataFrame) -> DataFrame:
        is_retryable = F.col("status").isNull() | F.col("status").isin(
            *self.policy.statuses
        )
        retried_df = (
            self.replies.where(
                is_retryable & F.col("attempt").between(1, self.policy.max_retries)
            )
            .groupBy("request_path")
            .agg(F.collect_set("attempt").alias("retried"))
        )
        final_attempt = F.array_min(
            F.array_except(
                F.sequence(F.lit(1), F.lit(self.policy.max_retries + 1)),
                F.coalesce("retried", F.array()),
            )
        )
        recorded_df = self.replies.selectExpr(
            "request_path", "attempt AS attempts", "true AS found", "status", "body"
        )
        return (
            requests_df.join(retried_df, "request_path", "left")
            .withColumn("attempts", final_attempt)
            .join(recorded_df, ["request_path", "attempts"], "left")
            .selectExpr(
                *requests_df.columns,
                "attempts",
                "if(found, status, 404) AS status",
                "body",
            )
        )


def http_get(url: str, timeout_s: float) -> HttpResponse:
    """Send one GET request. On a timeout or connection error, return a response whose status is ``None``."""
    try:
        try:
            response = urlopen(
                Request(url, headers={"Accept": "application/json"}), timeout=timeout_s
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
            return HttpResponse(
                response.status,
                body,
                parse_retry_after(response.headers.get("Retry-After")),
            )
    except (OSError, HTTPException):
        return HttpResponse(None)


def parse_retry_after(retry_after: str | None) -> float | None:
    """Convert a Retry-After header, given in seconds or as an HTTP date, to a delay in seconds."""
    if retry_after is None:
        return None
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        return max(0.0, parsedate_to_datetime(retry_after).timestamp() - time.time())
    except ValueError:
        return None


@dataclass(frozen=True)
class HttpApiClient:
    """Rate-limited HTTP client for a single host.

    Runs one task per allowed request per second and throttles each task to at most one request per second.
    This enforces the overall rate limit, including retries, without coordination between tasks.
    """

    base_url: str
    requests_per_second: float = 8.0
    timeout_s: float = 30.0
    policy: RetryPolicy = RetryPolicy()
    transport: Callable[[str, float], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.monotonic

    @property
    def workers(self) -> int:
        return max(1, int(self.requests_per_second))

    def answer(self, requests_df: DataFrame) -> DataFrame:
        if requests_df.sparkSession.conf.get("spark.speculation", "false") == "true":
            raise RuntimeError(
                "Turn spark.speculation off: speculative tasks would exceed the request rate"
            )
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        return requests_df.repartition(self.workers, "request_path").mapInArrow(
            self._answer_batches, schema
        )

    def ask(self, path: str) -> tuple[int, HttpResponse]:
        """Request ``path`` with retries and return the attempt count and the final response.

        Blocks until the rate limit allows the next request.
        """
        url = f"{self.base_url.rstrip('/')}/{quote(path, safe='/?=')}"
        min_interval_s = max(1.0, 1 / self.requests_per_second)
        attempt = 0
        while True:
            attempt += 1
            sent_at = self.clock()
            response = self.transport(url, self.timeout_s)
            throttle_s = max(0.0, sent_at + min_interval_s - self.clock())
            if attempt > self.policy.max_retries or response.status not in (
                None,
                *self.policy.statuses,
            ):
                self.sleep(throttle_s)
                return attempt, response
            backoff_s = self.policy.backoff_factor * 2 ** (attempt - 1)
            self.sleep(
                max(
                    throttle_s,
                    (
                        backoff_s
                        if response.retry_after_s is None
                        else response.retry_after_s
                    ),
                )
            )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                results = map(self.ask, chunk.column("request_path").to_pylist())
                columns = zip(
                    *(
                        (attempts, response.status, response.body)
                        for attempts, response in results
                    )
                )
                for field, values in zip(_RESPONSE_ARROW_SCHEMA, columns):
                    chunk = chunk.append_column(field, pa.array(values, field.type))
                yield chunk
