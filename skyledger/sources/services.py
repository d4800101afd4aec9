"""Fetch JSON on the executors for a DataFrame of requests, with retries and a shared rate limit."""

import http.client
import json
import math
import sys
import time
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    expr,
    format_string,
    lit,
    min_by,
    pmod,
    replace,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.responses import FIRST_HTTP_ERROR
from skyledger.schemas import (
    BOOLEAN,
    COUNTRY_RECORD,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    struct,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Public API endpoints for country lists and the weather archive, and the weather query parameters.
COUNTRY_SERVICE_URL = "https://restcountries.com/v3.1/region"
WEATHER_SERVICE_URL = "https://archive-api.open-meteo.com/v1/archive"
WEATHER_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "daily",
    "timezone",
)

ATTEMPT = struct(
    attempt=INT,
    http_status=INT,
    elapsed_ms=INT,
    payload=STRING,
    received_at=TIMESTAMP,
    backoff_seconds=DOUBLE,
    succeeded=BOOLEAN,
    is_last=BOOLEAN,
)
_REQUESTS_PER_BATCH = 500

ServiceResponse = tuple[int | None, str | None]
NO_RESPONSE: ServiceResponse = (None, None)


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and rate limit settings for a fetch.

    The backoff doubles after each failed attempt. ``pause_seconds`` is the delay between requests across all
    connections, so each connection waits ``pause_seconds * connections``. Each connection is a Spark task that
    handles about ``requests_per_task`` requests at a time, which limits the work repeated after executor loss.
    """

    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    pause_seconds: float = 0.5
    connections: int = 8
    requests_per_task: int = 250

    def __post_init__(self):
        if min(self.attempts, self.connections, self.requests_per_task) < 1:
            raise ValueError(
                "a fetch needs at least one attempt, one connection and one request per task"
            )


class Service(ABC):
    """Base class for service clients. :meth:`get` and :meth:`wait` are static because they run on executors."""

    def waves(self, requests: DataFrame, policy: FetchPolicy) -> list[DataFrame]:
        """Split ``requests`` into batches to be fetched and written sequentially."""
        num_batches = max(
            1,
            math.ceil(
                requests.count() / (policy.connections * policy.requests_per_task)
            ),
        )
        return [
            requests.where(pmod(F.hash("request_id"), lit(num_batches)) == i)
            for i in range(num_batches)
        ]

    @abstractmethod
    def route(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Distribute ``requests`` across tasks and add the ``target`` column passed to :meth:`get`."""

    @staticmethod
    @abstractmethod
    def get(target, attempt: int, timeout_seconds: float) -> ServiceResponse:
        """Return the status and body of one attempt, or :data:`NO_RESPONSE`."""

    @staticmethod
    def wait(seconds: float) -> None:
        time.sleep(seconds)


class HttpService(Service):
    """Sends an HTTP GET to the address in each request's ``url`` column."""

    def route(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        return requests.withColumn("target", col("url")).repartition(policy.connections)

    @staticmethod
    def get(target: str, attempt: int, timeout_seconds: float) -> ServiceResponse:
        request = urllib.request.Request(target, headers={"User-Agent": "skyledger"})
        try:
            try:
                response = urllib.request.urlopen(request, timeout=timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return NO_RESPONSE


class RecordedService(Service):
    """Replays recorded responses, joined to requests on ``key``, without network calls or delays.

    Each attempt gets the first recorded response with its attempt number, or a simulated timeout if there is none.
    """

    def __init__(self, responses: DataFrame, key: str = "request_id"):
        self.responses = responses
        self.key = key

    def waves(self, requests: DataFrame, policy: FetchPolicy) -> list[DataFrame]:
        """Return a single batch, since a replay is cheap to recompute."""
        return [requests]

    def route(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        # Force a sort-merge join: payloads compress so well that their on-disk size could trigger a broadcast.
        return requests.join(
            self.recorded_requests(policy).hint("merge"), self.key, "left"
        )

    def recorded_requests(self, policy: FetchPolicy) -> DataFrame:
        """Return one row per recorded ``key``, with the response for each attempt in the ``target`` column."""
        response = F.struct("http_status", "payload")
        attempt_responses = [
            min_by(response, when(col("attempt") == attempt, col("response_id")))
            for attempt in range(1, policy.attempts + 1)
        ]
        return self.responses.groupBy(self.key).agg(
            array(*attempt_responses).alias("target")
        )

    @staticmethod
    def get(
        target: list | None, attempt: int, timeout_seconds: float
    ) -> ServiceResponse:
        response = target and target[attempt - 1]
        return (
            (response["http_status"], response["payload"]) if response else NO_RESPONSE
        )

    @staticmethod
    def wait(seconds: float) -> None:
        """Do nothing, since a replay needs no backoff or rate limiting."""


def country_list_url(base_url: str = COUNTRY_SERVICE_URL) -> Column:
    """Build the country list URL from the ``region_name`` column, requesting only the fields that are loaded."""
    region = replace(url_encode("region_name"), lit("+"), lit("%20"))
    return concat(
        lit(f"{base_url}/"), region, lit(f"?fields={','.join(COUNTRY_RECORD.names)}")
    )


def weather_url(base_url: str = WEATHER_SERVICE_URL) -> Column:
    """Build the request URL for a row of ``weather_requests``."""
    # A plain cast would format near-zero coordinates in scientific notation.
    coordinates = {
        name: expr(f"format_number({name}, '0.##########')")
        for name in ("latitude", "longitude")
    }
    query = "&".join(f"{name}=%s" for name in WEATHER_PARAMETERS)
    values = [url_encode(coordinates.get(name, name)) for name in WEATHER_PARAMETERS]
    return concat(lit(f"{base_url}?"), format_string(query, *values))


def fetch(
    requests: DataFrame,
    service: Service,
    expects: type,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch ``requests`` and return one row per attempt: the request columns followed by the :data:`ATTEMPT` columns.

    A request is retried until it returns a non-error status and a single JSON value of type ``expects``.
    A request that exhausts its attempts does not stop the others. ``backoff_seconds`` is the cumulative backoff
    before an attempt. Every action on the result resends the requests, so materialize it before reuse.
    """
    return fetch_routed(
        service.route(requests, policy).select(*requests.columns, "target"),
        service,
        expects,
        policy,
    )


def fetch_routed(
    routed_requests: DataFrame, service: Service, expects: type, policy: FetchPolicy
) -> DataFrame:
    """Like :func:`fetch`, for requests that already have a ``target`` column."""
    fetch_fn = partial(
        _fetch_partition,
        get=service.get,
        wait=service.wait,
        expects=expects,
        policy=policy,
        schema=to_arrow_schema(ATTEMPT),
    )
    return routed_requests.mapInArrow(
        fetch_fn, struct(routed_requests.drop("target").schema, ATTEMPT)
    )


def request_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the final :func:`fetch` attempt for each ``request_id``, with a null payload unless it succeeded."""
    return attempts.where("is_last").select(
        "request_id",
        col("attempt").alias("attempts"),
        "succeeded",
        "http_status",
        ceil("backoff_seconds").cast("int").alias("backoff_seconds"),
        when(col("succeeded"), col("payload")).alias("payload"),
    )


def _fetch_partition(
    batches: Iterator[pa.RecordBatch],
    get,
    wait,
    expects: type,
    policy: FetchPolicy,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    pause = 0.0
    for batch in batches:
        for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
            requests = batch.slice(start, _REQUESTS_PER_BATCH)
            request_indices, attempts = [], []
            for index, target in enumerate(requests["target"].to_pylist()):
                wait(pause)
                pause = policy.pause_seconds * policy.connections
                for attempt in _attempt_with_retries(
                    partial(get, target), wait, expects, policy
                ):
                    request_indices.append(index)
                    attempts.append(attempt)
            request_batch = requests.drop_columns("target").take(request_indices)
            attempt_batch = pa.RecordBatch.from_pylist(attempts, schema)
            yield pa.record_batch(
                request_batch.columns + attempt_batch.columns,
                request_batch.column_names + attempt_batch.column_names,
            )


def _attempt_with_retries(
    get, wait, expects: type, policy: FetchPolicy
) -> Iterator[dict]:
    total_backoff = 0.0
    for attempt in range(1, policy.attempts + 1):
        start_time = time.monotonic()
        status, body = get(attempt, policy.timeout_seconds)
        elapsed = time.monotonic() - start_time
        succeeded = (
            status is not None
            and status < FIRST_HTTP_ERROR
            and _is_json_of_type(body, expects)
        )
        is_last = succeeded or attempt == policy.attempts
        yield {
            "attempt": attempt,
            "http_status": status,
            "elapsed_ms": round(elapsed * 1000),
            "payload": body,
            "received_at": datetime.now(UTC).replace(microsecond=0, tzinfo=None),
            "backoff_seconds": total_backoff,
            "succeeded": succeeded,
            "is_last": is_last,
        }
        if is_last:
            return
        backoff = policy.backoff_seconds * 2 ** (attempt - 1)
        wait(backoff)
        total_backoff += backoff


def _is_json_of_type(body: str | None, expects: type) -> bool:
    try:
        return body is not None and isinstance(json.loads(body), expects)
    except (ValueError, RecursionError):
        return False
