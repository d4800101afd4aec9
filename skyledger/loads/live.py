"""Fetch country lists and each capital's weather from the web services, then load both."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    explode,
    lit,
    timestamp_add,
    to_date,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.dates import DEFAULT_LOOKBACK_DAYS, validate_lookback
from skyledger.loads.full import LoadInputs, LoadReport, run_load
from skyledger.loads.responses import FETCH_KEY
from skyledger.operators.countries import accepted_countries
from skyledger.operators.keyed import latest_per_key
from skyledger.operators.requests import rejected_runs, requests_for_listed_countries
from skyledger.runtime.scratch import staging
from skyledger.schemas import BIGINT, BOOLEAN, struct
from skyledger.sources import services
from skyledger.sources.services import FetchPolicy, HttpService, Service
from skyledger.sources.store import BY_RUN, Store
from skyledger.sources.table import Table, TableSpec

FETCHED_COUNTRIES = TableSpec(
    "fetched_countries",
    struct(schemas.COUNTRY_RESPONSES, request_id=BIGINT, succeeded=BOOLEAN),
    ("response_id",),
    partitioning=BY_RUN,
)
FETCHED_WEATHER = TableSpec(
    "fetched_weather",
    struct(schemas.WEATHER_RESPONSES, succeeded=BOOLEAN),
    ("response_id",),
    partitioning=BY_RUN,
)


class NoCountriesError(RuntimeError):
    """No region's country list could be fetched, so no weather requests can be built."""


@dataclass(frozen=True)
class Endpoints:
    """Service clients, URLs and fetch policy."""

    countries: Service = HttpService()
    weather: Service = HttpService()
    country_url: str = services.COUNTRY_SERVICE_URL
    weather_url: str = services.WEATHER_SERVICE_URL
    policy: FetchPolicy = FetchPolicy()


def fetch_and_load(
    store: Store,
    runs: DataFrame,
    regions: DataFrame,
    endpoints: Endpoints = Endpoints(),
    default_lookback: int = DEFAULT_LOOKBACK_DAYS,
) -> LoadReport:
    """Execute ``runs``, which have the ``load_runs`` schema, for each ``region_name`` in ``regions``.

    Requests for all runs are fetched as one table and loaded together. When runs overlap on a day or a country,
    the latest ``started_at`` and then the highest run id takes precedence, regardless of response arrival order.

    Every attempt is persisted before loading starts, so a rerun retries only the requests that have not succeeded.
    Runs that request less than one day issue no requests, and countries whose weather fetch fails are skipped.
    """
    validate_lookback(default_lookback)
    valid_runs = runs.exceptAll(rejected_runs(runs))
    run_ids = [
        run_id
        for (run_id,) in valid_runs.orderBy("started_at", "run_id")
        .select("run_id")
        .collect()
    ]
    run_id_array = lit(run_ids).cast("array<bigint>")
    runs = runs.filter(col("run_id").isin(run_ids))

    def with_run_timestamp(attempts: DataFrame) -> DataFrame:
        as_of = timestamp_add(
            "MICROSECOND", array_position(run_id_array, col("run_id")) - 1, "started_at"
        )
        return attempts.drop("received_at").join(
            runs.select("run_id", as_of.alias("received_at")), "run_id"
        )

    country_requests = (
        regions.select("region_name")
        .distinct()
        .withColumn("run_id", explode(array_distinct(run_id_array)))
    )
    country_requests = country_requests.withColumns(
        {
            "request_id": xxhash64("run_id", "region_name"),
            "url": services.country_list_url(endpoints.country_url),
        }
    )
    country_responses = _fetch_missing(
        store.table(FETCHED_COUNTRIES),
        run_ids,
        country_requests,
        endpoints.countries,
        list,
        endpoints.policy,
    )
    if (
        country_responses.filter("succeeded").isEmpty()
        and not country_responses.isEmpty()
    ):
        raise NoCountriesError(
            f"no country list could be fetched for the runs {run_ids}"
        )

    capitals = latest_per_key(
        accepted_countries(country_responses), FETCH_KEY, ["response_id", "pos"]
    )
    weather_requests = requests_for_listed_countries(
        latest_per_key(valid_runs, ["run_id"], ["started_at"]),
        capitals,
        default_lookback,
    ).withColumns(
        {
            "request_id": xxhash64(*FETCH_KEY),
            "url": services.weather_url(endpoints.weather_url),
            "start_date": to_date("start_date"),
            "end_date": to_date("end_date"),
        }
    )
    weather_responses = _fetch_missing(
        store.table(FETCHED_WEATHER),
        run_ids,
        weather_requests,
        endpoints.weather,
        dict,
        endpoints.policy,
    )
    inputs = LoadInputs(
        runs,
        with_run_timestamp(country_responses),
        with_run_timestamp(weather_responses),
        distinct=runs.count() == len(set(run_ids)),
    )
    return run_load(store, inputs, default_lookback)


def _fetch_missing(
    table: Table,
    run_ids: list[int],
    requests: DataFrame,
    service: Service,
    expects: type,
    policy: FetchPolicy,
) -> DataFrame:
    """Fetch ``requests`` that have not yet succeeded, append to ``table``, and return all attempts for ``run_ids``."""
    partitions = list(map(str, run_ids))
    previous_attempts = table.read(partitions)
    response_id = xxhash64("request_id", "attempt", lit(previous_attempts.count()))
    with staging(table.spark) as stage:
        pending_requests = stage(
            requests.join(
                previous_attempts.filter("succeeded"), "request_id", "left_anti"
            )
        )
        # Responses are non-deterministic, so write each batch without a shuffle that could recompute it.
        batches = (
            services.fetch(batch, service, expects, policy)
            for batch in service.waves(pending_requests, policy)
        )
        table.publish(
            table.write_unshuffled(
                batch.withColumn("response_id", response_id) for batch in batches
            )
        )
    return table.read(partitions)
