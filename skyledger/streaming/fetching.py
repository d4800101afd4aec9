"""Streaming fetch monitoring: service health, failure bursts and countries missing weather data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.loads.responses import FETCH_KEY
from skyledger.operators.countries import accepted_countries
from skyledger.operators.fetch_health import BURST_GAP, attempt_counts, failure_bursts
from skyledger.operators.responses import (
    FIRST_HTTP_ERROR,
    HTTP_THROTTLED,
    answered,
    is_usable_weather,
    deduplicate_responses,
)
from skyledger.runtime.scratch import staging
from skyledger.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, struct
from skyledger.sources.store import BY_RUN, Store
from skyledger.sources.table import Partitioning, Table, TableSpec
from skyledger.streaming.sinks import create_foreach_batch_writer, create_upsert_writer

FETCH_HEALTH = TableSpec(
    "fetch_health",
    struct(
        window_start=TIMESTAMP,
        attempts=BIGINT,
        retries=BIGINT,
        timeouts=BIGINT,
        throttled=BIGINT,
        other_errors=BIGINT,
        avg_elapsed_ms=DOUBLE,
    ),
    ("window_start",),
    partitioning=Partitioning("window_start", "month"),
)
FAILURES = TableSpec(
    "failures",
    struct(
        response_id=BIGINT,
        request_id=BIGINT,
        country_name=STRING,
        received_at=TIMESTAMP,
    ),
    ("response_id",),
    partitioning=Partitioning("received_at", "day"),
)
FAILURE_BURSTS = TableSpec(
    "failure_bursts",
    struct(
        country_name=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        failures=BIGINT,
        requests=BIGINT,
    ),
    ("country_name", "last_at"),
    partitioning=Partitioning("last_at", "day"),
)
COUNTRY_SERVICE = TableSpec(
    "country_service",
    struct(
        run_id=BIGINT,
        country_name=STRING,
        listed_at=TIMESTAMP,
        attempts=BIGINT,
        served=BOOLEAN,
    ),
    FETCH_KEY,
    partitioning=BY_RUN,
)


def watch_health(
    responses: DataFrame, store: Store, width: str = "10 minutes"
) -> DataStreamWriter:
    """Maintain :data:`FETCH_HEALTH`: errors, throttling and latency per tumbling window of ``received_at``."""
    status = col("http_status")
    window_metrics = (
        deduplicate_responses(
            responses.select(
                "response_id", "attempt", "http_status", "elapsed_ms", "received_at"
            )
        )
        .groupBy(window("received_at", width))
        .agg(
            *attempt_counts(),
            count_if(col("attempt") > 1).alias("retries"),
            count_if((status >= FIRST_HTTP_ERROR) & (status != HTTP_THROTTLED)).alias(
                "other_errors"
            ),
            avg("elapsed_ms").alias("avg_elapsed_ms"),
        )
    )
    return create_upsert_writer(
        window_metrics.withColumn("window_start", col("window.start")),
        store,
        FETCH_HEALTH,
    )


def read_fetch_health(store: Store) -> DataFrame:
    return store.read(FETCH_HEALTH)


def watch_bursts(responses: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally maintain :data:`FAILURE_BURSTS`.

    A late failure can merge two bursts, and Spark's session windows cannot update one without retaining and
    rewriting them all. Instead, each micro-batch recomputes only its own countries' bursts that end near or after the
    country's earliest failure in the batch. Only the day partitions those bursts cover are read and written.
    """
    failures = store.table(FAILURES)
    bursts = store.table(FAILURE_BURSTS)

    def read_from_cutoffs(table: Table, cutoffs: DataFrame) -> DataFrame:
        (start_date,) = cutoffs.agg(to_date(F.min("since"))).first()
        return table.read(table.partitions_from(start_date) if start_date else []).join(
            cutoffs, "country_name"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(store.spark) as stage:
            batch_df = stage(batch_df)
            failures.upsert(batch_df)
            cutoffs = batch_df.groupBy("country_name").agg(
                (F.min("received_at") - lit(BURST_GAP)).alias("since")
            )
            affected = stage(
                read_from_cutoffs(bursts, cutoffs)
                .filter("last_at >= since")
                .drop("since")
            )
            start_times = cutoffs.union(affected.select("country_name", "first_at"))
            start_times = stage(
                start_times.groupBy("country_name").agg(F.min("since").alias("since"))
            )
            recomputed = stage(
                failure_bursts(
                    read_from_cutoffs(failures, start_times).filter(
                        "received_at >= since"
                    )
                )
            )
            if partitions := bursts.partitions_of(affected.unionByName(recomputed)):
                unchanged = bursts.read(partitions).join(
                    affected, list(FAILURE_BURSTS.key), "left_anti"
                )
                bursts.replace(unchanged.unionByName(recomputed), partitions)

    return create_foreach_batch_writer(
        responses.filter(~answered()).select(*FAILURES.schema.names),
        store,
        "bursts",
        process_batch,
    )


def read_failure_bursts(store: Store, min_failures: int = 3) -> DataFrame:
    """Return the bursts that qualify as incidents, those with at least ``min_failures`` failures."""
    return store.read(FAILURE_BURSTS).filter(col("failures") >= min_failures)


def watch_service(
    country_responses: DataFrame, weather_responses: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain :data:`COUNTRY_SERVICE`: when each run listed a country, and whether it received usable weather data.

    The two streams are unioned and aggregated. Unlike a stream-stream join, this keeps one state row per run and
    country, and avoids fan-out between listings and attempts when many regions list the same country.
    """
    listings = accepted_countries(country_responses).select(
        *FETCH_KEY, col("received_at").alias("listed_at"), lit(False).alias("usable")
    )
    attempts = deduplicate_responses(
        weather_responses.select(
            *FETCH_KEY, "response_id", is_usable_weather().alias("usable")
        )
    )
    fetch_status = (
        listings.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*FETCH_KEY)
        .agg(
            F.min("listed_at").alias("listed_at"),
            count("response_id").alias("attempts"),
            bool_or("usable").alias("served"),
        )
    )
    return create_upsert_writer(fetch_status, store, COUNTRY_SERVICE)


def read_skipped_countries(store: Store) -> DataFrame:
    """Return the countries that a run has listed but has not yet received usable weather data for."""
    missing_weather = store.read(COUNTRY_SERVICE).filter(
        isnotnull("listed_at") & ~col("served")
    )
    return missing_weather.select(
        *FETCH_KEY, "listed_at", col("attempts").alias("failed_attempts")
    )
