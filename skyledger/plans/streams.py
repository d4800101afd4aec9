"""Streaming jobs backfilled from the tables in ``data_dir``. Each returns its state at the end of the stream."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.loads.responses import (
    countries_with_response_id,
    weather_with_response_id,
)
from skyledger.sources.store import Store
from skyledger.streaming import alerts, fetching, loads, rankings
from skyledger.streaming.inbox import replay


def stream_weather_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load weather responses as they arrive, producing the same fact table as the batch load."""
    store = Store(spark, location).create(copy_of=data_dir)
    replay(store, data_dir, ["weather_responses"], loads.load_weather)
    return weather_with_response_id(store)


def stream_country_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load country lists as they arrive, producing the same dimension table as the batch load."""
    store = Store(spark, location).create(copy_of=data_dir)
    replay(store, data_dir, ["country_responses"], loads.load_countries)
    return countries_with_response_id(store)


def stream_rankings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update each country's temperature and rainfall aggregates as corrections arrive."""
    store = Store(spark, location)
    replay(store, data_dir, ["weather_batches"], rankings.keep_rankings)
    return rankings.read_rankings(store)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit one alert for each data quality rule that an incoming weather row violates."""
    store = Store(spark, location).create(copy_of=data_dir)
    replay(store, data_dir, ["weather_batches"], alerts.raise_alerts)
    return alerts.read_alerts(store)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate the weather service's errors, throttling and latency over ten-minute windows."""
    store = Store(spark, location)
    replay(store, data_dir, ["weather_responses"], fetching.watch_health)
    return fetching.read_fetch_health(store)


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Detect bursts of three or more failed fetches for a country, each within five minutes of the previous one."""
    store = Store(spark, location)
    replay(store, data_dir, ["weather_responses"], fetching.watch_bursts)
    return fetching.read_failure_bursts(store)


def stream_skipped_countries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the countries that a run listed but received no usable weather response for."""
    store = Store(spark, location)
    replay(
        store,
        data_dir,
        ["country_responses", "weather_responses"],
        fetching.watch_service,
    )
    return fetching.read_skipped_countries(store)
