"""Ingestion of requests, responses and files into typed rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.loads import landed
from skyledger.loads.responses import ENTRY_KEY, REJECTED_WEATHER
from skyledger.operators import requests
from skyledger.operators.countries import accepted_countries, rejected_countries
from skyledger.operators.responses import deduplicate_responses
from skyledger.operators.weather import (
    monthly_payloads,
    rejected_weather,
    valid_weather_entries,
)
from skyledger.runtime.scratch import materialize, staging
from skyledger.schemas import COUNTRY_COLUMNS, WEATHER_DAY
from skyledger.sources import landing
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.services import (
    FetchPolicy,
    RecordedService,
    fetch_routed,
    request_outcomes,
)
from skyledger.sources.store import DAILY_WEATHER, Store

log = logging.getLogger(__name__)

ARCHIVE_FOLDER = "weather_archive"


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request per run and capital. Runs with a lookback of less than one day are logged and skipped."""
    runs, countries = read_tables(spark, data_dir, "load_runs", "countries")
    for run in requests.rejected_runs(runs).collect():
        log.warning(
            "run %d is refused: it looks back %d days", run.run_id, run.lookback_days
        )
    return requests.weather_requests(runs, countries)


def fetch_with_retry(
    spark: SparkSession, data_dir: str, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Replay each weather request against the recorded responses under ``policy`` and return its outcome.

    The outcomes are materialized, so later actions do not repeat the requests.
    """
    service = RecordedService(read_table(spark, data_dir, "weather_responses"))
    attempts = fetch_routed(service.recorded_requests(policy), service, dict, policy)
    return materialize(request_outcomes(attempts))


def countries_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid records of the country lists into six typed columns."""
    accepted = accepted_countries(
        deduplicate_responses(read_table(spark, data_dir, "country_responses"))
    )
    return accepted.select("response_id", "run_id", "pos", *COUNTRY_COLUMNS)


def countries_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected country record with the first validation rule it fails."""
    rejected = rejected_countries(read_table(spark, data_dir, "country_responses"))
    return rejected.select(*ENTRY_KEY, "country_name", "reason").distinct()


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each weather payload into one cleaned row per day, with sunshine in hours."""
    days = valid_weather_entries(
        deduplicate_responses(read_table(spark, data_dir, "weather_responses"))
    )
    return days.select("response_id", "run_id", "pos", *WEATHER_DAY.names)


def weather_rejected(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid weather responses and daily entries, and return the quarantine table."""
    quarantine = Store(spark, location).table(REJECTED_WEATHER)
    with staging(spark) as stage:
        quarantine.upsert(
            stage(rejected_weather(read_table(spark, data_dir, "weather_responses")))
        )
    return quarantine.read()


def country_files_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land each country list as a file, ingest the folder, and return the file manifest."""
    store = Store(spark, location)
    folder = f"{store.location}/landing/country_lists"
    landing.land_country_lists(read_table(spark, data_dir, "country_responses"), folder)
    landed.ingest_country_files(store, folder)
    return store.read(landed.COUNTRY_MANIFEST)


def weather_files_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Land the weather responses as a folder of JSON lines per run, ingest each once, and return the manifest."""
    store = Store(spark, location)
    folder = f"{store.location}/landing/weather"
    landing.land_weather_responses(
        read_table(spark, data_dir, "weather_responses"), folder
    )
    landed.ingest_weather_folders(store, folder)
    return store.read(landed.WEATHER_MANIFEST)


def weather_payload_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the clean history as payloads that can be re-ingested, and return the written archive."""
    folder = f"{Store(spark, location).location}/{ARCHIVE_FOLDER}"
    landing.write_weather_archive(
        monthly_payloads(read_table(spark, data_dir, "daily_weather")), folder
    )
    return landing.read_weather_archive(spark, folder)


def weather_archive_restore(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate a recovery: archive the clean history, restore it into an empty store, and return the fact table."""
    store = Store(spark, location).create()
    weather_payload_export(spark, data_dir, store.location)
    landed.restore_weather_archive(store, f"{store.location}/{ARCHIVE_FOLDER}")
    return store.read(DAILY_WEATHER).select(*WEATHER_DAY.names)
