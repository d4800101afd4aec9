"""Ingest landed files and track them in manifest tables."""

import logging

from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, isnotnull, when, zeroifnull

from skyledger.functions.dates import timestamp_literal, utc_now
from skyledger.functions.json_text import json_array_elements
from skyledger.loads.responses import ENTRY_KEY
from skyledger.operators.countries import accepted_countries
from skyledger.operators.responses import as_successful_responses, is_usable_weather
from skyledger.operators.weather import valid_weather_entries
from skyledger.runtime.scratch import staging
from skyledger.schemas import BIGINT, BOOLEAN, COUNTRY, DATE, INT, WEATHER_DAY, struct
from skyledger.sources import landing
from skyledger.sources.store import BY_RUN, DAILY_WEATHER, Store
from skyledger.sources.table import TableSpec

log = logging.getLogger(__name__)

_ENTRY = struct(response_id=BIGINT, run_id=BIGINT, pos=INT)
LANDED_COUNTRIES = TableSpec(
    "landed_countries", struct(_ENTRY, COUNTRY), ENTRY_KEY, partitioning=BY_RUN
)
LANDED_WEATHER = TableSpec(
    "landed_weather", struct(_ENTRY, WEATHER_DAY), ENTRY_KEY, partitioning=BY_RUN
)
COUNTRY_MANIFEST = TableSpec(
    "country_manifest",
    struct(
        response_id=BIGINT,
        run_id=BIGINT,
        size_bytes=BIGINT,
        readable=BOOLEAN,
        records=BIGINT,
        accepted=BIGINT,
    ),
    ("response_id",),
    partitioning=BY_RUN,
)
WEATHER_MANIFEST = TableSpec(
    "weather_manifest",
    struct(
        run_id=BIGINT,
        lines=BIGINT,
        responses=BIGINT,
        usable=BIGINT,
        day_rows=BIGINT,
        first_date=DATE,
        last_date=DATE,
    ),
    ("run_id",),
)


def ingest_country_files(store: Store, folder: str) -> None:
    """Upsert the accepted records of every file in ``folder``. Unreadable files are only flagged in the manifest.

    Landed files are immutable, so a run's folder is read only if it has more files than the manifest lists.
    """
    manifest_counts = dict(
        store.read(COUNTRY_MANIFEST).groupBy("run_id").count().collect()
    )
    file_counts = landing.landed_file_counts(store.spark, folder)
    pending_ids = [
        run_id
        for run_id, count in file_counts.items()
        if count > manifest_counts.get(run_id, 0)
    ]
    if not pending_ids:
        return
    with staging(store.spark) as stage:
        # Small files are slow to open, so read them once and compact them.
        documents = stage(
            landing.read_country_lists(store.spark, folder, pending_ids).hint(
                "rebalance"
            )
        )
        records = stage(accepted_countries(documents))
        accepted_counts = records.groupBy("response_id").agg(
            F.count("*").alias("accepted")
        )
        manifest = (
            documents.withColumn(
                "records", array_size(json_array_elements(col("payload")))
            )
            .withColumn("readable", isnotnull("records"))
            .join(accepted_counts, "response_id", "left")
            .withColumn("accepted", when(col("readable"), zeroifnull("accepted")))
        )
        store.upsert({LANDED_COUNTRIES: records, COUNTRY_MANIFEST: manifest})
    if unreadable_count := store.read(COUNTRY_MANIFEST).filter("NOT readable").count():
        log.warning(
            "%d unreadable files are listed in %s",
            unreadable_count,
            COUNTRY_MANIFEST.name,
        )


def ingest_weather_folders(store: Store, folder: str) -> list[int]:
    """Flatten all run folders missing from the manifest in a single pass and return their run ids.

    The manifest is written last, so the next ingest overwrites any rows left by an interrupted one.
    """
    ingested_ids = {
        run_id for (run_id,) in store.read(WEATHER_MANIFEST).select("run_id").collect()
    }
    pending_ids = [
        run_id
        for run_id in landing.list_landed_runs(store.spark, folder)
        if run_id not in ingested_ids
    ]
    if not pending_ids:
        return []
    weather_table = store.table(LANDED_WEATHER)
    partitions = list(map(str, pending_ids))
    with staging(store.spark) as stage:
        responses = stage(
            landing.read_weather_responses(store.spark, folder, pending_ids)
            .groupBy("response_id", "run_id", "country_name", "http_status", "payload")
            .agg(F.count("*").alias("lines"))
        )
        weather_table.replace(valid_weather_entries(responses), partitions)
        input_stats = responses.groupBy("run_id").agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("responses"),
            count_if(is_usable_weather()).alias("usable"),
        )
        output_stats = (
            weather_table.read(partitions)
            .groupBy("run_id")
            .agg(
                F.count("*").alias("day_rows"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )
        store.table(WEATHER_MANIFEST).upsert(
            input_stats.join(output_stats, "run_id", "left").fillna({"day_rows": 0})
        )
    return pending_ids


def restore_weather_archive(store: Store, folder: str) -> None:
    """Upsert daily weather from an archive. These rows have no source metadata, so loaded rows take precedence."""
    with staging(store.spark) as stage:
        documents = landing.read_weather_archive(store.spark, folder)
        weather = stage(
            valid_weather_entries(as_successful_responses(documents)).select(
                *WEATHER_DAY.names
            )
        )
        store.upsert(
            {
                DAILY_WEATHER: weather.withColumn(
                    "loaded_at", timestamp_literal(utc_now())
                )
            }
        )
