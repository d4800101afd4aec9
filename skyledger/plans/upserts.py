"""Upserts into individual tables in a copy of the store. Each returns the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skyledger.loads import batches, curated, monthly, quarantine
from skyledger.loads.responses import (
    build_raw_country_changes,
    build_raw_weather_changes,
)
from skyledger.sources.inputs import read_table
from skyledger.sources.store import (
    COUNTRIES,
    DAILY_WEATHER,
    RAW_COUNTRIES,
    RAW_WEATHER,
    SOURCE,
    Store,
)


def raw_countries_replace(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replace each region's stored list with its latest usable response, exactly as received."""
    store = Store(spark, location).create(copy_of=data_dir)
    store.upsert(
        build_raw_country_changes(read_table(spark, data_dir, "country_responses"))
    )
    return store.read(RAW_COUNTRIES).drop(*SOURCE.names)


def raw_weather_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the latest usable weather payload per country name, exactly as received."""
    store = Store(spark, location).create(copy_of=data_dir)
    store.upsert(
        build_raw_weather_changes(read_table(spark, data_dir, "weather_responses"))
    )
    return store.read(RAW_WEATHER).drop(*SOURCE.names)


def countries_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the typed country batches, keeping the latest complete row per country name."""
    store = Store(spark, location).create(copy_of=data_dir)
    batches.upsert_country_batches(
        store, read_table(spark, data_dir, "country_batches")
    )
    return store.read(COUNTRIES).drop(*SOURCE.names)


def weather_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the typed weather batches; a correction replaces the whole row, even with nulls."""
    store = Store(spark, location).create(copy_of=data_dir)
    batches.upsert_weather_batches(
        store, read_table(spark, data_dir, "weather_batches")
    )
    return store.read(DAILY_WEATHER).drop(*SOURCE.names)


def strict_batch_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load only fully valid weather batches and return each batch's validation result and stored row count."""
    store = Store(spark, location).create(copy_of=data_dir)
    batches.load_fully_valid_batches(
        store, read_table(spark, data_dir, "weather_batches")
    )
    row_counts = (
        store.read(DAILY_WEATHER)
        .groupBy("run_id")
        .agg(count("*").alias("rows_in_store"))
    )
    return (
        store.read(batches.BATCH_VERDICTS)
        .join(row_counts, "run_id", "left")
        .fillna({"rows_in_store": 0})
    )


def incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the monthly summary if it is missing, upsert the batches, and refresh only the affected aggregates."""
    store = Store(spark, location).create(copy_of=data_dir)
    if not store.table(monthly.MONTHLY_SUMMARY).exists():
        monthly.build_monthly_summary(store)
    monthly.upsert_and_refresh(store, read_table(spark, data_dir, "weather_batches"))
    return store.read(monthly.MONTHLY_SUMMARY)


def quarantine_replay(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert weather before its countries, replay the quarantine, and return the outcome of each quarantined row."""
    store = Store(spark, location).create(copy_of=data_dir)
    batches.upsert_weather_batches(
        store, read_table(spark, data_dir, "weather_batches")
    )
    batches.upsert_country_batches(
        store, read_table(spark, data_dir, "country_batches")
    )
    quarantine.replay_quarantine(store)
    return store.read(quarantine.REPLAY_OUTCOMES)


def curated_weather(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a continuous daily series with invalid readings removed and short temperature gaps imputed and flagged."""
    store = Store(spark, location).create(copy_of=data_dir)
    curated.curate_weather(store)
    return store.read(curated.CURATED_WEATHER)
