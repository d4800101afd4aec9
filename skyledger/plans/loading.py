"""Jobs that load service responses and stored payloads into a copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from skyledger.functions import bitsets
from skyledger.functions.dates import DEFAULT_LOOKBACK_DAYS
from skyledger.loads.full import LoadInputs, run_load, verify
from skyledger.loads.rebuild import rebuild_clean_layer
from skyledger.loads.responses import (
    countries_with_response_id,
    load_country_responses,
    load_weather_responses,
    weather_with_response_id,
)
from skyledger.loads.schedule import RUN_LOG, load_pending_runs
from skyledger.operators.views import period_summary
from skyledger.schemas import WEATHER_DAY
from skyledger.sources.inputs import read_table
from skyledger.sources.store import COUNTRIES, DAILY_WEATHER, Store


def full_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    default_lookback: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Run the full load for all runs and return the fact table with each row's source run ID, if any."""
    store = Store(spark, location).create(copy_of=data_dir)
    run_load(store, LoadInputs.read(spark, data_dir), default_lookback)
    return store.read(DAILY_WEATHER).select(*WEATHER_DAY.names, "run_id")


def full_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate a recovery: stop the load after its raw writes, restart it, and return the period summary."""
    store = Store(spark, location).create(copy_of=data_dir)
    run_load(store, LoadInputs.read(spark, data_dir), stop_after_raw=True)
    run_load(store, LoadInputs.read(spark, data_dir))
    recovered_store = Store.open(spark, store.location)
    return period_summary(
        recovered_store.read(COUNTRIES), recovered_store.read(DAILY_WEATHER)
    )


def first_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load an empty store from the responses alone and return the results of the seven data quality checks."""
    store = Store(spark, location)
    run_load(store, LoadInputs.read(spark, data_dir))
    return verify(store)


def scheduled_loads(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the runs sequentially and return the run log, which records the store's counts after each run."""
    store = Store(spark, location).create(copy_of=data_dir)
    load_pending_runs(store, LoadInputs.read(spark, data_dir))
    return store.read(RUN_LOG)


def country_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the country lists and return the dimension table with each row's source response ID, if any."""
    store = Store(spark, location).create(copy_of=data_dir)
    load_country_responses(store, read_table(spark, data_dir, "country_responses"))
    return countries_with_response_id(store)


def weather_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load weather for stored countries and return the fact table with each row's source response ID, if any."""
    store = Store(spark, location).create(copy_of=data_dir)
    load_weather_responses(store, read_table(spark, data_dir, "weather_responses"))
    return weather_with_response_id(store)


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the clean layer from the raw layer and return the fact table, flagging rows rebuilt from a payload."""
    store = Store(spark, location).create(copy_of=data_dir)
    day = unix_date("date")
    # Day keys look small on disk but are large once broadcast, so pack them into one bitset per country.
    bitset_words = (
        rebuild_clean_layer(store)
        .groupBy("country_name", bitsets.word(day))
        .agg(bitsets.bits(day))
    )
    rebuilt = bitset_words.groupBy("country_name").agg(
        bitsets.collect_bitset().alias("rebuilt")
    )
    facts = (
        store.read(DAILY_WEATHER)
        .select(*WEATHER_DAY.names)
        .join(rebuilt, "country_name", "left")
    )
    capitals = store.read(COUNTRIES).select(
        "country_name", "capital_city", "population"
    )
    return facts.withColumn("rebuilt", bitsets.contains("rebuilt", day)).join(
        capitals, "country_name", "left"
    )
