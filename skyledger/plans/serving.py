"""Scenarios that check the visibility of store writes to readers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.loads.batches import upsert_country_batches, upsert_weather_batches
from skyledger.loads.full import LoadInputs, run_load
from skyledger.loads.publishing import publish
from skyledger.loads.rebuild import rebuild_clean_layer
from skyledger.runtime.scratch import materialize
from skyledger.sources.inputs import read_table
from skyledger.sources.store import Store

ACROSS_THE_VIEWS = """
    SELECT country_name, summary.capital_city, summary.population, summary.days_observed, summary.total_sunshine_hours,
           warmth.avg_temperature_c, warmth.days_observed AS temperature_days,
           rain.total_precipitation_mm, rain.days_observed AS rainfall_days
    FROM v_30day_summary AS summary
    LEFT JOIN v_avg_temperature_ranking AS warmth USING (country_name)
    LEFT JOIN v_most_rainfall AS rain USING (country_name)
"""
FILES_BESIDE_NAMES = """
    SELECT country_name, stored.capital_city, zeroifnull(file_rows) AS file_rows, zeroifnull(table_rows) AS table_rows,
           summary.days_observed, summary.period_end, warmth.avg_temperature_c, rain.total_precipitation_mm
    FROM {country_files} AS stored
    LEFT JOIN (SELECT country_name, count(*) AS file_rows FROM {weather_files} GROUP BY ALL) USING (country_name)
    LEFT JOIN (SELECT country_name, count(*) AS table_rows FROM daily_weather GROUP BY ALL) USING (country_name)
    LEFT JOIN v_30day_summary AS summary USING (country_name)
    LEFT JOIN v_avg_temperature_ranking AS warmth USING (country_name)
    LEFT JOIN v_most_rainfall AS rain USING (country_name)
"""


def views_follow_writes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish a store once, write to it three times, and run the same query against the views at each ``stage``."""
    store = Store(spark, location).create(copy_of=data_dir)
    stages = {
        "stored": lambda: publish(store, temporary=store.is_trial),
        "rebuild_from_raw": lambda: rebuild_clean_layer(store),
        "countries_upsert": lambda: upsert_country_batches(
            store, read_table(spark, data_dir, "country_batches")
        ),
        "weather_upsert": lambda: upsert_weather_batches(
            store, read_table(spark, data_dir, "weather_batches")
        ),
    }
    results = []
    for stage, run_stage in stages.items():
        run_stage()
        results.append(
            materialize(
                spark.sql(ACROSS_THE_VIEWS).select(lit(stage).alias("stage"), "*")
            )
        )
    return reduce(DataFrame.union, results)


def store_second_session(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a store twice, then count and summarise each country in a new session, via file paths and the catalog."""
    store = Store(spark, location).create(copy_of=data_dir)
    # A store opened by location is not a trial store, so the load registers its tables and views in the shared catalog.
    run_load(Store.open(spark, store.location), LoadInputs.read(spark, data_dir))
    upsert_weather_batches(store, read_table(spark, data_dir, "weather_batches"))

    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return reader_session.sql(
        FILES_BESIDE_NAMES,
        country_files=reader_session.read.parquet(f"{store.location}/countries"),
        weather_files=reader_session.read.parquet(f"{store.location}/daily_weather"),
    )
