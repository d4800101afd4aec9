"""Change history of countries and their readings across loads."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.loads.batches import COUNTRY_HISTORY, write_country_history
from skyledger.operators import history, renames, revisions, views
from skyledger.sources.inputs import read_table, read_tables
from skyledger.sources.store import Store


def country_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 country history, preserving versions that the dimension upsert overwrites."""
    store = Store(spark, location)
    write_country_history(store, read_table(spark, data_dir, "country_batches"))
    return store.read(COUNTRY_HISTORY)


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose readings were revised between fetches, with the time of the last revision."""
    return revisions.weather_revisions(read_table(spark, data_dir, "weather_batches"))


def capital_at_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather rows by the capital listed as of their staging time, to detect series that mix locations."""
    return history.capital_at_load_time(
        *read_tables(spark, data_dir, "weather_batches", "country_batches")
    )


def renamed_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's current and former names, linking them by shared capitals."""
    return renames.renamed_country_groups(
        *read_tables(spark, data_dir, "countries", "country_batches")
    )


def renamed_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period summary with each country's history merged under its canonical (alphabetically first) name."""
    countries, batches, weather = read_tables(
        spark, data_dir, "countries", "country_batches", "daily_weather"
    )
    groups = renames.renamed_country_groups(countries, batches)
    return views.period_summary(
        *renames.apply_canonical_names(groups, countries, weather)
    )
