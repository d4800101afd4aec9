"""Data quality checks for stored tables and staged batches."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import changes, constraints, coverage, quality
from skyledger.sources.inputs import read_table, read_tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven post-load data quality checks."""
    return quality.quality_report(
        *read_tables(
            spark,
            data_dir,
            "raw_countries",
            "raw_weather",
            "countries",
            "daily_weather",
        )
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that fail the temperature, precipitation or sunshine range checks."""
    return quality.range_violations(read_table(spark, data_dir, "daily_weather"))


def countries_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that fail the coverage check because they have no weather data."""
    return coverage.countries_without_weather(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def stale_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that pass the coverage check but have only stale data."""
    return coverage.stale_countries(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of date-range requests needed to backfill gaps in the stored history."""
    return coverage.backfill_requests(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and primary key violations in each staged batch."""
    return constraints.constraint_violations(
        *read_tables(spark, data_dir, "country_batches", "weather_batches")
    )


def orphan_weather_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in staged weather rows that match no stored country, and suggest the likely spelling."""
    return constraints.orphan_weather_names(
        *read_tables(spark, data_dir, "weather_batches", "countries")
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the weather upsert, reporting inserts, updates and readings it would overwrite with null."""
    return changes.upsert_change_feed(
        *read_tables(spark, data_dir, "weather_batches", "countries", "daily_weather")
    )


def raw_clean_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the clean readings against the raw payloads and return the mismatches."""
    raw_weather = read_table(spark, data_dir, "raw_weather")
    return changes.raw_clean_reconcile(
        raw_weather, read_table(spark, data_dir, "daily_weather")
    )


def country_list_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each region's latest country list against the stored one, reporting additions, removals and changes."""
    return changes.country_list_diff(
        *read_tables(spark, data_dir, "country_responses", "raw_countries")
    )
