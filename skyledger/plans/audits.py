"""Audits of the weather API and the data ingested by load runs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import estimates, fetch_health, payload_audit
from skyledger.sources.inputs import read_table, read_tables


def response_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful responses whose dates do not match the requested date range."""
    return payload_audit.response_window_check(
        read_table(spark, data_dir, "weather_responses")
    )


def payload_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how much padding, truncation and cleaning each series needs per run."""
    return payload_audit.payload_series_profile(
        read_table(spark, data_dir, "weather_responses")
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON key the API has returned, to detect schema drift that a load would ignore."""
    return payload_audit.payload_key_drift(
        read_table(spark, data_dir, "weather_responses")
    )


def payload_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% sample of responses, stratified by run and status, for manual review."""
    return estimates.audit_sample(read_table(spark, data_dir, "weather_responses"))


def run_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries, skipped requests, throttling and latency for each run."""
    return fetch_health.run_fetch_report(
        *read_tables(spark, data_dir, "load_runs", "weather_responses")
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of each reading, for choosing range check thresholds."""
    return estimates.reading_quantiles(read_table(spark, data_dir, "daily_weather"))


def approx_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct country-days per run and cumulatively across runs."""
    return estimates.load_coverage(
        *read_tables(spark, data_dir, "weather_batches", "load_runs")
    )


def approx_most_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently refetched countries that account for at least 1% of the load volume."""
    return estimates.most_reloaded_countries(
        read_table(spark, data_dir, "weather_batches")
    )
