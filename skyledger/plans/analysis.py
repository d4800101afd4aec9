"""Climate reports, time series and comparisons between neighbouring capitals."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, neighbours, proximity, series
from skyledger.sources.inputs import read_table, read_tables


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, yearly and all-time aggregates per country and across all countries."""
    return climate.climate_rollup(read_table(spark, data_dir, "daily_weather"))


def monthly_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank capitals by monthly mean temperature and report the month-over-month rank change."""
    return climate.monthly_rank_moves(read_table(spark, data_dir, "daily_weather"))


def population_weighted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily population-weighted temperature and the population affected by frost or rain."""
    return climate.population_weighted_weather(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def rolling_30day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day summary as of each stored date."""
    return series.rolling_summary(read_table(spark, data_dir, "daily_weather"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that were unusually warm or cold for their capital and calendar month."""
    return series.temperature_anomalies(read_table(spark, data_dir, "daily_weather"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's longest streak of days with less than 1 mm of precipitation."""
    return series.dry_spells(read_table(spark, data_dir, "daily_weather"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days with highs above the capital's 90th percentile."""
    return series.heat_waves(read_table(spark, data_dir, "daily_weather"))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures across gaps of up to seven days in each capital's time series."""
    return series.gap_interpolation(read_table(spark, data_dir, "daily_weather"))


def nearest_capitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each capital's three nearest neighbours within 100 km, as fallback weather sources."""
    return proximity.nearest_capitals(read_table(spark, data_dir, "countries"))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily highs that are outliers among capitals within 50 km, which range checks cannot detect."""
    return neighbours.neighbour_outliers(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily highs from capitals within 50 km, propagating estimates into outage areas."""
    return neighbours.neighbour_fill(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )
