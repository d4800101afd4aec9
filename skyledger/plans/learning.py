"""Models fitted to the stored weather. Predictive models are evaluated on the latest 30 days."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import faults, forecasts, seasons, skill, sunshine, zones
from skyledger.sources.inputs import read_table, read_tables


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster capitals into five zones by temperature, precipitation and sunshine."""
    return zones.climate_zones(read_table(spark, data_dir, "daily_weather"))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and amplitude of the annual temperature curve for each capital with a year of data."""
    return seasons.seasonal_curve_fit(read_table(spark, data_dir, "daily_weather"))


def next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead forecast of each capital's daily high with the observed value."""
    return forecasts.next_day_temperature(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def rain_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead probability of a wet day with the observed outcome."""
    return forecasts.rain_tomorrow(read_table(spark, data_dir, "daily_weather"))


def sunshine_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid sunshine values from day length and the day's other readings."""
    return sunshine.sunshine_imputation(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def faulty_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each stored day's readings, given their location and season."""
    return faults.faulty_reading_scores(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predictive model's test set error with that of a naive baseline."""
    return skill.model_skill(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )
