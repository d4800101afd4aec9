"""Rankings and summaries of the stored weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import views
from skyledger.operators.views import PREVIEW_SIZE, TOP_LIST_SIZE
from skyledger.sources.inputs import read_table, read_tables

VIEWS_SIDE_BY_SIDE = """
    SELECT country_name, summary.capital_city, summary.days_observed, summary.total_sunshine_hours,
           warmth.avg_temperature_c, warmth.days_observed AS temperature_days,
           rain.total_precipitation_mm, rain.days_observed AS rainfall_days
    FROM v_30day_summary AS summary
    LEFT JOIN v_avg_temperature_ranking AS warmth USING (country_name)
    LEFT JOIN v_most_rainfall AS rain USING (country_name)
"""


def temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank capitals by mean temperature over all stored history, warmest first."""
    return views.temperature_ranking(read_table(spark, data_dir, "daily_weather"))


def rainfall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by total precipitation over all stored history, wettest first."""
    return views.rainfall_ranking(read_table(spark, data_dir, "daily_weather"))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all readings per country and include its capital, population and area."""
    return views.period_summary(
        *read_tables(spark, data_dir, "countries", "daily_weather")
    )


def country_summary_lookup(
    spark: SparkSession, data_dir: str, country_name: str = "Ostrevane Union"
) -> DataFrame:
    """Look up one country's summary by exact name."""
    return views.country_summary(
        *read_tables(spark, data_dir, "countries", "daily_weather"), country_name
    )


def lookback_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarise the 30-day lookback window of a load on ``as_of``, which defaults to the latest load date."""
    return views.lookback_summary(
        *read_tables(spark, data_dir, "countries", "daily_weather"), as_of
    )


def warmest_capitals(
    spark: SparkSession, data_dir: str, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the ``k`` warmest capitals, with their mean highs and lows."""
    return views.warmest_capitals(read_table(spark, data_dir, "daily_weather"), k)


def wettest_capitals(
    spark: SparkSession, data_dir: str, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` capitals by total precipitation, with their daily mean."""
    return views.wettest_capitals(read_table(spark, data_dir, "daily_weather"), k)


def sunniest_capitals(
    spark: SparkSession, data_dir: str, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` capitals by total sunshine, with their daily mean."""
    return views.sunniest_capitals(
        *read_tables(spark, data_dir, "countries", "daily_weather"), k
    )


def coldest_days(
    spark: SparkSession, data_dir: str, k: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the ``k`` coldest days on record across all capitals."""
    return views.coldest_days(read_table(spark, data_dir, "daily_weather"), k)


def preview_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five warmest and five wettest capitals, as shown at the end of a load."""
    return views.preview_boards(read_table(spark, data_dir, "daily_weather"))


def publish_views(
    spark: SparkSession, data_dir: str, question: str = VIEWS_SIDE_BY_SIDE
) -> DataFrame:
    """Publish the clean tables and the three views, then run the SQL query ``question`` against them."""
    views.publish_views(*read_tables(spark, data_dir, "countries", "daily_weather"))
    return spark.sql(question)
