"""Find countries and dates that are missing from the stored weather data.

The *horizon* is the latest date in the whole fact table. That table has one row per country and date,
so a per-country window partition is bounded by the number of dates, regardless of the country count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    when,
)

from skyledger.functions.dates import ARCHIVE_LAG_DAYS, DEFAULT_LOOKBACK_DAYS
from skyledger.operators.weather import nullify_nan
from skyledger.schemas import READINGS


def horizon(weather: DataFrame) -> Column:
    """Return the latest date in ``weather`` as a scalar subquery; null if the table is empty."""
    return weather.agg(F.max("date")).scalar()


def countries_without_weather(countries: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the countries that have no weather rows, with their capital and its coordinates."""
    covered = weather.select("country_name").distinct()
    missing = countries.join(covered, "country_name", "left_anti")
    return missing.select("country_name", "capital_city", "latitude", "longitude")


def stale_countries(
    countries: DataFrame,
    weather: DataFrame,
    max_lag_days: int = ARCHIVE_LAG_DAYS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the countries whose latest reading is more than ``max_lag_days`` before the horizon.

    A failed fetch leaves older rows in place, so these countries still pass the coverage check.
    """
    has_reading = coalesce(*READINGS).isNotNull()
    age_days = datediff("horizon", "date")
    return (
        nullify_nan(weather)
        .withColumn("horizon", horizon(weather))
        .groupBy("country_name")
        .agg(
            F.max(when(has_reading, col("date"))).alias("last_date"),
            F.min(when(has_reading, age_days)).alias("days_behind"),
            F.max("loaded_at").alias("last_loaded_at"),
            count_if(has_reading & (age_days < lookback_days)).alias("recent_days"),
        )
        .filter(col("days_behind") > max_lag_days)
        .join(countries.select("country_name"), "country_name")
    )


def backfill_requests(
    countries: DataFrame, weather: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the fewest date ranges that fill each country's gaps between its first date and the horizon.

    A country with no weather rows gets one range of ``lookback_days`` ending at the horizon.
    """
    next_date = lead("date").over(Window.partitionBy("country_name").orderBy("date"))
    gap_boundaries = weather.select(
        "country_name", "date", next_date.alias("next_date")
    ).filter(isnull("next_date") | (datediff("next_date", "date") > 1))
    start = coalesce(date_add("date", 1), date_sub("horizon", lookback_days - 1))
    end = coalesce(date_sub("next_date", 1), "horizon")
    return (
        countries.join(gap_boundaries, "country_name", "left")
        .withColumn("horizon", horizon(weather))
        .select(
            "country_name",
            start.alias("start_date"),
            end.alias("end_date"),
            (datediff(end, start) + 1).alias("days"),
            "latitude",
            "longitude",
        )
        .filter(col("days") > 0)
    )
