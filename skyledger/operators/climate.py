"""Climate reports across countries and periods. Null, NaN and infinite readings are treated as missing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from skyledger.functions import exact
from skyledger.functions.dates import month_start
from skyledger.functions.numbers import all_finite, midpoint_temperature
from skyledger.operators.weather import nullify_non_finite
from skyledger.schemas import TEMPERATURES

WET_DAY_MM = 1.0


def is_frost_day() -> Column:
    return col("temperature_min_c") < 0


def is_wet_day() -> Column:
    return col("precipitation_mm") >= WET_DAY_MM


def monthly_tallies(weather: DataFrame) -> DataFrame:
    """Compute counts and exact partial aggregates per country and month, mergeable to any coarser grain."""
    return (
        nullify_non_finite(weather)
        .groupBy("country_name", month_start("date").alias("month"))
        .agg(
            count("*").alias("days_observed"),
            count_if(is_frost_day()).alias("frost_days"),
            count_if(is_wet_day()).alias("wet_days"),
            exact.sum_state(*TEMPERATURES).alias("temperature"),
            exact.sum_state("precipitation_mm").alias("rain"),
            exact.sum_state("sunshine_hours").alias("sunshine"),
        )
    )


def monthly_summary(weather: DataFrame) -> DataFrame:
    """Return days observed, mean temperature and total precipitation per country and month."""
    return monthly_tallies(weather).select(
        "country_name",
        "month",
        "days_observed",
        exact.mean("temperature").alias("avg_temperature_c"),
        exact.total("rain").alias("total_precipitation_mm"),
    )


def climate_rollup(weather: DataFrame) -> DataFrame:
    """Roll up metrics by month, year and ``all`` time, per ``country`` and across ``all`` countries.

    The six grouping sets are merged from the monthly aggregates, so the fact table is scanned and grouped once.
    """
    count_cols = ("days_observed", "frost_days", "wet_days")
    grouping_sets = [
        scope + period
        for scope in (["country_name"], [])
        for period in (["month"], ["year"], [])
    ]
    rollup = (
        monthly_tallies(weather)
        .withColumns(
            {
                "year": date_format("month", "yyyy"),
                "month": date_format("month", "yyyy-MM"),
            }
        )
        .groupingSets(grouping_sets, "country_name", "month", "year")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(exact.merge(name) for name in ("temperature", "rain", "sunshine")),
        )
    )
    return rollup.select(
        when(isnull("country_name"), "all").otherwise("country").alias("scope"),
        coalesce("country_name", lit("")).alias("country_name"),
        coalesce("month", "year", lit("all")).alias("period"),
        *count_cols,
        exact.mean("temperature").alias("avg_temperature_c"),
        exact.total("rain").alias("total_precipitation_mm"),
        exact.mean("sunshine").alias("avg_sunshine_hours"),
    )


def monthly_rank_moves(weather: DataFrame) -> DataFrame:
    """Rank countries by monthly mean temperature, warmest first, with the rank gain since the previous month.

    Ties share a rank. Ranking a month's countries directly would sort them all in one task, so ranks are
    computed on the month's distinct two-decimal means, of which there are a few thousand, and joined back.
    """
    join_key = ["month", "avg_temperature_c"]
    means = monthly_summary(weather.filter(all_finite(*TEMPERATURES))).select(
        *join_key, "country_name"
    )
    rank_window = Window.partitionBy("month").orderBy(desc("avg_temperature_c"))
    n_warmer = F.sum("count").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        means.groupBy(*join_key)
        .count()
        .select(*join_key, (zeroifnull(n_warmer) + 1).cast("int").alias("place"))
    )

    country_window = Window.partitionBy("country_name").orderBy("month")
    is_consecutive_month = lag("month").over(country_window) == add_months("month", -1)
    rank_gain = when(
        is_consecutive_month, lag("place").over(country_window) - col("place")
    )
    return means.join(ranks, join_key).select(
        "month",
        "country_name",
        "avg_temperature_c",
        "place",
        rank_gain.alias("places_gained"),
    )


def population_weighted_weather(countries: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the population-weighted temperature and the populations with frost and with rain, per date."""
    population = col("population")
    temperature = midpoint_temperature()

    def sum_population_if(condition: Column) -> Column:
        return F.sum(when(condition, population).otherwise(0))

    populated_countries = countries.filter(population > 0).select(
        "country_name", "population"
    )
    total_weight = F.sum(when(temperature.isNotNull(), population.cast("double")))
    return (
        nullify_non_finite(weather)
        .join(populated_countries, "country_name")
        .groupBy("date")
        .agg(
            count("*").alias("countries_observed"),
            (F.sum(temperature * population) / total_weight).alias(
                "weighted_temperature_c"
            ),
            sum_population_if(is_frost_day()).alias("people_in_frost"),
            sum_population_if(is_wet_day()).alias("people_in_rain"),
        )
    )
