"""The three analytical views and the queries built on them.

The views cover all stored history. NaN is treated as null, infinities propagate, and out-of-range
readings are included unchanged. Aggregates and rounding follow :mod:`skyledger.functions.exact`. Ties
are broken by country name, so ordering is deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    to_date,
)

from skyledger.functions import exact
from skyledger.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    validate_lookback,
    lookback_window,
)
from skyledger.functions.exact import mean_sql, rounded_sql, sum_state_sql, total_sql
from skyledger.functions.numbers import not_missing_sql
from skyledger.operators.weather import nullify_nan
from skyledger.schemas import READINGS, TEMPERATURES

TOP_LIST_SIZE = 10
PREVIEW_SIZE = 5

# The views are SQL templates over ``{countries}`` and ``{daily_weather}`` so they can be stored in a catalog.
_TEMPERATURE_RANKING = f"""
    SELECT country_name, {mean_sql("temperature")} AS avg_temperature_c,
           {mean_sql("high")} AS avg_max_c, {mean_sql("low")} AS avg_min_c, temperature.days AS days_observed
    FROM (
        SELECT country_name, {sum_state_sql(*TEMPERATURES)} AS temperature,
               {sum_state_sql("temperature_max_c")} AS high, {sum_state_sql("temperature_min_c")} AS low
        FROM {{daily_weather}} WHERE {not_missing_sql(*TEMPERATURES)} GROUP BY country_name
    )
    ORDER BY avg_temperature_c DESC NULLS LAST, country_name
"""
_RAINFALL_RANKING = f"""
    SELECT country_name, {total_sql("rain")} AS total_precipitation_mm,
           {mean_sql("rain")} AS avg_daily_precipitation_mm, rain.days AS days_observed
    FROM (
        SELECT country_name, {sum_state_sql("precipitation_mm")} AS rain
        FROM {{daily_weather}} WHERE {not_missing_sql("precipitation_mm")} GROUP BY country_name
    )
    ORDER BY total_precipitation_mm DESC NULLS LAST, country_name
"""
_PERIOD_SUMMARY = f"""
    SELECT country_name, capital_city, population, area_km2, days_observed, period_start, period_end,
           {mean_sql("temperature")} AS avg_temperature_c,
           {rounded_sql("lowest")} AS min_temperature_c, {rounded_sql("highest")} AS max_temperature_c,
           {total_sql("rain")} AS total_precipitation_mm, {mean_sql("rain")} AS avg_daily_precipitation_mm,
           {rounded_sql("peak_wind")} AS peak_wind_speed_kmh, {mean_sql("wind")} AS avg_wind_speed_kmh,
           {total_sql("sunshine")} AS total_sunshine_hours, {mean_sql("sunshine")} AS avg_daily_sunshine_hours
    FROM (
        SELECT country_name, count(*) AS days_observed, min(date) AS period_start, max(date) AS period_end,
               min(temperature_min_c) AS lowest, max(temperature_max_c) AS highest,
               max(wind_speed_max_kmh) AS peak_wind,
               {sum_state_sql(*TEMPERATURES)} AS temperature, {sum_state_sql("precipitation_mm")} AS rain,
               {sum_state_sql("wind_speed_max_kmh")} AS wind, {sum_state_sql("sunshine_hours")} AS sunshine
        FROM (
            SELECT country_name, date, {", ".join(f"nanvl({name}, NULL) AS {name}" for name in READINGS)}
            FROM {{daily_weather}}
        )
        GROUP BY country_name
    )
    JOIN {{countries}} USING (country_name)
    ORDER BY country_name
"""
VIEWS = {
    "v_avg_temperature_ranking": _TEMPERATURE_RANKING,
    "v_most_rainfall": _RAINFALL_RANKING,
    "v_30day_summary": _PERIOD_SUMMARY,
}


def temperature_ranking(weather: DataFrame) -> DataFrame:
    """Rank countries from warmest to coldest, using days with both a minimum and a maximum temperature."""
    return weather.sparkSession.sql(_TEMPERATURE_RANKING, daily_weather=weather)


def rainfall_ranking(weather: DataFrame) -> DataFrame:
    """Rank countries from wettest to driest, using days with a precipitation reading, including zero."""
    return weather.sparkSession.sql(_RAINFALL_RANKING, daily_weather=weather)


def period_summary(countries: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise all readings for each country with weather data, ordered by country name.

    ``days_observed`` counts rows, even those without readings. The fact table is aggregated before the
    join, so both sides have one row per country.
    """
    return weather.sparkSession.sql(
        _PERIOD_SUMMARY, countries=countries, daily_weather=weather
    )


def publish_views(countries: DataFrame, weather: DataFrame) -> None:
    """Register both DataFrames as temp views under the clean table names, then define the analytical views."""
    countries.createOrReplaceTempView("countries")
    weather.createOrReplaceTempView("daily_weather")
    define_views(weather.sparkSession, temporary=True)


def define_views(spark: SparkSession, temporary: bool) -> None:
    """Create the :data:`VIEWS` over ``countries`` and ``daily_weather``, which are resolved at query time."""
    for name, query in VIEWS.items():
        define_view(
            spark,
            name,
            query.format(countries="countries", daily_weather="daily_weather"),
            temporary,
        )


def define_view(spark: SparkSession, name: str, query: str, temporary: bool) -> None:
    """Create or replace a non-materialised view, dropping any temp view that would shadow it."""
    if not temporary:
        spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW {name} AS {query}")


def country_summary(
    countries: DataFrame, weather: DataFrame, country_name: str
) -> DataFrame:
    """Return the summary for an exact country name match, if any. The filter is pushed down to both scans."""
    country_filter = col("country_name") == country_name
    return period_summary(
        countries.filter(country_filter), weather.filter(country_filter)
    )


def lookback_summary(
    countries: DataFrame,
    weather: DataFrame,
    as_of: date | None = None,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Summarise the lookback window that a load on ``as_of`` would request.

    This makes countries with long and short histories comparable. ``as_of`` defaults to the latest load
    date, which is collected first so that the window bounds are pushed down to the scan as literals.
    """
    validate_lookback(days)
    if as_of is None:
        (as_of,) = weather.agg(to_date(F.max("loaded_at"))).first()
    in_window = col("date").between(*lookback_window(lit(as_of).cast("date"), days))
    return period_summary(countries, weather.filter(in_window)).select(
        "country_name",
        "capital_city",
        "days_observed",
        "avg_temperature_c",
        "total_precipitation_mm",
        "total_sunshine_hours",
        "peak_wind_speed_kmh",
    )


def warmest_capitals(weather: DataFrame, k: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the top ``k`` rows of :func:`temperature_ranking`."""
    return temperature_ranking(weather).limit(k).drop("days_observed")


def wettest_capitals(weather: DataFrame, k: int = TOP_LIST_SIZE) -> DataFrame:
    """Return the top ``k`` rows of :func:`rainfall_ranking`."""
    return rainfall_ranking(weather).limit(k).drop("days_observed")


def sunniest_capitals(
    countries: DataFrame, weather: DataFrame, k: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` countries in :func:`period_summary` by total sunshine, with nulls last."""
    sunshine = period_summary(countries, weather).select(
        "country_name", "total_sunshine_hours", "avg_daily_sunshine_hours"
    )
    return sunshine.orderBy(
        desc_nulls_last("total_sunshine_hours"), "country_name"
    ).limit(k)


def coldest_days(weather: DataFrame, k: int = PREVIEW_SIZE) -> DataFrame:
    """Return the ``k`` lowest minimum temperatures on record. A country may appear more than once."""
    lows = weather.filter(not_missing_sql("temperature_min_c")).select(
        "country_name", "date", "temperature_min_c"
    )
    return lows.orderBy("temperature_min_c", "country_name", "date").limit(k)


def preview_boards(weather: DataFrame, k: int = PREVIEW_SIZE) -> DataFrame:
    """Return the top ``k`` of both rankings in one scan, as ``board``, ``place``, ``country_name`` and ``value``.

    Spark applies the limit on ``place`` within each task, so a task shuffles at most ``k`` rows per ranking.
    """
    country_aggregates = (
        nullify_nan(weather)
        .groupBy("country_name")
        .agg(
            exact.sum_state(*TEMPERATURES).alias("warmest"),
            exact.sum_state("precipitation_mm").alias("wettest"),
        )
    )
    entries = [
        struct(
            lit(ranking).alias("board"),
            metric_fn(ranking).alias("value"),
            col(f"{ranking}.days"),
        )
        for ranking, metric_fn in (("warmest", exact.mean), ("wettest", exact.total))
    ]
    rank_window = Window.partitionBy("board").orderBy(
        desc_nulls_last("value"), "country_name"
    )
    return (
        country_aggregates.select("country_name", inline(array(*entries)))
        .filter(col("days") > 0)
        .select(
            "board",
            row_number().over(rank_window).alias("place"),
            "country_name",
            "value",
        )
        .filter(col("place") <= k)
    )
