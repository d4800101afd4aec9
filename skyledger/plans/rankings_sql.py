"""DuckDB SQL equivalents of :mod:`skyledger.plans.rankings`."""

from skyledger.plans.common_sql import TEMPERATURES, NULLIFY_NAN, mean, rounded, total


def period_summary_sql(countries: str, weather: str) -> str:
    return f"""
    SELECT country_name, c.capital_city, c.population, c.area_km2, count(*) AS days_observed,
        min(date) AS period_start, max(date) AS period_end,
        {mean(TEMPERATURES)} AS avg_temperature_c,
        {rounded("min(temperature_min_c)")} AS min_temperature_c,
        {rounded("max(temperature_max_c)")} AS max_temperature_c,
        {total("precipitation_mm")} AS total_precipitation_mm,
        {mean("precipitation_mm")} AS avg_daily_precipitation_mm,
        {rounded("max(wind_speed_max_kmh)")} AS peak_wind_speed_kmh,
        {mean("wind_speed_max_kmh")} AS avg_wind_speed_kmh,
        {total("sunshine_hours")} AS total_sunshine_hours,
        {mean("sunshine_hours")} AS avg_daily_sunshine_hours
    FROM {countries} AS c JOIN (SELECT {NULLIFY_NAN} FROM {weather}) USING (country_name)
    GROUP BY 1, 2, 3, 4 ORDER BY 1
    """


def _temperature_ranking_sql(weather: str) -> str:
    return f"""
    SELECT country_name, {mean(TEMPERATURES)} AS avg_temperature_c, {mean("temperature_max_c")} AS avg_max_c,
        {mean("temperature_min_c")} AS avg_min_c, count(*) AS days_observed
    FROM (SELECT {NULLIFY_NAN} FROM {weather}) WHERE temperature_max_c + temperature_min_c IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
    """


def _rainfall_ranking_sql(weather: str) -> str:
    return f"""
    SELECT country_name, {total("precipitation_mm")} AS total_precipitation_mm,
        {mean("precipitation_mm")} AS avg_daily_precipitation_mm, count(precipitation_mm) AS days_observed
    FROM (SELECT {NULLIFY_NAN} FROM {weather}) GROUP BY 1 HAVING days_observed > 0 ORDER BY 2 DESC NULLS LAST, 1
    """


def joined_views_sql(countries: str, weather: str) -> str:
    return f"""(
    SELECT country_name, s.capital_city, s.population, s.days_observed, s.period_end, s.total_sunshine_hours,
        t.avg_temperature_c, t.days_observed AS temperature_days,
        r.total_precipitation_mm, r.days_observed AS rainfall_days
    FROM ({period_summary_sql(countries, weather)}) AS s
    LEFT JOIN ({_temperature_ranking_sql(weather)}) AS t USING (country_name)
    LEFT JOIN ({_rainfall_ranking_sql(weather)}) AS r USING (country_name)
    )"""


TEMPERATURE_RANKING = _temperature_ranking_sql("daily_weather")

RAINFALL_RANKING = _rainfall_ranking_sql("daily_weather")

PERIOD_SUMMARY = period_summary_sql("countries", "daily_weather")

COUNTRY_SUMMARY_LOOKUP = (
    f"SELECT * FROM ({PERIOD_SUMMARY}) WHERE country_name = 'Ostrevane Union'"
)

_LOOKBACK_WEATHER = "(FROM daily_weather WHERE (SELECT max(loaded_at)::DATE FROM daily_weather) - date BETWEEN 5 AND 34)"
LOOKBACK_SUMMARY = f"""
    SELECT country_name, capital_city, days_observed, avg_temperature_c, total_precipitation_mm,
        total_sunshine_hours, peak_wind_speed_kmh
    FROM ({period_summary_sql("countries", _LOOKBACK_WEATHER)})
"""

WARMEST_CAPITALS = (
    f"SELECT * EXCLUDE days_observed FROM ({TEMPERATURE_RANKING} LIMIT 10)"
)

WETTEST_CAPITALS = f"SELECT * EXCLUDE days_observed FROM ({RAINFALL_RANKING} LIMIT 10)"

SUNNIEST_CAPITALS = f"""
    SELECT country_name, total_sunshine_hours, avg_daily_sunshine_hours
    FROM ({PERIOD_SUMMARY}) ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10
"""

COLDEST_DAYS = """
    SELECT country_name, date, temperature_min_c
    FROM daily_weather WHERE NOT isnan(temperature_min_c) ORDER BY 3, 1, 2 LIMIT 5
"""

PREVIEW_BOARDS = f"""
    SELECT board, row_number() OVER (PARTITION BY board ORDER BY value DESC NULLS LAST, country_name)::INT AS place,
        country_name, value
    FROM (
        SELECT 'warmest' AS board, country_name, avg_temperature_c AS value FROM ({TEMPERATURE_RANKING} LIMIT 5)
        UNION ALL
        SELECT 'wettest', country_name, total_precipitation_mm FROM ({RAINFALL_RANKING} LIMIT 5)
    )
"""

PUBLISH_VIEWS = f"SELECT * EXCLUDE (population, period_end) FROM {joined_views_sql('countries', 'daily_weather')}"
