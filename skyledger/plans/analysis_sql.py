"""DuckDB reference queries for the :mod:`skyledger.plans.analysis` jobs that can be expressed in SQL."""

from skyledger.plans.common_sql import (
    TEMPERATURES,
    FINITE_WEATHER,
    mean,
    rounded,
    total,
)

_MIDPOINT = "(temperature_max_c + temperature_min_c) / 2"
_ISLAND_KEY = "date - row_number() OVER (PARTITION BY country_name ORDER BY date)::INT"

CLIMATE_ROLLUP = f"""
    WITH periods AS (
        SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM {FINITE_WEATHER}
    )
    SELECT scope, country_name, period, count(*) AS days_observed,
        count(*) FILTER (temperature_min_c < 0) AS frost_days, count(*) FILTER (precipitation_mm >= 1) AS wet_days,
        {mean(TEMPERATURES)} AS avg_temperature_c, {total("precipitation_mm")} AS total_precipitation_mm,
        {mean("sunshine_hours")} AS avg_sunshine_hours
    FROM (
        SELECT 'country' AS scope, * FROM periods UNION ALL SELECT 'all', * REPLACE ('' AS country_name) FROM periods
    )
    GROUP BY 1, 2, 3
"""

MONTHLY_RANK_MOVES = f"""
    WITH means AS (
        SELECT date_trunc('month', date)::DATE AS month, country_name, {mean(TEMPERATURES)} AS avg_temperature_c
        FROM {FINITE_WEATHER} WHERE {_MIDPOINT} IS NOT NULL GROUP BY 1, 2
    ),
    placed AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY avg_temperature_c DESC)::INT AS place FROM means)
    SELECT this.*, previous.place - this.place AS places_gained
    FROM placed AS this LEFT JOIN placed AS previous
    ON previous.country_name = this.country_name AND previous.month = this.month - INTERVAL 1 MONTH
"""

POPULATION_WEIGHTED_WEATHER = f"""
    SELECT date, count(*) AS countries_observed,
        sum({_MIDPOINT} * population) / sum(population) FILTER ({_MIDPOINT} IS NOT NULL) AS weighted_temperature_c,
        sum(if(temperature_min_c < 0, population, 0))::BIGINT AS people_in_frost,
        sum(if(precipitation_mm >= 1, population, 0))::BIGINT AS people_in_rain
    FROM {FINITE_WEATHER} JOIN countries USING (country_name) WHERE population > 0 GROUP BY 1
"""

ROLLING_30DAY_SUMMARY = f"""
    SELECT country_name, date, count(*) OVER w AS days_observed, {mean(TEMPERATURES, "OVER w")} AS avg_temperature_c,
        {total("precipitation_mm", "OVER w")} AS total_precipitation_mm,
        {total("sunshine_hours", "OVER w")} AS total_sunshine_hours,
        {rounded("max(wind_speed_max_kmh) OVER w")} AS peak_wind_speed_kmh
    FROM {FINITE_WEATHER}
    WINDOW w AS (PARTITION BY country_name ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_ANOMALIES = f"""
    SELECT country_name, date, temperature_c, temperature_c - avg(temperature_c) OVER w AS anomaly_c,
        anomaly_c / stddev_samp(temperature_c) OVER w AS z_score
    FROM (SELECT *, {_MIDPOINT} AS temperature_c FROM {FINITE_WEATHER}) WHERE temperature_c IS NOT NULL
    WINDOW w AS (PARTITION BY country_name, month(date))
    QUALIFY count(*) OVER w >= 20 AND stddev_samp(temperature_c) OVER w >= 0.01 AND abs(round(z_score, 6)) >= 2.5
"""

DRY_SPELLS = f"""
    WITH spells AS (
        SELECT country_name, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
        FROM (SELECT *, {_ISLAND_KEY} AS stretch FROM daily_weather WHERE precipitation_mm >= 0 AND precipitation_mm < 1)
        GROUP BY country_name, stretch
    )
    SELECT country_name, count(*) OVER (PARTITION BY country_name) AS spells, start_date, end_date, days,
        end_date = last_date AS ongoing
    FROM spells JOIN (SELECT country_name, max(date) AS last_date FROM daily_weather GROUP BY 1) USING (country_name)
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY days DESC, start_date) = 1
"""

HEAT_WAVES = f"""
    WITH highs AS (SELECT country_name, date, temperature_max_c AS high FROM daily_weather WHERE isfinite(high)),
    thresholds AS (
        SELECT country_name, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold_c FROM highs GROUP BY 1
    )
    SELECT country_name, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, threshold_c,
        max(high) AS peak_c
    FROM (SELECT *, {_ISLAND_KEY} AS stretch FROM highs JOIN thresholds USING (country_name) WHERE high > threshold_c)
    GROUP BY country_name, threshold_c, stretch HAVING count(*) >= 3
"""


def gap_interpolation_sql(weather: str) -> str:
    return f"""
    WITH holes AS (
        SELECT country_name, date, reading, value, lead(value) OVER w AS next_value,
            (lead(date) OVER w - date - 1)::INT AS hole_days
        FROM {weather} UNPIVOT (value FOR reading IN ({TEMPERATURES}))
        WINDOW w AS (PARTITION BY country_name, reading ORDER BY date)
    )
    SELECT country_name, date + step::INT AS date, reading,
        round(value + (next_value - value) * step / (hole_days + 1), 6) + 0 AS estimate_c, hole_days
    FROM (SELECT *, unnest(generate_series(1, hole_days)) AS step FROM holes WHERE hole_days <= 7)
    """


GAP_INTERPOLATION = gap_interpolation_sql(FINITE_WEATHER)

_DISTANCES = """
    capitals AS (FROM countries WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
    distances AS (
        SELECT a.country_name, b.country_name AS neighbour_name, 2 * 6371 * asin(least(1, sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        ))) AS km
        FROM capitals AS a JOIN capitals AS b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
        WHERE a.country_name <> b.country_name
    )
"""

NEAREST_CAPITALS = f"""
    WITH {_DISTANCES}
    SELECT country_name,
        row_number() OVER (PARTITION BY country_name ORDER BY round(km, 3), neighbour_name)::INT AS place,
        neighbour_name, round(km, 3) AS distance_km
    FROM distances WHERE round(km, 3) <= 100 QUALIFY place <= 3
"""

NEIGHBOUR_OUTLIERS = f"""
    WITH {_DISTANCES}, highs AS (FROM daily_weather WHERE isfinite(temperature_max_c))
    SELECT own.country_name, own.date, own.temperature_max_c, count(*) AS neighbours,
        median(other.temperature_max_c) AS neighbour_median_c
    FROM highs AS own JOIN distances USING (country_name)
    JOIN highs AS other ON other.country_name = neighbour_name AND other.date = own.date
    WHERE km <= 50 GROUP BY 1, 2, 3
    HAVING neighbours >= 3 AND round(abs(own.temperature_max_c - neighbour_median_c), 6) > 8
"""
