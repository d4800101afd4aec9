"""DuckDB SQL equivalents of the queries in :mod:`skyledger.plans.upserts`."""

from skyledger.plans.analysis_sql import gap_interpolation_sql
from skyledger.plans.common_sql import (
    LATEST_BATCH_ROWS,
    TEMPERATURES,
    COMPLETE_COUNTRY_ROWS,
    COUNTRY_VALUES,
    IS_LATEST_DELIVERY,
    NULLIFY_NON_FINITE,
    READINGS,
    USABLE_LISTS,
    USABLE_WEATHER,
    WEATHER,
    each,
    mean,
    total,
    upsert_sql,
)


def _raw_upsert_sql(table: str, responses: str, key: str) -> str:
    latest_responses = f"""(
        SELECT {key}, payload, received_at AS loaded_at FROM {responses}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, response_id DESC) = 1
    )"""
    return f"SELECT * FROM {upsert_sql(table, latest_responses, key)}"


RAW_COUNTRIES_REPLACE = _raw_upsert_sql("raw_countries", USABLE_LISTS, "region_name")

RAW_WEATHER_UPSERT = _raw_upsert_sql("raw_weather", USABLE_WEATHER, "country_name")

LATEST_COUNTRY_ROWS = f"""(
    FROM {COMPLETE_COUNTRY_ROWS}
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY staged_at DESC, row_id DESC) = 1
)"""
COUNTRIES_UPSERT = f"""
    SELECT country_name, {COUNTRY_VALUES}, coalesce(staged_at, loaded_at) AS loaded_at
    FROM {upsert_sql("countries", LATEST_COUNTRY_ROWS, "country_name")}
"""

_FACTS = upsert_sql("daily_weather", LATEST_BATCH_ROWS, "country_name, date")
WEATHER_UPSERT = f"SELECT country_name, date, {READINGS}, coalesce(staged_at, loaded_at) AS loaded_at FROM {_FACTS}"

STRICT_BATCH_LOAD = f"""
    WITH verdicts AS (
        SELECT run_id, count(*) AS batch_rows, count(*) - count(date || country_name) AS null_key_rows,
            count(date || country_name) FILTER (capital_city IS NULL) AS orphan_rows,
            null_key_rows + orphan_rows = 0 AS accepted
        FROM (SELECT DISTINCT * FROM weather_batches) LEFT JOIN countries USING (country_name) GROUP BY 1
    ),
    stored AS (FROM weather_batches SEMI JOIN (FROM verdicts WHERE accepted) USING (run_id) QUALIFY {IS_LATEST_DELIVERY})
    SELECT *, (SELECT count(*) FROM stored WHERE run_id = verdicts.run_id) AS rows_in_store FROM verdicts
"""

INCREMENTAL_MONTHLY_REFRESH = f"""
    SELECT country_name, date_trunc('month', date)::DATE AS month, count(*) AS days_observed,
        {mean(TEMPERATURES)} AS avg_temperature_c, {total("precipitation_mm")} AS total_precipitation_mm,
        count(row_id) > 0 AS refreshed
    FROM (SELECT {NULLIFY_NON_FINITE} FROM {_FACTS}) GROUP BY 1, 2
"""

QUARANTINE_REPLAY = f"""
    WITH quarantined AS (
        SELECT DISTINCT * FROM weather_batches
        WHERE country_name || date IS NULL OR country_name NOT IN (SELECT country_name FROM countries)
    )
    SELECT row_id, run_id, country_name, date,
        CASE WHEN country_name || date IS NULL THEN 'null_key'
            WHEN country_name NOT IN (SELECT country_name FROM {COMPLETE_COUNTRY_ROWS}) THEN 'unknown_country'
            WHEN {IS_LATEST_DELIVERY} THEN 'loaded' ELSE 'superseded' END AS outcome,
        CASE WHEN date IS NOT NULL AND country_name IN (SELECT country_name FROM {COMPLETE_COUNTRY_ROWS})
            THEN max(staged_at) OVER (PARTITION BY country_name, date) END AS loaded_at
    FROM quarantined
"""

CURATED_WEATHER = f"""
    WITH plausible AS (
        SELECT country_name, date,
            {each(TEMPERATURES, "if(w.temperature_max_c < w.temperature_min_c, NULL, w.{0}) AS {0}")},
            if(precipitation_mm < 0, NULL, precipitation_mm) AS precipitation_mm, wind_speed_max_kmh,
            if(sunshine_hours BETWEEN 0 AND 24, sunshine_hours, NULL) AS sunshine_hours,
            list_count([{each(READINGS, "w.{0}")}]) AS given
        FROM {WEATHER} AS w
    ),
    kept AS (SELECT {NULLIFY_NON_FINITE} FROM plausible),
    estimates AS (
        SELECT country_name, date, max(estimate_c) FILTER (reading = 'temperature_max_c') AS high,
            max(estimate_c) FILTER (reading = 'temperature_min_c') AS low
        FROM ({gap_interpolation_sql("kept")}) GROUP BY ALL
    ),
    calendar AS (
        SELECT country_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM daily_weather GROUP BY 1
    ),
    days AS (
        SELECT *, (coalesce(temperature_max_c, high) < coalesce(temperature_min_c, low)) IS NOT true AS sound
        FROM calendar LEFT JOIN kept USING (country_name, date) LEFT JOIN estimates USING (country_name, date)
    )
    SELECT country_name, date, coalesce(d.temperature_max_c, if(sound, high, NULL)) AS temperature_max_c,
        coalesce(d.temperature_min_c, if(sound, low, NULL)) AS temperature_min_c,
        precipitation_mm, wind_speed_max_kmh, sunshine_hours, given IS NOT NULL AS stored,
        coalesce(given - list_count([{each(READINGS, "d.{0}")}]), 0)::INT AS readings_removed,
        sound AND high IS NOT NULL AS max_estimated, sound AND low IS NOT NULL AS min_estimated
    FROM days AS d
"""
