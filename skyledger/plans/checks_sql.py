"""DuckDB reference queries for :mod:`skyledger.plans.checks`."""

from string import ascii_lowercase, ascii_uppercase

from skyledger.plans.common_sql import (
    LATEST_BATCH_ROWS,
    COUNTRY_VALUES,
    NULLIFY_NAN,
    RAW_DAYS,
    READINGS,
    USABLE_LISTS,
    WEATHER,
    country_records,
    each,
)


def quality_report_sql(
    raw_countries: str, raw_weather: str, countries: str, weather: str
) -> str:
    return f"""
    WITH dimension AS (FROM {countries}), facts AS (SELECT {NULLIFY_NAN} FROM {weather}),
    sizes(check_name, n) AS (
        SELECT 'Countries loaded', count(*) FROM dimension
        UNION ALL SELECT 'Weather records loaded', count(*) FROM facts
    ),
    faults(check_name, noun, n) AS (
        SELECT 'All countries have weather data', 'countries missing weather', count(*)
        FROM dimension ANTI JOIN facts USING (country_name)
        UNION ALL SELECT 'Temperature max >= min', 'invalid rows', count(*)
        FROM facts WHERE temperature_min_c > temperature_max_c
        UNION ALL SELECT 'Precipitation non-negative', 'negative rows', count(*)
        FROM facts WHERE precipitation_mm < 0
        UNION ALL SELECT 'Sunshine 0–24 h', 'out-of-range rows', count(*)
        FROM facts WHERE sunshine_hours NOT BETWEEN 0 AND 24
    )
    SELECT check_name, n > 0 AS passed, n AS observed, n || ' rows' AS detail FROM sizes
    UNION ALL SELECT check_name, n = 0, n, if(n = 0, 'OK', n || ' ' || noun) FROM faults
    UNION ALL
    SELECT 'Raw payloads preserved', least(a, b) > 0, least(a, b), 'raw_countries=' || a || ', raw_weather=' || b
    FROM (SELECT (SELECT count(*) FROM {raw_countries}) AS a, (SELECT count(*) FROM {raw_weather}) AS b)
    """


QUALITY_REPORT = quality_report_sql(
    "raw_countries", "raw_weather", "countries", "daily_weather"
)

RANGE_VIOLATIONS = f"""
    SELECT country_name, date, 'max_below_min' AS rule, temperature_max_c AS value, temperature_min_c AS bound
    FROM {WEATHER} WHERE temperature_min_c > temperature_max_c
    UNION ALL SELECT country_name, date, 'negative_precipitation', precipitation_mm, 0
    FROM {WEATHER} WHERE precipitation_mm < 0
    UNION ALL SELECT country_name, date, 'sunshine_out_of_range', sunshine_hours, if(sunshine_hours < 0, 0, 24)
    FROM {WEATHER} WHERE sunshine_hours NOT BETWEEN 0 AND 24
"""

COUNTRIES_WITHOUT_WEATHER = """
    SELECT country_name, capital_city, latitude, longitude FROM countries ANTI JOIN daily_weather USING (country_name)
"""

_MAX_DATE = "(SELECT max(date) FROM daily_weather)"

STALE_COUNTRIES = f"""
    SELECT country_name, max(date) FILTER (reported) AS last_date, min(age) FILTER (reported)::INT AS days_behind,
        max(loaded_at) AS last_loaded_at, count(*) FILTER (reported AND age < 30) AS recent_days
    FROM (SELECT *, coalesce({READINGS}) IS NOT NULL AS reported, {_MAX_DATE} - date AS age FROM {WEATHER})
    SEMI JOIN countries USING (country_name)
    GROUP BY 1 HAVING days_behind > 5
"""

BACKFILL_REQUESTS = f"""
    WITH wanted AS (
        SELECT country_name, latitude, longitude,
            unnest(generate_series(coalesce(first_date, {_MAX_DATE} - 29), {_MAX_DATE}, INTERVAL 1 DAY))::DATE AS date
        FROM countries
        LEFT JOIN (SELECT country_name, min(date) AS first_date FROM daily_weather GROUP BY 1) USING (country_name)
    ),
    missing AS (
        SELECT *, date - row_number() OVER (PARTITION BY country_name ORDER BY date)::INT AS stretch
        FROM wanted ANTI JOIN daily_weather USING (country_name, date)
    )
    SELECT country_name, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, latitude, longitude
    FROM missing GROUP BY country_name, latitude, longitude, stretch
"""

_NULL_COUNT = 'count(*) FILTER ({0} IS NULL) AS "null:{0}"'
_NULL_OR_NAN_COUNT = 'count(*) FILTER (isnan({0}) IS NOT false) AS "null:{0}"'
CONSTRAINT_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT 'country_batches' AS table_name, run_id, {each("country_name, capital_city, population", _NULL_COUNT)},
            {each("latitude, longitude, area_km2", _NULL_OR_NAN_COUNT)},
            count(country_name) - count(DISTINCT country_name) AS repeated_key
        FROM (SELECT DISTINCT * FROM country_batches) GROUP BY run_id
        UNION ALL BY NAME
        SELECT 'weather_batches' AS table_name, run_id, {each("country_name, date", _NULL_COUNT)},
            count(date || country_name) - count(DISTINCT date || country_name) AS repeated_key
        FROM (SELECT DISTINCT * FROM weather_batches) GROUP BY run_id
    ) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name, run_id))))
    WHERE violations > 0
"""

_NORMALIZED_NAME = (
    f"translate(trim(country_name, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)
ORPHAN_WEATHER_NAMES = f"""
    SELECT * EXCLUDE folded FROM (
        SELECT country_name, count(DISTINCT row_id) AS orphan_rows, count(DISTINCT run_id) AS runs,
            min(date) AS first_date, max(date) AS last_date, {_NORMALIZED_NAME} AS folded
        FROM weather_batches ANTI JOIN countries USING (country_name) WHERE country_name IS NOT NULL GROUP BY 1
    ) LEFT JOIN (
        SELECT {_NORMALIZED_NAME} AS folded, min(country_name) AS likely_country FROM countries GROUP BY 1
    ) USING (folded)
"""

_NAME_IF_CHANGED = (
    "CASE WHEN s.date IS NOT NULL AND w.{0} IS DISTINCT FROM s.{0} THEN '{0}' END"
)
UPSERT_CHANGE_FEED = f"""
    SELECT country_name, date, if(s.date IS NULL, 'insert', 'update') AS change, row_id,
        concat_ws(',', {each(READINGS, _NAME_IF_CHANGED)}) AS changed_columns,
        {each(READINGS, "(w.{0} IS NULL AND s.{0} IS NOT NULL)::INT", " + ")} AS readings_erased
    FROM {LATEST_BATCH_ROWS} AS w LEFT JOIN {WEATHER} AS s USING (country_name, date)
    WHERE change = 'insert' OR changed_columns <> ''
"""

_MISMATCHES = """UNION ALL SELECT country_name, date, '{0}', r.{0}, c.{0}
    FROM r JOIN c USING (country_name, date) WHERE r.{0} IS DISTINCT FROM c.{0}"""
RAW_CLEAN_RECONCILE = f"""
    WITH r AS (FROM {RAW_DAYS}), c AS {WEATHER}
    SELECT country_name, date, 'row' AS field, NULL::DOUBLE AS raw_value, NULL::DOUBLE AS clean_value
    FROM r ANTI JOIN c USING (country_name, date)
    {each(READINGS, _MISMATCHES, " ")}
"""

_LATEST_ACCEPTED = """WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY region_name, country_name ORDER BY pos DESC) = 1"""
COUNTRY_LIST_DIFF = f"""
    WITH newest AS (
        FROM {USABLE_LISTS}
        QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY received_at DESC, response_id DESC) = 1
    ),
    n AS (FROM {country_records("newest")} {_LATEST_ACCEPTED}),
    o AS (FROM {country_records("(FROM raw_countries SEMI JOIN newest USING (region_name))")} {_LATEST_ACCEPTED})
    SELECT region_name, country_name,
        CASE WHEN o.pos IS NULL THEN 'added' WHEN n.pos IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.capital_city AS old_capital_city, n.capital_city AS new_capital_city,
        o.population AS old_population, n.population AS new_population
    FROM o FULL JOIN n USING (region_name, country_name)
    WHERE {each(COUNTRY_VALUES, "o.{0} IS DISTINCT FROM n.{0}", " OR ")}
"""
