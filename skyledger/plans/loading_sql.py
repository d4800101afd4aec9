"""DuckDB SQL equivalents of :mod:`skyledger.plans.loading`."""

from skyledger.plans.checks_sql import quality_report_sql
from skyledger.plans.common_sql import (
    ACCEPTED_COUNTRIES,
    COUNTRY_VALUES,
    LATEST_ENTRY_ORDER,
    NULLIFY_NAN,
    RAW_DAYS,
    READINGS,
    USABLE_LISTS,
    USABLE_WEATHER,
    WEATHER_DAYS,
    country_records,
    upsert_sql,
)
from skyledger.plans.rankings_sql import period_summary_sql

_DAY_KEY = "country_name, date"


def _latest_per_key(entries: str, key: str) -> str:
    return f"(FROM {entries} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_ENTRY_ORDER}) = 1)"


_RUN_COUNTRIES = f"(FROM {ACCEPTED_COUNTRIES} SEMI JOIN load_runs USING (run_id))"
_RUN_DAYS = f"""(
    FROM {WEATHER_DAYS} JOIN load_runs USING (run_id) SEMI JOIN {ACCEPTED_COUNTRIES} USING (run_id, country_name)
    WHERE started_at::DATE - 5 - date BETWEEN 0 AND coalesce(lookback_days, 30) - 1
)"""
_NEW_COUNTRIES = _latest_per_key(_RUN_COUNTRIES, "country_name")
_NEW_DAYS = _latest_per_key(_RUN_DAYS, _DAY_KEY)

FULL_LOAD = f"SELECT {_DAY_KEY}, {READINGS}, run_id FROM {upsert_sql('daily_weather', _NEW_DAYS, _DAY_KEY)}"

LOADED_COUNTRIES = upsert_sql("countries", _NEW_COUNTRIES, "country_name")
FULL_LOAD_RESTART = period_summary_sql(
    LOADED_COUNTRIES, upsert_sql("daily_weather", _NEW_DAYS, _DAY_KEY)
)

FIRST_LOAD = quality_report_sql(
    f"(SELECT DISTINCT region_name FROM {USABLE_LISTS} SEMI JOIN load_runs USING (run_id))",
    f"(SELECT DISTINCT country_name FROM {USABLE_WEATHER} SEMI JOIN load_runs USING (run_id))",
    _NEW_COUNTRIES,
    _NEW_DAYS,
)

SCHEDULED_LOADS = f"""
    WITH turns AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS turn FROM load_runs),
    names AS (
        SELECT country_name, 0 AS since FROM countries
        UNION ALL SELECT country_name, turn FROM {_RUN_COUNTRIES} JOIN turns USING (run_id)
    ),
    days AS (
        SELECT {NULLIFY_NAN}, 0 AS since FROM daily_weather
        UNION ALL BY NAME SELECT * EXCLUDE (run_id, turn), turn AS since FROM {_RUN_DAYS} JOIN turns USING (run_id)
    ),
    dimension AS (SELECT DISTINCT run_id, country_name FROM turns JOIN names ON since <= turn),
    facts AS {_latest_per_key("(FROM turns JOIN days ON since <= turn)", f"run_id, {_DAY_KEY}")},
    uncovered AS (FROM dimension ANTI JOIN facts USING (run_id, country_name))
    SELECT run_id,
        (SELECT count(*) FROM dimension WHERE run_id = t.run_id) AS country_rows,
        count(date) AS weather_rows,
        (SELECT count(*) FROM uncovered WHERE run_id = t.run_id) AS countries_missing,
        count(*) FILTER (temperature_min_c > temperature_max_c) AS max_below_min,
        count(*) FILTER (precipitation_mm < 0) AS negative_precipitation,
        count(*) FILTER (sunshine_hours NOT BETWEEN 0 AND 24) AS sunshine_out_of_range
    FROM turns AS t LEFT JOIN facts USING (run_id) GROUP BY t.run_id
"""

COUNTRY_LOAD = f"""
    SELECT country_name, {COUNTRY_VALUES}, response_id
    FROM {upsert_sql("countries", _latest_per_key(ACCEPTED_COUNTRIES, "country_name"), "country_name")}
"""

_KNOWN_DAYS = f"(FROM {WEATHER_DAYS} SEMI JOIN countries USING (country_name))"
WEATHER_LOAD = f"""
    SELECT {_DAY_KEY}, {READINGS}, response_id FROM {upsert_sql("daily_weather", _latest_per_key(_KNOWN_DAYS, _DAY_KEY), _DAY_KEY)}
"""

_RAW_COUNTRIES = f"""(
    FROM {country_records("raw_countries")} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY loaded_at DESC, region_name DESC, pos DESC) = 1
)"""
REBUILT_COUNTRIES = upsert_sql("countries", _RAW_COUNTRIES, "country_name")
REBUILD_FROM_RAW = f"""
    WITH dimension AS (SELECT country_name, capital_city, population FROM {REBUILT_COUNTRIES})
    SELECT {_DAY_KEY}, {READINGS}, pos IS NOT NULL AS rebuilt, capital_city, population
    FROM {upsert_sql("daily_weather", f"(FROM {RAW_DAYS} SEMI JOIN dimension USING (country_name))", _DAY_KEY)}
    LEFT JOIN dimension USING (country_name)
"""
