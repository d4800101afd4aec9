"""DuckDB SQL equivalents of :mod:`skyledger.plans.serving`."""

from skyledger.plans.common_sql import (
    COUNTRY_VALUES,
    READINGS,
    latest_batch_rows_sql,
    upsert_sql,
)
from skyledger.plans.loading_sql import (
    FULL_LOAD,
    LOADED_COUNTRIES,
    REBUILD_FROM_RAW,
    REBUILT_COUNTRIES,
)
from skyledger.plans.rankings_sql import joined_views_sql
from skyledger.plans.upserts_sql import LATEST_COUNTRY_ROWS

_DAY_KEY = "country_name, date"
# Maps each stage to its (dimension table, fact table) pair.
_STAGES = {
    "stored": ("countries", "daily_weather"),
    "rebuild_from_raw": ("rebuilt_countries", "rebuilt_days"),
    "countries_upsert": ("upserted_countries", "rebuilt_days"),
    "weather_upsert": ("upserted_countries", "upserted_days"),
}
_STAGE_QUERIES = (
    f"SELECT '{stage}' AS stage, * EXCLUDE period_end FROM {joined_views_sql(*tables)}"
    for stage, tables in _STAGES.items()
)
VIEWS_FOLLOW_WRITES = f"""
    WITH rebuilt_countries AS (SELECT country_name, {COUNTRY_VALUES} FROM {REBUILT_COUNTRIES}),
    rebuilt_days AS (SELECT {_DAY_KEY}, {READINGS} FROM ({REBUILD_FROM_RAW})),
    upserted_countries AS {upsert_sql("rebuilt_countries", LATEST_COUNTRY_ROWS, "country_name")},
    upserted_days AS {upsert_sql("rebuilt_days", latest_batch_rows_sql("upserted_countries"), _DAY_KEY)}
    {" UNION ALL ".join(_STAGE_QUERIES)}
"""

STORE_SECOND_SESSION = f"""
    WITH dimension AS (SELECT country_name, {COUNTRY_VALUES} FROM {LOADED_COUNTRIES}),
    facts AS {upsert_sql(f"({FULL_LOAD})", latest_batch_rows_sql("dimension"), _DAY_KEY)}
    SELECT country_name, dimension.capital_city, coalesce(days_observed, 0) AS file_rows, file_rows AS table_rows,
        days_observed, period_end, avg_temperature_c, total_precipitation_mm
    FROM dimension LEFT JOIN {joined_views_sql("dimension", "facts")} USING (country_name)
"""
