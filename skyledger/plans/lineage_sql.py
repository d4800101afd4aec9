"""DuckDB SQL equivalents of :mod:`skyledger.plans.lineage`."""

from skyledger.plans.common_sql import (
    COMPLETE_COUNTRY_ROWS,
    COUNTRY_VALUES,
    KEYED_WEATHER_ROWS,
    READINGS,
    each,
)
from skyledger.plans.rankings_sql import period_summary_sql

_IS_LATEST_PER_TIMESTAMP = (
    "row_number() OVER (PARTITION BY country_name, staged_at ORDER BY row_id DESC) = 1"
)
_CHANGED = "{0} IS DISTINCT FROM lag({0}) OVER w"

COUNTRY_HISTORY = f"""
    WITH openings AS (
        FROM (FROM {COMPLETE_COUNTRY_ROWS} QUALIFY {_IS_LATEST_PER_TIMESTAMP})
        WINDOW w AS (PARTITION BY country_name ORDER BY staged_at)
        QUALIFY {each(COUNTRY_VALUES, _CHANGED, " OR ")}
    )
    SELECT country_name, (row_number() OVER versions)::INT AS version, {COUNTRY_VALUES},
        staged_at AS valid_from, lead(staged_at) OVER versions AS valid_to
    FROM openings WINDOW versions AS (PARTITION BY country_name ORDER BY staged_at)
"""

WEATHER_REVISIONS = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER w AS n, n > 1 AND ({each(READINGS, _CHANGED, " OR ")}) AS revises
        FROM {KEYED_WEATHER_ROWS} WINDOW w AS (PARTITION BY country_name, date ORDER BY staged_at, row_id)
    )
    SELECT country_name, date, count(*) AS deliveries, count(*) FILTER (revises) AS revisions,
        max(staged_at) FILTER (revises) AS settled_at,
        first(temperature_max_c ORDER BY n) AS first_max_c, last(temperature_max_c ORDER BY n) AS final_max_c
    FROM ordered GROUP BY 1, 2 HAVING revisions > 0
"""

CAPITAL_AT_LOAD_TIME = f"""
    WITH listings AS (FROM country_batches WHERE country_name || capital_city IS NOT NULL QUALIFY {_IS_LATEST_PER_TIMESTAMP})
    SELECT w.country_name, coalesce(l.capital_city, '(not listed)') AS capital_city, count(*) AS weather_rows,
        count(DISTINCT date) AS days, min(w.staged_at) AS first_staged_at, max(w.staged_at) AS last_staged_at
    FROM {KEYED_WEATHER_ROWS} AS w
    ASOF LEFT JOIN listings AS l ON w.country_name = l.country_name AND w.staged_at >= l.staged_at
    GROUP BY 1, 2
"""

RENAMED_COUNTRY_GROUPS = """
    WITH RECURSIVE sites AS (
        FROM (
            SELECT country_name, capital_city, latitude, longitude FROM countries
            UNION SELECT country_name, capital_city, latitude, longitude FROM country_batches
        )
        WHERE country_name <> 'Unknown' AND capital_city IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude))
    ),
    links AS (
        SELECT a.country_name AS here, b.country_name AS there
        FROM sites AS a JOIN sites AS b USING (capital_city, latitude, longitude)
    ),
    reach(country_name, other) AS (
        FROM links UNION SELECT country_name, there FROM reach JOIN links ON other = here
    )
    SELECT country_name, min(other) AS group_name, count(DISTINCT other) AS group_size FROM reach GROUP BY 1
"""


def _with_canonical_names(table: str, key: str) -> str:
    return f"""(
        SELECT * REPLACE (group_name AS country_name)
        FROM {table} AS own JOIN ({RENAMED_COUNTRY_GROUPS}) USING (country_name)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, own.country_name DESC) = 1
    )"""


RENAMED_COUNTRY_SUMMARY = period_summary_sql(
    _with_canonical_names("countries", "group_name"),
    _with_canonical_names("daily_weather", "group_name, date"),
)
