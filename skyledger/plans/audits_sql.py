"""DuckDB reference queries for the :mod:`skyledger.plans.audits` jobs with exact results."""

from skyledger.plans.common_sql import (
    ATTEMPTS,
    SERIES,
    USABLE_WEATHER,
    WEATHER_DAYS,
    daily_arrays,
    each,
    reading,
    usable,
)

_SERIES_NAMES = each(SERIES, "'{0}'")

RESPONSE_WINDOW_CHECK = f"""
    SELECT response_id, country_name, greatest(end_date - start_date + 1, 0)::INT AS days_asked,
        days_asked - count(DISTINCT date) FILTER (date BETWEEN start_date AND end_date)::INT AS days_missing,
        count(DISTINCT date) FILTER (date NOT BETWEEN start_date AND end_date)::INT AS days_outside,
        (count(date) - count(DISTINCT date))::INT AS days_repeated
    FROM {USABLE_WEATHER} LEFT JOIN (SELECT response_id, date FROM {WEATHER_DAYS}) USING (response_id)
    GROUP BY response_id, country_name, start_date, end_date
    HAVING days_missing + days_outside + days_repeated > 0
"""

PAYLOAD_SERIES_PROFILE = f"""
    WITH arrays AS (
        SELECT run_id, len(time) AS slots, unnest([{_SERIES_NAMES}]) AS series, unnest([{SERIES}]) AS elements
        FROM {daily_arrays(USABLE_WEATHER)}
    ),
    filled AS (SELECT *, len(elements) AS size, unnest(generate_series(1, slots)) AS slot FROM arrays)
    SELECT run_id, series, count(*) FILTER (slot = 1) AS payloads,
        count(*) FILTER (slot = 1 AND size IS NULL) AS absent_arrays,
        count(*) FILTER (slot = 1 AND size < slots) AS short_arrays,
        count(*) FILTER (slot = 1 AND size > slots) AS long_arrays,
        count(*) FILTER (slot > coalesce(size, 0)) AS padded,
        count(*) FILTER (slot <= size AND elements[slot] IS NULL) AS "nulls",
        count({reading("elements[slot]")}) AS numbers,
        count(elements[slot]) - numbers AS unreadable
    FROM filled GROUP BY 1, 2
"""

PAYLOAD_KEY_DRIFT = f"""
    WITH documents AS (SELECT response_id, received_at, TRY_CAST(payload AS JSON) AS body FROM {USABLE_WEATHER}),
    seen AS (
        SELECT response_id, received_at, 'top' AS level, unnest(json_keys(body)) AS key_name FROM documents
        UNION SELECT response_id, received_at, 'daily', unnest(json_keys(body, '$.daily')) FROM documents
    )
    SELECT level, key_name, count(*) AS responses, min(received_at) AS first_seen, max(received_at) AS last_seen,
        if(level = 'top', key_name = 'daily', key_name IN ('time', {_SERIES_NAMES})) AS used_by_load
    FROM seen GROUP BY 1, 2
"""

RUN_FETCH_REPORT = f"""
    WITH attempts AS (
        SELECT *, count(*) OVER request AS tries, bool_or({usable("OBJECT")}) OVER request AS served
        FROM {ATTEMPTS} WINDOW request AS (PARTITION BY run_id, request_id)
    )
    SELECT run_id, count(response_id) AS attempts, count(response_id) - count(http_status) AS timeouts,
        count(*) FILTER (http_status = 429) AS throttled, count(DISTINCT request_id) AS requests,
        count(DISTINCT request_id) FILTER (tries > 1) AS retried,
        count(DISTINCT request_id) FILTER (NOT served) AS skipped,
        list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 50 + 99) // 100] AS p50_ms,
        list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms
    FROM load_runs LEFT JOIN attempts USING (run_id) GROUP BY 1
"""
