"""DuckDB SQL equivalents of :mod:`skyledger.plans.ingest`."""

from skyledger.plans.common_sql import (
    ACCEPTED_COUNTRIES,
    ATTEMPTS,
    COUNTRY_VALUES,
    FINITE_WEATHER,
    READINGS,
    SERIES,
    USABLE_LISTS,
    USABLE_WEATHER,
    WEATHER_DAYS,
    country_records,
    is_json,
    usable,
    weather_entries,
)

WEATHER_REQUESTS = f"""
    SELECT run.run_id, country_name, latitude, longitude,
        (run.started_at::DATE - 4 - coalesce(run.lookback_days, 30))::VARCHAR AS start_date,
        (run.started_at::DATE - 5)::VARCHAR AS end_date,
        replace('{SERIES}', ' ', '') AS daily, 'auto' AS timezone
    FROM (
        SELECT *, unnest((SELECT list(r) FROM load_runs AS r WHERE coalesce(lookback_days, 30) >= 1)) AS run
        FROM countries
    )
"""

FETCH_WITH_RETRY = f"""
    WITH answers AS (
        SELECT *, {usable("OBJECT")} AS good FROM weather_responses
        QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1
    ),
    last_attempts AS (
        SELECT request_id, coalesce(min(attempt) FILTER (good AND attempt IN (1, 2)), 3) AS attempt
        FROM answers GROUP BY 1
    )
    SELECT request_id, attempt AS attempts, coalesce(good, false) AS succeeded, http_status,
        [0, 1, 3][attempt] AS backoff_seconds, CASE WHEN good THEN payload END AS payload
    FROM last_attempts LEFT JOIN answers USING (request_id, attempt)
"""

COUNTRIES_FLATTEN = f"SELECT response_id, run_id, pos, country_name, {COUNTRY_VALUES} FROM {ACCEPTED_COUNTRIES}"

COUNTRIES_REJECTED = f"""
    SELECT response_id, pos, country_name, reason FROM {country_records(USABLE_LISTS)} WHERE reason IS NOT NULL
"""

WEATHER_FLATTEN = f"SELECT response_id, run_id, pos, country_name, date, {READINGS} FROM {WEATHER_DAYS}"

WEATHER_REJECTED = f"""
    SELECT response_id, -1 AS pos, run_id, country_name, CASE
        WHEN coalesce(http_status, 400) >= 400 THEN 'http_error'
        WHEN NOT {is_json("OBJECT")} THEN 'bad_json'
        WHEN coalesce(json_array_length(TRY_CAST(payload AS JSON), '$.daily.time'), 0) = 0 THEN 'no_days'
    END AS reason, NULL::VARCHAR AS date_text
    FROM {ATTEMPTS} WHERE reason IS NOT NULL
    UNION ALL
    SELECT response_id, pos, run_id, country_name, 'bad_date', date_text
    FROM {weather_entries(USABLE_WEATHER)} WHERE date IS NULL
"""

COUNTRY_FILES_INGEST = f"""
    SELECT response_id, run_id, strlen(payload) AS size_bytes, {is_json("ARRAY")} AS readable,
        CASE WHEN readable THEN json_array_length(TRY_CAST(payload AS JSON))::BIGINT END AS records,
        CASE WHEN readable THEN coalesce(n, 0) END AS accepted
    FROM (SELECT DISTINCT * FROM country_responses WHERE http_status < 400 AND payload <> '')
    LEFT JOIN (SELECT response_id, count(*) AS n FROM {ACCEPTED_COUNTRIES} GROUP BY 1) USING (response_id)
"""

WEATHER_FILES_INGEST = f"""
    SELECT * REPLACE (coalesce(day_rows, 0) AS day_rows)
    FROM (
        SELECT run_id, count(*) AS lines, count(DISTINCT response_id) AS responses,
            count(DISTINCT response_id) FILTER ({usable("OBJECT")}) AS usable
        FROM weather_responses GROUP BY 1
    ) LEFT JOIN (
        SELECT run_id, count(*) AS day_rows, min(date) AS first_date, max(date) AS last_date
        FROM {WEATHER_DAYS} GROUP BY 1
    ) USING (run_id)
"""

WEATHER_ARCHIVE_RESTORE = f"""
    SELECT * EXCLUDE loaded_at REPLACE (printf('%.2f', round(sunshine_hours * 3600) / 3600)::DOUBLE AS sunshine_hours)
    FROM {FINITE_WEATHER}
"""
