"""DuckDB SQL equivalents of the final results of :mod:`skyledger.plans.streams`."""

from skyledger.plans.common_sql import (
    ACCEPTED_COUNTRIES,
    ATTEMPTS,
    TEMPERATURES,
    KEYED_WEATHER_ROWS,
    IS_LATEST_DELIVERY,
    NULLIFY_NAN,
    NULLIFY_NON_FINITE,
    USABLE_WEATHER,
    mean,
    total,
)
from skyledger.plans.loading_sql import COUNTRY_LOAD, WEATHER_LOAD

STREAM_WEATHER_LOAD = WEATHER_LOAD

STREAM_COUNTRY_LOAD = COUNTRY_LOAD

STREAM_RANKINGS = f"""
    SELECT country_name, count(temperature_max_c + temperature_min_c) AS temperature_days,
        {mean(TEMPERATURES)} AS avg_temperature_c, count(precipitation_mm) AS rainfall_days,
        {total("precipitation_mm")} AS total_precipitation_mm
    FROM (SELECT {NULLIFY_NON_FINITE} FROM {KEYED_WEATHER_ROWS} QUALIFY {IS_LATEST_DELIVERY}) GROUP BY 1
"""

STREAM_QUALITY_ALERTS = f"""
    SELECT row_id, rule, country_name, date, staged_at
    FROM (
        SELECT *, unnest([
            CASE WHEN country_name IS NULL OR date IS NULL THEN 'null_key' END,
            CASE WHEN country_name IS NOT NULL AND capital_city IS NULL THEN 'unknown_country' END,
            CASE WHEN temperature_min_c > temperature_max_c THEN 'max_below_min' END,
            CASE WHEN precipitation_mm < 0 THEN 'negative_precipitation' END,
            CASE WHEN sunshine_hours NOT BETWEEN 0 AND 24 THEN 'sunshine_out_of_range' END
        ]) AS rule
        FROM (SELECT DISTINCT {NULLIFY_NAN} FROM weather_batches) LEFT JOIN countries USING (country_name)
    )
    WHERE rule IS NOT NULL
"""

STREAM_FETCH_HEALTH = f"""
    SELECT time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start, count(*) AS attempts,
        count(*) FILTER (attempt > 1) AS retries, count(*) - count(http_status) AS timeouts,
        count(*) FILTER (http_status = 429) AS throttled,
        count(*) FILTER (http_status >= 400) - throttled AS other_errors, avg(elapsed_ms) AS avg_elapsed_ms
    FROM {ATTEMPTS} GROUP BY 1
"""

STREAM_FAILURE_BURSTS = f"""
    WITH failed AS (
        SELECT *, received_at - lag(received_at) OVER (PARTITION BY country_name ORDER BY received_at) AS gap
        FROM {ATTEMPTS} WHERE coalesce(http_status, 400) >= 400
    ),
    numbered AS (
        SELECT *, count(*) FILTER (epoch(gap) > 300) OVER (PARTITION BY country_name ORDER BY received_at) AS burst
        FROM failed
    )
    SELECT country_name, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS failures,
        count(DISTINCT request_id) AS requests
    FROM numbered GROUP BY country_name, burst HAVING failures >= 3
"""

STREAM_SKIPPED_COUNTRIES = f"""
    SELECT run_id, country_name, listed_at, count(response_id) AS failed_attempts
    FROM (SELECT run_id, country_name, min(received_at) AS listed_at FROM {ACCEPTED_COUNTRIES} GROUP BY 1, 2)
    ANTI JOIN {USABLE_WEATHER} USING (run_id, country_name)
    LEFT JOIN {ATTEMPTS} USING (run_id, country_name)
    GROUP BY 1, 2, 3
"""
