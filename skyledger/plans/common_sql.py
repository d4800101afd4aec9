"""DuckDB SQL shared by the ``_sql`` modules: payload parsing and exact rounding."""

READINGS = "temperature_max_c, temperature_min_c, precipitation_mm, wind_speed_max_kmh, sunshine_hours"
SERIES = "temperature_2m_max, temperature_2m_min, precipitation_sum, wind_speed_10m_max, sunshine_duration"
COUNTRY_VALUES = "capital_city, latitude, longitude, population, area_km2"
LATEST_ENTRY_ORDER = "received_at DESC, response_id DESC, pos DESC"

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def each(columns: str, template: str, separator: str = ", ") -> str:
    """Substitute each of the comma-separated ``columns`` for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.format(name) for name in columns.split(", "))


def _fixed_point_aggregate(columns: str, divisor: str, over: str) -> str:
    """Build a fixed-point aggregate (scale 1e6) that falls back to the float sum if infinite, or null if NaN."""
    float_sum = f"sum({each(columns, '{0}', ' + ')}) {over}"
    scaled_sum = (
        f"sum({each(columns, 'TRY_CAST(round({0} * 1e6) AS HUGEINT)', ' + ')}) {over}"
    )
    return f"""CASE WHEN isinf({float_sum}) THEN {float_sum} WHEN isfinite({float_sum})
        THEN sign({scaled_sum}) * ((abs({scaled_sum}) + {divisor} * 5000) // ({divisor} * 10000)) / 100 END"""


def total(column: str, over: str = "") -> str:
    return _fixed_point_aggregate(column, "1", over)


def mean(columns: str, over: str = "") -> str:
    count = f"(count({each(columns, '{0}', ' + ')}) {over} * {columns.count(',') + 1})"
    return _fixed_point_aggregate(columns, count, over)


def rounded(value: str) -> str:
    return f"coalesce(round(TRY_CAST({value} AS DECIMAL(18, 6)), 2)::DOUBLE, {value})"


def is_json(json_type: str) -> str:
    return f"coalesce(json_type(TRY_CAST(payload AS JSON)) = '{json_type}', false)"


def usable(json_type: str) -> str:
    return f"coalesce(http_status < 400 AND {is_json(json_type)}, false)"


def _parse_number(text: str, pattern: str = _DECIMAL) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *({pattern}) *') THEN TRY_CAST({text} AS DOUBLE) END"


def reading(text: str) -> str:
    return _parse_number(text, f"{_DECIMAL}|[+-]?(Infinity|inf)")


def country_records(source: str) -> str:
    """Build a subquery that explodes the payloads in ``source`` into one row per country record.

    Keeps the other source columns and adds ``pos``, the parsed fields and the rejection ``reason``.
    """
    return f"""(
        WITH parsed AS (SELECT * EXCLUDE payload, TRY_CAST(payload AS JSON) -> '$[*]' AS records FROM {source}),
        listed AS (
            SELECT * EXCLUDE records, unnest(records) AS record, unnest(range(len(records)))::INT AS pos FROM parsed
        ),
        flat AS (
            SELECT *, coalesce(record ->> '$.name.common', 'Unknown') AS country_name,
                record ->> '$.capital[0]' AS capital_city,
                {_parse_number("record ->> '$.capitalInfo.latlng[0]'")} AS latitude,
                {_parse_number("record ->> '$.capitalInfo.latlng[1]'")} AS longitude,
                TRY_CAST(trunc({_parse_number("coalesce(record ->> '$.population', '0')")}) AS BIGINT) AS population,
                {_parse_number("coalesce(record ->> '$.area', '0')")} AS area_km2
            FROM listed
        )
        SELECT * EXCLUDE record, CASE
            WHEN capital_city IS NULL THEN 'no_capital'
            WHEN coalesce(json_array_length(record, '$.capitalInfo.latlng'), 0) < 2 THEN 'no_coordinates'
            WHEN isfinite(latitude + longitude + population + area_km2) IS NOT true THEN 'bad_number'
        END AS reason
        FROM flat
    )"""


def daily_arrays(source: str) -> str:
    """Build a subquery that extracts ``time`` and the five series from the payloads in ``source``.

    Each becomes a list of strings, or null if it is not a JSON array. Keeps the other source columns.
    """
    array_template = "CASE WHEN json_type(daily, '$.{0}') = 'ARRAY' THEN daily ->> '$.{0}[*]' END AS {0}"
    return f"""(
        SELECT * EXCLUDE daily, {each(f"time, {SERIES}", array_template)}
        FROM (SELECT * EXCLUDE payload, TRY_CAST(payload AS JSON) -> '$.daily' AS daily FROM {source})
    )"""


def weather_entries(source: str) -> str:
    """Build a subquery that explodes the payloads in ``source`` into one row per day.

    Keeps the other source columns and adds ``pos``, ``date_text``, ``date`` and the readings.
    """
    return rf"""(
        SELECT * EXCLUDE (time, {SERIES}), time[pos + 1] AS date_text,
            CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(date_text AS DATE) END AS date,
            {reading("temperature_2m_max[pos + 1]")} AS temperature_max_c,
            {reading("temperature_2m_min[pos + 1]")} AS temperature_min_c,
            {reading("precipitation_sum[pos + 1]")} AS precipitation_mm,
            {reading("wind_speed_10m_max[pos + 1]")} AS wind_speed_max_kmh,
            printf('%.2f', {reading("sunshine_duration[pos + 1]")} / 3600)::DOUBLE AS sunshine_hours
        FROM (SELECT *, unnest(range(len(time)))::INT AS pos FROM {daily_arrays(source)})
    )"""


TEMPERATURES = "temperature_max_c, temperature_min_c"
NULLIFY_NAN = (
    f"* REPLACE ({each(READINGS, 'CASE WHEN NOT isnan({0}) THEN {0} END AS {0}')})"
)
NULLIFY_NON_FINITE = (
    f"* REPLACE ({each(READINGS, 'CASE WHEN isfinite({0}) THEN {0} END AS {0}')})"
)
WEATHER = f"(SELECT {NULLIFY_NAN} FROM daily_weather)"
FINITE_WEATHER = f"(SELECT {NULLIFY_NON_FINITE} FROM daily_weather)"

ATTEMPTS = "(SELECT DISTINCT * FROM weather_responses)"
USABLE_LISTS = f"(SELECT DISTINCT * FROM country_responses WHERE {usable('ARRAY')})"
USABLE_WEATHER = f"(SELECT DISTINCT * FROM weather_responses WHERE {usable('OBJECT')})"
ACCEPTED_COUNTRIES = f"(FROM {country_records(USABLE_LISTS)} WHERE reason IS NULL)"
WEATHER_DAYS = f"(FROM {weather_entries(USABLE_WEATHER)} WHERE date IS NOT NULL)"
RAW_DAYS = f"""(
    FROM {weather_entries("raw_weather")} WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country_name, date ORDER BY pos DESC) = 1
)"""

KEYED_WEATHER_ROWS = f"(SELECT DISTINCT {NULLIFY_NAN} FROM weather_batches WHERE country_name IS NOT NULL AND date IS NOT NULL)"
IS_LATEST_DELIVERY = "row_number() OVER (PARTITION BY country_name, date ORDER BY staged_at DESC, row_id DESC) = 1"
COMPLETE_COUNTRY_ROWS = f"""(
    FROM country_batches
    WHERE country_name || capital_city || population IS NOT NULL
      AND {each("latitude, longitude, area_km2", "NOT isnan({0})", " AND ")}
)"""


def upsert_sql(target: str, source: str, merge_key: str) -> str:
    """Build a subquery that upserts ``source`` into ``target`` on ``merge_key``, keeping the columns of both."""
    return f"""(
        WITH winners AS (FROM {source})
        FROM winners UNION ALL BY NAME FROM {target} ANTI JOIN winners USING ({merge_key})
    )"""


def latest_batch_rows_sql(countries: str) -> str:
    return f"(FROM {KEYED_WEATHER_ROWS} SEMI JOIN {countries} USING (country_name) QUALIFY {IS_LATEST_DELIVERY})"


LATEST_BATCH_ROWS = latest_batch_rows_sql("countries")
