"""Convert between weather payloads of parallel arrays and cleaned daily rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    rint,
    sort_array,
    to_json,
    transform,
    when,
)

from skyledger.functions.dates import date_from_text, month_start
from skyledger.functions.json_text import parse_json, quote_infinities
from skyledger.functions.numbers import (
    SECONDS_PER_HOUR,
    finite_or_null,
    nan_to_null,
    reading_from_text,
    seconds_to_hours,
)
from skyledger.operators.responses import answered, is_usable_weather
from skyledger.schemas import (
    DOUBLE,
    READINGS,
    SERIES,
    SERIES_BY_READING,
    STRING,
    struct,
    weather_payload,
)

WHOLE_RESPONSE_POS = -1


def nullify_nan(weather: DataFrame) -> DataFrame:
    """Replace NaN readings with null."""
    return weather.withColumns({name: nan_to_null(name) for name in READINGS})


def nullify_non_finite(weather: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null."""
    return weather.withColumns({name: finite_or_null(name) for name in READINGS})


def parse_payloads(responses: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Replace ``payload`` with a ``usable`` flag and a ``daily`` struct, which is null for unusable responses.

    ``daily`` holds ``time`` as strings and each of ``series`` as doubles, where null represents a JSON
    null and NaN a non-numeric element.

    Series are first parsed directly as doubles, which is several times faster than parsing strings. A
    single quoted or malformed element invalidates its whole array on this fast path, so the few affected
    payloads are reparsed as strings and cleaned element by element.
    """
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    payload = col("payload")
    as_numbers = parse_json(
        payload,
        struct(weather_payload(series, DOUBLE), misfit=STRING),
        columnNameOfCorruptRecord="misfit",
    )
    as_text = parse_json(quote_infinities(payload), weather_payload(series, STRING))[
        "daily"
    ]
    # The fast path would wrongly accept the string "-INF" as a number.
    needs_cleaning = col("usable") & (
        isnotnull("numbers.misfit") | payload.contains("INF")
    )
    cleaned = F.struct(
        "text.time",
        *(transform(f"text.{name}", reading_from_text).alias(name) for name in series),
    )
    daily = when(isnull("text"), col("numbers.daily")).otherwise(cleaned).alias("daily")
    return (
        responses.withColumn("usable", is_usable_weather())
        .withColumn("numbers", when(col("usable"), as_numbers))
        .withColumn("text", when(needs_cleaning, as_text))
        # Inlining a single-element array blocks predicate pushdown, which would duplicate the JSON parsing.
        .select(*passthrough_cols, inline(array(F.struct("usable", daily))))
    )


def parse_weather_entries(
    responses: DataFrame, readings: tuple[str, ...] = READINGS
) -> DataFrame:
    """Explode each response into one row per ``daily.time`` entry, dropping ``payload``.

    Adds ``pos``, ``date_text``, ``date``, the ``readings`` and ``reason``, which is null for a day that
    can be loaded and ``bad_date`` otherwise. A response without entries produces one row at ``pos`` -1
    whose reason is ``http_error``, ``bad_json`` or ``no_days``. Short or missing series are padded with
    null, and extra elements are ignored.
    """
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    parsed = parse_payloads(
        responses, tuple(SERIES_BY_READING[name] for name in readings)
    )
    entries = parsed.select(
        "*", posexplode_outer("daily.time").alias("pos", "date_text")
    ).select(
        *passthrough_cols,
        "usable",
        coalesce("pos", lit(WHOLE_RESPONSE_POS)).alias("pos"),
        "date_text",
        date_from_text(col("date_text")).alias("date"),
        *(
            nan_to_null(get(f"daily.{SERIES_BY_READING[name]}", "pos")).alias(name)
            for name in readings
        ),
    )
    if "sunshine_hours" in readings:
        entries = entries.withColumn(
            "sunshine_hours", seconds_to_hours(col("sunshine_hours"))
        )
    reason = (
        when(~answered(), "http_error")
        .when(~col("usable"), "bad_json")
        .when(col("pos") == WHOLE_RESPONSE_POS, "no_days")
        .when(isnull("date"), "bad_date")
    )
    return entries.withColumn("reason", reason)


def valid_weather_entries(responses: DataFrame) -> DataFrame:
    """Return the entries from :func:`parse_weather_entries` that can be loaded."""
    return (
        parse_weather_entries(responses)
        .filter(isnotnull("date"))
        .drop("usable", "date_text", "reason")
    )


def rejected_weather(responses: DataFrame) -> DataFrame:
    """Return the rejected entries from :func:`parse_weather_entries`.

    Readings never cause a rejection, so they are not parsed.
    """
    return parse_weather_entries(responses, readings=()).filter(isnotnull("reason"))


def monthly_payloads(weather: DataFrame) -> DataFrame:
    """Build one JSON payload in the weather API's format per country and month (at most 31 days each).

    Returns ``country_name``, ``month`` and ``payload``. JSON cannot represent non-finite readings, so they
    become null and keep their array positions.
    """
    values = {SERIES_BY_READING[name]: col(name) for name in READINGS}
    values["sunshine_duration"] = rint(col("sunshine_hours") * SECONDS_PER_HOUR)
    day = F.struct(
        col("date").alias("time"),
        *(finite_or_null(value).alias(name) for name, value in values.items()),
    )
    months = weather.groupBy("country_name", month_start("date").alias("month")).agg(
        sort_array(collect_list(day)).alias("days")
    )
    daily = F.struct(*(col(f"days.{name}").alias(name) for name in ("time", *SERIES)))
    payload = to_json(
        F.struct("country_name", daily.alias("daily")), {"dateFormat": "yyyy-MM-dd"}
    )
    return months.select("country_name", "month", payload.alias("payload"))
