"""Audits of raw weather payloads, including anomalies that a load silently tolerates.

Each audit reduces a payload to a few metrics map-side before deduplicating responses, so the
payloads of a large table are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    explode,
    greatest,
    inline,
    isnan,
    json_object_keys,
    lit,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from skyledger.functions.dates import date_from_text
from skyledger.functions.json_text import parse_json
from skyledger.operators.responses import is_usable_weather
from skyledger.operators.weather import parse_payloads
from skyledger.schemas import SERIES

EXPECTED_KEYS = {"top": ("daily",), "daily": ("time", *SERIES)}


def response_window_check(responses: DataFrame) -> DataFrame:
    """Return usable responses with dates that are missing, duplicated or outside the requested window."""
    dates = array_compact(transform(coalesce("daily.time", array()), date_from_text))
    distinct_dates = array_distinct("dates")
    dates_in_window = F.filter(
        distinct_dates, lambda day: day.between(col("start_date"), col("end_date"))
    )
    counts = struct(
        greatest(datediff("end_date", "start_date") + 1, lit(0)).alias("days_asked"),
        size("dates").alias("listed"),
        size(distinct_dates).alias("different"),
        size(dates_in_window).alias("inside"),
    )
    return (
        parse_payloads(responses, series=())
        .filter("usable")
        .withColumn("dates", dates)
        .select("response_id", "country_name", inline(array(counts)))
        .select(
            "response_id",
            "country_name",
            "days_asked",
            (col("days_asked") - col("inside")).alias("days_missing"),
            (col("different") - col("inside")).alias("days_outside"),
            (col("listed") - col("different")).alias("days_repeated"),
        )
        .filter(greatest("days_missing", "days_outside", "days_repeated") > 0)
        .distinct()
    )


def payload_series_profile(responses: DataFrame) -> DataFrame:
    """Count absent, short and long arrays, and padded, null, numeric and unparseable values, per run and series."""
    metrics = _array_metrics(col("elements"), col("slots"))
    return (
        parse_payloads(responses)
        .withColumn("slots", array_size("daily.time"))
        .filter(col("slots") > 0)
        .select("response_id", "run_id", "slots", "daily.*")
        .unpivot(["response_id", "run_id", "slots"], list(SERIES), "series", "elements")
        .withColumns(metrics)
        .drop("slots", "elements")
        .distinct()
        .groupBy("run_id", "series")
        .agg(
            count("*").alias("payloads"), *(F.sum(name).alias(name) for name in metrics)
        )
    )


def _array_metrics(elements: Column, expected_length: Column) -> dict[str, Column]:
    length = array_size(elements)
    truncated = F.slice(coalesce(elements, array()), 1, expected_length)
    null_count = size(F.filter(truncated, lambda element: element.isNull()))
    nan_count = size(F.filter(truncated, isnan))
    return {
        "absent_arrays": length.isNull().cast("int"),
        "short_arrays": when(length < expected_length, 1).otherwise(0),
        "long_arrays": when(length > expected_length, 1).otherwise(0),
        "padded": expected_length - size(truncated),
        "nulls": null_count,
        "numbers": size(truncated) - null_count - nan_count,
        "unreadable": nan_count,
    }


def payload_key_drift(responses: DataFrame) -> DataFrame:
    """Report each top-level and ``daily`` key in usable payloads, when it was seen, and whether a load reads it."""
    payload = col("payload")
    keys_by_level = create_map(
        lit("top"),
        # json_object_keys is fast because it skips the values, but it returns null on an unquoted NaN.
        coalesce(
            json_object_keys(payload),
            map_keys(parse_json(payload, "map<string,string>")),
        ),
        lit("daily"),
        map_keys(parse_json(payload, "daily map<string,string>")["daily"]),
    )
    expected_key_checks = [
        (col("level") == level) & col("key_name").isin(*keys)
        for level, keys in EXPECTED_KEYS.items()
    ]
    return (
        responses.filter(is_usable_weather())
        .select(
            "response_id", "received_at", explode(keys_by_level).alias("level", "keys")
        )
        .distinct()
        .select(
            "level", "received_at", explode(array_distinct("keys")).alias("key_name")
        )
        .groupBy("level", "key_name")
        .agg(
            count("*").alias("responses"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("used_by_load", greatest(*expected_key_checks))
    )
