"""Change detection and reconciliation between stored tables and incoming or raw data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    equal_null,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from skyledger.operators.constraints import has_day_key
from skyledger.operators.countries import accepted_countries
from skyledger.operators.keyed import latest_per_key
from skyledger.operators.responses import (
    as_successful_responses,
    is_usable_country_list,
)
from skyledger.operators.weather import valid_weather_entries, nullify_nan
from skyledger.schemas import COUNTRY_VALUES, DAY_KEY, READINGS


def _diff_against_stored(incoming: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that differ from ``weather``, with both sides' readings as ``new`` and ``old``.

    ``old`` is null for a day that is not stored. NaN is treated as null, and the comparison is null-safe.
    """
    stored = nullify_nan(weather).select(*DAY_KEY, struct(*READINGS).alias("old"))
    return (
        nullify_nan(incoming)
        .withColumn("new", struct(*READINGS))
        .join(stored, list(DAY_KEY), "left")
        .filter(~col("new").eqNullSafe(col("old")))
    )


def _reading_changed(reading: str) -> Column:
    return isnotnull("old") & ~equal_null(f"new.{reading}", f"old.{reading}")


def upsert_change_feed(
    weather_batches: DataFrame, countries: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the rows that upserting the batches would insert or update, and how many readings it would null."""
    latest_rows = latest_per_key(
        weather_batches.filter(has_day_key()).drop("run_id"),
        DAY_KEY,
        ["staged_at", "row_id"],
    ).join(countries, "country_name", "left_semi")
    erased_flags = [
        (isnotnull(f"old.{name}") & isnull(f"new.{name}")).cast("int")
        for name in READINGS
    ]
    return _diff_against_stored(latest_rows, weather).select(
        *DAY_KEY,
        when(isnull("old"), "insert").otherwise("update").alias("change"),
        "row_id",
        concat_ws(
            ",", *(when(_reading_changed(name), name) for name in READINGS)
        ).alias("changed_columns"),
        sum(erased_flags).alias("readings_erased"),
    )


def flatten_raw_weather(raw_weather: DataFrame) -> DataFrame:
    """Flatten the stored payloads into daily rows, keeping the last entry for a duplicate date."""
    days = valid_weather_entries(
        as_successful_responses(raw_weather.select("country_name", "payload"))
    )
    return latest_per_key(days.drop("http_status"), DAY_KEY, ["pos"])


def raw_clean_reconcile(raw_weather: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per reading that differs between the raw and clean layers.

    A day missing from the clean layer is reported once, with ``field`` set to ``row``.
    """
    differences = [
        when(
            _reading_changed(name),
            struct(
                lit(name).alias("field"),
                col(f"new.{name}").alias("raw_value"),
                col(f"old.{name}").alias("clean_value"),
            ),
        )
        for name in READINGS
    ]
    return (
        _diff_against_stored(flatten_raw_weather(raw_weather), weather)
        .select(*DAY_KEY, inline_outer(array_compact(array(*differences))))
        .fillna({"field": "row"})
    )


def country_list_diff(
    country_responses: DataFrame, raw_countries: DataFrame
) -> DataFrame:
    """Return the countries added, removed or changed between each region's stored and latest usable lists."""
    usable_responses = country_responses.filter(is_usable_country_list())
    latest_responses = latest_per_key(
        usable_responses, ["region_name"], ["received_at", "response_id"]
    )
    # Force a sort-merge join: payloads compress so well that Spark might broadcast them based on file size.
    stored = raw_countries.select("region_name", col("payload").alias("old")).hint(
        "merge"
    )
    payloads = (
        latest_responses.select("region_name", col("payload").alias("new"))
        .join(stored, "region_name", "left")
        .unpivot("region_name", ["old", "new"], "side", "payload")
    )
    last_records = [
        max_by(struct(*COUNTRY_VALUES), when(col("side") == side, col("pos"))).alias(
            side
        )
        for side in ("old", "new")
    ]
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        accepted_countries(as_successful_responses(payloads))
        .groupBy("region_name", "country_name")
        .agg(*last_records)
        .filter(~equal_null("old", "new"))
        .select(
            "region_name",
            "country_name",
            change_type.alias("change"),
            *(
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in ("capital_city", "population")
                for side in ("old", "new")
            ),
        )
    )
