"""Reconstruct the country history that upserts overwrite, using the staged batches.

The data is skewed: some countries are listed and fetched far more often than others, so no step sorts
all rows of one country. Rows are deduplicated per timestamp and sorted within hourly buckets. State
carried over from earlier hours is computed on one row per hour and joined back.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from skyledger.functions import bitsets
from skyledger.functions.dates import time_bucket
from skyledger.operators.constraints import has_day_key, is_complete_country
from skyledger.operators.keyed import latest_per_key
from skyledger.runtime.scratch import materialize
from skyledger.schemas import COUNTRY_VALUES

NOT_LISTED = "(not listed)"

_INSTANT_KEY = ["country_name", "staged_at"]
_HOUR_KEY = ["country_name", "hour"]


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", time_bucket("staged_at", timedelta(hours=1)))


def _latest_per_timestamp(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    return latest_per_key(
        df.select(*_INSTANT_KEY, "row_id", *value_cols), _INSTANT_KEY, ["row_id"]
    ).drop("row_id")


def country_history(country_batches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each country, with each version valid until the next one starts.

    A version starts at a country's first complete row and at each one that differs from the previous one.
    """
    snapshots = _latest_per_timestamp(
        country_batches.filter(is_complete_country()), COUNTRY_VALUES
    )
    hour_window = Window.partitionBy(*_HOUR_KEY).orderBy("staged_at")
    # Each candidate starts a version, unless it is the first in its hour and matches the previous hour's last.
    candidate_versions = (
        _with_hour(
            snapshots.select(*_INSTANT_KEY, struct(*COUNTRY_VALUES).alias("listed"))
        )
        .withColumn(
            "differs", ~lag("listed").over(hour_window).eqNullSafe(col("listed"))
        )
        .filter("differs")
        .withColumns(
            {
                "rank": row_number().over(hour_window),
                "next_at": lead("staged_at").over(hour_window),
            }
        )
    )
    country_window = Window.partitionBy("country_name").orderBy("hour")
    is_continuation = col("continues")
    last_rank = col("last_rank")
    hourly_state = (
        candidate_versions.groupBy(*_HOUR_KEY)
        .agg(
            min_by(struct("listed", "staged_at", "next_at"), "rank").alias("first"),
            max_by("listed", "rank").alias("last_listed"),
            F.max("rank").alias("last_rank"),
        )
        .withColumn(
            "continues",
            lag("last_listed").over(country_window).eqNullSafe(col("first.listed")),
        )
        .withColumn(
            "opens_at",
            when(is_continuation, col("first.next_at")).otherwise(
                col("first.staged_at")
            ),
        )
        .select(
            *_HOUR_KEY,
            "continues",
            (
                F.sum(last_rank - is_continuation.cast("int")).over(country_window)
                - last_rank
            ).alias("offset"),
            expr("lead(opens_at) IGNORE NULLS")
            .over(country_window)
            .alias("next_hours_open_at"),
        )
    )
    return (
        candidate_versions.join(hourly_state, _HOUR_KEY)
        .filter((col("rank") > 1) | ~is_continuation)
        .select(
            "country_name",
            (col("offset") + col("rank")).cast("int").alias("version"),
            "listed.*",
            col("staged_at").alias("valid_from"),
            coalesce("next_at", "next_hours_open_at").alias("valid_to"),
        )
    )


def capital_at_load_time(
    weather_batches: DataFrame, country_batches: DataFrame
) -> DataFrame:
    """Count weather rows and distinct days per country and its capital as of staging time.

    Multiple output rows for a country mean that its weather series mixes locations.
    """
    site_key = ["country_name", "capital_city"]
    keyed_weather = weather_batches.filter(has_day_key())
    snapshots = _latest_per_timestamp(
        country_batches.dropna(subset=site_key), ["capital_city"]
    )

    measures = {"weather_rows": col("row_id"), "days": unix_date("date").cast("bigint")}
    measure_bitsets = materialize(
        keyed_weather.withColumns(measures)
        .unpivot(_INSTANT_KEY, list(measures), "measure", "number")
        .groupBy(*_INSTANT_KEY, "measure", bitsets.word(col("number")))
        .agg(bitsets.bits(col("number")))
    )
    capitals = _capital_as_of(
        measure_bitsets.select(*_INSTANT_KEY).distinct(), snapshots
    )
    return (
        measure_bitsets.join(capitals, _INSTANT_KEY)
        .groupBy(*site_key, "measure", "word")
        .agg(
            bit_or("bits").alias("bits"),
            F.min("staged_at").alias("first"),
            F.max("staged_at").alias("last"),
        )
        .groupBy(*site_key)
        .agg(
            *(
                F.sum(when(col("measure") == name, bitsets.members())).alias(name)
                for name in measures
            ),
            F.min("first").alias("first_staged_at"),
            F.max("last").alias("last_staged_at"),
        )
    )


def _capital_as_of(timestamps: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join the distinct ``timestamps`` to the capital in the latest snapshot at or before each one."""
    timeline = _with_hour(snapshots.unionByName(timestamps, allowMissingColumns=True))

    def previous_capital(partition_cols: list[str], order_cols: list) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("capital_city", ignorenulls=True).over(window)

    snapshot_at = when(isnotnull("capital_city"), col("staged_at"))
    carried_forward = (
        timeline.groupBy(*_HOUR_KEY)
        .agg(max_by("capital_city", snapshot_at).alias("capital_city"))
        .select(
            *_HOUR_KEY,
            previous_capital(["country_name"], ["hour"]).alias("capital_city"),
        )
        .fillna(NOT_LISTED)
    )
    # Within an hour, the carried-forward capital sorts first because its timestamp is null,
    # and a snapshot sorts before a lookup row with the same timestamp.
    return (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn(
            "as_of", previous_capital(_HOUR_KEY, ["staged_at", isnull("capital_city")])
        )
        .filter(isnull("capital_city"))
        .select(*_INSTANT_KEY, col("as_of").alias("capital_city"))
    )
