"""Detect readings that the weather API revised between fetches. Its most recent days are provisional."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from skyledger.functions.dates import time_bucket
from skyledger.operators.constraints import has_day_key
from skyledger.operators.keyed import frequent_values
from skyledger.operators.weather import nullify_nan
from skyledger.schemas import DAY_KEY, READINGS

# A country name is a hot key if it has both this share of all rows (so there are at most 1,000) and this row count.
HOT_KEY_SHARE = 0.001
HOT_KEY_ROWS = 10_000
_SLICE_ID_BITS = 20
_SLICE_DURATION = timedelta(hours=1)


def weather_revisions(
    weather_batches: DataFrame, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the days whose readings changed between consecutive deliveries, with the time of the last change.

    To mitigate skew, hot keys are pre-aggregated in slices, first by timestamp and row ID range, then by hour.
    Slices are bounded in size and contiguous in delivery order, so the result is unchanged.
    """
    deliveries = nullify_nan(weather_batches.filter(has_day_key())).drop("run_id")
    hot_keys = frequent_values(weather_batches, "country_name", HOT_KEY_SHARE).filter(
        col("rows") > busy_rows
    )
    is_hot_key = col("country_name").isin(
        [row.country_name for row in hot_keys.collect()]
    )
    hot_segments = _as_segments(deliveries.filter(is_hot_key).distinct())
    for slice_key in (
        struct("staged_at", shiftright("row_id", _SLICE_ID_BITS)),
        time_bucket("staged_at", _SLICE_DURATION),
    ):
        hot_segments = _merge_segments(
            hot_segments.withColumn("slice", slice_key), [*DAY_KEY, "slice"]
        ).drop("slice")
    merged = _merge_segments(
        _as_segments(deliveries.filter(~is_hot_key)).unionByName(hot_segments), DAY_KEY
    )
    return merged.filter(col("revisions") > 0).select(
        *DAY_KEY,
        "deliveries",
        "revisions",
        "settled_at",
        col("opening.temperature_max_c").alias("first_max_c"),
        col("closing.temperature_max_c").alias("final_max_c"),
    )


def _as_segments(deliveries: DataFrame) -> DataFrame:
    """Convert each delivery to a segment of length one. A null ``closing`` means the same readings as ``opening``."""
    return deliveries.select(
        *DAY_KEY,
        "staged_at",
        "row_id",
        struct(*READINGS).alias("opening"),
        lit(None).alias("closing"),
        lit(1).cast("bigint").alias("deliveries"),
        lit(0).cast("bigint").alias("revisions"),
        lit(None).cast("timestamp_ntz").alias("settled_at"),
    )


def _merge_segments(segments: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Merge delivery segments into one per ``group_key``, counting revisions at segment boundaries.

    Duplicate rows sort directly after the original and count as neither a delivery nor a revision.
    """
    delivery_window = Window.partitionBy(*group_key).orderBy("staged_at", "row_id")
    closing = coalesce("closing", "opening")
    previous_row_id = lag("row_id").over(delivery_window)

    def select_readings(struct_column: str, flag_column: str) -> Column:
        # Aggregate field by field, because aggregating whole structs prevents hash aggregation.
        return struct(
            *(
                expr(f"max(if({flag_column}, {struct_column}.{name}, NULL)) AS {name}")
                for name in READINGS
            )
        )

    return (
        segments.withColumns(
            {
                "closing": closing,
                "is_first": previous_row_id.isNull(),
                "is_last": lead("row_id").over(delivery_window).isNull(),
                "deliveries": when(previous_row_id == col("row_id"), 0).otherwise(
                    col("deliveries")
                ),
                "revised_at": when(
                    lag(closing).over(delivery_window) != col("opening"),
                    col("staged_at"),
                ),
            }
        )
        .groupBy(*group_key)
        .agg(
            F.min("staged_at").alias("staged_at"),
            F.min("row_id").alias("row_id"),
            select_readings("opening", "is_first").alias("opening"),
            select_readings("closing", "is_last").alias("closing"),
            F.sum("deliveries").alias("deliveries"),
            (F.sum("revisions") + count("revised_at")).alias("revisions"),
            F.max(coalesce("settled_at", "revised_at")).alias("settled_at"),
        )
    )
