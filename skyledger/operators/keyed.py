"""Per-key aggregation and join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from skyledger.functions import bitsets


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key; nulls sort lowest.

    If ``order_cols`` is empty, rows with the same key are treated as duplicates. This uses an
    aggregation, so each task shuffles at most one row per key.
    """
    if not order_cols:
        return df.dropDuplicates(list(key_cols))
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_row = F.max(struct(*order_cols, *value_cols)).alias("_winner")
    output_cols = [
        name if name in key_cols else f"_winner.{name}" for name in df.columns
    ]
    return df.groupBy(*key_cols).agg(latest_row).select(*output_cols)


def count_distinct(
    df: DataFrame, key_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the exact distinct count of the integer column ``value`` per key, as ``output_col``."""
    bitset_words = df.groupBy(*key_cols, bitsets.word(value)).agg(bitsets.bits(value))
    return bitset_words.groupBy(*key_cols).agg(
        F.sum(bitsets.members()).alias(output_col)
    )


def frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return the values of ``column`` that account for at least ``min_fraction`` of its non-null rows.

    The result has at most 1 / ``min_fraction`` rows, with columns ``column``, ``rows`` and ``total_rows``.
    """
    value_counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("rows"))
    )
    with_total = value_counts.withColumn(
        "total_rows", value_counts.agg(F.sum("rows")).scalar()
    )
    return with_total.filter(col("rows") / col("total_rows") >= min_fraction)


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to a DataFrame that may be skewed on ``key_cols``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. An
    aggregate on the join key does not, so a rebalance hint adds one.
    """
    return df.join(aggregated.hint("rebalance"), list(key_cols), how)
