"""Approximate summaries of large tables: mergeable sketches and a sample for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from skyledger.functions.dates import month_start
from skyledger.operators.constraints import has_day_key
from skyledger.operators.keyed import frequent_values
from skyledger.operators.responses import deduplicate_responses
from skyledger.operators.weather import nullify_non_finite
from skyledger.runtime.scratch import materialize
from skyledger.schemas import DAY_KEY, READINGS

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A HyperLogLog sketch with 2^14 registers takes about 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# Sampling hashes are bucketed into 2^16 ranges, and rows are only sorted within a range.
_RANGE_SHIFT = 48


def reading_quantiles(weather: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate monthly :data:`QUANTILES` of each reading's finite values, within ``rank_error`` of the true rank."""
    sketches = [
        struct(
            count(name).alias("n"),
            percentile_approx(
                name, list(QUANTILES.values()), round(1 / rank_error)
            ).alias("quantiles"),
        ).alias(name)
        for name in READINGS
    ]
    return (
        nullify_non_finite(weather)
        .groupBy(month_start("date").alias("month"))
        .agg(*sketches)
        .unpivot("month", list(READINGS), "reading", "sketch")
        .filter(col("sketch.n") > 0)
        .select(
            "month",
            "reading",
            "sketch.n",
            *(
                get("sketch.quantiles", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def load_coverage(weather_batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's row count and approximate distinct country-days, both per run and cumulative.

    The cumulative window sorts only one sketch per run, not the underlying rows.
    """
    run_sketches = (
        weather_batches.filter(has_day_key())
        .groupBy("run_id")
        .agg(
            count("*").alias("delivered_rows"),
            hll_sketch_agg(xxhash64(*DAY_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return run_sketches.join(runs, "run_id").select(
        "run_id",
        "delivered_rows",
        hll_sketch_estimate("sketch").alias("country_days"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "country_days_so_far"
        ),
    )


def most_reloaded_countries(
    weather_batches: DataFrame, min_fraction: float = 0.01
) -> DataFrame:
    """Return the country names that account for at least ``min_fraction`` of the batch rows.

    Rows from one fetch are co-located, so map-side aggregation reduces them as much as a sketch
    would. As a result, ``estimated_rows`` is an exact count.
    """
    return frequent_values(
        weather_batches, "country_name", min_fraction
    ).withColumnRenamed("rows", "estimated_rows")


def audit_sample(responses: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Return a stratified sample of exactly one in ``one_in`` responses, rounded up, per run and status.

    Responses with the lowest id hashes are selected, so the sample is uniform and deterministic.
    A histogram of the hashes gives each stratum's cutoff. Only payloads up to the cutoff are
    shuffled, and no stratum needs a full sort.
    """
    id_hash = xxhash64(lit(seed), "response_id")
    hashed = responses.withColumns(
        {
            "stratum": struct("run_id", "http_status"),
            "draw": id_hash,
            "range": shiftright(id_hash, _RANGE_SHIFT),
        }
    )
    stratum_window = Window.partitionBy("stratum").orderBy("range")
    stratum_size = F.sum("count").over(
        stratum_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_count = F.sum("count").over(stratum_window) - col("count")
    cutoffs = materialize(
        hashed.groupBy("stratum", "range")
        .agg(count_distinct("response_id").alias("count"))
        .withColumns(
            {
                "stratum_size": stratum_size,
                "still_wanted": ceil(stratum_size / one_in) - preceding_count,
            }
        )
        .filter(col("still_wanted").between(1, col("count")))
        .select(
            "stratum", "stratum_size", "still_wanted", col("range").alias("last_range")
        )
    )
    rank = row_number().over(
        Window.partitionBy("stratum", "range").orderBy("draw", "response_id")
    )
    return (
        deduplicate_responses(
            hashed.join(cutoffs, "stratum").filter(col("range") <= col("last_range"))
        )
        .withColumn("rank", rank)
        .filter(
            (col("range") < col("last_range")) | (col("rank") <= col("still_wanted"))
        )
        .select(
            "response_id",
            "run_id",
            "http_status",
            "country_name",
            "payload",
            "stratum_size",
        )
    )
