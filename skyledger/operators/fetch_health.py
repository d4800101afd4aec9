"""Fetch health metrics: retries, throttling, latency and failure bursts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from skyledger.functions.dates import time_bucket
from skyledger.operators.responses import HTTP_THROTTLED, is_usable_weather

LATENCY_PERCENTILES = (50, 95)
BURST_GAP = timedelta(minutes=5)


def attempt_counts() -> list[Column]:
    """Return the ``attempts``, ``timeouts`` and ``throttled`` aggregate expressions for responses."""
    return [
        count("*").alias("attempts"),
        count_if(isnull("http_status")).alias("timeouts"),
        count_if(col("http_status") == HTTP_THROTTLED).alias("throttled"),
    ]


def run_fetch_report(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return attempt counts, request counts and exact latency percentiles per run."""
    attempts = responses.select(
        "run_id",
        "request_id",
        "response_id",
        "http_status",
        is_usable_weather().alias("usable"),
    ).distinct()
    counts = (
        attempts.groupBy("run_id", "request_id")
        .agg(*attempt_counts(), bool_or("usable").alias("served"))
        .groupBy("run_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "timeouts", "throttled")
            ),
            count("*").alias("requests"),
            count_if(col("attempts") > 1).alias("retried"),
            count_if(~col("served")).alias("skipped"),
        )
    )
    latencies = _latency_percentiles(responses)
    return (
        runs.select("run_id")
        .join(counts, "run_id", "left")
        .fillna(0)
        .join(latencies, "run_id", "left")
    )


def _latency_percentiles(responses: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles from a histogram whose size is bounded by the timeout, not the run size."""
    histogram = (
        responses.filter(isnotnull("elapsed_ms"))
        .groupBy("run_id", "elapsed_ms")
        .agg(count_distinct("response_id").alias("responses"))
    )
    window = Window.partitionBy("run_id")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("responses").over(window.orderBy("elapsed_ms")),
            "total": F.sum("responses").over(window),
        }
    )
    return cumulative.groupBy("run_id").agg(
        *(
            F.min(
                when(col("so_far") * 100 >= col("total") * p, col("elapsed_ms"))
            ).alias(f"p{p}_ms")
            for p in LATENCY_PERCENTILES
        )
    )


def failure_bursts(failures: DataFrame, max_gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionise each country's deduplicated failures into bursts, splitting on gaps longer than ``max_gap``.

    All failures in a time bucket of length ``max_gap`` belong to the same burst, so only buckets are
    sorted. A country has at most a few hundred buckets per day, regardless of its failure count.
    """
    request_stats = failures.groupBy(
        "country_name", time_bucket("received_at", max_gap).alias("slot"), "request_id"
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("failures"),
    )
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    country_window = Window.partitionBy("country_name").orderBy("slot")
    burst_cutoff = lag("last_at").over(country_window) + lit(max_gap)
    burst_ids = (
        request_stats.groupBy("country_name", "slot")
        .agg(*time_bounds)
        .withColumn("opens", col("first_at") > burst_cutoff)
        .select(
            "country_name",
            "slot",
            count_if("opens").over(country_window).alias("burst"),
        )
    )
    return (
        request_stats.join(burst_ids, ["country_name", "slot"])
        .groupBy("country_name", "burst")
        .agg(
            *time_bounds,
            F.sum("failures").alias("failures"),
            count_distinct("request_id").alias("requests"),
        )
        .drop("burst")
    )
