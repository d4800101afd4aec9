"""Load runs sequentially, logging row counts and data quality metrics after each."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, when

from skyledger.functions.dates import DEFAULT_LOOKBACK_DAYS, month_start
from skyledger.loads.full import LoadInputs, build_clean_changes, build_raw_changes
from skyledger.operators.quality import fact_counts, total_counts
from skyledger.runtime.scratch import staging
from skyledger.runtime.threads import run_all
from skyledger.schemas import BIGINT, struct
from skyledger.sources.store import COUNTRIES, DAILY_WEATHER, Store
from skyledger.sources.table import TableSpec

RUN_LOG = TableSpec(
    "run_log",
    struct(
        run_id=BIGINT,
        country_rows=BIGINT,
        weather_rows=BIGINT,
        countries_missing=BIGINT,
        max_below_min=BIGINT,
        negative_precipitation=BIGINT,
        sunshine_out_of_range=BIGINT,
    ),
    ("run_id",),
)


def load_pending_runs(
    store: Store, inputs: LoadInputs, default_lookback: int = DEFAULT_LOOKBACK_DAYS
) -> list[int]:
    """Load the runs missing from :data:`RUN_LOG` in start order and return their ids.

    The payloads of all pending runs are persisted first, with one write per raw table. The clean tables are then
    updated run by run, rewriting and recounting only the affected months. Each run is logged after its tables are
    published and before those of the next run, so a restart repeats at most one run, which is idempotent.
    """
    with staging(store.spark) as stage:
        pending = replace(
            inputs,
            runs=stage(inputs.runs.join(store.read(RUN_LOG), "run_id", "left_anti")),
        )
        batches = _group_runs_into_batches(pending)
        if not batches:
            return []
        fact_table = store.create().table(DAILY_WEATHER)
        _, changes, counts = run_all(
            store.spark,
            lambda: store.upsert(build_raw_changes(pending, stage)),
            lambda: build_clean_changes(pending, stage, default_lookback),
            lambda: stage(count_facts(fact_table.read())),
        )
        staged_changes = {
            spec: stage(changes.pop(spec), "run_id")
            for spec in (COUNTRIES, DAILY_WEATHER)
        }
        # The quarantine tables are partitioned by run, so write the rows for all runs with the first batch.
        deferred_changes = changes
        for run_ids in batches:
            run_changes = {
                spec: df.filter(col("run_id") == run_ids[0])
                for spec, df in staged_changes.items()
            }
            _, months = run_all(
                store.spark,
                partial(store.upsert, deferred_changes | run_changes),
                partial(fact_table.partitions_of, run_changes[DAILY_WEATHER]),
            )
            unchanged_counts = counts.filter(
                isnull("month") | ~col("month").isin(months)
            )
            counts = stage(
                unchanged_counts.union(count_facts(fact_table.read(months))).distinct()
            )
            # A run's log rows are computed while the next run is being written.
            totals = total_counts(store.read(COUNTRIES), counts)
            deferred_changes = {
                RUN_LOG: totals.withColumn("run_id", explode(lit(run_ids)))
            }
        store.upsert(deferred_changes)
    return [run_id for run_ids in batches for run_id in run_ids]


def count_facts(facts: DataFrame) -> DataFrame:
    """Return one row of counts per ``month``, plus an all-zero marker row per ``country_name`` with weather data."""
    count_exprs = fact_counts()
    monthly_counts = facts.groupBy(
        month_start("date").alias("month"), "country_name"
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return monthly_counts.groupingSets(
        [["month"], ["country_name"]], "month", "country_name"
    ).agg(
        *(
            when(isnull("month"), 0).otherwise(F.sum(name)).alias(name)
            for name in count_exprs
        )
    )


def _group_runs_into_batches(inputs: LoadInputs) -> list[list[int]]:
    """Group run ids into batches in start order. Runs without responses are no-ops and join the previous batch."""
    response_run_ids = inputs.country_responses.select("run_id").union(
        inputs.weather_responses.select("run_id")
    )
    runs = inputs.runs.join(
        response_run_ids.distinct().withColumn("has_responses", lit(True)),
        "run_id",
        "left",
    )
    batches: list[list[int]] = []
    for run in (
        runs.orderBy("started_at", "run_id").select("run_id", "has_responses").collect()
    ):
        if run.has_responses or not batches:
            batches.append([])
        batches[-1].append(run.run_id)
    return batches
