"""Maintain a monthly summary table, refreshing it incrementally as batches update the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.functions.dates import month_start
from skyledger.loads.batches import upsert_weather_batches, valid_weather_rows
from skyledger.operators.climate import monthly_summary
from skyledger.runtime.scratch import staging
from skyledger.runtime.threads import run_all
from skyledger.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, struct
from skyledger.sources.store import DAILY_WEATHER, Store
from skyledger.sources.table import Partitioning, Table, TableSpec

MONTH_KEY = ("country_name", "month")
MONTHLY_SUMMARY = TableSpec(
    "monthly_summary",
    struct(
        country_name=STRING,
        month=DATE,
        days_observed=BIGINT,
        avg_temperature_c=DOUBLE,
        total_precipitation_mm=DOUBLE,
        refreshed=BOOLEAN,
    ),
    MONTH_KEY,
    partitioning=Partitioning("month"),
)


def build_monthly_summary(store: Store) -> None:
    """Rebuild :data:`MONTHLY_SUMMARY` from the full fact table."""
    summary = monthly_summary(store.read(DAILY_WEATHER)).withColumn(
        "refreshed", lit(False)
    )
    store.table(MONTHLY_SUMMARY).replace(summary)


def upsert_and_refresh(store: Store, batches: DataFrame) -> None:
    """Upsert ``batches``, then recompute the summary for the affected countries and months only."""
    with staging(store.spark) as stage:
        _, month_keys = run_all(
            store.spark,
            lambda: upsert_weather_batches(store, batches),
            lambda: stage(affected_months(valid_weather_rows(store, batches))),
        )
        summary = monthly_summary(
            filter_to_months(store.table(DAILY_WEATHER), month_keys)
        )
        store.table(MONTHLY_SUMMARY).upsert(
            stage(summary.withColumn("refreshed", lit(True)))
        )


def affected_months(weather: DataFrame) -> DataFrame:
    """Return the distinct ``country_name`` and ``month`` pairs in ``weather``."""
    return weather.select("country_name", month_start("date").alias("month")).distinct()


def filter_to_months(weather_table: Table, month_keys: DataFrame) -> DataFrame:
    """Return the daily rows matching keys from :func:`affected_months`, reading only those months' partitions."""
    weather = weather_table.read(
        weather_table.partitions_of(month_keys.withColumnRenamed("month", "date"))
    )
    return (
        weather.withColumn("month", month_start("date"))
        .join(month_keys, list(MONTH_KEY), "left_semi")
        .drop("month")
    )
