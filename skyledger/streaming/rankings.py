"""Temperature and rainfall metrics, updated incrementally as corrections replace earlier readings.

A correction must retract the readings it replaces, which a running sum cannot do. The state for each country and month
therefore holds the latest row per day, and a micro-batch reads and aggregates only the months it affects. The monthly
aggregates are bucketed by country, and all-time metrics are recomputed from them for only the countries in the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, dayofmonth, inline, when
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions import exact
from skyledger.functions.dates import month_start
from skyledger.loads.monthly import MONTH_KEY
from skyledger.operators.climate import monthly_tallies
from skyledger.operators.constraints import has_day_key
from skyledger.runtime.scratch import staging
from skyledger.schemas import BIGINT, DATE, DOUBLE, READINGS, STRING, struct
from skyledger.sources.store import Store
from skyledger.sources.table import Partitioning, TableSpec
from skyledger.streaming.sinks import create_foreach_batch_writer

BY_NAME = Partitioning("country_name", buckets=16)
RANKED_MONTHS = TableSpec(
    "ranked_months",
    struct(
        country_name=STRING,
        month=DATE,
        temperature=exact.SUM_STATE_TYPE,
        rain=exact.SUM_STATE_TYPE,
    ),
    MONTH_KEY,
    partitioning=BY_NAME,
)
RANKING_FIGURES = TableSpec(
    "ranking_figures",
    struct(
        country_name=STRING,
        temperature_days=BIGINT,
        avg_temperature_c=DOUBLE,
        rainfall_days=BIGINT,
        total_precipitation_mm=DOUBLE,
    ),
    ("country_name",),
    partitioning=BY_NAME,
)


def keep_rankings(weather_batches: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally maintain :data:`RANKING_FIGURES`. Rows without a country name or date are ignored."""
    row = F.struct("staged_at", "row_id", "date", *READINGS)
    latest_per_day = array(
        *(F.max(when(col("day") == day, row)) for day in range(1, 32))
    )
    changed_months = (
        weather_batches.filter(has_day_key())
        .withColumn("day", dayofmonth("date"))
        .groupBy("country_name", month_start("date"))
        .agg(array_compact(latest_per_day).alias("days"))
    )
    monthly_table = store.table(RANKED_MONTHS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(store.spark) as stage:
            totals = stage(
                monthly_tallies(batch_df.select("country_name", inline("days")))
            )
            monthly_table.upsert(totals, distinct=True)
            affected = monthly_table.read(monthly_table.partitions_of(totals)).join(
                totals, "country_name", "left_semi"
            )
            store.table(RANKING_FIGURES).upsert(
                stage(all_time_figures(affected)), distinct=True
            )

    return create_foreach_batch_writer(
        changed_months, store, "rankings", process_batch
    ).outputMode("update")


def read_rankings(store: Store) -> DataFrame:
    return store.read(RANKING_FIGURES)


def all_time_figures(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly aggregates into all-time metrics for each country."""
    totals = monthly_totals.groupBy("country_name").agg(
        exact.merge("temperature"), exact.merge("rain")
    )
    return totals.select(
        "country_name",
        col("temperature.days").alias("temperature_days"),
        exact.mean("temperature").alias("avg_temperature_c"),
        col("rain.days").alias("rainfall_days"),
        exact.total("rain").alias("total_precipitation_mm"),
    )
