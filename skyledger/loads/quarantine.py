"""Reprocess quarantined weather rows once their late-arriving countries have been loaded."""

from pyspark.sql.functions import col, isnotnull, isnull, when

from skyledger.loads.batches import (
    INVALID_WEATHER_ROWS,
    with_load_metadata,
    validate_weather_rows,
)
from skyledger.operators.weather import nullify_nan
from skyledger.runtime.scratch import staging
from skyledger.schemas import BIGINT, DATE, DAY_KEY, STRING, TIMESTAMP, struct
from skyledger.sources.store import BY_RUN, DAILY_WEATHER, Store
from skyledger.sources.table import TableSpec

REPLAY_OUTCOMES = TableSpec(
    "replay_outcomes",
    struct(
        row_id=BIGINT,
        run_id=BIGINT,
        country_name=STRING,
        date=DATE,
        outcome=STRING,
        loaded_at=TIMESTAMP,
    ),
    ("row_id",),
    partitioning=BY_RUN,
)


def replay_quarantine(store: Store) -> None:
    """Load quarantined rows that now pass validation and record every row's outcome in :data:`REPLAY_OUTCOMES`.

    A valid row is ``loaded``, or ``superseded`` if a newer row has the same key; both get the stored row's
    ``loaded_at``. Invalid rows stay quarantined with their rejection reason. Rows are removed from quarantine only
    after the facts and outcomes are written, so an interrupted replay loses no data and the next one completes it.
    """
    fact_table = store.table(DAILY_WEATHER)
    quarantine_table = store.table(INVALID_WEATHER_ROWS)
    with staging(store.spark) as stage:
        validated = stage(validate_weather_rows(store, quarantine_table.read()))
        valid_rows = validated.filter(isnull("reason"))
        invalid_rows = validated.filter(isnotnull("reason"))
        fact_table.upsert(with_load_metadata(nullify_nan(valid_rows)))

        months = fact_table.partitions_of(valid_rows)
        stored_rows = fact_table.read(months).select(
            *DAY_KEY, "loaded_at", "source_at", "source_id"
        )
        is_loaded = (col("source_at") == col("staged_at")) & (
            col("source_id") == col("row_id")
        )
        outcome = when(is_loaded, "loaded").otherwise("superseded")
        valid_outcomes = valid_rows.join(stored_rows, list(DAY_KEY)).withColumn(
            "outcome", outcome
        )
        invalid_outcomes = invalid_rows.withColumn("outcome", col("reason"))
        store.table(REPLAY_OUTCOMES).upsert(
            stage(
                valid_outcomes.unionByName(invalid_outcomes, allowMissingColumns=True)
            ),
            distinct=True,
        )
        if months:
            quarantine_table.replace(invalid_rows)
