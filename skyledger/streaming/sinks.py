"""Streaming writers that update a store's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.runtime.scratch import staging
from skyledger.sources.store import Store
from skyledger.sources.table import TableSpec


def create_checkpointed_writer(
    stream: DataFrame, store: Store, job_name: str
) -> DataStreamWriter:
    """Create a writer that resumes from the store's checkpoint for ``job_name``."""
    return stream.writeStream.option(
        "checkpointLocation", f"{store.location}/checkpoints/{job_name}"
    )


def create_foreach_batch_writer(
    stream: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch.

    The last batch may be replayed after a restart, so ``process_batch`` must upsert to stay idempotent.
    """
    return create_checkpointed_writer(stream, store, job_name).foreachBatch(
        process_batch
    )


def create_upsert_writer(
    aggregated_df: DataFrame, store: Store, spec: TableSpec
) -> DataStreamWriter:
    """Create a writer that upserts the updated groups of a streaming aggregation into a table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(store.spark) as stage:
            store.table(spec).upsert(stage(batch_df), distinct=True)

    return create_foreach_batch_writer(
        aggregated_df, store, spec.name, process_batch
    ).outputMode("update")
