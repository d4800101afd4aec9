"""Stream Parquet files from a store's inbox directory, and replay input tables through it."""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from skyledger import schemas
from skyledger.runtime import files
from skyledger.runtime.session import streaming_defaults
from skyledger.runtime.threads import run_all
from skyledger.sources.inputs import read_table
from skyledger.sources.store import Store

NUM_BATCHES = 3
_SMALL_FILE_ROWS = 500


def get_inbox_path(store: Store, table: str) -> str:
    return f"{store.location}/inbox/{table}"


def read_inbox(store: Store, table: str) -> DataFrame:
    """Stream all files that arrive under an input table's inbox, using its declared schema."""
    files.make_folder(store.spark, get_inbox_path(store, table))
    reader = store.spark.readStream.schema(schemas.TABLES[table]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(get_inbox_path(store, table))


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    with streaming_defaults(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    store: Store,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., DataStreamWriter],
    deliveries: int = NUM_BATCHES,
) -> None:
    """Backfill ``job`` from the full ``tables``. The job takes one stream per table, followed by the store.

    Rows are replayed unchanged, in file order, in ``deliveries`` batches. The job stops after each batch
    and resumes from its checkpoint for the next.
    """
    spark, replay_id = store.spark, uuid4().hex
    outbox = f"{store.location}/outbox/{replay_id}"
    write_tasks = [
        partial(
            _write_batches,
            read_table(spark, data_dir, table),
            f"{outbox}/{table}",
            deliveries,
        )
        for table in tables
    ]
    run_all(spark, *write_tasks)
    writer = job(*(read_inbox(store, table) for table in tables), store)
    for batch_index in range(deliveries):
        for table in tables:
            batch_path = f"{outbox}/{table}/delivery={batch_index}"
            if files.exists(spark, batch_path):
                files.rename(
                    spark,
                    batch_path,
                    f"{get_inbox_path(store, table)}/{replay_id}-{batch_index}",
                )
        run_available_now(spark, writer)


def _write_batches(scan: DataFrame, folder: str, deliveries: int) -> None:
    """Split ``scan`` into ``deliveries`` batches and write each with enough files to use all cores."""
    row_index = col("_metadata.row_index")
    row_count, max_file_rows = scan.agg(
        count("*"), zeroifnull(F.max(row_index)) + 1
    ).first()
    batched_df = scan.withColumn(
        "delivery", floor(row_index * deliveries / max_file_rows)
    )
    rows_per_core = row_count // (
        deliveries * scan.sparkSession.sparkContext.defaultParallelism
    )
    batched_df.write.option(
        "maxRecordsPerFile", rows_per_core + _SMALL_FILE_ROWS
    ).partitionBy("delivery").parquet(folder)
