"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import files
from skyledger.runtime.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Materializer(Protocol):
    def __call__(self, rows: DataFrame, *by: str) -> DataFrame:
        """Write ``rows`` and read them back, partitioned on the ``by`` columns to enable partition pruning."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/skyledger-{label}-{uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, *by: str) -> DataFrame:
    """Compute ``rows`` once and read them back from Parquet.

    This truncates the lineage and gives the planner accurate size statistics, so a join
    broadcasts the result only if it really is small.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "result"), by)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose output is deleted when the context exits."""
    folder = create_scratch_folder(spark, "staging")
    try:
        yield lambda rows, *by: _write_and_read(rows, folder, by)
    finally:
        fs, hadoop_path = files.resolve_path(spark, folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def _write_and_read(rows: DataFrame, folder: str, by: tuple[str, ...]) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(by) or None)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(rows.columns) if by else materialized_df
