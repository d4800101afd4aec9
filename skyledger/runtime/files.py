"""Lightweight file and metadata operations using the Hadoop FileSystem API."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so later applications resolve the same location."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values from the ``column=value`` subfolders of ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_child_names(spark, folder)
        if name.startswith(prefix)
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, target_path = resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` atomically by renaming a temporary file. Fail if ``path`` already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def new_backup_folder(spark: SparkSession, parent: str) -> str:
    """Create a hidden, timestamped backup folder for data overwritten in ``parent``."""
    folder = f"{parent}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    make_folder(spark, folder)
    return folder


def move_with_backup(
    spark: SparkSession, source: str, target: str, replaced: str
) -> None:
    """Move ``source`` to ``target``, backing up any existing target to the folder ``replaced``."""
    if exists(spark, target):
        rename(spark, target, f"{replaced}/{target.rpartition('/')[2]}")
    rename(spark, source, target)


def count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()
