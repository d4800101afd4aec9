"""Landing zone I/O: one JSON document per country list, and weather JSON Lines partitioned by run or month."""

import posixpath
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    get,
    regexp_extract,
    zeroifnull,
)

from skyledger.functions.dates import month_start
from skyledger.functions.json_text import parse_json
from skyledger.operators.responses import (
    answered,
    as_successful_responses,
    deduplicate_responses,
)
from skyledger.runtime import files
from skyledger.schemas import WEATHER_RESPONSES

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN_FOLDER = "run"
_JSON_LINES_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def land_country_lists(responses: DataFrame, folder: str) -> int:
    """Write each successful, non-empty payload unchanged to ``run=RUN_ID/RESPONSE_ID.json`` and return the count.

    Spark's text writer would append a newline, so the tasks write the files directly.
    """
    spark = responses.sparkSession
    files.make_folder(spark, folder)
    documents = deduplicate_responses(
        responses.filter(answered() & (col("payload") != ""))
    ).select(
        format_string(f"{_RUN_FOLDER}=%s/%s.json", "run_id", "response_id").alias(
            "name"
        ),
        col("payload").cast("binary").alias("content"),
    )
    file_counts = documents.mapInArrow(
        partial(_write_documents, files.qualify_path(spark, folder)), "files bigint"
    )
    return file_counts.agg(zeroifnull(F.sum("files"))).first()[0]


def _write_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each new document to a hidden temp file and rename it, so a failed task leaves no partial document."""
    fs, root = pyarrow.fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )
    for batch in batches:
        paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
        for parent in set(map(posixpath.dirname, paths)):
            fs.create_dir(parent)
        for file_info, content in zip(fs.get_file_info(paths), batch["content"]):
            if not file_info.is_file:
                temp_path = f"{posixpath.dirname(file_info.path)}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, file_info.path)
        yield pa.record_batch({"files": [batch.num_rows]})


def landed_file_counts(spark: SparkSession, folder: str) -> dict[int, int]:
    """Return the number of landed files per run."""
    return {
        run: files.count_files(spark, f"{folder}/{_RUN_FOLDER}={run}")
        for run in list_landed_runs(spark, folder)
    }


def read_country_lists(
    spark: SparkSession, folder: str, run_ids: Iterable[int]
) -> DataFrame:
    """Read each landed file of the given runs as a successful response.

    The result includes ``response_id``, ``run_id``, ``size_bytes`` and ``payload``.
    """
    path_pattern = rf"{_RUN_FOLDER}=(-?\d+)/(-?\d+)\.json$"
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return as_successful_responses(
        reader.load([f"{folder}/{_RUN_FOLDER}={run_id}" for run_id in run_ids]).select(
            regexp_extract("path", path_pattern, 2).cast("bigint").alias("response_id"),
            regexp_extract("path", path_pattern, 1).cast("bigint").alias("run_id"),
            col("length").alias("size_bytes"),
            col("content").cast("string").alias("payload"),
        )
    )


def land_weather_responses(responses: DataFrame, folder: str) -> None:
    """Write the responses as JSON Lines in ``run=RUN_ID`` partitions, skipping runs that have already landed.

    Partitions are staged and moved into place once complete, so ingestion never reads a partial run.
    """
    spark = responses.sparkSession
    staging_dir = f"{folder}/_incoming/{uuid4().hex}"
    new_df = responses.filter(~col("run_id").isin(list_landed_runs(spark, folder)))
    new_df.withColumn(_RUN_FOLDER, col("run_id")).write.options(
        **_JSON_LINES_OPTIONS
    ).partitionBy(_RUN_FOLDER).json(staging_dir)
    for run_id in list_landed_runs(spark, staging_dir):
        files.rename(
            spark,
            f"{staging_dir}/{_RUN_FOLDER}={run_id}",
            f"{folder}/{_RUN_FOLDER}={run_id}",
        )


def list_landed_runs(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(run_id)
        for run_id in files.list_partition_values(spark, folder, _RUN_FOLDER)
    ]


def read_weather_responses(
    spark: SparkSession, folder: str, run_ids: Iterable[int]
) -> DataFrame:
    """Read the landed responses of the given runs. Malformed records fail the read instead of being dropped."""
    reader = spark.read.schema(WEATHER_RESPONSES).options(
        **_JSON_LINES_OPTIONS, mode="FAILFAST"
    )
    return reader.json([f"{folder}/{_RUN_FOLDER}={run_id}" for run_id in run_ids])


def write_weather_archive(documents: DataFrame, folder: str) -> None:
    """Write the result of ``monthly_payloads`` to ``folder`` as JSON Lines, partitioned by month.

    The output is staged and moved into place once complete. Any existing archive is backed up under ``_replaced``.
    """
    spark = documents.sparkSession
    parent = posixpath.dirname(files.qualify_path(documents.sparkSession, folder))
    staging_dir = f"{parent}/_drafts/{uuid4().hex}"
    documents.select("month", "payload").hint("rebalance", "month").write.partitionBy(
        "month"
    ).text(staging_dir)
    files.move_with_backup(
        spark, staging_dir, folder, files.new_backup_folder(spark, parent)
    )


def read_weather_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived documents as ``country_name``, ``month``, ``days`` and ``payload``."""
    lines = spark.read.text(folder, recursiveFileLookup=True)
    parsed_payload = parse_json(
        col("value"), "country_name string, daily struct<time: array<string>>"
    )
    return lines.withColumn("head", parsed_payload).select(
        "head.country_name",
        month_start(get("head.daily.time", 0)).alias("month"),
        array_size("head.daily.time").alias("days"),
        col("value").alias("payload"),
    )
