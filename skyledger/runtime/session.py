"""Spark session configuration. These settings improve performance and do not affect the library's results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that a file of a few megabytes is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # A load generates more classes than fit in Spark's default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation dominates planning time for small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
STREAMING_DEFAULTS = {
    # Without a watermark, state is unbounded. RocksDB keeps it on disk and checkpoints only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` override :data:`DEFAULTS`."""
    return (
        SparkSession.builder.appName("skyledger")
        .config(map=DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`STREAMING_DEFAULTS` to streams started in this context, without overriding session settings.

    State partitions are never coalesced and each commits files for every micro-batch, so local mode
    also defaults to one shuffle partition per core instead of Spark's 200.
    """
    local_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    unset_conf = {
        key: value
        for key, value in (STREAMING_DEFAULTS | local_conf).items()
        if not spark.conf.get(key, None)
    }
    for key, value in unset_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset_conf:
            spark.conf.unset(key)
