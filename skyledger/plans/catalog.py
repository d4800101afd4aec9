"""Registry of predefined jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    analysis,
    audits,
    checks,
    ingest,
    learning,
    lineage,
    loading,
    rankings,
    serving,
    streams,
    upserts,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        loading,
        ingest,
        upserts,
        serving,
        rankings,
        checks,
        audits,
        lineage,
        analysis,
        learning,
        streams,
    )
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__
}
