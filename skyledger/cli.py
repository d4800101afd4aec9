"""Load, validate and query a weather store."""

import argparse
import logging
import time
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import DEFAULT_LOOKBACK_DAYS, validate_lookback
from skyledger.loads.curated import curate_weather
from skyledger.loads.full import LoadInputs, run_load, verify
from skyledger.loads.live import fetch_and_load
from skyledger.loads.publishing import publish, run_sql
from skyledger.loads.quarantine import REPLAY_OUTCOMES, replay_quarantine
from skyledger.loads.rebuild import rebuild_clean_layer
from skyledger.loads.schedule import RUN_LOG, load_pending_runs
from skyledger.operators.views import country_summary
from skyledger.plans.catalog import JOBS
from skyledger.runtime.session import build_session
from skyledger.schemas import LOAD_RUNS
from skyledger.sources.store import COUNTRIES, DAILY_WEATHER, MAIN_TABLES, Store

DEFAULT_REGION = "europe"


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch country and weather data from the APIs and load it."""
    # The run id is the start time in epoch seconds, so a resumed run requests the same date range.
    run_id = int(time.time()) if args.run_id is None else args.run_id
    started_at = datetime.fromtimestamp(run_id, UTC).replace(tzinfo=None)
    logging.getLogger(__name__).info("starting run %d", run_id)
    run_df = spark.createDataFrame([(run_id, started_at, args.days)], LOAD_RUNS)
    regions_df = spark.createDataFrame(
        [(name,) for name in args.regions], "region_name string"
    )
    fetch_and_load(Store(spark, args.store), run_df, regions_df)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all runs from a data directory in a single batch."""
    run_load(Store(spark, args.store), LoadInputs.read(spark, args.data_dir), args.days)


def _run_schedule(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load pending runs from a data directory sequentially."""
    store = Store(spark, args.store)
    load_pending_runs(store, LoadInputs.read(spark, args.data_dir), args.days)
    return store.read(RUN_LOG).orderBy("run_id")


def _run_adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a store by copying the four main tables from a data directory."""
    store = Store(spark, args.store).create(copy_of=args.data_dir)
    for spec in MAIN_TABLES:
        store.table(spec).settle()
    return verify(store)


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the clean layer from the raw payloads."""
    store = Store.open(spark, args.store)
    rebuild_clean_layer(store)
    return verify(store)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay quarantined weather rows whose countries have since been loaded."""
    store = Store.open(spark, args.store)
    replay_quarantine(store)
    return store.read(REPLAY_OUTCOMES).groupBy("outcome").count()


def _run_curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the curated daily time series alongside the fact table."""
    curate_weather(Store.open(spark, args.store))


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the tables and views in the catalog for all sessions that share it."""
    print(*publish(Store.open(spark, args.store)), sep="\n")


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the seven sanity checks."""
    return verify(Store.open(spark, args.store))


def _run_summary(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise the weather for one country."""
    store = Store.open(spark, args.store)
    return country_summary(
        store.read(COUNTRIES), store.read(DAILY_WEATHER), args.country_name
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the tables and views."""
    return run_sql(Store.open(spark, args.store), args.text)


def _run_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the schema of each table and view."""
    for name in publish(Store.open(spark, args.store), temporary=True):
        print(f"{name} ({', '.join(map(' '.join, spark.table(name).dtypes))})")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined job on a data directory."""
    return JOBS[args.name](spark, args.data_dir)


def lookback(text: str) -> int:
    return validate_lookback(int(text))


_ARGUMENTS = {
    "store": {"help": "the store's folder, on any file system that Spark can write to"},
    "data_dir": {"help": "a folder with one NAME.parquet per table"},
    "country_name": {"help": "the exact name"},
    "text": {"help": "the statement"},
    "name": {"choices": sorted(JOBS), "metavar": "name", "help": "one of: %(choices)s"},
    "--days": {
        "type": lookback,
        "default": DEFAULT_LOOKBACK_DAYS,
        "help": "look-back of a run that sets none",
    },
    "--regions": {
        "nargs": "+",
        "default": [DEFAULT_REGION],
        "help": "whose countries to fetch",
    },
    "--run-id": {
        "type": int,
        "help": "resume this run, repeating only its failed requests",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
}
_OUTPUT_OPTIONS = ("--output", "--rows")
_COMMANDS = {
    "fetch": (_run_fetch, "store", "--days", "--regions", "--run-id"),
    "load": (_run_load, "store", "data_dir", "--days"),
    "schedule": (_run_schedule, "store", "data_dir", "--days", *_OUTPUT_OPTIONS),
    "adopt": (_run_adopt, "store", "data_dir", *_OUTPUT_OPTIONS),
    "rebuild": (_run_rebuild, "store", *_OUTPUT_OPTIONS),
    "replay": (_run_replay, "store", *_OUTPUT_OPTIONS),
    "curate": (_run_curate, "store"),
    "publish": (_run_publish, "store"),
    "verify": (_run_verify, "store", *_OUTPUT_OPTIONS),
    "summary": (_run_summary, "store", "country_name", *_OUTPUT_OPTIONS),
    "sql": (_sql, "store", "text", *_OUTPUT_OPTIONS),
    "schema": (_run_schema, "store"),
    "job": (_run_job, "name", "data_dir", *_OUTPUT_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
