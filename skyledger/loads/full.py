"""End-to-end load from the country and weather API responses to the four tables, views, quality checks and preview."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, struct

from skyledger.functions.dates import DEFAULT_LOOKBACK_DAYS, validate_lookback
from skyledger.loads import responses
from skyledger.loads.publishing import publish
from skyledger.loads.responses import (
    FETCH_KEY,
    FETCH_OUTCOMES,
    AUDIT_TABLES,
    REJECTED_COUNTRIES,
    REJECTED_WEATHER,
)
from skyledger.operators.quality import quality_report
from skyledger.operators.requests import run_windows
from skyledger.operators.responses import is_usable_weather
from skyledger.operators.views import preview_boards
from skyledger.runtime.scratch import Materializer, staging
from skyledger.runtime.threads import run_all
from skyledger.sources.inputs import read_tables
from skyledger.sources.store import DAILY_WEATHER, MAIN_TABLES, Changes, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadInputs:
    """The runs to load and the API responses. Responses that belong to other runs are ignored.

    Set ``distinct`` only if there are no duplicate runs or responses, and each run has few responses per country.
    """

    runs: DataFrame
    country_responses: DataFrame
    weather_responses: DataFrame
    distinct: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LoadInputs":
        return cls(
            *read_tables(
                spark, data_dir, "load_runs", "country_responses", "weather_responses"
            )
        )

    def of_known_runs(self) -> tuple[DataFrame, DataFrame]:
        return (
            self.country_responses.join(self.runs, "run_id", "left_semi"),
            self.weather_responses.join(self.runs, "run_id", "left_semi"),
        )


@dataclass(frozen=True)
class LoadReport:
    """A load's skipped record counts by reason, plus the store's seven quality checks and two top-five rankings."""

    skipped: dict[str, int]
    checks: list[Row]
    preview: list[Row]

    @property
    def passed(self) -> bool:
        return all(check.passed for check in self.checks)


def run_load(
    store: Store,
    inputs: LoadInputs,
    default_lookback: int = DEFAULT_LOOKBACK_DAYS,
    stop_after_raw: bool = False,
) -> LoadReport | None:
    """Load ``inputs`` into ``store``, creating it if needed, register its tables and views, and return a report.

    A load interrupted at any point can be completed by rerunning it. ``stop_after_raw`` returns early
    once the raw payloads are persisted. Skipped countries, failed fetches and failed checks are logged and do not
    abort the load. A trial store is registered under temporary names, leaving the catalog unchanged.
    """
    validate_lookback(default_lookback)
    store.create()
    with staging(store.spark) as stage:
        if stop_after_raw:
            store.upsert(build_raw_changes(inputs, stage))
            return None
        _, clean_changes = run_all(
            store.spark,
            lambda: store.upsert(build_raw_changes(inputs, stage)),
            lambda: build_clean_changes(inputs, stage, default_lookback),
        )
        unshuffled = (REJECTED_COUNTRIES, REJECTED_WEATHER) if inputs.distinct else ()
        store.upsert(clean_changes, distinct=inputs.distinct, unshuffled=unshuffled)
    return _build_report(store, inputs.runs)


def build_raw_changes(inputs: LoadInputs, stage: Materializer) -> Changes:
    """Build the raw layer changes. Each country's latest response is selected by id to avoid shuffling payloads."""
    country_responses, weather_responses = inputs.of_known_runs()
    latest_id = F.max(struct("received_at", "response_id"))["response_id"].alias(
        "newest_id"
    )
    latest_ids = stage(
        weather_responses.filter(is_usable_weather())
        .groupBy("country_name")
        .agg(latest_id)
        .select("newest_id")
    )
    latest_responses = weather_responses.join(
        latest_ids, col("response_id").eqNullSafe(col("newest_id")), "left_semi"
    )
    return responses.build_raw_country_changes(
        country_responses
    ) | responses.build_raw_weather_changes(latest_responses)


def build_clean_changes(
    inputs: LoadInputs, stage: Materializer, default_lookback: int
) -> Changes:
    """Build the clean layer and quarantine changes. Each payload is flattened once and materialized with ``stage``.

    A daily record is loaded if it falls within its run's window and the same run accepted its country.
    """
    country_responses, weather_responses = inputs.of_known_runs()
    country_records = stage(responses.validate_country_responses(country_responses))
    # Few responses are for a country their run did not accept, so joining on those keys avoids shuffling payloads.
    accepted_keys = country_records.filter(isnull("reason")).select(
        *FETCH_KEY, lit(True).alias("known")
    )
    all_keys = accepted_keys.union(weather_responses.select(*FETCH_KEY, lit(False)))
    unmatched_keys = stage(
        all_keys.groupBy(*FETCH_KEY)
        .agg(bool_or("known").alias("known"))
        .filter("NOT known")
    )
    enriched_responses = (
        weather_responses.join(unmatched_keys, list(FETCH_KEY), "left")
        .withColumn("known", coalesce("known", isnotnull("country_name")))
        .join(run_windows(inputs.runs, default_lookback), "run_id")
    )
    weather_records = stage(
        responses.validate_weather_responses(
            enriched_responses, window=("window_start", "window_end")
        )
    )
    return (
        responses.build_clean_country_changes(country_records)
        | {
            FETCH_OUTCOMES: weather_records.groupBy(*FETCH_KEY).agg(
                bool_or("usable").alias("served")
            )
        }
        | responses.build_clean_weather_changes(weather_records)
    )


def verify(store: Store) -> DataFrame:
    """Return the results of the seven data quality checks on the store's tables."""
    return quality_report(*map(store.read, MAIN_TABLES))


def _build_report(store: Store, runs: DataFrame) -> LoadReport:
    run_ids = store.table(FETCH_OUTCOMES).partitions_of(runs)
    fetches, rejected_countries, rejected_weather = (
        store.table(spec).read(run_ids) for spec in AUDIT_TABLES
    )
    failed_fetches = fetches.filter("NOT served").select(
        lit("failed_fetch").alias("reason")
    )
    reasons = failed_fetches.union(rejected_countries.select("reason")).union(
        rejected_weather.select("reason")
    )
    _, skipped, checks, preview = run_all(
        store.spark,
        lambda: publish(store, temporary=store.is_trial),
        lambda: dict(sorted(reasons.groupBy("reason").count().collect())),
        lambda: verify(store).collect(),
        lambda: sorted(preview_boards(store.read(DAILY_WEATHER)).collect()),
    )
    for reason, count in skipped.items():
        log.warning("not loaded, %s: %d", reason, count)
    for check in checks:
        level, outcome = (
            (logging.INFO, "passed") if check.passed else (logging.WARNING, "failed")
        )
        log.log(level, "check %s: %s (%s)", outcome, check.check_name, check.detail)
    for entry in preview:
        log.info(
            "%s #%d: %s (%s)", entry.board, entry.place, entry.country_name, entry.value
        )
    return LoadReport(skipped, checks, preview)
