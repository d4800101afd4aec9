"""Load service responses: payloads into the raw layer, parsed rows into the clean layer or quarantine tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from skyledger.functions.dates import timestamp_literal, utc_now
from skyledger.operators.countries import parse_country_records, flag_known_countries
from skyledger.operators.responses import is_usable_country_list, is_usable_weather
from skyledger.operators.weather import parse_weather_entries
from skyledger.runtime.scratch import Materializer, staging
from skyledger.schemas import (
    BIGINT,
    BOOLEAN,
    COUNTRY_COLUMNS,
    INT,
    STRING,
    WEATHER_DAY,
    struct,
)
from skyledger.sources.store import (
    BY_RUN,
    COUNTRIES,
    DAILY_WEATHER,
    RAW_COUNTRIES,
    RAW_WEATHER,
    Changes,
    Store,
)
from skyledger.sources.table import TableSpec

ENTRY_KEY = ("response_id", "pos")
_REJECTED_SCHEMA = struct(
    response_id=BIGINT, pos=INT, run_id=BIGINT, country_name=STRING, reason=STRING
)
REJECTED_COUNTRIES = TableSpec(
    "rejected_countries", _REJECTED_SCHEMA, ENTRY_KEY, partitioning=BY_RUN
)
REJECTED_WEATHER = TableSpec(
    "rejected_weather",
    struct(_REJECTED_SCHEMA, date_text=STRING),
    ENTRY_KEY,
    partitioning=BY_RUN,
)
FETCH_KEY = ("run_id", "country_name")
# Whether a run received usable weather for a requested country. A failure never overwrites a success.
FETCH_OUTCOMES = TableSpec(
    "fetch_outcomes",
    struct(run_id=BIGINT, country_name=STRING, served=BOOLEAN),
    FETCH_KEY,
    ("served",),
    BY_RUN,
)
# Tables that record what a load skipped or rejected, and why.
AUDIT_TABLES = (FETCH_OUTCOMES, REJECTED_COUNTRIES, REJECTED_WEATHER)


def load_country_responses(store: Store, responses: DataFrame) -> None:
    """Store each region's latest usable country list, upsert valid records and quarantine the rest."""
    with staging(store.spark) as stage:
        records = stage(validate_country_responses(responses))
        store.upsert(
            build_raw_country_changes(responses) | build_clean_country_changes(records)
        )


def load_weather_responses(store: Store, responses: DataFrame) -> None:
    """Store each country's latest usable payload, upsert valid rows for known countries and quarantine the rest."""
    with staging(store.spark) as stage:
        store.upsert(build_weather_changes(store, responses, stage))


def countries_with_response_id(store: Store) -> DataFrame:
    """Return the country dimension with each row's source ``response_id``, or null if no load wrote the row."""
    return store.read(COUNTRIES).select(
        *COUNTRY_COLUMNS, col("source_id").alias("response_id")
    )


def weather_with_response_id(store: Store) -> DataFrame:
    """Return the weather facts with each row's source ``response_id``, or null if no load wrote the row."""
    return store.read(DAILY_WEATHER).select(
        *WEATHER_DAY.names, col("source_id").alias("response_id")
    )


def build_weather_changes(
    store: Store, responses: DataFrame, stage: Materializer
) -> Changes:
    """Build the raw, clean and quarantine changes for ``responses``, validated against the stored countries.

    Entries are materialized with ``stage`` so that each payload is flattened only once.
    """
    entries = stage(
        validate_weather_responses(
            flag_known_countries(responses, store.read(COUNTRIES))
        )
    )
    return build_raw_weather_changes(responses) | build_clean_weather_changes(entries)


def build_raw_country_changes(responses: DataFrame) -> Changes:
    return {RAW_COUNTRIES: _to_raw_rows(responses.filter(is_usable_country_list()))}


def build_raw_weather_changes(responses: DataFrame) -> Changes:
    return {RAW_WEATHER: _to_raw_rows(responses.filter(is_usable_weather()))}


def validate_country_responses(responses: DataFrame) -> DataFrame:
    """Parse ``responses`` into country records with a rejection ``reason``, which is null for valid records."""
    return parse_country_records(responses).select(
        *ENTRY_KEY, "run_id", "received_at", *COUNTRY_COLUMNS, "reason"
    )


def validate_weather_responses(
    responses: DataFrame, window: tuple[str, str] | None = None
) -> DataFrame:
    """Parse ``responses`` into weather entries with a rejection ``reason``, which is null for valid entries.

    ``responses`` must include the ``known`` flag and, if ``window`` is given, the start and end date columns it names.
    """
    passthrough_columns = (
        "response_id",
        "run_id",
        "received_at",
        "country_name",
        "known",
        *(window or ()),
    )
    entries = parse_weather_entries(
        responses.select(*passthrough_columns, "http_status", "payload")
    )
    reason = weather_rejection_reason()
    if window:
        reason = coalesce(
            reason, when(~col("date").between(*map(col, window)), "outside_window")
        )
    return entries.withColumn("reason", reason).drop(
        "http_status", "known", *(window or ())
    )


def weather_rejection_reason() -> Column:
    """Return the entry's existing ``reason``, falling back to ``unknown_country`` when ``known`` is false."""
    return coalesce("reason", when(~col("known"), "unknown_country"))


def build_clean_country_changes(records: DataFrame) -> Changes:
    return {
        REJECTED_COUNTRIES: records.filter(isnotnull("reason")),
        COUNTRIES: _to_clean_rows(records),
    }


def build_clean_weather_changes(entries: DataFrame) -> Changes:
    return {
        REJECTED_WEATHER: entries.filter(isnotnull("reason")),
        DAILY_WEATHER: _to_clean_rows(entries),
    }


def _to_raw_rows(responses: DataFrame) -> DataFrame:
    """Convert responses to raw rows, using the time received as ``loaded_at`` so that reloads are idempotent."""
    return _with_source_columns(responses).withColumn("loaded_at", col("source_at"))


def _to_clean_rows(validated: DataFrame) -> DataFrame:
    valid_rows = _with_source_columns(validated.filter(isnull("reason")))
    return valid_rows.withColumn("loaded_at", timestamp_literal(utc_now()))


def _with_source_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"received_at": "source_at", "response_id": "source_id", "pos": "source_pos"}
    )
