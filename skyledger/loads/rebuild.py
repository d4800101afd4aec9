"""Rebuild the clean layer from the stored payloads, without fetching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from skyledger.functions.dates import timestamp_literal, utc_now
from skyledger.loads.responses import weather_rejection_reason
from skyledger.operators.countries import parse_country_records, flag_known_countries
from skyledger.operators.keyed import latest_per_key
from skyledger.operators.responses import as_successful_responses
from skyledger.operators.weather import parse_weather_entries
from skyledger.runtime.scratch import materialize, staging
from skyledger.runtime.threads import run_all
from skyledger.schemas import DAY_KEY, INT, STRING, struct
from skyledger.sources.store import (
    COUNTRIES,
    DAILY_WEATHER,
    RAW_COUNTRIES,
    RAW_WEATHER,
    Store,
)
from skyledger.sources.table import TableSpec

REJECTED_RAW_COUNTRIES = TableSpec(
    "rejected_raw_countries",
    struct(region_name=STRING, pos=INT, country_name=STRING, reason=STRING),
    ("region_name", "pos"),
)
REJECTED_RAW_WEATHER = TableSpec(
    "rejected_raw_weather",
    struct(country_name=STRING, pos=INT, reason=STRING, date_text=STRING),
    ("country_name", "pos"),
)


def rebuild_clean_layer(store: Store) -> DataFrame:
    """Reparse the raw payloads and upsert them, overwriting matching clean rows regardless of their source.

    The raw layer retains only the latest window, so all other clean rows are preserved. Both quarantine tables
    are overwritten to reflect the current raw layer. Returns the keys of the daily weather rows written.
    """
    with staging(store.spark) as stage:
        records = stage(
            parse_country_records(as_successful_responses(store.read(RAW_COUNTRIES)))
        )
        countries = latest_per_key(
            records.filter(isnull("reason")),
            ["country_name"],
            ["loaded_at", "region_name", "pos"],
        )
        country_names = (
            store.read(COUNTRIES)
            .select("country_name")
            .union(countries.select("country_name"))
            .distinct()
        )
        payloads = flag_known_countries(
            as_successful_responses(store.read(RAW_WEATHER)), country_names
        )
        entries = materialize(
            parse_weather_entries(payloads).withColumn(
                "reason", weather_rejection_reason()
            )
        )
        valid_entries = entries.filter(isnull("reason"))
        changes = {
            COUNTRIES: _with_rebuild_metadata(countries),
            DAILY_WEATHER: _with_rebuild_metadata(valid_entries),
        }
        run_all(
            store.spark,
            lambda: store.table(REJECTED_RAW_COUNTRIES).replace(
                records.filter(isnotnull("reason"))
            ),
            lambda: store.table(REJECTED_RAW_WEATHER).replace(
                entries.filter(isnotnull("reason"))
            ),
            lambda: store.upsert(changes, force=True),
        )
    return valid_entries.select(*DAY_KEY).distinct()


def _with_rebuild_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"source_pos": col("pos"), "loaded_at": timestamp_literal(utc_now())}
    )
