"""Streaming loads with the same rules as the batch loads. The latest source data is kept whatever the arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.loads.responses import (
    build_clean_country_changes,
    validate_country_responses,
    build_weather_changes,
)
from skyledger.runtime.scratch import staging
from skyledger.sources.store import Store
from skyledger.streaming.sinks import create_foreach_batch_writer


def load_countries(responses: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert valid records from incoming country responses and quarantine the rest."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(store.spark) as stage:
            store.upsert(
                build_clean_country_changes(stage(validate_country_responses(batch_df)))
            )

    return create_foreach_batch_writer(
        responses, store, "load_countries", process_batch
    )


def load_weather(responses: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert raw weather data and weather facts for the countries in the store when a response arrives."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(store.spark) as stage:
            store.upsert(build_weather_changes(store, batch_df, stage))

    return create_foreach_batch_writer(responses, store, "load_weather", process_batch)
