"""Streaming data quality alerts, one for each rule that an incoming weather row violates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.constraints import weather_key_violation_rules
from skyledger.operators.countries import flag_known_countries
from skyledger.operators.quality import range_rules, explode_violations
from skyledger.runtime.scratch import materialize
from skyledger.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct
from skyledger.sources.store import COUNTRIES, Store
from skyledger.streaming.sinks import create_checkpointed_writer

ALERT = struct(
    row_id=BIGINT, rule=STRING, country_name=STRING, date=DATE, staged_at=TIMESTAMP
)

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 48
_NUM_SALT_BUCKETS = 32


def raise_alerts(
    weather_batches: DataFrame,
    store: Store,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataStreamWriter:
    """Append alerts to the store's ``quality_alerts`` directory, exactly once per row and rule.

    Only violations are kept in the deduplication state, so it grows with the alerts rather than the stream. Country
    names are validated against a snapshot of the countries table taken when the job starts.
    """
    flagged = _flag_known_countries(
        weather_batches, store.read(COUNTRIES), max_broadcast_bytes
    )
    alerts = explode_violations(
        flagged, weather_key_violation_rules() | range_rules()
    ).select(*ALERT.names)
    writer = create_checkpointed_writer(
        alerts.dropDuplicates(["row_id", "rule"]), store, "quality_alerts"
    )
    return writer.format("parquet").option("path", _get_alerts_path(store))


def read_alerts(store: Store) -> DataFrame:
    return store.spark.read.schema(ALERT).parquet(_get_alerts_path(store))


def _get_alerts_path(store: Store) -> str:
    return f"{store.location}/quality_alerts"


def _flag_known_countries(
    df: DataFrame, countries: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Flag rows with a known country, using a salted join if the lookup is too large to broadcast.

    Salting is needed because stateful streams run without adaptive query execution.
    """
    names = materialize(countries.select("country_name"))
    (estimated_bytes,) = names.agg(
        zeroifnull(F.sum(octet_length("country_name") + _BYTES_PER_ROW))
    ).first()
    if estimated_bytes <= max_broadcast_bytes:
        return flag_known_countries(df, broadcast(names))
    salted_names = names.withColumns(
        {"salt": explode(lit(list(range(_NUM_SALT_BUCKETS)))), "known": lit(True)}
    )
    salted_df = df.withColumn("salt", pmod(F.hash("row_id"), lit(_NUM_SALT_BUCKETS)))
    return salted_df.join(
        salted_names.hint("merge"), ["country_name", "salt"], "left"
    ).fillna({"known": False})
