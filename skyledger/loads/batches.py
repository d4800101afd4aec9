"""Upsert batches of rows that are already typed.

A batch is a deliberate correction, so its rows overwrite the stored ones regardless of timestamp. A row's
``staged_at`` becomes its ``loaded_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from skyledger import schemas
from skyledger.operators import constraints
from skyledger.operators.countries import flag_known_countries
from skyledger.operators.history import country_history
from skyledger.operators.keyed import latest_per_key
from skyledger.operators.quality import first_violated_rule
from skyledger.operators.weather import nullify_nan
from skyledger.runtime.scratch import staging
from skyledger.schemas import BIGINT, BOOLEAN, DAY_KEY, INT, STRING, TIMESTAMP, struct
from skyledger.sources.store import BY_RUN, COUNTRIES, DAILY_WEATHER, Store
from skyledger.sources.table import TableSpec

INVALID_COUNTRY_ROWS = TableSpec(
    "invalid_country_rows",
    struct(schemas.COUNTRY_BATCHES, reason=STRING),
    ("row_id",),
    partitioning=BY_RUN,
)
INVALID_WEATHER_ROWS = TableSpec(
    "invalid_weather_rows",
    struct(schemas.WEATHER_BATCHES, reason=STRING),
    ("row_id",),
    partitioning=BY_RUN,
)
BATCH_VERDICTS = TableSpec(
    "batch_verdicts",
    struct(
        run_id=BIGINT,
        batch_rows=BIGINT,
        null_key_rows=BIGINT,
        orphan_rows=BIGINT,
        accepted=BOOLEAN,
    ),
    ("run_id",),
)
COUNTRY_HISTORY = TableSpec(
    "country_history",
    struct(
        struct(country_name=STRING, version=INT),
        schemas.COUNTRY[1:],
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    ("country_name", "version"),
)


def upsert_country_batches(store: Store, batches: DataFrame) -> None:
    """Upsert the latest complete row per country name. Rows with missing values are quarantined instead."""
    validated = batches.withColumn(
        "reason", first_violated_rule(constraints.country_null_rules())
    )
    invalid = validated.filter(isnotnull("reason"))
    valid = validated.filter(isnull("reason"))
    store.upsert(
        {INVALID_COUNTRY_ROWS: invalid, COUNTRIES: with_load_metadata(valid)},
        force=True,
    )


def valid_weather_rows(store: Store, batches: DataFrame) -> DataFrame:
    """Return the rows that have a date and reference a stored country."""
    return batches.filter(constraints.has_day_key()).join(
        store.read(COUNTRIES), "country_name", "left_semi"
    )


def validate_weather_rows(store: Store, batches: DataFrame) -> DataFrame:
    """Add the ``reason`` each row is excluded from :func:`valid_weather_rows`, or null if it is valid."""
    flagged = flag_known_countries(batches, store.read(COUNTRIES))
    return flagged.withColumn(
        "reason", first_violated_rule(constraints.weather_key_violation_rules())
    ).drop("known")


def validate_and_deduplicate_weather(store: Store, batches: DataFrame) -> DataFrame:
    """Return, in one scan, the latest valid row per country and date, and each invalid row once with its ``reason``."""
    validated = validate_weather_rows(store, batches).withColumn(
        "apart", when(isnotnull("reason"), col("row_id"))
    )
    return latest_per_key(validated, [*DAY_KEY, "apart"], ["staged_at", "row_id"]).drop(
        "apart"
    )


def upsert_weather_batches(store: Store, batches: DataFrame) -> None:
    """Upsert the latest valid row per country and date, overwriting all columns, and quarantine invalid rows."""
    with staging(store.spark) as stage:
        deduplicated = stage(validate_and_deduplicate_weather(store, batches))
        invalid = deduplicated.filter(isnotnull("reason"))
        valid = nullify_nan(deduplicated.filter(isnull("reason")))
        store.upsert(
            {INVALID_WEATHER_ROWS: invalid, DAILY_WEATHER: with_load_metadata(valid)},
            force=True,
            distinct=True,
        )


def load_fully_valid_batches(store: Store, batches: DataFrame) -> None:
    """Upsert only the runs in which every row is valid, and record each run's result in :data:`BATCH_VERDICTS`."""
    with staging(store.spark) as stage:
        validation_results = stage(
            constraints.batch_verdicts(batches, store.read(COUNTRIES))
        )
        accepted = batches.join(
            validation_results.filter("accepted"), "run_id", "left_semi"
        )
        store.upsert(
            {
                DAILY_WEATHER: with_load_metadata(nullify_nan(accepted)),
                BATCH_VERDICTS: validation_results,
            },
            force=True,
        )


def write_country_history(store: Store, batches: DataFrame) -> None:
    """Overwrite :data:`COUNTRY_HISTORY` with the versions in ``batches``, which must contain the full history."""
    store.table(COUNTRY_HISTORY).replace(country_history(batches))


def with_load_metadata(df: DataFrame) -> DataFrame:
    """Add the lineage columns ``loaded_at``, ``source_at`` and ``source_id`` to batch rows."""
    staged_at = col("staged_at")
    return df.withColumns(
        {"loaded_at": staged_at, "source_at": staged_at, "source_id": col("row_id")}
    )
