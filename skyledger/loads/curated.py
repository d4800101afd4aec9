"""Build a cleaned and interpolated copy of the weather fact table for analysis, stored alongside the original."""

from pyspark.sql.functions import count_if

from skyledger.operators.quality import range_rules
from skyledger.operators.series import clean_and_interpolate
from skyledger.schemas import BOOLEAN, DAY_KEY, INT, WEATHER_DAY, struct
from skyledger.sources.store import BY_MONTH, DAILY_WEATHER, Store
from skyledger.sources.table import TableSpec

CURATED_WEATHER = TableSpec(
    "curated_weather",
    struct(
        WEATHER_DAY,
        stored=BOOLEAN,
        readings_removed=INT,
        max_estimated=BOOLEAN,
        min_estimated=BOOLEAN,
    ),
    DAY_KEY,
    partitioning=BY_MONTH,
)


def curate_weather(store: Store) -> None:
    """Rebuild :data:`CURATED_WEATHER` from the fact table, and raise if any written row violates a range rule."""
    curated = store.table(CURATED_WEATHER)
    curated.replace(clean_and_interpolate(store.read(DAILY_WEATHER)))
    violation_counts = (
        curated.read()
        .agg(
            *(
                count_if(is_violated).alias(rule)
                for rule, is_violated in range_rules().items()
            )
        )
        .first()
    )
    if any(violation_counts):
        raise ValueError(
            f"{CURATED_WEATHER.name} breaks range rules: {violation_counts.asDict()}"
        )
