"""Build the weather API requests for each run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, to_date

from skyledger.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    validate_lookback,
    format_iso_date,
    lookback_window,
)
from skyledger.schemas import SERIES


def run_windows(
    runs: DataFrame, default_lookback: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the inclusive ``window_start`` and ``window_end`` per ``run_id``. A rejected run's window is empty."""
    lookback_days = coalesce("lookback_days", lit(validate_lookback(default_lookback)))
    start, end = lookback_window(to_date("started_at"), greatest(lookback_days, lit(0)))
    return runs.select("run_id", start.alias("window_start"), end.alias("window_end"))


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with a lookback of less than one day, which produce no requests."""
    return runs.filter(col("lookback_days") < 1)


def weather_requests(
    runs: DataFrame, countries: DataFrame, default_lookback: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Build one request per run and country, with the API parameters as columns.

    Every run requests every country, so this is a cross join. The runs table is small.
    """
    return _as_requests(
        countries.drop("run_id").crossJoin(run_windows(runs, default_lookback))
    )


def requests_for_listed_countries(
    runs: DataFrame,
    listed_countries: DataFrame,
    default_lookback: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Like :func:`weather_requests`, but join each country on ``run_id`` to the run that listed it."""
    return _as_requests(
        listed_countries.join(run_windows(runs, default_lookback), "run_id")
    )


def _as_requests(country_windows: DataFrame) -> DataFrame:
    return country_windows.filter(col("window_start") <= col("window_end")).select(
        "run_id",
        "country_name",
        "latitude",
        "longitude",
        format_iso_date("window_start").alias("start_date"),
        format_iso_date("window_end").alias("end_date"),
        lit(",".join(SERIES)).alias("daily"),
        lit("auto").alias("timezone"),
    )
