"""Impute missing or invalid sunshine hours from the same day's other weather readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from skyledger.functions.numbers import clamp
from skyledger.models.features import (
    clamp_reading,
    daylight_hours,
    get_test_cutoff,
    valid_rain,
    valid_sunshine,
    with_latitude,
)
from skyledger.models.linear import fit_linear
from skyledger.operators.quality import HOURS_PER_DAY
from skyledger.schemas import DAY_KEY

_MAX_DAILY_RANGE_C = 25


def sunshine_imputation(
    countries: DataFrame, weather: DataFrame, cutoff: Column | None = None
) -> DataFrame:
    """Estimate sunshine hours for days without a valid reading (``filled``) and for valid ``test`` days.

    Sunshine is modelled as daylight hours times a clear-sky fraction, which is linear in two cloud cover
    proxies: rain and the daily temperature range. The model is trained on the days before the test period.
    """
    cutoff = get_test_cutoff(weather) if cutoff is None else cutoff
    daily_range = clamp_reading("temperature_max_c") - clamp_reading(
        "temperature_min_c"
    )
    inputs = with_latitude(weather, countries).select(
        *DAY_KEY,
        valid_sunshine().alias("actual_hours"),
        daylight_hours().alias("daylight"),
        valid_rain().alias("rain"),
        when(daily_range.between(0, _MAX_DAILY_RANGE_C), daily_range).alias(
            "daily_range"
        ),
    )
    clear_sky_terms = {
        "usual": lit(1),
        "any_rain": signum("rain"),
        "rain_amount": log1p("rain"),
        "rain_unknown": isnull("rain").cast("int"),
        "range_width": col("daily_range"),
        "range_unknown": isnull("daily_range").cast("int"),
    }
    days = inputs.withColumns(
        {
            name: zeroifnull(term) * col("daylight")
            for name, term in clear_sky_terms.items()
        }
    )
    is_training_row = isnotnull("actual_hours") & (col("date") < cutoff)
    prediction = fit_linear(
        days.filter(is_training_row), "actual_hours", list(clear_sky_terms)
    )
    return days.filter(~is_training_row).select(
        *DAY_KEY,
        when(isnull("actual_hours"), "filled").otherwise("test").alias("role"),
        "actual_hours",
        clamp(prediction, 0, HOURS_PER_DAY).alias("estimated_hours"),
    )
