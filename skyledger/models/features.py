"""Feature engineering helpers shared across models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    col,
    cos,
    date_sub,
    dayofyear,
    lit,
    radians,
    tan,
    unix_date,
    when,
)

from skyledger.functions.numbers import clamp, finite_or_null

TEST_DAYS = 30
DAYS_PER_YEAR = 365.25

# Bounds slightly wider than the recorded extremes, so that a single outlier cannot dominate a fit.
PHYSICAL_LIMITS = {
    "temperature_max_c": (-95, 70),
    "temperature_min_c": (-95, 70),
    "precipitation_mm": (0, 2000),
    "wind_speed_max_kmh": (0, 500),
    "sunshine_hours": (0, 24),
}


def clamp_reading(reading: str) -> Column:
    """Clamp a reading to its :data:`PHYSICAL_LIMITS`. Non-finite values become null."""
    return clamp(finite_or_null(reading), *PHYSICAL_LIMITS[reading])


def valid_rain() -> Column:
    """Return clamped precipitation, or null if it is negative or non-finite."""
    return when(col("precipitation_mm") >= 0, clamp_reading("precipitation_mm"))


def valid_sunshine() -> Column:
    """Return sunshine duration if it is between 0 and 24 hours, otherwise null."""
    sunshine = col("sunshine_hours")
    return when(sunshine.between(*PHYSICAL_LIMITS["sunshine_hours"]), sunshine)


def get_test_cutoff(weather: DataFrame, test_days: int = TEST_DAYS) -> Column:
    """Return the start date of the latest ``test_days`` days, as a literal to allow predicate pushdown.

    This is the default ``cutoff`` for the models' train/test split.
    """
    (cutoff_date,) = weather.agg(date_sub(F.max("date"), test_days - 1)).first()
    return lit(cutoff_date).cast("date")


def with_latitude(weather: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the capital's ``latitude``, defaulting to 0 (the equator) if it is missing or out of range."""
    latitudes = countries.filter(F.abs("latitude") <= 90).select(
        "country_name", "latitude"
    )
    return weather.join(latitudes, "country_name", "left").fillna({"latitude": 0.0})


def year_angle() -> Column:
    """Return the annual phase of ``date`` in radians, unwrapped so that it grows by 2 pi per mean year."""
    return unix_date("date") * (2 * math.pi / DAYS_PER_YEAR)


def daylight_hours() -> Column:
    """Return the hours between sunrise and sunset at ``latitude`` on ``date``."""
    angle_since_solstice = (dayofyear("date") + 10) * (2 * math.pi / DAYS_PER_YEAR)
    declination = cos(angle_since_solstice) * math.radians(-23.44)
    return acos(clamp(-tan(radians("latitude")) * tan(declination), -1, 1)) * (
        24 / math.pi
    )
