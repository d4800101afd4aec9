"""Next-day forecasts for a test period, trained on the days before it.

Each forecast uses only readings from earlier dates to avoid data leakage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    date_sub,
    floor,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    radians,
    sin,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.numbers import all_finite, clamp
from skyledger.models.features import (
    clamp_reading,
    get_test_cutoff,
    valid_rain,
    with_latitude,
    year_angle,
)
from skyledger.models.linear import fit_linear
from skyledger.operators.climate import WET_DAY_MM
from skyledger.schemas import DAY_KEY

_TEMPERATURE_FEATURES = (
    "to_week",
    "ordinary_to_week",
    "to_weeks",
    "low_departure",
    "spring",
    "winter",
)
_HISTORY_DAYS = 21
_MAX_DEPARTURE_C = 8
_RAIN_CLASSES_MM = (0.05, WET_DAY_MM, 3, 8)
_PRIOR_DAYS = 20


def next_day_temperature(
    countries: DataFrame, weather: DataFrame, cutoff: Column | None = None
) -> DataFrame:
    """Return ``actual_c``, ``previous_c`` and ``predicted_c`` for each test day whose previous day's high is known.

    The day-over-day change is regressed on the previous day's departures from its rolling means and on the
    seasonal trend at that latitude. Extreme departures get a separate slope, since a faulty spike disappears
    the next day while a real warm spell persists.
    """
    cutoff = get_test_cutoff(weather) if cutoff is None else cutoff
    training_features = _temperature_features(
        countries, weather.filter(col("date") < cutoff)
    )
    predicted_change = fit_linear(training_features, "change", _TEMPERATURE_FEATURES)
    recent_features = _temperature_features(
        countries, weather.filter(col("date") >= date_sub(cutoff, _HISTORY_DAYS))
    )
    return recent_features.filter(col("date") >= cutoff).select(
        *DAY_KEY,
        "actual_c",
        "previous_c",
        (col("yesterday") + predicted_change).alias("predicted_c"),
    )


def _temperature_features(countries: DataFrame, weather: DataFrame) -> DataFrame:
    country_window = Window.partitionBy("country_name").orderBy("day")
    history_window = country_window.rangeBetween(-_HISTORY_DAYS, -1)
    history = (
        weather.filter(all_finite("temperature_max_c"))
        .withColumns(
            {
                "day": unix_date("date"),
                "high": clamp_reading("temperature_max_c"),
                "low": clamp_reading("temperature_min_c"),
            }
        )
        .select(
            *DAY_KEY,
            "high",
            col("temperature_max_c").alias("actual_c"),
            lag("temperature_max_c").over(country_window).alias("previous_c"),
            (col("day") - lag("day").over(country_window)).alias("days_since"),
            lag("high").over(country_window).alias("yesterday"),
            avg("high").over(country_window.rangeBetween(-7, -2)).alias("week"),
            avg("high").over(history_window).alias("weeks"),
            (lag("low").over(country_window) - avg("low").over(history_window)).alias(
                "low_departure"
            ),
        )
        .filter(col("days_since") == 1)
    )
    previous_high = col("yesterday")
    weekly_departure = zeroifnull(col("week") - previous_high)
    sin_latitude = sin(radians("latitude"))
    return with_latitude(history, countries).select(
        *DAY_KEY,
        "actual_c",
        "previous_c",
        previous_high,
        (col("high") - previous_high).alias("change"),
        weekly_departure.alias("to_week"),
        _clamp_departure(weekly_departure).alias("ordinary_to_week"),
        (col("weeks") - previous_high).alias("to_weeks"),
        _clamp_departure(zeroifnull("low_departure")).alias("low_departure"),
        (sin_latitude * sin(year_angle())).alias("spring"),
        (sin_latitude * cos(year_angle())).alias("winter"),
    )


def _clamp_departure(departure: Column) -> Column:
    return clamp(departure, -_MAX_DEPARTURE_C, _MAX_DEPARTURE_C)


def rain_tomorrow(weather: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Return ``was_wet`` and ``wet_probability`` for each test day whose previous day's precipitation is known.

    Days are bucketed by the previous day's rainfall, whether the day before that was wet, and the capital's
    wet-day rate to date. The probability is the bucket's wet-day rate, with small buckets smoothed toward the
    rate of all days in the same previous-day rainfall class. The model is a lookup table of integer counts
    with at most 150 rows.
    """
    cutoff = get_test_cutoff(weather) if cutoff is None else cutoff
    features = _rain_features(weather)
    model = (
        features.filter(col("date") < cutoff)
        .groupBy("last_rain", "context")
        .agg(
            struct(count_if("was_wet").alias("wet"), count("*").alias("seen")).alias(
                "counts"
            )
        )
        .groupBy("last_rain")
        .agg(
            ((F.sum("counts.wet") + 1) / (F.sum("counts.seen") + 2)).alias("prior"),
            map_from_entries(collect_list(struct("context", "counts"))).alias(
                "by_context"
            ),
        )
    )
    counts = try_element_at("by_context", "context")
    prior = coalesce("prior", lit(0.5))
    probability = (zeroifnull(counts["wet"]) + prior * _PRIOR_DAYS) / (
        zeroifnull(counts["seen"]) + _PRIOR_DAYS
    )
    return (
        features.filter(col("date") >= cutoff)
        .join(broadcast(model), "last_rain", "left")
        .select(*DAY_KEY, "was_wet", probability.alias("wet_probability"))
    )


def _rain_features(weather: DataFrame) -> DataFrame:
    """Build the ``was_wet`` label, previous-day rainfall class and ``context`` features.

    A day is included only if both it and the previous day have valid precipitation.
    """
    country_window = Window.partitionBy("country_name").orderBy("date")
    expanding_window = country_window.rowsBetween(Window.unboundedPreceding, -1)

    def lag_by_days(column: str, days: int) -> Column:
        is_expected_date = lag("date", days).over(country_window) == date_sub(
            "date", days
        )
        return when(is_expected_date, lag(column, days).over(country_window))

    rain = col("rain")
    wet_day_rate = (count_if("was_wet").over(expanding_window) + 1) / (
        count("*").over(expanding_window) + 3
    )
    context = struct(
        lag_by_days("was_wet", 2).alias("wet_before"),
        floor(wet_day_rate * 10).alias("wet_tenths"),
    )
    return (
        weather.select(*DAY_KEY, valid_rain().alias("rain"))
        .filter(rain.isNotNull())
        .withColumn("was_wet", rain >= WET_DAY_MM)
        .withColumn(
            "rain_class", sum((rain >= bound).cast("int") for bound in _RAIN_CLASSES_MM)
        )
        .select(
            *DAY_KEY,
            "was_wet",
            lag_by_days("rain_class", 1).alias("last_rain"),
            context.alias("context"),
        )
        .filter(isnotnull("last_rain"))
    )
