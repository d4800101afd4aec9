"""Time series operators for each capital's weather.

The fact table has one row per country and date, so each country's window partition is bounded by
the number of dates. Each operator shuffles the fact table once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    min_by,
    month,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions import exact
from skyledger.functions.dates import DEFAULT_LOOKBACK_DAYS
from skyledger.functions.numbers import all_finite, finite_or_null, midpoint_temperature
from skyledger.operators.climate import WET_DAY_MM
from skyledger.operators.quality import READINGS_BY_RULE, range_rules
from skyledger.operators.weather import nullify_non_finite, nullify_nan
from skyledger.schemas import DAY_KEY, READINGS, TEMPERATURES

MAX_GAP_DAYS = 7

_FLAT_DEVIATION_C = 0.01


def _country_date_window() -> WindowSpec:
    return Window.partitionBy("country_name").orderBy("date")


def _consecutive_runs(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per run of consecutive dates, with ``start_date``, ``end_date``, ``days`` and ``aggregates``."""
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    island_id = unix_date("date") - row_number().over(_country_date_window())
    return (
        df.withColumn("run", island_id)
        .groupBy("country_name", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            *aggregates,
        )
        .drop("run")
    )


def rolling_summary(weather: DataFrame, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Compute rolling aggregates over the ``days`` calendar days up to and including each record's date."""
    window = Window.partitionBy("country_name").orderBy("day").rangeBetween(1 - days, 0)
    aggregates = (
        nullify_non_finite(weather)
        .withColumns({name: exact.to_millionths(name) for name in READINGS})
        .withColumns({"day": unix_date("date"), "both": expr(" + ".join(TEMPERATURES))})
        .select(
            *DAY_KEY,
            count("*").over(window).alias("days_observed"),
            count("both").over(window).alias("temperature_days"),
            F.sum("both").over(window).alias("temperature"),
            F.sum("precipitation_mm").over(window).alias("rain"),
            F.sum("sunshine_hours").over(window).alias("sunshine"),
            F.max("wind_speed_max_kmh").over(window).alias("peak_wind"),
        )
    )
    return aggregates.select(
        *DAY_KEY,
        "days_observed",
        exact.from_millionths("temperature", "2 * temperature_days").alias(
            "avg_temperature_c"
        ),
        exact.from_millionths("rain").alias("total_precipitation_mm"),
        exact.from_millionths("sunshine").alias("total_sunshine_hours"),
        exact.from_millionths("peak_wind").alias("peak_wind_speed_kmh"),
    )


def temperature_anomalies(
    weather: DataFrame, min_z_score: float = 2.5, min_days: int = 20
) -> DataFrame:
    """Find anomalous days by z-score, using the mean and sample standard deviation per country and month of year."""
    month_window = Window.partitionBy("country_name", "month_of_year")
    anomaly = col("temperature_c") - col("normal")
    return (
        weather.filter(all_finite(*TEMPERATURES))
        .select(
            *DAY_KEY,
            month("date").alias("month_of_year"),
            midpoint_temperature().alias("temperature_c"),
        )
        .withColumns(
            {
                "days": count("*").over(month_window),
                "normal": avg("temperature_c").over(month_window),
                "deviation": stddev_samp("temperature_c").over(month_window),
            }
        )
        .filter((col("days") >= min_days) & (col("deviation") >= _FLAT_DEVIATION_C))
        .select(
            *DAY_KEY,
            "temperature_c",
            anomaly.alias("anomaly_c"),
            try_divide(anomaly, "deviation").alias("z_score"),
        )
        # Compare at six decimal places so that floating-point error does not affect the result.
        .filter(F.abs("z_score") >= min_z_score - 5e-7)
    )


def dry_spells(weather: DataFrame) -> DataFrame:
    """Return each country's dry spell count and longest spell, breaking ties by earliest start date.

    A missing day, or a missing or negative reading, ends a spell.
    """
    precipitation = col("precipitation_mm")
    dry_days = (
        weather.select(
            *DAY_KEY, ((precipitation >= 0) & (precipitation < WET_DAY_MM)).alias("dry")
        )
        .withColumn("is_last", lead("date").over(_country_date_window()).isNull())
        .filter("dry")
    )
    spells = _consecutive_runs(dry_days, bool_or("is_last").alias("ongoing"))
    longest = min_by(
        struct("start_date", "end_date", "days", "ongoing"),
        struct(-col("days"), "start_date"),
    )
    return (
        spells.groupBy("country_name")
        .agg(count("*").alias("spells"), longest.alias("longest"))
        .select("country_name", "spells", "longest.*")
    )


def heat_waves(
    weather: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` days with highs above the country's nearest-rank ``percentile``."""
    high = col("temperature_max_c")
    rank_window = Window.partitionBy("country_name").orderBy(high)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_percentile = col("rank") * 100 >= col("count") * percentile
    hot_days = (
        weather.filter(all_finite("temperature_max_c"))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "count": count("*").over(full_window),
            }
        )
        .filter(reaches_percentile)
        .withColumn("threshold_c", first(high).over(full_window))
        .filter(high > col("threshold_c"))
    )
    runs = _consecutive_runs(
        hot_days, F.max("threshold_c").alias("threshold_c"), F.max(high).alias("peak_c")
    )
    return runs.filter(col("days") >= min_days)


def gap_interpolation(
    weather: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Linearly interpolate each temperature across short gaps caused by missing rows or missing readings."""
    preceding_window = _country_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def get_preceding_gap(reading: str) -> Column:
        last_known_date = F.max(when(isnotnull(reading), col("date"))).over(
            preceding_window
        )
        return struct(
            lit(reading).alias("reading"),
            (datediff("date", last_known_date) - 1).alias("hole_days"),
            last(reading, ignorenulls=True).over(preceding_window).alias("before"),
            col(reading).alias("after"),
        )

    gaps = (
        nullify_non_finite(weather)
        .select(*DAY_KEY, array(*map(get_preceding_gap, TEMPERATURES)).alias("holes"))
        .select(*DAY_KEY, inline("holes"))
        .filter(isnotnull("after") & col("hole_days").between(1, max_gap_days))
    )
    return gaps.withColumn("days_back", explode(sequence(lit(1), "hole_days"))).select(
        "country_name",
        date_sub("date", "days_back").alias("date"),
        "reading",
        _interpolate_linear(
            *map(col, ("before", "after", "hole_days", "days_back"))
        ).alias("estimate_c"),
        "hole_days",
    )


def clean_and_interpolate(
    weather: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return a cleaned series with a row for every date from each country's first record to its last.

    Readings that are infinite or violate a range rule are set to null and counted in ``readings_removed``. Temperatures
    are then interpolated as in :func:`gap_interpolation` and flagged in ``max_estimated`` and ``min_estimated``, unless
    that would put a day's maximum below its minimum. ``stored`` is false for generated rows.
    """
    rules = range_rules()
    violations = {
        name: rules[rule] for rule, names in READINGS_BY_RULE.items() for name in names
    }
    valid_readings = {
        name: when(violations.get(name, lit(False)), None).otherwise(
            finite_or_null(name)
        )
        for name in READINGS
    }
    removed_count = sum(
        (isnotnull(name) & value.isNull()).cast("int")
        for name, value in valid_readings.items()
    )
    reading_by_stat = {"max": "temperature_max_c", "min": "temperature_min_c"}
    known_dates = {
        f"{stat}_known_on": when(isnotnull(reading), col("date"))
        for stat, reading in reading_by_stat.items()
    }
    # Generated rows inherit the previous and next non-null values from the stored row before them, so one sort is enough.
    window_columns = {
        "until": coalesce(
            date_sub(lead("date").over(_country_date_window()), 1), "date"
        )
    }
    for name in (*known_dates, *TEMPERATURES):
        window_columns[f"{name}_before"] = last(name, ignorenulls=True).over(
            _country_date_window()
        )
        window_columns[f"{name}_after"] = expr(f"lead({name}) IGNORE NULLS").over(
            _country_date_window()
        )
    is_stored = col("day") == col("date")
    daily_series = (
        nullify_nan(weather)
        .withColumns(valid_readings | {"readings_removed": removed_count})
        .withColumns(known_dates)
        .withColumns(window_columns)
        .withColumn("day", explode(sequence("date", "until")))
        .select(
            "country_name",
            col("day").alias("date"),
            *(when(is_stored, col(name)).alias(name) for name in READINGS),
            is_stored.alias("stored"),
            when(is_stored, col("readings_removed"))
            .otherwise(0)
            .alias("readings_removed"),
            *window_columns,
        )
    )

    def fill_gaps(stat: str) -> Column:
        reading = reading_by_stat[stat]
        next_known_date = f"{stat}_known_on_after"
        gap_days = datediff(next_known_date, f"{stat}_known_on_before") - 1
        days_back = datediff(next_known_date, "date")
        estimate = _interpolate_linear(
            col(f"{reading}_before"), col(f"{reading}_after"), gap_days, days_back
        )
        return coalesce(
            reading, when(gap_days.between(1, max_gap_days), finite_or_null(estimate))
        )

    is_consistent = coalesce(col("max") >= col("min"), lit(True))
    output_columns = {}
    for stat, reading in reading_by_stat.items():
        is_estimated = isnull(reading) & isnotnull(stat) & is_consistent
        output_columns |= {
            reading: when(is_estimated, col(stat)).otherwise(col(reading)),
            f"{stat}_estimated": is_estimated,
        }
    return (
        daily_series.withColumns({stat: fill_gaps(stat) for stat in reading_by_stat})
        .withColumns(output_columns)
        .drop(*reading_by_stat, *window_columns)
    )


def _interpolate_linear(
    before: Column, after: Column, gap_days: Column, days_back: Column
) -> Column:
    """Interpolate the value ``days_back`` days earlier than ``after``, rounded to six decimal places."""
    return F.round(after - try_divide(after - before, gap_days + 1) * days_back, 6)
