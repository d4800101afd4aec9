"""Spatial outlier detection and imputation of daily highs, based on nearby capitals."""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from skyledger.functions import exact, geo
from skyledger.functions.geo import CELL_COLUMNS
from skyledger.functions.numbers import clamp, finite_or_null
from skyledger.operators.keyed import join_aggregate
from skyledger.operators.proximity import explode_to_grid_cells, valid_capital_positions
from skyledger.operators.vicinities import VICINITY_DAY_KEY, Vicinities
from skyledger.runtime.scratch import materialize
from skyledger.runtime.threads import run_all
from skyledger.schemas import DAY_KEY

NEIGHBOUR_RADIUS_KM = 50.0

_OUTERMOST_BAND = 100


def _daily_highs(capitals: DataFrame, weather: DataFrame) -> DataFrame:
    """Join ``capitals`` to their daily ``high``, replacing non-finite values with null."""
    return weather.select(
        *DAY_KEY, finite_or_null("temperature_max_c").alias("high")
    ).join(capitals, "country_name")


def _drop_null_highs(highs: DataFrame) -> DataFrame:
    return highs.filter(isnotnull("high"))


def neighbour_outliers(
    countries: DataFrame,
    weather: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance_c: float = 8.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return highs that differ by more than ``tolerance_c`` from the same-day median of nearby capitals.

    A prefilter on counts per grid cell eliminates nearly all rows. For the remaining candidates, the
    median is computed from a histogram of the values in their vicinity.
    """
    vicinities, candidates = run_all(
        weather.sparkSession,
        lambda: Vicinities.of(countries, radius_km),
        lambda: _outlier_candidates(
            valid_capital_positions(countries),
            weather,
            radius_km,
            tolerance_c,
            min_neighbours,
        ),
    )
    candidates = materialize(
        candidates.join(
            vicinities.capitals.select("country_name", "vicinity"), "country_name"
        )
    )
    valid_highs = _drop_null_highs(_daily_highs(vicinities.capitals, weather))
    part_counts = vicinities.summaries(
        candidates, valid_highs, F.count("*").alias("count"), keys=["high"]
    )
    histograms = part_counts.groupBy(*VICINITY_DAY_KEY, "high").agg(
        F.sum("count").alias("count")
    )

    def middle_excluding_self(index: int) -> Column:
        value = get("middles", index)
        next_value = get("middles", index + 1)
        return when(value < col("high"), value).otherwise(next_value)

    is_odd = col("neighbours").bitwiseAND(1) == 1
    median = when(is_odd, middle_excluding_self(0)).otherwise(
        (middle_excluding_self(0) + middle_excluding_self(1)) / 2
    )
    return (
        join_aggregate(
            candidates,
            _median_candidates(histograms).filter(col("neighbours") >= min_neighbours),
            VICINITY_DAY_KEY,
        )
        .select(
            *DAY_KEY,
            col("high").alias("temperature_max_c"),
            "neighbours",
            median.alias("neighbour_median_c")
        )
        .filter(
            F.round(F.abs(col("temperature_max_c") - col("neighbour_median_c")), 6)
            > tolerance_c
        )
    )


def _median_candidates(histograms: DataFrame) -> DataFrame:
    """Return the ``neighbours`` count and the three middle values for each vicinity and date.

    These three values are enough to compute the leave-one-out median for any member of the vicinity.
    """
    cumulative_window = Window.partitionBy(*VICINITY_DAY_KEY).orderBy("high")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("count")
    lower_median_rank = floor((col("neighbours") + 1) / 2)
    middle_values = [
        F.min(when(col("rank") >= lower_median_rank + offset, col("high")))
        for offset in range(3)
    ]
    return (
        histograms.withColumns(
            {
                "rank": row_count.over(cumulative_window),
                "neighbours": row_count.over(full_window) - 1,
            }
        )
        .groupBy(*VICINITY_DAY_KEY, "neighbours")
        .agg(array(*middle_values).alias("middles"))
    )


def _outlier_candidates(
    capitals: DataFrame,
    weather: DataFrame,
    radius_km: float,
    tolerance_c: float,
    min_neighbours: int,
) -> DataFrame:
    """Prefilter highs using counts only, returning a superset of the outliers.

    At least half of an outlier's neighbours are beyond the tolerance on one side. With highs binned into bands
    of half the tolerance, those neighbours (``dissenters``) are two or more bands away and within range of the
    row's grid cell. Rows in the same band and the same fine cell are always neighbours within the tolerance.
    """
    cell_size_km = 2 * radius_km
    band = floor(
        clamp(col("high") / (tolerance_c / 2), -_OUTERMOST_BAND, _OUTERMOST_BAND)
    )
    band_key = [*CELL_COLUMNS, "date", "band"]

    def bin_highs(capital_cells: DataFrame) -> DataFrame:
        return _drop_null_highs(_daily_highs(capital_cells, weather)).withColumn(
            "band", band
        )

    own_cells = capitals.withColumns(geo.grid_cell(cell_size_km))
    nearby_cells = join_aggregate(
        explode_to_grid_cells(capitals, radius_km, cell_size_km),
        own_cells.select(*CELL_COLUMNS).distinct(),
        CELL_COLUMNS,
    )
    band_window = Window.partitionBy(*CELL_COLUMNS, "date").orderBy("band")
    colder_count = F.sum("count").over(
        band_window.rangeBetween(Window.unboundedPreceding, -2)
    )
    warmer_count = F.sum("count").over(
        band_window.rangeBetween(2, Window.unboundedFollowing)
    )
    # The outermost bands are unbounded, so counts cannot rule out rows in or adjacent to them.
    deviating_count = when(F.abs("band") >= _OUTERMOST_BAND - 1, math.inf).otherwise(
        greatest(colder_count, warmer_count)
    )
    candidate_bands = materialize(
        bin_highs(nearby_cells)
        .groupBy(*band_key)
        .count()
        .select(*band_key, deviating_count.alias("dissenters"))
        .filter(col("dissenters") * 2 >= min_neighbours)
    )
    candidates = materialize(
        bin_highs(own_cells)
        .join(candidate_bands, band_key)
        .withColumns(geo.grid_cell(radius_km / 2))
        .select(*band_key, "dissenters", "country_name", "high")
    )
    band_counts = candidates.groupBy(*band_key).count()
    return (
        join_aggregate(candidates, band_counts, band_key)
        .filter(col("dissenters") >= col("count") - 1)
        .select(*DAY_KEY, "high")
    )


def neighbour_fill(
    countries: DataFrame, weather: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Iteratively impute missing highs with the same-day mean of nearby capitals.

    A high that is still missing had no neighbour with a value in the previous round. Only the first round
    therefore reads the fact table; each later one needs just the previous round's estimates.
    """
    vicinities = Vicinities.of(countries, radius_km)
    highs = _daily_highs(vicinities.capitals, weather)
    round_results = []
    for fill_round in count(1):
        missing = highs.filter(isnull("high")).drop("high", "sources")
        estimates = (
            vicinities.summaries(
                missing,
                _drop_null_highs(highs),
                exact.sum_state("high").alias("nearby"),
            )
            .groupBy(*VICINITY_DAY_KEY)
            .agg(exact.merge("nearby"))
            .select(
                *VICINITY_DAY_KEY,
                exact.mean("nearby").alias("high"),
                col("nearby.days").alias("sources")
            )
        )
        highs = materialize(
            join_aggregate(missing, estimates, VICINITY_DAY_KEY, "left")
        )
        imputed = _drop_null_highs(highs).withColumnRenamed("high", "estimate_c")
        round_results.append(
            imputed.select(
                *DAY_KEY, "estimate_c", lit(fill_round).alias("fill_round"), "sources"
            )
        )
        # Dates are independent, so a date needs another round only if it has both new estimates and missing values.
        progress = highs.groupBy("date").agg(
            F.count("high").alias("new"), F.count("*").alias("tried")
        )
        pending_dates = [
            row.date for row in progress.filter("0 < new AND new < tried").collect()
        ]
        if not pending_dates:
            return reduce(DataFrame.union, round_results)
        highs = highs.filter(col("date").isin(pending_dates))
