"""Detect multivariate anomalies in daily weather readings, relative to location and season."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    greatest,
    lit,
    month,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from skyledger.functions import geo
from skyledger.functions.numbers import clamp, nan_to_null
from skyledger.models.features import PHYSICAL_LIMITS
from skyledger.models.linear import compute_gram_matrix, weighted_sum
from skyledger.operators.keyed import join_aggregate
from skyledger.operators.quality import range_rules
from skyledger.runtime.scratch import materialize
from skyledger.schemas import DAY_KEY, READINGS

REVIEW_THRESHOLD = 5.5

_SEASON_KEY = ["country_name", "month_of_year"]
_AREA_KM = 200.0
_AREA_PRIOR_DAYS = 30
_MIN_STDDEV = 0.5
_MAX_Z_SCORE = 100


def faulty_reading_scores(
    countries: DataFrame, weather: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each day's anomaly ``score``, ``suspect_reading`` (largest absolute z-score) and ``needs_review`` flag.

    Readings are standardised against the climate normals for their country and calendar month. The score is their
    Mahalanobis distance under the correlations estimated across all days, so it detects both extreme values and
    unlikely combinations, such as heavy rain with full sunshine. Typical days score about 2. A day needs
    review if it scores above ``review_threshold`` or is physically impossible.
    """
    readings = _transform_readings(weather)
    normals = materialize(_compute_normals(countries, readings.filter("possible")))
    z_scores = {
        name: F.expr(f"({name} - {name}_mean) / {name}_spread") for name in READINGS
    }
    standardised = (
        readings.join(normals, _SEASON_KEY, "left")
        .withColumns(z_scores)
        .withColumns(
            {name: clamp(col(name), -_MAX_Z_SCORE, _MAX_Z_SCORE) for name in READINGS}
        )
    )
    score = sqrt(
        F.expr(" + ".join(f"{name}_surprise * {name}_surprise" for name in READINGS))
    )
    suspect_reading = coalesce(
        *(when(F.abs(name) == col("farthest"), name) for name in READINGS)
    )
    return (
        _with_residuals(standardised)
        .withColumns(
            {
                "score": rint(score * 1000) / 1000,
                "farthest": greatest(*map(F.abs, READINGS)),
            }
        )
        .select(
            *DAY_KEY,
            "score",
            suspect_reading.alias("suspect_reading"),
            (~col("possible") | (col("score") > review_threshold)).alias(
                "needs_review"
            ),
        )
    )


def _transform_readings(weather: DataFrame) -> DataFrame:
    """Transform readings to be roughly Gaussian and flag the physically ``possible`` rows used for fitting."""
    out_of_range = [
        ~nan_to_null(name).between(*limits) for name, limits in PHYSICAL_LIMITS.items()
    ]
    is_impossible = greatest(lit(False), range_rules()["max_below_min"], *out_of_range)
    values = {name: nan_to_null(name) for name in READINGS}
    values["precipitation_mm"] = cbrt(values["precipitation_mm"])
    return weather.withColumns(
        {"month_of_year": month("date"), "possible": ~is_impossible, **values}
    )


def _compute_normals(countries: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each reading's mean and standard deviation per country and calendar month.

    Estimates based on a short history are shrunk toward those of the country's grid cell.
    """
    moment_exprs = {
        f"{name}_{moment}": zeroifnull(F.expr(formula))
        for name in READINGS
        for moment, formula in enumerate(
            [f"count({name})", f"sum({name})", f"sum({name} * {name})"]
        )
    }
    areas = (
        countries.filter(geo.has_valid_coordinates())
        .withColumns(geo.position())
        .withColumns(geo.grid_cell(_AREA_KM))
    )
    country_moments = materialize(
        readings.groupBy(*_SEASON_KEY)
        .agg(*(expr.alias(name) for name, expr in moment_exprs.items()))
        .join(areas.select("country_name", *geo.CELL_COLUMNS), "country_name", "left")
    )
    area_key = [*geo.CELL_COLUMNS, "month_of_year"]
    area_moments = country_moments.groupBy(*area_key).agg(
        *(F.sum(name).alias(f"area_{name}") for name in moment_exprs)
    )

    def pool_moment(name: str, moment: int) -> Column:
        area_weight = f"least(1d, try_divide({_AREA_PRIOR_DAYS}, area_{name}_0))"
        return F.expr(f"{name}_{moment} + {area_weight} * nvl(area_{name}_{moment}, 0)")

    stat_columns = []
    for name in READINGS:
        mean, mean_square = (
            try_divide(pool_moment(name, moment), pool_moment(name, 0))
            for moment in (1, 2)
        )
        stddev = sqrt(greatest(mean_square - mean * mean, lit(_MIN_STDDEV**2)))
        stat_columns += [mean.alias(f"{name}_mean"), stddev.alias(f"{name}_spread")]
    return join_aggregate(country_moments, area_moments, area_key, "left").select(
        *_SEASON_KEY, *stat_columns
    )


def _with_residuals(standardised: DataFrame) -> DataFrame:
    """Add each reading's standardised residual, conditional on the preceding readings, as ``<reading>_surprise``.

    The conditional means come from the Cholesky factor of the estimated covariance. A missing reading has a
    residual of zero and increases the conditional variance of the readings after it.
    """
    gram = compute_gram_matrix(
        standardised.filter("possible").dropna(subset=list(READINGS)), [*READINGS, "1d"]
    )
    covariance = (gram[:-1, :-1] + _AREA_PRIOR_DAYS * np.eye(len(READINGS))) / (
        gram[-1, -1] + _AREA_PRIOR_DAYS
    )
    for index, (name, loadings) in enumerate(
        zip(READINGS, np.linalg.cholesky(covariance))
    ):
        preceding = READINGS[:index]
        expected = weighted_sum([f"{other}_surprise" for other in preceding], loadings)
        variance = weighted_sum(
            [*(f"int(isnull({other}))" for other in preceding), "1d"], loadings**2
        )
        residual = (col(name) - expected) / sqrt(variance)
        standardised = standardised.withColumn(f"{name}_surprise", zeroifnull(residual))
    return standardised
