"""Fit each capital's annual temperature cycle with harmonic regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, cos, count, covar_pop, expr, sin, try_divide

from skyledger.functions.numbers import all_finite, midpoint_temperature
from skyledger.models.features import year_angle
from skyledger.schemas import TEMPERATURES


def seasonal_curve_fit(weather: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit ``a + b cos + c sin`` of the annual phase to each country's daily midpoint temperatures by least squares.

    Unlike a simple mean, ``annual_mean_c`` does not depend on which seasons were loaded. Each fit is
    solved in closed form from moments computed in a single aggregation.
    """
    observations = weather.filter(all_finite(*TEMPERATURES)).select(
        "country_name",
        midpoint_temperature().alias("y"),
        cos(year_angle()).alias("cos"),
        sin(year_angle()).alias("sin"),
    )
    pairs = [
        ("cos", "cos"),
        ("cos", "sin"),
        ("sin", "sin"),
        ("cos", "y"),
        ("sin", "y"),
        ("y", "y"),
    ]
    moments = observations.groupBy("country_name").agg(
        count("*").alias("days"),
        *(avg(name).alias(f"mean_{name}") for name in ("y", "cos", "sin")),
        *(
            covar_pop(first, second).alias(f"{first}_{second}")
            for first, second in pairs
        ),
    )
    determinant = expr("cos_cos * sin_sin - cos_sin * cos_sin")
    return (
        moments.filter(col("days") >= min_days)
        .withColumns(
            {
                "b": try_divide(expr("cos_y * sin_sin - sin_y * cos_sin"), determinant),
                "c": try_divide(expr("sin_y * cos_cos - cos_y * cos_sin"), determinant),
            }
        )
        .selectExpr(
            "country_name",
            "days",
            "mean_y - b * mean_cos - c * mean_sin AS annual_mean_c",
            "hypot(b, c) AS amplitude_c",
            "sqrt(greatest(y_y - b * cos_y - c * sin_y, 0d)) AS rmse_c",
        )
    )
