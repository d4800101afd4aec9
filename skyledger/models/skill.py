"""Evaluate the models against naive baselines."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide

from skyledger.models.features import get_test_cutoff, valid_rain, valid_sunshine
from skyledger.models.forecasts import next_day_temperature, rain_tomorrow
from skyledger.models.sunshine import sunshine_imputation
from skyledger.operators.climate import WET_DAY_MM


def model_skill(countries: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the test-set mean squared error of each model and its naive baseline.

    The baselines are the previous day's high, the training set's wet-day rate, and its mean sunshine.
    ``skill`` is the fractional reduction in error relative to the baseline.
    """
    cutoff = get_test_cutoff(weather)
    training = weather.filter(col("date") < cutoff)
    wet_day_rate = training.agg(
        avg((valid_rain() >= WET_DAY_MM).cast("double"))
    ).scalar()
    mean_sunshine = training.agg(avg(valid_sunshine())).scalar()
    temperature = next_day_temperature(countries, weather, cutoff)
    rain = rain_tomorrow(weather, cutoff)
    sunshine = sunshine_imputation(countries, weather, cutoff).filter(
        col("role") == "test"
    )
    predictions_by_model = {
        "next_day_temperature": temperature.select(
            "actual_c", "predicted_c", "previous_c"
        ),
        "rain_tomorrow": rain.select(
            col("was_wet").cast("double"), "wet_probability", wet_day_rate
        ),
        "sunshine_imputation": sunshine.select(
            "actual_hours", "estimated_hours", mean_sunshine
        ),
    }
    metrics = [
        predictions.toDF("actual", "predicted", "guessed").agg(
            lit(model).alias("model"),
            count("*").alias("test_rows"),
            expr("avg(pow(predicted - actual, 2))").alias("model_error"),
            expr("avg(pow(guessed - actual, 2))").alias("naive_error"),
        )
        for model, predictions in predictions_by_model.items()
    ]
    return reduce(DataFrame.union, metrics).withColumn(
        "skill", 1 - try_divide("model_error", "naive_error")
    )
