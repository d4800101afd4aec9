"""Validate models against holdout data and brute-force references, and check for data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from skyledger.models.faults import faulty_reading_scores
from skyledger.models.forecasts import next_day_temperature, rain_tomorrow
from skyledger.models.seasons import seasonal_curve_fit
from skyledger.models.skill import model_skill
from skyledger.models.sunshine import sunshine_imputation
from skyledger.models.zones import climate_zones
from skyledger.schemas import DAY_KEY, READINGS
from skyledger.sources.inputs import read_tables
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted
from tests.rows import INF, country, day, weather

HOLDOUT_PREDICATE_PREFIX = "(SELECT max(date) - 30 FROM daily_weather) <"


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return read_tables(spark, sample_dir, "countries", "daily_weather")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def stored(spark, request):
    """Return the clean tables, a DuckDB query function, and whether the data has a learnable signal."""
    data_dir = request.getfixturevalue(request.param)
    tables = read_tables(spark, data_dir, "countries", "daily_weather")
    return (
        *tables,
        lambda sql: connect_duckdb(data_dir).sql(sql).fetchall(),
        request.param == "sample_dir",
    )


def mean_squared_error(errors):
    return np.mean(np.square(errors))


def build_previous_day_join_sql(columns, predicate):
    return f"""
        WITH known AS (FROM daily_weather WHERE {predicate})
        SELECT today.country_name, today.date, {columns} FROM known AS today
        JOIN known AS previous ON previous.country_name = today.country_name AND previous.date = today.date - 1
        WHERE {HOLDOUT_PREDICATE_PREFIX} today.date
    """


def test_temperature_forecast_beats_persistence_baseline(stored):
    countries_df, weather_df, run_query, is_learnable = stored
    forecast_df = next_day_temperature(countries_df, weather_df)
    expected_sql = build_previous_day_join_sql(
        "today.temperature_max_c, previous.temperature_max_c",
        "isfinite(temperature_max_c)",
    )
    assert_same_rows(forecast_df.drop("predicted_c"), run_query(expected_sql))
    actual, previous, predicted = np.array(
        collect_sorted(forecast_df, "actual_c", "previous_c", "predicted_c"), float
    ).T
    assert np.isfinite(predicted).all()
    assert not is_learnable or mean_squared_error(
        predicted - actual
    ) < 0.9 * mean_squared_error(previous - actual)


def test_rain_forecast_beats_base_rate(stored):
    _, weather_df, run_query, is_learnable = stored
    forecast_df = rain_tomorrow(weather_df)
    has_label = "isfinite(precipitation_mm) AND precipitation_mm >= 0"
    assert_same_rows(
        forecast_df.drop("wet_probability"),
        run_query(
            build_previous_day_join_sql("today.precipitation_mm >= 1", has_label)
        ),
    )
    training_clause = (
        f"daily_weather WHERE {has_label} AND NOT {HOLDOUT_PREDICATE_PREFIX} date"
    )
    ((base_rate,),) = run_query(
        f"SELECT avg((precipitation_mm >= 1)::INT) FROM {training_clause}"
    )
    was_wet, probability = np.array(
        collect_sorted(forecast_df, "was_wet", "wet_probability"), float
    ).T
    assert ((0 <= probability) & (probability <= 1)).all()
    assert not is_learnable or mean_squared_error(
        probability - was_wet
    ) < 0.85 * mean_squared_error(base_rate - was_wet)


def test_sunshine_imputation_beats_mean_baseline(stored):
    countries_df, weather_df, run_query, is_learnable = stored
    estimates_df = sunshine_imputation(countries_df, weather_df)
    is_valid = "coalesce(sunshine_hours BETWEEN 0 AND 24, false)"
    columns = f"if({is_valid}, 'test', 'filled'), if({is_valid}, sunshine_hours, NULL)"
    expected = run_query(
        f"SELECT country_name, date, {columns} FROM daily_weather WHERE NOT {is_valid} OR {HOLDOUT_PREDICATE_PREFIX} date"
    )
    assert_same_rows(estimates_df.drop("estimated_hours"), expected)
    ((mean,),) = run_query(
        f"SELECT avg(sunshine_hours) FROM daily_weather WHERE {is_valid} AND NOT {HOLDOUT_PREDICATE_PREFIX} date"
    )
    actual, estimated = np.array(
        collect_sorted(estimates_df, "actual_hours", "estimated_hours"), float
    ).T
    assert ((0 <= estimated) & (estimated <= 24)).all()
    test_mask = ~np.isnan(actual)
    assert not is_learnable or mean_squared_error(
        (estimated - actual)[test_mask]
    ) < 0.25 * mean_squared_error(mean - actual[test_mask])


def test_skill_report_matches_forecast_errors(sample):
    temperature_skill, *other_skills = collect_sorted(model_skill(*sample))
    actual, previous, predicted = np.array(
        collect_sorted(next_day_temperature(*sample).drop(*DAY_KEY))
    ).T
    errors = mean_squared_error(predicted - actual), mean_squared_error(
        previous - actual
    )
    assert temperature_skill[1:] == pytest.approx(
        (len(actual), *errors, 1 - errors[0] / errors[1])
    )
    assert [0.1 < row[-1] < 1 for row in other_skills] == [True, True]


def test_models_have_no_target_leakage_or_partitioning_dependence(sample):
    countries_df, weather_df = sample
    age_days = datediff(lit(weather_df.agg(F.max("date")).first()[0]), "date")

    def halve_and_repartition(condition, columns):
        replacements = {
            name: when(condition, col(name) / 2).otherwise(col(name))
            for name in columns
        }
        return weather_df.withColumns(replacements).repartition(5)

    perturbed_last_day_df = halve_and_repartition(age_days == 0, READINGS)
    perturbed_sunshine_df = halve_and_repartition(
        (age_days < 30) & (col("sunshine_hours") <= 24), ["sunshine_hours"]
    )
    for predict, perturbed_df, column in [
        (
            lambda df: next_day_temperature(countries_df, df),
            perturbed_last_day_df,
            "predicted_c",
        ),
        (rain_tomorrow, perturbed_last_day_df, "wet_probability"),
        (
            lambda df: sunshine_imputation(countries_df, df),
            perturbed_sunshine_df,
            "estimated_hours",
        ),
    ]:
        assert collect_sorted(
            predict(perturbed_df), *DAY_KEY, column
        ) == collect_sorted(predict(weather_df), *DAY_KEY, column)


def test_seasonal_curves_match_least_squares_fit(stored):
    _, weather_df, run_query, is_learnable = stored
    min_days = 365 if is_learnable else 60
    series = run_query(f"""
        SELECT country_name, list(date - DATE '2024-01-01'), list((temperature_max_c + temperature_min_c) / 2)
        FROM daily_weather WHERE isfinite(temperature_max_c + temperature_min_c)
        GROUP BY 1 HAVING count(*) >= {min_days} ORDER BY 1
    """)
    expected = []
    for name, day_numbers, values in series:
        angle = 2 * np.pi * np.array(day_numbers) / 365.25
        (a, b, c), (residual_sum_squares,), *_ = np.linalg.lstsq(
            np.c_[angle * 0 + 1, np.cos(angle), np.sin(angle)], values
        )
        metrics = (a, np.hypot(b, c), np.sqrt(residual_sum_squares / len(values)))
        expected.append(
            (
                name,
                len(values),
                *(pytest.approx(metric, abs=1e-8) for metric in metrics),
            )
        )
    assert (
        expected
        and collect_sorted(seasonal_curve_fit(weather_df, min_days)) == expected
    )


def test_climate_zones_are_converged_compact_and_deterministic(sample, sample_dir):
    mean_exprs = ", ".join(
        f"avg({feature}) FILTER (isfinite({feature}))"
        for feature in (
            "(temperature_max_c + temperature_min_c) / 2",
            "precipitation_mm",
            "sunshine_hours",
        )
    )
    country_means = connect_duckdb(sample_dir).sql(
        f"SELECT country_name, {mean_exprs} FROM daily_weather GROUP BY 1 ORDER BY 1"
    )
    complete_rows = [row for row in country_means.fetchall() if None not in row]
    profiles = np.array([row[1:] for row in complete_rows])
    profiles = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)

    result = collect_sorted(climate_zones(sample[1]))
    names, zones, distances = map(np.array, zip(*result))
    assert list(names) == [row[0] for row in complete_rows]
    centroids = np.array([profiles[zones == zone].mean(axis=0) for zone in range(5)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(len(zones)), zones])
    assert np.mean(centroid_distances.argmin(axis=1) == zones) >= 0.98
    assert mean_squared_error(distances) < 1.2
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert_same_rows(climate_zones(sample[1].repartition(5)), result)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_zone_per_distinct_profile(frame, distinct):
    max_temps = [0.1] * 40 + [0.1 + 10.0**-step for step in range(1, distinct)]
    weather_df = frame(
        "daily_weather",
        [
            weather(f"Place {i}", 1, max_temp, 0.0, 0.7, 5.0, 0.3)
            for i, max_temp in enumerate(max_temps)
        ],
    )
    zones, distances = zip(
        *collect_sorted(climate_zones(weather_df), "zone", "distance")
    )
    assert set(zones) == set(range(distinct)) and max(distances) < 1e-9


def test_injected_faults_get_highest_scores(frame):
    rng = random.Random(4)

    def make_normal_reading(name, day_number, base_temp):
        temp_deviation = rng.gauss(0, 3)
        cloud_cover = rng.random()
        temperatures = [
            base_temp + temp_deviation + rng.gauss(offset, 0.5) for offset in (4, -4)
        ]
        return weather(
            name,
            day_number,
            *temperatures,
            20 * cloud_cover**3,
            rng.gauss(20, 3),
            11 - 9 * cloud_cover + rng.random(),
        )

    base_temps = {f"Place {i}": 25.0 * (i % 2) for i in range(20)}
    normal_rows = [
        make_normal_reading(name, day_number, base_temp)
        for name, base_temp in base_temps.items()
        for day_number in range(2, 120)
    ]
    faulty_rows = [
        weather(
            "Place 0", 1, 29.0, 21.0, 2.0, 20.0, 7.0
        ),  # Normal only in a warm climate.
        weather(
            "Place 1", 1, 29.0, 21.0, 19.0, 20.0, 11.5
        ),  # Heavy rain combined with full sunshine.
        weather("Place 2", 1, wind_speed_max_kmh=INF),
    ]
    countries_df = frame(
        "countries",
        [country(name, base_temp) for name, base_temp in base_temps.items()],
    )
    scores_df = faulty_reading_scores(
        countries_df,
        frame("daily_weather", [*normal_rows, *faulty_rows, weather("Nowhere", 5)]),
    )
    ranked = collect_sorted(
        scores_df, "score", "date", "needs_review", "suspect_reading"
    )
    assert len(ranked) == len(normal_rows) + 4 and ranked[0] == (
        0.0,
        day(5),
        False,
        None,
    )
    assert [row[1:3] for row in ranked[-3:]] == [(day(1), True)] * 3
    assert ranked[-1][3] == "wind_speed_max_kmh"
    assert sum(row[2] for row in ranked) <= 5
