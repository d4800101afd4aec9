import pytest

from skyledger.operators import quality, views
from tests.compare import collect_sorted
from tests.rows import INF, NAN, country, day, weather


@pytest.fixture(scope="module")
def countries(frame):
    return frame("countries", map(country, ["Arden", "Brae", "Corvo", "Dune", "Empty"]))


@pytest.fixture(scope="module")
def days(frame):
    return frame(
        "daily_weather",
        [
            weather("Arden", 1, 4.0, -3.0, 0.0, 10.0, 1.0),
            weather("Arden", 2, 6.1, -1.0, 2.5, 30.0, 2.01),
            weather("Arden", 45, 99.0, None, None, 20.0, None),
            weather("Brae", 1, 25.0, 15.0, 2.5, INF, 9.0),
            weather("Corvo", 1, NAN, None, 40.0),
            weather("Dune", 1, 30.0, 10.0, None),
        ],
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def test_temperature_ranking_requires_min_and_max_and_breaks_ties_by_name(days):
    assert collect_tuples(views.temperature_ranking(days)) == [
        ("Brae", 20.0, 25.0, 15.0, 1),
        ("Dune", 20.0, 30.0, 10.0, 1),
        ("Arden", 1.53, 5.05, -2.0, 2),
    ]


def test_rainfall_ranking_counts_dry_days_and_excludes_nulls(days):
    expected = [
        ("Corvo", 40.0, 40.0, 1),
        ("Arden", 2.5, 1.25, 2),
        ("Brae", 2.5, 2.5, 1),
    ]
    assert collect_tuples(views.rainfall_ranking(days)) == expected


def test_period_summary_covers_full_history_and_returns_null_for_missing_readings(
    countries, days
):
    arden, brae, corvo, dune = collect_tuples(views.period_summary(countries, days))
    assert arden[:7] == ("Arden", "Arden Town", 1000, 10.0, 3, day(1), day(45))
    assert arden[7:] == (1.53, -3.0, 99.0, 2.5, 1.25, 30.0, 20.0, 3.01, 1.51)
    assert brae[12:14] == (INF, INF)
    assert corvo[7:] == (None, None, None, 40.0, 40.0, None, None, None, None)
    assert dune[0] == "Dune"


def test_country_summary_requires_exact_name_match(countries, days):
    names = ("Brae", "brae", "B%", "' OR ''='", "Empty")
    assert [views.country_summary(countries, days, name).count() for name in names] == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_lookback_summary_window_bounds_are_inclusive(countries, days):
    summary_df = views.lookback_summary(countries, days, as_of=day(50), days=44)
    assert collect_sorted(summary_df, "country_name", "days_observed") == [("Arden", 2)]


def test_top_n_results_are_sorted(countries, days):
    assert [row[0] for row in views.warmest_capitals(days, 2).collect()] == [
        "Brae",
        "Dune",
    ]
    assert [row[0] for row in views.wettest_capitals(days, 2).collect()] == [
        "Corvo",
        "Arden",
    ]
    assert [
        row[0] for row in views.sunniest_capitals(countries, days, 3).collect()
    ] == ["Brae", "Arden", "Corvo"]
    assert collect_tuples(views.coldest_days(days, 2)) == [
        ("Arden", day(1), -3.0),
        ("Arden", day(2), -1.0),
    ]


def test_limit_on_published_view_returns_top_rows(spark, countries, days):
    views.publish_views(countries.limit(0), days.limit(0))
    views.publish_views(countries, days)
    assert spark.sql(
        "SELECT country_name FROM v_avg_temperature_ranking LIMIT 1"
    ).collect() == [("Brae",)]
    assert spark.sql("SELECT country_name FROM v_most_rainfall LIMIT 1").collect() == [
        ("Corvo",)
    ]
    assert spark.sql(
        "SELECT days_observed FROM v_30day_summary WHERE country_name = 'Arden'"
    ).collect() == [(3,)]


def test_quality_checks_accept_boundary_values_and_flag_out_of_range_values(
    frame, countries
):
    valid_rows = [
        weather("Arden", 1, 3.0, 3.0, 0.0, 0.0, 0.0),
        weather("Brae", 1, 1.0, NAN, NAN, 0.0, NAN),
    ]
    valid_rows.append(weather("Corvo", 1, sunshine_hours=24.0))
    weather_df = frame(
        "daily_weather", [*valid_rows, weather("Dune", 1, 3.0, 3.1, -0.1, 0.0, INF)]
    )
    report_df = quality.quality_report(
        countries, frame("raw_weather", []), countries, weather_df
    )
    assert collect_tuples(report_df) == [
        ("Countries loaded", True, 5, "5 rows"),
        ("Weather records loaded", True, 4, "4 rows"),
        ("All countries have weather data", False, 1, "1 countries missing weather"),
        ("Temperature max >= min", False, 1, "1 invalid rows"),
        ("Precipitation non-negative", False, 1, "1 negative rows"),
        ("Sunshine 0–24 h", False, 1, "1 out-of-range rows"),
        ("Raw payloads preserved", False, 0, "raw_countries=5, raw_weather=0"),
    ]
    assert collect_sorted(quality.range_violations(weather_df), "value", "bound") == [
        (-0.1, 0.0),
        (3.0, 3.1),
        (INF, 24.0),
    ]
