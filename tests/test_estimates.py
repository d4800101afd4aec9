"""Validate sketch-based estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from skyledger.operators.estimates import (
    QUANTILES,
    audit_sample,
    most_reloaded_countries,
)
from skyledger.plans import audits
from skyledger.schemas import READINGS
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted
from tests.rows import make_staged_row, weather, make_weather_response


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT date_trunc('month', date)::DATE, reading, list(value ORDER BY value)
        FROM daily_weather UNPIVOT (value FOR reading IN ({", ".join(READINGS)}))
        WHERE isfinite(value) GROUP BY 1, 2 ORDER BY 1, 2
    """)
    estimated = collect_sorted(audits.approx_reading_quantiles(spark, data_dir))
    for (*key, values), (month, reading, n, *estimates) in zip(
        exact.fetchall(), estimated, strict=True
    ):
        assert [month, reading, n] == [*key, len(values)]
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_coverage_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT run_id, list(date || country_name) FROM weather_batches JOIN load_runs USING (run_id)
        WHERE date || country_name IS NOT NULL GROUP BY run_id, started_at ORDER BY started_at, run_id
    """)
    expected, cumulative_keys = [], set()
    for run_id, run_keys in exact.fetchall():
        cumulative_keys.update(run_keys)
        expected.append(
            (
                run_id,
                len(run_keys),
                *(
                    pytest.approx(len(set(keys)), rel=0.05)
                    for keys in (run_keys, cumulative_keys)
                ),
            )
        )
    assert collect_sorted(audits.approx_load_coverage(spark, data_dir)) == sorted(
        expected
    )


def test_most_reloaded_returns_countries_with_at_least_one_percent_of_rows(
    spark, data_dir
):
    exact = connect_duckdb(data_dir).sql("""
        SELECT country_name, count(*) AS n, sum(n) OVER () AS total FROM weather_batches
        WHERE country_name IS NOT NULL GROUP BY 1 QUALIFY n * 100 >= total
    """)
    assert_same_rows(audits.approx_most_reloaded(spark, data_dir), exact.fetchall())


def test_most_reloaded_one_percent_threshold_is_inclusive(frame):
    names = ["Arden"] * 35 + ["Brae"] * 34 + ["Corvo"] * 3431 + [None]
    batches_df = frame(
        "weather_batches", [make_staged_row(weather(name, 1), 1) for name in names]
    )
    assert collect_sorted(most_reloaded_countries(batches_df)) == [
        ("Arden", 35, 3500),
        ("Corvo", 3431, 3500),
    ]


def test_audit_sample_returns_five_percent_of_each_stratum_unchanged(spark, data_dir):
    columns = "response_id, run_id, http_status, country_name, payload"
    responses = set(
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM weather_responses")
        .fetchall()
    )
    stratum_sizes = Counter(row[1:3] for row in responses)
    sample = collect_sorted(audits.payload_audit_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert all(
        row[:5] in responses and row[5] == stratum_sizes[row[1:3]] for row in sample
    )
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(n / 20) for stratum, n in stratum_sizes.items()
    }


def test_audit_sample_is_uniform_and_independent_of_row_order(frame):
    rows = [
        make_weather_response(response_id, "Arden", None)
        for response_id in range(40_000)
    ]
    sample = collect_sorted(
        audit_sample(frame("weather_responses", rows)), "response_id"
    )
    assert len(sample) == 2000
    assert (
        0.45
        < sum(response_id < 20_000 for (response_id,) in sample) / len(sample)
        < 0.55
    )
    assert (
        collect_sorted(
            audit_sample(frame("weather_responses", rows[::-1] + rows[:500])),
            "response_id",
        )
        == sample
    )
