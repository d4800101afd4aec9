"""Test jobs on small inputs against hand-computed results, covering both sides of each boundary."""

from datetime import date

import pytest

from skyledger.plans.catalog import JOBS
from tests.compare import assert_same_rows, collect_sorted
from tests.rows import (
    INF,
    NAN,
    at,
    country,
    make_country_response,
    day,
    make_max_temperature_payload,
    record,
    run,
    make_staged_row,
    weather,
    make_weather_response,
    write_data_dir,
)


@pytest.fixture
def job(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, write_data_dir(tmp_path / "data", **tables)
    )


def rain(name, precipitation_by_day):
    return [
        weather(name, day_number, precipitation_mm=value)
        for day_number, value in precipitation_by_day.items()
    ]


def level(name, temperature_by_day):
    """Build daily weather rows with equal maximum and minimum temperatures."""
    return [
        weather(name, day_number, value, value)
        for day_number, value in temperature_by_day.items()
    ]


def test_dry_spells_end_at_one_mm_and_break_ties_by_earliest_start(job):
    arden_rows = rain(
        "Arden", {1: 0.0, 2: 0.99, 3: 1.0, 4: 0.0, 5: 0.5, 7: 0.0, 8: -0.1, 9: 0.0}
    )
    brae_rows = rain("Brae", {1: 0.0, 2: NAN, 3: 0.0, 4: 0.0})
    result_df = job(
        "dry_spells", daily_weather=arden_rows + brae_rows + rain("Corvo", {1: 5.0})
    )
    assert collect_sorted(result_df) == [
        ("Arden", 4, day(1), day(2), 2, False),
        ("Brae", 2, day(3), day(4), 2, True),
    ]


def test_heat_wave_requires_three_days_strictly_above_90th_percentile(job):
    # The 90th percentile (45th of 50 values) is 20, and five values exceed it.
    temperature_by_day = dict.fromkeys(range(1, 51), 10.0) | {
        5: 25.0,
        6: 25.0,
        7: 20.0,
        30: 21.0,
        31: 30.0,
        32: 22.0,
    }
    result_df = job("heat_waves", daily_weather=level("Arden", temperature_by_day))
    assert collect_sorted(result_df) == [("Arden", day(30), day(32), 3, 20.0, 30.0)]


def test_interpolates_seven_day_gap_but_not_eight_day_gap(job):
    weather_rows = [
        weather("Arden", day_number, max_temp)
        for day_number, max_temp in {1: 0.0, 4: INF, 9: 4.0, 18: 0.0, 19: None}.items()
    ]
    expected = [
        ("Arden", day(1 + offset), "temperature_max_c", offset / 2, 7)
        for offset in range(1, 8)
    ]
    assert (
        collect_sorted(job("gap_interpolation", daily_weather=weather_rows)) == expected
    )


def test_curation_nulls_invalid_readings_then_imputes_only_consistent_values(job):
    weather_rows = [
        weather("Arden", 1, 10.0, 0.0, 0.0, 5.0, 24.0),
        weather("Arden", 2, 1.0, 2.0, -0.1, INF, 24.1),
        weather("Arden", 4, 4.0, 3.0, NAN),
        weather("Arden", 5, None, 9.0),
        weather("Arden", 6, 6.0, 6.0),
    ]
    assert [
        row[2:]
        for row in collect_sorted(job("curated_weather", daily_weather=weather_rows))
    ] == [
        (10.0, 0.0, 0.0, 5.0, 24.0, True, 0, False, False),
        (8.0, 1.0, None, None, None, True, 5, True, True),
        (6.0, 2.0, None, None, None, False, 0, True, True),
        (4.0, 3.0, None, None, None, True, 0, False, False),
        (None, 9.0, None, None, None, True, 0, False, False),
        (6.0, 6.0, None, None, None, True, 0, False, False),
    ]


def test_curation_interpolates_gaps_up_to_seven_days_in_long_series(job):
    day_numbers = [
        day_number
        for day_number in range(5001)
        if day_number % 100 not in (*range(10, 16), *range(50, 57))
    ]
    weather_rows = [
        weather(
            "Arden",
            day_number,
            None if day_number % 100 in (16, 57) else float(day_number),
        )
        for day_number in day_numbers
    ]
    curated_df = job(
        "curated_weather",
        daily_weather=[*weather_rows, weather("Brae", 1), weather("Brae", 3, 1.0)],
    )
    assert curated_df.count() == 5001 + 3
    assert collect_sorted(
        curated_df.filter("max_estimated OR min_estimated"), "date", "temperature_max_c"
    ) == [
        (day(day_number), float(day_number))
        for day_number in range(5001)
        if 10 <= day_number % 100 <= 16
    ]


def test_rolling_window_spans_thirty_calendar_days(job):
    weather_rows = [
        weather("Arden", 1, 4.0, 0.0, 1.0, 50.0, 2.0),
        weather("Arden", 30, 0.02, 0.0, 2.0, 10.0),
        weather("Arden", 31, None, 7.0, 4.0, INF),
    ]
    assert [
        row[2:]
        for row in collect_sorted(
            job("rolling_30day_summary", daily_weather=weather_rows)
        )
    ] == [
        (1, 2.0, 1.0, 2.0, 50.0),
        (2, 1.01, 3.0, 2.0, 50.0),
        (2, 0.01, 6.0, None, 10.0),
    ]


def test_anomaly_requires_minimum_sample_size_and_z_score(job):
    # The mean is 0 and the sum of squares is 76, so the sample standard deviation over 20 days is 2.
    values = [5.0, -5.0, 3.0, -3.0, 2.0, -2.0] + [0.0] * 14
    below_threshold = [4.99, -4.99, *values[2:]]
    temperatures_by_country = {
        "Arden": values,
        "Brae": [50.0] + [0.0] * 18,
        "Corvo": below_threshold,
    }
    weather_rows = [
        row
        for name, temperatures in temperatures_by_country.items()
        for row in level(name, dict(enumerate(temperatures, 1)))
    ]
    expected = [("Arden", day(1), 5.0, 5.0, 2.5), ("Arden", day(2), -5.0, -5.0, -2.5)]
    assert_same_rows(job("temperature_anomalies", daily_weather=weather_rows), expected)


def test_rollup_averages_over_rows_not_monthly_means(job):
    weather_rows = [
        weather("Arden", 0, 2.0, -2.0, 1.0),
        weather("Arden", 1, 6.0, 0.0, 0.9),
        weather("Brae", 1, 12.0, 6.0),
    ]
    assert [
        row[:8]
        for row in collect_sorted(job("climate_rollup", daily_weather=weather_rows))
        if row[1] != "Brae"
    ] == [
        ("all", "", "2025", 1, 1, 1, 0.0, 1.0),
        ("all", "", "2025-12", 1, 1, 1, 0.0, 1.0),
        ("all", "", "2026", 2, 0, 0, 6.0, 0.9),
        ("all", "", "2026-01", 2, 0, 0, 6.0, 0.9),
        ("all", "", "all", 3, 1, 1, 4.0, 1.9),
        ("country", "Arden", "2025", 1, 1, 1, 0.0, 1.0),
        ("country", "Arden", "2025-12", 1, 1, 1, 0.0, 1.0),
        ("country", "Arden", "2026", 1, 0, 0, 3.0, 0.9),
        ("country", "Arden", "2026-01", 1, 0, 0, 3.0, 0.9),
        ("country", "Arden", "all", 2, 1, 1, 1.5, 1.9),
    ]


def test_ties_share_rank_and_rank_change_is_null_after_missing_month(job):
    weather_rows = level("Arden", {1: 5.0, 32: 1.0, 60: 1.0}) + level(
        "Brae", {1: 5.004, 60: 2.0}
    )
    weather_rows += level("Corvo", {1: 1.0, 32: 3.0})
    assert [
        (row[0].month, *row[1:])
        for row in collect_sorted(job("monthly_rank_moves", daily_weather=weather_rows))
    ] == [
        (1, "Arden", 5.0, 1, None),
        (1, "Brae", 5.0, 1, None),
        (1, "Corvo", 1.0, 3, None),
        (2, "Arden", 1.0, 2, -1),
        (2, "Corvo", 3.0, 1, 2),
        (3, "Arden", 1.0, 2, 0),
        (3, "Brae", 2.0, 1, None),
    ]


def test_weather_is_weighted_by_population(job):
    countries = [
        country(name, population=population)
        for name, population in {"Arden": 1, "Brae": 3, "Corvo": 0}.items()
    ]
    weather_rows = [
        weather("Arden", 1, 1.0, -1.0, 0.9),
        weather("Brae", 1, 8.0, 0.0, 1.0),
        weather("Corvo", 1, 50.0, -9.0),
    ]
    result_df = job(
        "population_weighted_weather",
        countries=countries,
        daily_weather=[*weather_rows, weather("Brae", 2, 1.0)],
    )
    assert collect_sorted(result_df) == [
        (day(1), 2, 3.0, 1, 3),
        (day(2), 1, None, 0, 0),
    ]


def test_backfill_requests_each_missing_range_up_to_latest_date(job):
    weather_rows = [weather("Arden", day_number) for day_number in (35, 36, 38)] + [
        weather("Brae", 40)
    ]
    result_df = job(
        "backfill_requests",
        countries=map(country, ["Arden", "Brae", "Corvo"]),
        daily_weather=weather_rows,
    )
    assert [row[:4] for row in collect_sorted(result_df)] == [
        ("Arden", day(37), day(37), 1),
        ("Arden", day(39), day(40), 2),
        ("Corvo", day(11), day(40), 30),
    ]


def test_country_is_stale_only_when_lag_exceeds_five_days(job):
    weather_rows = level("Arden", {35: 1.0}) + level(
        "Brae", {10: 1.0, 11: 1.0, 34: 1.0}
    )
    weather_rows += [weather("Brae", 40, NAN, loaded_at=at(9)), weather("Corvo", 1)]
    result_df = job(
        "stale_countries",
        countries=map(country, ["Arden", "Brae", "Corvo"]),
        daily_weather=weather_rows,
    )
    assert collect_sorted(result_df) == [("Brae", day(34), 6, at(9), 2)]


def test_capital_as_of_join_includes_exact_timestamp_matches(job):
    capital_versions = [
        (1, 10, "Old"),
        (2, 20, "Overruled"),
        (3, 20, "New"),
        (4, 25, None),
    ]
    country_rows = [
        make_staged_row(country("Arden", capital_city=city), row_id, second)
        for row_id, second, city in capital_versions
    ]
    weather_rows = [
        make_staged_row(weather("Arden", 1 + second // 30), second, second)
        for second in (9, 10, 19, 20, 30)
    ]
    result_df = job(
        "capital_at_load_time",
        country_batches=country_rows,
        weather_batches=weather_rows * 2,
    )
    assert [row[1:] for row in collect_sorted(result_df)] == [
        ("(not listed)", 1, 1, at(9), at(9)),
        ("New", 2, 2, at(20), at(30)),
        ("Old", 2, 1, at(10), at(19)),
    ]


def test_change_feed_compares_only_latest_staged_row_per_key(job):
    existing_rows = [weather("Arden", 1, 5.0), weather("Arden", 2, 5.0, 1.0, 2.0)]
    rows = [
        weather("Arden", 1, 9.0),
        weather("Arden", 1, 5.0, NAN),
        weather("Arden", 2, 6.0, 1.0),
    ]
    rows += [weather("Arden", 3), weather("Brae", 1)]
    staged_rows = [make_staged_row(row, row_id) for row_id, row in enumerate(rows)]
    result_df = job(
        "upsert_change_feed",
        countries=[country("Arden")],
        daily_weather=existing_rows,
        weather_batches=staged_rows,
    )
    assert collect_sorted(result_df) == [
        ("Arden", day(2), "update", 2, "temperature_max_c,precipitation_mm", 1),
        ("Arden", day(3), "insert", 3, "", 0),
    ]


def test_duplicate_keys_are_violations_but_exact_duplicate_rows_are_not(job):
    country_rows = [
        make_staged_row(country(""), 1),
        make_staged_row(country("Arden", latitude=NAN), 2),
        make_staged_row(country("Arden"), 3, run_id=2),
    ]
    weather_rows = [
        make_staged_row(weather(name, 1), row_id)
        for row_id, name in enumerate(["Arden"] * 3 + [None] * 2)
    ]
    assert collect_sorted(
        job(
            "constraint_violations",
            country_batches=country_rows * 2,
            weather_batches=weather_rows * 2,
        )
    ) == [
        ("country_batches", 1, "null:latitude", 1),
        ("weather_batches", 1, "null:country_name", 2),
        ("weather_batches", 1, "repeated_key", 2),
    ]


def test_orphan_name_matching_normalizes_only_spaces_and_ascii_case(job):
    rows = [
        weather(" arden", 2),
        weather(" arden", 5),
        weather("évora", 1, date=None),
        weather("Arden", 1),
    ]
    staged_rows = [
        make_staged_row(row, row_id, run_id=row_id) for row_id, row in enumerate(rows)
    ]
    countries = map(country, ["Arden", "ARDEN", "Évora"])
    assert collect_sorted(
        job(
            "orphan_weather_names", countries=countries, weather_batches=staged_rows * 2
        )
    ) == [
        (" arden", 2, 2, day(2), day(5), "ARDEN"),
        ("évora", 1, 1, None, None, None),
    ]


def test_country_list_diff_uses_latest_valid_list_and_last_record_per_country(job):
    old_response = make_country_response(
        0, [record("Arden"), record("Brae"), record("Corvo"), record("REINFELD")]
    )
    new_records = [
        record("Arden", population=1),
        record("Arden"),
        record("Brae", area=11),
        record("Corvo", capital=[]),
    ]
    responses = [
        make_country_response(1, []),
        make_country_response(2, [*new_records, record("REINFELD"), record("Dun")]),
    ]
    result_df = job(
        "country_list_diff",
        raw_countries=[old_response],
        country_responses=[*responses, make_country_response(3, "[")],
    )
    assert [row[1:] for row in collect_sorted(result_df)] == [
        ("Brae", "changed", "Brae Town", "Brae Town", 1000, 1000),
        ("Corvo", "removed", "Corvo Town", None, 1000, None),
        ("Dun", "added", None, "Dun Town", None, 1000),
    ]


def test_request_window_bounds_are_inclusive(job):
    mismatched_payload = {
        "daily": {
            "time": [
                *(str(day(day_number)) for day_number in (0, 1, 30, 30, 31)),
                "2026-1-2",
            ]
        }
    }
    responses = [
        make_weather_response(
            1, "Arden", make_max_temperature_payload(dict.fromkeys(range(1, 31)))
        ),
        make_weather_response(2, "Brae", mismatched_payload),
    ]
    assert collect_sorted(
        job("response_window_check", weather_responses=responses * 2)
    ) == [(2, "Brae", 30, 28, 2, 1)]


def test_series_profile_counts_each_element_in_one_category(job):
    daily = {
        "time": ["2026-01-01", "soon", None],
        "temperature_2m_max": [1, "2.5", INF],
        "temperature_2m_min": [None, '"Infinity"'],
        "precipitation_sum": [NAN, 0, 0, "surplus"],
        "wind_speed_10m_max": 7,
    }
    result_df = job(
        "payload_series_profile",
        weather_responses=[make_weather_response(1, "Arden", {"daily": daily})] * 2,
    )
    assert [row[1:] for row in collect_sorted(result_df)] == [
        ("precipitation_sum", 1, 0, 0, 1, 0, 0, 2, 1),
        ("sunshine_duration", 1, 1, 0, 0, 3, 0, 0, 0),
        ("temperature_2m_max", 1, 0, 0, 0, 0, 0, 3, 0),
        ("temperature_2m_min", 1, 0, 1, 0, 1, 1, 0, 1),
        ("wind_speed_10m_max", 1, 1, 0, 0, 3, 0, 0, 0),
    ]


def test_key_drift_separates_top_level_and_daily_keys_and_ignores_other_nested_keys(
    job,
):
    responses = [
        make_weather_response(1, "Arden", {"daily": {"time": None}}),
        make_weather_response(
            2, "Arden", {"time": {"deep": 1}, "daily": {"Time": []}}, second=5
        ),
        make_weather_response(3, "Arden", {"error": True}, http_status=400),
    ]
    assert collect_sorted(
        job("payload_key_drift", weather_responses=responses * 2)
    ) == [
        ("daily", "Time", 1, at(5), at(5), False),
        ("daily", "time", 1, at(0), at(0), True),
        ("top", "daily", 2, at(0), at(5), True),
        ("top", "time", 1, at(5), at(5), False),
    ]


def test_fetch_report_uses_nearest_rank_percentiles(job):
    successful_responses = [
        make_weather_response(i, "Arden", {}, elapsed_ms=i) for i in range(1, 20)
    ]
    failed_responses = [
        make_weather_response(
            20, "Brae", {}, request_id=20, http_status=429, elapsed_ms=20
        ),
        make_weather_response(21, "Brae", None, request_id=20, http_status=None),
    ]
    result_df = job(
        "run_fetch_report",
        load_runs=[run(1), run(2)],
        weather_responses=successful_responses + failed_responses * 2,
    )
    assert collect_sorted(result_df) == [
        (1, 21, 1, 1, 20, 1, 1, 10, 19),
        (2, 0, 0, 0, 0, 0, 0, None, None),
    ]


def test_strict_load_rejects_entire_batch_with_one_orphan_row(job):
    rows = [
        (1, "Arden", 1),
        (1, "Arden", 2),
        (2, "Arden", 2),
        (3, "Arden", 1),
        (3, "Brae", 1),
        (4, None, 1),
    ]
    staged_rows = [
        make_staged_row(weather(*key), row_id, run_id=run_id)
        for row_id, (run_id, *key) in enumerate(rows)
    ]
    assert collect_sorted(
        job(
            "strict_batch_load",
            countries=[country("Arden")],
            weather_batches=staged_rows * 2,
        )
    ) == [
        (1, 2, 0, 0, True, 1),
        (2, 1, 0, 0, True, 1),
        (3, 2, 0, 1, False, 0),
        (4, 1, 1, 0, False, 0),
    ]


def test_renamed_country_history_is_merged_using_latest_load(job):
    countries = [country(name, capital_city="Port") for name in ("Arden", "New Arden")]
    weather_rows = [
        *rain("Arden", {1: 1.0, 2: 10.0}),
        weather("New Arden", 2, precipitation_mm=2.0, loaded_at=at(1)),
    ]
    result_df = job(
        "renamed_country_summary", countries=countries, daily_weather=weather_rows
    )
    assert collect_sorted(
        result_df, "country_name", "days_observed", "total_precipitation_mm"
    ) == [("Arden", 2, 3.0)]


def test_archive_round_trip_preserves_finite_readings(job):
    weather_rows = [
        weather('"A"', 31, 1.5, None, NAN, INF, 7.25),
        weather('"A"', 32, None, -0.5),
    ]
    assert collect_sorted(
        job("weather_archive_restore", daily_weather=weather_rows)
    ) == [
        ('"A"', date(2026, 1, 31), 1.5, None, None, None, 7.25),
        ('"A"', date(2026, 2, 1), None, -0.5, None, None, None),
    ]
