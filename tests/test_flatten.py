import json
from datetime import date

import pytest

from skyledger.operators.countries import parse_country_records
from skyledger.operators.requests import rejected_runs, weather_requests
from skyledger.operators.responses import as_successful_responses
from skyledger.operators.weather import (
    monthly_payloads,
    rejected_weather,
    valid_weather_entries,
)
from skyledger.schemas import COUNTRY_COLUMNS, READINGS, SERIES, WEATHER_DAY
from tests.compare import collect_sorted
from tests.rows import (
    INF,
    NAN,
    country,
    make_country_response,
    day,
    make_max_temperature_payload,
    record,
    run,
    weather,
    make_weather_response,
)


@pytest.fixture
def records(frame):
    def flatten(items, *columns):
        parsed_df = parse_country_records(
            frame("country_responses", [make_country_response(1, items)])
        )
        return [row[1:] for row in collect_sorted(parsed_df, "pos", *columns)]

    return flatten


@pytest.fixture
def responses(frame):
    return lambda *bodies: frame(
        "weather_responses",
        [make_weather_response(i, "Arden", body) for i, body in enumerate(bodies)],
    )


def test_extracts_first_capital_and_first_two_coordinates(records):
    country_record = record(
        "Corvo",
        capital=["One", "Two"],
        capitalInfo={"latlng": [0, "200", 9]},
        population=7.9,
        area=" 3 ",
    )
    assert records([country_record], *COUNTRY_COLUMNS, "reason") == [
        ("Corvo", "One", 0.0, 200.0, 7, 3.0, None)
    ]


def test_missing_and_null_fields_use_defaults(records):
    optional_fields = ("name", "population", "area")
    country_records = [
        record(without=optional_fields),
        record(**dict.fromkeys(optional_fields)),
    ]
    assert (
        records(country_records, "country_name", "population", "area_km2", "reason")
        == [("Unknown", 0, 0.0, None)] * 2
    )


def test_rejection_reason_is_first_failed_validation_rule(records):
    cases = [
        (record(capital=None), "no_capital"),
        (record(capital=[]), "no_capital"),
        (record(capital=[None, "Two"], capitalInfo={}), "no_capital"),
        (5, "no_capital"),
        (record(capitalInfo={}), "no_coordinates"),
        (record(capitalInfo=None), "no_coordinates"),
        (record(capitalInfo={"latlng": []}), "no_coordinates"),
        (record(capitalInfo={"latlng": [4.5]}, area="wide"), "no_coordinates"),
        (record(capitalInfo={"latlng": [4.5, None]}), "bad_number"),
        (record(population=2**63), "bad_number"),
        (record(area=NAN), "bad_number"),
        (record(capital=[""]), None),
    ]
    assert records([item for item, _ in cases], "reason") == [
        (reason,) for _, reason in cases
    ]


def test_explodes_parallel_arrays_and_converts_sunshine_to_hours(responses):
    series = dict(zip(SERIES, [[6.5, 9], [-2, 0], [0, 4.1], [31, 12.5], [5400, 54]]))
    weather_df = valid_weather_entries(
        responses({"daily": {"time": ["2026-01-02", "2026-01-01"], **series}})
    )
    assert collect_sorted(weather_df, "pos", *WEATHER_DAY.names) == [
        (0, "Arden", day(2), 6.5, -2.0, 0.0, 31.0, 1.5),
        (1, "Arden", day(1), 9.0, 0.0, 4.1, 12.5, 0.01),
    ]


def test_pads_short_or_missing_series_and_truncates_long_series(responses):
    body = make_max_temperature_payload({1: 1, 2: 2})
    body["daily"] |= {
        "temperature_2m_min": [-1],
        "precipitation_sum": [7, 8, 9],
        "wind_speed_10m_max": "calm",
    }
    assert collect_sorted(valid_weather_entries(responses(body)), *READINGS) == [
        (1, -1, 7, None, None),
        (2, None, 8, None, None),
    ]


def test_array_elements_are_parsed_independently(responses):
    valid_cases = [
        (0, 0.0),
        ("2.75", 2.75),
        (" -1e1 ", -10.0),
        (INF, INF),
        ("-inf", -INF),
        ("+Infinity", INF),
    ]
    invalid_values = [None, NAN, "NaN", "-INF", "warm", "", True, [1], {"a": 1}]
    cases = valid_cases + [(element, None) for element in invalid_values]
    # A quoted value in the same array forces the slow parsing path. Both paths must give the same result.
    for adjacent_value in (3, "3"):
        weather_df = valid_weather_entries(
            responses(
                *(
                    make_max_temperature_payload({1: element, 2: adjacent_value})
                    for element, _ in cases
                )
            )
        )
        actual = [
            value
            for _, _, value in collect_sorted(
                weather_df, "response_id", "pos", "temperature_max_c"
            )
        ]
        assert actual == [value for _, expected in cases for value in (expected, 3.0)]


def test_invalid_responses_and_entries_are_rejected_with_reason(frame, responses):
    # The truncated JSON body is synthetic test data.
    responses_df = responses(
        {},
        {"daily": {}},
        '{"daily": {"time": ["2026-01-01"]}',
        {"daily": {"time": [None, "2026-01-01"]}},
    )
    responses_df = responses_df.union(
        frame(
            "weather_responses",
            [
                make_weather_response(
                    9, "Arden", make_max_temperature_payload({1: 1}), http_status=None
                )
            ],
        )
    )
    assert collect_sorted(
        valid_weather_entries(responses_df), "response_id", "pos"
    ) == [(3, 1)]
    assert collect_sorted(
        rejected_weather(responses_df), "response_id", "pos", "reason"
    ) == [
        (0, -1, "no_days"),
        (1, -1, "no_days"),
        (2, -1, "bad_json"),
        (3, 0, "bad_date"),
        (9, -1, "http_error"),
    ]


def test_payload_export_round_trip_preserves_finite_readings(frame):
    weather_rows = [
        weather("Жар", 3, 1.5, NAN, 0.0, INF, 7.33),
        weather("Жар", 1),
        weather("Жар", 32, -4.0),
    ]
    payloads_df = monthly_payloads(frame("daily_weather", weather_rows))
    (_, january_payload), _ = collect_sorted(payloads_df, "month", "payload")
    assert "Жар" in january_payload
    assert json.loads(january_payload)["daily"]["sunshine_duration"] == [None, 26388]
    assert collect_sorted(
        valid_weather_entries(as_successful_responses(payloads_df)), "date", *READINGS
    ) == [
        (day(1), None, None, None, None, None),
        (day(3), 1.5, None, 0.0, None, 7.33),
        (date(2026, 2, 1), -4.0, None, None, None, None),
    ]


def test_builds_request_per_run_and_capital_unless_lookback_is_invalid(frame):
    runs_df = frame(
        "load_runs", [run(1), run(2, lookback_days=1), run(3, lookback_days=0)]
    )
    requests_df = weather_requests(
        runs_df, frame("countries", [country("Arden"), country("Brae")])
    )
    windows = {1: ("2026-01-01", "2026-01-30"), 2: ("2026-01-30", "2026-01-30")}
    assert collect_sorted(
        requests_df, "run_id", "country_name", "start_date", "end_date"
    ) == [
        (run_id, name, *windows[run_id])
        for run_id in windows
        for name in ("Arden", "Brae")
    ]
    assert collect_sorted(rejected_runs(runs_df), "run_id") == [(3,)]
