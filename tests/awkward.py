"""A small edge-case dataset for all nine tables, with many ties, duplicates, nulls, infinities and malformed payloads.

All data, including the malformed response bodies, is synthetic.
"""

import json
import random

from tests.rows import (
    INF,
    NAN,
    at,
    country,
    make_country_response,
    day,
    record,
    run,
    make_staged_row,
    weather,
    make_weather_response,
)

COUNTRY_NAMES = [
    "Arden",
    "arden",
    "Arden ",
    "Bel\u00e9m",
    "Bele\u0301m",
    'O\'Hara, "Upper"',
    "Жар",
    "\U0001f30d",
    "\uff21",
    "",
]
UNKNOWN_COUNTRY_NAMES = ["Unknown", " ARDEN", "Nowhere"]
MALFORMED_BODIES = [None, "", " ", "null", "7", '"text"', "<html>busy</html>"]
MALFORMED_BODIES += ["{} {}", "[] x", "{},{}", "[],[]", "{'a': 1}"]
EDGE_CASE_ELEMENTS = [
    None,
    NAN,
    INF,
    -INF,
    "4.25",
    " -3 ",
    "1e1",
    "inf",
    "-Infinity",
    "NaN",
    "",
    "1,5",
    "1d",
    True,
    [1],
    {},
]
EDGE_CASE_DATES = [
    None,
    "",
    "2026-02-30",
    "2026-1-05",
    "2026-01-05 ",
    "2026-01",
    "2026-01-05T00:00",
    20260105,
]
EDGE_CASE_FIELDS = [
    {"name": None},
    {"name": "Arden"},
    {"name": {"common": None}},
    {"capital": "Town"},
    {"capital": [None, "Second"]},
    {"capital": ["", "Second"]},
    {"capitalInfo": []},
    {"capitalInfo": {"latlng": [3]}},
    {"capitalInfo": {"latlng": [None, 3]}},
    {"capitalInfo": {"latlng": [" 95.5", "-2e2", "x"]}},
    {"capitalInfo": {"latlng": [NAN, 3]}},
    {"population": None},
    {"population": -7.9},
    {"population": "1e3"},
    {"population": 1e19},
    {"population": True},
    {"area": INF},
    {"area": "n/a"},
    {"extra": {"deep": [1, {"area": 5}]}},
]


def generate_tables(seed=11):
    rng = random.Random(seed)
    runs = [run(1), run(2, 86400, 3), run(3, -86400, 60), run(4, 0, 0), run(5, 999999)]
    return {
        "load_runs": runs,
        "countries": [
            country(name, 10 + i / 20, (179.9, -179.95)[i % 2], population=100 * i)
            for i, name in enumerate(COUNTRY_NAMES)
        ],
        "daily_weather": list(_generate_weather_history(rng)),
        "raw_countries": [
            {
                "region_name": region,
                "payload": _random_country_payload(rng) or "[",
                "loaded_at": at(rng.randrange(2)),
            }
            for region in ("north", "North", "south", "west")
        ],
        "raw_weather": [
            {
                "country_name": name,
                "payload": _random_weather_payload(rng) or "{",
                "loaded_at": at(10**6),
            }
            for name in COUNTRY_NAMES + UNKNOWN_COUNTRY_NAMES
        ],
        "country_responses": _add_duplicates(
            rng, [_random_country_response(rng, i) for i in range(60)]
        ),
        "weather_responses": _add_duplicates(
            rng, [_random_weather_response(rng, i) for i in range(-20, 260)]
        ),
        "country_batches": _add_duplicates(
            rng, [_random_staged_country_row(rng, i) for i in range(200)]
        ),
        "weather_batches": _add_duplicates(
            rng, [_random_staged_weather_row(rng, i) for i in range(-100, 700)]
        ),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 5
    rng.shuffle(rows)
    return rows


def _maybe_pick_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_country_name(rng):
    return _maybe_pick_edge_case(
        rng, 0.65, COUNTRY_NAMES + UNKNOWN_COUNTRY_NAMES, COUNTRY_NAMES[0]
    )


def _random_readings(rng, edge_cases, warm=0.0):
    readings = [
        rng.gauss(8 + warm, 2),
        rng.gauss(1, 2),
        rng.choice([0, 0, 0.5, 1, 6.35, -1]),
        rng.uniform(0, 60),
    ]
    readings.append(rng.choice([0, 24, 24.01, -0.01, 3.335, 7.125]))
    return [
        _maybe_pick_edge_case(rng, 0.08, edge_cases, round(float(value), 3))
        for value in readings
    ]


def _generate_weather_history(rng):
    history_lengths = [90, 90, 90, 90, 88, 80, 40, 2, 1, 70]
    for index, (name, num_days) in enumerate(
        zip(COUNTRY_NAMES[:-2] + ["", "Nowhere"], history_lengths)
    ):
        edge_cases = [[None, NAN, 45.0], [None, INF], [-INF, INF, NAN]][index % 3]
        for day_offset in range(-70, num_days - 70):
            if rng.random() > 0.07 or num_days < 3:
                yield weather(
                    name,
                    day_offset,
                    *_random_readings(
                        rng, edge_cases, warm=7.0 * (-30 < day_offset < -24)
                    ),
                )
    yield weather(COUNTRY_NAMES[7], 20)


def _random_country_payload(rng):
    records = [
        record(
            _random_country_name(rng),
            **{"population": rng.randrange(3)}
            | _maybe_pick_edge_case(rng, 0.4, EDGE_CASE_FIELDS, {}),
        )
        for _ in range(rng.randrange(9))
    ]
    items = [
        _maybe_pick_edge_case(rng, 0.05, [None, 5, "text", []], item)
        for item in records
    ]
    payload = json.dumps(items, indent=rng.choice([None, 1]))
    return _maybe_pick_edge_case(
        rng, 0.2, [*MALFORMED_BODIES, "{}", payload[:-1], payload + "]"], payload
    )


def _random_weather_payload(rng):
    dates = [
        _maybe_pick_edge_case(
            rng, 0.1, EDGE_CASE_DATES, str(day(rng.randrange(-3, 34)))
        )
        for _ in range(rng.randrange(12))
    ]
    daily = {"time": _maybe_pick_edge_case(rng, 0.05, [None, "2026-01-05", {}], dates)}
    for series in (
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
        "wind_speed_10m_max",
    ):
        values = [
            round(rng.uniform(-5, 20), 1)
            for _ in range(len(dates) + rng.choice([0, 0, 0, -2, 2]))
        ]
        daily[series] = _maybe_pick_edge_case(
            rng,
            0.1,
            [None, 3, "x"],
            [_maybe_pick_edge_case(rng, 0.04, EDGE_CASE_ELEMENTS, v) for v in values],
        )
    daily[
        _maybe_pick_edge_case(
            rng, 0.1, ["Sunshine_duration", "snow"], "sunshine_duration"
        )
    ] = [
        _maybe_pick_edge_case(rng, 0.04, EDGE_CASE_ELEMENTS, 18 * rng.randrange(5000))
        for _ in dates
    ]
    payload = json.dumps(
        {
            "daily": _maybe_pick_edge_case(rng, 0.06, [None, [], {}], daily),
            rng.choice(["a.b", "é", ""]): None,
        }
    )
    return _maybe_pick_edge_case(
        rng,
        0.2,
        [*MALFORMED_BODIES, "[]", payload[:-1], payload + "}"],
        f" {payload}\n",
    )


def _random_fetch_attempt(rng):
    return {
        "second": 100 * rng.randrange(60),
        "run_id": rng.choice([1, 1, 2, 3, 4, 9]),
        "attempt": rng.randrange(1, 5),
        "http_status": _maybe_pick_edge_case(
            rng, 0.4, [None, 203, 399, 400, 429, 503], 200
        ),
    }


def _random_country_response(rng, response_id):
    region = rng.choice(["north", "North", "south", "east"])
    return make_country_response(
        response_id,
        _random_country_payload(rng),
        region_name=region,
        **_random_fetch_attempt(rng),
    )


def _random_weather_response(rng, response_id):
    request_fields = {
        "request_id": rng.randrange(90),
        "end_date": day(rng.choice([0, 5, 30])),
    }
    request_fields["elapsed_ms"] = _maybe_pick_edge_case(
        rng, 0.2, [None], rng.randrange(20)
    )
    return make_weather_response(
        response_id,
        _random_country_name(rng),
        _random_weather_payload(rng),
        **request_fields,
        **_random_fetch_attempt(rng),
    )


def _random_staged_country_row(rng, row_id):
    name = _random_country_name(rng)
    row = country(
        name,
        capital_city=_maybe_pick_edge_case(
            rng, 0.04, ["Port", "Hill"], name + rng.choice("aab")
        ),
    )
    edge_cases = [{column: None} for column in row] + [
        {"latitude": NAN},
        {"area_km2": NAN},
        {"longitude": INF},
    ]
    return make_staged_row(
        row | _maybe_pick_edge_case(rng, 0.2, edge_cases, {}),
        row_id,
        1200 * rng.randrange(2, 12),
        rng.randrange(1, 4),
    )


def _random_staged_weather_row(rng, row_id):
    run_id = rng.choice([1, 2, 3, 9])
    readings = _maybe_pick_edge_case(
        rng,
        0.4,
        [_random_readings(rng, [None, NAN, INF])],
        [5.0, rng.choice([None, NAN]), 0.0, 9.0, 2.0],
    )
    row = weather(
        rng.choice(COUNTRY_NAMES) if run_id < 3 else _random_country_name(rng),
        rng.choice([-1, 0, 1, 2, 20, 40]),
        *readings,
    )
    null_overrides = _maybe_pick_edge_case(
        rng, 0.1 * (run_id == 3), [{"country_name": None}, {"date": None}], {}
    )
    return make_staged_row(
        row | null_overrides,
        row_id * rng.choice([1, 10**7]),
        1200 * rng.randrange(12),
        run_id,
    )
