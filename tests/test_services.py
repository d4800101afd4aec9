import io
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import lit

from skyledger.loads.live import (
    FETCHED_WEATHER,
    Endpoints,
    NoCountriesError,
    fetch_and_load,
)
from skyledger.loads.responses import REJECTED_WEATHER
from skyledger.operators.requests import weather_requests
from skyledger.schemas import SERIES
from skyledger.sources import services
from skyledger.sources.services import (
    NO_RESPONSE,
    FetchPolicy,
    HttpService,
    RecordedService,
)
from skyledger.sources.store import DAILY_WEATHER
from tests.compare import collect_sorted, written_plans
from tests.rows import (
    country,
    make_country_response,
    day,
    make_max_temperature_payload,
    record,
    run,
    make_weather_response,
)


def test_fetch_retries_all_failures_up_to_max_attempts(spark, frame):
    responses_by_request = {
        0: [(1, 200, {}), (2, 500, None)],
        1: [(1, 404, {}), (2, 200, []), (3, 203, {"a": 1})],
        2: [(2, 429, None), (3, 200, "{"), (4, 200, {})],
    }
    recorded_responses = [
        make_weather_response(
            attempt,
            "Arden",
            body,
            request_id=request_id,
            attempt=attempt,
            http_status=status,
        )
        for request_id in responses_by_request
        for attempt, status, body in responses_by_request[request_id]
    ]
    service = RecordedService(frame("weather_responses", recorded_responses))

    def fetch_outcomes(policy):
        attempts_df = services.fetch(
            spark.range(4).toDF("request_id"), service, dict, policy
        )
        return collect_sorted(services.request_outcomes(attempts_df))

    assert fetch_outcomes(FetchPolicy()) == [
        (0, 1, True, 200, 0, "{}"),
        (1, 3, True, 203, 3, '{"a": 1}'),
        (2, 3, False, 200, 3, None),
        (3, 3, False, None, 3, None),
    ]
    assert fetch_outcomes(FetchPolicy(attempts=4, backoff_seconds=2))[2] == (
        2,
        4,
        True,
        200,
        14,
        "{}",
    )


def test_connections_share_rate_limit_and_skip_backoff_after_last_attempt(spark):
    total_wait_seconds = spark.sparkContext.accumulator(0.0)

    class UnreachableService(HttpService):
        get = staticmethod(lambda *_: (None, None))
        wait = staticmethod(total_wait_seconds.add)

    requests_df = spark.range(0, 6, 1, 1).withColumn("url", lit("unused"))
    assert (
        len(
            services.fetch(
                requests_df, UnreachableService(), dict, FetchPolicy(connections=2)
            ).collect()
        )
        == 18
    )
    throttle_seconds = 2 * 2 * (2 * 0.5)
    backoff_seconds = 6 * (1 + 2)
    assert total_wait_seconds.value == throttle_seconds + backoff_seconds


def test_http_get_handles_success_error_and_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout == 30
        if request.selector == "/slow":
            raise TimeoutError
        if request.selector == "/busy":
            raise urllib.error.HTTPError(
                request.full_url, 429, "", {}, io.BytesIO(b"later")
            )
        return addinfourl(io.BytesIO('["é"]'.encode()), {}, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [
        HttpService.get(f"https://example.invalid/{path}", 1, 30)
        for path in ("fine", "busy", "slow")
    ]
    assert responses == [(200, '["é"]'), (429, "later"), NO_RESPONSE]


def test_urls_include_request_parameters(frame):
    requests_df = weather_requests(
        frame("load_runs", [run()]),
        frame("countries", [country("Arden", -0.0005, 170.25)]),
    )
    ((url,),) = collect_sorted(requests_df, services.weather_url())
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "latitude": "-0.0005",
        "longitude": "170.25",
        "start_date": "2026-01-01",
        "end_date": "2026-01-30",
        "daily": ",".join(SERIES),
        "timezone": "auto",
    }
    regions_df = frame("raw_countries", [{"region_name": "far north/1"}])
    assert collect_sorted(regions_df, services.country_list_url("base")) == [
        ("base/far%20north%2F1?fields=name,capital,capitalInfo,population,area",)
    ]


@pytest.fixture
def carry_out(store, frame):
    def run_live_load(country_responses, weather_responses, runs=(run(),)):
        endpoints = Endpoints(
            RecordedService(
                frame("country_responses", country_responses), "region_name"
            ),
            RecordedService(
                frame("weather_responses", weather_responses), "country_name"
            ),
        )
        regions_df = frame("raw_countries", [{"region_name": "north"}])
        return fetch_and_load(store, frame("load_runs", runs), regions_df, endpoints)

    return run_live_load


def test_live_run_skips_failed_requests_and_rerun_fetches_only_those(store, carry_out):
    country_responses = [
        make_country_response(
            1, [record("Arden"), record("Brae"), record("Corvo", capital=[])]
        )
    ]
    report = carry_out(
        country_responses,
        [
            make_weather_response(
                1, "Arden", make_max_temperature_payload({1: 1.0}), attempt=2
            )
        ],
    )
    assert report.skipped["failed_fetch"] == 1 and not report.passed

    report = carry_out(
        [],
        [
            make_weather_response(1, name, make_max_temperature_payload({1: 2.0}))
            for name in ("Arden", "Brae")
        ],
    )
    assert report.passed and "failed_fetch" not in report.skipped
    assert collect_sorted(
        store.read(DAILY_WEATHER), "country_name", "temperature_max_c"
    ) == [("Arden", 1.0), ("Brae", 2.0)]
    assert collect_sorted(
        store.read(FETCHED_WEATHER).groupBy("country_name").count()
    ) == [("Arden", 2), ("Brae", 4)]


def test_live_run_raises_without_country_list(carry_out):
    with pytest.raises(NoCountriesError):
        carry_out([make_country_response(1, {"error": True})], [])


def test_runs_are_fetched_together_and_latest_run_wins_on_overlapping_dates(
    store, carry_out
):
    runs = [
        run(9, lookback_days=3),
        run(5, 86400, 2),
        run(4, 86400, 2),
        run(7, 86400, 0),
    ]
    response = make_weather_response(
        1, "Arden", make_max_temperature_payload(dict.fromkeys(range(20, 40), 1.0))
    )
    carry_out([make_country_response(1, [record("Arden")])], [response], runs)
    date_run_pairs = collect_sorted(store.read(DAILY_WEATHER), "date", "run_id")
    assert date_run_pairs == [(day(28), 9), (day(29), 9), (day(30), 5), (day(31), 5)]
    assert collect_sorted(store.read(FETCHED_WEATHER), "run_id", "start_date") == [
        (4, day(30)),
        (5, day(30)),
        (9, day(28)),
    ]


def test_live_run_writes_responses_and_rejects_unshuffled_and_shuffles_daily_weather_once(
    store, carry_out
):
    with written_plans() as writes:
        carry_out(
            [make_country_response(1, [record("Arden")])],
            [
                make_weather_response(
                    1, "Arden", make_max_temperature_payload({0: 1.0, 1: 2.0})
                )
            ],
        )
    (responses_plan,) = (
        plan
        for columns, plan in writes
        if {"country_name", "payload", "succeeded"} <= columns
    )
    (rejects_plan,) = (
        plan for columns, plan in writes if {"date_text", "part"} <= columns
    )
    (daily_weather_plan,) = (
        plan for columns, plan in writes if {"date", "part"} <= columns
    )
    assert (
        "Exchange"
        not in responses_plan[: responses_plan.index("MapInArrow")] + rejects_plan
        and daily_weather_plan.count("Exchange") == 1
    )
    assert collect_sorted(store.read(REJECTED_WEATHER), "pos", "reason") == [
        (0, "outside_window")
    ]


def test_duplicate_run_is_fetched_and_quarantined_once(store, carry_out):
    response = make_weather_response(
        1, "Arden", make_max_temperature_payload({0: 1.0, 1: 2.0})
    )
    report = carry_out(
        [make_country_response(1, [record("Arden")])], [response], [run(), run()]
    )
    assert report.skipped == {"outside_window": 1}
    assert store.read(FETCHED_WEATHER).count() == store.read(DAILY_WEATHER).count() == 1


def test_live_requests_are_split_into_bounded_batches(spark):
    batches = HttpService().waves(
        spark.range(1000).toDF("request_id"),
        FetchPolicy(connections=2, requests_per_task=100),
    )
    batch_sizes = [batch_df.count() for batch_df in batches]
    assert len(batch_sizes) == 5 and sum(batch_sizes) == 1000 and max(batch_sizes) < 250
