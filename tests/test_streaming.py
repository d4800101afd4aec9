from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from skyledger.loads.responses import REJECTED_WEATHER
from skyledger.plans import streams
from skyledger.runtime.session import STREAMING_DEFAULTS, streaming_defaults
from skyledger.sources.store import COUNTRIES, DAILY_WEATHER, RAW_WEATHER
from skyledger.streaming import alerts, fetching, loads, rankings
from skyledger.streaming.inbox import get_inbox_path, read_inbox, run_available_now
from tests.compare import (
    assert_matches_sql,
    rows_given_to,
    get_reference_sql,
    stop_before_publishing,
    collect_sorted,
)
from tests.rows import (
    make_arrow_table,
    at,
    country,
    day,
    make_max_temperature_payload,
    make_staged_row,
    weather,
    make_weather_response,
)


@pytest.fixture
def deliver(store, frame):
    """Return a helper that writes rows to the inbox and runs a job from its checkpoint on all available data."""
    store.upsert({COUNTRIES: frame("countries", [country("Arden")])})

    def write_and_run(job, table, rows, **options):
        stream_df = read_inbox(store, table)
        pq.write_table(
            make_arrow_table(table, rows),
            Path(get_inbox_path(store, table)) / f"{uuid4().hex}.parquet",
        )
        run_available_now(store.spark, job(stream_df, store, **options))

    return write_and_run


def test_streaming_defaults_respect_and_restore_session_config(spark):
    original_conf = spark.conf.getAll
    with streaming_defaults(spark):
        assert spark.conf.getAll == STREAMING_DEFAULTS | original_conf
    assert spark.conf.getAll == original_conf


def test_late_response_does_not_overwrite_newer_rows_and_restart_loses_no_data(
    store, deliver
):
    newer_response = make_weather_response(
        2, "Arden", make_max_temperature_payload({1: None, 2: 2.0}), second=60
    )
    older_response = make_weather_response(
        1, "Arden", make_max_temperature_payload({1: 1.0, 3: 1.0})
    )
    unknown_country_response = make_weather_response(
        3, "Nowhere", make_max_temperature_payload({1: 1.0})
    )
    with stop_before_publishing(DAILY_WEATHER):
        deliver(
            loads.load_weather,
            "weather_responses",
            [newer_response, unknown_country_response],
        )
    deliver(
        loads.load_weather,
        "weather_responses",
        [older_response, unknown_country_response],
    )
    assert collect_sorted(
        store.read(DAILY_WEATHER), "temperature_max_c", "source_id"
    ) == [(1.0, 1), (2.0, 2), (None, 2)]
    assert collect_sorted(store.read(RAW_WEATHER), "country_name", "source_id") == [
        ("Arden", 2),
        ("Nowhere", 3),
    ]
    assert collect_sorted(store.read(REJECTED_WEATHER), "response_id", "reason") == [
        (3, "unknown_country")
    ]


def test_correction_retracts_replaced_readings_from_rankings(store, deliver):
    initial_rows = [
        make_staged_row(weather("Arden", 1, 10.0, 0.0, 4.0), 1),
        make_staged_row(weather("Arden", 40, 2.0, 0.0), 2),
    ]
    deliver(rankings.keep_rankings, "weather_batches", initial_rows)
    assert collect_sorted(rankings.read_rankings(store)) == [("Arden", 2, 3.0, 1, 4.0)]
    with stop_before_publishing(rankings.RANKING_FIGURES):
        deliver(
            rankings.keep_rankings,
            "weather_batches",
            [make_staged_row(weather("Arden", 1), 3)],
        )
    deliver(rankings.keep_rankings, "weather_batches", [])
    assert collect_sorted(rankings.read_rankings(store)) == [("Arden", 1, 1.0, 0, None)]


@pytest.mark.parametrize("max_broadcast_bytes", [alerts.MAX_BROADCAST_BYTES, 0])
def test_alerts_are_deduplicated_for_redelivered_rows(
    store, deliver, max_broadcast_bytes
):
    rows = [
        make_staged_row(weather("Nowhere", 1, 1.0, 2.0), 1),
        *(make_staged_row(weather("Arden", 1), i) for i in range(2, 50)),
    ]
    for _ in range(2):
        deliver(
            alerts.raise_alerts,
            "weather_batches",
            rows,
            max_broadcast_bytes=max_broadcast_bytes,
        )
    assert collect_sorted(alerts.read_alerts(store), "row_id", "rule") == [
        (1, "max_below_min"),
        (1, "unknown_country"),
    ]


def test_late_failure_merges_two_bursts_across_midnight(store, deliver):
    midnight = 22 * 3600

    def ingest_failures_and_collect_bursts(*offsets_seconds):
        failed_responses = [
            make_weather_response(
                offset,
                "Arden",
                None,
                midnight + offset,
                http_status=500,
                request_id=int(offset > 0),
            )
            for offset in offsets_seconds
        ]
        deliver(fetching.watch_bursts, "weather_responses", failed_responses)
        return collect_sorted(
            fetching.read_failure_bursts(store), "first_at", "failures", "requests"
        )

    assert ingest_failures_and_collect_bursts(-901, -600, -300, 300, 310) == []
    with stop_before_publishing(fetching.FAILURE_BURSTS):
        ingest_failures_and_collect_bursts(0)
    assert ingest_failures_and_collect_bursts(310) == [(at(midnight - 600), 5, 2)]
    assert ingest_failures_and_collect_bursts(610, 911) == [(at(midnight - 600), 6, 2)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_fetch_health, fetching.FETCH_HEALTH),
        (streams.stream_skipped_countries, fetching.COUNTRY_SERVICE),
    ],
)
def test_state_is_correct_after_restart_and_full_replay(
    spark, awkward_dir, tmp_path, job, table
):
    with stop_before_publishing(table):
        job(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        job(spark, awkward_dir, tmp_path), awkward_dir, get_reference_sql(job)
    )


def test_ranking_batch_recomputes_only_affected_country_and_month(store, deliver):
    weather_rows = [
        weather(name, day_number, 4.0, 2.0)
        for name in ("Arden", "Brae")
        for day_number in (1, 2, 40)
    ]
    deliver(
        rankings.keep_rankings,
        "weather_batches",
        [make_staged_row(row, row_id) for row_id, row in enumerate(weather_rows)],
    )
    with (
        rows_given_to(
            rankings, "monthly_tallies", "country_name", "date"
        ) as monthly_inputs,
        rows_given_to(rankings, "all_time_figures", "country_name") as all_time_inputs,
    ):
        deliver(
            rankings.keep_rankings,
            "weather_batches",
            [make_staged_row(weather("Brae", 2, 10.0, 2.0), 9)],
        )
    assert monthly_inputs == [
        [("Brae", day(1)), ("Brae", day(2))]
    ] and all_time_inputs == [[("Brae",)]]
    assert collect_sorted(rankings.read_rankings(store), "avg_temperature_c") == [
        (3.0,),
        (4.0,),
    ]


def test_late_failure_recomputes_only_later_bursts_for_same_country(store, deliver):
    def ingest_failures(*failures):
        responses = [
            make_weather_response(second, name, None, second, http_status=500)
            for name, second in failures
        ]
        deliver(fetching.watch_bursts, "weather_responses", responses)

    ingest_failures(
        ("Arden", 10),
        ("Arden", 11),
        ("Brae", 20),
        ("Brae", 21),
        ("Brae", 22),
        ("Corvo", 30),
        ("Corvo", 5000),
    )
    with rows_given_to(fetching, "failure_bursts", "response_id") as burst_inputs:
        ingest_failures(("Arden", 0), ("Corvo", 5001))
    assert burst_inputs == [[(0,), (10,), (11,), (5000,), (5001,)]]
    burst_sizes = collect_sorted(
        fetching.read_failure_bursts(store, min_failures=1), "country_name", "failures"
    )
    assert burst_sizes == [("Arden", 3), ("Brae", 3), ("Corvo", 1), ("Corvo", 2)]
