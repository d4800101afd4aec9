import json
from dataclasses import replace

import pytest

from skyledger.functions.dates import utc_now
from skyledger.loads import batches, monthly, quarantine, rebuild, schedule
from skyledger.loads.full import LoadInputs, build_raw_changes, run_load
from skyledger.loads.publishing import publish, run_sql
from skyledger.loads.responses import (
    FETCH_OUTCOMES,
    REJECTED_COUNTRIES,
    REJECTED_WEATHER,
)
from skyledger.loads.schedule import RUN_LOG, load_pending_runs
from skyledger.operators.changes import raw_clean_reconcile
from skyledger.plans.loading import rebuild_from_raw
from skyledger.runtime.scratch import staging
from skyledger.sources.store import (
    COUNTRIES,
    DAILY_WEATHER,
    MAIN_TABLES,
    RAW_COUNTRIES,
    RAW_WEATHER,
    Store,
)
from tests.compare import (
    list_data_files,
    create_isolated_session,
    rows_given_to,
    stop_before_publishing,
    collect_sorted,
)
from tests.rows import (
    INF,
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

LAST_PAYLOAD = ' {"daily": {"time": ["2026-01-30", "2026-01-31", "soon"],\n "temperature_2m_max": [null, 8.00]}} '


@pytest.fixture(scope="module")
def inputs(frame):
    country_responses = [
        make_country_response(
            1, [record("Arden"), record("Brae"), record("Corvo", capital=[])]
        ),
        make_country_response(
            2, [record("Arden", population=5)], second=86400, run_id=2
        ),
        make_country_response(3, [record("Stray")], second=99999, run_id=7),
    ]
    weather_responses = [
        make_weather_response(
            1, "Arden", make_max_temperature_payload({0: 1.0, 1: 2.0, 30: 3.0})
        ),
        make_weather_response(2, "Brae", None, http_status=503),
        make_weather_response(3, "Corvo", make_max_temperature_payload({1: 4.0})),
        make_weather_response(4, "Arden", LAST_PAYLOAD, second=86400, run_id=2),
    ]
    runs_df = frame("load_runs", [run(2, 86400), run(1), run(3, 3600)])
    return LoadInputs(
        runs_df,
        frame("country_responses", country_responses),
        frame("weather_responses", weather_responses * 2),
    )


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory, inputs):
    store = Store(spark, tmp_path_factory.mktemp("unbroken"))
    return store, run_load(store, inputs)


def collect_store_tables(store):
    tables = (*MAIN_TABLES, REJECTED_COUNTRIES, REJECTED_WEATHER, FETCH_OUTCOMES)
    return {
        spec.name: collect_sorted(store.read(spec).drop("loaded_at")) for spec in tables
    }


def test_load_preserves_raw_payloads_and_filters_days_to_run_window(unbroken):
    store, _ = unbroken
    assert collect_sorted(store.read(RAW_COUNTRIES), "source_id") == [(2,)]
    assert collect_sorted(store.read(RAW_WEATHER), "country_name", "payload")[0] == (
        "Arden",
        LAST_PAYLOAD,
    )
    assert collect_sorted(store.read(COUNTRIES), "country_name", "population") == [
        ("Arden", 5),
        ("Brae", 1000),
    ]
    facts = collect_sorted(
        store.read(DAILY_WEATHER), "date", "temperature_max_c", "run_id", "loaded_at"
    )
    assert [row[:3] for row in facts] == [
        (day(1), 2.0, 1),
        (day(30), None, 2),
        (day(31), 8.0, 2),
    ]
    assert all(0 <= (utc_now() - row[3]).total_seconds() < 600 for row in facts)


def test_raw_layer_merge_receives_only_latest_payloads(spark, inputs):
    with staging(spark) as stage:
        assert set(
            collect_sorted(build_raw_changes(inputs, stage)[RAW_WEATHER], "source_id")
        ) == {(3,), (4,)}


def test_load_reports_skipped_records_and_continues(unbroken):
    store, report = unbroken
    reasons = [
        "bad_date",
        "failed_fetch",
        "http_error",
        "no_capital",
        "outside_window",
        "unknown_country",
    ]
    assert report.skipped == dict.fromkeys(reasons, 1)
    assert collect_sorted(
        run_sql(store, "SELECT * FROM fetch_outcomes WHERE NOT served")
    ) == [(1, "Brae", False)]
    assert [check.check_name for check in report.checks if not check.passed] == [
        "All countries have weather data"
    ]
    assert not report.passed
    assert collect_sorted(
        run_sql(store, "SELECT days_observed FROM v_30day_summary")
    ) == [(3,)]


def test_default_lookback_applies_when_run_has_none(store, inputs):
    run_load(store, inputs, default_lookback=31)
    assert collect_sorted(store.read(DAILY_WEATHER), "date")[0] == (day(0),)


def test_retry_after_interruption_matches_uninterrupted_load(store, inputs, unbroken):
    for spec in (RAW_WEATHER, COUNTRIES, DAILY_WEATHER):
        with stop_before_publishing(spec):
            run_load(store, inputs)
        assert store.read(spec).isEmpty()
    for _ in range(2):
        run_load(store, inputs)
        assert collect_store_tables(store) == collect_store_tables(unbroken[0])


def test_scheduled_loads_resume_after_last_logged_run(store, inputs, unbroken):
    assert load_pending_runs(
        store, replace(inputs, runs=inputs.runs.filter("run_id = 1"))
    ) == [1]
    with stop_before_publishing(DAILY_WEATHER):
        load_pending_runs(store, inputs)
    assert load_pending_runs(store, inputs) == [2]
    assert load_pending_runs(store, inputs) == []
    assert collect_sorted(
        store.read(RUN_LOG), "run_id", "country_rows", "weather_rows"
    ) == [(1, 2, 2), (2, 2, 3), (3, 2, 2)]
    assert collect_store_tables(store) == collect_store_tables(unbroken[0])


def test_rebuild_reverts_edits_and_preserves_older_history(store, frame, inputs):
    run_load(store, inputs)
    edits = [
        make_staged_row(weather("Arden", day_number, -50.0), day_number, second=10**6)
        for day_number in (1, 31)
    ]
    batches.upsert_weather_batches(store, frame("weather_batches", edits))
    raw_files = list_data_files(store.table(RAW_WEATHER))
    rebuild.rebuild_clean_layer(store)
    assert collect_sorted(store.read(DAILY_WEATHER), "temperature_max_c") == [
        (-50.0,),
        (8.0,),
        (None,),
    ]
    assert list_data_files(store.table(RAW_WEATHER)) == raw_files
    assert collect_sorted(store.read(rebuild.REJECTED_RAW_WEATHER), "reason") == [
        ("bad_date",),
        ("unknown_country",),
    ]
    mismatches_df = raw_clean_reconcile(
        store.read(RAW_WEATHER), store.read(DAILY_WEATHER)
    )
    assert collect_sorted(mismatches_df, "country_name", "field") == [("Corvo", "row")]


def test_rebuild_flags_only_payload_days_across_sparse_dates(spark, tmp_path):
    fetched_days = [-21000, -20454, *range(1, 200, 3)]
    stored_days = [-21001, -20453, *range(1, 200), 900]
    data_dir = write_data_dir(
        tmp_path,
        countries=[country("Arden"), country("Brae")],
        raw_weather=[
            {
                "country_name": "Arden",
                "payload": json.dumps(
                    make_max_temperature_payload(dict.fromkeys(fetched_days, 1.0))
                ),
            }
        ],
        daily_weather=[
            weather(name, day_number)
            for name in ("Arden", "Brae")
            for day_number in stored_days
        ],
    )
    facts_df = rebuild_from_raw(spark, data_dir)
    assert collect_sorted(facts_df.filter("rebuilt"), "country_name", "date") == [
        ("Arden", day(day_number)) for day_number in fetched_days
    ]
    assert facts_df.filter("NOT rebuilt").count() == len(stored_days) + len(
        set(stored_days) - set(fetched_days)
    )


def test_invalid_batch_rows_are_quarantined_once_without_overwriting_data(store, frame):
    country_rows = [
        make_staged_row(country("Arden"), 1),
        make_staged_row(country("Arden", latitude=None), 2, second=9),
    ]
    weather_rows = [
        make_staged_row(weather("Arden", 1, 5.0), 1),
        make_staged_row(weather("arden", 1), 2),
        make_staged_row(weather(None, 1), 3),
    ]
    for _ in range(2):
        batches.upsert_country_batches(
            store, frame("country_batches", country_rows * 2)
        )
        batches.upsert_weather_batches(
            store, frame("weather_batches", weather_rows * 2)
        )
    assert collect_sorted(store.read(COUNTRIES), "latitude", "loaded_at") == [
        (1.5, at())
    ]
    assert collect_sorted(store.read(DAILY_WEATHER), "temperature_max_c") == [(5.0,)]
    assert collect_sorted(
        store.read(batches.INVALID_COUNTRY_ROWS), "row_id", "reason"
    ) == [(2, "null:latitude")]
    invalid_weather_df = store.read(batches.INVALID_WEATHER_ROWS)
    assert collect_sorted(invalid_weather_df, "row_id", "reason") == [
        (2, "unknown_country"),
        (3, "null_key"),
    ]


def test_monthly_summary_rewrites_only_affected_partitions(store, frame):
    existing_rows = [
        weather("Arden", 1, 4.0, 2.0),
        weather("Arden", 40, 4.0, 2.0),
        weather("Brae", 40, 1.0, 1.0),
    ]
    store.upsert(
        {
            COUNTRIES: frame("countries", [country("Arden")]),
            DAILY_WEATHER: frame("daily_weather", existing_rows),
        }
    )
    monthly.build_monthly_summary(store)
    summary_table = store.table(monthly.MONTHLY_SUMMARY)
    january_files = list_data_files(summary_table, "2026-01-01")
    for _ in range(2):
        monthly.upsert_and_refresh(
            store,
            frame(
                "weather_batches", [make_staged_row(weather("Arden", 41, 9.0, 5.0), 1)]
            ),
        )
        assert collect_sorted(
            summary_table.read(), "avg_temperature_c", "refreshed"
        ) == [(1.0, False), (3.0, False), (5.0, True)]
    assert list_data_files(summary_table, "2026-01-01") == january_files


def test_loaded_row_missing_from_raw_payloads_is_not_flagged_as_rebuilt(
    spark, store, inputs, empty_dir
):
    run_load(store, inputs)
    facts_df = rebuild_from_raw(spark, empty_dir, store.location)
    assert collect_sorted(facts_df, "date", "rebuilt") == [
        (day(1), False),
        (day(30), True),
        (day(31), True),
    ]


def test_scheduled_run_writes_and_counts_only_affected_months(store, frame, inputs):
    store.upsert(
        {DAILY_WEATHER: frame("daily_weather", [weather("Brae", -40, 1.0, 2.0)])}
    )
    november_files = list_data_files(store.table(DAILY_WEATHER))
    with rows_given_to(schedule, "count_facts", "date") as counted_dates:
        load_pending_runs(store, inputs)
    assert [len(dates) for dates in counted_dates] == [1, 2, 3] and (
        day(-40),
    ) not in counted_dates[1] + counted_dates[2]
    assert november_files < list_data_files(store.table(DAILY_WEATHER))
    assert collect_sorted(store.read(RUN_LOG))[1] == (2, 2, 4, 0, 1, 0, 0)


@pytest.mark.parametrize("temporary", [False, True])
def test_published_tables_and_views_reflect_subsequent_writes(
    spark, store, frame, inputs, temporary
):
    publisher = create_isolated_session(spark)
    publish(Store.open(publisher, store.location), temporary)
    reader = publisher if temporary else spark.newSession()
    reader.catalog.setCurrentDatabase(publisher.catalog.currentDatabase())
    query = "SELECT country_name, days_observed FROM v_30day_summary"
    assert collect_sorted(reader.sql(query)) == []
    load_pending_runs(store, inputs)
    assert collect_sorted(reader.sql(query)) == [("Arden", 3)]
    batches.upsert_weather_batches(
        store, frame("weather_batches", [make_staged_row(weather("Brae", 1), 1)])
    )
    assert collect_sorted(reader.sql(query)) == [("Arden", 3), ("Brae", 1)]
    assert reader.table("raw_weather").count() == 2


def test_batch_upsert_overwrites_loaded_row_regardless_of_timestamp(
    store, frame, inputs
):
    run_load(store, inputs)
    batches.upsert_weather_batches(
        store,
        frame(
            "weather_batches", [make_staged_row(weather("Arden", 1, 9.0), 1, -(10**6))]
        ),
    )
    assert collect_sorted(store.read(DAILY_WEATHER), "date", "temperature_max_c")[
        0
    ] == (day(1), 9.0)


def test_quarantine_replay_records_every_outcome_after_interruption(store, frame):
    readings = [("Arden", 1.0, 5), ("Arden", 2.0, 0), ("Brae", 3.0, 0), (None, 4.0, 0)]
    weather_rows = [
        make_staged_row(weather(name, 1, max_temp), row_id, second)
        for row_id, (name, max_temp, second) in enumerate(readings)
    ]
    batches.upsert_weather_batches(store, frame("weather_batches", weather_rows * 2))
    batches.upsert_country_batches(
        store, frame("country_batches", [make_staged_row(country("Arden"), 1)])
    )
    with stop_before_publishing(batches.INVALID_WEATHER_ROWS):
        quarantine.replay_quarantine(store)
    assert store.read(batches.INVALID_WEATHER_ROWS).count() == 4
    for _ in range(2):
        quarantine.replay_quarantine(store)
        assert collect_sorted(
            store.read(quarantine.REPLAY_OUTCOMES), "row_id", "outcome", "loaded_at"
        ) == [
            (0, "loaded", at(5)),
            (1, "superseded", at(5)),
            (2, "unknown_country", None),
            (3, "null_key", None),
        ]
        assert collect_sorted(store.read(DAILY_WEATHER), "temperature_max_c") == [
            (1.0,)
        ]
        assert collect_sorted(
            store.read(batches.INVALID_WEATHER_ROWS), "temperature_max_c"
        ) == [(3.0,), (4.0,)]


def test_weather_is_preserved_for_country_names_containing_infinity_tokens(
    store, frame
):
    name = "INFANTA ISLES +Infinity"
    country_responses = [
        make_country_response(
            1,
            [
                record(name, capital=["PORT -INFERNO"]),
                json.dumps(record("In a string")),
            ],
        )
    ]
    weather_responses = [
        make_weather_response(
            1,
            name,
            make_max_temperature_payload(
                {1: '"Infinity"', 2: -INF, 3: "Infinity", 4: "-INF"}
            ),
        )
    ]
    run_load(
        store,
        LoadInputs(
            frame("load_runs", [run()]),
            frame("country_responses", country_responses),
            frame("weather_responses", weather_responses),
        ),
    )
    assert collect_sorted(store.read(REJECTED_COUNTRIES), "country_name", "reason") == [
        ("Unknown", "no_capital")
    ]
    for _ in range(2):
        assert collect_sorted(
            store.read(COUNTRIES), "country_name", "capital_city"
        ) == [(name, "PORT -INFERNO")]
        weather_rows = collect_sorted(
            store.read(DAILY_WEATHER), "date", "temperature_max_c"
        )
        assert [max_temp for _, max_temp in weather_rows] == [None, -INF, INF, None]
        rebuild.rebuild_clean_layer(store)
