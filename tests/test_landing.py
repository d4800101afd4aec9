import json

from skyledger.loads import landed
from skyledger.operators.responses import as_successful_responses
from skyledger.operators.weather import nullify_non_finite, valid_weather_entries
from skyledger.plans.ingest import weather_payload_export
from skyledger.schemas import WEATHER_DAY
from skyledger.sources import landing
from skyledger.sources.inputs import read_table
from tests.compare import rows_given_to, stop_before_publishing, collect_sorted
from tests.rows import (
    make_country_response,
    make_max_temperature_payload,
    record,
    make_weather_response,
)


def test_country_lists_land_byte_for_byte_and_appear_in_manifest(
    store, frame, tmp_path
):
    landing_dir = tmp_path / "landed lists"
    indented_json = (
        json.dumps([record("Жар"), record(capital=[])], indent=2, ensure_ascii=False)
        + "\r\n"
    )
    responses_df = frame(
        "country_responses",
        [
            make_country_response(i, body)
            for i, body in enumerate([indented_json, "[", [], ""])
        ]
        * 2,
    )
    for _ in range(2):
        assert landing.land_country_lists(responses_df, str(landing_dir)) == 3
        landed.ingest_country_files(store, str(landing_dir))
    assert (landing_dir / "run=1" / "0.json").read_bytes() == indented_json.encode()
    assert collect_sorted(store.read(landed.COUNTRY_MANIFEST)) == [
        (0, 1, len(indented_json.encode()), True, 2, 1),
        (1, 1, 1, False, None, None),
        (2, 1, 2, True, 0, 0),
    ]
    assert collect_sorted(store.read(landed.LANDED_COUNTRIES), "country_name") == [
        ("Жар",)
    ]


def test_json_lines_round_trip_preserves_all_values(
    spark, awkward_dir, frame, tmp_path
):
    edge_cases = [
        make_weather_response(
            10**15, "a\r\n \x00\\", "\r", second=0.000001, latitude=float("nan")
        )
    ]
    responses_df = read_table(spark, awkward_dir, "weather_responses").union(
        frame("weather_responses", edge_cases)
    )
    landing_dir = str(tmp_path / "lines")
    for _ in range(2):
        landing.land_weather_responses(responses_df, landing_dir)
    round_trip_df = landing.read_weather_responses(
        spark, landing_dir, landing.list_landed_runs(spark, landing_dir)
    )
    assert (
        round_trip_df.exceptAll(responses_df).isEmpty()
        and responses_df.exceptAll(round_trip_df).isEmpty()
    )


def test_run_folders_are_ingested_exactly_once_after_interruption(
    store, frame, tmp_path
):
    landing_dir = str(tmp_path / "lines")

    def land_run(run_id):
        response = make_weather_response(
            run_id,
            "Arden",
            make_max_temperature_payload({1: 1.0, 2: 2.0}),
            run_id=run_id,
        )
        landing.land_weather_responses(
            frame("weather_responses", [response] * 3), landing_dir
        )

    land_run(1)
    assert landed.ingest_weather_folders(store, landing_dir) == [1]
    land_run(2)
    with stop_before_publishing(landed.WEATHER_MANIFEST):
        landed.ingest_weather_folders(store, landing_dir)
    assert landed.ingest_weather_folders(store, landing_dir) == [2]
    assert landed.ingest_weather_folders(store, landing_dir) == []
    assert store.read(landed.LANDED_WEATHER).count() == 4
    assert (
        collect_sorted(
            store.read(landed.WEATHER_MANIFEST), "lines", "responses", "day_rows"
        )
        == [(3, 1, 2)] * 2
    )


def test_archive_export_is_complete_and_idempotent(spark, sample_dir, tmp_path):
    for _ in range(2):
        documents_df = weather_payload_export(spark, sample_dir, tmp_path)
    stored_df = nullify_non_finite(read_table(spark, sample_dir, "daily_weather"))
    assert collect_sorted(
        valid_weather_entries(as_successful_responses(documents_df)), *WEATHER_DAY.names
    ) == collect_sorted(stored_df, *WEATHER_DAY.names)
    month_partitions = {
        f"month={month}" for (month,) in collect_sorted(documents_df, "month")
    }
    assert {
        path.name for path in (tmp_path / "weather_archive").glob("month=*")
    } == month_partitions
    assert (
        sum(days for (days,) in collect_sorted(documents_df, "days"))
        == stored_df.count()
    )


def test_only_run_folders_with_new_files_are_reprocessed(store, frame, tmp_path):
    def land_and_ingest(*run_ids):
        responses = [
            make_country_response(response_id, [record()], run_id=run_id)
            for response_id, run_id in enumerate(run_ids)
        ]
        landing.land_country_lists(
            frame("country_responses", responses), str(tmp_path / "lists")
        )
        landed.ingest_country_files(store, str(tmp_path / "lists"))

    with rows_given_to(landed, "accepted_countries", "run_id") as processed_runs:
        for run_ids in [(1, 2), (1, 2), (1, 2, 2)]:
            land_and_ingest(*run_ids)
    assert (
        processed_runs == [[(1,), (2,)], [(2,)]]
        and store.read(landed.LANDED_COUNTRIES).count() == 3
    )
