import pytest

from skyledger.cli import main
from skyledger.operators.requests import run_windows
from tests.compare import collect_sorted
from tests.rows import (
    country,
    make_country_response,
    day,
    make_max_temperature_payload,
    record,
    run,
    weather,
    make_weather_response,
    write_data_dir,
)


def test_cli_commands_end_to_end(spark, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "answer")
    data_dir = write_data_dir(
        tmp_path / "data",
        countries=[country("Brae")],
        daily_weather=[weather("Brae", 1, 7.0, -7.0)],
        load_runs=[run()],
        country_responses=[make_country_response(1, [record("Arden")])],
        weather_responses=[
            make_weather_response(
                1, "Arden", make_max_temperature_payload({28: 1.0, 29: 2.0, 30: 3.0})
            )
        ],
    )
    main(["adopt", store_dir, data_dir])
    main(["load", store_dir, data_dir, "--days", "2"])
    main(
        [
            "sql",
            store_dir,
            "SELECT country_name, days_observed FROM v_30day_summary",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_dir)) == [("Arden", 2), ("Brae", 1)]

    for command, expected_output in [
        (["verify", store_dir], "3 rows"),
        (["rebuild", store_dir], "4 rows"),
        (["schedule", store_dir, data_dir], "countries_missing"),
        (["summary", store_dir, "Arden"], "Arden Town"),
        (["replay", store_dir], "outcome"),
        (["curate", store_dir], ""),
        (["publish", store_dir], "v_30day_summary"),
        (["schema", store_dir], "v_most_rainfall (country_name string,"),
        (["job", "coldest_days", data_dir], "-7.0"),
    ]:
        capsys.readouterr()
        main(command)
        assert expected_output in capsys.readouterr().out


def test_resumed_fetch_uses_original_date_window(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(
        "skyledger.cli.fetch_and_load", lambda *args: calls.append(args)
    )
    feb_4_epoch_seconds = 1_770_163_200
    main(["fetch", str(tmp_path), "--days", "3", "--run-id", str(feb_4_epoch_seconds)])
    ((_, runs_df, regions_df),) = calls
    assert collect_sorted(run_windows(runs_df)) == [
        (feb_4_epoch_seconds, day(28), day(30))
    ]
    assert collect_sorted(regions_df) == [("europe",)]


def test_rejects_lookback_below_one_day():
    with pytest.raises(SystemExit):
        main(["fetch", "anywhere", "--days", "0"])
