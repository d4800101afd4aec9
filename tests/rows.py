"""Factories for test input rows, with defaults for fields a test does not specify."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import READINGS, TABLES

NAN, INF = float("nan"), float("inf")


def day(day_number):
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=day_number)


def at(seconds=0):
    """Return a timestamp offset from 02:00 on day 35, chosen so that a default run requests days 1 to 30."""
    return datetime(2026, 2, 4, 2) + timedelta(seconds=seconds)


def run(run_id=1, second=0, lookback_days=None):
    return {"run_id": run_id, "started_at": at(second), "lookback_days": lookback_days}


def country(name, latitude=1.5, longitude=2.5, **changes):
    defaults = {
        "capital_city": f"{name} Town",
        "population": 1000,
        "area_km2": 10.0,
        "loaded_at": at(),
    }
    return (
        {"country_name": name, "latitude": latitude, "longitude": longitude}
        | defaults
        | changes
    )


def weather(name, day_number, *readings, **changes):
    return {
        "country_name": name,
        "date": day(day_number),
        "loaded_at": at(),
        **dict(zip(READINGS, readings)),
    } | changes


def make_staged_row(row, row_id, second=0, run_id=1):
    return row | {"row_id": row_id, "run_id": run_id, "staged_at": at(second)}


def record(common="Arden", /, without=(), **changes):
    defaults = {
        "name": {"common": common},
        "capital": [f"{common} Town"],
        "capitalInfo": {"latlng": [1.5, 2.5]},
        "population": 1000,
        "area": 10.0,
    }
    return {
        key: value for key, value in (defaults | changes).items() if key not in without
    }


def make_max_temperature_payload(temperature_by_day):
    """Build a weather payload with only the maximum temperature series."""
    return {
        "daily": {
            "time": [str(day(day_number)) for day_number in temperature_by_day],
            "temperature_2m_max": list(temperature_by_day.values()),
        }
    }


def _make_response(response_id, body, second, changes):
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "run_id": 1,
        "attempt": 1,
        "http_status": 200,
        "payload": payload,
        "received_at": at(second),
    }
    return {"response_id": response_id} | defaults | changes


def make_country_response(response_id, body, second=0, **changes):
    return {"region_name": "north"} | _make_response(response_id, body, second, changes)


def make_weather_response(response_id, name, body, second=0, **changes):
    request_params = {
        "country_name": name,
        "latitude": 1.5,
        "longitude": 2.5,
        "start_date": day(1),
        "end_date": day(30),
    }
    return (
        request_params
        | {"request_id": response_id}
        | _make_response(response_id, body, second, changes)
    )


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def frame(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_data_dir(data_dir, **tables):
    """Write every table to `data_dir` as Parquet and return the path. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
