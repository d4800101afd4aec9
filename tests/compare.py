"""Test helpers for comparing results, inspecting query plans and injecting failures."""

import math
from contextlib import contextmanager
from fractions import Fraction
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from skyledger.schemas import TABLES
from skyledger.sources.inputs import table_path
from skyledger.sources.table import Table


def collect_sorted(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(value):
        if value is None or value != value:
            return (value is None, True, 0)
        return (False, False, round(value, 6) if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(df, expected):
    """Assert that rows match in any order, comparing doubles within a tolerance and everything else exactly."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            got != got and wanted != wanted
        )
    return got == wanted


def round_half_away_from_zero(value):
    """Round a fraction to two decimal places, with ties rounded away from zero."""
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def get_reference_sql(job):
    """Return the reference SQL for a job's expected result, or ``None`` if it has none."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def assert_matches_sql(df, data_dir, sql):
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stop_before_publishing(spec):
    """Inject a failure after a table's files are staged but before they are published, and expect it to be raised."""
    original_publish = Table.publish

    def publish_or_fail(table, pending):
        if table.spec is spec and pending is not None:
            raise RuntimeError("stopped by the test")
        original_publish(table, pending)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "publish", publish_or_fail)
        yield


def list_data_files(table, partition="*"):
    """Return the data files visible to a table's readers. A write replaces the files of the partitions it affects."""
    return set(Path(table.path).glob(f"part={partition}/*.parquet"))


def create_isolated_session(spark):
    """Create a session with its own database, so that catalog names do not collide across tests."""
    session = spark.newSession()
    database = f"test_{uuid4().hex}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session


@contextmanager
def rows_given_to(module, function, *columns):
    """Spy on ``function`` and yield a list of the distinct values of ``columns`` in each call's input DataFrame."""
    original, calls = getattr(module, function), []

    def spy(df):
        calls.append(collect_sorted(df.select(*columns).distinct()))
        return original(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, function, spy)
        yield calls


@contextmanager
def written_plans():
    """Yield a list that records the column set and physical plan of each Parquet write in the block."""
    original, writes = DataFrameWriter.parquet, []

    def spy(writer, *args, **kwargs):
        writes.append((set(writer._df.columns), get_physical_plan(writer._df)))
        original(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy)
        yield writes
