from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from skyledger.runtime import files, scratch
from skyledger.sources.store import COUNTRIES, DAILY_WEATHER, RAW_WEATHER, Store
from tests.compare import list_data_files, collect_sorted
from tests.rows import country, day, weather, write_data_dir

JANUARY, FEBRUARY = "2026-01-01", "2026-02-01"


@pytest.fixture
def facts(store):
    return store.table(DAILY_WEATHER)


@pytest.fixture
def batch(frame):
    def make_batch(source_id, max_temps_by_day):
        weather_df = frame(
            "daily_weather",
            [
                weather("Arden", day_number, max_temp)
                for day_number, max_temp in max_temps_by_day.items()
            ],
        )
        return weather_df.withColumn("source_id", lit(source_id))

    return make_batch


def collect_max_temperatures_by_day(df):
    return {
        (date - day(0)).days: max_temp
        for date, max_temp in collect_sorted(df, "date", "temperature_max_c")
    }


def inject_failure(df):
    return df.withColumn("loaded_at", raise_error(lit("stopped")).cast("timestamp_ntz"))


def test_upsert_keeps_whole_row_from_latest_source_regardless_of_arrival_order(
    spark, facts, batch
):
    for source_id, max_temps_by_day in [
        (2, {1: 2.0, 2: 2.0}),
        (3, {2: None, 40: 3.0}),
        (1, {1: 1.0, 2: 1.0, 3: 1.0}),
    ]:
        facts.upsert(batch(source_id, max_temps_by_day))
    for df in (facts.read(), spark.read.parquet(facts.path)):
        assert (
            collect_max_temperatures_by_day(df) == {1: 2.0, 2: None, 3: 1.0, 40: 3.0}
            and df.count() == 4
        )
    assert collect_max_temperatures_by_day(facts.read([FEBRUARY])) == {40: 3.0}
    assert pq.read_table(facts.path).num_rows == 4


def test_forced_upsert_replaces_newer_rows(store, batch):
    store.upsert({DAILY_WEATHER: batch(2, {1: 2.0, 2: 2.0})})
    store.upsert({DAILY_WEATHER: batch(1, {1: 1.0})}, force=True)
    assert collect_max_temperatures_by_day(store.read(DAILY_WEATHER)) == {
        1: 1.0,
        2: 2.0,
    }


def test_unshuffled_write_replaces_only_rows_with_matching_keys(facts, batch):
    facts.upsert(batch(2, {1: 2.0, 2: 2.0, 40: 2.0}))
    february_files = list_data_files(facts, FEBRUARY)
    for batches in (
        [batch(1, {1: 1.0}), batch(1, {3: 1.0, 70: 1.0})],
        [batch(1, {})],
        [],
    ):
        facts.publish(facts.write_unshuffled(batches))
        assert (
            collect_max_temperatures_by_day(facts.read())
            == {1: 1.0, 2: 2.0, 3: 1.0, 40: 2.0, 70: 1.0}
            and facts.read().count() == 5
        )
    assert list_data_files(facts, FEBRUARY) == february_files


def test_upsert_rewrites_only_affected_partitions_and_archives_replaced_files(
    facts, batch
):
    facts.upsert(batch(1, {1: 1.0, 40: 1.0}))
    january_files = list_data_files(facts, JANUARY)
    february_files = list_data_files(facts, FEBRUARY)
    facts.upsert(batch(2, {}))
    assert list_data_files(facts) == january_files | february_files
    facts.upsert(batch(2, {40: 2.0}))
    assert (
        list_data_files(facts, JANUARY) == january_files
        and not list_data_files(facts) & february_files
    )
    assert {file.name for file in Path(facts.path, "_replaced").rglob("*.parquet")} == {
        file.name for file in february_files
    }


@pytest.mark.parametrize("renames", range(7))
def test_publish_is_atomic_when_interrupted_after_any_rename(
    spark, facts, batch, monkeypatch, renames
):
    facts.upsert(batch(1, {1: 1.0, 2: 1.0, 40: 1.0}))
    allowed_renames = iter([files.rename] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "rename", lambda *args: next(allowed_renames)(*args))
        facts.upsert(batch(2, {1: 2.0, 40: 2.0}))
    expected = {1: 2.0, 2: 1.0, 40: 2.0} if renames else {1: 1.0, 2: 1.0, 40: 1.0}
    assert collect_max_temperatures_by_day(facts.read()) == expected
    facts.upsert(batch(3, {70: 3.0}))
    assert collect_max_temperatures_by_day(
        spark.read.parquet(facts.path)
    ) == expected | {70: 3.0}


def test_empty_table_is_readable_as_parquet(spark, facts, batch):
    facts.settle()
    assert spark.read.parquet(facts.path).isEmpty()
    facts.replace(batch(1, {1: 1.0, 40: 1.0}))
    facts.replace(batch(1, {}), [JANUARY])
    assert collect_max_temperatures_by_day(spark.read.parquet(facts.path)) == {40: 1.0}
    facts.replace(batch(1, {}))
    assert spark.read.parquet(facts.path).isEmpty()


def test_first_write_copies_source_data_without_modifying_it(spark, tmp_path, batch):
    source_dir = write_data_dir(
        tmp_path / "origin",
        daily_weather=[weather("Arden", n, 0.0) for n in (1, 2, 40, 41, 70)],
    )
    original_contents = {file: file.read_bytes() for file in Path(source_dir).iterdir()}
    cloned_store = Store(spark, tmp_path / "copy").create(copy_of=source_dir)
    cloned_store.upsert({DAILY_WEATHER: batch(1, {1: 1.0})})
    cloned_store.upsert({DAILY_WEATHER: batch(1, {40: 1.0})})
    reopened_store = Store(spark, cloned_store.location).create()
    assert collect_max_temperatures_by_day(reopened_store.read(DAILY_WEATHER)) == {
        1: 1.0,
        2: 0.0,
        40: 1.0,
        41: 0.0,
        70: 0.0,
    }
    assert spark.read.parquet(reopened_store.table(DAILY_WEATHER).path).count() == 5
    assert {
        file: file.read_bytes() for file in Path(source_dir).iterdir()
    } == original_contents


def test_failed_write_preserves_existing_rows_and_skips_publishing_later_tables(
    store, frame, batch
):
    store.upsert({DAILY_WEATHER: batch(1, {1: 1.0})})
    countries_df = frame("countries", [country("Arden")])
    with pytest.raises(PySparkException, match="stopped"):
        store.upsert(
            {
                RAW_WEATHER: countries_df,
                COUNTRIES: inject_failure(countries_df),
                DAILY_WEATHER: batch(2, {1: 2.0}),
            }
        )
    assert (store.read(RAW_WEATHER).count(), store.read(COUNTRIES).count()) == (1, 0)
    assert collect_max_temperatures_by_day(store.read(DAILY_WEATHER)) == {1: 1.0}


def test_publish_raises_on_concurrent_write_conflict(spark, store, facts, batch):
    stale_write = facts.write_merged(batch(1, {1: 1.0}))
    Store.open(spark, store.location).upsert({DAILY_WEATHER: batch(2, {2: 2.0})})
    with pytest.raises(FileExistsError):
        facts.publish(stale_write)
    assert collect_max_temperatures_by_day(facts.read()) == {2: 2.0}


def test_missing_source_or_store_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path / "store").create(copy_of=tmp_path / "nothing")
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tmp_path / "store")


def test_staging_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    original_entries = set(shared_folder.iterdir())
    with scratch.staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        assert len(set(shared_folder.iterdir()) - original_entries) == 1
    assert set(shared_folder.iterdir()) == original_entries


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(cluster_session)
