"""Test physical plan properties that affect performance on a large cluster."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from skyledger.loads.batches import validate_and_deduplicate_weather
from skyledger.loads.responses import FETCH_OUTCOMES
from skyledger.operators.countries import flag_known_countries
from skyledger.operators.keyed import join_aggregate, latest_per_key
from skyledger.operators.series import clean_and_interpolate
from skyledger.plans.catalog import JOBS
from skyledger.sources.inputs import read_table
from skyledger.sources.store import DAILY_WEATHER, Store
from tests.compare import list_data_files, get_physical_plan, settings, collect_sorted

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
SIMULATED_LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(spark, sample_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        yield lambda name: get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.fixture
def skewed(spark):
    skewed_key = when(col("id") % 2 == 0, "Hot").otherwise(
        (col("id") % 1000).cast("string")
    )
    return spark.range(0, 100_000, 1, 8).select(
        skewed_key.alias("country_name"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("country_summary_lookup", "EqualTo(country_name,"),
        ("lookback_summary", "GreaterThanOrEqual(date,"),
        ("rainfall_ranking", "IsNotNull(precipitation_mm)"),
    ],
)
def test_filters_are_pushed_down_to_fact_table_scan(plan, name, pushed):
    assert pushed in re.search(r"daily_weather.*PushedFilters: (.*)", plan(name))[1]


def test_month_read_of_copied_table_pushes_date_range_to_source(spark, sample_dir):
    december_df = (
        Store(spark)
        .create(copy_of=sample_dir)
        .table(DAILY_WEATHER)
        .read(["2025-12-01"])
    )
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        assert (
            "GreaterThanOrEqual(date,2025-12-01), LessThan(date,2026-01-01)"
            in get_physical_plan(december_df)
        )


def test_top_n_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan("sunniest_capitals")
    assert "struct<country_name:string,sunshine_hours:double>" in plan_text
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "rolling_30day_summary",
        "temperature_anomalies",
        "dry_spells",
        "heat_waves",
        "gap_interpolation",
        "weather_flatten",
    ],
)
def test_job_shuffles_once(plan, name):
    assert plan(name).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "parses"), [("weather_flatten", 3), ("countries_flatten", 3)]
)
def test_optimizer_does_not_duplicate_json_parsing(plan, name, parses):
    assert plan(name).count("from_json") == parses


@pytest.mark.parametrize("name", ["preview_boards", "nearest_capitals"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_latest_per_key_partially_aggregates_before_shuffle(skewed):
    _, pre_shuffle_plan = get_physical_plan(
        latest_per_key(skewed, ["country_name"], ["value"])
    ).split("Exchange")
    assert "partial_max(" in pre_shuffle_plan


def test_skewed_joins_are_split_when_broadcast_is_disabled(spark, skewed):
    countries_df = spark.range(1000).select(
        col("id").cast("string").alias("country_name")
    )
    counts_df = skewed.groupBy("country_name").count()
    with settings(spark, SIMULATED_LARGE_DATA_CONF):
        for joined_df in (
            flag_known_countries(skewed, countries_df),
            join_aggregate(skewed, counts_df, ["country_name"]),
        ):
            assert len(joined_df.toArrow()) == 100_000
            assert "skew=true" in get_physical_plan(joined_df)


def test_weather_batches_are_scanned_and_shuffled_once(spark, sample_dir):
    store = Store(spark).create(copy_of=sample_dir)
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan_text = get_physical_plan(
            validate_and_deduplicate_weather(
                store, read_table(spark, sample_dir, "weather_batches")
            )
        )
    assert (
        plan_text.count("weather_batches.parquet")
        == plan_text.count("Exchange hashpartitioning")
        == 1
    )


def test_upsert_shuffles_and_sorts_existing_rows_once(spark, sample_dir):
    fact_table = Store(spark).create(copy_of=sample_dir).table(DAILY_WEATHER)
    plan_text = get_physical_plan(
        fact_table.merged(
            fact_table.read(), fact_table.read(), parts=24, force=True, distinct=True
        )
    )
    assert (
        plan_text.count("Exchange")
        == plan_text.count("Sort [")
        == plan_text.count("Sort [part#")
        == 1
    )


def test_rebuild_uses_country_name_as_only_join_key(plan):
    join_keys = re.findall(r"Join \[(.*?)\]", plan("rebuild_from_raw"))
    assert join_keys and all(
        re.fullmatch(r"country_name#\d+", keys) for keys in join_keys
    )


def test_clean_and_interpolate_shuffles_once(spark, sample_dir):
    assert (
        get_physical_plan(
            clean_and_interpolate(read_table(spark, sample_dir, "daily_weather"))
        ).count("Exchange")
        == 1
    )


def test_clean_and_interpolate_sorts_once(spark, sample_dir):
    assert (
        get_physical_plan(
            clean_and_interpolate(read_table(spark, sample_dir, "daily_weather"))
        ).count("Sort [")
        == 1
    )


def test_single_partition_upsert_is_distributed_across_tasks(spark, store):
    outcomes_table = store.table(FETCH_OUTCOMES)
    updates_df = spark.range(1000).select(
        lit(1).alias("run_id"), col("id").cast("string").alias("country_name")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merged_df = outcomes_table.merged(
            outcomes_table.read(), updates_df, parts=1, force=False, distinct=False
        )
        assert (
            max(
                count
                for _, count in collect_sorted(
                    merged_df.groupBy(spark_partition_id()).count()
                )
            )
            < 400
        )


def test_skewed_month_upsert_is_distributed_across_tasks(spark, store):
    fact_table = store.table(DAILY_WEATHER)
    updates_df = spark.range(1000).selectExpr(
        "string(id) country_name", "add_months('2024-01-01', int(least(id, 24))) date"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fact_table.upsert(updates_df, distinct=True)
    row_counts = [
        pq.read_metadata(file).num_rows for file in list_data_files(fact_table)
    ]
    assert sum(row_counts) == 1000 and max(row_counts) < 400
