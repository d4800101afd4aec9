import json
import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import exact
from skyledger.functions.dates import validate_lookback, date_from_text, lookback_window
from skyledger.functions.json_text import (
    is_json_object,
    json_array_elements,
    json_array_records,
)
from skyledger.functions.numbers import (
    finite_from_text,
    seconds_to_hours,
    whole_from_text,
)
from skyledger.operators.keyed import count_distinct
from tests.compare import round_half_away_from_zero, collect_sorted
from tests.rows import INF


def apply_column_function(spark, function, values, data_type="string"):
    indexed_df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in collect_sorted(
            indexed_df.select("position", function(col("value")))
        )
    ]


def test_seconds_to_hours_matches_python_rounding(spark):
    seconds = [
        *map(float, range(-4000, 86401)),
        0.018,
        17.999999,
        1e15,
        1e300,
        INF,
        -INF,
    ]
    assert apply_column_function(spark, seconds_to_hours, seconds, "double") == [
        round(value / 3600, 2) for value in seconds
    ]


def test_finite_from_text_parses_only_finite_decimals(spark):
    valid = {"7": 7.0, " -1.25 ": -1.25, "+.5": 0.5, "3.": 3.0, "2E-2": 0.02}
    invalid = [
        None,
        "",
        "-",
        "1d",
        "2f",
        "0x1p3",
        "1_000",
        "1,5",
        "1\n",
        "NaN",
        "Infinity",
        "1e999",
        "٣",
    ]
    assert apply_column_function(spark, finite_from_text, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_whole_from_text_truncates_and_preserves_int64_precision(spark):
    cases = {
        "7.9": 7,
        "-7.9": -7,
        " 1e3 ": 1000,
        "1e-999999999": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e999999999": None,
        "many": None,
    }
    assert apply_column_function(spark, whole_from_text, list(cases)) == list(
        cases.values()
    )


def test_date_from_text_parses_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "2025-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "2024/02/29",
    ]
    assert apply_column_function(spark, date_from_text, ["2024-02-29", *invalid]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid)


def test_lookback_window_lags_five_days(spark):
    window_df = spark.range(1).select(*lookback_window(lit(date(2026, 2, 4)), 30))
    assert collect_sorted(window_df) == [(date(2026, 1, 1), date(2026, 1, 30))]
    with pytest.raises(ValueError):
        validate_lookback(0)


def test_json_validation_matches_python_parser(spark):
    # Fuzz with randomly corrupted synthetic payloads.
    rng = random.Random(3)
    texts = [
        '{"a": -INF}',
        "[+INF]",
        "﻿{}",
        '{"INF": 1}',
        "[1,]",
        '{"a": "x\ty"}',
        "[01]",
        "{} // note",
    ]
    texts += ["[+Infinity]", '["\\\\", -INF]', "[-INF5]"]
    seeds = [
        '{"a": [1.5, NaN, -Infinity, null], "b": {"c": "d\\n"}}',
        '[{"a": [true]}, "x", 2e3, []]',
        "{}",
        "[]",
    ]
    for seed in [*seeds, '[{"INF": "-INF \\" +Inf"}, "{\\"a\\": 1}", {}]']:
        texts += [seed[:end] for end in range(len(seed) + 1)]
        for _ in range(1500):
            offset = rng.randrange(len(seed) + 1)
            noise = "".join(rng.choices("{}[],:\"' \n1x\\", k=rng.randrange(4)))
            texts.append(seed[:offset] + noise + seed[offset + rng.randrange(3) :])

    def get_json_type(text):
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    for expected, predicate in (
        (dict, is_json_object),
        (list, lambda text: json_array_elements(text).isNotNull()),
    ):
        results = apply_column_function(spark, predicate, texts)
        assert [
            text
            for text, is_valid in zip(texts, results)
            if is_valid != (get_json_type(text) is expected)
        ] == []

    json_arrays = [text for text in texts if get_json_type(text) is list]
    for text, records in zip(
        json_arrays, apply_column_function(spark, json_array_records, json_arrays)
    ):
        expected = [
            value for value in json.loads(text) if value and isinstance(value, dict)
        ]
        assert (
            list(
                filter(
                    None,
                    (
                        json.loads(record)
                        for record in records
                        if record and get_json_type(record) is dict
                    ),
                )
            )
            == expected
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_and_mean_match_rational_arithmetic(spark, partitions):
    rng = random.Random(5)
    groups = [
        [
            Fraction(rng.randrange(-bound, bound), 1000)
            for _ in range(rng.randrange(1, 9))
        ]
        for bound in (10, 10**4, 10**12)
        for _ in range(300)
    ]
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    aggregated_df = (
        spark.createDataFrame(rows, "key int, value double")
        .repartition(partitions)
        .groupBy("key")
        .agg(exact.sum_state("value").alias("tallied"))
    )
    expected = [
        (
            key,
            round_half_away_from_zero(sum(v)),
            round_half_away_from_zero(sum(v) / len(v)),
        )
        for key, v in enumerate(groups)
    ]
    assert (
        collect_sorted(
            aggregated_df.select("key", exact.total("tallied"), exact.mean("tallied"))
        )
        == expected
    )


def test_merged_sum_states_stay_exact_over_trillions_of_readings(spark):
    state_expr = "struct(2e12 AS whole, 5000L AS millionths, 1000000000000 AS terms, 1L AS days) AS t"
    states_df = spark.range(3).selectExpr(state_expr)
    assert collect_sorted(
        states_df.agg(exact.merge("t")).select(exact.total("t"), exact.mean("t"))
    ) == [(6000000000000.02, 2.0)]


def test_exact_mean_handles_infinite_large_and_null_values(spark):
    groups = [[INF, 1.0], [-INF, 1.0], [INF, -INF], [None], [1e300, 1e300], [-0.001]]
    df = spark.createDataFrame(
        [(key, v) for key, values in enumerate(groups) for v in values],
        "key int, v double",
    )
    means = collect_sorted(
        df.groupBy("key")
        .agg(exact.sum_state("v").alias("t"))
        .select("key", exact.mean("t"))
    )
    assert [mean for _, mean in means] == [
        INF,
        -INF,
        None,
        None,
        pytest.approx(1e300),
        0.0,
    ]
    assert math.copysign(1, means[-1][1]) == 1


def test_bitset_count_distinct_supports_full_int64_range(spark):
    numbers = [*range(-70, 70), *range(60, 130), 2**63 - 1, -(2**63), 2**40, 2**40]
    df = spark.createDataFrame(
        [("a", number) for number in numbers], "key string, number bigint"
    )
    assert collect_sorted(count_distinct(df, ["key"], col("number"), "n")) == [
        ("a", len(set(numbers)))
    ]
