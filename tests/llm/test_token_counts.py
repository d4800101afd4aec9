import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from skyledger.llm.bpe import BpeTokenizer
from skyledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from tests.compare import collect_sorted
from tests.llm.corpus import documents, table, add_conflicting_columns

LENGTHS = sorted(
    [
        *random.Random(1).choices(range(3, 40), k=95),
        65_535,
        65_536,
        65_536,
        70_000,
        10**7,
    ]
)


@pytest.fixture(scope="module")
def histogram(spark):
    return with_suffix_sums(
        table(spark, "n_tokens long, n_docs long", Counter(LENGTHS).items())
    )


def test_suffix_sums_match_brute_force(histogram):
    for row in histogram.collect():
        assert row.docs_at_least == sum(length >= row.n_tokens for length in LENGTHS)
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in LENGTHS
        )
        assert row.quantile == sum(length <= row.n_tokens for length in LENGTHS) / len(
            LENGTHS
        )
        assert (row.total_docs, row.total_tokens) == (len(LENGTHS), sum(LENGTHS))


def test_truncated_totals_returns_one_row_per_context_limit(histogram):
    limits = [*range(45), 65_535, 65_536, 65_537, 200_000, 10**7, 2**62]
    retained_token_counts = [
        sum(min(length, limit) for length in LENGTHS) for limit in limits
    ]
    truncated_doc_counts = [
        sum(length > limit for length in LENGTHS) for limit in limits
    ]
    expected = [
        (limit, n_tokens, sum(LENGTHS) - n_tokens, n_docs)
        for limit, n_tokens, n_docs in zip(
            limits, retained_token_counts, truncated_doc_counts
        )
    ]
    assert collect_sorted(truncated_totals(histogram, limits)) == expected


def test_quantiles_use_nearest_rank(histogram):
    expected = [
        (n / 100, LENGTHS[max(math.ceil(Fraction(n, 100) * len(LENGTHS)), 1) - 1])
        for n in range(101)
    ]
    assert (
        collect_sorted(
            length_quantiles(histogram, [quantile for quantile, _ in expected])
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    tokenizer = BpeTokenizer()
    rows = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (3, "two words"),
        (None, "a b"),
        (4, "word " * 300_000),
    ]
    result_df = length_histogram(
        add_conflicting_columns(documents(spark, rows)), tokenizer
    )
    assert collect_sorted(result_df, "n_tokens", "n_docs", "truncated_tokens") == [
        (0, 2, 0),
        (2, 3, 8),
        (300_000, 1, 300_006),
    ]
    assert length_histogram(documents(spark, []), tokenizer).isEmpty()
