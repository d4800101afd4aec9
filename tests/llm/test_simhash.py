import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from skyledger.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprints,
    near_duplicate_groups,
    find_spanning_edges,
    within_chain_budgets,
)
from tests.compare import get_physical_plan, settings, collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    table,
    add_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_reference_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_close_pairs_brute_force(values, max_distance):
    bits = np.array(values, np.int64).view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def test_fingerprints_match_reference_implementation():
    texts = [
        "",
        " \n",
        "One",
        "ONE two",
        "a b c d",
        "ÉCOLE École x\x0by\x1cz",
        "a b c " * 9,
        generate_sentence(1, 40_000),
    ]
    actual = fingerprints(pa.array([text.encode() for text in texts]), 3)
    assert actual.to_pylist() == list(map(plain_fingerprint, texts))


def test_chain_filter_prunes_pairs_exceeding_prefix_distance_budget():
    segment_distances = [
        (0, 0, 3),
        (1, 1, 1),
        (0, 2, 1),
        (2, 0, 0),
        (1, 2, 0),
        (0, 3, 0),
    ]
    xor_masks = [
        sum(2**bits - 1 << 16 * segment for segment, bits in enumerate(row))
        for row in segment_distances
    ]
    assert within_chain_budgets(np.array(xor_masks), np.full(6, 16), 3).tolist() == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 5000), (3, 40), (0, 40), (1, 10), (5, 150)]
)
def test_spanning_edges_preserve_connected_components(spark, max_distance, bucket_size):
    rng = random.Random(max_distance)
    centres = [0] * 600 + [rng.getrandbits(64) for _ in range(150)] * 6
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(8)))
        for _ in centres
    )
    values = sorted(
        {to_signed_int64(centre ^ mask) for centre, mask in zip(centres, flip_masks)}
    )
    fingerprints_df = table(spark, "fingerprint long", [(value,) for value in values])
    edges = collect_sorted(
        find_spanning_edges(
            fingerprints_df, SimHashConfig(3, max_distance, bucket_size)
        )
    )
    expected = [
        (values[i], values[j])
        for i, j in find_close_pairs_brute_force(values, max_distance)
    ]
    assert find_reference_components(values, edges) == find_reference_components(
        values, expected
    )


def test_dense_cluster_yields_few_edges_per_node(spark):
    edges_df = find_spanning_edges(
        spark.range(512).toDF("fingerprint"), SimHashConfig()
    )
    assert (
        edges_df.count()
        < 4 * 512
        < len(find_close_pairs_brute_force(range(512), 3)) / 20
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for seed in range(12):
        words = generate_sentence(seed, 400).split()
        for _ in range(15):
            words[rng.randrange(400)] = "other"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    simhashes = list(map(plain_fingerprint, texts))
    components = find_reference_components(
        range(len(texts)), find_close_pairs_brute_force(simhashes, 3)
    )
    assert 12 < len(set(components.values())) < 90
    expected = [
        (doc_id, simhashes[doc_id], components[doc_id]) for doc_id in range(len(texts))
    ]
    assert (
        collect_sorted(near_duplicate_groups(documents(spark, enumerate(texts))))
        == expected
    )


@pytest.fixture
def odd_docs(spark):
    text_a, text_b, text_c = (generate_sentence(seed, 60) for seed in range(3))
    rows = [
        (4, None),
        (2, ""),
        (9, " "),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_a),
        (None, text_c),
        (None, text_c),
    ]
    return add_conflicting_columns(documents(spark, rows))


def test_handles_edge_case_rows(odd_docs):
    groups_df = near_duplicate_groups(odd_docs)
    assert collect_sorted(
        groups_df, "doc_id", "component_id", col("fingerprint") == 0
    ) == [
        (2, 2, True),
        (4, 2, True),
        *[(5, 5, False)] * 3,
        (9, 2, True),
        (None, 5, False),
        *[(None, None, False)] * 2,
    ]


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    with settings(
        odd_docs.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            get_physical_plan(deduplicated_df).count("Exchange") == 2
        ), "one shuffle of the texts and one of the keys"
    assert deduplicated_df.columns == odd_docs.columns and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [(2,), (5,), (5,), (None,)]
    assert_conflicting_columns_unchanged(deduplicated_df)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
