import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import decontamination
from skyledger.llm.decontamination import (
    BenchmarkIndex,
    DecontaminationConfig,
    drop_contaminated,
    flag_contamination,
)
from skyledger.llm.edit_search import (
    LshBuckets,
    symbol_bitsets,
    closest_occurrence,
    edit_distance_lower_bound,
    tune_hashes_for_recall,
)
from tests.compare import collect_sorted
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    table,
    add_conflicting_columns,
)


def compute_reference_edit_distances(pattern, text, anchored=False):
    """Return the minimum edit distance from ``pattern`` to a substring of ``text`` ending at each position."""
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        n_removed, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_removed] = [f"x{rng.randrange(10**6)}"] * n_inserted
    return " ".join(words)


def search(items, texts, **options):
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}),
        DecontaminationConfig(**options),
    )
    return index.leaks(pa.array(texts)).to_pylist()


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=90))
def test_bit_vector_search_matches_reference_edit_distance(pattern, text):
    distance, start, end = closest_occurrence(pattern, text, len(pattern))
    assert distance == min(compute_reference_edit_distances(pattern, text))
    assert (
        distance
        == compute_reference_edit_distances(pattern, text[start:end], anchored=True)[-1]
    )
    assert closest_occurrence(pattern, text, distance - 1) is None


def test_random_walk_embedding_maps_insertion_to_small_hamming_distance():
    original = np.random.default_rng(1).integers(2**64, size=300, dtype=np.uint64)
    shifted = np.insert(original, 5, 7)
    hashes = tune_hashes_for_recall(range(90, 101), 0.2, 0.9, seed=0)
    mismatches = hashes.embed(original, np.array([0])) != hashes.embed(
        shifted, np.array([0])
    )
    assert np.median(mismatches.mean(axis=1)) < 0.1 < (original != shifted[:-1]).mean()


def test_higher_recall_requires_more_random_walks():
    low_recall_walks, high_recall_walks = (
        len(tune_hashes_for_recall(range(33, 41), 0.2, recall, seed=0).coins)
        for recall in (0.5, 0.999)
    )
    assert low_recall_walks < high_recall_walks


@pytest.mark.parametrize("lengths", [range(5, 20), range(20, 70), range(120, 400)])
def test_meets_target_recall_at_max_edit_distance(lengths):
    rng = random.Random(2)
    items = [generate_sentence(seed, rng.choice(lengths)) for seed in range(300)]
    edited_items = [
        apply_random_edits(item.split(), len(item.split()) // 5, rng) for item in items
    ]
    leaks_per_doc = search(
        items,
        [
            f"{generate_sentence(-1, 30)} {edited_item} {generate_sentence(-2, 30)}"
            for edited_item in edited_items
        ],
    )
    assert (
        np.mean(
            [
                item_id in [leak["item_id"] for leak in leaks]
                for item_id, leaks in enumerate(leaks_per_doc)
            ]
        )
        >= 0.98
    )


def test_reported_leaks_match_brute_force():
    rng = random.Random(3)
    items = [generate_sentence(seed, 10 + 3 * seed) for seed in range(12)]
    texts = [
        f"{generate_sentence(f'a{n_edits}', 9)} {apply_random_edits(item.split(), n_edits, rng)} {generate_sentence(f'b{n_edits}', 9)}"
        for item in items
        for n_edits in (0, 1, len(item.split()) // 2)
    ]
    for text, leaks in zip(texts, search(items, texts)):
        min_distances = [
            min(compute_reference_edit_distances(item.split(), text.split()))
            for item in items
        ]
        expected = {
            item_id: n_edits
            for item_id, n_edits in enumerate(min_distances)
            if n_edits <= len(items[item_id].split()) // 5
        }
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected


def test_lsh_buckets_yield_all_candidate_pairs_in_bounded_batches():
    rng = np.random.default_rng(4)
    index_keys, query_keys = (
        rng.integers(150, size=(6, count), dtype=np.uint64) for count in (40, 30)
    )
    index_keys[:2, :15] = query_keys[:2, :5] = [[1000], [1001]]
    batches = [
        list(zip(*pairs))
        for pairs in LshBuckets(index_keys).matches(query_keys, at_once=20)
    ]
    expected = {
        (i, j)
        for i in range(30)
        for j in range(40)
        if set(query_keys[:, i]) & set(index_keys[:, j])
    }
    assert set(sum(batches, [])) == expected and max(map(len, batches)) <= 20


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=20),
    st.lists(st.integers(0, 30), max_size=30),
)
def test_missing_symbol_count_is_lower_bound_on_edit_distance(pattern, text):
    symbols = np.array(pattern + text, np.uint64) * np.uint64(37)
    bitsets = symbol_bitsets(
        symbols, np.array([0, len(pattern)]), np.array([len(pattern), len(symbols)])
    )
    assert (
        edit_distance_lower_bound(bitsets[:1], bitsets[1:])
        == len(set(pattern) - set(text))
        <= min(compute_reference_edit_distances(pattern, text))
    )


def test_shared_template_does_not_trigger_verification_of_all_items(monkeypatch):
    verified_patterns = []

    def spy_closest_occurrence(pattern, text, max_edits):
        verified_patterns.append(pattern)
        return closest_occurrence(pattern, text, max_edits)

    monkeypatch.setattr(decontamination, "closest_occurrence", spy_closest_occurrence)
    template = generate_sentence("template", 14)
    items = [f"{template} {generate_sentence(seed, 11)}" for seed in range(2000)]
    clean_texts = [
        f"{generate_sentence(f'a{seed}', 20)} {template} {generate_sentence(f'b{seed}', 20)}"
        for seed in range(20)
    ]
    leaks_per_doc = search(
        items, [*clean_texts, apply_random_edits(items[7].split(), 2, random.Random(5))]
    )
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_per_doc] == [
        []
    ] * len(clean_texts) + [[7]]
    assert len(verified_patterns) < 0.01 * len(items) * len(clean_texts)


def test_finds_exact_matches_of_any_length_at_low_target_recall():
    items = [
        generate_sentence(f"item {length}", length) + "q" for length in range(1, 140)
    ]
    for item_id, leaks in enumerate(search(items, items, recall=0.01)):
        assert {
            "item_id": item_id,
            "start": 0,
            "end": len(items[item_id]),
            "edits": 0,
        } in leaks


def test_matching_ignores_case_punctuation_and_whitespace():
    text = "😀 «WHICH river,\nflows — through   Évora’s old town?» Next."
    ((leak,),) = search(["Which river flows through évora's old town"], [text])
    assert (text[leak["start"] : leak["end"]], leak["edits"]) == (text[3:-8], 0)


def test_ideographs_count_as_words():
    ((leak,),) = search(["长江是亚洲最长的河流吗"], ["请问长江是非洲最长的河流吗谢谢"])
    assert leak == {"item_id": 0, "start": 2, "end": 13, "edits": 1}


def test_item_does_not_match_across_document_boundary():
    words = generate_sentence(1, 40).split()
    assert search([" ".join(words)], [" ".join(words[:20]), " ".join(words[20:])]) == [
        [],
        [],
    ]


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, block_chars):
    item_a = generate_sentence(1, 20)
    item_b = generate_sentence(2, 20)
    long_text = f"{generate_sentence(3, 200_000)} {item_b}"
    benchmark_df = benchmark(
        spark,
        [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, ""), (5, " ?! ")],
    )
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, item_a),
            (3, item_a),
            (3, "clean"),
            (None, f"{item_a} {item_b}"),
            (4, long_text),
        ],
    )
    flagged_df = flag_contamination(
        add_conflicting_columns(docs_df),
        benchmark_df,
        DecontaminationConfig(block_chars=block_chars),
    )
    actual = [
        (row.doc_id, [(leak.item_id, leak.start) for leak in row.leaks])
        for row in flagged_df.collect()
    ]
    assert sorted(actual, key=str) == [
        (1, []),
        (2, []),
        (3, [(1, 0)]),
        (3, [(1, 0)]),
        (3, []),
        (4, [(None, len(long_text) - len(item_b))]),
        (None, [(None, len(item_a) + 1), (1, 0)]),
    ]
    assert_conflicting_columns_unchanged(flagged_df)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (1, None),
                (2, generate_sentence(1, 20)),
                (2, "clean"),
                (None, generate_sentence(1, 20)),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, generate_sentence(1, 20))])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [(1, None), (2, "clean")]


def test_handles_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b c")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c")]), benchmark(spark, [])
        ).count()
        == 1
    )
