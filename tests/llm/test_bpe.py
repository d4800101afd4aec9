import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.batches import offsets
from skyledger.llm.bpe import DEFAULT_VOCABULARY, BpeTokenizer, LosslessTokenizer
from skyledger.llm.merges import MergeTable
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    add_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's they'RE o'clock !'s 'll",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "é ́a ΟΔΟΣ İstanbul ẞ ﬁ Å",
    "a b c\x85d\x1ce​f\0g",
    "2027 ½ ٣٤ 👩‍👩‍👧 漢字かな Ᲊ ࢏",
    "ÿŸµß? Ёж, ÀÞ.) ?! a.b ªº×",
    "a" * 5000 + " " + "!" * 3001 + " " + "ha" * 999,
]


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="module")
def lossless():
    """Return a LosslessTokenizer and the reference tokenizer for a lossless byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return LosslessTokenizer(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.ids(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.texts(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def apply_merges_naive(symbols, merges):
    for left, right, merged in merges:
        i = 0
        while i < len(symbols) - 1:
            if symbols[i : i + 2] == [left, right]:
                symbols[i : i + 2] = [merged]
            i += 1
    return symbols


def test_matches_reference_on_edge_case_texts(tokenizer, library):
    assert_matches_reference_tokenizer(
        tokenizer,
        library,
        [
            *EDGE_CASE_TEXTS,
            generate_sentence(1, 30_000),
            generate_sentence(2, 20_000).replace(" ", ""),
        ],
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(), min_size=1))
def test_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_lossless_tokenizer_splits_chunks_only_at_word_boundaries(lossless):
    rng = random.Random(1)
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
        "\u180e",
        "\ufeff",
    ]
    parts = [*whitespace, *" " * 30, *"a É 漢 7 's ' ! < <|endoftext|> 😀".split() * 3]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    assert_matches_reference_tokenizer(
        *lossless, [*EDGE_CASE_TEXTS, *texts, generate_sentence(1, 30_000)]
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text(), min_size=1))
def test_lossless_tokenizer_round_trips_arbitrary_text(lossless, texts):
    lossless_tokenizer, _ = lossless
    assert_matches_reference_tokenizer(*lossless, texts)
    assert (
        lossless_tokenizer.texts(lossless_tokenizer.ids(pa.array(texts))).to_pylist()
        == texts
    )


def test_decoding_partial_utf8_sequences_matches_reference(lossless):
    lossless_tokenizer, reference = lossless
    rng = random.Random(2)
    ids = [rng.choices(range(256), k=6) for _ in range(500)]
    assert lossless_tokenizer.texts(
        pa.array(ids, pa.list_(pa.int32()))
    ).to_pylist() == reference.decode_batch(ids)


def test_lossless_tokenizer_round_trips_edge_case_rows(spark, lossless):
    lossless_tokenizer, _ = lossless
    rows = [
        (1, None),
        (2, ""),
        (3, " Two  words\n"),
        (3, " Two  words\n"),
        (None, generate_sentence(1, 100_000)),
    ]
    result = lossless_tokenizer.round_trip(
        add_conflicting_columns(documents(spark, rows))
    )
    assert [row.decoded for row in result.collect()] == [text or "" for _, text in rows]
    assert_conflicting_columns_unchanged(result)
    assert lossless_tokenizer.round_trip(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_speculative_encoding_is_rejected_iff_incorrect(seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b", "c"], []
    while len(merges) < 25:
        left, right = rng.choices(
            range(len(vocab)), [len(text) ** -2 for text in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [rng.choices(range(3), k=length) for length in range(50) for _ in range(8)]
    symbols = np.array(sum(words, []))
    symbol_offsets = offsets(list(map(len, words)))
    expected = [apply_merges_naive(list(word), merges) for word in words]

    merge_table = MergeTable(merges, len(vocab))
    tokens, token_offsets = merge_table.speculate(symbols, symbol_offsets)
    mismatches = [
        i
        for i, candidate in enumerate(np.split(tokens, token_offsets[1:-1]))
        if candidate.tolist() != expected[i]
    ]
    assert merge_table.refuted(
        tokens, token_offsets
    ).tolist() == mismatches and 0 < len(mismatches) < len(words)
    assert merge_table.encode(symbols, symbol_offsets).to_pylist() == expected


def test_handles_edge_case_rows(spark, tokenizer, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words"),
        (3, "Two words"),
        (None, generate_sentence(1, 200_000)),
    ]
    result = tokenizer.decode(
        tokenizer.encode(add_conflicting_columns(documents(spark, rows)))
    )
    for row, (_, text) in zip(result.collect(), rows, strict=True):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
    assert_conflicting_columns_unchanged(result)
    assert (
        tokenizer.round_trip(add_conflicting_columns(documents(spark, rows))).toArrow()
        == result.toArrow()
    )
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 320],)], "token_ids array<int>"
    )
    assert [row.decoded for row in tokenizer.decode(encoded_df).collect()] == [
        "",
        "a a</w>",
    ]


def test_rejects_incompatible_tokenizer_file():
    with pytest.raises(ValueError, match="word ends"):
        BpeTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="decode bytes"):
        LosslessTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
