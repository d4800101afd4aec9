"""Byte-level BPE encoding and decoding.

:class:`BpeTokenizer` handles vocabularies that drop whitespace and use an end-of-word suffix;
:class:`LosslessTokenizer` handles those that preserve every byte. Both produce the same token ids and decoded text
as the ``tokenizers`` library for the same tokenizer file.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.batches import map_slices, offsets
from skyledger.llm.columns import text_or_empty, unique_column_name
from skyledger.llm.merges import MergeTable

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_SLICE_BYTES = 2**22
_WORD_BATCH_SIZE = 2**14
# Most chunks are *plain*: Latin-1 or basic Cyrillic letters followed by optional punctuation.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)
_PLAIN_PUNCTUATION = '.,;:!?")'
_PLAIN_CHUNK_PATTERN = f"^[{_PLAIN_LETTERS}]*[{_PLAIN_PUNCTUATION}]*$"
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class BaseTokenizer(ABC):
    """Base class for tokenizers. The file is read on the driver, and its lookup tables are serialised with the tasks.

    Each batch of texts is split into *chunks* at word boundaries, and only distinct chunks are encoded. Normalisation
    and pre-tokenization are delegated to the ``tokenizers`` library, since no other Unicode tables agree with it on
    every character. :class:`MergeTable` applies the BPE merges to each word.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text("utf-8")
        config = json.loads(config_json)
        hf_tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = hf_tokenizer.normalizer
        self._word_pattern = hf_tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._check_kind(config)

        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        alternatives = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({alternatives or '(?!)'})")
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._tokens = self._spell(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        self._symbols = np.array(
            [
                [vocab[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merges, len(self._tokens))

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``token_ids`` column, without inserting special tokens, truncating or padding.

        Special tokens that appear literally in the text map to their ids. Null or empty text yields no tokens. Rows
        are encoded independently, so duplicate rows produce duplicate results.
        """
        ids = map_slices(
            self.ids, text_or_empty(text_column), "array<int>", _SLICE_BYTES
        )
        return docs.withColumn("token_ids", ids)

    def decode(self, encoded_df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` column by applying :meth:`texts` to each array of token ids.

        Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        ids = coalesce(col(ids_column).cast("array<int>"), array().cast("array<int>"))
        return encoded_df.withColumn("decoded", map_slices(self.texts, ids, "string"))

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the columns of :meth:`encode` and :meth:`decode`, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.ids(texts)
            return pa.StructArray.from_arrays([ids, self.texts(ids)], field_names)

        field_names = ["token_ids", "decoded"]
        struct_col = unique_column_name(docs, "both")
        return_type = "struct<token_ids: array<int>, decoded: string>"
        result_df = docs.withColumn(
            struct_col,
            map_slices(
                encode_and_decode, text_or_empty(text_column), return_type, _SLICE_BYTES
            ),
        )
        return result_df.withColumns(
            {name: col(struct_col)[name] for name in field_names}
        ).drop(struct_col)

    def length(self, text_column: str) -> Column:
        """Count the tokens that :meth:`encode` would produce, without sending the ids back to the JVM."""
        text = text_or_empty(text_column)
        return map_slices(
            lambda texts: self.ids(texts).value_lengths().cast(pa.int64()),
            text,
            "long",
            _SLICE_BYTES,
        )

    @abstractmethod
    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts."""

    @abstractmethod
    def texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists."""

    @abstractmethod
    def _check_kind(self, config: dict) -> None:
        """Raise ``ValueError`` if this class does not support the tokenizer config."""

    def _spell(self, tokens: list[str | None]) -> pa.Array:
        """Return the decoded form of each token."""
        return pa.array(tokens)

    def _known_tokens(self, ids: pa.ListArray) -> pa.ListArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        valid_offsets = offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
        row_offsets = valid_offsets[offsets(ids.value_lengths().to_numpy())]
        return pa.ListArray.from_arrays(
            row_offsets.astype(np.int32), tokens.drop_null()
        )

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Encode arbitrary chunks. Special tokens are indexed separately, ahead of the words."""
        special_indices = {token: index for index, token in enumerate(self._specials)}
        words, indices, chunk_offsets = [], [], [0]
        for chunk in chunks.to_pylist():
            for segment in self._special_pattern.split(chunk):
                if segment in special_indices:
                    indices.append(special_indices[segment])
                    continue
                for word in self._words_of(segment):
                    indices.append(len(special_indices) + len(words))
                    words.append(word)
            chunk_offsets.append(len(indices))
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [special_ids, self._word_ids(pa.array(words, pa.string()))]
        )
        return _concat_lists(
            encoded.take(pa.array(indices, pa.int32())), pa.array(chunk_offsets)
        )

    def _words_of(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            normalized[start:end]
            for _, (start, end) in self._word_pattern.pre_tokenize_str(normalized)
        ]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        word_dict, encoded = words.dictionary_encode(), []
        for start in range(0, len(word_dict.dictionary) + 1, _WORD_BATCH_SIZE):
            batch = (
                word_dict.dictionary[start : start + _WORD_BATCH_SIZE]
                .cast(pa.binary())
                .to_pylist()
            )
            byte_values = np.frombuffer(b"".join(batch), np.uint8)
            word_offsets = offsets(list(map(len, batch)))
            is_word_end = np.zeros(len(byte_values) + 1, np.int8)
            is_word_end[word_offsets] = 1
            encoded.append(
                self._merges.encode(
                    self._symbols[is_word_end[1:], byte_values], word_offsets
                )
            )
        return pa.concat_arrays(encoded).take(word_dict.indices)


class BpeTokenizer(BaseTokenizer):
    """A tokenizer that lowercases text, drops whitespace and adds an end-of-word suffix.

    ``path`` defaults to :data:`DEFAULT_VOCABULARY` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        super().__init__(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts in whitespace-delimited chunks. Plain chunks are split into words and lowercased in Arrow."""
        split_texts = pc.ascii_split_whitespace(texts)
        chunks = split_texts.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(
            chunks.dictionary, _PLAIN_CHUNK_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._plain_ids(chunks.dictionary.filter(is_plain)),
            self._chunk_ids(chunks.dictionary.filter(~is_plain)),
        ]
        encoded_indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return _concat_lists(
            pa.concat_arrays(encoded).take(encoded_indices[chunks.indices.to_numpy()]),
            split_texts.offsets,
        )

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to their vocabulary strings, joined by spaces."""
        return pc.binary_join(self._known_tokens(ids), " ")

    def _check_kind(self, config: dict) -> None:
        word_suffix, subword_prefix = map(
            config["model"].get, ("end_of_word_suffix", "continuing_subword_prefix")
        )
        if (
            not word_suffix
            or not self._normalizer
            or config["decoder"]
            or subword_prefix
        ):
            raise ValueError(
                "the tokenizer must normalise, mark word ends and have neither a prefix nor a decoder"
            )
        sample = _PLAIN_LETTERS + _PLAIN_PUNCTUATION
        if self._words_of(f" {sample}\n") != [
            words[0].as_py() for words in _split_plain_chunks(pa.array([sample]))
        ]:
            raise ValueError(
                "the tokenizer must drop white space, lower the case and part letters from punctuation"
            )

    def _plain_ids(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each plain chunk as two words, its letters and its punctuation, either of which may be empty."""
        words = pa.concat_arrays(_split_plain_chunks(chunks))
        interleaved_indices = np.arange(len(words)).reshape(2, -1).T.ravel()
        return _concat_lists(
            self._word_ids(words.take(interleaved_indices)),
            pa.array(np.arange(0, len(words) + 1, 2)),
        )


class LosslessTokenizer(BaseTokenizer):
    """A tokenizer that keeps each word's leading space, so decoding reproduces the input exactly."""

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, starting a new chunk at each space not followed by whitespace or a special token."""
        joined = b"".join(texts.cast(pa.large_binary()).to_pylist())
        byte_values = np.frombuffer(joined, np.uint8)
        text_offsets = offsets(pc.binary_length(texts).to_numpy())
        can_start_word = np.ones(256, bool)
        can_start_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._specials)]
        ] = False
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & can_start_word[
            byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        raw_chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)
        )
        chunks = raw_chunks.dictionary_encode()
        return _concat_lists(
            self._chunk_ids(chunks.dictionary).take(chunks.indices),
            pa.array(np.searchsorted(chunk_offsets, text_offsets)),
        )

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode the token bytes as UTF-8, replacing incomplete or invalid sequences with U+FFFD."""
        joined = pc.binary_join(self._known_tokens(ids), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _check_kind(self, config: dict) -> None:
        model = config["model"]
        components = (config[key] or {} for key in ("pre_tokenizer", "decoder"))
        has_unsupported_options = any(
            map(
                model.get,
                ("end_of_word_suffix", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        if (
            has_unsupported_options
            or self._normalizer
            or any(component.get("type") != "ByteLevel" for component in components)
        ):
            raise ValueError(
                "the tokenizer must split and decode bytes, and neither normalise nor mark words"
            )
        pre_tokenizer = config["pre_tokenizer"]
        added_tokens = config["added_tokens"]
        specials_match_spaces = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        if (
            pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or specials_match_spaces
        ):
            raise ValueError(
                "the tokenizer must split words, add no space and keep spaces out of special tokens"
            )

    def _spell(self, tokens: list[str | None]) -> pa.Array:
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}

        def token_to_bytes(token: str) -> bytes:
            return (
                token.encode()
                if token in self._specials
                else bytes(map(char_to_byte.get, token))
            )

        return pa.array(
            [token and token_to_bytes(token) for token in tokens], pa.binary()
        )


def _split_plain_chunks(chunks: pa.Array) -> list[pa.Array]:
    """Split plain chunks into lowercased letters and trailing punctuation."""
    return [
        pc.utf8_lower(pc.ascii_rtrim(chunks, _PLAIN_PUNCTUATION)),
        pc.utf8_ltrim(chunks, _PLAIN_LETTERS),
    ]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point starting at 256."""
    alphabet = set(ByteLevel.alphabet())
    fallback_chars = map(chr, count(256))
    return [
        chr(byte) if chr(byte) in alphabet else next(fallback_chars)
        for byte in range(256)
    ]


def _concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
