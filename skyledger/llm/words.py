"""Split a batch of texts into case-folded words and hash them, without allocating a Python object per word."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import offsets

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
_MAX_LETTER_CODE_POINT = 0x323AF
_HASH_BASE = 0x9E3779B97F4A7C15
# Maps word characters to their lowercase code point, and all other code points to zero.
_CASE_FOLD_TABLE = np.array(
    [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in map(chr, range(_MAX_LETTER_CODE_POINT + 2))
    ],
    np.uint32,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two well-mixed hashes into one order-dependent hash."""
    return first * np.uint64(_HASH_BASE) + second


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    Text ``t`` starts at ``codes[origins[t]]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    Word ``w`` is ``codes[starts[w]:ends[w]]``.
    """

    codes: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spelled(self, first: int, last: int) -> list[bytes]:
        """Return the code points of each word from ``first`` to ``last`` (exclusive) as bytes."""
        spans = zip(self.starts[first:last].tolist(), self.ends[first:last].tolist())
        return [self.codes[start:end].tobytes() for start, end in spans]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordSplitter:
    """Split text into case-folded runs of letters, digits and combining marks. Other characters are separators."""

    def __init__(self):
        self._powers = self._inverse_powers = np.ones(0, np.uint64)

    def split(self, texts: pa.Array) -> WordBatch:
        strings = texts.to_pylist()
        joined = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        codes = _CASE_FOLD_TABLE.take(joined, mode="clip")
        is_word_char = codes != 0
        is_spaced_script = is_word_char & (
            codes - np.uint32(_FIRST_UNSPACED) > _LAST_UNSPACED - _FIRST_UNSPACED
        )
        is_boundary = ~(is_spaced_script[:-1] & is_spaced_script[1:])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        text_offsets = offsets([len(text) + 1 for text in strings]) + 1
        return WordBatch(
            codes, text_offsets, np.searchsorted(starts, text_offsets), starts, ends
        )

    def hashes(self, words: WordBatch, ends: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix up to ``ends``, which may have several rows.

        This is a polynomial rolling hash, so one prefix sum over all code points covers every word.
        """
        size = len(words.codes)
        if len(self._powers) < size:
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        prefix_sums = np.cumsum(words.codes * self._powers[:size])
        ends = words.ends if ends is None else ends
        return mix64(
            (prefix_sums[ends - 1] - prefix_sums[words.starts - 1])
            * self._inverse_powers[words.starts]
        )
