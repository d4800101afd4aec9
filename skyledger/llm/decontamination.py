"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Items are indexed by the LSH keys from :mod:`skyledger.llm.edit_search`. Every document window that could
contain an item is embedded and looked up, and each candidate is verified by exact word-level edit distance.
The index is shipped to the executors, so the search does not shuffle document text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from skyledger.llm.batches import map_slices, concat_ranges
from skyledger.llm.columns import document_key, text_or_empty, unique_column_name
from skyledger.llm.edit_search import (
    LshBuckets,
    allowed_edits,
    symbol_bitsets,
    closest_occurrence,
    edit_distance_lower_bound,
    tune_hashes_for_recall,
)
from skyledger.llm.words import WordBatch, WordSplitter, chain
from skyledger.runtime.scratch import materialize

# Window widths in words. Items of similar length share a width.
WINDOW_WIDTHS = (1, 2, 4, 6, 9, 12, 16, 20, 25, 32, 40, 50, 64, 80, 100, 128)

_GRAM_BITS = 22
_SHELVES = 2**16
_LEAK_FIELDS = ("item_id", "start", "end", "edits")
_LEAKS = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
_LEAKS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """``edit_rate``: maximum edit distance for a match, as a fraction of the item's word count.
    ``recall``: target recall for passages at the maximum edit distance. Exact matches are always found.
    ``block_chars``: characters of benchmark text held in memory at once. Each block requires one document scan.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    block_chars: int = 4_000_000
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.edit_rate <= 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be from 0 to 0.5, and recall between 0 and 1"
            )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each ``benchmark`` item (item_id, text) found in the text.

    A leak is (item_id, start, end, edits), with code point offsets and an exclusive end. Ties go to the earliest match.
    Case, punctuation and spacing are ignored. Texts and items are never truncated; null or wordless ones match
    nothing. Items are deduplicated, duplicate documents are each flagged, and null ids are preserved.
    """
    key_column = unique_column_name(docs, "document")
    leaks_column = unique_column_name(docs, "leaks")
    leaks_df = _find_leaks_by_document(
        docs, benchmark, config, id_column, text_column
    ).toDF(key_column, leaks_column)
    joined_df = docs.join(
        leaks_df, document_key(id_column, text_column) == col(key_column), "left"
    )
    return joined_df.withColumn(
        "leaks", coalesce(leaks_column, array().cast(_LEAKS_TYPE))
    ).drop(key_column, leaks_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which :func:`flag_contamination` finds no leaks, unchanged."""
    key_column = unique_column_name(docs, "document")
    leaks_df = _find_leaks_by_document(
        docs, benchmark, config, id_column, text_column
    ).select(col("document").alias(key_column))
    return docs.join(
        leaks_df, document_key(id_column, text_column) == col(key_column), "left_anti"
    )


def _find_leaks_by_document(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``leaks`` per contaminated ``document``, materialized so Spark has size statistics for the join."""
    block_results = []
    for block in _iter_benchmark_blocks(benchmark, config.block_chars):
        leaks = map_slices(
            BenchmarkIndex(block, config).leaks, text_or_empty(text_column), _LEAKS_TYPE
        )
        keyed_df = docs.select(
            document_key(id_column, text_column).alias("document"),
            explode(leaks).alias("leak"),
        )
        block_results.append(materialize(keyed_df))
    by_document = reduce(DataFrame.union, block_results).groupBy("document")
    return materialize(by_document.agg(sort_array(collect_set("leak")).alias("leaks")))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Hash distinct items into buckets and yield bucket ranges of about ``block_chars`` characters each."""
    items_df = benchmark.select(
        col("item_id").cast("long"), text_or_empty("text").alias("text")
    ).distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_SHELVES))
    boundaries, current_chars = [0], 0
    for bucket_id, bucket_chars in sorted(
        items_df.groupBy(bucket).agg(F.sum(F.length("text") + 1)).collect()
    ):
        if current_chars and current_chars + bucket_chars > block_chars:
            boundaries.append(bucket_id)
            current_chars = 0
        current_chars += bucket_chars
    for start, end in pairwise([*boundaries, _SHELVES]):
        yield items_df.filter(bucket.between(start, end - 1)).toArrow()


class BenchmarkIndex:
    """An in-memory index of one block of benchmark items, queried with batches of texts."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig):
        splitter = WordSplitter()
        self._ids = items["item_id"].to_pylist()
        self._items = splitter.split(items["text"])
        self._edit_rate = config.edit_rate
        self._splitter = WordSplitter()
        self._widths_by_gram = np.zeros(2**_GRAM_BITS, np.uint16)
        self._windows: dict[int, _WindowIndex] = {}

        symbols = splitter.hashes(self._items)
        starts, lengths = _pieces(self._items.bounds)
        for bit, (prev_width, width) in enumerate(pairwise((0, *WINDOW_WIDTHS))):
            in_range = (lengths > prev_width) & (lengths <= width)
            if in_range.any():
                chunk_starts = starts[in_range]
                chunk_ends = starts[in_range] + lengths[in_range]
                index = self._windows[1 << bit] = _WindowIndex(
                    symbols,
                    chunk_starts,
                    chunk_ends,
                    range(prev_width + 1, width + 1),
                    config,
                )
                ngram_starts = concat_ranges(
                    chunk_starts, chunk_ends - index.gram_size + 1
                )
                self._widths_by_gram[
                    _ngram_slots(symbols, index.gram_size)[ngram_starts]
                ] |= (1 << bit)

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = self._splitter.split(texts)
        leaks_by_text = [[] for _ in range(len(texts))]
        for (text, item), starts in self._candidates(words).items():
            if best_match := self._verified(words, text, item, sorted(starts)):
                edits, start_word, end_word = best_match
                text_offset = words.origins[text]
                start = words.starts[start_word] - text_offset
                end = words.ends[end_word - 1] - text_offset
                leaks_by_text[text].append((self._ids[item], start, end, edits))
        return pa.array(leaks_by_text, _LEAKS)

    def _candidates(self, words: WordBatch) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair that shares an LSH key to the word offsets where the item may start."""
        symbols = self._splitter.hashes(words)
        ngram_sizes = {index.gram_size for index in self._windows.values()}
        width_masks = {
            size: self._widths_by_gram[_ngram_slots(symbols, size)]
            for size in ngram_sizes
        }
        candidates = defaultdict(set)
        for bit, index in self._windows.items():
            ngram_hits = np.flatnonzero(width_masks[index.gram_size] & bit != 0)
            for starts, chunk_starts in index.collisions(
                symbols, index.possible_starts(ngram_hits)
            ):
                text_indices = np.searchsorted(words.bounds, starts, "right") - 1
                item_indices = (
                    np.searchsorted(self._items.bounds, chunk_starts, "right") - 1
                )
                item_starts = starts - (chunk_starts - self._items.bounds[item_indices])
                for text, item, start in zip(
                    text_indices.tolist(), item_indices.tolist(), item_starts.tolist()
                ):
                    candidates[text, item].add(start)
        return candidates

    def _verified(
        self, words: WordBatch, text: int, item: int, starts: list[int]
    ) -> tuple[int, int, int] | None:
        """Return (edits, start word, end word) for the best match near ``starts``, or None if over the edit limit."""
        pattern = self._items.spelled(*self._items.bounds[item : item + 2])
        max_edits = allowed_edits(len(pattern), self._edit_rate)
        occurrences = []
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
        ):
            start = max(cluster[0] - 2 * max_edits, words.bounds[text])
            end = min(
                cluster[-1] + len(pattern) + 2 * max_edits, words.bounds[text + 1]
            )
            if best_match := closest_occurrence(
                pattern, words.spelled(start, end), max_edits
            ):
                occurrences.append(
                    (best_match[0], start + best_match[1], start + best_match[2])
                )
        return min(occurrences, default=None)


class _WindowIndex:
    """An LSH index of the items, or item chunks, assigned to one window width."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        lengths: range,
        config: DecontaminationConfig,
    ):
        self._hashes = tune_hashes_for_recall(
            lengths, config.edit_rate, config.recall, config.seed
        )
        self._buckets = LshBuckets(
            np.concatenate([keys for _, keys in self._keyed(symbols, starts)], axis=1)
        )
        self._starts = starts
        self._alphabets = symbol_bitsets(symbols, starts, ends)
        self._allowed = np.array(
            [
                allowed_edits(length, config.edit_rate)
                for length in (ends - starts).tolist()
            ]
        )
        self._width = lengths[-1]
        self._margin = 2 * allowed_edits(lengths[-1], config.edit_rate)

        def min_intact_ngrams(size: int) -> int:
            return min(
                length - size + 1 - size * allowed_edits(length, config.edit_rate)
                for length in lengths
            )

        self.gram_size = next(
            (size for size in (3, 2) if min_intact_ngrams(size) >= 2), 1
        )
        self._intact_grams = min_intact_ngrams(self.gram_size)
        self._reach = (
            lengths[-1] + allowed_edits(lengths[-1], config.edit_rate) - self.gram_size
        )

    def possible_starts(self, ngram_hits: np.ndarray) -> np.ndarray:
        """Return candidate window starts, given the positions of n-grams that also occur in an indexed item.

        One edit changes at most n of an item's n-grams, so a match must retain a minimum number of them.
        Windows with fewer hits can be skipped without losing recall.
        """
        last_hits = ngram_hits[self._intact_grams - 1 :]
        first_hits = ngram_hits[: len(last_hits)]
        fits_window = last_hits - first_hits <= self._reach
        return np.unique(
            concat_ranges(
                np.maximum(last_hits[fits_window] - self._reach, 0),
                first_hits[fits_window] + 1,
            )
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window starts, item chunk starts) for pairs that share an LSH key.

        A pair is pruned if the number of chunk words missing around the window exceeds the edit limit. This loses no
        matches, and avoids comparing a text against thousands of items when it only shares their template.
        """
        for batch_starts, keys in self._keyed(symbols, starts):
            ends = np.minimum(batch_starts + self._width + self._margin, len(symbols))
            window_bitsets = symbol_bitsets(
                symbols, np.maximum(batch_starts - self._margin, 0), ends
            )
            for windows, chunks in self._buckets.matches(keys):
                viable = (
                    edit_distance_lower_bound(
                        self._alphabets[chunks], window_bitsets[windows]
                    )
                    <= self._allowed[chunks]
                )
                yield np.divmod(
                    np.unique(
                        batch_starts[windows[viable]] << 32
                        | self._starts[chunks[viable]]
                    ),
                    2**32,
                )

    def _keyed(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = self._hashes.windows_at_once()
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            yield batch_starts, self._hashes.keys(symbols, batch_starts)


def _pieces(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk start offsets and lengths in words, evenly splitting items longer than the widest window.

    At least one chunk of a matching item stays within the edit rate, which is enough to locate the whole item.
    """
    starts = [
        start + (end - start) * chunk // num_chunks
        for start, end in pairwise(bounds.tolist())
        for num_chunks in [-((start - end) // WINDOW_WIDTHS[-1])]
        for chunk in range(num_chunks)
    ]
    return np.array(starts, np.int64), np.diff([*starts, bounds[-1]])


def _ngram_slots(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return the hash table slot for each n-gram of ``size`` symbols."""
    num_ngrams = max(len(symbols) - size + 1, 0)
    ngram_hashes = reduce(
        chain, (symbols[shift : shift + num_ngrams] for shift in range(size))
    )
    return (ngram_hashes >> np.uint64(64 - _GRAM_BITS)).view(np.int64)
