"""Find near-duplicate sequences using the CGK embedding, bit-sampling LSH and exact edit distance.

The embedding is from Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing
edit distance in the low distance regime" (2016). At each step, a random walk emits the symbol at its pointer,
and a random bit determined by the step and symbol decides whether the pointer advances. Walks over two
sequences a few edits apart diverge at an edit and soon realign, so their outputs are close in Hamming
distance. Hashing sampled positions of repeated walks follows Zhang and Zhang, "EmbedJoin" (2017).
"""

import random
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd

from skyledger.llm.batches import offsets, slice_by_size, concat_ranges
from skyledger.llm.words import chain, mix64

KEYS_PER_WALK = 8
STEPS_PER_KEY = 3
_NUM_TRIALS = 1000
_WALKS_PER_ROUND = 8
_MAX_WALKS = 1024
_ALPHABET_BITS = 512


@dataclass(frozen=True)
class WalkHashes:
    """Locality-sensitive hash functions: windows within a small edit distance are likely to share a key.

    ``coins[walk, step]`` is an odd multiplier; the pointer advances if its product with the symbol has the top bit set.
    ``sampled[walk, key]`` lists the steps whose symbols make up that key.
    """

    coins: np.ndarray
    sampled: np.ndarray

    def embed(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of the windows at ``starts``, with shape (walks, steps, windows)."""
        num_walks, num_steps = self.coins.shape
        pointers = np.tile(starts, (num_walks, 1))
        embeddings = np.empty((num_walks, num_steps, len(starts)), np.uint64)
        for step in range(num_steps):
            embeddings[:, step] = current_symbols = symbols.take(pointers, mode="clip")
            pointers += (current_symbols * self.coins[:, step, None]).view(np.int64) < 0
        return embeddings

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the LSH keys of the windows at ``starts``, with shape (hash functions, windows)."""
        embeddings = self.embed(symbols, starts)
        walk_ids = np.arange(len(self.coins))[:, None]
        hash_ids = np.arange(walk_ids.size * KEYS_PER_WALK, dtype=np.uint64).reshape(
            -1, KEYS_PER_WALK, 1
        )
        sampled_symbols = (
            embeddings[walk_ids, self.sampled[:, :, position]]
            for position in range(STEPS_PER_KEY)
        )
        return reduce(chain, sampled_symbols, hash_ids).reshape(
            hash_ids.size, len(starts)
        )

    def windows_at_once(self) -> int:
        """Return the number of windows whose embeddings fit in 16 MB."""
        return max(1, 2**21 // self.coins.size)


class LshBuckets:
    """An inverted index from LSH key to sequences, built from ``keys`` of shape (hash functions, sequences).

    Sequences generated from one template share every key that samples only the template. Keys with identical members
    are merged into one *group*, so a window is paired with a group's members once, however many of its keys match.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None)
        num_sequences = keys.shape[1]
        sorted_keys = keys.ravel()[order]
        members = (order % num_sequences).astype(np.int32)
        boundaries = np.flatnonzero(
            np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
        )
        digests = np.add.reduceat(
            mix64(np.arange(1, num_sequences + 1, dtype=np.uint64))[members],
            boundaries[:-1],
        )
        self._keys = sorted_keys[boundaries[:-1]]
        self._groups = pd.factorize(digests)[0].astype(np.int32)
        representatives = np.empty(self._groups.max() + 1, np.int64)
        representatives[self._groups] = np.arange(len(self._groups))
        self._members = members[
            concat_ranges(boundaries[representatives], boundaries[representatives + 1])
        ]
        self._edges = offsets(
            boundaries[representatives + 1] - boundaries[representatives]
        )

    def matches(
        self, keys: np.ndarray, at_once: int = 2**16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of windows and sequences that share a key, in batches of about ``at_once`` pairs."""
        positions = np.searchsorted(self._keys, keys.ravel())
        hits = np.flatnonzero(self._keys.take(positions, mode="clip") == keys.ravel())
        windows, groups = np.divmod(
            np.unique(hits % keys.shape[1] << 32 | self._groups[positions[hits]]), 2**32
        )
        starts = self._edges[groups]
        ends = self._edges[groups + 1]
        for batch in slice_by_size(ends - starts, at_once):
            yield np.repeat(windows[batch], ends[batch] - starts[batch]), self._members[
                concat_ranges(starts[batch], ends[batch])
            ]


def symbol_bitsets(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a bitset (a row of 64-bit words) for each range of hashed ``symbols``, setting one bit per symbol."""
    slots = (symbols[concat_ranges(starts, ends)] % np.uint64(_ALPHABET_BITS)).view(
        np.int64
    )
    words, bits = np.divmod(
        np.repeat(np.arange(len(starts)) * _ALPHABET_BITS, ends - starts) + slots, 64
    )
    bitsets = np.zeros((len(starts), _ALPHABET_BITS // 64), np.uint64)
    np.bitwise_or.at(bitsets.reshape(-1), words, np.uint64(1) << bits.view(np.uint64))
    return bitsets


def edit_distance_lower_bound(
    pattern_bitsets: np.ndarray, window_bitsets: np.ndarray
) -> np.ndarray:
    """Compute a lower bound from paired :func:`symbol_bitsets`: each pattern symbol not in the window costs an edit."""
    return np.bitwise_count(pattern_bitsets & ~window_bitsets).sum(
        axis=1, dtype=np.int16
    )


def allowed_edits(length: int, edit_rate: float) -> int:
    return int(length * edit_rate + 1e-9)


def tune_hashes_for_recall(
    lengths: range, edit_rate: float, recall: float, seed: int
) -> WalkHashes:
    """Add random walks until they reach the target ``recall`` on synthetic near-duplicates of the given ``lengths``.

    Each trial copy has the maximum edits allowed by ``edit_rate``, so recall is higher for closer matches. The first
    key samples only steps at which no walk can have passed the end of its sequence, so exact matches are always found.
    """
    rng = np.random.default_rng([seed, lengths[-1]])
    num_steps = 2 * lengths[-1]
    originals, copies = _generate_trial_pairs(lengths, edit_rate, num_steps, rng)
    missed_starts = np.arange(_NUM_TRIALS) * num_steps
    multipliers, sampled_steps = [], []
    while len(missed_starts) > (1 - recall) * _NUM_TRIALS:
        if len(multipliers) >= _MAX_WALKS:
            raise ValueError(
                f"{_MAX_WALKS} walks do not reach a recall of {recall} at an edit rate of {edit_rate}"
            )
        hashes = WalkHashes(
            rng.integers(2**64, size=(_WALKS_PER_ROUND, num_steps), dtype=np.uint64)
            | np.uint64(1),
            rng.integers(
                num_steps, size=(_WALKS_PER_ROUND, KEYS_PER_WALK, STEPS_PER_KEY)
            ),
        )
        if not multipliers:
            hashes.sampled[0, 0] %= lengths[0]
        missed_starts = missed_starts[
            (
                hashes.keys(originals, missed_starts)
                != hashes.keys(copies, missed_starts)
            ).all(axis=0)
        ]
        multipliers.extend(hashes.coins)
        sampled_steps.extend(hashes.sampled)
    return WalkHashes(np.array(multipliers), np.array(sampled_steps))


def _generate_trial_pairs(
    lengths: range, edit_rate: float, padded_length: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate random sequences and edited copies, each padded to ``padded_length`` with random symbols."""
    trials = rng.integers(2**64, size=(2, _NUM_TRIALS, padded_length), dtype=np.uint64)
    edit_rng = random.Random(int(trials[0, 0, 0]))
    for original, copy in zip(*trials):
        edited = original[: edit_rng.choice(lengths)].tolist()
        positions = edit_rng.sample(
            range(len(edited)), allowed_edits(len(edited), edit_rate)
        )
        for position in sorted(positions, reverse=True):
            removed, inserted = edit_rng.choice([(1, 1), (0, 1), (1, 0)])
            edited[position : position + removed] = [
                edit_rng.getrandbits(64)
            ] * inserted
        copy[: len(edited)] = edited
    return trials.reshape(2, -1)


def closest_occurrence(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) for the first best match of ``pattern`` in ``text``, or None if over ``max_edits``."""
    edits, end = _find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - edits) : end][::-1]
    )
    return edits, end - length, end


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return (edits, end) using Myers' bit-vector search (1999), which stores each DP column as +1/-1 deltas."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vertical_pos = column_mask
    vertical_neg = 0
    edits = len(pattern)
    best_match = edits, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        edits += bool(horizontal_pos & last_row_bit) - bool(
            horizontal_neg & last_row_bit
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & column_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & column_mask
        best_match = min(best_match, (edits, end))
    return best_match
