"""Vectorized byte-pair encoding (BPE): tokenize speculatively, validate, and fall back to exact merging on failure.

A token sequence is the byte-pair encoding of its text if and only if each token, and each pair of adjacent tokens,
is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Any candidate
tokenization can therefore be validated pair by pair.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from skyledger.llm.batches import offsets

_MAX_SHORT_WORD_LENGTH = 31
_TOKEN_LIST_TYPE = pa.list_(pa.int32())


class MergeTable:
    """BPE merge rules, given as (left, right, merged) token IDs by rank. *Symbols* are tokens no merge produces."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._size = size
        self._lefts, self._rights, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._lefts * size + self._rights)
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }
        self._rank = np.full(size, -1)
        self._rank[self._merged] = ranks = np.arange(len(merges))
        if (self._rank[self._merged] != ranks).any() or (
            self._rank[[self._lefts, self._rights]] >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, of tokens that earlier merges made"
            )
        self._build_trie(merges, self.compatible(self._lefts, self._rights, ranks))

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], compatible_mask: np.ndarray
    ) -> None:
        """Build a trie of the tokens that are the encoding of their own text. All other tokens are unreachable."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        for (left, right, merged), is_compatible in zip(merges, compatible_mask):
            if is_compatible and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges: dict[int, int] = {}
        terminal_nodes = []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(token_symbols)

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Encode each word as a list of token IDs. Word ``w`` is ``symbols[bounds[w]:bounds[w + 1]]``."""
        tokens, token_bounds = self.speculate(symbols, bounds)
        failed = self.refuted(tokens, token_bounds)
        is_short = np.diff(bounds)[failed] <= _MAX_SHORT_WORD_LENGTH
        short_words = failed[is_short]
        long_words = failed[~is_short]
        encodings = [
            _to_list_array(tokens, token_bounds),
            _to_list_array(
                *self.merge_together(
                    symbols, bounds[short_words], bounds[short_words + 1]
                )
            ),
            pa.array(
                [
                    self.merge_alone(symbols[bounds[w] : bounds[w + 1]].tolist())
                    for w in long_words
                ],
                _TOKEN_LIST_TYPE,
            ),
        ]
        take_indices = np.arange(len(bounds) - 1)
        take_indices[np.concatenate([short_words, long_words])] = len(
            take_indices
        ) + np.arange(len(failed))
        return pa.concat_arrays(encodings).take(take_indices)

    def speculate(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match from the left. Return the tokens and their word bounds."""
        word_end = np.repeat(bounds[1:], np.diff(bounds))
        longest = symbols.copy()
        token_end = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes * self._size + symbols[starts + length])
                + 1
            )
            length += 1
            hits = np.flatnonzero(self._token_at[nodes] >= 0)
            longest[starts[hits]], token_end[starts[hits]] = (
                self._token_at[nodes[hits]],
                starts[hits] + length,
            )
            active = (nodes > 0) & (starts + length < word_end[starts])
            starts, nodes = starts[active], nodes[active]

        is_token_start = np.zeros(len(symbols), bool)
        cursors = bounds[:-1][np.diff(bounds) > 0]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = token_end[cursors[token_end[cursors] < word_end[cursors]]]
        return longest[is_token_start], np.searchsorted(
            np.flatnonzero(is_token_start), bounds
        )

    def refuted(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent ``tokens``."""
        word_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        left_pos = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid = self.compatible(
            tokens[left_pos],
            tokens[left_pos + 1],
            np.full(len(left_pos), len(self._pairs)),
        )
        return pd.unique(word_indices[left_pos[~is_valid]])

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limit`` applies across its boundary.

        The merges that produced the two tokens are undone in reverse order. At each step, the pair at the boundary
        must not have a merge that precedes the one just undone. For equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            would_merge = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[pending[would_merge]] = False
            active = ~would_merge & ((self._rank[left] >= 0) | (self._rank[right] >= 0))
            pending = pending[active]
            left = left[active]
            right = right[active]
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._rights[left_rank], left)
            right = np.where(undo_left, right, self._lefts[right_rank])
        return is_compatible

    def merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run exact BPE on a batch of short words, applying each word's leftmost lowest-rank merge at every step.

        Each word is one row of a matrix, where -1 marks padding and slots emptied by a merge.
        Return the tokens and their word bounds.
        """
        width = _MAX_SHORT_WORD_LENGTH + 1
        no_merge = len(self._pairs)
        symbol_indices = starts[:, None] + np.arange(width)
        tokens = np.where(
            symbol_indices < ends[:, None],
            symbols.take(symbol_indices, mode="clip"),
            -1,
        ).ravel()
        prev_pos = np.arange(-1, len(tokens) - 1)
        next_pos = np.arange(1, len(tokens) + 1)
        ranks = np.full(len(tokens), no_merge, np.int32)
        active_words = np.arange(len(starts))
        changed = np.flatnonzero(tokens >= 0)
        while len(active_words):
            left = tokens[changed]
            right = tokens[next_pos[changed] % len(tokens)]
            pair_ranks = self._pairs.get_indexer(left * self._size + right)
            ranks[changed] = np.where(
                (pair_ranks >= 0) & (left >= 0) & (right >= 0), pair_ranks, no_merge
            )
            pos = active_words * width + ranks.reshape(-1, width)[active_words].argmin(
                axis=1
            )
            pos = pos[ranks[pos] < no_merge]
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                self._merged[ranks[pos]],
                -1,
                no_merge,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            active_words = pos // width
            changed = np.concatenate([prev_pos[pos], pos])
        token_mask = tokens.reshape(-1, width) >= 0
        return tokens[token_mask.ravel()], offsets(token_mask.sum(axis=1))

    def merge_alone(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on one word of any length, using a heap to avoid rescanning all pairs for each merge."""
        tokens: list[int | None] = [*symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        get_rank = self._rank_of_pair.get
        size = self._size
        ranks = [
            get_rank(left * size + right) for left, right in zip(symbols, symbols[1:])
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[pos], ranks[removed] = (
                self._merged.item(rank),
                None,
                None,
                None,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if tokens[left] is not None and tokens[right] is not None:
                    ranks[left] = rank = get_rank(tokens[left] * size + tokens[right])
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]


def _to_list_array(tokens: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), tokens.astype(np.int32))
