"""Apply byte pair encoding (BPE) merges to byte-level words."""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

MAX_SHORT_WORD_LENGTH = 64
"""Words longer than this many bytes are merged with a heap, as a scan per merge is quadratic."""

_NO_MERGE = np.iinfo(np.uint32).max


def _delete_entry_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix`` without entry ``columns[i]`` of each row ``i``, shifting the rest left."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


class MergeTable:
    """BPE merge rules as rows of ``(left, right, merged)`` token ids, ranked by row index."""

    def __init__(self, rows: np.ndarray) -> None:
        self._pairs = pd.Index(rows[:, 0].astype(np.int64) << 32 | rows[:, 1])
        self._merged = rows[:, 2]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def scan(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a batch of short words (slices of ``symbols``) and yield word indices and token ids.

        Each word has a row of tokens and a contiguous row of ranks, one per adjacent token pair.
        Each iteration merges the lowest-ranked pair (leftmost on ties) and recomputes the ranks of
        the two neighbouring pairs. Words with the same token count are processed together, then
        batched with the words that started out one token shorter.
        """
        max_length = lengths.max(initial=0)
        word_ids = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = tokens[:, 1:].astype(np.uint32)
        for length in range(max_length, 0, -1):
            new_word_ids = np.flatnonzero(lengths == length)
            new_tokens = symbols[starts[new_word_ids, None] + np.arange(length)]
            word_ids = np.append(word_ids, new_word_ids)
            tokens = np.vstack([tokens, new_tokens])
            if length == 1:
                yield word_ids, tokens
                return
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            active = min_ranks != _NO_MERGE
            yield word_ids[~active], tokens[~active]
            word_ids, pos = word_ids[active], pos[active]
            tokens = _delete_entry_per_row(tokens[active], pos)
            ranks = _delete_entry_per_row(ranks[active], pos)
            tokens[np.arange(len(pos)), pos] = self._merged[min_ranks[active]]
            for adjacent_pos in (pos - 1, pos):
                rows = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < length - 2))
                left = adjacent_pos[rows]
                ranks[rows, left] = self._ranks(
                    tokens[rows, left], tokens[rows, left + 1]
                )

    def by_heap(self, symbols: Sequence[int]) -> list[int]:
        """Apply the same merges as ``scan`` to one word of any length in ``O(n log n)`` time."""
        tokens = [*symbols, None]
        size = len(symbols)
        heap = []
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 2))

        def get_rank(pos: int) -> int | None:
            left, right = tokens[pos], tokens[next_pos[pos]]
            is_mergeable = (
                None not in (left, right) and (left << 32 | right) in self._pairs
            )
            return self._pairs.get_loc(left << 32 | right) if is_mergeable else None

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank * size + pos)

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token is not None]
