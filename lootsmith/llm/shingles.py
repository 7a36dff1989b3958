"""Word shingling and circulant MinHash signatures for a single text."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_UNIVERSE_BITS = 22
_SHINGLES_PER_BATCH = 256


def _tokenize(text: str) -> list[bytes]:
    return text.encode().lower().split()


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words, with ASCII letters lowercased.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = _tokenize(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_rows(rows: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Compute a 64-bit hash for each row of an unsigned integer matrix."""
    state = np.zeros(len(rows), np.uint64) + np.asarray(seed, np.uint64)
    for column in rows.T:
        state = (state * np.uint64(0x9E3779B97F4A7C15) + column) * np.uint64(
            0xBF58476D1CE4E5B9
        )
        state ^= state >> np.uint64(31)
    return state


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return the same shingles as ``shingle_set``, as sorted 64-bit hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, _tokenize(text)), np.uint64)
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(
        hash_rows(sliding_window_view(word_hashes, min(width, len(word_hashes))))
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class CirculantMinHash:
    """MinHash using only two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation randomizes the set's positions in the universe. Signature coordinate ``k``
    is the minimum over those positions of the second permutation, circularly shifted by ``k``. All
    shifts of an element are adjacent in memory, so each shingle costs one contiguous read instead
    of one hash per coordinate.
    """

    def __init__(self, num_hashes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << _UNIVERSE_BITS, dtype="u4")
        self.scatter = rng.permutation(universe)
        self.ranking = rng.permutation(universe)
        wrapped = np.append(self.ranking, self.ranking[: num_hashes - 1])
        self._shifts = sliding_window_view(wrapped, num_hashes)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return each shingle's position under the first permutation."""
        return self.scatter[hashes >> np.uint64(64 - _UNIVERSE_BITS)]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of shingle hashes."""
        positions = self.positions(hashes)
        step = _SHINGLES_PER_BATCH
        minima = np.full(self._shifts.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(positions), step):
            minima = np.minimum(
                minima, self._shifts[positions[start : start + step]].min(axis=0)
            )
        return minima
