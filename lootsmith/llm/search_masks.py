"""Top-k search within one corpus segment using term presence masks.

A document's mask records which query terms it contains, and the sum of those terms' maximum impacts
is an upper bound on its score. Document sets are bitmaps stored as Python integers. ANDing a set
with a term's bitmap splits it by that term, and splitting by every term yields groups that share a
mask. The set with the highest upper bound is always split next, so masks are produced in descending
order of their bound, and those that cannot reach the top k are pruned.

For long queries, nearly every document has a unique mask, and splitting would take one step per
document and term. In that case, the same groups are built from the postings instead: each posting
ORs its term's bit into its document's mask.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop
from itertools import groupby

import numpy as np

SPLIT_TERMS = 64
"""Maximum number of terms for bitmap splitting. Affects the search strategy, never the results."""


def _indices_to_bitmap(indices: np.ndarray) -> int:
    bits = np.zeros(indices.max() + 1, bool)
    bits[indices] = True
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _bitmap_to_indices(bitmap: int) -> np.ndarray:
    packed = np.frombuffer(
        bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little").view(bool))


class TopK:
    """A min-heap of the ``size`` highest positive scores so far, with ties broken by lowest id."""

    def __init__(self, size: int) -> None:
        self._size, self._heap = size, []
        self.floor = 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add candidate documents and raise ``floor`` to the minimum competitive score."""
        for i in np.lexsort((ids, -scores))[: self._size]:
            if scores[i] < self.floor:
                break
            push = heappush if len(self._heap) < self._size else heappushpop
            push(self._heap, (int(scores[i]), -int(ids[i])))
        if len(self._heap) == self._size:
            self.floor = self._heap[0][0]

    def hits(self) -> list[tuple[int, int]]:
        """Return ``(id, score)`` pairs in arbitrary order."""
        return [(-neg_id, score) for score, neg_id in self._heap]


class IndexSegment:
    """An inverted index over the documents in ``ids``, with one posting per document-term pair.

    Posting ``n`` records that ``terms[n]`` adds ``impacts[n]`` to the score of the document at
    ``doc_indices[n]``.
    """

    def __init__(
        self,
        ids: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        posting_keys = terms.astype(np.int64) * len(ids) + doc_indices
        order = np.argsort(posting_keys)
        self._ids = ids
        self._cells = posting_keys[order]
        self._impacts = impacts[order]
        starts = np.flatnonzero(np.diff(terms[order], prepend=-1))
        unique_terms = terms[order[starts]].tolist()
        self._maxima = dict(
            zip(unique_terms, np.maximum.reduceat(self._impacts, starts).tolist())
        )
        self._holders = dict(
            zip(unique_terms, np.split(doc_indices[order].astype(np.int32), starts[1:]))
        )
        self._bitmaps = {}

    def mask_groups(
        self, query: list[int], top_k: TopK
    ) -> Iterator[tuple[list[int], int]]:
        """Yield each mask's terms and document bitmap by descending bound, down to ``top_k.floor``."""
        terms = sorted(
            filter(self._maxima.get, query), key=self._maxima.get, reverse=True
        )
        build_groups = (
            self._split_by_terms
            if len(terms) <= SPLIT_TERMS
            else self._gather_by_document
        )
        return build_groups(terms, [self._maxima[term] for term in terms], top_k)

    def _split_by_terms(
        self, terms: list[int], max_impacts: list[int], top_k: TopK
    ) -> Iterator[tuple[list[int], int]]:
        self._bitmaps |= {
            x: _indices_to_bitmap(self._holders[x])
            for x in terms
            if x not in self._bitmaps
        }
        bitmaps = [self._bitmaps[term] for term in terms]
        heap = [(-sum(max_impacts), 0, (1 << len(self._ids)) - 1)]
        while heap and -heap[0][0] >= top_k.floor:
            neg_bound, depth, group = heappop(heap)
            # Documents containing the next term keep the highest bound, so they need no requeueing.
            for i in range(depth, len(terms)):
                matching_docs = group & bitmaps[i]
                if (
                    matching_docs != group
                    and -neg_bound - max_impacts[i] >= top_k.floor
                ):
                    heappush(
                        heap, (neg_bound + max_impacts[i], i + 1, group ^ matching_docs)
                    )
                if not (group := matching_docs):
                    break
            else:
                yield [
                    term for term, bitmap in zip(terms, bitmaps) if group & bitmap
                ], group

    def _gather_by_document(
        self, terms: list[int], max_impacts: list[int], top_k: TopK
    ) -> Iterator[tuple[list[int], int]]:
        postings = [self._holders[term] for term in terms]
        term_ids = np.array(terms)
        posting_docs = np.concatenate(postings)
        order = np.argsort(posting_docs, kind="stable")
        bits = np.repeat(np.arange(len(terms)), list(map(len, postings)))[order]
        doc_indices, starts, counts = np.unique(
            posting_docs[order], return_index=True, return_counts=True
        )
        bounds = np.add.reduceat(np.array(max_impacts)[bits], starts)
        for bound, tied_indices in groupby(np.argsort(-bounds), bounds.item):
            groups = defaultdict(int)
            for i in tied_indices:
                groups[
                    _indices_to_bitmap(bits[starts[i] : starts[i] + counts[i]])
                ] |= 1 << doc_indices.item(i)
            for mask, group in groups.items():
                if bound < top_k.floor:
                    return
                yield term_ids[_bitmap_to_indices(mask)].tolist(), group

    def search(self, query: list[int], top_k: TopK) -> None:
        """Update ``top_k`` with the exact score of every document that could qualify."""
        for mask_terms, group in self.mask_groups(query, top_k):
            doc_indices = _bitmap_to_indices(group)
            postings = self._cells.searchsorted(
                np.array(mask_terms)[:, None] * len(self._ids) + doc_indices
            )
            top_k.offer(self._impacts[postings].sum(axis=0), self._ids[doc_indices])
