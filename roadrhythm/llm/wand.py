"""Block-max WAND (Ding and Suel 2011) over one shard of an inverted index.

All posting lists are split at the same document boundaries, so a block holds one segment of each
list. The search iterates over the blocks and runs WAND's three steps for many queries at once:

1. Shallow move. Sum the block maxima of a query's terms. If the sum is below the query's threshold
   (its k-th best score so far), skip the block without reading any postings.
2. Pivoting. Traverse the block's short lists. A document is a pivot if its partial score plus the
   block maxima of the long lists reaches the threshold.
3. Full evaluation. Score the long lists for pivots only. New hits raise the threshold.

Impacts are integer multiples of `SCORE_UNIT`, so sums are exact in any order and identical
documents get the same score in every shard.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from roadrhythm.llm.arrays import (
    Ragged,
    iter_bounded_slices,
    find_in_sorted,
    concat_ranges,
    sorted_distinct,
)

SCORE_UNIT = 2.0**-30

# A posting list is long if it contains at least this fraction of its block's documents.
_LONG_POSTING_LIST_RATIO = 1 / 12
_TERMS_PER_STEP = 1 << 16
_QUERIES_PER_STEP = 1 << 10


@dataclass(frozen=True)
class Bm25:
    """The BM25 ranking function with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term, which is always positive."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def impacts(
        self, idf: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to a document's score, in units of `SCORE_UNIT`."""
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return np.ceil(
            idf * ((self.k1 + 1) / SCORE_UNIT) / (1 + length_norm / term_freqs)
        )


class QueryBatch(NamedTuple):
    """A batch of queries in compressed sparse row (CSR) layout.

    Query ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` in ``terms`` and ``counts``. ``terms``
    holds indices into the sorted ``vocabulary`` and into ``idf``.
    """

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray


class Block(NamedTuple):
    """A block of documents, their sorted ``terms``, and each term's ``postings`` and ``counts``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    max_counts: np.ndarray
    postings: Ragged
    counts: np.ndarray


class ShardSearch:
    """Tracks the top ``k`` documents per query across the blocks visited so far."""

    def __init__(self, queries: QueryBatch, bm25: Bm25, k: int):
        self._queries = queries
        self._bm25 = bm25
        self._k = k
        query_sizes = np.diff(queries.offsets)
        self._steps = list(
            iter_bounded_slices(query_sizes, _TERMS_PER_STEP, _QUERIES_PER_STEP)
        )
        self.scores = np.zeros((len(query_sizes), k))
        self.doc_ids = np.zeros((len(query_sizes), k), np.int64)
        self.evaluated_pairs = 0

    def visit(self, block: Block) -> None:
        """Search ``block`` for every query whose top-k results it could improve."""
        posting_lists = _OpenLists(block, self._queries, self._bm25)
        for query_slice in self._steps:
            self._search(posting_lists, query_slice)

    def _search(self, posting_lists: "_OpenLists", query_slice: slice) -> None:
        offsets = self._queries.offsets[query_slice.start : query_slice.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        offsets = offsets - offsets[0]
        list_indices = posting_lists.number_of_term.take(self._queries.terms[entries])
        query_term_freqs = self._queries.counts[entries]
        # Evaluate ties too, since the lower doc id wins a tie. A score of 0 is never a hit.
        thresholds = self.scores[query_slice, -1].clip(min=1)

        upper_bounds = Ragged(
            posting_lists.maxima.take(list_indices) * query_term_freqs, offsets
        )
        is_active = upper_bounds.sums() >= thresholds
        if not is_active.any():
            return
        active_queries = np.flatnonzero(is_active)
        thresholds = thresholds[is_active]
        active_entries = np.flatnonzero(
            np.repeat(is_active, upper_bounds.sizes) & (upper_bounds.values > 0)
        )
        query_indices = np.repeat(np.cumsum(is_active) - 1, upper_bounds.sizes)[
            active_entries
        ]
        list_indices = list_indices[active_entries]
        query_term_freqs = query_term_freqs[active_entries]

        is_long = list_indices < posting_lists.long_lists
        long = np.flatnonzero(is_long)
        short = np.flatnonzero(~is_long)
        partial_scores = posting_lists.walk(
            query_indices[short],
            list_indices[short],
            query_term_freqs[short],
            len(active_queries),
        )
        long_bounds = np.bincount(
            query_indices[long],
            upper_bounds.values[active_entries[long]],
            len(active_queries),
        )
        is_pivot = partial_scores >= (thresholds - long_bounds)[:, None]
        pivot_queries = np.flatnonzero(is_pivot.any(axis=1))
        pivot_docs = np.flatnonzero(is_pivot.any(axis=0))

        weights = np.zeros((len(active_queries), posting_lists.long_lists))
        weights[query_indices[long], list_indices[long]] = query_term_freqs[long]
        scores = weights[pivot_queries] @ posting_lists.long_impacts[pivot_docs].T
        scores += partial_scores[pivot_queries].take(pivot_docs, axis=1)
        self.evaluated_pairs += scores.size
        self._admit(
            query_slice.start + active_queries[pivot_queries],
            scores,
            posting_lists.doc_ids[pivot_docs],
        )

    def _admit(
        self, query_indices: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        rows, columns = np.nonzero(
            scores >= self.scores[query_indices, -1:].clip(min=1)
        )
        updated_queries = sorted_distinct(query_indices[rows])
        all_queries = np.append(
            np.repeat(updated_queries, self._k), query_indices[rows]
        )
        all_scores = np.append(self.scores[updated_queries], scores[rows, columns])
        all_ids = np.append(self.doc_ids[updated_queries], doc_ids[columns])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            all_scores[top_k],
            all_ids[top_k],
        )


class _OpenLists:
    """A block's posting lists for the queried terms, indexed with the long lists first.

    Terms missing from the block map to a sentinel index after the last list, with a maximum of 0.
    Postings are decoded into impacts lazily, on first use.
    """

    def __init__(self, block: Block, queries: QueryBatch, bm25: Bm25):
        vocab_indices = find_in_sorted(queries.vocabulary, block.terms)
        is_long = block.postings.sizes >= max(
            _LONG_POSTING_LIST_RATIO * len(block.doc_ids), 2
        )
        long, short = (
            np.flatnonzero((vocab_indices >= 0) & mask) for mask in (is_long, ~is_long)
        )
        self._block = block
        self._bm25 = bm25
        self._asked = np.append(long, short)
        self._idf = queries.idf[vocab_indices[self._asked]]
        self.doc_ids = block.doc_ids
        self.long_lists = len(long)
        self.number_of_term = np.full(
            len(queries.vocabulary), len(self._asked), np.int32
        )
        self.number_of_term[vocab_indices[self._asked]] = np.arange(len(self._asked))
        maxima = bm25.impacts(
            self._idf, block.max_counts[self._asked], block.lengths.min()
        )
        self.maxima = np.append(maxima, 0)

    @cached_property
    def _decoded(self) -> tuple[Ragged, np.ndarray]:
        block = self._block
        postings = block.postings.take(self._asked)
        term_freqs = (
            Ragged(block.counts, block.postings.offsets).take(self._asked).values
        )
        idf = np.repeat(self._idf, postings.sizes)
        return postings, self._bm25.impacts(
            idf, term_freqs, block.lengths[postings.values]
        )

    @cached_property
    def long_impacts(self) -> np.ndarray:
        """Dense impact matrix with one row per document and one column per long posting list."""
        postings, impacts = self._decoded
        list_indices = Ragged(
            postings.values, postings.offsets[: self.long_lists + 1]
        ).owners()
        matrix = np.zeros((len(self.doc_ids), self.long_lists))
        matrix[postings.values[: len(list_indices)], list_indices] = impacts[
            : len(list_indices)
        ]
        return matrix

    def walk(
        self,
        query_indices: np.ndarray,
        list_indices: np.ndarray,
        query_term_freqs: np.ndarray,
        num_queries: int,
    ) -> np.ndarray:
        """Accumulate the given posting lists into a query-by-document matrix of partial scores."""
        postings, impacts = self._decoded
        starts = postings.offsets.take(list_indices)
        sizes = postings.offsets.take(list_indices + 1) - starts
        num_docs = len(self.doc_ids)
        posting_indices = concat_ranges(starts, sizes)
        flat_indices = np.repeat(
            query_indices * num_docs, sizes
        ) + postings.values.take(posting_indices)
        contributions = np.repeat(query_term_freqs, sizes) * impacts.take(
            posting_indices
        )
        return np.bincount(flat_indices, contributions, num_queries * num_docs).reshape(
            num_queries, num_docs
        )
