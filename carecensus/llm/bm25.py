"""BM25 over hashed terms: corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from carecensus.llm.arrays import segment_ids, concat_ranges, run_starts
from carecensus.llm.words import Bags

# Document frequencies are bucketed by the low bits of the term hash to bound the table size.
FREQUENCY_SLOTS = 1 << 20

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class CorpusStatistics:
    idf: np.ndarray
    mean_words: float
    # IDF of a term that appears in exactly one document.
    sole_idf: float

    @classmethod
    def of(cls, doc_freqs: np.ndarray, n_docs: int, words: int) -> "CorpusStatistics":
        doc_freqs = np.minimum(np.append(doc_freqs, 1), n_docs)
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return cls(idf[:-1], max(words, 1) / max(n_docs, 1), idf[-1])


class ShardIndex:
    """Inverted index of a shard's documents, which are numbered from 0."""

    def __init__(self, terms: Bags, words: np.ndarray, statistics: CorpusStatistics):
        idf = statistics.idf[terms.elements & (FREQUENCY_SLOTS - 1)]
        doc_indices = segment_ids(terms.bounds).astype(np.int32)
        norms = (K1 * (1 - B + B * words / statistics.mean_words)).astype(np.float32)
        weights = idf * terms.counts
        term_scores = weights * (K1 + 1) / (terms.counts + norms[doc_indices])

        postings = terms.elements.astype(np.uint64) << 32
        postings |= np.arange(len(postings), dtype=np.uint32)
        postings.sort()
        order = postings.astype(np.uint32)
        is_list_start = run_starts(terms.elements[order])
        self._documents = doc_indices[order]
        self._gains = term_scores[order]
        self._list_bounds = np.append(np.flatnonzero(is_list_start), len(is_list_start))
        self._list_sizes = np.diff(self._list_bounds)

        # Posting list and query weight of each document's terms. Single-document terms weigh 0.
        self._term_bounds = terms.bounds
        self._list_of = np.empty(len(order), np.int32)
        self._list_of[order] = np.cumsum(is_list_start, dtype=np.int32) - 1
        self._query_weights = weights * (self._list_sizes > 1)[self._list_of]

    def neighbours(
        self, seed: int, unused: np.ndarray, query_terms: int | None
    ) -> Iterator[int]:
        """Yield unused documents matching any of the seed's query terms, highest score first.

        The query is the seed document's top ``query_terms`` terms by TF-IDF, among those that also
        appear in another document in the shard. If ``query_terms`` is None, all of them are used.
        """
        seed_slice = slice(self._term_bounds[seed], self._term_bounds[seed + 1])
        list_ids = self._list_of[seed_slice]
        weights = self._query_weights[seed_slice]
        if query_terms and len(list_ids) > query_terms:
            list_ids = list_ids[
                weights >= np.partition(weights, -query_terms)[-query_terms]
            ]
        postings = concat_ranges(
            self._list_bounds[list_ids], self._list_sizes[list_ids]
        )
        scores = (
            np.bincount(self._documents[postings], self._gains[postings], len(unused))
            * unused
        )
        # A few neighbours are enough to fill a sequence, so use repeated argmax instead of sorting.
        while scores[best := scores.argmax()] > 0:
            scores[best] = 0
            yield best
