"""K-nearest-neighbour document classification in a latent semantic space.

A text's features are its words, word shapes, bytes, and word and trigram repetition counts.
Latent semantic analysis (LSA) reduces their TF-IDF weights to a low-dimensional vector. The
training vectors are broadcast, and each block of documents is multiplied against all of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecensus.llm.arrays import mix64, segment_ids, pack, unpack
from carecensus.llm.runtime import (
    Batches,
    make_arrow_udf,
    select_id_and_text,
    map_batches,
    iter_slices,
    text_slices,
)
from carecensus.llm.words import Bags, Words

# Number of columns in each feature group, in the order returned by `_term_counts`.
_WORDS, _SHAPES, _BYTES, _RECURRENCES = _FAMILIES = 512, 256, 256, 16
_NUM_TERMS = sum(_FAMILIES)

# Byte classes: lowercase (including non-ASCII), uppercase and digit. Other bytes map to themselves.
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
_BYTE_KINDS[ord("a") : ord("z") + 1] = _BYTE_KINDS[0x80:] = ord("a")
_BYTE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_KINDS[ord("0") : ord("9") + 1] = ord("0")

_BLOCK_ROWS = 256

# Maximum training sample size. Limits the features collected to the driver to about 100 MB.
MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class NeighbourClassifier:
    """A k-NN model: labelled unit vectors, plus the IDF weights and LSA axes that embed a text."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 10_000,
        dimensions: int = 64,
        neighbours: int = 7,
    ) -> "NeighbourClassifier":
        """Fit on the texts of at most ``max_examples`` of the ``(doc_id, label)`` rows.

        Rows are sampled by a hash of the id. Null ids and labels other than 0 and 1 are ignored.
        Each id yields one example, and multiple labels for a document are averaged.
        """
        if max_examples > MAX_EXAMPLES:
            raise ValueError(
                f"At most {MAX_EXAMPLES} examples can be fitted and broadcast."
            )
        terms, targets = _sample_examples(docs, labels, max_examples)
        idf = (
            np.log(
                (1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)),
                dtype=np.float32,
            )
            + 1
        )
        blocks = np.array_split(terms, len(terms) // 1024 + 1)
        gram = sum(
            block.T @ block
            for block in (_tfidf_weights(block, idf) for block in blocks)
        )
        axes = np.linalg.eigh(gram.astype(np.float64))[1][:, -dimensions:].astype(
            np.float32
        )
        vectors = np.vstack(
            [_l2_normalize(_tfidf_weights(block, idf) @ axes) for block in blocks]
        )
        return cls(idf, axes, vectors, targets, neighbours)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (mean neighbour label weighted by cosine similarity) and ``predicted``.

        ``predicted`` is 1 if the score is at least 0.5. Examples tied with the k-th neighbour are
        included. A text with no similar example, such as a null or empty one, gets the mean
        training label, or 0.5 if there are no examples. Only the ``text`` column is used.
        """
        scored = docs.withColumn("score", self._score_column(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows with a predicted label of 1, unchanged."""
        return docs.where(self._score_column(docs.sparkSession) >= 0.5)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space; texts with no words get zero vectors."""
        return _l2_normalize(
            _tfidf_weights(_term_features(texts), self.idf) @ self.axes
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Score a block of vectors by a weighted vote of their nearest neighbours."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        cutoff = np.maximum(np.partition(similarities, kth)[:, [kth]], np.float32(1e-6))
        row, example = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.labels)
        )
        weights = similarities[row, example].astype(np.float64)
        total = np.bincount(row, weights, len(vectors))
        votes = np.bincount(row, weights * self.labels[example], len(vectors))
        return np.divide(
            votes, total, np.full(len(vectors), self.labels.mean()), where=total > 0
        )

    def _score_column(self, spark: SparkSession) -> Column:
        model = spark.sparkContext.broadcast(self)

        def score_texts(texts: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for rows in iter_slices(texts):
                vectors = model.value.embed(texts[rows])
                blocks = np.split(
                    vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS)
                )
                scores += map(model.value.vote, blocks)
            return pa.array(np.concatenate(scores))

        return make_arrow_udf(spark, score_texts, "double")(
            F.col("text").cast("string")
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of a training sample. The texts stay on the executors."""

    def featurize(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            terms = pack(
                _term_features(batch["text"]).ravel(),
                _NUM_TERMS * np.arange(len(batch) + 1),
            )
            yield batch.select(["doc_id", "label"]).append_column("terms", terms)

    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    sampled_docs = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    examples = (
        map_batches(sampled_docs, featurize, "doc_id long, label double, terms binary")
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = unpack(examples["terms"].combine_chunks(), np.float16)[0].reshape(
        -1, _NUM_TERMS
    )
    return terms, examples["label"].to_numpy()


def _term_features(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies, normalized per feature group to be length-invariant."""
    words = Words.of(texts)
    groups = [
        _l2_normalize(np.sqrt(counts, dtype=np.float32))
        for counts in _term_counts(words)
    ]
    return (np.hstack(groups) * (np.diff(words.bounds) > 0)[:, None]).astype(np.float16)


def _term_counts(words: Words) -> list[np.ndarray]:
    def count_terms(
        terms: np.ndarray, bounds: np.ndarray, width: int, weights=None
    ) -> np.ndarray:
        flat_indices = segment_ids(bounds) * width + terms.astype(np.int64)
        return np.bincount(flat_indices, weights, (len(bounds) - 1) * width).reshape(
            -1, width
        )

    def count_repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        bags = Bags.of(hashes, bounds)
        width = _RECURRENCES // 2
        log2_buckets = np.minimum(np.frexp(bags.counts)[1], width) - 1
        return count_terms(log2_buckets, bags.bounds, width, bags.counts)

    hashes = words.hashes()
    first, last = (
        _BYTE_KINDS[words.content[pos]] for pos in (words.starts, words.stops - 1)
    )
    shapes = mix64(first << 8 | last, np.minimum(words.stops - words.starts, 12) // 3)
    return [
        count_terms(hashes & (_WORDS - 1), words.bounds, _WORDS),
        count_terms(shapes & (_SHAPES - 1), words.bounds, _SHAPES),
        count_terms(words.content, words.text_bounds, _BYTES),
        np.hstack(
            [count_repeats(hashes, words.bounds), count_repeats(*words.shingles(3))]
        ),
    ]


def _tfidf_weights(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF weights, L2-normalized within each feature group."""
    groups = np.split(terms * idf, np.cumsum(_FAMILIES)[:-1], axis=1)
    return np.hstack([_l2_normalize(group) for group in groups])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
