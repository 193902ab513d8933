"""Near-duplicate detection using weighted Jaccard similarity over bags of word shingles.

1. Compute a BagMinHash signature for each text and deduplicate texts with identical bags.
2. Group texts into candidate clusters if their signatures share an LSH band and are similar enough.
3. Fetch only the candidates' texts, once each, and link them based on their exact overlap.
4. Take the connected components of those links as the duplicate classes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecensus.distributed.graphs import connected_components
from carecensus.distributed.joins import spread_join
from carecensus.llm import bag_minhash
from carecensus.llm.arrays import mix64, pack, concat_ranges, unpack
from carecensus.llm.runtime import (
    Batches,
    join_lookup,
    select_id_and_text,
    map_batches,
    iter_slices,
    store,
    text_slices,
    temp_column_name,
)
from carecensus.llm.tiles import smallest_in_component, spanning_links
from carecensus.llm.words import Bags, Words
from carecensus.sources.workspace import stores_result

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# Number of shingles that count as one row when sizing a block of texts.
_SHINGLES_PER_ROW = 1024

_INCIDENCE_CELLS = 1 << 22


@stores_result
def near_duplicate_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    block_rows: int = 256,
) -> DataFrame:
    """Assign every row to a near-duplicate class, returning ``(doc_id, class_id, kept)``.

    The smallest id in each class is used as its ``class_id`` and marked as kept.

    Two texts are linked if their weighted Jaccard similarity (the sum of minimum shingle counts
    over the sum of maximum counts) is at least ``threshold``, and classes are transitive. Words are
    split on whitespace and lowercased. No link is below the threshold; with the default bands, a
    pair exactly at the threshold has a false negative rate of 1 in 20,000.

    A text shorter than one shingle matches only texts with the same words, so null and empty
    texts form one class. Rows that share an id are treated as one document, linked through any of
    their texts. A row with a null id is never linked, has a null class and is kept.
    """
    texts = select_id_and_text(docs).withColumnRenamed("doc_id", "id")
    hasher = partial(
        _compute_signatures, shingle_words=shingle_words, size=bands * band_size
    )
    sigs = store(
        map_batches(
            texts, hasher, "id long, bag binary, shingles long, signature binary"
        )
    )
    with_id = sigs.where("id IS NOT NULL")
    distinct = store(
        with_id.groupBy("bag", "shingles", "signature").agg(F.min("id").alias("id"))
    )
    exact_links = spread_join(
        with_id.select("bag", F.col("id").alias("src")),
        distinct.select("bag", F.col("id").alias("dst")),
        ["bag"],
    ).where("src != dst")

    band_bytes = 2 * band_size
    keys = (
        F.xxhash64(
            F.lit(band), F.substring("signature", 1 + band * band_bytes, band_bytes)
        )
        for band in range(bands)
    )
    std_error = math.sqrt(threshold * (1 - threshold) / (bands * band_size))
    candidates = spanning_links(
        distinct.select(
            F.explode(F.array(*keys)).alias("group"), "id", F.lit(1).alias("size")
        ),
        distinct.select("id", "signature"),
        partial(_signatures_agree, share=threshold - _STANDARD_ERRORS * std_error),
        block_rows,
    )

    clusters = connected_components(candidates).toDF("id", "group")
    sizes = distinct.select(
        "id", F.ceil(F.col("shingles") / _SHINGLES_PER_ROW).alias("size")
    )
    links = spanning_links(
        store(clusters.join(sizes, "id")),
        store(
            join_lookup(texts, clusters.select("id"), ["id"], "left_semi").distinct()
        ),
        partial(_bags_overlap, shingle_words=shingle_words, threshold=threshold),
        block_rows,
    )

    classes = smallest_in_component(
        store(links.union(exact_links.select("src", "dst")))
    )
    class_id = F.coalesce("smallest", "id")
    return sigs.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per class from :func:`near_duplicate_classes`, plus all rows with a null id.

    If several rows share the kept id, the one whose text sorts last is retained.
    """
    id_counts = (
        near_duplicate_classes(docs, **options)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    excluded_ids = id_counts.where("count > 1 OR NOT kept").select("doc_id")
    unique_docs = join_lookup(docs, excluded_ids, ["doc_id"], "left_anti").select(
        docs["*"]
    )
    duplicate_ids = store(id_counts.where("count > 1 AND kept").select("doc_id"))
    if duplicate_ids.isEmpty():
        return unique_docs
    row_number_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    return unique_docs.unionByName(
        join_lookup(docs, duplicate_ids, ["doc_id"], "left_semi")
        .withColumn(row_number_col, F.row_number().over(window))
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    return Bags.of(
        *Words.of(texts, lower=True).shingles(shingle_words, keep_short=True)
    )


def _compute_signatures(batches: Batches, shingle_words: int, size: int) -> Batches:
    for batch in text_slices(batches):
        bags = _shingle_bags(batch["text"], shingle_words)
        rows, starts = np.arange(len(batch) + 1), bags.bounds[:-1]
        hashes = [
            np.add.reduceat(mix64(bags.elements, k * bags.counts), starts)
            for k in (1, -1)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "bag": pack(np.column_stack(hashes).ravel(), 2 * rows),
                "shingles": np.add.reduceat(bags.counts, starts),
                "signature": pack(
                    bag_minhash.compute_signatures(bags, size).ravel(), size * rows
                ),
            }
        )


def _signatures_agree(
    tile: pa.RecordBatch, probes: np.ndarray, targets: np.ndarray, share: float
) -> np.ndarray:
    signatures = unpack(tile["signature"], np.uint16)[0].reshape(len(tile), -1)
    match_counts = (signatures[probes, None] == signatures[targets]).sum(
        axis=2, dtype=np.uint16
    )
    return match_counts >= share * signatures.shape[1]


def _bags_overlap(
    tile: pa.RecordBatch,
    probes: np.ndarray,
    targets: np.ndarray,
    shingle_words: int,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the pairs whose weighted Jaccard similarity meets the threshold.

    Overlaps are dot products of incidence matrix rows. Each occurrence of a shingle is treated as
    a distinct item, which converts the bags to sets.
    """
    items, sizes = [], []
    for rows in iter_slices(tile["text"]):
        bags = _shingle_bags(tile["text"][rows], shingle_words)
        items.append(
            mix64(np.repeat(bags.elements, bags.counts), concat_ranges(0, bags.counts))
        )
        sizes.append(np.add.reduceat(bags.counts, bags.bounds[:-1]))
    sizes = np.concatenate(sizes)
    _, codes, doc_freq = np.unique(
        np.concatenate(items), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[codes] > 1
    row = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    column = (np.cumsum(doc_freq > 1) - 1)[codes[is_shared]]

    overlap = np.zeros((len(probes), len(targets)))
    n_columns = np.count_nonzero(doc_freq > 1)
    step = _INCIDENCE_CELLS // len(tile)
    for start in range(0, n_columns, step):
        in_chunk = (column >= start) & (column < start + step)
        incidence = np.zeros((len(tile), min(step, n_columns - start)), np.float32)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlap += incidence[probes] @ incidence[targets].T
    return overlap / (sizes[probes, None] + sizes[targets] - overlap) >= threshold
