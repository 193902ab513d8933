"""Retrieval-based sequence packing: place related documents in the same training sequence.

1. A first pass computes the corpus's BM25 statistics. A document's routing signature is a series
   of min-hashes of its terms, weighted by term frequency and IDF, so documents that share rare
   terms tend to get the same hashes.
2. Documents are range-partitioned by signature into shards of roughly equal size. Ties on one
   min-hash are broken by the next, and only identical signatures fall back to a random key.
3. Each shard gets an inverted index. A seed document starts a sequence, and its top-ranked unused
   neighbours fill it. The document that overflows becomes the seed of the next sequence.

The search is approximate: neighbours in other shards are not considered.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.llm.arrays import (
    to_exponential,
    mix64,
    offsets,
    pack,
    run_starts,
    unpack,
)
from carecensus.llm.bm25 import FREQUENCY_SLOTS, CorpusStatistics, ShardIndex
from carecensus.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    runs,
    text_slices,
)
from carecensus.llm.tokenizing import ID_TYPE, broadcast_vocabulary, library_encoder
from carecensus.llm.words import Bags, Words

_COUNTER_PARTS = 64

# A sort key is a signature plus a random key. Big-endian, so byte order matches numeric order.
_ROUTE_HASHES = 4
_SORT_KEY_DTYPE = np.dtype([("route", ">u4", _ROUTE_HASHES), ("draw", ">u8")])
_SORT_KEY_BYTES = f"S{_SORT_KEY_DTYPE.itemsize}"

# Approximate number of documents sampled per shard to estimate the shard boundaries.
_SAMPLED_PER_SHARD = 256

# Per-row overhead added to the text size, so that empty documents count towards shard size too.
_ROW_BYTES = 256

_PREPARED_SCHEMA = (
    "shard long, doc_id long, draw long, words long, terms binary, counts binary, "
    "tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_tokens: int = 2048,
    shard_bytes: int = 8 << 20,
    query_terms: int = 25,
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` file and pack their token ids into sequences.

    Returns one row per document chunk: ``doc_id``, the chunk's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``ids`` as little-endian uint32 bytes. Every token belongs to exactly one chunk, and every
    sequence is full except the last of each shard. A sequence id is the shard number times 2**32
    plus the sequence's index within the shard.

    A seed is first queried with its ``query_terms`` highest-weighted terms, including ties, then
    with all its terms if space remains; unrelated documents fill the rest. Ties between neighbours
    go to the smaller id. ``end_id`` is appended to every document and is the only token of a null
    or empty text. Each row is treated as a separate document, regardless of its id.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    keyed_texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    stats_bc = spark.sparkContext.broadcast(_compute_corpus_statistics(texts))
    shard_bounds_bc = spark.sparkContext.broadcast(
        _shard_bounds(keyed_texts, stats_bc, shard_bytes)
    )
    tokenizer_bc = broadcast_vocabulary(spark, tokenizer_path)

    def tokenize_and_shard(batches: Batches) -> Batches:
        encoder = library_encoder(tokenizer_bc.value)
        key_counts = Counter()
        for batch in text_slices(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            columns = _assign_shards(
                batch, stats_bc.value, shard_bounds_bc.value, key_counts
            )
            yield pa.record_batch(
                columns | {"tokens": np.diff(bounds), "ids": pack(ids, bounds)}
            )

    def pack_shards(batches: Batches) -> Batches:
        # Tokenization is finished, so free the encoder's memory for the indexes.
        library_encoder.cache_clear()
        for shard in runs(batches, "shard"):
            yield _pack_shard(shard, stats_bc.value, sequence_tokens, query_terms)

    # Assign shards round-robin, which balances the tasks better than hash partitioning.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(len(shard_bounds_bc.value) + 1, max_partitions)
    partition_id = (F.col("shard") % n_partitions).cast("int")
    shards = map_batches(
        keyed_texts, tokenize_and_shard, _PREPARED_SCHEMA
    ).repartitionById(n_partitions, partition_id)
    return map_batches(
        shards.sortWithinPartitions("shard", "doc_id", "draw"),
        pack_shards,
        _PIECES_SCHEMA,
    )


def build_padded_sequences(
    chunks: DataFrame, *, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Concatenate document chunks into ``(sequence_id, n_tokens, ids)`` rows.

    The ids are padded to ``sequence_tokens``, unless the token count is a power of two.
    """
    sorted_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_ids, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        ).alias("ids"),
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad("ids", sequence_tokens * ID_TYPE.itemsize, padding)
    ids = F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    return sequences.withColumn("ids", ids)


def _extract_terms(texts: pa.Array) -> tuple[Bags, np.ndarray]:
    """Return the bag of hashed terms and the word count for each text."""
    words = Words.of(texts, lower=True)
    return Bags.of(words.hashes(), words.bounds, bits=32), np.diff(words.bounds)


def _compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute the corpus's BM25 statistics using a fixed-size counter array."""
    counters = np.zeros(FREQUENCY_SLOTS + 2, np.int64)
    n_counters = len(counters)
    split_indices = [FREQUENCY_SLOTS]

    def count_partition(batches: Batches) -> Batches:
        local_counters = np.zeros(n_counters, np.int64)
        frequencies, totals = np.split(local_counters, split_indices)
        for batch in text_slices(batches):
            terms, word_counts = _extract_terms(batch["text"])
            np.add.at(
                frequencies, terms.elements.view(np.int64) & (FREQUENCY_SLOTS - 1), 1
            )
            totals += len(batch), word_counts.sum()
        if totals.any():
            yield from _counter_rows(
                enumerate(np.array_split(local_counters, _COUNTER_PARTS))
            )

    def merge_counts(batches: Batches) -> Batches:
        sums = defaultdict(int)
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums[part] + np.frombuffer(counts.as_buffer(), np.int64)
        yield from _counter_rows(sums.items())

    schema = "part long, counts binary"
    partial_counts = map_batches(
        texts.select("text"), count_partition, schema
    ).repartition("part")
    parts = np.array_split(counters, _COUNTER_PARTS)
    for part, counts in map_batches(partial_counts, merge_counts, schema).collect():
        parts[part] += np.frombuffer(counts, np.int64)
    frequencies, totals = np.split(counters, split_indices)
    return CorpusStatistics.of(frequencies, *totals)


def _counter_rows(parts) -> Batches:
    return (
        pa.record_batch({"part": [part], "counts": [sums.tobytes()]})
        for part, sums in parts
    )


def _shard_bounds(
    keyed_texts: DataFrame, stats_bc: Broadcast, shard_bytes: int
) -> np.ndarray:
    """Estimate the starting sort key of each shard after the first from a size-weighted sample."""
    bytes_per_sample = max(shard_bytes // _SAMPLED_PER_SHARD, 1)

    def sample_sort_keys(batches: Batches) -> Batches:
        key_counts = Counter()
        for batch in text_slices(batches):
            random_keys = _random_keys(batch, key_counts)
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            if len(indices := np.flatnonzero(random_keys % bytes_per_sample < sizes)):
                terms, _ = _extract_terms(batch["text"].take(indices))
                sort_keys = pa.array(
                    _sort_keys(terms, random_keys[indices], stats_bc.value).tolist(),
                    pa.binary(),
                )
                yield pa.record_batch(
                    {
                        "place": sort_keys,
                        "bytes": np.maximum(sizes[indices], bytes_per_sample),
                    }
                )

    sample = map_batches(
        keyed_texts, sample_sort_keys, "place binary, bytes long"
    ).toArrow()
    sort_keys = sample["place"].to_numpy().astype(_SORT_KEY_BYTES)
    order = np.argsort(sort_keys)
    shard_ids = offsets(sample["bytes"].to_numpy()[order])[:-1] // shard_bytes
    return sort_keys[order[run_starts(shard_ids)][1:]]


def _sort_keys(
    terms: Bags, random_keys: np.ndarray, stats: CorpusStatistics
) -> np.ndarray:
    """Build each text's binary sort key from its routing signature and random key."""
    sort_keys = np.zeros(len(random_keys), _SORT_KEY_DTYPE)
    has_terms = np.diff(terms.bounds) > 0
    idf = stats.idf[terms.elements & (FREQUENCY_SLOTS - 1)]
    # A term unique to one document can't match a neighbour, so select it only as a last resort.
    weights = np.where(idf < stats.sole_idf, terms.counts * idf**2, 1e-30)
    for hash_index in range(_ROUTE_HASHES):
        # Positive floats sort like their bit patterns, so the low bits can store the term hash.
        hashes = (to_exponential(mix64(terms.elements, hash_index + 1)) / weights).view(
            np.uint64
        )
        hashes ^= (hashes ^ terms.elements) & 0xFFFFFFFF
        min_hashes = np.minimum.reduceat(hashes, terms.bounds[:-1][has_terms])
        sort_keys["route"][has_terms, hash_index] = min_hashes.astype(np.uint32)
    sort_keys["draw"] = random_keys
    return sort_keys.view(_SORT_KEY_BYTES)


def _random_keys(batch: pa.RecordBatch, key_counts: Counter) -> np.ndarray:
    # Salt duplicate rows by partition and occurrence, so they don't all get the same sort key.
    salts = []
    partition_id = TaskContext.get().partitionId()
    for key in batch["key"].to_pylist():
        salts.append((partition_id << 32) + key_counts[key] if key_counts[key] else 0)
        key_counts[key] += 1
    return (mix64(batch["key"].to_numpy().view(np.uint64), np.array(salts)) >> 1).view(
        np.int64
    )


def _assign_shards(
    batch: pa.RecordBatch,
    stats: CorpusStatistics,
    shard_bounds: np.ndarray,
    key_counts: Counter,
):
    """Extract the terms of each text in a batch and assign the text to a shard by sort key."""
    (terms, word_counts), random_keys = _extract_terms(batch["text"]), _random_keys(
        batch, key_counts
    )
    return {
        "shard": np.searchsorted(
            shard_bounds, _sort_keys(terms, random_keys, stats), "right"
        ),
        "doc_id": batch["doc_id"],
        "draw": random_keys,
        "words": word_counts,
        "terms": pack(terms.elements.astype(np.uint32), terms.bounds),
        # Cap term frequencies to fit in a byte; BM25 saturates well before 255.
        "counts": pack(np.minimum(terms.counts, 255).astype(np.uint8), terms.bounds),
    }


def _pack_shard(
    shard: pa.RecordBatch,
    stats: CorpusStatistics,
    sequence_tokens: int,
    query_terms: int,
) -> pa.RecordBatch:
    elements, bounds = unpack(shard["terms"], np.uint32)
    terms = Bags(elements, unpack(shard["counts"])[0], bounds)
    index = ShardIndex(terms, shard["words"].to_numpy(), stats)
    token_counts = shard["tokens"].to_numpy()
    order = np.fromiter(
        _packing_order(index, token_counts.tolist(), sequence_tokens, query_terms), int
    )

    # Concatenate documents in packing order and split at every document or sequence boundary.
    doc_bounds = offsets(token_counts[order])
    chunk_bounds = np.union1d(doc_bounds, np.arange(0, doc_bounds[-1], sequence_tokens))
    doc_positions = np.searchsorted(doc_bounds, chunk_bounds[:-1], "right") - 1
    sequence_index, offset = np.divmod(chunk_bounds[:-1], sequence_tokens)
    id_bytes = unpack(shard["ids"].take(order))[0]
    ids = id_bytes.view(f"u{len(id_bytes) // doc_bounds[-1]}").astype(ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(order[doc_positions]),
            "start": chunk_bounds[:-1] - doc_bounds[doc_positions],
            "length": np.diff(chunk_bounds),
            "doc_tokens": token_counts[order[doc_positions]],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_index,
            "offset": offset,
            "ids": pack(ids, chunk_bounds),
        }
    )


def _packing_order(
    index: ShardIndex, token_counts: list[int], sequence_tokens: int, query_terms: int
) -> Iterator[int]:
    """Yield a shard's document indices in the order they are packed into sequences."""
    unused = np.ones(len(token_counts), bool)

    def iter_candidates(seed: int) -> Iterator[int]:
        yield from index.neighbours(seed, unused, query_terms)
        yield from index.neighbours(seed, unused, None)
        yield from np.flatnonzero(unused)

    n_tokens, last_doc = 0, None
    while unused.any():
        # Start each sequence with the previous document's overflow, or else with a new seed.
        for last_doc in iter_candidates(last_doc) if n_tokens else [unused.argmax()]:
            unused[last_doc] = False
            yield last_doc
            n_tokens += token_counts[last_doc]
            if n_tokens >= sequence_tokens:
                break
        n_tokens %= sequence_tokens
