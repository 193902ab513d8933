import math
import random
from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from carecensus.llm import jobs
from carecensus.llm.bm25 import FREQUENCY_SLOTS, CorpusStatistics, ShardIndex
from carecensus.llm.retrieval_packing import pack_by_retrieval, build_padded_sequences
from carecensus.llm.tokenizing import vocabulary_path
from carecensus.llm.words import Bags, Words
from tests.llm.corpus import make_documents_df, encode_with_reference, generate_text
from tests.support import read_rows, rows

TOKENIZER = "byte_bpe_50k.json"


def pack(docs_df, **options):
    return pack_by_retrieval(docs_df, vocabulary_path(TOKENIZER), end_id=1, **options)


def assert_valid_packing(chunks: list, docs: list[tuple]) -> None:
    """Assert that every token is packed exactly once, using the minimum number of sequences."""
    unmatched_chunks = defaultdict(list)
    for chunk in chunks:
        unmatched_chunks[chunk.doc_id, chunk.doc_tokens, chunk.start].append(chunk)
    for doc_id, text in docs:
        token_ids = np.array([*encode_with_reference(TOKENIZER, text), 1], "<u4")
        start = 0
        while start < len(token_ids):
            chunk = unmatched_chunks[doc_id, len(token_ids), start].pop()
            assert chunk.ids_crc32 == crc32(token_ids[start : start + chunk.length])
            start += chunk.length
        assert start == len(token_ids)
    assert not any(unmatched_chunks.values())

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *starts, size = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == starts and size <= 2048
    assert len(sequences) == math.ceil(sum(chunk.length for chunk in chunks) / 2048)


def test_job_packs_every_token_exactly_once(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    assert_valid_packing(jobs.retrieval_packing(spark, corpus_dir).collect(), docs)


def test_index_ranking_matches_reference_bm25():
    texts = [generate_text(5 + n, n).split() for n in range(60)]
    words = Words.of(pa.array(map(" ".join, texts)))
    terms = Bags.of(words.hashes(), words.bounds, bits=32)
    doc_freqs = np.bincount(
        terms.elements.astype(int) % FREQUENCY_SLOTS, minlength=FREQUENCY_SLOTS
    )
    statistics = CorpusStatistics.of(doc_freqs, 60, words.bounds[-1])
    index = ShardIndex(terms, np.diff(words.bounds), statistics)

    def score(text: list[str]) -> float:
        norm = 1.2 * (0.25 + 0.75 * len(text) * 60 / words.bounds[-1])
        total = 0
        for term in set(texts[30]):
            doc_freq = sum(term in doc for doc in texts)
            tf = text.count(term)
            total += (
                math.log(1 + (60.5 - doc_freq) / (doc_freq + 0.5))
                * tf
                * 2.2
                / (tf + norm)
            )
        return total

    unused = np.arange(60) % 3 > 0
    expected = sorted(
        filter(None, (score(texts[n]) for n in np.flatnonzero(unused))), reverse=True
    )
    assert [
        score(texts[n]) for n in index.neighbours(30, unused, None)
    ] == pytest.approx(expected)


def test_sequences_group_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(0)
    topics = [
        [f"{word}{topic}" for word in generate_text(30, topic).split()]
        for topic in range(12)
    ]
    docs_df = make_documents_df(
        spark, [" ".join(rng.choices(topics[n % 12], k=25)) for n in range(600)]
    )
    options = {"sequence_tokens": 256, "shard_bytes": 60_000}
    chunks = pack(docs_df, **options).collect()

    topics_by_sequence = defaultdict(set)
    for chunk in chunks:
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 12)
    assert len({sequence_id >> 32 for sequence_id in topics_by_sequence}) > 3
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.7
    )
    assert sorted(pack(docs_df.repartition(3), **options).collect()) == sorted(chunks)


def test_rare_terms_colocate_documents_despite_frequent_stopword(spark):
    texts = [
        " ".join(["the"] * 200 + [f"rare{n // 2}x{k}" for k in range(5)])
        for n in range(400)
    ]
    chunks = pack(make_documents_df(spark, texts), shard_bytes=22_000).collect()
    shard_by_doc = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    num_split_pairs = sum(
        shard_by_doc[n] != shard_by_doc[n + 1] for n in range(0, 400, 2)
    )
    assert max(shard_by_doc.values()) >= 15 and num_split_pairs <= max(
        shard_by_doc.values()
    )


def test_duplicate_rows_are_balanced_across_shards(spark):
    chunks = pack(
        make_documents_df(spark, [(5, "same")] * 2000), shard_bytes=52_200
    ).collect()
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert (
        len(chunks) == 2000
        and len(shard_sizes) == 10
        and max(shard_sizes.values()) < 260
    )


@pytest.mark.parametrize(
    "words, last", [(10, [257, 257, 1, 9, 9, 9, 9, 9]), (9, [257, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, last):
    chunks_df = pack(make_documents_df(spark, [" a" * words]), sequence_tokens=8)
    sequences = rows(build_padded_sequences(chunks_df, pad_id=9, sequence_tokens=8))
    assert [np.frombuffer(ids, "<u4").tolist() for _, _, ids in sequences] == [
        [257] * 8,
        last,
    ]
