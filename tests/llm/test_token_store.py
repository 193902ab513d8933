from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from carecensus.llm import jobs
from carecensus.llm.token_file import TokenFile, write_token_file
from carecensus.llm.token_store import TokenStore
from carecensus.llm.tokenizing import vocabulary_path
from tests.llm.corpus import make_documents_df, encode_with_reference, generate_text
from tests.support import read_rows, rows

TOKENIZER = "word_bpe_49k.json"


class CountingSource:
    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


def test_job_matches_reference_tokenizer(spark, corpus_dir):
    expected = Counter()
    for row in read_rows(corpus_dir, "documents"):
        ids = np.array([*encode_with_reference(TOKENIZER, row["text"]), 1], "<u4")
        expected[row["doc_id"], len(ids), crc32(ids)] += 1
    actual = sorted(
        jobs.token_store_round_trip(spark, corpus_dir).collect(), key=lambda r: r.start
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual) == expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_token_file_supports_random_access_with_small_reads():
    rng = np.random.default_rng(0)
    ids = rng.permutation(
        np.r_[np.arange(70_000), np.minimum(rng.zipf(1.3, 230_000), 10**6)]
    )
    sink = pa.BufferOutputStream()
    write_token_file(sink, pa.array([None, 4]), ids, np.array([0, 9, len(ids)]))
    source = CountingSource(sink.getvalue().to_pybytes())
    token_file = TokenFile(source)

    assert len(source.content) < 0.7 * 4 * len(ids)
    assert token_file.documents()[0].to_pylist() == [None, 4]
    assert (token_file.tokens(0, len(ids)) == ids).all()
    assert (token_file.tokens(700, 9001) == ids[700:9001]).all()
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(len(ids), size=2000).tolist(),
    ]:
        source.bytes_read = 0
        assert token_file.tokens(position, position + 1) == ids[position]
        assert source.bytes_read < 150
    with pytest.raises(IndexError):
        token_file.tokens(0, len(ids) + 1)


def test_multi_file_store_returns_token_at_every_position(spark, tmp_path):
    texts = [generate_text(n % 40, n) for n in range(120)]
    token_ids = [
        token
        for text in texts
        for token in [*encode_with_reference(TOKENIZER, text), 7]
    ]
    store_dir = tmp_path / "token store 100%"
    store = TokenStore(spark, store_dir)
    tokenizer_path = vocabulary_path(TOKENIZER)
    store.write(
        make_documents_df(spark, list(enumerate(texts))[::-1]),
        tokenizer_path,
        end_id=7,
        file_tokens=300,
    )
    (store_dir / "left-by-a-lost-task.dac").write_bytes(b"cut off")

    assert store.manifest().count() > 8
    positions_df = spark.range(-2, len(token_ids) + 2).toDF("position")
    assert rows(store.tokens_at(positions_df)) == list(enumerate(token_ids))
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, texts), tokenizer_path, end_id=7)
