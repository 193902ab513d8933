from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carecensus.llm import byte_pair, jobs, tokenizing
from carecensus.llm.prefix_bpe import SPLIT_PATTERN, PrefixBpe, load_ranks
from carecensus.llm.tokenizing import library_encoder, vocabulary_path
from tests.llm.corpus import make_documents_df, encode_with_reference, generate_text
from tests.support import read_rows, rows

RANKS = "byte_bpe_50k.tiktoken"
TEXTS = st.text("ab est'lL19.,-! \n\t\x7fé\u0301漢😀\u00a0\u2003\u0085", max_size=60)
hypothesis_settings = settings(database=None, deadline=None, max_examples=300)


@cache
def encoders(name: str = RANKS) -> tuple[PrefixBpe, tiktoken.Encoding]:
    bpe = load_ranks(Path(vocabulary_path(name)).read_bytes())
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": bpe.ranks,
        "special_tokens": {},
    }
    return bpe, tiktoken.Encoding(name, **options)


def test_round_trip_job_matches_tiktoken(spark, corpus_dir):
    expected = Counter()
    for row in read_rows(corpus_dir, "documents"):
        text = row["text"] or ""
        ids = encoders()[1].encode_ordinary(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected[row["doc_id"], len(ids), *digests] += 1
    assert Counter(rows(jobs.byte_pair_round_trip(spark, corpus_dir))) == expected


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
@hypothesis_settings
@given(text=TEXTS)
def test_encoding_matches_tiktoken_for_arbitrary_text(name, text):
    bpe, reference = encoders(name)
    assert (
        bpe.encode(text)
        == bpe.encode(text, bpe.table(text))
        == reference.encode_ordinary(text)
    )


@pytest.fixture(scope="module")
def recent_characters() -> str:
    """Return letters and digits newer than Python's Unicode database, suffixed to expose their class."""
    unassigned = "".join(c for c in map(chr, range(0x40000)) if category(c) == "Cn")
    return " ".join(f"{c}'s" for c in regex.findall(r"[\p{L}\p{N}]", unassigned))


def test_recent_unicode_splitting_matches_tiktoken(recent_characters):
    bpe, reference = encoders()
    assert np.array_equal(
        bpe.encode(recent_characters), reference.encode_ordinary(recent_characters)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_recent_unicode_splitting_matches_tokenizers(name, recent_characters):
    encoder = library_encoder(Path(vocabulary_path(name)).read_bytes())
    ids, _ = encoder.encode(pa.array([recent_characters]))
    assert np.array_equal(ids, encode_with_reference(name, recent_characters))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@hypothesis_settings
@given(text=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(name, text):
    encoder = library_encoder(Path(vocabulary_path(name)).read_bytes())
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_with_reference(
        name, text
    )


@pytest.mark.parametrize("spaces", [250_000, 1_200_000])
def test_encodes_very_long_whitespace_run(spaces):
    name = "byte_bpe_50k.json"
    text = f"before{' ' * spaces}after"
    ids, _ = library_encoder(Path(vocabulary_path(name)).read_bytes()).encode(
        pa.array([text])
    )
    assert np.array_equal(ids, encode_with_reference(name, text))


def test_encoding_is_correct_after_chunk_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_HASH_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_CHUNKS", 40)
    encoder = tokenizing.ChunkEncoder(lambda chunks: chunks, np.dtype(np.uint8))
    for text in (generate_text(n % 70, n) for n in range(300)):
        assert encoder.encode(pa.array([text]))[0].tobytes() == text.encode()


@hypothesis_settings
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_edited_prefix_table_matches_full_rebuild(prefix, old, suffix, new):
    bpe, text = encoders()[0], prefix + old + suffix
    edited = bpe.edit(text, bpe.table(text), len(prefix), len(prefix + old), new)
    assert edited == (prefix + new + suffix, bpe.table(prefix + new + suffix))


@pytest.mark.parametrize(
    "text, place", [(generate_text(500, "edit"), 1000), ("ab" * 1000, 2000)]
)
def test_edit_recomputes_only_nearby_bytes(monkeypatch, text, place):
    bpe, recomputed_byte_counts = encoders()[0], []
    table = bpe.table(text)
    original_extend = bpe.extend

    def extend_spy(piece, known=()):
        recomputed_byte_counts.append(len(piece) - len(known))
        return original_extend(piece, known)

    monkeypatch.setattr(bpe, "extend", extend_spy)
    bpe.edit(text, table, place, place, "xyz")
    assert 3 <= sum(recomputed_byte_counts) <= 20


def test_documents_can_be_edited_and_decoded(spark):
    path = vocabulary_path(RANKS)
    edits = [
        (0, 6, 11, "wörld"),
        (1, None, None, "s!"),
        (2, -5, None, "O "),
        (3, 5, 99, None),
    ]
    edits = spark.createDataFrame(
        edits, "doc_id long, start int, end int, replacement string"
    )
    tables = byte_pair.build_prefix_tables(
        make_documents_df(spark, ["hello there"] * 4 + [None]), path
    )
    edited = byte_pair.apply_edits(tables.join(edits, "doc_id", "left"), path)

    texts = list(
        enumerate(["hello wörld", "hello theres!", "O hello there", "hello", ""])
    )
    expected = [(n, text, encoders()[1].encode_ordinary(text)) for n, text in texts]
    assert rows(edited.drop("prefix_table")) == expected
    assert rows(byte_pair.decode(edited, path)) == [
        (n, text.encode()) for n, text in texts
    ]


def test_decode_skips_null_and_unknown_token_ids(spark):
    encoded = [(1, None), (2, [64, None, -3, 10**6, 65])]
    df = spark.createDataFrame(encoded, "doc_id long, ids array<int>")
    assert rows(byte_pair.decode(df, vocabulary_path(RANKS))) == [(1, b""), (2, b"ab")]
