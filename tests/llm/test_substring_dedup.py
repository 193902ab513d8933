import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carecensus.llm import jobs, passage_search, substring_dedup
from carecensus.llm.arrays import offsets
from carecensus.llm.compact_windows import compact_windows
from carecensus.llm.passage_alignment import find_first_sources
from carecensus.llm.passage_matching import PassageMatching
from carecensus.llm.substring_dedup import cut_repeated_passages, drop_repeated_passages
from carecensus.session import session_conf
from carecensus.settings import SMALL_INPUT_BYTES
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_words,
    make_shingles,
    split_words,
)
from tests.support import read_rows, rows


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_passage_maps_to_one_window_by_min_hash(sequences, width):
    hashes = np.array(sum(sequences, []), np.uint64)
    bounds = offsets(list(map(len, sequences)))
    covered_passages = sorted(
        (start, stop, centre)
        for left, centre, _, right in zip(*compact_windows(hashes, bounds, width))
        for start in range(left, centre + 1)
        for stop in range(max(centre + 1, start + width), right + 1)
    )
    assert covered_passages == [
        (start, stop, start + hashes[start:stop].argmin())
        for low, high in zip(bounds, bounds[1:])
        for start in range(low, high)
        for stop in range(start + width, high + 1)
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=40), st.integers(1, 8))
def test_groups_cover_each_min_length_passage_exactly_once(sequence, width):
    windows = compact_windows(
        np.array(sequence, np.uint64), np.array([0, len(sequence)]), width
    )
    starts = []
    for centre, first_start, stop, has_unique_min in zip(*windows.passages(width)):
        for start in range(first_start, stop):
            passage = sequence[start : start + width]
            assert min(passage) == sequence[centre]
            assert (
                start <= centre
                if passage.count(min(passage)) == 1
                else not has_unique_min
            )
            starts.append(start)
    assert starts == list(range(len(sequence) - width + 1))


def test_identical_tokens_form_a_single_group():
    windows = compact_windows(np.ones(100_000, np.uint64), np.array([0, 100_000]), 46)
    assert len(windows.passages(46)[0]) == 1


def assert_cuts_match_duplicates(docs: list[tuple], result) -> None:
    """Assert exact 50-word duplicates are removed and removed spans mostly match source shingles."""
    result_rows = result.collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in docs
    )
    first_doc_id_by_hash = {}
    texts_by_id = defaultdict(list)
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda d: d[0]
    ):
        texts_by_id[doc_id].append(text)
        for passage in make_shingles(split_words((text or "").lower()), 50):
            first_doc_id_by_hash.setdefault(hash(passage), doc_id)

    for row in result_rows:
        if len(texts_by_id[row.doc_id]) != 1:
            continue
        (text,) = texts_by_id[row.doc_id]
        words = split_words((text or "").lower())
        removed_positions = {
            pos for start, end in row.removed_spans for pos in range(start, end)
        }
        for start, passage in enumerate(make_shingles(words, 50)):
            if first_doc_id_by_hash[hash(passage)] < row.doc_id:
                assert removed_positions.issuperset(range(start, start + 50))
        sources = [
            text.lower() for source in row.source_ids for text in texts_by_id[source]
        ]
        source_shingles = {
            shingle
            for source in sources
            for shingle in make_shingles(split_words(source))
        }
        for start, end in row.removed_spans:
            in_source = [
                shingle in source_shingles
                for shingle in make_shingles(words[start:end])
            ]
            assert (
                end - start >= 50
                and in_source[0]
                and in_source[-1]
                and np.mean(in_source) >= 0.8
            )
        assert all(source < row.doc_id for source in row.source_ids)
        assert row.n_removed_words == len(removed_positions)
        assert split_words(row.text) == [
            w for pos, w in enumerate(split_words(text)) if pos not in removed_positions
        ]
        assert removed_positions or row.text == text


def test_job_matches_brute_force(spark, corpus_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    assert_cuts_match_duplicates(docs, jobs.substring_dedup(spark, corpus_dir))


def wrap_in_filler_text(passage: str, seed) -> str:
    return f"{generate_text(29, f'before {seed}')} open{seed} {passage} close{seed} {generate_text(30, seed)}"


@pytest.mark.parametrize("large", [False, True])
def test_removes_only_long_exact_and_near_duplicates_across_documents(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    exact = generate_text(50, "exact")
    short = generate_text(49, "short")
    long = generate_text(200, "long")
    shortened = " ".join(
        word for pos, word in enumerate(long.split()) if pos % 45 != 44
    )
    passages = [exact, exact.upper(), exact, short, short, long]
    passages += [
        replace_words(long, range(44, 190, 46)),
        shortened,
        replace_words(long, range(0, 200, 9)),
    ]
    passages += [f"{generate_text(60, 'twice')} {generate_text(60, 'twice')}"]
    deduplicated = cut_repeated_passages(
        make_documents_df(
            spark, [wrap_in_filler_text(p, n) for n, p in enumerate(passages)]
        )
    )
    modified_docs = deduplicated.where("n_removed_words > 0")
    assert rows(modified_docs.select("doc_id", "removed_spans", "source_ids")) == [
        (1, [(30, 80)], [0]),
        (2, [(30, 80)], [0]),
        (6, [(30, 230)], [5]),
        (7, [(30, 226)], [5]),
    ]


def test_finds_duplicates_when_earlier_documents_contain_all_fragments(spark):
    passage = generate_text(70, "scattered")
    parts = [" ".join(passage.split()[start : start + 12]) for start in range(0, 70, 6)]
    docs = list(
        enumerate(
            wrap_in_filler_text(part, n)
            for n, part in enumerate([*parts, passage, passage])
        )
    )
    assert_cuts_match_duplicates(
        docs, cut_repeated_passages(make_documents_df(spark, docs))
    )


def test_near_repeats_are_found_although_earlier_documents_hold_parts(spark):
    texts = []
    for n in range(20):
        words = generate_text(50, f"near {n}").split()
        near_duplicate = [*words[:25], "changed", *words[26:]]
        texts += map(" ".join, (words[:45], words[6:], words, near_duplicate))
    deduplicated = cut_repeated_passages(
        make_documents_df(
            spark, [wrap_in_filler_text(p, n) for n, p in enumerate(texts)]
        )
    )
    modified_docs = deduplicated.where("n_removed_words > 0").select(
        "doc_id", "removed_spans", "source_ids"
    )
    assert rows(modified_docs) == [(n, [(30, 80)], [n - 1]) for n in range(3, 80, 4)]


@pytest.mark.parametrize("small_tiles", [False, True])
def test_searches_repeated_word_run_as_single_excerpt(spark, monkeypatch, small_tiles):
    # Synthetic noise. The first run is too short to be a source, so all the others are searched.
    run_lengths = [44, *(45 + n % 5 for n in range(30)), 120]
    texts = [
        wrap_in_filler_text(" ".join(["la"] * length), n)
        for n, length in enumerate(run_lengths)
    ]
    variant_counts = []

    def spy_match_variants(probes, variants, matching):
        variant_counts.append(variants.count())
        return passage_search.match_variants(probes, variants, matching)

    monkeypatch.setattr(substring_dedup, "match_variants", spy_match_variants)
    if small_tiles:
        monkeypatch.setattr(passage_search, "_BLOCK_BYTES", 4000)
    modified_docs = cut_repeated_passages(make_documents_df(spark, texts)).where(
        "n_removed_words > 0"
    )
    assert rows(modified_docs.select("doc_id", "removed_spans", "source_ids")) == [
        (31, [(30, 150)], [1])
    ]
    assert max(variant_counts) == len(run_lengths)


def test_documents_with_half_a_passage_emit_no_excerpts(spark, monkeypatch):
    words = generate_text(50, "halves").split()
    parts = [words[:28], words[22:]] * 20 + [
        words,
        [*words[:25], "changed", *words[26:]],
    ]
    docs = make_documents_df(
        spark, [wrap_in_filler_text(" ".join(part), n) for n, part in enumerate(parts)]
    )
    candidate_source_ids = set()

    def spy_match_variants(probes, variants, matching):
        candidate_source_ids.update(row.source for row in variants.collect())
        return passage_search.match_variants(probes, variants, matching)

    monkeypatch.setattr(substring_dedup, "match_variants", spy_match_variants)
    with session_conf(spark, {SMALL_INPUT_BYTES.key: "0"}):
        modified_docs = cut_repeated_passages(docs).where("n_removed_words > 0")
    assert rows(modified_docs.select("doc_id", "removed_spans", "source_ids")) == [
        (41, [(30, 80)], [40])
    ]
    assert candidate_source_ids == {40, 41}


def test_finds_near_duplicates_with_multi_pass_token_shuffle(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_PASS_BYTES", 1)
    test_near_repeats_are_found_although_earlier_documents_hold_parts(spark)


_TOKENS = st.lists(st.integers(1, 4), min_size=16, max_size=16)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(_TOKENS, st.none() | st.sets(st.integers(0, 5), min_size=1)),
        min_size=9,
    ),
    st.integers(1, 6),
    st.sampled_from([0.3, 0.6, 1.0]),
)
def test_alignment_finds_earliest_source_for_each_trimmed_span(
    members, width, threshold
):
    matching = PassageMatching(width, 1, threshold)
    expected = {}
    passages = {
        n: tokens[:width] for n, (tokens, centres) in enumerate(members) if not centres
    }
    for n, passage in passages.items():
        for source, (tokens, centres) in list(enumerate(members))[n % 2 : n : 2]:
            for centre in centres or ():
                windows = [
                    tokens[start : start + width]
                    for start in range(centre, centre + width)
                ]
                overlaps = [
                    (Counter(passage) & Counter(window)).total() for window in windows
                ]
                if max(overlaps) >= matching.needed:
                    in_source = [
                        token in windows[np.argmax(overlaps)] for token in passage
                    ]
                    expected.setdefault(
                        (n, in_source.index(True), in_source[::-1].index(True)), source
                    )

    tile = [
        {"id": n, "doc_id": n, "tile": n % 2, "probe": not centres, "target": True}
        | {"content": np.array(passages.get(n, tokens), np.uint32).tobytes()}
        for n, (tokens, centres) in enumerate(members)
    ]
    centres_column = pa.array(
        [centres and sorted(centres) for _, centres in members], pa.list_(pa.int32())
    )
    tile = pa.RecordBatch.from_pylist(tile).append_column("centres", centres_column)
    matches = find_first_sources(matching, tile)
    assert {
        tuple(row[:3]): row[3] for row in zip(*matches.to_pydict().values())
    } == expected


def test_deduplicates_random_concatenations_of_shared_phrases(spark):
    rng = random.Random(0)
    phrases = [generate_text(rng.randint(3, 30), n) for n in range(8)] + [
        "again " * 25 + "and again"
    ]
    docs = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(1, 12)))) for n in range(200)
    ]
    assert_cuts_match_duplicates(
        docs, cut_repeated_passages(make_documents_df(spark, docs))
    )


def test_deduplicates_rows_with_same_doc_id_independently(spark):
    passage = generate_text(60, "shared")
    other = generate_text(55, "other")
    docs = [
        (1, passage),
        (2, f"Hello,\n{passage}\n\nbye "),
        (2, other),
        (2, "hi"),
        (3, passage),
    ]
    docs += [(None, passage), (4, None), (5, "")]
    deduplicated = drop_repeated_passages(make_documents_df(spark, docs))
    expected = [docs[0], (2, "Hello,\nbye "), *docs[2:4], *docs[5:]]
    assert Counter(rows(deduplicated)) == Counter(expected)
