"""Remove passages that are exact or near duplicates of passages in an earlier document.

1. Compact windows give the min-hashes of all passages of every text, under several hash functions.
2. Each window points to the first document with the same min-hash, so a passage shared by many
   documents needs only one link per document.
3. An interval join finds the passages for which enough hash functions point to the same source.
4. These candidates are verified against the source's tokens.

A passage's pointers can instead resolve to an even earlier document that contains only part of it.
These ambiguous (``contested``) passages are compared by fingerprint, so exact duplicates are never
missed. Any that remain unmatched are searched for among all distinct earlier variants. A near
duplicate can be missed only if it shares no min-hash with its source, regardless of what other
documents contain.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import should_broadcast, spread_join
from carecensus.llm.arrays import flatten, concat_ranges
from carecensus.llm.passage_matching import PassageMatching
from carecensus.llm.passage_search import (
    select_query_passages,
    encode_known_token,
    match_variants,
    probe_sketches,
    promising_excerpts,
)
from carecensus.llm.runtime import (
    Batches,
    join_lookup,
    make_arrow_udf,
    select_id_and_text,
    map_batches,
    store,
    temp_column_name,
    sanitized_text,
)
from carecensus.llm.words import Words
from carecensus.sources.workspace import input_bytes, release, stores_result

_WINDOWS = (
    "min_hash long, function int, doc_id long, centre int, before int, starts int, "
    "unique boolean, leading boolean"
)
_CANDIDATES = (
    "doc_id long, first int, starts int, source long, shift int, contested boolean"
)
_VERIFIED = (
    "doc_id long, text_hash long, start long, end long, source long, fingerprint long, "
    "tokens array<long>, asking array<boolean>"
)
_MERGED = (
    "doc_id long, text_hash long, spans array<struct<start: long, end: long>>, "
    "source_ids array<long>"
)
_TEXT = ["doc_id", "text_hash"]
_SPAN = [*_TEXT, "start", "end"]

# Section length in words. Occurrences of a token within one section share an excerpt.
_SECTION_WORDS = 256

# Number of a passage's sampled tokens that must match when regions are prefiltered.
_SCREENED_TOKENS = 4

# Shuffled tokens use several times more disk than stored ones, so they are shuffled in passes:
# one per _PASS_BYTES of stored data, capped at the number that keeps a pass below the stored size.
_PASS_BYTES = 128 << 20
_MOST_PASSES = 4


def cut_repeated_passages(
    docs: DataFrame, matching: PassageMatching = PassageMatching()
) -> DataFrame:
    """Remove passages from each ``text`` that also appear in a document with a smaller id.

    Adds ``removed_spans``, the half-open word ranges removed from the original text, each at least
    ``matching.min_words`` long; ``n_removed_words``; and ``source_ids``, the documents in which
    they were found. Words are split on whitespace and compared in lowercase. Each span is removed
    with its trailing whitespace, and the rest of the text is unchanged.

    Duplicates within a document, or between rows with the same id, are kept. Null texts, texts
    shorter than a passage and rows with a null id are neither modified nor used as sources. A
    fully duplicated text becomes empty.
    """
    annotated, matches_col, deduped_col = _with_cuts(docs, matching)
    spans = F.coalesce(F.col(matches_col)["spans"], F.array())
    return annotated.withColumns(
        {
            "text": F.coalesce(deduped_col, "text"),
            "n_removed_words": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda total, span: total + span.end - span.start,
            ),
            "removed_spans": spans,
            "source_ids": F.coalesce(F.col(matches_col)["source_ids"], F.array()),
        }
    ).drop(matches_col, deduped_col)


def drop_repeated_passages(
    docs: DataFrame, matching: PassageMatching = PassageMatching()
) -> DataFrame:
    """Like :func:`cut_repeated_passages`, but add no columns and drop fully duplicated rows."""
    annotated, matches_col, deduped_col = _with_cuts(docs, matching)
    filtered = annotated.where(~F.col(deduped_col).eqNullSafe(""))
    return filtered.withColumn("text", F.coalesce(deduped_col, "text")).drop(
        matches_col, deduped_col
    )


@stores_result
def repeated_passages(
    docs: DataFrame, matching: PassageMatching = PassageMatching()
) -> DataFrame:
    """Return ``(doc_id, text_hash, spans, source_ids)`` for texts that duplicate earlier passages.

    ``text_hash`` distinguishes texts that share an id.
    """
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    verified = _verify_candidates(texts, _find_candidates(texts, matching), matching)
    ambiguous = verified.where("fingerprint IS NOT NULL").select(*_SPAN, "fingerprint")
    first_docs = _first_doc_per_key(ambiguous, "fingerprint")
    duplicates = spread_join(ambiguous, first_docs, ["fingerprint"]).where(
        "source < doc_id"
    )
    direct_matches = verified.where("source IS NOT NULL").select(*_SPAN, "source")
    matches = direct_matches.union(store(duplicates.select(*_SPAN, "source")))
    regions = verified.where("tokens IS NOT NULL").select(
        *_TEXT, "start", "tokens", "asking"
    )
    matches = _add_near_duplicate_matches(texts, regions, matches, matching)
    return store(
        _merge_matches(matches, matching, matching.min_words).where(F.size("spans") > 0)
    )


def _merge_matches(
    matches: DataFrame, matching: PassageMatching, shortest: int
) -> DataFrame:
    match_set = F.collect_set(F.struct("start", "end", "source")).alias("matches")
    merge = partial(matching.merge, shortest=shortest)
    return map_batches(matches.groupBy(*_TEXT).agg(match_set), merge, _MERGED)


def _add_near_duplicate_matches(
    texts: DataFrame, regions: DataFrame, matches: DataFrame, matching: PassageMatching
) -> DataFrame:
    """Add matches between the regions' still unmatched passages and any earlier document."""
    postings = regions.select("doc_id", "start", _tokens()).withColumn(
        "at", F.expr("start + offset")
    )
    extra_aggs = F.min_by("at", "doc_id").alias("at"), F.count("*").alias("holders")
    first_postings = _run_in_passes(
        lambda bucket: _first_doc_per_key(bucket, "token", *extra_aggs), postings
    )
    unresolved = _with_known_tokens(
        regions.where(F.array_contains("asking", True)), first_postings, matching
    )

    # Most passages match the first documents with their rarest tokens, so few need a full search.
    for search_postings in (
        first_postings,
        postings.withColumnRenamed("doc_id", "source"),
    ):
        spans = _merge_matches(matches, matching, 1).drop("source_ids")
        queries = store(
            select_query_passages(unresolved.join(spans, _TEXT, "left"), matching)
        )
        if queries.isEmpty():
            break
        variants = _candidate_excerpts(
            texts, search_postings.select("token", "source", "at"), queries, matching
        )
        matches = matches.union(match_variants(queries, variants, matching))
        release(queries, variants)
    return matches


def _tokens() -> Column:
    return F.posexplode("tokens").alias("offset", "token")


def _run_in_passes(
    transform: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Apply a transform to one token bucket at a time, freeing shuffle files after each pass."""
    n_passes = min(math.ceil(input_bytes(tables[0]) / _PASS_BYTES), _MOST_PASSES)
    if n_passes <= 1:
        return store(transform(*tables))
    predicates = (F.pmod("token", F.lit(n_passes)) == n for n in range(n_passes))
    results = [
        store(transform(*(table.where(predicate) for table in tables)))
        for predicate in predicates
    ]
    return reduce(lambda acc, result: acc.union(result), results)


@stores_result
def _with_known_tokens(
    regions: DataFrame, firsts: DataFrame, matching: PassageMatching
) -> DataFrame:
    """Add ``known``, the tokens seen in earlier documents; keep regions with enough to match."""
    regions = _prefilter_regions(regions, firsts, matching)
    known_tokens = (
        _run_in_passes(
            _collect_known_tokens,
            regions.select(*_TEXT, "start", _tokens()),
            firsts.drop("at"),
        )
        .groupBy(*_TEXT, "start")
        .agg(F.flatten(F.collect_list("known")).alias("known"))
        .where(F.size("known") >= matching.needed)
    )
    return store(regions.join(known_tokens, [*_TEXT, "start"]))


def _collect_known_tokens(tokens: DataFrame, firsts: DataFrame) -> DataFrame:
    return (
        spread_join(tokens, firsts, ["token"])
        .where("source < doc_id")
        .groupBy(*_TEXT, "start")
        .agg(
            F.collect_set(encode_known_token(F.col("offset"), F.col("holders"))).alias(
                "known"
            )
        )
    )


def _prefilter_regions(
    regions: DataFrame, firsts: DataFrame, matching: PassageMatching
) -> DataFrame:
    """Keep regions that could contain a match, checking every n-th token to reduce shuffle size.

    There are no false negatives: a matching passage can't have more mismatches among the sampled
    tokens than it is allowed in total.
    """
    max_mismatches = matching.width - matching.needed
    stride = max(matching.width // (max_mismatches + _SCREENED_TOKENS), 1)
    tokens = regions.select("doc_id", "start", _tokens())
    candidates = (
        spread_join(tokens.where(F.col("offset") % stride == 0), firsts, ["token"])
        .where("source < doc_id")
        .groupBy("doc_id", "start")
        .count()
        .where(F.col("count") >= matching.width // stride - max_mismatches)
    )
    return store(
        join_lookup(regions, candidates.drop("count"), ["doc_id", "start"], "left_semi")
    )


@stores_result
def _candidate_excerpts(
    texts: DataFrame, holders: DataFrame, asking: DataFrame, matching: PassageMatching
) -> DataFrame:
    """Return the source excerpts around each probed token that could contain a match.

    ``centres`` holds the token's positions in an excerpt, relative to its first occurrence.
    """
    probes = store(probe_sketches(asking, matching))
    if should_broadcast(probes, holders):
        hits = holders.join(F.broadcast(probes), "token")
    else:
        hits = _run_in_passes(partial(spread_join, on=["token"]), holders, probes)
    section = F.floor(F.col("at") / _SECTION_WORDS)
    sections = hits.groupBy("token", "sketch", "source", section).agg(
        F.min("at").alias("low"), F.sort_array(F.collect_set("at")).alias("places")
    )
    ranges = sections.select(
        "token",
        "sketch",
        "source",
        (F.col("low") - matching.width + 1).cast("int").alias("source_first"),
        (F.array_max("places") - F.col("low") + matching.width)
        .cast("int")
        .alias("starts"),
        F.transform("places", lambda pos: (pos - F.col("low")).cast("int")).alias(
            "centres"
        ),
    )
    return store(
        _extract_excerpts(texts, ranges, partial(promising_excerpts, matching)).drop(
            "sketch"
        )
    )


def _with_excerpts(
    texts: DataFrame, ranges: DataFrame, matching: PassageMatching
) -> DataFrame:
    """Join each row to its source excerpt, extracting each distinct range only once."""
    join_keys = ["source", "source_first", "starts"]
    excerpts = _extract_excerpts(texts, ranges.select(join_keys), matching.excerpts)
    return spread_join(ranges, store(excerpts.distinct()), join_keys)


def _extract_excerpts(
    texts: DataFrame, ranges: DataFrame, extract: Callable[[Batches], Batches]
) -> DataFrame:
    """Return each distinct range with its ``excerpt`` from every text that has its source id."""
    range_fields = ranges.drop("source")
    per_source = ranges.groupBy(F.col("source").alias("doc_id"))
    requests = store(
        per_source.agg(F.collect_set(F.struct(*range_fields.columns)).alias("wanted"))
    )
    source_texts = join_lookup(
        texts, requests.select("doc_id"), ["doc_id"], "left_semi"
    )
    schema = ", ".join(
        [*map(" ".join, range_fields.dtypes), "source long", "excerpt binary"]
    )
    return map_batches(source_texts.join(requests, "doc_id"), extract, schema)


@stores_result
def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, matching: PassageMatching
) -> DataFrame:
    with_excerpts = _with_excerpts(
        texts, candidates.where("source IS NOT NULL"), matching
    )
    candidate = F.struct("first", "starts", "source", "excerpt", "contested")
    per_document = (
        with_excerpts.unionByName(
            candidates.where("source IS NULL"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(F.collect_list(candidate).alias("candidates"))
    )
    candidate_texts = join_lookup(
        texts, candidates.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    to_verify = candidate_texts.join(per_document, "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    return store(map_batches(to_verify, matching.verify, _VERIFIED))


def _with_cuts(
    docs: DataFrame, matching: PassageMatching
) -> tuple[DataFrame, str, str]:
    """Add temporary columns for each row's matches and deduplicated text, null if no match.

    Returns the DataFrame and the two column names.
    """
    hash_col = temp_column_name()
    matches_col = temp_column_name()
    deduped_col = temp_column_name()
    matches = repeated_passages(docs, matching).select(
        "doc_id",
        F.col("text_hash").alias(hash_col),
        F.struct("spans", "source_ids").alias(matches_col),
    )
    hashed = docs.withColumn(hash_col, F.xxhash64(sanitized_text()))
    remove_spans_udf = make_arrow_udf(docs.sparkSession, _remove_spans, "string")
    deduped_text = remove_spans_udf(
        F.when(F.col(matches_col).isNotNull(), sanitized_text()),
        F.col(matches_col)["spans"],
    )
    annotated = join_lookup(hashed, matches, ["doc_id", hash_col], "left")
    annotated = annotated.select(
        hashed["*"], matches_col, deduped_text.alias(deduped_col)
    )
    return annotated.drop(hash_col), matches_col, deduped_col


@stores_result
def _find_candidates(texts: DataFrame, matching: PassageMatching) -> DataFrame:
    windows = store(map_batches(texts, matching.windows, _WINDOWS))
    source_centre = F.min_by("centre", "doc_id").alias("source_centre")
    sources = store(
        _first_doc_per_key(windows.where(F.col("leading")), "min_hash", source_centre)
    )
    first_start = F.col("centre") - F.col("before")
    pointer = F.struct(
        "source",
        (F.col("source_centre") - F.col("centre")).alias("shift"),
        first_start.alias("first"),
        (first_start + F.col("starts")).alias("stop"),
        "unique",
        "function",
    )
    shared_windows = (
        spread_join(windows, sources, ["min_hash"])
        .groupBy("doc_id")
        .agg(F.collect_set(pointer).alias("shared"))
    )
    candidates = map_batches(shared_windows, matching.candidates, _CANDIDATES)
    return store(
        candidates.withColumn("source_first", F.expr("first + shift")).drop("shift")
    )


def _first_doc_per_key(df: DataFrame, key: str, *extra_aggs) -> DataFrame:
    """Return the smallest ``doc_id`` as ``source`` for each key shared by multiple documents."""
    return (
        df.groupBy(key)
        .agg(
            F.min("doc_id").alias("source"),
            F.max("doc_id").alias("latest"),
            *extra_aggs
        )
        .where("source < latest")
        .drop("latest")
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning null for texts with no spans."""
    spans, bounds = flatten(span_lists)
    starts, ends = (spans.field(name).to_numpy() for name in ("start", "end"))
    deduped_texts = [None] * len(texts)
    for row in np.flatnonzero(np.diff(bounds)):
        words = Words.of(texts[row : row + 1])
        row_spans = slice(bounds[row], bounds[row + 1])
        content = words.content[:-1]
        word_offsets = np.r_[0, words.starts[1:], len(content)]
        removed_indices = concat_ranges(
            word_offsets[starts[row_spans]],
            word_offsets[ends[row_spans]] - word_offsets[starts[row_spans]],
        )
        deduped_texts[row] = np.delete(content, removed_indices).tobytes()
    return pa.array(deduped_texts, pa.string())
