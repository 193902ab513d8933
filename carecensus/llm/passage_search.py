"""Search all earlier documents for passages left unmatched by their first-occurrence sources.

Uses prefix filtering: if a match can miss at most k of a passage's tokens, it must contain one of
any k + 1 of them. The k + 1 rarest tokens are probed against every earlier document that has them.

Most documents containing a probe token share little else with the passage. Each probe therefore
carries a ``sketch``, a Bloom filter of the tokens in its query passages, and a task only emits a
source excerpt if enough of its tokens pass that filter.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecensus.distributed.joins import spread_join
from carecensus.llm.arrays import (
    to_list_array,
    flatten,
    offsets,
    segment_ids,
    pack,
    concat_ranges,
    unpack,
)
from carecensus.llm.passage_alignment import TRIMS_SCHEMA, align_tiles
from carecensus.llm.passage_matching import PassageMatching
from carecensus.llm.runtime import SLICE_ROWS, Batches, map_batches, store
from carecensus.llm.tiles import assign_tiles
from carecensus.sources.workspace import stores_result

_ASKING = (
    "doc_id long, text_hash long, first long, passage binary, probes array<long>, "
    "sketch array<long>"
)

# Block size used to distribute one token's passages and source excerpts across tasks.
_BLOCK_BYTES = 2 << 20

_COUNT_RANGE = 1 << 32

# Sketch bits per passage token, chosen so that most bits stay unset.
_BITS_PER_TOKEN = 5


def encode_known_token(offset: Column, frequency: Column) -> Column:
    """Pack a ``known`` entry into one long, which is much cheaper to collect than a pair."""
    return offset.cast("long") * _COUNT_RANGE + F.least(
        frequency, F.lit(_COUNT_RANGE - 1)
    )


def select_query_passages(regions: DataFrame, matching: PassageMatching) -> DataFrame:
    """Select the passages flagged ``asking`` with enough tokens ``known`` from earlier documents.

    ``probes`` lists the tokens to look up for each passage. Passages are skipped if no match could
    add a word to the ``spans`` already found.
    """
    return map_batches(regions, partial(_build_query_batches, matching), _ASKING)


def probe_sketches(asking: DataFrame, matching: PassageMatching) -> DataFrame:
    """Return each probe ``token`` with the bitwise OR of its query passages' ``sketch`` values."""
    sketch_parts = (
        F.bit_or(F.col("sketch")[i]) for i in range(_sketch_bits(matching) // 64)
    )
    probes = asking.select(F.explode("probes").alias("token"), "sketch")
    return probes.groupBy("token").agg(F.array(*sketch_parts).alias("sketch"))


def promising_excerpts(matching: PassageMatching, batches: Batches) -> Batches:
    """Yield the requested excerpts where at least one window has enough hits in the ``sketch``.

    There are no false negatives: every token a window shares with a passage is in the sketch.
    """
    width = matching.width
    bits = _sketch_bits(matching)
    for batch in matching.excerpts(batches):
        tokens, bounds = unpack(batch["excerpt"], np.uint32)
        sketches = np.unpackbits(batch["sketch"].flatten().to_numpy().view(np.uint8))
        prefix_sums = offsets(sketches[segment_ids(bounds) * bits + tokens % bits])
        n_windows = np.diff(bounds) - width + 1
        starts = concat_ranges(bounds[:-1], n_windows)
        max_hits = np.maximum.reduceat(
            prefix_sums[starts + width] - prefix_sums[starts], offsets(n_windows)[:-1]
        )
        yield batch.filter(max_hits >= matching.needed)


@stores_result
def match_variants(
    asking: DataFrame, variants: DataFrame, matching: PassageMatching
) -> DataFrame:
    """Return the spans that match an earlier variant, each with its earliest source.

    Variants are ``(token, excerpt, centres, source)`` rows. Before matching, passages are
    deduplicated to their latest document and variants to their earliest source.
    """
    probes = asking.withColumn("token", F.explode("probes"))
    probes = probes.withColumn("id", F.xxhash64("token", "passage"))
    passages = probes.groupBy("id", "token", F.col("passage").alias("content"))
    excerpts = variants.withColumn("id", F.xxhash64("token", "excerpt", "centres"))
    excerpts = excerpts.groupBy(
        "id", "token", F.col("excerpt").alias("content"), "centres"
    )
    payloads = store(
        passages.agg(F.max("doc_id").alias("doc_id")).unionByName(
            excerpts.agg(F.min("source").alias("doc_id")), allowMissingColumns=True
        )
    )
    members = payloads.withColumns(
        {"group": F.col("token"), "size": F.length("content")}
    )
    tiles = assign_tiles(members, _BLOCK_BYTES, F.col("centres").isNull()).drop("group")
    tiled_payloads = tiles.join(payloads.drop("token"), "id").where(
        "probe OR centres IS NOT NULL"
    )
    tiled_payloads = tiled_payloads.repartition("tile").sortWithinPartitions("tile")
    trims = map_batches(tiled_payloads, partial(align_tiles, matching), TRIMS_SCHEMA)
    trims = trims.groupBy("id", "head", "tail").agg(F.min("source").alias("source"))
    start = (F.col("first") + F.col("head")).alias("start")
    end = (F.col("first") + matching.min_words - F.col("tail")).alias("end")
    return store(
        spread_join(probes.select("id", "doc_id", "text_hash", "first"), trims, ["id"])
        .where("source < doc_id")
        .groupBy("doc_id", "text_hash", start, end)
        .agg(F.min("source").alias("source"))
    )


def _build_query_batches(matching: PassageMatching, batches: Batches) -> Batches:
    width = matching.width
    min_overlap = matching.needed
    for batch in batches:
        tokens, bounds = map(np.asarray, flatten(batch["tokens"]))
        known, known_bounds = map(np.asarray, flatten(batch["known"]))
        offset, counts = np.divmod(known, _COUNT_RANGE)
        token_freqs = np.zeros(len(tokens), np.int64)
        token_freqs[bounds[segment_ids(known_bounds)] + offset] = counts
        prefix_sums = offsets(token_freqs > 0)
        query_starts = np.flatnonzero(
            batch["asking"].flatten().to_numpy(zero_copy_only=False)
        )
        query_starts = query_starts[
            prefix_sums[query_starts + width] - prefix_sums[query_starts] >= min_overlap
        ]
        token_span_ids = _span_numbers(batch, bounds, matching)
        for chunk_start in range(0, len(query_starts), SLICE_ROWS):
            starts = query_starts[chunk_start : chunk_start + SLICE_ROWS]
            row = np.searchsorted(bounds, starts, "right") - 1
            first = batch["start"].to_numpy()[row] + starts - bounds[row]
            query_tokens, freqs, span_ids = (
                sliding_window_view(values, width)[starts]
                for values in (tokens, token_freqs, token_span_ids)
            )
            rarest = np.zeros(freqs.shape, bool)
            np.put_along_axis(
                rarest,
                np.lexsort((query_tokens, freqs))[:, : width - min_overlap + 1],
                True,
                1,
            )
            # A match can only extend a span via tokens outside it, so probe those if they're rarer.
            outside_span = (span_ids == 0) | (span_ids != span_ids[:, [width // 2]])
            outside_is_rarer = (freqs * outside_span).sum(axis=1) < (
                freqs * rarest
            ).sum(axis=1)
            probe_mask = np.where(outside_is_rarer[:, None], outside_span, rarest) & (
                freqs > 0
            )
            passages = query_tokens.astype(np.uint32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "text_hash": batch["text_hash"].take(row),
                    "first": first,
                    "passage": pack(passages.ravel(), np.arange(len(row) + 1) * width),
                    "probes": to_list_array(
                        query_tokens[probe_mask], offsets(probe_mask.sum(axis=1))
                    ),
                    "sketch": _sketches(passages, _sketch_bits(matching)),
                }
            ).filter(probe_mask.any(axis=1))


def _sketch_bits(matching: PassageMatching) -> int:
    return 64 * math.ceil(matching.width * _BITS_PER_TOKEN / 64)


def _sketches(passages: np.ndarray, bits: int) -> pa.Array:
    bitmaps = np.zeros((len(passages), bits), bool)
    np.put_along_axis(bitmaps, passages % bits, True, 1)
    return to_list_array(
        np.packbits(bitmaps).view(np.int64), np.arange(len(bitmaps) + 1) * (bits // 64)
    )


def _span_numbers(batch: pa.RecordBatch, bounds: np.ndarray, matching: PassageMatching):
    """Map each region token to the id of the span containing all its words, or 0 if none does."""
    spans, span_bounds = flatten(batch["spans"])
    (start, end), row = map(np.asarray, spans.flatten()), segment_ids(span_bounds)
    shift = bounds[row] - batch["start"].to_numpy()[row]
    endpoints = np.stack([start, end - matching.shingle_words + 1]) + shift
    low, high = np.clip(endpoints, bounds[row], bounds[row + 1])
    span_ids = np.zeros(bounds[-1], np.int64)
    span_ids[concat_ranges(low, high - low)] = segment_ids(offsets(high - low)) + 1
    return span_ids
