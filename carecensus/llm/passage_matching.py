"""Executor-side steps of substring deduplication, each applied to a batch of documents.

Tokens are word shingles, and a passage is identified by the position of its first token. Ranges of
start positions are half-open ``[first, stop)``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from carecensus.llm.arrays import (
    to_list_array,
    covered_intervals,
    flatten,
    mix64,
    offsets,
    segment_ids,
    pack,
    concat_ranges,
    run_starts,
    unpack,
)
from carecensus.llm.compact_windows import compact_windows
from carecensus.llm.runtime import SLICE_ROWS, Batches, text_slices
from carecensus.llm.words import Words

# Offset between groups (documents or pairs), so one sweep handles all their ranges without overlap.
_LANE = 1 << 32


@dataclass(frozen=True)
class PassageMatching:
    """Match criteria and MinHash settings for detecting duplicate passages.

    Two passages of ``min_words`` words match if the Jaccard similarity of their shingle multisets
    is at least ``threshold``. A match is detected if any of their min-hashes is equal, and needs no
    search if ``min_agreeing`` of them first occur in the same source document.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "A passage needs at least one shingle, and a threshold in (0, 1]."
            )
        if not 1 <= self.min_agreeing <= self.hashes:
            raise ValueError("min_agreeing must be between 1 and the number of hashes.")

    @property
    def width(self) -> int:
        """Number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """Minimum number of tokens two passages must share to match."""
        return next(
            n
            for n in range(self.width + 1)
            if n / (2 * self.width - n) >= self.threshold
        )

    def windows(self, batches: Batches) -> Batches:
        """Yield each text's compact windows; ``leading`` flags its first window per min-hash."""
        for batch in text_slices(batches):
            tokens, bounds = self._tokens(batch)
            for seed in range(self.hashes):
                hashes = mix64(tokens, seed)
                windows = compact_windows(hashes, bounds, self.width)
                centre, first, stop, unique = windows.passages(self.width)
                row = np.searchsorted(bounds, centre, "right") - 1
                min_hash = hashes[centre]
                leading = np.zeros(len(row), bool)
                leading[np.unique(mix64(min_hash, row), return_index=True)[1]] = True
                yield pa.record_batch(
                    {
                        "min_hash": min_hash.view(np.int64),
                        "function": np.full(len(row), seed, np.int32),
                        "doc_id": batch["doc_id"].take(row),
                        "centre": (centre - bounds[row]).astype(np.int32),
                        "before": (centre - first).astype(np.int32),
                        "starts": (stop - first).astype(np.int32),
                        "unique": unique,
                        "leading": leading,
                    }
                )

    def candidates(self, batches: Batches) -> Batches:
        """Merge each document's shared windows across hash functions into candidate ranges.

        Where enough windows agree on an earlier source, emit ranges to verify against that source,
        one per alignment. A range with a null source shares a min-hash with another document. It
        is ``contested`` if all of its min-hashes are shared and too few of them point to this
        position for a later duplicate to find it.
        """
        for batch in batches:
            shared, bounds = flatten(batch["shared"])
            source, shift, first, stop, unique, _ = map(np.asarray, shared.flatten())
            row = segment_ids(bounds)
            doc_id = batch["doc_id"].to_numpy()[row]

            earlier = np.flatnonzero(source < doc_id)
            group_offset = _assign_lanes(row[earlier], source[earlier])[0]
            low = group_offset + first[earlier]
            high = group_offset + stop[earlier]
            agreed_low, agreed_high = covered_intervals(low, high, self.min_agreeing)
            overlaps = np.searchsorted(agreed_low, high) > np.searchsorted(
                agreed_high, low, "right"
            )
            selected = earlier[overlaps]
            group_offset, group_heads = _assign_lanes(
                row[selected], source[selected], shift[selected]
            )
            low, high = covered_intervals(
                group_offset + first[selected], group_offset + stop[selected]
            )
            window = selected[group_heads[low // _LANE]]
            yield _ranges_batch(
                doc_id[window], low, high, source[window], shift[window]
            )

            first = row * _LANE + first
            stop = row * _LANE + stop
            is_origin = (source == doc_id) & (shift == 0) & unique
            origin_low, origin_high = covered_intervals(
                first[is_origin], stop[is_origin], self.min_agreeing
            )
            low, high = covered_intervals(first, stop, self.hashes)
            end = len(batch) * _LANE
            contested_ranges = covered_intervals(
                np.r_[low, 0, origin_high], np.r_[high, origin_low, end], 2
            )
            for (low, high), contested in (
                (contested_ranges, True),
                (covered_intervals(first, stop), False),
            ):
                null_columns = pa.nulls(len(low), pa.int64()), pa.nulls(
                    len(low), pa.int32()
                )
                range_doc_id = batch["doc_id"].take(low // _LANE)
                yield _ranges_batch(range_doc_id, low, high, *null_columns, contested)

    def excerpts(self, batches: Batches) -> Batches:
        """Extract requested source passages as 32-bit tokens, zero-padded outside the text."""
        for batch in text_slices(batches):
            tokens, bounds = self._tokens(batch)
            all_requests, request_bounds = flatten(batch["wanted"])
            rows = segment_ids(request_bounds)
            for offset in range(0, len(rows), SLICE_ROWS):
                requests = pa.RecordBatch.from_struct_array(
                    all_requests[offset : offset + SLICE_ROWS]
                )
                first, n_starts = (
                    requests[name].to_numpy() for name in ("source_first", "starts")
                )
                row = rows[offset : offset + SLICE_ROWS]
                sizes = n_starts + self.width - 1
                positions = concat_ranges(bounds[row] + first, sizes)
                token_row = np.repeat(row, sizes)
                in_bounds = (positions >= bounds[token_row]) & (
                    positions < bounds[token_row + 1]
                )
                excerpt = np.zeros(len(positions), np.uint32)
                excerpt[in_bounds] = tokens[positions[in_bounds]]
                requests = requests.append_column("source", batch["doc_id"].take(row))
                yield requests.append_column("excerpt", pack(excerpt, offsets(sizes)))

    def verify(self, batches: Batches) -> Batches:
        """Yield the word spans ``[start, end)`` of each text that match a source excerpt.

        Contested passages with no exact match in a source are emitted with a fingerprint instead
        of a source. All passages with a shared min-hash and no exact match are emitted as regions
        of ``tokens``, where ``asking`` flags the starts of those not fully covered by matches.
        """
        for batch in text_slices(batches):
            tokens, bounds = self._tokens(batch)
            candidates, candidate_bounds = flatten(batch["candidates"])
            first, n_starts, source, excerpt, contested = candidates.flatten()
            row = segment_ids(candidate_bounds)
            n_starts = n_starts.to_numpy()
            first = bounds[row] + first.to_numpy()
            # A range can be out of bounds only if it came from another text with the same id.
            in_bounds = first + n_starts + self.width - 1 <= bounds[row + 1]
            has_source = source.is_valid().to_numpy(zero_copy_only=False)

            selected = np.flatnonzero(in_bounds & has_source)
            source_tokens, excerpt_bounds = unpack(excerpt.take(selected), np.uint32)
            positions = concat_ranges(first[selected], np.diff(excerpt_bounds))
            doc_tokens = tokens[positions].astype(np.uint32)
            exact_starts, low, high = self._compare(
                doc_tokens, source_tokens, excerpt_bounds
            )
            matched_sources = source.take(
                selected[np.searchsorted(excerpt_bounds, low, "right") - 1]
            )
            n_words = high - low + self.shingle_words - 1
            yield _spans_batch(
                batch, bounds, positions[low], n_words, source=matched_sources
            )

            shared = _range_mask(
                len(tokens),
                first[in_bounds & ~has_source],
                n_starts[in_bounds & ~has_source],
            )
            shared[positions[exact_starts]] = False
            covered = _range_mask(len(tokens), positions[low], high - low)
            yield self._regions(batch, tokens, bounds, np.flatnonzero(shared), covered)

            contested = in_bounds & contested.to_numpy(zero_copy_only=False)
            unresolved = shared & _range_mask(
                len(tokens), first[contested], n_starts[contested]
            )
            positions = np.flatnonzero(unresolved)
            fingerprints = tokens[positions + self.width - 1]
            for offset in range(0, self.width - 1, self.shingle_words):
                fingerprints = mix64(fingerprints) ^ tokens[positions + offset]
            fingerprints = fingerprints.view(np.int64)
            yield _spans_batch(
                batch, bounds, positions, self.min_words, fingerprint=fingerprints
            )

    def merge(self, batches: Batches, shortest: int) -> Batches:
        """Merge each text's matches into ``spans`` of at least ``shortest`` words."""
        for batch in batches:
            matches, bounds = flatten(batch["matches"])
            start, end, source = map(np.asarray, matches.flatten())
            row = segment_ids(bounds)
            rows = np.arange(len(bounds))
            start = row * _LANE + start
            end = row * _LANE + end
            spans = np.stack(covered_intervals(start, end))
            low, high = spans = spans[:, spans[1] - spans[0] >= shortest]
            retained = np.flatnonzero(
                np.searchsorted(low, end) > np.searchsorted(high, start, "right")
            )
            retained = retained[_assign_lanes(source[retained], row[retained])[1]]
            spans = pa.StructArray.from_arrays(list(spans % _LANE), ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "spans": to_list_array(spans, np.searchsorted(low, rows * _LANE)),
                    "source_ids": to_list_array(
                        source[retained], np.searchsorted(row[retained], rows)
                    ),
                }
            )

    def _tokens(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return Words.of(batch["text"], lower=True).shingles(self.shingle_words)

    def _regions(
        self, batch: pa.RecordBatch, tokens, bounds, starts, covered
    ) -> pa.RecordBatch:
        """Merge the passages at ``starts`` into contiguous token regions."""
        prefix_sums = offsets(covered)
        is_query = np.zeros(len(tokens), bool)
        is_query[starts] = (
            prefix_sums[starts + self.width] - prefix_sums[starts] < self.width
        )
        low = np.searchsorted(bounds, starts, "right") * _LANE + starts
        low, high = covered_intervals(low, low + self.width)
        low, sizes = low % _LANE, high - low
        positions = concat_ranges(low, sizes)
        region_bounds = offsets(sizes)
        columns = {
            "tokens": tokens[positions].view(np.int64),
            "asking": is_query[positions],
        }
        columns = {
            name: to_list_array(values, region_bounds)
            for name, values in columns.items()
        }
        return _spans_batch(
            batch, bounds, low, sizes + self.shingle_words - 1, **columns
        )

    def _compare(
        self, doc_tokens: np.ndarray, source_tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple:
        """Compare aligned excerpts, passage by passage.

        Returns the start positions of exact matches, and the token ranges covered by matching
        passages after trimming leading and trailing tokens that are missing from the source.
        """
        width = self.width
        min_overlap = self.needed
        excerpt_ids = segment_ids(bounds)
        starts = concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)

        def count_per_passage(mask: np.ndarray) -> np.ndarray:
            prefix_sums = offsets(mask)
            return prefix_sums[starts + width] - prefix_sums[starts]

        # Position-wise matches give a lower bound on overlap; tokens in the source, an upper bound.
        n_equal = count_per_passage(doc_tokens == source_tokens)
        in_source = pc.is_in(
            mix64(doc_tokens, excerpt_ids), pa.array(mix64(source_tokens, excerpt_ids))
        )
        in_source = in_source.to_numpy(zero_copy_only=False)
        is_match = n_equal >= min_overlap
        unresolved = np.flatnonzero(
            ~is_match & (count_per_passage(in_source) >= min_overlap)
        )
        for offset in range(0, len(unresolved), SLICE_ROWS):
            chunk = unresolved[offset : offset + SLICE_ROWS]
            a, b = (
                sliding_window_view(side, width)[starts[chunk]]
                for side in (doc_tokens, source_tokens)
            )
            is_match[chunk] = bag_overlap(a, b) >= min_overlap

        in_source = np.flatnonzero(in_source)
        match_starts = starts[is_match]
        group_offset = excerpt_ids[match_starts] * _LANE
        low = in_source[np.searchsorted(in_source, match_starts)]
        high = in_source[np.searchsorted(in_source, match_starts + width) - 1] + 1
        low, high = covered_intervals(group_offset + low, group_offset + high)
        return starts[n_equal == width], low % _LANE, high % _LANE


def bag_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise multiset intersection size of two arrays."""

    def hash_occurrences(rows: np.ndarray) -> np.ndarray:
        rows, column = np.sort(rows), np.arange(rows.shape[1])
        run_start = np.where(rows != np.roll(rows, 1, axis=1), column, 0)
        return mix64(rows, column - np.maximum.accumulate(run_start, axis=1))

    combined = np.sort(np.hstack([hash_occurrences(a), hash_occurrences(b)]))
    return (combined[:, 1:] == combined[:, :-1]).sum(axis=1)


def _assign_lanes(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group by ``keys``; return each element's group offset and each group's first index."""
    order = np.lexsort(keys)
    is_group_start = run_starts(*(key[order] for key in keys))
    group_offset = np.empty(len(order), np.int64)
    group_offset[order] = (np.cumsum(is_group_start) - 1) * _LANE
    return group_offset, order[is_group_start]


def _range_mask(size: int, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[concat_ranges(first, lengths)] = True
    return mask


def _ranges_batch(
    doc_id, low, high, source, shift, contested: bool = False
) -> pa.RecordBatch:
    first = (low % _LANE).astype(np.int32)
    n_starts = (high - low).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "first": first,
            "starts": n_starts,
            "source": source,
            "shift": shift,
        }
        | {"contested": np.full(len(low), contested)}
    )


def _spans_batch(
    batch: pa.RecordBatch, bounds, positions, words, **overrides
) -> pa.RecordBatch:
    row = np.searchsorted(bounds, positions, "right") - 1
    start = positions - bounds[row]
    nulls = pa.nulls(len(row), pa.int64())
    key_cols = {name: batch[name].take(row) for name in ("doc_id", "text_hash")}
    span_cols = {
        "start": start,
        "end": start + words,
        "source": nulls,
        "fingerprint": nulls,
    }
    list_cols = {"tokens": pa.int64(), "asking": pa.bool_()}
    list_cols = {
        name: pa.nulls(len(row), pa.list_(dtype)) for name, dtype in list_cols.items()
    }
    return pa.record_batch(key_cols | span_cols | list_cols | overrides)
