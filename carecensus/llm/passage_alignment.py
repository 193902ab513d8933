"""Alignment of passages with segments of earlier text around a shared anchor token.

A segment's ``centres`` locate the anchor token. For each centre, a passage is aligned with the
first surrounding window that has the highest token overlap. The match is then trimmed by the
leading (``head``) and trailing (``tail``) tokens missing from the window. Only the earliest source
of each such trim is needed, so segments are processed in source order and skipped if they can't
produce a new trim.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from carecensus.llm.arrays import flatten, offsets, segment_ids, concat_ranges, unpack
from carecensus.llm.passage_matching import PassageMatching
from carecensus.llm.runtime import Batches, coalesce_batches, runs
from carecensus.llm.tiles import probe_target_indices

TRIMS_SCHEMA = "id long, head long, tail long, source long"

# Number of passages, segments or pairs held in the working arrays at a time.
_BATCH_SIZE = 256


def align_tiles(matching: PassageMatching, batches: Batches) -> Batches:
    """Compute trims for rows sorted by ``tile``. Most tiles are tiny, so they are batched."""
    tile_batches = coalesce_batches(runs(batches, "tile"), _BATCH_SIZE)
    return coalesce_batches(
        find_first_sources(matching, batch) for batch in tile_batches
    )


def find_first_sources(
    matching: PassageMatching, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """For each passage and trim, find the earliest source in its tile before its ``doc_id``."""
    probes, _ = probe_target_indices(batch)
    tokens = unpack(batch["content"].take(probes), np.uint32)[0].reshape(
        -1, matching.width
    )
    ids, latest, tile = (
        batch[name].to_numpy()[probes] for name in ("id", "doc_id", "tile")
    )
    blocks = list(
        _growing_blocks(batch.filter(batch["centres"].is_valid()).sort_by("doc_id"))
    )
    results = [np.empty((4, 0), np.int64)]
    for chunk in _chunks(len(probes)):
        passages = _Passages(matching, tokens[chunk], latest[chunk], tile[chunk])
        for segments in blocks:
            passages.meet(segments)
        row, head, tail = np.nonzero(passages.source < passages.latest[:, None, None])
        results.append(
            np.stack([ids[chunk][row], head, tail, passages.source[row, head, tail]])
        )
    return pa.record_batch(list(np.hstack(results)), ["id", "head", "tail", "source"])


class _SegmentIndex:
    """A positional index over concatenated text segments, with positions sorted by token."""

    def __init__(self, batch: pa.RecordBatch):
        self.source = batch["doc_id"].to_numpy()
        self.tile = batch["tile"].to_numpy()
        self.tokens, self.bounds = unpack(batch["content"], np.uint32)
        self.centres, self.centre_bounds = map(np.asarray, flatten(batch["centres"]))
        self.owner = segment_ids(self.bounds)
        self.places = np.argsort(self.tokens, kind="stable")
        self.sorted = self.tokens[self.places]
        self.rank = np.empty_like(self.places)
        self.rank[self.places] = np.arange(len(self.places))

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all occurrences of the tokens, returning indices into ``tokens`` and positions."""
        low, high = (
            np.searchsorted(self.sorted, tokens, side) for side in ("left", "right")
        )
        return (
            segment_ids(offsets(high - low)),
            self.places[concat_ranges(low, high - low)],
        )

    def overlaps(
        self, positions: np.ndarray, passage_counts: np.ndarray, width: int
    ) -> np.ndarray:
        """Count the tokens shared by a passage and the window starting at each position.

        ``passage_counts`` gives how often the token at each position occurs in the passage. A
        position counts only in windows with fewer than that many earlier occurrences of its token.
        """
        hits = np.flatnonzero(passage_counts)
        hit_pos = positions[hits]
        lag_rank = self.rank[hit_pos] - passage_counts[hits]
        is_repeat = (lag_rank >= 0) & (self.sorted[lag_rank] == self.tokens[hit_pos])
        n_windows = np.where(
            is_repeat, np.minimum(hit_pos - self.places[lag_rank], width), width
        )
        deltas = np.bincount(
            np.maximum(hits + 1 - n_windows, 0), minlength=len(positions) + 1
        )
        deltas[hits + 1] -= 1
        return deltas.cumsum().astype(np.min_scalar_type(width))


class _Passages:
    """Tracks the earliest ``source`` per passage and trim, defaulting to ``latest`` if none."""

    def __init__(self, matching: PassageMatching, tokens: np.ndarray, latest, tile):
        self.width = matching.width
        self.needed = matching.needed
        self.tokens = tokens
        self.latest = latest
        self.tile = tile
        self.vocabulary, self.codes = np.unique(tokens, return_inverse=True)
        same_token = tokens[:, :, None] == tokens[:, None, :]
        self.nth = np.tril(same_token).sum(axis=2, dtype=np.min_scalar_type(self.width))
        self.times = np.zeros((len(tokens), len(self.vocabulary) + 1), self.nth.dtype)
        np.maximum.at(
            self.times, (np.arange(len(tokens))[:, None], self.codes), self.nth
        )

        # If a token is missing from a window, none of its occurrences can match. This prunes most
        # trims for a run of repeated tokens.
        self.trims = np.arange(self.width - self.needed + 1)
        after_head = same_token.argmax(axis=2)[:, None, :] >= self.trims[:, None]
        before_tail = same_token[:, :, ::-1].argmax(axis=2)[:, :, None] >= self.trims
        self.missing = (
            np.matmul(after_head, before_tail, dtype=np.float32) >= self.needed
        )
        self.source = np.broadcast_to(latest[:, None, None], self.missing.shape).copy()

    def meet(self, segments: _SegmentIndex) -> None:
        """Record matches against a block of segments. Blocks must be in ascending source order."""
        rows = np.flatnonzero(
            self.missing.any(axis=(1, 2)) & (self.latest > segments.source[0])
        )
        if not len(rows):
            return
        code, position = segments.find(self.vocabulary)
        shape = len(self.vocabulary), len(segments.source)
        counts = np.bincount(
            code * shape[1] + segments.owner[position], minlength=np.prod(shape)
        )
        counts = np.minimum(counts, self.width).astype(self.nth.dtype).reshape(shape)
        freqs = counts[self.codes[rows]]
        can_match = (freqs >= self.nth[rows, :, None]).sum(
            axis=1, dtype=freqs.dtype
        ) >= self.needed
        heads = freqs[:, self.trims] > 0
        tails = freqs[:, -1 - self.trims] > 0
        is_new = (
            heads & (np.matmul(self.missing[rows], tails, dtype=np.float32) > 0)
        ).any(axis=1)
        is_earlier = segments.source < self.latest[rows, None]
        same_tile = segments.tile == self.tile[rows, None]
        row, segment_idx = np.nonzero(can_match & is_new & is_earlier & same_tile)

        codes = np.full(len(segments.tokens), len(self.vocabulary))
        codes[position] = code
        for chunk in _chunks(len(row)):
            self._align(segments, codes, rows[row[chunk]], segment_idx[chunk])

    def _align(self, segments: _SegmentIndex, codes, row, segment_idx) -> None:
        sizes = np.diff(segments.bounds)[segment_idx]
        positions = concat_ranges(segments.bounds[segment_idx], sizes)
        bounds = offsets(sizes)
        row = row.repeat(sizes)
        overlap = segments.overlaps(
            positions, self.times[row, codes[positions]], self.width
        )

        counts = np.diff(segments.centre_bounds)[segment_idx]
        centres = segments.centres[
            concat_ranges(segments.centre_bounds[segment_idx], counts)
        ]
        first_window = bounds[:-1].repeat(counts) + centres
        best = first_window + sliding_window_view(overlap, self.width)[
            first_window
        ].argmax(axis=1)
        best = best[(overlap[best] >= self.needed) & (np.diff(best, prepend=-1) != 0)]

        row, start = row[best], positions[best]
        windows = sliding_window_view(segments.tokens, self.width)[start][:, None, :]
        head, tail = (
            (self.tokens[:, end, None][row] == windows).any(axis=2).argmax(axis=1)
            for end in (self.trims, -1 - self.trims)
        )
        np.minimum.at(
            self.source, (row, head, tail), segments.source[segments.owner[start]]
        )
        self.missing[row, head, tail] = False


def _growing_blocks(batch: pa.RecordBatch) -> Iterator[_SegmentIndex]:
    """Yield blocks of increasing size, since the first few sources usually cover every trim."""
    start = 0
    while start < len(batch):
        size = min(4 + 3 * start, _BATCH_SIZE)
        yield _SegmentIndex(batch.slice(start, size))
        start += size


def _chunks(count: int) -> Iterator[slice]:
    return (slice(start, start + _BATCH_SIZE) for start in range(0, count, _BATCH_SIZE))
