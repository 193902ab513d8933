"""Vectorized word splitting and hashing for text batches, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carecensus.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    unpack,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, stored as byte ranges of ``content``."""

    content: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        texts = texts.fill_null("")
        # Append a newline to each text so words and lines never cross text boundaries.
        join_args = (pa.scalar(text, texts.type) for text in ("", "\n"))
        texts = pc.binary_join_element_wise(
            pc.utf8_lower(texts) if lower else texts, *join_args
        )
        content, text_bounds = unpack(texts)
        in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            content, text_bounds, starts, stops, np.searchsorted(starts, text_bounds)
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.content, self.starts, self.stops)

    def shingles(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the per-text offsets into them.

        Shorter texts produce no shingles, or one shingle of all their words with ``keep_short``.
        """
        word_counts = np.diff(self.bounds)
        hashes, bounds = self.hashes(), self.bounds
        if keep_short:
            bounds = offsets(np.maximum(word_counts, size))
            padded = np.zeros(bounds[-1], np.uint64)
            padded[concat_ranges(bounds[:-1], word_counts)] = hashes
            hashes = padded
        rolling_hashes = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for offset in range(size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
        shingle_counts = np.maximum(np.diff(bounds) - size + 1, 0)
        return mix64(
            rolling_hashes[concat_ranges(bounds[:-1], shingle_counts)]
        ), offsets(shingle_counts)


@dataclass(frozen=True)
class Bags:
    """Per-text multisets: distinct elements in ascending order, with their counts."""

    elements: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bounds: np.ndarray, bits: int = 48) -> "Bags":
        """Count hashes per text by their top ``bits`` bits. The text index must fit in the rest."""
        keys = segment_ids(bounds).view(np.uint64) << bits
        keys |= hashes >> (64 - bits)
        keys.sort()
        starts = np.flatnonzero(run_starts(keys))
        elements = keys[starts] & ((1 << bits) - 1)
        return cls(
            elements, np.diff(starts, append=len(keys)), np.searchsorted(starts, bounds)
        )


def hash_ranges(
    content: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading in 8-byte blocks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    sizes = stops - starts
    hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(sizes, 8)], sizes)

    long_ranges = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_ranges] - 1) // 8
    block_starts = np.repeat(starts[long_ranges], extra_blocks) + 8 * concat_ranges(
        1, extra_blocks
    )
    bytes_left = np.repeat(stops[long_ranges], extra_blocks) - block_starts
    block_hashes = mix64(
        blocks[block_starts] & _LOW_BYTES[np.minimum(bytes_left, 8)], bytes_left
    )
    hashes[long_ranges] += np.add.reduceat(block_hashes, offsets(extra_blocks)[:-1])
    return hashes
