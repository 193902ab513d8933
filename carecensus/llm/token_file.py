"""Token file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are mapped to frequency ranks, and ranks are split into bytes. Level 0 stores the least
significant byte of every rank, level 1 the next byte of ranks that need one, and so on. A
continuation bitmap marks the entries that extend to the next level, and a rank directory counts
its set bits to give their index there. Any token can therefore be fetched with a few small reads,
without decoding the rest of the file.

File layout (sections are contiguous and little-endian):

    magic          8 bytes
    header         uint64: document count, symbol count, entry count for each of the four levels
    symbols        uint32: the token id for each rank
    documents      int64 ids, uint8 null flags for the ids, int64 token offsets
    for each level uint8 chunks; then, except for the last level, the bitmap (LSB first, padded
                   to whole blocks) and one uint32 per block: the number of set bits before it
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from carecensus.llm.arrays import offsets
from carecensus.llm.tokenizing import ID_TYPE

MAGIC = b"TOKDAC01"

_MAX_LEVELS = 4
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def write_token_file(
    sink: pa.NativeFile, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
):
    """Write documents as a token file. ``bounds`` holds the document offsets into ``ids``."""
    counts = np.bincount(ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), ID_TYPE)
    rank_by_id[symbols] = np.arange(len(symbols))

    values = rank_by_id[ids]
    level_sizes = []
    level_sections = []
    for _ in range(_MAX_LEVELS):
        level_sizes.append(len(values))
        level_sections.append(values.astype(np.uint8))
        has_next_byte = values > 0xFF
        values = values.compress(has_next_byte) >> 8
        if len(values):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % _BLOCK_BYTES))
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_BYTES)
                .sum(axis=1, dtype=int)
            )
            level_sections += [bitmap, offsets(popcounts)[:-1].astype("<u4")]

    sink.write(MAGIC)
    for section in (
        np.array([len(doc_ids), len(symbols), *level_sizes], "<u8"),
        symbols.astype(ID_TYPE),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        bounds.astype("<i8"),
        *level_sections,
    ):
        sink.write(section.tobytes())


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token file.")
        header = self._read("<u8", len(MAGIC), 2 + _MAX_LEVELS)
        self._documents, self._symbol_count, *level_sizes = header.tolist()
        self.size = level_sizes[0]
        self._symbols_at = len(MAGIC) + header.nbytes
        self._documents_at = self._symbols_at + ID_TYPE.itemsize * self._symbol_count

        # Byte offsets of each level's chunks, bitmap and rank directory.
        self._levels = []
        offset = self._documents_at + (8 + 1 + 8) * self._documents + 8
        for count in filter(None, level_sizes):
            num_blocks = -(-count // _BLOCK_BITS)
            self._levels.append(
                (offset, offset + count, offset + count + num_blocks * _BLOCK_BYTES)
            )
            offset += count + num_blocks * (_BLOCK_BYTES + 4)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets within the file."""
        offset = self._documents_at
        count = self._documents
        ids = pa.array(
            self._read("<i8", offset, count),
            mask=self._read(bool, offset + 8 * count, count),
        )
        return ids, self._read("<i8", offset + 9 * count, count + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError(
                f"[{start}, {stop}) is not within the file's {self.size} tokens."
            )
        ranks = np.zeros(stop - start, ID_TYPE)
        pending = np.arange(stop - start)
        for level, (chunks_offset, bitmap_offset, directory_offset) in enumerate(
            self._levels
        ):
            count = len(pending)
            chunks = self._read(np.uint8, chunks_offset + start, count)
            ranks[pending] |= chunks.astype(ID_TYPE) << 8 * level
            if not count or level == len(self._levels) - 1:
                break
            block, bit_offset = divmod(start, _BLOCK_BITS)
            num_bytes = -(-(bit_offset + count) // 8)
            bitmap = self._read(
                np.uint8, bitmap_offset + block * _BLOCK_BYTES, num_bytes
            )
            has_next_byte = np.unpackbits(bitmap, bitorder="little").view(bool)
            prior_set_bits = int(self._read("<u4", directory_offset + 4 * block, 1)[0])
            start = prior_set_bits + int(np.count_nonzero(has_next_byte[:bit_offset]))
            pending = pending.compress(has_next_byte[bit_offset : bit_offset + count])
        return self._symbols[ranks]

    @cached_property
    def _symbols(self) -> np.ndarray:
        return self._read(ID_TYPE, self._symbols_at, self._symbol_count)

    def _read(self, dtype, offset: int, count: int) -> np.ndarray:
        content = self._source.read_at(count * np.dtype(dtype).itemsize, offset)
        return np.frombuffer(content, dtype, count)
