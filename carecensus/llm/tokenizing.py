"""Text tokenization with a per-worker cache to avoid re-encoding repeated words.

GPT-2-style tokenizers pre-tokenize text with a regex and encode each match independently. Matches
never span a word and the following whitespace, or a letter and a following punctuation mark, so
text can be split at those boundaries into chunks whose encoding is independent of context.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from carecensus.llm.arrays import pack, run_starts, unpack
from carecensus.llm.prefix_bpe import SPLIT_PATTERN
from carecensus.llm.words import hash_ranges

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

MAX_VOCABULARY_BYTES = 64 << 20

_HASH_SLOTS = 1 << 22
_REMEMBERED_CHUNKS = _HASH_SLOTS // 3
_REMEMBERED_CHUNK_BYTES = 32
_CHUNKS_PER_CALL = 1024

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_RANKED_CHUNK_BYTES = 1 << 18

# Cannot occur inside a chunk, because the text would have been split before the space.
_SEPARATOR = "\x7f \x7f"

_PLAIN_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

_PROBE = "It's  2 o'clock,  ΟΔΟΣ.\n\n  Café; x=1...\tWell?! \n"


class _BinaryBuffer:
    """A fixed-capacity binary column with in-place appends, initialized with one empty value."""

    def __init__(self, mean_bytes: int):
        self._content = np.empty(_REMEMBERED_CHUNKS * mean_bytes, np.uint8)
        self._bounds = np.zeros(_REMEMBERED_CHUNKS + 1, np.int32)
        self.rows = 1

    def values(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), self.rows, buffers)

    def has_room_for(self, values: pa.Array) -> bool:
        free_bytes = len(self._content) - self._bounds[self.rows]
        return (
            self.rows + len(values) < len(self._bounds) and values.nbytes <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        (content, bounds), used_bytes = unpack(values), self._bounds[self.rows]
        self._content[used_bytes : used_bytes + len(content)] = content
        self._bounds[self.rows : self.rows + len(bounds)] = used_bytes + bounds
        self.rows += len(values)


class ChunkEncoder:
    """Caching text encoder that wraps a function mapping an array of chunks to packed token ids."""

    def __init__(
        self, encode_chunks: Callable[[pa.Array], pa.Array], id_type: np.dtype
    ):
        self.id_type = id_type
        self._encode_chunks = encode_chunks
        # Cached chunks and their token ids. Chunks are never empty, so row 0 is always a miss.
        self._chunks = _BinaryBuffer(12)
        self._ids = _BinaryBuffer(6 * id_type.itemsize)
        self._row_by_hash = np.zeros(_HASH_SLOTS, np.int32)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text if given."""
        content, text_bounds = unpack(texts)
        chunk_bounds = _chunk_bounds(content, text_bounds)
        chunks = pack(content, chunk_bounds).dictionary_encode()
        ids, bounds = unpack(
            self._look_up(chunks.dictionary).take(chunks.indices), self.id_type
        )
        bounds = bounds[np.searchsorted(chunk_bounds, text_bounds)]
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        content, bounds = unpack(chunks)
        slots = hash_ranges(content, bounds[:-1], bounds[1:]).view(np.int64) & (
            _HASH_SLOTS - 1
        )
        rows = self._row_by_hash[slots]
        is_miss = np.asarray(pc.not_equal(self._chunks.values().take(rows), chunks))
        ids = self._ids.values().take(rows)
        if not is_miss.any():
            return ids
        misses = chunks.filter(is_miss)
        batches = (
            misses.slice(i, _CHUNKS_PER_CALL)
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        new_ids = pa.concat_arrays([self._encode_chunks(batch) for batch in batches])
        cacheable = np.diff(bounds)[is_miss] <= _REMEMBERED_CHUNK_BYTES
        self._remember(
            slots[is_miss][cacheable],
            misses.filter(cacheable),
            new_ids.filter(cacheable),
        )
        return pc.replace_with_mask(ids, is_miss, new_ids)

    def _remember(self, slots: np.ndarray, chunks: pa.Array, ids: pa.Array) -> None:
        def has_capacity() -> bool:
            return self._chunks.has_room_for(chunks) and self._ids.has_room_for(ids)

        if not has_capacity():
            # Evict the newest entries, since frequent chunks tend to be cached early.
            self._chunks.rows = self._ids.rows = self._ids.rows - self._ids.rows // 4
            self._row_by_hash[self._row_by_hash >= self._ids.rows] = 0
        if has_capacity():
            self._row_by_hash[slots] = self._ids.rows + np.arange(len(slots))
            self._chunks.extend(chunks)
            self._ids.extend(ids)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local vocabulary file's contents so executors don't need their own copy."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes.")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> ChunkEncoder:
    """Return the encoder for a ``tokenizers`` JSON definition, cached per worker.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    """
    # Avoid oversubscribing the CPU: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(_SEPARATOR)
    id_type = np.min_scalar_type(separator_id)
    fallback_encode = partial(_encode_text, tokenizer)
    preferred_encode = (
        _build_rank_encoder(json.loads(definition), separator_id) or fallback_encode
    )

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        max_chunk_bytes = pc.max(pc.binary_length(chunks)).as_py()
        encode = (
            preferred_encode
            if max_chunk_bytes <= _MAX_RANKED_CHUNK_BYTES
            else fallback_encode
        )
        delimited = pc.binary_join_element_wise(chunks, b"", _SEPARATOR.encode())
        ids = np.array(encode(unpack(delimited)[0].tobytes().decode()), id_type)
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(chunks))
        return pack(ids[ids != separator_id], np.r_[0, ends])

    encoder = ChunkEncoder(encode_chunks, id_type)
    expected_ids = tokenizer.encode(_PROBE, add_special_tokens=False).ids
    if encoder.encode(pa.array([_PROBE]))[0].tolist() != expected_ids:
        raise ValueError(
            "This tokenizer doesn't encode words independently of their neighbours."
        )
    return encoder


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _build_rank_encoder(
    definition: dict, separator_id: int
) -> Callable[[str], np.ndarray] | None:
    """Build an equivalent but much faster tiktoken encoder, or return None if unsupported.

    The tokenizer must be plain byte-level BPE, with ids in merge order so they can be used as
    tiktoken ranks.
    """
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or not pre_tokenizer.items() >= _PLAIN_BYTE_LEVEL.items()
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token) for token in [*_BYTE_OF, *merged]]
    if None in ids or any(a >= b for a, b in pairwise(ids[len(_BYTE_OF) :])):
        return None
    ranks = dict(
        zip((bytes(map(_BYTE_OF.get, token)) for token in [*_BYTE_OF, *merged]), ids)
    )
    encoding = tiktoken.Encoding(
        "",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: separator_id},
    )
    return partial(encoding.encode_to_numpy, allowed_special="all")


def _chunk_bounds(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return each chunk's start offset in UTF-8 content, followed by the final end offset."""
    splits = np.flatnonzero(content < ord("0"))
    byte, prev_1, prev_2, prev_3 = (
        content.take(splits - lag, mode="clip") for lag in range(4)
    )
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    after_word = (
        (prev_1 > 0x20) & (prev_2 != 0xC2) & ((prev_3 < 0xE1) | (prev_3 > 0xE3))
    )
    after_letter = (prev_1 | 0x20 >= ord("a")) & (prev_1 | 0x20 <= ord("z"))
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_punct = (byte > ord(" ")) & (byte != ord("'"))
    splits = np.append(
        splits[(after_word & is_space) | (after_letter & is_punct)], text_bounds
    )
    splits.sort(kind="stable")
    return splits[run_starts(splits)]
