"""Encode, decode and edit documents with a byte-level BPE rank file.

Token ids match tiktoken's output without special tokens. Each operator runs row by row, without a
shuffle, and returns one output row per input row regardless of its ``doc_id``.
"""

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecensus.llm.arrays import to_list_array, flatten, pack, unpack
from carecensus.llm.prefix_bpe import PrefixBpe, load_ranks
from carecensus.llm.runtime import Batches, select_id_and_text, map_batches, text_slices
from carecensus.llm.tokenizing import ChunkEncoder, broadcast_vocabulary

_EDITABLE_SCHEMA = "doc_id long, text string, prefix_table array<int>, ids array<int>"


def encode(
    docs: DataFrame, ranks_path: str, *, decode_again: bool = False
) -> DataFrame:
    """Tokenize documents into ``(doc_id, ids)``. Null or empty text produces no ids.

    ``decode_again`` also decodes the ids in the same pass and adds the bytes as ``decoded``.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode_batches(batches: Batches) -> Batches:
        encoder = _build_encoder(ranks.value)
        for batch in text_slices(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(*encoder.encode(batch["text"])),
            }
            if decode_again:
                columns["decoded"] = _decode(columns["ids"], load_ranks(ranks.value))
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``(doc_id, decoded)``. The bytes may not be valid UTF-8.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes.
    """
    ranks = broadcast_vocabulary(encoded.sparkSession, ranks_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            decoded = _decode(batch["ids"], load_ranks(ranks.value))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    input_df = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(input_df, decode_batches, "doc_id long, decoded binary")


def build_prefix_tables(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``(doc_id, text, prefix_table, ids)`` rows that support incremental re-encoding."""
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def build_tables(batches: Batches) -> Batches:
        bpe = load_ranks(ranks.value)
        for batch in text_slices(batches):
            texts = batch["text"].to_pylist()
            yield _to_editable_batch(
                batch, bpe, texts, [bpe.table(text) for text in texts]
            )

    return map_batches(select_id_and_text(docs), build_tables, _EDITABLE_SCHEMA)


def apply_edits(edits: DataFrame, ranks_path: str) -> DataFrame:
    """Edit rows from :func:`build_prefix_tables`, re-encoding only the bytes near each edit.

    Characters ``[start, end)`` are replaced with ``replacement``. Positions are clamped to the
    text. A null start appends, a null or smaller end inserts, and a null replacement deletes.
    Rows without a prefix table are encoded in full.
    """
    ranks = broadcast_vocabulary(edits.sparkSession, ranks_path)

    def edit_batches(batches: Batches) -> Batches:
        bpe = load_ranks(ranks.value)
        for batch in text_slices(batches):
            rows = zip(*(column.to_pylist() for column in batch.columns[1:]))
            edited = (
                bpe.edit(text, table or bpe.table(text), *args)
                for text, table, *args in rows
            )
            yield _to_editable_batch(batch, bpe, *zip(*edited))

    text = F.coalesce("text", F.lit(""))
    start = F.greatest(F.least("start", F.length(text)), F.lit(0))
    input_df = edits.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        "prefix_table",
        start.alias("start"),
        F.greatest("end", start).alias("end"),
        F.coalesce("replacement", F.lit("")).alias("replacement"),
    )
    return map_batches(input_df, edit_batches, _EDITABLE_SCHEMA)


@lru_cache(maxsize=1)
def _build_encoder(definition: bytes) -> ChunkEncoder:
    bpe = load_ranks(definition)

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        texts = chunks.view(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(
            [array("i", bpe.encode(text)).tobytes() for text in texts], pa.binary()
        )

    return ChunkEncoder(encode_chunks, np.dtype(np.intc))


def _decode(id_lists: pa.Array, bpe: PrefixBpe) -> pa.Array:
    ids, bounds = flatten(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    empty_token_id = len(bpe.tokens) - 1
    ids = np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
    token_bytes, token_bounds = unpack(
        pa.array(bpe.tokens, pa.large_binary()).take(ids)
    )
    return pack(token_bytes, token_bounds[bounds])


def _to_editable_batch(
    batch: pa.RecordBatch, bpe: PrefixBpe, texts, tables
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            "prefix_table": pa.array(tables, pa.list_(pa.int32())),
            "ids": pa.array(list(map(bpe.encode, texts, tables)), pa.list_(pa.int32())),
        }
    )
