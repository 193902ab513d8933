"""Storage for a tokenized corpus as a single stream of token ids with random access.

A store is a directory of token files plus a Parquet ``manifest`` recording each file's offset in
the stream. Each task attempt uses unique file names, and only files from successful attempts are
listed in the manifest. The manifest is written last, so output from failed tasks or runs is never
visible. Executors access the directory through Arrow file systems: local or mounted, HDFS, S3, GCS
or Azure.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecensus.llm.arrays import offsets, pack
from carecensus.llm.runtime import (
    SLICE_BYTES,
    Batches,
    join_lookup,
    select_id_and_text,
    map_batches,
    store,
    text_slices,
)
from carecensus.llm.token_file import TokenFile, write_token_file
from carecensus.llm.tokenizing import broadcast_vocabulary, library_encoder
from carecensus.sources import files
from carecensus.sources.workspace import work_scope

_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"

# The stream is bucketed into fixed-size pages, used as the join key between positions and files.
_PAGE_BITS = 22

_TOKENS_PER_READ = 1 << 19


class TokenStore:
    """A token store in a directory that must be accessible to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        file_tokens: int = 1 << 22,
    ) -> None:
        """Encode the texts with a ``tokenizers`` file and write them in ascending ``doc_id`` order.

        ``end_id`` is appended to every document and is the only token for null or empty text. Null
        ids sort first, and ties are broken deterministically. A new file starts once the current
        one reaches ``file_tokens`` tokens; documents never span files. A store is write-once.
        """
        path = self.path
        definition = broadcast_vocabulary(self.spark, tokenizer_path)
        if files.exists(self.spark, f"{path}/manifest"):
            raise FileExistsError(f"{path} already holds a token store.")

        def write_files(batches: Batches) -> Batches:
            encoder = library_encoder(definition.value)
            pending, total_tokens, written_tokens = [], 0, 0
            for batch in text_slices(batches, min(file_tokens, SLICE_BYTES)):
                ids, bounds = encoder.encode(batch["text"], end_id)
                pending.append((batch["doc_id"].to_pylist(), ids, np.diff(bounds)))
                total_tokens += len(ids)
                if total_tokens - written_tokens >= file_tokens:
                    yield _write_file(path, pending, written_tokens)
                    pending, written_tokens = [], total_tokens
            if pending:
                yield _write_file(path, pending, written_tokens)

        sort_keys = "doc_id", F.xxhash64("text")
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with work_scope():
            entries = map_batches(sorted_docs, write_files, _MANIFEST_SCHEMA)
            entries = store(entries.withColumn("part", F.spark_partition_id()))
            # The global window for the running total only processes one row per partition.
            totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("total"))
            partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col(
                "total"
            )
            manifest = entries.join(
                totals.select("part", partition_offset.alias("before")), "part"
            ).select(
                "file", F.expr("before + start AS start"), "n_tokens", "n_documents"
            )
            manifest.write.parquet(f"{path}/manifest")

    def manifest(self) -> DataFrame:
        """Return ``(file, start, n_tokens, n_documents)`` for each token file."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, with ids packed as little-endian uint32."""
        path = self.path

        def read_files(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open_token_file(path, entry["file"]) as file:
                    yield from _read_documents(file, entry["start"])

        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            self.manifest().repartition(num_partitions), read_files, schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``(position, token_id)`` for each distinct, in-range ``position``."""
        path = self.path

        def look_up_tokens(batches: Batches) -> Batches:
            for batch in batches:
                for name, group in batch.to_pandas().groupby("file"):
                    with _open_token_file(path, name) as file:
                        ids = [
                            file.tokens(pos, pos + 1)[0]
                            for pos in group.position - group.start
                        ]
                    yield pa.record_batch(
                        {"position": group.position.values, "token_id": np.int64(ids)}
                    )

        last_pos = F.expr("start + n_tokens - 1")
        pages = F.sequence(
            F.shiftright("start", _PAGE_BITS), F.shiftright(last_pos, _PAGE_BITS)
        )
        requested = positions.select(F.col("position").cast("long")).distinct()
        requested = requested.withColumn("page", F.shiftright("position", _PAGE_BITS))
        file_positions = (
            join_lookup(
                requested,
                self.manifest().withColumn("page", F.explode(pages)),
                ["page"],
                "inner",
            )
            .where(F.col("position").between(F.col("start"), last_pos))
            .select("file", "start", "position")
            .sortWithinPartitions("position")
        )
        return map_batches(
            file_positions, look_up_tokens, "position long, token_id long"
        )


def _file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


@contextmanager
def _open_token_file(path: str, name: str) -> Iterator[TokenFile]:
    file_system, directory = _file_system(path)
    with file_system.open_input_file(f"{directory}/{name}") as source:
        yield TokenFile(source)


def _write_file(path: str, parts: list[tuple], start: int) -> pa.RecordBatch:
    """Write ``(doc_ids, ids, sizes)`` parts as one new file and return its manifest row."""
    doc_ids, ids, sizes = zip(*parts)
    doc_ids = pa.array([doc_id for part in doc_ids for doc_id in part], pa.int64())
    ids = np.concatenate(ids)
    name = f"{uuid4().hex}.dac"
    file_system, directory = _file_system(path)
    file_system.create_dir(directory)
    with file_system.open_output_stream(f"{directory}/{name}") as sink:
        write_token_file(sink, doc_ids, ids, offsets(np.concatenate(sizes)))
    return pa.record_batch(
        {
            "file": [name],
            "start": [start],
            "n_tokens": [len(ids)],
            "n_documents": [len(doc_ids)],
        }
    )


def _read_documents(file: TokenFile, start: int) -> Batches:
    doc_ids, bounds = file.documents()
    split_points = np.searchsorted(bounds, np.arange(0, file.size, _TOKENS_PER_READ))
    split_points = np.unique(np.append(split_points, len(doc_ids)))
    for first, stop in zip(split_points, split_points[1:]):
        doc_bounds = bounds[first : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first:stop],
                "start": start + doc_bounds[:-1],
                "n_tokens": np.diff(doc_bounds),
                "ids": pack(
                    file.tokens(int(doc_bounds[0]), int(doc_bounds[-1])),
                    doc_bounds - doc_bounds[0],
                ),
            }
        )
