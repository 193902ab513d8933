"""Helpers to run the corpus operators' Python code on executors and materialize the results."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, wraps
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carecensus.distributed.joins import should_broadcast
from carecensus.llm.arrays import offsets
from carecensus.sources.files import write_file
from carecensus.sources.workspace import new_work_folder, store

Batches = Iterator[pa.RecordBatch]

# Process texts in slices small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Prepare a session for Python UDFs, setting an Arrow batch size limit if it has none."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 8 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive they have too."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    path = f"{new_work_folder(spark).path}/{package_dir.name}-{uuid4().hex}.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function with ``mapInArrow``, making this package available on the executors."""

    @wraps(getattr(function, "func", function), assigned=["__name__"], updated=[])
    def run_task(batches: Batches) -> Batches:
        yield from function(batches)
        # Python workers are reused, and Arrow's allocator would retain the task's peak memory.
        pa.default_memory_pool().release_unused()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(run_task, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an Arrow array."""
    _prepare_session(spark)
    # Mark it nondeterministic, or Spark would evaluate it for a filter and again for a projection.
    return F.arrow_udf(
        lambda *columns: function(*columns), result_type
    ).asNondeterministic()


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield size-limited row slices of a text or binary column. Oversized values get their own."""
    byte_offsets = offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def text_slices(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_bytes)
    )


def runs(batches: Batches, key: str) -> Batches:
    """Yield one batch per key. The input must be sorted by ``key``, a non-null integer column."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(bounds, bounds[1:]):
            if buffer and keys[start] != current_key:
                yield _flush_batches(buffer)
            current_key = keys[start]
            buffer.append(batch.slice(start, stop - start))
    if buffer:
        yield _flush_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int = SLICE_ROWS
) -> Batches:
    """Combine small batches of narrow rows to avoid sending the JVM one message for each."""
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield _flush_batches(buffer)
            n_rows = 0
    if buffer:
        yield _flush_batches(buffer)


def _flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
    buffer.clear()
    return combined


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a wide DataFrame to a narrow lookup table, broadcasting the lookup if small enough.

    Otherwise both sides are shuffled. The lookup is materialized first, so that it is computed
    once and adaptive query execution can split skewed join keys.
    """
    lookup = store(lookup)
    return df.join(
        F.broadcast(lookup) if should_broadcast(lookup, df) else lookup, [*on], how
    )


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
