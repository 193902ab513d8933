"""Helpers for running streaming queries that write to an output directory."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame

from carecensus.session import session_conf
from carecensus.sources.keyed_table import KeyedTable
from carecensus.sources.output import Output
from carecensus.sources.workspace import work_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def process_available(
    stream: DataFrame, output: Output, write_batch: Callable[[DataFrame], None]
) -> None:
    """Pass all available data to ``write_batch`` in micro-batches, then return.

    Progress is checkpointed in the output directory, so the next call resumes where this one ended.
    An interrupted batch is replayed on restart, so ``write_batch`` must be idempotent. Data
    materialized during a batch is cleaned up when the batch ends.
    """
    writer = (
        stream.writeStream.foreachBatch(
            work_scope()(lambda batch, batch_id: write_batch(batch))
        )
        .outputMode("update")
        .option("checkpointLocation", f"{output.root}/_checkpoint")
        .trigger(availableNow=True)
    )
    # Use RocksDB to keep state off-heap, unless the session already sets a state store provider.
    spark = stream.sparkSession
    with _QUERY_START_LOCK, session_conf(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_available(
    aggregate: DataFrame, output: Output, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregate with :func:`process_available`, upserting changed rows into a table."""
    table = KeyedTable.open(output, table_name, keys, aggregate.schema)

    def upsert_batch(batch: DataFrame) -> None:
        with output.new_version("updates") as version:
            table.upsert(version, batch)

    process_available(aggregate, output, upsert_batch)
    return table.read()
