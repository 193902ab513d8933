"""Test the I/O cost of a small batch as stored state and batch history grow."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from carecensus.session import session_conf
from carecensus.settings import BUCKET_BYTES
from carecensus.sources import files
from carecensus.sources.output import Output
from carecensus.sources.tables import read_table
from carecensus.sources.workspace import shared_dir
from carecensus.streaming import counts
from carecensus.streaming.feed import DeactivationAlerts
from carecensus.streaming.live_count import IncrementalCount
from carecensus.streaming.registry import StoredRegistry
from tests.support import provider, rows, update, write_tables


@pytest.fixture
def files_read(monkeypatch, tmp_path) -> set[Path]:
    """Return a set that tracks the Parquet files read from the output directory."""
    read_paths = set()

    def track_reads(read):
        def wrapper(*args, **kwargs):
            df = read(*args, **kwargs)
            paths = (Path(uri.removeprefix("file://")) for uri in df.inputFiles())
            read_paths.update(
                path for path in paths if path.is_relative_to(tmp_path / "out")
            )
            return df

        return wrapper

    for method in ("parquet", "load"):
        monkeypatch.setattr(
            DataFrameReader, method, track_reads(getattr(DataFrameReader, method))
        )
    return read_paths


def total_size_bytes(paths) -> int:
    return sum(path.stat().st_size for path in paths)


@pytest.mark.parametrize(
    "definition",
    [counts.practice_sizes, lambda: counts.define_size_distribution(["FL"])],
)
def test_single_update_reads_and_writes_fraction_of_state(
    spark, tmp_path, files_read, definition
):
    def make_physician(npi: int, street_number: int) -> dict:
        return provider(
            npi, "207R", address_line1=f"{street_number} ELM ST", state="FL"
        )

    data_dir = write_tables(
        tmp_path,
        providers=[make_physician(n, n) for n in range(40_000)],
        provider_updates=[update(1, "2017-06-01", make_physician(5, 6))],
    )
    counter = IncrementalCount(Output(spark, tmp_path / "out"), definition())
    with session_conf(spark, {BUCKET_BYTES.key: "8000"}):
        counter.seed(read_table(spark, data_dir, "providers"))
        seed_files = set((tmp_path / "out").rglob("*.parquet"))
        files_read.clear()
        counter.apply(read_table(spark, data_dir, "provider_updates"))

    assert (
        0
        < total_size_bytes(files_read & seed_files)
        < 0.1 * total_size_bytes(seed_files)
    )
    assert total_size_bytes(
        set((tmp_path / "out").rglob("*.parquet")) - seed_files
    ) < 0.02 * total_size_bytes(seed_files)
    assert rows(counter.counts.read().groupBy("practice_size").count()) == [
        (1, 39_998),
        (2, 1),
    ]


def test_small_merge_reads_fraction_of_stored_registry(spark, tmp_path, files_read):
    feed = [
        update(1, "2017-07-01", provider(5, state="FL")),
        update(2, "2017-06-01", provider(5, state="NY")),
        update(3, "2017-06-01", provider(6, state="TX")),
    ]
    snapshot = [provider(n) for n in range(20_000)]
    data_dir = write_tables(tmp_path, providers=snapshot, provider_updates=feed)
    updates_df = read_table(spark, data_dir, "provider_updates")
    registry = StoredRegistry(Output(spark, tmp_path / "out"))
    with session_conf(spark, {BUCKET_BYTES.key: "4000"}):
        registry.seed(read_table(spark, data_dir, "providers"))
        seed_files = set((tmp_path / "out").rglob("*.parquet"))
        files_read.clear()
        registry.merge(updates_df.where("update_id = 1"))
        registry.merge(updates_df.where("update_id > 1"))

    assert (
        0
        < total_size_bytes(files_read & seed_files)
        < 0.1 * total_size_bytes(seed_files)
    )
    changed_df = registry.read().where("last_update_id IS NOT NULL")
    assert rows(changed_df.select("last_update_id", "state")) == [(1, "FL"), (3, "TX")]
    assert registry.read().count() == len(snapshot)


def test_metadata_overhead_does_not_grow_with_batch_count(spark, tmp_path, files_read):
    reported_df = spark.sql(
        "SELECT '3000000001' AS npi, DATE '2017-01-01' AS reported_date"
    )
    alerts = DeactivationAlerts(Output(spark, tmp_path / "out"), reported_df)
    feed = [update(n, "2017-06-01", provider(3000000001)) for n in range(40)]
    updates_df = read_table(
        spark, write_tables(tmp_path, provider_updates=feed), "provider_updates"
    )

    work_dir = f"{shared_dir(spark)}/carecensus/work"
    initial_dirs = set(files.list_names(spark, work_dir))
    for batch_id in range(40):
        files_read.clear()
        alerts.check(updates_df.where(f"update_id IN (0, {batch_id})"))
        assert len(files_read) <= 2
        assert set(files.list_names(spark, work_dir)) == initial_dirs
    assert rows(alerts.read().select("update_id")) == [(n,) for n in range(40)]
