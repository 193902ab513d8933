"""Tests for versioned outputs, keyed tables and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carecensus.session import session_conf
from carecensus.sources import files
from carecensus.sources.keyed_table import KeyedTable
from carecensus.sources.output import Output
from carecensus.sources.workspace import (
    materialize,
    shared_dir,
    stores_result,
    work_scope,
)
from tests.support import sort_rows, rows


def test_version_is_visible_only_after_commit(spark, tmp_path):
    output = Output(spark, tmp_path)
    (tmp_path / "notes.txt").write_text("not ours")
    assert output.current() is None
    output.publish(numbers=spark.range(1))

    with pytest.raises(KeyboardInterrupt), output.new_version() as version:
        version.write("numbers", spark.range(2))
        assert output.read("numbers").count() == 1
        raise KeyboardInterrupt
    assert output.read("numbers").count() == 1

    output.publish(numbers=spark.range(3))
    assert output.read("numbers").count() == 3
    assert output.read_appended("numbers", "id bigint").count() == 4
    assert (tmp_path / "notes.txt").read_text() == "not ours"


@pytest.mark.parametrize("filler", [0, 3000])
def test_keyed_table_supports_upsert_delete_and_lookup(
    spark, tmp_path, as_if_large, filler
):
    output = Output(spark, tmp_path)
    table = KeyedTable(output, "counts", ["key"], keep=F.col("n") > 0)

    def to_df(counts):
        return spark.createDataFrame(list(counts.items()), "key string, n bigint")

    expected = {"a": 1, "b": 2, None: 3, **{f"key {n}": n + 1 for n in range(filler)}}
    with output.new_version() as version:
        table.replace(version, to_df(expected))
    for changes in (
        {"a": 0, "c": 4},
        {None: 5, "a": 6, "c": 0},
        {"b": 0},
        {None: 0, "d": 7},
    ):
        with output.new_version() as version:
            table.upsert(version, to_df(changes))
        expected = {key: n for key, n in {**expected, **changes}.items() if n}
        assert rows(table.read()) == sort_rows(expected.items())
        assert dict(rows(table.rows_for(to_df(changes)))) == {
            k: n for k, n in changes.items() if n
        }

    table.export()
    assert rows(output.current().read("counts")) == sort_rows(expected.items())


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_conf(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized = materialize(spark.range(3))
    assert all(str(tmp_path) in file for file in materialized.inputFiles())
    assert materialized.count() == 3


def test_work_dirs_are_deleted_on_scope_exit(spark):
    @stores_result
    def build_self_union():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].union(intermediates[0])

    def exists_on_disk(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    intermediates = []
    with work_scope():
        result = build_self_union()
        assert result.count() == 6 and not exists_on_disk(intermediates[0])
    assert not exists_on_disk(result)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))
