"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from carecensus.session import session_conf
from carecensus.sources.files import TemporaryFolder

_REMOVE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "work_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory.

    It must be configured except in local mode, which falls back to the session's scratch space
    under ``spark.local.dir``. Spark deletes that space when the session stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(SparkFiles.getRootDirectory())
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output path for a job."""
    return f"{shared_dir(spark)}/carecensus/{job_name}-{uuid4().hex}"


def new_work_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{shared_dir(spark)}/carecensus/work")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to temporary Parquet files and reading it back.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics for
    downstream joins. The files are deleted by :func:`release`, when the enclosing
    :func:`work_scope` exits, or otherwise on application exit.
    """
    if frame in _folders:
        return frame
    spark = frame.sparkSession
    folder = new_work_folder(spark)
    _add_to_scope(folder)
    frame.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(frame.schema).parquet(f"{folder.path}/rows")
    _folders[materialized_df] = folder
    return materialized_df


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files to free disk space."""
    with session_conf(frame.sparkSession, _REMOVE_SHUFFLE_FILES):
        return materialize(frame)


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. Other DataFrames are ignored."""
    for frame in frames:
        if folder := _folders.pop(frame, None):
            folder.remove()


@contextmanager
def work_scope() -> Iterator[list[TemporaryFolder]]:
    """Track data materialized within the block and delete it on exit."""
    folders = []
    token = _scope.set(folders)
    try:
        yield folders
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def stores_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate files."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with work_scope() as folders:
            result_df = materialize(build(*args, **kwargs))
            folders.remove(_folders[result_df])
        _add_to_scope(_folders[result_df])
        return result_df

    return wrapper


def _add_to_scope(folder: TemporaryFolder) -> None:
    if (folders := _scope.get()) is not None:
        folders.append(folder)


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's source files; very large if any source size is unknown."""
    leaf_nodes = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
