"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any file system the session can read.
"""

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so other nodes can resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(
    spark: SparkSession, folder: str, holding: str | None = None
) -> list[str]:
    """List entry names in ``folder``, optionally only those containing the subpath ``holding``.

    Returns an empty list if the directory doesn't exist.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    if holding:
        escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
        statuses = fs.globStatus(
            _get_fs_and_path(spark, f"{escaped_dir}/*/{holding}")[1]
        )
    else:
        statuses = fs.listStatus(hadoop_path)
    # Fetch all paths from the JVM as one string to avoid a Py4J round trip per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = (
        "," + spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    )
    return [
        path.split("/")[0]
        for path in joined_paths.split(f",{qualify_path(spark, folder)}/")[1:]
    ]


def total_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, path: str) -> None:
    write_file(spark, path, b"")


class TemporaryFolder:
    """A uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid4().hex}"
        self._fs, self._target = _get_fs_and_path(spark, self.path)
        self._fs.mkdirs(self._target)
        self._fs.deleteOnExit(self._target)

    def remove(self) -> None:
        self._fs.delete(self._target, True)
        self._fs.cancelDeleteOnExit(self._target)
