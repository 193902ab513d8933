"""Versioned output directories with atomic commits, so readers never see partial writes.

Each run or batch writes its tables to a new numbered directory, then commits it with a marker::

    <output>/000001-snapshot/registry/part-....parquet
    <output>/000001-snapshot/_SUCCESS

The highest committed version is current. Nothing is overwritten or deleted, so an interrupted run
leaves the last committed version current. An output directory supports only one writer at a time.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carecensus.session import run_concurrently
from carecensus.sources import files
from carecensus.sources.tables import create_empty_df
from carecensus.sources.workspace import new_output_dir

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME_PATTERN = re.compile(r"([0-9]{6,})-([\w.-]+)")


@dataclass(frozen=True)
class Version:
    """A set of named tables that are committed atomically."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.table_path(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.table_path(name), "parquet", schema)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(self.table_path(name), partitionBy=list(partition_by) or None)
        return self.read(name, df.schema)


class Output:
    """A job's versioned output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> "Output":
        """The given folder, or else a new one under ``spark.checkpoint.dir``."""
        return cls(spark, output_dir or new_output_dir(spark, job_name))

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return filter(self._is_complete, self._started())

    def current(self) -> Version | None:
        return next(self.newest_first(), None)

    def has_version(self, label: str) -> bool:
        return any(
            version.label == label and self._is_complete(version)
            for version in self._started()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        if not (version := self.current()) or not version.has(name):
            raise FileNotFoundError(
                f"The current version of {self.root} has no table '{name}'."
            )
        return version.read(name)

    def read_appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table across committed versions; empty if none contains it."""
        committed, with_table = (
            files.list_names(self.spark, self.root, n) for n in (_SUCCESS_MARKER, name)
        )
        versions = filter(None, map(self._parse, set(committed) & set(with_table)))
        paths = [version.table_path(name) for version in versions]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[Version]:
        """Yield the next version and commit it only if the block exits without an exception."""
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        version = self._parse(f"{next_number:06d}-{label}")
        if version is None:
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-', not {label!r}."
            )
        yield version
        files.create_marker(self.spark, f"{version.path}/{_SUCCESS_MARKER}")
        logger.info("Wrote %s", version.path)

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write Parquet tables as one new version and return the written tables by name."""
        with self.new_version() as version:
            write_actions = (
                partial(version.write, name, df) for name, df in tables.items()
            )
            return dict(zip(tables, run_concurrently(self.spark, *write_actions)))

    def _started(self) -> list[Version]:
        versions = filter(
            None, map(self._parse, files.list_names(self.spark, self.root))
        )
        return sorted(versions, key=lambda version: version.number, reverse=True)

    def _parse(self, dir_name: str) -> Version | None:
        match = _VERSION_NAME_PATTERN.fullmatch(dir_name)
        return match and Version(
            self.spark, f"{self.root}/{dir_name}", int(match[1]), match[2]
        )

    def _is_complete(self, version: Version) -> bool:
        return version.has(_SUCCESS_MARKER)
