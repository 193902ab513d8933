"""Parquet table upserts whose cost scales with batch size rather than table size."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carecensus.distributed.joins import should_broadcast
from carecensus.settings import BUCKET_BYTES
from carecensus.sources import files
from carecensus.sources.output import Output, Version
from carecensus.sources.tables import create_empty_df
from carecensus.sources.workspace import input_bytes, materialize, work_scope

# A layer is compacted with newer layers once it is at most this many times their combined size.
_GROWTH_FACTOR = 4

_MAX_BUCKETS = 1 << 20

_BUCKET = "bucket"
_KEY = "_key"
_NUMBER = "_layer_number"


class _Layer(NamedTuple):
    path: str
    size: int
    buckets: int
    empty_buckets: list[int]


class KeyedTable:
    """A merge-on-read table with one row per key, stored in an :class:`Output`.

    Data is stored in layers of Parquet files, each partitioned by a hash bucket of the key. A row
    supersedes rows with the same key in older layers. Lookups scan only the buckets of the requested
    keys. Each batch becomes a new layer and is compacted only with layers of similar size.

    To delete a key, upsert a tombstone row that fails the ``keep`` predicate. Null keys are valid.
    """

    def __init__(
        self, output: Output, name: str, keys: Sequence[str], keep: Column | None = None
    ):
        self.output = output
        self.name = name
        self.keys = list(keys)
        self.keep = F.lit(True) if keep is None else keep
        self._listing = f"{name}.json"
        self._schema = None

    @classmethod
    def open(
        cls, output: Output, name: str, keys: Sequence[str], schema: StructType | str
    ):
        """Open an output's only keyed table, creating it empty if no version is committed."""
        table = cls(output, name, keys)
        if not output.current():
            with output.new_version("empty") as version:
                table.create(version, create_empty_df(output.spark, schema).schema)
        return table

    def read(self, pending_version: Version | None = None) -> DataFrame:
        """Read the current rows, including uncommitted writes in ``pending_version`` if given."""
        return self._merge(self._scan(self._layers(pending_version))).where(self.keep)

    def buckets_for(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets of the given keys, including superseded and deleted rows."""
        return reduce(DataFrame.union, self._scan_for(self._layers(), keys_df))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``."""
        layers = self._layers()
        candidates_df = self._stack(self._scan_for(layers, keys_df))
        matched_df = self._filter_by_keys(candidates_df, keys_df, "left_semi")
        latest_df = (
            self._newest(matched_df) if len(layers) > 1 else matched_df.drop(_NUMBER)
        )
        return latest_df.where(self.keep)

    def create(self, version: Version, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self._schema = schema
        self._list(version, [])

    def replace(self, version: Version, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._schema = df.schema
        self._add_layer(version, df, [])

    def upsert(self, version: Version, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key."""
        self._add_layer(version, df, self._layers())

    def export(self) -> None:
        """Publish the current rows as a plain table that any Parquet reader can open."""
        self.output.publish(**{self.name: self.read()})

    def _layers(self, pending_version: Version | None = None) -> list[_Layer]:
        """Load the schema from the latest manifest and return its layers, oldest first."""
        for version in chain(
            [pending_version] if pending_version else [], self.output.newest_first()
        ):
            if version.has(self._listing):
                path = version.table_path(self._listing)
                manifest = json.loads(files.read_file(version.spark, path))
                self._schema = StructType.fromJson(manifest["schema"])
                return [_Layer(**layer) for layer in manifest["layers"]]
        raise FileNotFoundError(
            f"No table '{self.name}' has been stored in {self.output.root}."
        )

    def _list(self, version: Version, layers: Sequence[_Layer]) -> None:
        manifest = {
            "schema": self._schema.jsonValue(),
            "layers": [layer._asdict() for layer in layers],
        }
        path = version.table_path(self._listing)
        files.write_file(version.spark, path, json.dumps(manifest).encode())

    def _scan_for(self, layers: Sequence[_Layer], keys_df: DataFrame) -> list:
        """Scan the layers, pruning to the buckets of the keys in ``keys_df``."""
        if (num_buckets := max((layer.buckets for layer in layers), default=1)) == 1:
            return self._scan(layers)
        bucket_rows = keys_df.select(self._bucket(num_buckets)).distinct().collect()
        return self._scan(layers, [row[0] for row in bucket_rows])

    def _scan(
        self, layers: Sequence[_Layer], bucket_ids: Sequence[int] | None = None
    ) -> list:
        """Scan the layers. Bucket counts are powers of two, so IDs map to coarser buckets by modulo."""
        spark, layer_dfs = self.output.spark, []
        for layer in layers:
            requested_ids = range(layer.buckets) if bucket_ids is None else bucket_ids
            layer_bucket_ids = {n % layer.buckets for n in requested_ids}
            path_prefix = f"{self.output.root}/{layer.path}/{_BUCKET}="
            if paths := [
                f"{path_prefix}{n}"
                for n in layer_bucket_ids.difference(layer.empty_buckets)
            ]:
                layer_dfs.append(spark.read.schema(self._schema).parquet(*paths))
        return layer_dfs or [create_empty_df(spark, self._schema)]

    def _add_layer(self, version: Version, df: DataFrame, layers: list[_Layer]) -> None:
        spark = self.output.spark
        path = version.table_path(f"{self.name}_layer")
        with work_scope():
            df = materialize(df).select(*self._schema.names)
            size_bytes, layers_to_compact = input_bytes(df), []
            while layers and layers[-1].size <= _GROWTH_FACTOR * size_bytes:
                layers_to_compact.insert(0, layers.pop())
                size_bytes += layers_to_compact[0].size
            if layers_to_compact:
                df = self._merge([*self._scan(layers_to_compact), df])
            num_buckets = min(
                1 << (size_bytes // BUCKET_BYTES.get(spark)).bit_length(), _MAX_BUCKETS
            )
            (
                (df if layers else df.where(self.keep))
                .withColumn(_BUCKET, self._bucket(num_buckets))
                .repartition(_BUCKET)
                .sortWithinPartitions(_BUCKET, *self.keys)
                .write.parquet(path, partitionBy=_BUCKET)
            )

        written_names = set(files.list_names(spark, path))
        empty_buckets = [
            n for n in range(num_buckets) if f"{_BUCKET}={n}" not in written_names
        ]
        relative_path = path.removeprefix(f"{self.output.root}/")
        layer = _Layer(
            relative_path, files.total_size(spark, path), num_buckets, empty_buckets
        )
        self._list(version, [*layers, layer])

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets))

    def _merge(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. The base layer is by far the largest, so it is only anti-joined."""
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        changes_df = self._stack(delta_dfs)
        latest_df = self._newest(changes_df) if len(delta_dfs) > 1 else delta_dfs[0]
        return self._filter_by_keys(base_df, changes_df, "left_anti").unionByName(
            latest_df
        )

    def _filter_by_keys(
        self, df: DataFrame, other_df: DataFrame, how: str
    ) -> DataFrame:
        join_key = F.struct(*self.keys).alias(_KEY)
        keys_df = other_df.select(join_key)
        if should_broadcast(keys_df, to=df):
            keys_df = F.broadcast(keys_df)
        return df.select("*", join_key).join(keys_df, _KEY, how).drop(_KEY)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the newest layer. Keys are unique within a layer."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_NUMBER))
        )
        return (
            df.withColumn(_NUMBER, row_number).where(F.col(_NUMBER) == 1).drop(_NUMBER)
        )

    @staticmethod
    def _stack(layer_dfs: Sequence[DataFrame]) -> DataFrame:
        numbered_dfs = (
            df.withColumn(_NUMBER, F.lit(n)) for n, df in enumerate(layer_dfs)
        )
        return reduce(DataFrame.unionByName, numbered_dfs)
