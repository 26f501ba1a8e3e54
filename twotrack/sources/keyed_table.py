"""Upserts into plain Parquet, for clusters without a transactional table format."""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twotrack import storage
from twotrack.operators.groups import join_null_safe

_COMMIT_MARKER = "_COMMITTED"


class _TableSnapshot(NamedTuple):
    """The table schema and the versions that make up each bucket: a base followed by its deltas."""

    schema: StructType
    layers: list[list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that replaces all rows of a key atomically. Supports one writer at a time.

    Each write creates a version folder that becomes visible only once committed, so an interrupted job leaves the
    previous snapshot readable. Keys are hashed into ``n_buckets``, fixed by the first write; aim for at most 1 GB per
    bucket. An upsert writes only the changed rows, and a bucket is compacted once it has ``max_changes`` deltas.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_changes: int = 32
    n_buckets: int = 8

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._last_seal() is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the buckets of the keys in ``near``. Later writes don't affect it."""
        return self._rows_near(near).filter("NOT _cleared").drop("_cleared")

    def cleared(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but return the tombstones: the rows passed as ``clear`` in each key's latest upsert."""
        return self._rows_near(near).filter("_cleared").drop("_cleared")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``."""
        flagged = df.withColumn("_cleared", F.lit(False))
        self._commit(
            flagged,
            _TableSnapshot(flagged.schema, [[]] * self.n_buckets),
            even_if_empty=True,
        )

    def upsert(self, df: DataFrame, clear: DataFrame | None = None) -> None:
        """Replace all rows whose key appears in ``df`` or ``clear`` with ``df``. New columns extend the schema."""
        changes = df.withColumn("_cleared", F.lit(False))
        if clear is not None:
            changes = _union(changes, clear.withColumn("_cleared", F.lit(True)))
        if not self.exists():
            return self._commit(
                changes,
                _TableSnapshot(changes.schema, [[]] * self.n_buckets),
                even_if_empty=True,
            )
        schema, layers = self._state()
        merged_schema = StructType(
            [
                *schema,
                *(field for field in changes.schema if field.name not in schema.names),
            ]
        )
        self._commit(
            changes,
            _TableSnapshot(merged_schema, layers),
            even_if_empty=len(merged_schema) > len(schema),
        )
        snapshot = self._state()
        if buckets_to_compact := {
            bucket
            for bucket, versions in enumerate(snapshot.layers)
            if len(versions) > self.max_changes
        }:
            retained_layers = [
                [] if bucket in buckets_to_compact else versions
                for bucket, versions in enumerate(snapshot.layers)
            ]
            self._commit(
                self._rows(snapshot, buckets_to_compact),
                snapshot._replace(layers=retained_layers),
            )

    def obsolete_folders(self) -> list[str]:
        """List the data folders no longer referenced. They can be deleted once readers of older snapshots finish."""
        layers = self._state().layers
        written_buckets = (
            (version, bucket)
            for version in self._numbers()
            for bucket in self._buckets_in(version)
        )
        return [
            self._bucket_folder(version, bucket)
            for version, bucket in written_buckets
            if version not in layers[bucket]
        ]

    def _rows_near(self, near: DataFrame | None) -> DataFrame:
        snapshot = self._state()
        if near is None:
            return self._rows(snapshot, range(len(snapshot.layers)))
        return self._rows(
            snapshot, near.agg(F.collect_set(self._bucket(snapshot))).first()[0]
        )

    def _rows(self, snapshot: _TableSnapshot, buckets: Collection[int]) -> DataFrame:
        base, deltas = (
            self._scan(snapshot, buckets, layer_slice)
            for layer_slice in (slice(1), slice(1, None))
        )
        if base is None:
            return self.spark.createDataFrame([], snapshot.schema).limit(0)
        if deltas is None:
            return base.drop("_write")
        unchanged = join_null_safe(
            base, deltas.select(*self.keys), self.keys, "left_anti"
        )
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_write"))
        )
        return unchanged.union(
            deltas.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
        ).drop("_write")

    def _scan(
        self, snapshot: _TableSnapshot, buckets: Collection[int], layer_slice: slice
    ) -> DataFrame | None:
        paths_by_version = defaultdict(list)
        for bucket in buckets:
            for version in snapshot.layers[bucket][layer_slice]:
                paths_by_version[version].append(self._bucket_folder(version, bucket))
        reader = self.spark.read.schema(snapshot.schema)
        scans = [
            reader.parquet(*paths).withColumn("_write", F.lit(version))
            for version, paths in paths_by_version.items()
        ]
        return reduce(DataFrame.union, scans) if scans else None

    def _commit(
        self, df: DataFrame, snapshot: _TableSnapshot, even_if_empty: bool = False
    ) -> None:
        """Commit ``df`` on top of ``snapshot``. Failed writes are rolled back, as are empty ones by default."""
        version = max(self._numbers(), default=0) + 1
        with storage.provisional_folder(
            self._write_folder(version), _COMMIT_MARKER
        ) as folder:
            bucketed = df.withColumn("_bucket", self._bucket(snapshot)).hint(
                "rebalance", "_bucket"
            )
            bucketed.write.partitionBy("_bucket").parquet(folder)
            if (written_buckets := self._buckets_in(version)) or even_if_empty:
                layers = [
                    versions + [version] * (bucket in written_buckets)
                    for bucket, versions in enumerate(snapshot.layers)
                ]
                metadata = {
                    "schema": snapshot.schema.toNullable().jsonValue(),
                    "layers": layers,
                }
                storage.write_bytes(
                    storage.join(folder, _COMMIT_MARKER), json.dumps(metadata).encode()
                )

    def _bucket(self, snapshot: _TableSnapshot) -> Column:
        key_columns = (
            F.col(key).cast(snapshot.schema[key].dataType) for key in self.keys
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(len(snapshot.layers)))

    def _state(self) -> _TableSnapshot:
        if (marker_path := self._last_seal()) is None:
            raise FileNotFoundError(f"There is no table at {self.folder}.")
        metadata = json.loads(storage.read_bytes(marker_path))
        return _TableSnapshot(
            StructType.fromJson(metadata["schema"]), metadata["layers"]
        )

    def _last_seal(self) -> str | None:
        marker_paths = (
            storage.join(self._write_folder(version), _COMMIT_MARKER)
            for version in reversed(self._numbers())
        )
        return next(filter(storage.is_file, marker_paths), None)

    def _numbers(self) -> list[int]:
        return sorted(
            int(entry.base_name)
            for entry in storage.list_children(self.folder)
            if entry.base_name.isdecimal()
        )

    def _buckets_in(self, version: int) -> set[int]:
        name_parts = (
            entry.base_name.partition("=")
            for entry in storage.list_children(self._write_folder(version))
        )
        return {int(value) for column, _, value in name_parts if column == "_bucket"}

    def _write_folder(self, version: int) -> str:
        return storage.join(self.folder, f"{version:010d}")

    def _bucket_folder(self, version: int, bucket: int) -> str:
        return storage.join(self._write_folder(version), f"_bucket={bucket}")


def _union(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
