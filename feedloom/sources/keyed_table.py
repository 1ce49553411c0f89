"""Upserts on plain Parquet, which does not support MERGE."""

import json
from collections.abc import Callable, Container, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.functions.times import DAY_MS
from feedloom.plans import sizing
from feedloom.sources.locations import EntryStore, Location

_MIN_PARTS_TO_COMPACT = 4

# Builds the partition expression from the bucket count the table was created with.
Partitioner = Callable[[int], Column]


def hash_partitioner(*columns: str) -> Partitioner:
    return lambda num_buckets: F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def day_partitioner(epoch_ms_col: str) -> Partitioner:
    return lambda _: F.floor(F.col(epoch_ms_col) / DAY_MS)


class _Part(NamedTuple):
    """The data files that one table version wrote to one partition."""

    version: str
    size: int


class _Snapshot(NamedTuple):
    """The latest version number and the live parts of each partition, oldest first."""

    number: int
    buckets: int
    parts: Mapping[int, Sequence[_Part]]

    def versions(self) -> set[str]:
        return {
            f"{self.number:010d}",
            *(part.version for parts in self.parts.values() for part in parts),
        }


class KeyedTable:
    """A partitioned merge-on-read table that supports batch upserts without a full rewrite.

    ``reduce_fn`` resolves rows with the same key, for example by last-write-wins. It must return the
    schema's columns and give the same result however its input is split, ordered or duplicated, so
    that batch boundaries and replays do not affect the table. Rows with the same key must map to the
    same ``partition``. Files are sorted by ``order``, so filters on it skip most of a partition.

    A merge appends one part to each affected partition and leaves the others untouched. A part is
    compacted with newer ones only once their combined size reaches its own, so small changes never
    rewrite a large part and the part count per partition stays logarithmic. Each commit publishes a
    new version with a manifest of all live parts, so an interrupted write leaves the previous
    version intact. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
        partition: Partitioner = lambda _: F.lit(0),
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._reduce = reduce_fn
        self._partition = partition
        self._order = order
        self._versions = EntryStore(spark, path)

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. Single-part partitions need no shuffle."""
        return self._read(partitions, lambda df: df)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, whose columns must be key columns that determine the partition.

        Only the partitions for these keys are scanned, and only the matching rows are resolved.
        """
        keys = keys.distinct()
        partitions = (
            keys.select(self._partition(self._contents().buckets)).distinct().collect()
        )
        return self._read(
            {row[0] for row in partitions},
            lambda df: df.join(keys, keys.columns, "left_semi"),
        )

    def _read(
        self,
        partitions: Container[int] | None,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        selected = {
            key: parts
            for key, parts in self._contents().parts.items()
            if partitions is None or key in partitions
        }
        compacted = {key: parts for key, parts in selected.items() if len(parts) == 1}
        uncompacted = {key: parts for key, parts in selected.items() if len(parts) > 1}
        dfs = (
            [filter_fn(self._scan(compacted)).select(self._schema.names)]
            if compacted
            else []
        )
        dfs += (
            [self._resolve(filter_fn(self._scan(uncompacted)))] if uncompacted else []
        )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self._spark.createDataFrame([], self._schema)
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``, resolving conflicts on existing keys with the table's reduce function."""
        snapshot = self._publish(changes, self._contents(), {})
        self._fold(
            snapshot,
            {
                key: _select_parts_to_compact(parts)
                for key, parts in snapshot.parts.items()
            },
        )

    def compact(self) -> None:
        """Compact each partition into a single part to minimize read cost."""
        snapshot = self._contents()
        self._fold(snapshot, snapshot.parts)

    def superseded(self) -> list[str]:
        """List the version directories no longer referenced. A run only deletes those it wrote itself."""
        folder = self._versions.folder
        live_versions = self._contents().versions()
        return [
            (folder / name).path for name in folder.names() if name not in live_versions
        ]

    def _fold(
        self, snapshot: _Snapshot, to_compact: Mapping[int, Sequence[_Part]]
    ) -> None:
        if to_compact := {
            key: parts for key, parts in to_compact.items() if len(parts) > 1
        }:
            self._publish(self._scan(to_compact), snapshot, to_compact)

    def _publish(
        self,
        df: DataFrame,
        snapshot: _Snapshot,
        replaced: Mapping[int, Sequence[_Part]],
    ) -> _Snapshot:
        version = f"{snapshot.number + 1:010d}"
        manifest = {
            key: [p for p in parts if p not in replaced.get(key, ())]
            for key, parts in snapshot.parts.items()
        }

        def write_version(path: str) -> None:
            output_df = self._resolve(df).withColumn(
                "partition", self._partition(snapshot.buckets)
            )
            output_df = output_df.hint("rebalance", "partition").sortWithinPartitions(
                "partition", *self._order
            )
            output_df.write.partitionBy("partition").parquet(path)
            staged = Location(self._spark, path)
            for name in staged.names():
                part = _Part(version, (staged / name).size())
                manifest.setdefault(int(name.removeprefix("partition=")), []).append(
                    part
                )
            (staged / "_contents.json").write_text(
                json.dumps({"buckets": snapshot.buckets, "parts": manifest})
            )

        if not self._versions.publish(version, write_version):
            raise FileExistsError(
                f"another job wrote {self._versions.folder.path} meanwhile"
            )
        new_snapshot = _Snapshot(snapshot.number + 1, snapshot.buckets, manifest)
        # Retain the replaced parts for one more commit so that in-flight reads can finish.
        self._versions.keep_only(snapshot.versions() | new_snapshot.versions())
        return new_snapshot

    def _resolve(self, df: DataFrame) -> DataFrame:
        return self._reduce(df).select(self._schema.names)

    def _contents(self) -> _Snapshot:
        versions = self._versions.folder.names()
        if not versions:
            return _Snapshot(0, sizing.get_setting(self._spark, "storeBuckets"), {})
        metadata = json.loads(
            (self._versions.folder / versions[-1] / "_contents.json").read_text()
        )
        manifest = {
            int(key): [_Part(*part) for part in parts]
            for key, parts in metadata["parts"].items()
        }
        return _Snapshot(int(versions[-1]), metadata["buckets"], manifest)

    def _scan(self, manifest: Mapping[int, Sequence[_Part]]) -> DataFrame:
        root = self._versions.folder.path
        paths = (
            f"{root}/{part.version}/partition={key}"
            for key, parts in manifest.items()
            for part in parts
        )
        return self._spark.read.schema(self._schema).parquet(*paths)


def _select_parts_to_compact(parts: Sequence[_Part]) -> Sequence[_Part]:
    """Select the oldest part no larger than all newer parts combined, along with those newer parts.

    Returns an empty sequence if fewer than ``_MIN_PARTS_TO_COMPACT`` parts qualify.
    """
    total_size = sum(part.size for part in parts)
    for index, cumulative_size in enumerate(
        accumulate(part.size for part in parts[: 1 - _MIN_PARTS_TO_COMPACT])
    ):
        if parts[index].size <= total_size - cumulative_size:
            return parts[index:]
    return ()
