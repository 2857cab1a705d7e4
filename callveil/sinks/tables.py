"""Output tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

A table is a folder of numbered *loads*. Each is an ordinary Spark output folder, and is committed once Spark has
written its `_SUCCESS` marker. Loads are immutable and nothing is deleted, so a failure at any point leaves the
previous state readable. A stream uses its batch id as the load number, which makes a replayed batch a no-op.

To keep a long-running stream from leaving readers thousands of small folders, every 16 loads are compacted into
one, every 16 of those into one, and so on. Each block after the first stores its loads in a separate folder, which
is no longer listed after compaction. A table supports one writer at a time.

Use `partitioned` or `hashed_by` for a table that every batch queries, so that a batch reads only the partitions it
needs from each load. Partitioning is transparent to full-table readers.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from copy import copy
from functools import reduce
from itertools import islice
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from callveil.objects import ObjectFolder
from callveil.scale.joins import salted_lookup_join, bloom_filter_by_keys
from callveil.session import materialize
from callveil.sinks.partitions import (
    HASH_LEVELS,
    PartitionSpec,
    partition_by_key_hash,
    list_partition_folders,
)

LOADS_PER_MERGE = 16
LOADS_PER_FOLDER = LOADS_PER_MERGE

_PART_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]+(?:-depth(\d+))?")
_BLOCK_NAME = re.compile(r"loads-(\d+)-(\d+)")
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Schema = StructType | str
AnyTable = TypeVar("AnyTable", bound="_LoadedTable")


class _Part(NamedTuple):
    """An output folder covering loads `first` to `last`, with `depth` partition levels."""

    first: int
    last: int
    name: str
    depth: int


class _Block(NamedTuple):
    """A folder that groups the parts and nested blocks within the load range `first` to `last`."""

    first: int
    last: int
    name: str


class _LoadedTable:
    """Base class that lists, writes, compacts and reads a table's loads."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark, self.path = spark, path
        self._format = file_format
        self._folder = ObjectFolder(path)
        self._partitions = PartitionSpec({})

    def partitioned(self: AnyTable, partitions: PartitionSpec) -> AnyTable:
        """Return a copy that writes and prunes by `partitions`. A table's partition spec must never change."""
        table = copy(self)
        table._partitions = partitions
        return table

    def hashed_by(self: AnyTable, key: str) -> AnyTable:
        """Return a copy that hash-partitions large loads by column `key`."""
        return self.partitioned(partition_by_key_hash(key))

    def exists(self, before: int | None = None) -> bool:
        """Return whether any load is committed, optionally considering only those numbered below `before`."""
        return any(self._live_parts(before))

    def holds(self, load: int | None) -> bool:
        """Return whether load number `load` is committed."""
        return load is not None and self._part_of(load) is not None

    def next_load(self) -> int:
        """Return the last committed load number plus one, or 0 if there is none."""
        return next((part.last + 1 for part in self._live_parts()), 0)

    def obsolete_folders(self) -> list[str]:
        """List the compacted, overwritten or uncommitted folders, which are not read. Remove them between runs."""
        return sorted(
            f"{self.path}/{part.name}"
            for part in set(self._all_parts()) - set(self._live_parts())
        )

    def _list(self, folder: str = "") -> Iterator[_Part | _Block]:
        """Yield the parts and blocks directly in `folder`, committed or not."""
        for name in self._folder.children(folder):
            if match := _PART_NAME.fullmatch(name):
                yield _Part(
                    int(match[1]),
                    int(match[2]),
                    posixpath.join(folder, name),
                    int(match[3] or 0),
                )
            elif match := _BLOCK_NAME.fullmatch(name):
                yield _Block(int(match[1]), int(match[2]), posixpath.join(folder, name))

    def _all_parts(self, folder: str = "", load: int | None = None) -> Iterator[_Part]:
        """Recursively yield the parts under `folder`, optionally only those that cover load number `load`."""
        for entry in self._list(folder):
            if load is None or entry.first <= load <= entry.last:
                yield from (
                    self._all_parts(entry.name, load)
                    if isinstance(entry, _Block)
                    else [entry]
                )

    def _is_complete(self, part: _Part) -> bool:
        return self._folder.exists(f"{part.name}/_SUCCESS")

    def _part_of(self, load: int) -> _Part | None:
        single_load_parts = (
            part for part in self._all_parts(load=load) if part.first == part.last
        )
        return max(
            filter(self._is_complete, single_load_parts), key=_precedence, default=None
        )

    def _live_parts(self, before: int | None = None) -> Iterator[_Part]:
        """Yield the table's active parts, newest first, without listing blocks that they already cover."""
        pending = sorted(self._list(), key=_precedence)
        while pending:
            entry = pending.pop()
            if isinstance(entry, _Block):
                if before is None or entry.first < before:
                    pending = sorted(
                        [*pending, *self._list(entry.name)], key=_precedence
                    )
            elif (before is None or entry.last < before) and self._is_complete(entry):
                before = entry.first
                yield entry

    def _store(self, rows: DataFrame, load: int) -> DataFrame:
        """Write a load unless it is already committed, then read it back."""
        part = self._part_of(load)
        if part is None:
            self._merge_before(load, rows.schema)
            part = self._write(rows, load, load)
        return self._scan([part], rows.schema)

    def _merge_before(self, load: int, schema: Schema) -> None:
        """Compact the loads of a newly completed block. JSON is left uncompacted for readers outside Spark."""
        block_size = 1
        while load and load % (block_size * LOADS_PER_MERGE) == 0:
            block_size *= LOADS_PER_MERGE
        if block_size > 1 and self._format == "parquet":
            parts = [
                part
                for part in self._live_parts(load)
                if part.last >= load - block_size
            ]
            if len(parts) > 1:
                compacted_df = self._condense(self._scan(parts, schema))
                self._save(
                    compacted_df, parts[-1].first, parts[0].last, self._depth_for(parts)
                )

    def _condense(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, first: int, last: int) -> _Part:
        """Write rows of unknown size, then rewrite them if the output needs more partition levels."""
        part = self._save(rows, first, last, self._depth_for([]))
        depth = self._depth_for([part])
        return (
            part
            if depth == part.depth
            else self._save(self._scan([part], rows.schema), first, last, depth)
        )

    def _depth_for(self, parts: Sequence[_Part]) -> int:
        parts_to_measure = parts if self._partitions.by_size else ()
        return self._partitions.depth_for(
            sum(self._folder.bytes_below(part.name) for part in parts_to_measure)
        )

    def _save(self, rows: DataFrame, first: int, last: int, depth: int) -> _Part:
        name = _new_part_name(first, last)
        writer = rows.write
        if partition_cols := dict(islice(self._partitions.levels.items(), depth)):
            # Rebalance so that a small partition gets one file and a large one is split across tasks.
            writer = (
                rows.withColumns(partition_cols)
                .hint("rebalance", *partition_cols)
                .write.partitionBy(*partition_cols)
            )
            name += f"-depth{depth}"
        writer.format(self._format).option(_MARK_SUCCESS, True).save(
            f"{self.path}/{name}"
        )
        return _Part(first, last, name, depth)

    def _scan(
        self,
        parts: Sequence[_Part],
        schema: Schema | None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read `parts`. If `near` is given, list and read only the partitions that its rows map to."""
        unpartitioned_paths = [
            f"{self.path}/{part.name}" for part in parts if not part.depth
        ]
        dfs = (
            [self.spark.read.load(unpartitioned_paths, self._format, schema)]
            if unpartitioned_paths
            else []
        )
        can_prune = (
            near is not None
            and self._partitions.levels
            and len(unpartitioned_paths) < len(parts)
        )
        target_partitions = self._partitions.touched_by(near) if can_prune else None
        for part in parts:
            base_path = f"{self.path}/{part.name}"
            if part.depth and (
                folders := list_partition_folders(
                    ObjectFolder(base_path), part.depth, target_partitions
                )
            ):
                paths = [f"{base_path}/{folder}" for folder in folders]
                part_df = self.spark.read.load(
                    paths, self._format, schema, basePath=base_path
                ).drop(*HASH_LEVELS)
                dfs.append(
                    part_df
                    if schema is None
                    else part_df.select(
                        *(field.name for field in _schema_fields(schema))
                    )
                )
        if dfs:
            return reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
            )
        if schema is None:
            raise FileNotFoundError(f"no complete load with a schema in {self.path}")
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in _schema_fields(schema)
        )
        return self.spark.range(0).select(*null_cols).limit(0)


class Table(_LoadedTable):
    """A table that supports appends and full overwrites."""

    def append(self, rows: DataFrame, load: int | None = None) -> DataFrame:
        """Write `rows` as load number `load` (by default the next one), unless that load is already committed.

        Returns the load read back from storage, so later steps neither recompute it nor repeat its side effects.
        """
        return self._store(rows, self.next_load() if load is None else load)

    def append_new(
        self, rows: DataFrame, key: Sequence[str], load: int | None = None
    ) -> DataFrame:
        """Append only the rows whose `key` is not in an earlier load."""
        return self.append(
            rows if self.holds(load) else self.unseen(rows, key, load), load
        )

    def refresh(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`. The previous data stays readable until the write commits."""
        return self._scan([self._write(rows, 0, self.next_load())], rows.schema)

    def unseen(
        self, rows: DataFrame, key: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Anti-join `rows` to the table on `key`, using null-safe equality. Equal keys must share a partition."""
        if not self.exists(before):
            return rows
        rows = materialize(rows)
        existing_keys_df = bloom_filter_by_keys(
            self.read(rows.select(*key).schema, before, near=rows), rows, *key
        )
        existing_keys_df = existing_keys_df.toDF(*(f"_seen_{name}" for name in key))
        return rows.join(
            existing_keys_df,
            [F.col(name).eqNullSafe(F.col(f"_seen_{name}")) for name in key],
            "left_anti",
        )

    def read(
        self,
        schema: Schema | None = None,
        before: int | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read all rows, or those before load `before`. With a `schema`, a table without loads reads as empty.

        `near` prunes the scan to the partitions that its rows map to.
        """
        return self._scan(list(self._live_parts(before)), schema, near)


class KeyedTable(_LoadedTable):
    """A merge-on-read table with one current row per key.

    A load contains only changed rows, so write cost scales with the batch size rather than the table size. Readers
    take each key's row from its latest load.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(
        self,
        rows: DataFrame,
        load: int | None = None,
        removed: DataFrame | Column | None = None,
    ) -> DataFrame:
        """Upsert `rows`, which must have unique keys, and delete the keys in `removed`, in a single load.

        If `removed` is a predicate, it selects the keys to delete from `rows`. Returns the upserted rows as stored.
        """
        load = self.next_load() if load is None else load
        changes_df = rows.withColumn(
            "_removed", removed if isinstance(removed, Column) else F.lit(False)
        )
        if isinstance(removed, DataFrame):
            tombstones_df = removed.select(*self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return _drop_tombstones(
            self._store(
                changes_df.withColumn("_load", F.lit(load).cast("bigint")), load
            )
        )

    def replace(self, old: DataFrame, new: DataFrame, load: int | None = None) -> None:
        """Replace the table's `old` rows with `new`, writing only the changes. Both inputs are read twice."""
        deleted_df = old.join(new, self.key, "left_anti")
        self.upsert(new.subtract(old.select(*new.columns)), load, removed=deleted_df)

    def read(
        self,
        schema: Schema | None = None,
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or those before load `before`. With a `schema`, a table without loads reads as empty.

        `among` filters the result by full keys, or by the distinct values of one key column.
        """
        if schema is not None:
            schema = (
                StructType(_schema_fields(schema))
                .add("_removed", "boolean")
                .add("_load", "long")
            )
        parts = list(self._live_parts(before))
        versions_df = self._scan(parts, schema, near=among)
        if among is not None and parts:
            versions_df = self._narrow(versions_df, among)
        return _drop_tombstones(
            self._condense(versions_df) if len(parts) > 1 else versions_df
        )

    def _narrow(self, versions_df: DataFrame, among: DataFrame) -> DataFrame:
        versions_df = bloom_filter_by_keys(versions_df, among, among.columns[-1])
        if among.columns == self.key:
            return versions_df.join(among, self.key, "left_semi").select(
                *versions_df.columns
            )
        return salted_lookup_join(
            versions_df, among, among.columns[0], self.key, "inner"
        )

    def _condense(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*rows.columns), "_load")
        return rows.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")


def _new_part_name(first: int, last: int) -> str:
    """Return a unique path for loads `first` to `last`, nested in each wider enclosing block that excludes load 0."""
    name = f"{first:08d}-{last:08d}-{uuid.uuid4().hex}"
    block_size = LOADS_PER_FOLDER
    while block_size <= first:
        start = first - first % block_size
        if last < start + block_size and last - first + 1 < block_size:
            name = f"loads-{start:08d}-{start + block_size - 1:08d}/{name}"
        block_size *= LOADS_PER_FOLDER
    return name


def _precedence(entry: _Part | _Block) -> tuple[int, int, int]:
    """Return a sort key: recency, then load range width, then partition depth. A compacted part outranks its block."""
    return entry.last, -entry.first, entry.depth if isinstance(entry, _Part) else -1


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(~F.col("_removed")).drop("_removed", "_load")


def _schema_fields(schema: Schema) -> list[StructField]:
    return list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
