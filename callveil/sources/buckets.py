"""Look up objects by key in a table, an indexed table or a folder of files."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.objects import ObjectFolder
from callveil.scale.joins import (
    fits_broadcast,
    prune_files_by_keys,
    salted_lookup_join,
    bloom_filter_by_keys,
)
from callveil.scale.tasks import (
    repartition_across_cluster,
    add_computed_columns,
    repartition_if_few_splits,
)
from callveil.sources.folders import LARGEST_CONTENT
from callveil.sources.key_index import KeyIndex

# Each row that requests an object costs a pass over the whole file, so the hot-key threshold is low.
_FETCHES_PER_SHARD = 64


class Bucket(Protocol):
    """Interface for looking up objects by key.

    `key` names the key column of `rows`. If many rows can share a key, `spread_by` names columns that
    distinguish them, which are used to distribute them across tasks. `rows` may be read more than once.
    """

    def mark_stored(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a `stored` flag indicating whether the object exists, without reading its content."""

    def fetch(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Keep the rows whose object exists, and add its `content`."""

    def scan(self, keys: DataFrame, key: str) -> DataFrame:
        """Return the key and `content` of the objects in the distinct `keys`, possibly with a few false positives.

        The content does not go through a join, so reduce it to findings first and join those.
        """


class TableBucket:
    """A bucket backed by a table with unique keys. Content is read only from files that contain a requested key.

    Every lookup scans the whole key column, which suits batch jobs; prefer an `IndexedBucket` for streams.
    If `objects` is a function that reads the table, each lookup sees the latest data. With `slow_to_process`, scan
    results are repartitioned across all cores if the table has too few input splits to use them.
    """

    def __init__(
        self,
        objects: DataFrame | Callable[[], DataFrame],
        key: str,
        content: str,
        slow_to_process: bool = False,
    ):
        self._read = (lambda: objects) if isinstance(objects, DataFrame) else objects
        self._key = key
        self._content = content
        self._slow_to_process = slow_to_process

    def mark_stored(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        table_df = self._read()
        stored_keys_df = table_df.select(F.col(self._key).alias(key))
        is_single_file = len(table_df.inputFiles()) == 1
        return _add_stored_flag(
            rows,
            (
                stored_keys_df
                if is_single_file
                else bloom_filter_by_keys(stored_keys_df, rows, key)
            ),
            key,
            spread_by,
        )

    def fetch(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join `rows` to their objects. Broadcast the rows if they fit; otherwise shuffle the requested objects once.

        Every join specifies its build side. Without a hint, Spark might broadcast the objects, which are many
        times larger in memory than on disk.
        """
        objects_df = self._in_wanted_files(self._read(), rows, key)
        candidates_df = bloom_filter_by_keys(objects_df, rows, key)
        if spread_by:
            return salted_lookup_join(
                rows,
                candidates_df,
                key,
                spread_by,
                "inner",
                _FETCHES_PER_SHARD,
                hint="shuffle_hash",
            )
        probe_df, build_df = (
            (objects_df, F.broadcast(rows))
            if fits_broadcast(rows)
            else (candidates_df, rows.hint("shuffle_hash"))
        )
        return probe_df.join(build_df, key).select(*rows.columns, "content")

    def scan(self, keys: DataFrame, key: str) -> DataFrame:
        table_df = self._read()
        candidates_df = bloom_filter_by_keys(
            self._in_wanted_files(table_df, keys, key), keys, key
        )
        return (
            repartition_if_few_splits(candidates_df, like=table_df)
            if self._slow_to_process
            else candidates_df
        )

    def _in_wanted_files(
        self, table_df: DataFrame, rows: DataFrame, key: str
    ) -> DataFrame:
        pruned_df = prune_files_by_keys(
            table_df, rows.select(F.col(key).alias(self._key)), self._key
        )
        return pruned_df.select(
            F.col(self._key).alias(key), F.col(self._content).alias("content")
        )


class IndexedBucket:
    """A bucket backed by a table with a `KeyIndex`. Lookups neither scan the table nor shuffle content."""

    def __init__(self, index: KeyIndex, content: str):
        self._index, self._content = index, content

    def mark_stored(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        return _add_stored_flag(
            rows, self._entries(rows, key).select(key), key, spread_by
        )

    def fetch(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        located_df = _join(rows, self._entries(rows, key), key, spread_by, "inner")
        return self._index.attach(located_df, key, self._content, spread_by).select(
            *rows.columns, "content"
        )

    def scan(self, keys: DataFrame, key: str) -> DataFrame:
        return self.fetch(keys.select(key), key)

    def _entries(self, rows: DataFrame, key: str) -> DataFrame:
        index_key = self._index.key
        return self._index.locate(
            rows.select(F.col(key).alias(index_key))
        ).withColumnRenamed(index_key, key)


class FolderBucket:
    """A bucket backed by a folder. Tasks open files directly by key, without listing the folder or shuffling content."""

    def __init__(self, folder: ObjectFolder):
        self.folder = folder

    def mark_stored(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        def check_exists(object_key: str | None) -> dict:
            return {"stored": object_key is not None and self.folder.exists(object_key)}

        return add_computed_columns(
            repartition_across_cluster(rows, key, *spread_by),
            check_exists,
            [key],
            "stored boolean",
        )

    def fetch(
        self, rows: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        keyed_df = repartition_across_cluster(
            rows.filter(F.isnotnull(key)), key, *spread_by
        )
        return self.with_content(keyed_df, key)

    def scan(self, keys: DataFrame, key: str) -> DataFrame:
        return self.fetch(keys.select(key), key)

    def with_content(self, rows: DataFrame, key: str) -> DataFrame:
        """Like `fetch`, but preserve partitioning and row order. Content is null for a file too large for a row."""

        def read_object(object_key: str) -> dict:
            file_info = self.folder.stat(object_key)
            fits_in_row = (
                file_info is not None and file_info.size_bytes <= LARGEST_CONTENT
            )
            return {
                "_stored": file_info is not None,
                "content": self.folder.read(object_key) if fits_in_row else None,
            }

        return (
            add_computed_columns(
                rows, read_object, [key], "_stored boolean, content binary"
            )
            .filter("_stored")
            .drop("_stored")
        )


def _join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str], how: str
) -> DataFrame:
    return (
        salted_lookup_join(rows, lookup_df, key, spread_by, how)
        if spread_by
        else rows.join(lookup_df, key, how)
    )


def _add_stored_flag(
    rows: DataFrame, stored_keys_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    joined_df = _join(
        rows, stored_keys_df.withColumn("stored", F.lit(True)), key, spread_by, "left"
    )
    return joined_df.withColumn("stored", F.isnotnull("stored"))
