"""A persistent index from keys to the files and row groups of a Parquet table, for lookups without a table scan.

The index is hash-partitioned by key. A lookup reads the partitions for its keys, and tasks then open only the
referenced row groups. The number of files opened is therefore independent of table size, and the table's file
listing is never collected to the driver.
"""

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callveil.objects import ObjectFolder
from callveil.scale.joins import bloom_filter_by_keys
from callveil.scale.tasks import repartition_across_cluster
from callveil.session import qualify_path
from callveil.sinks.tables import Table
from callveil.sources.listing import list_files

# A row group is read in batches of about this size before decompression, since one row can be a whole recording.
READ_BYTES = 1024 * 1024

_FILE_VERSION_COLUMNS = ["_file", "_file_bytes", "_modified_ns"]
_LOCATION_COLUMNS = [*_FILE_VERSION_COLUMNS, "_row_group"]
_LOCATION_SCHEMA = (
    "_file string, _file_bytes bigint, _modified_ns bigint, _row_group int"
)
# As in Spark, names that start with a dot or an underscore are ignored, except for partition folders.
_HIDDEN_PATH_PATTERN = r"/(?:\.|_[^/=]*(?:/|\z))"
_PROGRESS_FILE = "_indexed.json"


class KeyIndex:
    """An index on column `key` of the Parquet table at `table_path`, stored in `folder`.

    With `follow`, every lookup refreshes the index first. Otherwise, another job must call `refresh`, and lookups
    do not list the table's files. An index supports one writer at a time.

    If a key has many rows, the `runs` columns group them into runs, and the index stores the maximum of each `latest`
    column per run. This lets a caller choose among a key's runs before reading any of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        schema: str,
        key: str,
        folder: str,
        follow: bool = True,
        runs: Sequence[str] = (),
        latest: Sequence[str] = (),
    ):
        parent, _, self._name = qualify_path(spark, table_path).rpartition("/")
        self.spark = spark
        self.key = key
        self._files = ObjectFolder(parent)
        self._follow = follow
        self._schema = StructType.fromDDL(schema)
        self._grouped = [key, *runs]
        self._latest = list(latest)
        indexed_fields = (self._schema[name] for name in (*self._grouped, *latest))
        self._entry = StructType(
            [*indexed_fields, *StructType.fromDDL(_LOCATION_SCHEMA)]
        )
        self._entries = Table(spark, qualify_path(spark, folder)).hashed_by(key)
        self._writing = threading.Lock()

    def refresh(self) -> None:
        """Update the index. Tasks list the table's files and open only new or modified ones.

        If a checksum of the older files' metadata shows that only newer files were added, the index is not read.
        After any other change, such as a compaction, it is reconciled with the full listing and rewritten.
        """
        with self._writing:
            listing_df = list_files(self.spark, self._files, self._name).toDF(
                *_FILE_VERSION_COLUMNS
            )
            files = listing_df.where(
                (F.col("_file_bytes") > 0) & ~F.col("_file").rlike(_HIDDEN_PATH_PATTERN)
            )
            index_folder = ObjectFolder(self._entries.path)
            saved_state = json.loads(index_folder.read(_PROGRESS_FILE) or "{}")
            is_older = F.col("_modified_ns") <= (saved_state.get("newest") or 0)
            file_hash = F.xxhash64(*_FILE_VERSION_COLUMNS)
            checksum_aggs = F.bit_xor(file_hash), F.bit_xor(F.when(is_older, file_hash))
            max_modified_ns, full_checksum, older_checksum = files.agg(
                F.max("_modified_ns"), *checksum_aggs
            ).first()
            if (saved_state.get("loads"), saved_state.get("checksum")) != (
                self._entries.next_load(),
                older_checksum,
            ):
                self._rebuild(files)
            elif full_checksum != older_checksum:
                self._entries.append(self._entries_of(files.where(~is_older)))
            else:
                return
            new_state = {
                "loads": self._entries.next_load(),
                "newest": max_modified_ns,
                "checksum": full_checksum,
            }
            index_folder.write(_PROGRESS_FILE, json.dumps(new_state).encode())

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the index entries (indexed columns and locations) for `keys`, possibly with a few false positives."""
        if self._follow:
            self.refresh()
        elif not self._entries.exists():
            raise FileNotFoundError(
                f"there is no index in {self._entries.path}; every key would seem to be missing"
            )
        return bloom_filter_by_keys(
            self._entries.read(self._entry, near=keys), keys, self.key
        )

    def attach(
        self,
        located_df: DataFrame,
        key: str,
        column: str,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace each row's location columns with `content`, the value of `column` for its unique `key`.

        Rows are shuffled to the task that reads their row group before content is added, so content is not shuffled.
        """
        index_key = self.key

        def add_content(
            lookup_batch: pa.RecordBatch, table_batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            indices = pc.index_in(
                lookup_batch.column(key), table_batch.column(index_key)
            )
            return lookup_batch.filter(indices.is_valid()).append_column(
                "content", table_batch.column(column).take(indices.drop_null())
            )

        schema = StructType([*located_df.drop(*_LOCATION_COLUMNS).schema]).add(
            "content", self._schema[column].dataType
        )
        return self._read(
            located_df, [index_key, column], add_content, schema, spread_by
        )

    def rows_at(self, entries_df: DataFrame, join_key: str) -> DataFrame:
        """Read the row groups in `entries_df`, keeping the rows that match an entry for their group on `join_key`."""

        def semi_join(
            lookup_batch: pa.RecordBatch, table_batch: pa.RecordBatch
        ) -> pa.RecordBatch:
            return table_batch.filter(
                pc.is_in(table_batch.column(join_key), lookup_batch.column(join_key))
            )

        return self._read(
            entries_df.select(join_key, *_LOCATION_COLUMNS).distinct(),
            self._schema.names,
            semi_join,
            self._schema,
        )

    def _rebuild(self, files: DataFrame) -> None:
        index_df = self._entries.read(self._entry)
        unindexed_df = files.join(
            index_df.select(*_FILE_VERSION_COLUMNS).distinct(),
            _FILE_VERSION_COLUMNS,
            "left_anti",
        )
        self._entries.refresh(
            self._entries_of(unindexed_df).unionByName(
                index_df.join(files, _FILE_VERSION_COLUMNS, "left_semi")
            )
        )

    def _entries_of(self, files: DataFrame) -> DataFrame:
        folder = self._files
        group_cols = self._grouped
        max_cols = self._latest
        entry_schema = to_arrow_schema(self._entry)

        def index_file(file_version: dict) -> Iterator[pa.RecordBatch]:
            with folder.open(file_version["_file"]) as source, pq.ParquetFile(
                source
            ) as parquet_file:
                for row_group in range(parquet_file.num_row_groups):
                    rows = parquet_file.read_row_group(
                        row_group, group_cols + max_cols, use_threads=False
                    )
                    runs = rows.group_by(group_cols, use_threads=False).aggregate(
                        [(name, "max") for name in max_cols]
                    )
                    value_arrays = runs.select(
                        group_cols + [f"{name}_max" for name in max_cols]
                    ).columns
                    location_arrays = [
                        pa.repeat(value, len(runs))
                        for value in (*file_version.values(), row_group)
                    ]
                    yield from pa.table(
                        value_arrays + location_arrays, entry_schema.names
                    ).cast(entry_schema, safe=False).to_batches()

        def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                entries
                for batch in batches
                for file_version in batch.to_pylist()
                for entries in index_file(file_version)
            )

        return repartition_across_cluster(
            files.select(*_FILE_VERSION_COLUMNS), "_file"
        ).mapInArrow(index_files, self._entry)

    def _read(
        self,
        located_df: DataFrame,
        columns: list[str],
        combine: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
        schema: StructType,
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read `columns` from each referenced row group, calling `combine` with its lookup rows and each batch."""
        folder = self._files
        read_schema = to_arrow_schema(
            StructType([self._schema[name] for name in columns])
        )

        def read_row_group(
            name: str, size_bytes: int, modified_ns: int, row_group: int
        ) -> Iterator[pa.RecordBatch]:
            if folder.stat(name) != (name, size_bytes, modified_ns):
                raise OSError(f"{name} has changed since it was indexed")
            with folder.open(name) as source, pq.ParquetFile(
                source, buffer_size=READ_BYTES
            ) as parquet_file:
                metadata = parquet_file.metadata.row_group(row_group)
                batch_size = 1 + READ_BYTES * metadata.num_rows // max(
                    metadata.total_byte_size, READ_BYTES
                )
                for batch in parquet_file.iter_batches(
                    batch_size, [row_group], columns, use_threads=False
                ):
                    yield batch.select(columns).cast(read_schema, safe=False)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offset = 0
                lookup_rows = batch.drop_columns(_LOCATION_COLUMNS)
                for location, group in groupby(
                    zip(*batch.select(_LOCATION_COLUMNS).to_pydict().values())
                ):
                    lookup_batch = lookup_rows.slice(offset, sum(1 for _ in group))
                    yield from filter(
                        len,
                        (
                            combine(lookup_batch, table_batch)
                            for table_batch in read_row_group(*location)
                        ),
                    )
                    offset += len(lookup_batch)

        return (
            repartition_across_cluster(located_df, *_LOCATION_COLUMNS, *spread_by)
            .sortWithinPartitions(*_LOCATION_COLUMNS)
            .mapInArrow(read_partition, schema)
        )
