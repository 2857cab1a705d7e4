"""List a folder tree breadth-first on the executors.

Spark's own file scan keeps the listing on the driver, and skips empty files and names that start with `.`
or `_`. This listing is a DataFrame and includes every file.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callveil.functions.times import to_utc_ntz
from callveil.objects import FileEntry, ObjectFolder
from callveil.scale.tasks import repartition_across_cluster, to_batches
from callveil.session import materialize

# A task makes at most this many list requests under a folder, then returns the unvisited subfolders. A small tree
# therefore takes one job, while a large one is distributed across the cluster.
REQUESTS_PER_FOLDER = 64

FILE_ENTRY_SCHEMA = pa.schema(
    {"key": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)


def list_files(
    spark: SparkSession, folder: ObjectFolder, prefix: str = ""
) -> DataFrame:
    """Return a materialized listing with the `key`, `size_bytes` and `modified_ns` of every file at or below `prefix`.

    A folder's direct children are listed by a single task, since no file system can split that request.
    """
    if not (folder.has_folder(prefix) or folder.exists(prefix)):
        raise FileNotFoundError(f"there is nothing at {folder.root}/{prefix}")

    def walk(roots: Iterable[str]) -> Iterator[FileEntry]:
        for root in roots:
            queue = deque([FileEntry(root, None, None)])
            for _ in range(REQUESTS_PER_FOLDER):
                for entry in folder.entries(queue.popleft().key) if queue else ():
                    if entry.is_folder:
                        queue.append(entry)
                    else:
                        yield entry
            yield from queue

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            walk(key for batch in batches for key in batch.column("key").to_pylist()),
            FILE_ENTRY_SCHEMA,
        )

    pending_df = spark.range(1, numPartitions=1).select(F.lit(prefix).alias("key"))
    level_dfs = []
    while True:
        level_dfs.append(
            materialize(
                pending_df.mapInArrow(list_level, from_arrow_schema(FILE_ENTRY_SCHEMA))
            )
        )
        unvisited_df = level_dfs[-1].where(F.isnull("size_bytes"))
        if unvisited_df.isEmpty():
            return reduce(DataFrame.union, level_dfs).where(F.isnotnull("size_bytes"))
        pending_df = repartition_across_cluster(unvisited_df, "key")


def modified_at() -> Column:
    """Convert a listed file's `modified_ns` to the UTC `timestamp_ntz` that all tables use."""
    return to_utc_ntz(F.timestamp_micros(F.expr("modified_ns div 1000")))
