"""Partition directories within a table's loads, so that a batch can prune the history it does not need."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.objects import ObjectFolder

BYTES_PER_PARTITION = 16 * 1024 * 1024
HASH_LEVELS = ("key_hash_0", "key_hash_1", "key_hash_2", "key_hash_3")

_BITS_PER_LEVEL = 4
_LISTING_THREADS = 32
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """Hive-style partitioning by `levels`. Each level must have low cardinality: plain words, numbers or dates.

    If `by_size` is set, a load uses just enough levels to keep its partitions near `BYTES_PER_PARTITION`.
    """

    levels: Mapping[str, Column]
    by_size: bool = False

    def depth_for(self, size: int) -> int:
        """Return the number of partition levels for a load of `size` bytes."""
        if not self.by_size:
            return len(self.levels)
        return sum(
            size >> _BITS_PER_LEVEL * depth > BYTES_PER_PARTITION
            for depth in range(len(self.levels))
        )

    def touched_by(self, rows: DataFrame) -> set[str]:
        """Return the partition paths of `rows` at every level. The levels' cardinality bounds the result size."""
        values = (
            rows.select(*(level.cast("string") for level in self.levels.values()))
            .distinct()
            .collect()
        )
        paths = (
            (
                f"{name}={value or _NULL_PARTITION}/"
                for name, value in zip(self.levels, row)
            )
            for row in values
        )
        return {prefix for segments in paths for prefix in accumulate(segments)}


def partition_by_key_hash(key: str) -> PartitionSpec:
    """Partition by the leading bits of the hash of `key`, so that a key lookup reads one small partition per load."""
    shifts = range(64 - _BITS_PER_LEVEL, 0, -_BITS_PER_LEVEL)
    digits = (
        F.shiftrightunsigned(F.xxhash64(key), shift) % 2**_BITS_PER_LEVEL
        for shift in shifts
    )
    return PartitionSpec(dict(zip(HASH_LEVELS, digits)), by_size=True)


def list_partition_folders(
    load: ObjectFolder, depth: int, target_paths: set[str] | None
) -> list[str]:
    """Return the `target_paths` that exist at `depth` without listing others, or all top-level partitions if None."""
    if target_paths is None:
        return [name for name in load.children() if "=" in name]
    prefixes = [""]
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        for _ in range(depth):
            listings = zip(prefixes, pool.map(load.children, prefixes))
            prefixes = sorted(
                target_paths
                & {f"{prefix}{name}/" for prefix, names in listings for name in names}
            )
    return prefixes
