"""Joins for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SHARD = 2000
MAX_SHARDS = 4096
MAX_HOT_KEYS = 10_000
FILTER_WORDS = 1 << 20
FILE_SLOTS = 1 << 16

_ROW_OVERHEAD_BYTES = 64
_SLOT_BYTES = 8
_FILE_ID = f"pmod(xxhash64(_metadata.file_path), {FILE_SLOTS})"


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    rows_per_shard: int = ROWS_PER_SHARD,
    hint: str | None = None,
) -> DataFrame:
    """Join `rows` many-to-one to `lookup_df` on `key`, salting the hot keys.

    The rows of a hot key are hashed into shards by their `spread_by` columns, and its row in `lookup_df` is
    replicated to each shard. Other keys are joined as usual, so the result matches a plain join. Adaptive query
    execution alone is not enough, as it cannot split a skewed join whose other side has just been aggregated.

    `key` must have the same type on both sides. `rows` is read twice and should be cheap or materialized; `hint` is
    a join hint for that side.
    """
    hot_keys = _find_hot_keys(rows, key, rows_per_shard)
    salted = _add_salt(
        rows,
        key,
        hot_keys,
        lambda num_shards: F.pmod(F.xxhash64(*spread_by), num_shards),
    )
    replicated = _add_salt(
        lookup_df,
        key,
        hot_keys,
        lambda num_shards: F.explode(F.sequence(F.lit(0), num_shards - 1)),
    )
    joined = (salted.hint(hint) if hint else salted).join(
        replicated, [key, "_shard"], how
    )
    return joined.select(
        *rows.columns, *(name for name in lookup_df.columns if name != key)
    )


def collect_salted_groups(
    rows: DataFrame, key: str, spread_by: Sequence[str], rows_per_shard: int
) -> DataFrame:
    """Collect the non-key columns into a `members` list per `key` and `shard`. Only hot keys have multiple shards.

    The hottest keys are salted to distribute them across tasks. After that shuffle, every group is split into chunks
    by row number, so no list has more than twice `rows_per_shard` members, however many keys are hot.
    """
    hot_keys = _find_hot_keys(rows, key, rows_per_shard, max_shards=None)
    salted = _add_salt(
        rows,
        key,
        hot_keys,
        lambda num_shards: F.pmod(F.xxhash64(*spread_by), num_shards),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(key, "_shard").orderBy(*spread_by)) - 1
    )
    member = F.struct(*(name for name in rows.columns if name != key))
    chunks = salted.withColumn(
        "_cut", F.floor(row_index / (2 * rows_per_shard))
    ).groupBy(key, "_shard", "_cut")
    shard = F.shiftleft("_cut", 32) + F.col("_shard")
    return chunks.agg(F.collect_list(member).alias("members")).select(
        key, shard.alias("shard"), "members"
    )


def _find_hot_keys(
    rows: DataFrame, key: str, rows_per_shard: int, max_shards: int | None = MAX_SHARDS
) -> DataFrame:
    """Return the hash and shard count of each hot key. Capped at `MAX_HOT_KEYS` rows, so it is safe to broadcast."""
    return (
        rows.groupBy(F.xxhash64(key).alias("_fingerprint"))
        .count()
        .filter(F.col("count") > rows_per_shard)
        .orderBy(F.desc("count"), "_fingerprint")
        .limit(MAX_HOT_KEYS)
        .select(
            "_fingerprint",
            F.least(F.ceil(F.col("count") / rows_per_shard), F.lit(max_shards)).alias(
                "_n"
            ),
        )
    )


def _add_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt_fn: Callable[[Column], Column]
) -> DataFrame:
    joined = rows.select("*", F.xxhash64(key).alias("_fingerprint")).join(
        F.broadcast(hot_keys), "_fingerprint", "left"
    )
    return joined.select(
        *rows.columns, salt_fn(F.coalesce("_n", F.lit(1))).alias("_shard")
    )


def bloom_filter_by_keys(
    rows: DataFrame, keys: DataFrame, *key: str, how: str = "semi"
) -> DataFrame:
    """Return the `rows` whose `key` columns occur in `keys`, plus any false positives, without shuffling `rows`.

    The Bloom filter has at most `FILTER_WORDS` 64-bit words, so it can be broadcast however many keys there are. Its
    false positive rate is about 1% at five million keys. `key` must have the same type on both sides. With
    `how="anti"`, return the remaining rows, whose keys are guaranteed to be absent.
    """
    hash_sql = f"xxhash64(`{'`, `'.join(key)}`)"
    word_index = F.expr(f"pmod({hash_sql} >> 18, {FILTER_WORDS})")
    mask = F.expr(
        " | ".join(f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (F.col("_word") == word_index) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def prune_files_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prune a scan to the files that may contain any of the `keys`. Finding them reads only the key column.

    File paths are hashed into `FILE_SLOTS` buckets, which bounds what the driver collects. Anything other than a
    multi-file scan is returned unchanged. For frequent small lookups, a `KeyIndex` also avoids the key column scan.
    """
    if len(table.inputFiles()) < 2:
        return table
    try:
        key_files = table.select(key, F.expr(_FILE_ID).alias("_file"))
    except AnalysisException:
        return table
    file_ids = (
        bloom_filter_by_keys(key_files, keys, key)
        .select("_file")
        .distinct()
        .toArrow()
        .column(0)
        .to_pylist()
    )
    return table.filter(
        f"{_FILE_ID} IN ({', '.join(map(str, file_ids))})" if file_ids else "false"
    )


def flag_matches(
    rows: DataFrame, key: Column, listing: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column `name` that is true if `key` occurs in `listing`, a single column of distinct values.

    Intended for keys that repeat at most a few times in `rows`. Use `salted_lookup_join` for skewed keys.
    """
    joined = rows.join(listing.toDF("_match"), key == F.col("_match"), "left")
    return joined.select(*rows.columns, F.isnotnull("_match").alias(name))


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast-join the materialized `lookup_df` to `rows` if it fits, otherwise use `salted_lookup_join`."""
    if not fits_broadcast(lookup_df):
        return salted_lookup_join(rows, lookup_df, key, spread_by, how)
    joined = rows.join(F.broadcast(lookup_df), key, how)
    return joined.select(
        *rows.columns, *(name for name in lookup_df.columns if name != key)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized `table` if its measured size fits. Larger tables use a shuffle join."""
    return F.broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` fits in `BROADCAST_BYTES`. This scans it once, so it should be materialized."""
    row_bytes = sum(
        (
            _estimate_size_bytes(table[field.name], field.dataType)
            for field in table.schema
        ),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in a Spark row: a fixed-width slot plus any variable-length data."""
    data_bytes = F.lit(0).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes += F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            data_bytes,
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value,
            data_bytes,
            lambda total, element: total
            + _estimate_size_bytes(element, kind.elementType),
        )
    return F.zeroifnull(data_bytes) + _SLOT_BYTES
