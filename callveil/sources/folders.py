"""Read folder trees of recordings and transcripts as batch or streaming DataFrames, one row per file.

Listing runs on the executors, and batch reads include every file. Like Spark's file source, streams emit a path once
and skip empty files and names that start with `.` or `_`; `sources.versions` provides a stream without those limits.
"""

import math
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from callveil.functions.times import to_utc_ntz
from callveil.objects import OPEN_ERRORS, ObjectFolder
from callveil.scale.tasks import FLUSH_BYTES, add_computed_columns
from callveil.session import get_parallelism, qualify_path
from callveil.settings import DEFAULTS, Settings
from callveil.sources.listing import list_files, modified_at
from callveil.sources.versions import watch_versions

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
# As in Spark, a leading underscore does not hide a partition-style name (`_col=value`).
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))"
_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Spark gives a task at most 32 files, however small. Thousands of such tasks would each write a tiny output file, so
# they are coalesced up to this many bytes each, or to a few tasks per core.
BYTES_PER_TASK = 128 * 1024 * 1024
_TASKS_PER_CORE = 4

# A row cannot exceed 2 GiB.
LARGEST_CONTENT = 2000 * 1024 * 1024

# By default, a file stream ignores files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "100000d"


def read_recordings(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the files of the configured media format, using the `recordings` table schema."""
    return _as_recordings(_read(spark, root, settings.audio_suffix))


def watch_recordings(
    spark: SparkSession,
    root: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_recordings` that emits each new file once, regardless of its timestamp.

    Tasks scan the folder with the default `Watch` settings, and previously seen keys are kept in streaming state. A
    replayed scan also emits files that arrived since, so write it with `start_file_stream`. `files_per_batch` requires
    Spark's file source, which keeps every path on the driver, so omit it for large folders.
    """
    return _as_recordings(_watch(spark, root, settings.audio_suffix, files_per_batch))


def read_transcript_files(
    spark: SparkSession, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the files with the transcript suffix, using the `transcript_files` table schema.

    Files are read whole. The JSON reader would split them by line or by array element, and hide malformed ones.
    """
    return _as_transcript_files(_read(spark, root, settings.transcript_suffix))


def watch_transcript_files(
    spark: SparkSession,
    root: str,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_transcript_files` that emits each new file once."""
    return _as_transcript_files(
        _watch(spark, root, settings.transcript_suffix, files_per_batch)
    )


def repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition the output of `list_files` so that each task reads about `BYTES_PER_TASK`."""
    total_bytes = listing_df.agg(F.sum("size_bytes")).first()[0] or 0
    return listing_df.repartition(
        max(
            get_parallelism(listing_df.sparkSession),
            math.ceil(total_bytes / BYTES_PER_TASK),
        ),
        "key",
    )


def with_content(
    listing_df: DataFrame, folder: ObjectFolder, key: str = "key"
) -> DataFrame:
    """Add each listed file's `content`. It is null if the file cannot be opened, or is too large for a row."""

    def read_content(object_key: str, size_bytes: int) -> dict:
        return {"content": _try_read_bytes(folder, object_key, size_bytes)}

    return add_computed_columns(
        listing_df, read_content, [key, "size_bytes"], "content binary"
    )


def with_bodies(listing_df: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Add the `modified_at` and `body` of each listed `transcript_key`."""
    files = with_content(listing_df, folder, "transcript_key")
    return files.withColumns(
        {"modified_at": modified_at(), "body": decode_utf8(F.col("content"))}
    ).drop("content")


def decode_utf8(content: Column) -> Column:
    """Decode `content` as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def _read(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    folder = ObjectFolder(qualify_path(spark, root))
    listing_df = repartition_by_size(
        list_files(spark, folder).filter(F.col("key").endswith(suffix))
    )
    return with_content(listing_df, folder).select(
        "key", modified_at().alias("modified_at"), "size_bytes", "content"
    )


def _try_read_bytes(folder: ObjectFolder, key: str, size_bytes: int) -> bytes | None:
    try:
        return folder.read(key) if size_bytes <= LARGEST_CONTENT else None
    except OPEN_ERRORS:
        return None


def _content(folder: ObjectFolder) -> Column:
    """Column version of `with_content`, so that a file is not opened if a later step drops its row or its content."""

    @F.arrow_udf("binary")
    def read_contents(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for keys, sizes in batches:
            contents, buffered_bytes = [], 0
            for files_read, key_and_size in enumerate(
                zip(keys.to_pylist(), sizes.to_pylist()), start=1
            ):
                contents.append(_try_read_bytes(folder, *key_and_size))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= FLUSH_BYTES or files_read == len(keys):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return read_contents("key", "size_bytes")


def _watch(
    spark: SparkSession, root: str, suffix: str, files_per_batch: int | None
) -> DataFrame:
    if files_per_batch:
        return _read_file_stream(spark, root, suffix, files_per_batch)
    folder = ObjectFolder(qualify_path(spark, root))
    visible_files_df = watch_versions(spark, folder, suffix).filter(
        (F.col("size_bytes") > 0) & ~F.col("key").rlike(_HIDDEN_PATH_PATTERN)
    )
    new_files_df = visible_files_df.dropDuplicates(["key"])
    return new_files_df.select(
        "key",
        modified_at().alias("modified_at"),
        "size_bytes",
        _content(folder).alias("content"),
    )


def _read_file_stream(
    spark: SparkSession, root: str, suffix: str, files_per_batch: int
) -> DataFrame:
    """Stream from Spark's file source, with at most `files_per_batch` files per micro-batch.

    Spark lists the files of each micro-batch again with one task per file, which takes longer than reading them.
    Listing parallelism is therefore set to one task per core, unless the session already configures it.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    reader = spark.readStream.schema(_FILE_SCHEMA).options(
        maxFileAge=_UNLIMITED_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )
    return _scan(spark, reader, root, suffix).coalesce(
        _TASKS_PER_CORE * get_parallelism(spark)
    )


def _scan(
    spark: SparkSession, reader: DataStreamReader, root: str, suffix: str
) -> DataFrame:
    """Scan files ending in `suffix`. Keys come from file metadata, so key filters prune files before they are read."""
    root = qualify_path(spark, root)
    base_path = posixpath.normpath(re.sub(_SCHEME_AND_HOST, "", root) or "/").rstrip(
        "/"
    )
    binary_reader = reader.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*" + _escape_glob(suffix)
    )
    # The path is percent-encoded, but plus signs are literal and must not be decoded as spaces.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return binary_reader.load(_escape_glob(root)).select(
        F.substr(
            F.regexp_replace(path, _SCHEME_AND_HOST, ""), F.lit(len(base_path) + 2)
        ).alias("key"),
        to_utc_ntz(F.col("modificationTime")).alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def _escape_glob(text: str) -> str:
    return _GLOB_CHARACTER.sub(r"\\\g<0>", text)


def _as_recordings(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("key", "audio_key")


def _as_transcript_files(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("key").alias("transcript_key"),
        "modified_at",
        decode_utf8(F.col("content")).alias("body"),
    )
