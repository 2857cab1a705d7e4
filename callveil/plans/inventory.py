"""Inventory every file in the recording and transcript folders, so that none is silently excluded from analysis."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.objects import ObjectFolder
from callveil.operators.analysis import classify
from callveil.operators.files import inspect_files
from callveil.operators.transcripts import read_transcripts
from callveil.session import qualify_path, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sources.folders import decode_utf8, repartition_by_size, with_content
from callveil.sources.listing import list_files, modified_at


def inventory_bucket_folders(
    audio_root: str,
    transcripts_root: str,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and return the `inventory` table, with one row per file from a recursive listing of both folders.

    The columns are `bucket_name`, `object_key`, `file_bytes`, `sha256`, `status` and `modified_at`. A recording gets its
    `probe_recordings` status regardless of file name, and a transcript gets its report status. Files in the transcript
    folder without the transcript suffix are `IGNORED`. Files in either folder that cannot be opened are `UNREADABLE`.
    Files with an error status are also listed in `quarantine`. The source folders are not modified.
    """
    roots = {
        settings.audio_bucket: audio_root,
        settings.transcripts_bucket: transcripts_root,
    }

    def inspect_bucket(bucket: str) -> DataFrame:
        folder = ObjectFolder(qualify_path(outputs.spark, roots[bucket]))
        listing = repartition_by_size(list_files(outputs.spark, folder))
        is_audio = bucket == settings.audio_bucket
        return (
            inspect_files(listing, folder)
            if is_audio
            else _inspect_transcripts(listing, folder, settings)
        ).select(
            F.lit(bucket).alias("bucket_name"),
            F.col("key").alias("object_key"),
            F.col("size_bytes").alias("file_bytes"),
            "sha256",
            "status",
            modified_at().alias("modified_at"),
        )

    bucket_inventories = run_concurrently(
        outputs.spark, *(partial(inspect_bucket, bucket) for bucket in roots)
    )
    inventory = outputs.table("inventory").refresh(DataFrame.union(*bucket_inventories))
    invalid = inventory.filter(~F.col("status").isin(v.OK, v.PII, v.CLEAN, v.IGNORED))
    outputs.table("quarantine").refresh(
        invalid.select("bucket_name", "object_key", F.col("status").alias("reason"))
    )
    return inventory


def _inspect_transcripts(
    listing: DataFrame, folder: ObjectFolder, settings: Settings
) -> DataFrame:
    is_transcript = F.col("key").endswith(settings.transcript_suffix)
    files = with_content(listing.filter(is_transcript), folder)
    decoded = files.withColumns(
        {"sha256": F.sha2("content", 256), "body": decode_utf8(F.col("content"))}
    ).drop("content")
    analyzed = classify(read_transcripts(decoded), settings)
    ignored = inspect_files(listing.filter(~is_transcript), folder).withColumn(
        "status", F.lit(v.IGNORED)
    )
    status = F.when(F.isnull("sha256"), v.UNREADABLE).otherwise(F.col("status"))
    return analyzed.select(*ignored.columns).union(ignored).withColumn("status", status)
