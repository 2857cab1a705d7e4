"""Summaries of all data stored for the requested recordings, looked up by key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.functions.keys import copy_key_of
from callveil.operators.analysis import requested_reports
from callveil.operators.muting import file_digests
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket


def recording_dossiers(
    requests: DataFrame,
    recordings: Bucket,
    transcripts: Bucket,
    fetch_calls: Callable[[DataFrame], DataFrame],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per requested `audio_key` for a data access or erasure request, without transcript text.

    Each row has the recording's length and digest, a `has_copy` flag, the `status` and `detections` of its transcript,
    and the `job_id` and `word_count` of its latest unredacted call. Columns are null where no data is stored.
    """
    keys = materialize(
        requests.groupBy("audio_key").agg(F.count("*").alias("requests"))
    )
    digests = file_digests(recordings.fetch(keys, "audio_key"))
    detection_count = F.array_size("pii_detections").alias("detections")
    reports = requested_reports(keys, transcripts, settings).select(
        "audio_key", "status", detection_count
    )
    word_counts = fetch_calls(keys).select(
        "audio_key", "job_id", F.size("words").alias("word_count")
    )
    copies = recordings.mark_stored(
        keys.withColumn("copy_key", copy_key_of(F.col("audio_key"))), "copy_key"
    )
    copy_status = copies.select(
        "audio_key", "requests", F.col("stored").alias("has_copy")
    )
    return (
        copy_status.join(digests, "audio_key", "left")
        .join(reports, "audio_key", "left")
        .join(word_counts, "audio_key", "left")
    )
