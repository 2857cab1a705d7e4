"""Pipeline traffic reports: upload funnel, transcription latency and usage."""

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callveil.functions.keys import copy_key_of, to_transcript_key
from callveil.functions.times import seconds_between
from callveil.operators.analysis import classify, is_analyzed, is_pii
from callveil.operators.events import (
    event_object_key,
    deduplicate_records,
    is_self_written,
    is_upload,
    upload_timeline,
)
from callveil.operators.intake import explode_requests, screen_uploads
from callveil.operators.muting import recording_durations
from callveil.operators.notifications import is_delivered
from callveil.operators.transcripts import key_by_recording, read_transcripts
from callveil.scale.joins import flag_matches
from callveil.scale.running import Ordering
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket


def intake_funnel(
    records: DataFrame,
    recordings: DataFrame,
    files: DataFrame,
    attempts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the keys that reached each stage and all preceding stages, by day of first upload.

    Events and attempts are reduced to one row per key before any join.
    """
    key = F.col("audio_key")
    stored_keys = recordings.select("audio_key")
    statuses = classify(
        read_transcripts(key_by_recording(files, settings)), settings
    ).select("audio_key", "status")
    delivered_keys = attempts.filter(is_delivered()).select("transcript_key").distinct()
    uploads = (
        records.filter(is_upload(settings) & ~is_self_written(settings))
        .groupBy(event_object_key(settings).alias("audio_key"))
        .agg(F.min("received_at").cast("date").alias("upload_day"))
        .join(statuses, "audio_key", "left")
        .transform(flag_matches, key, stored_keys, "is_stored")
        .transform(flag_matches, copy_key_of(key), stored_keys, "has_copy")
        .transform(
            flag_matches,
            to_transcript_key(key, settings),
            delivered_keys,
            "is_delivered",
        )
    )
    stages = {
        "uploaded": F.lit(True),
        "stored": F.col("is_stored"),
        "transcribed": F.isnotnull("status"),
        "analyzed": is_analyzed(),
        "with_pii": is_pii(),
        "muted": F.col("has_copy"),
        "notified": F.col("is_delivered"),
    }
    cumulative_stages = zip(stages, accumulate(stages.values(), and_))
    return uploads.groupBy("upload_day").agg(
        *(F.count_if(condition).alias(name) for name, condition in cumulative_stages)
    )


def transcription_latency(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the latency from each upload to the next transcript arrival for the same key.

    The as-of join is implemented as a running minimum over one timeline of uploads and arrivals, so a frequently
    overwritten key causes no join fan-out and is distributed across tasks.
    """
    ordering = Ordering("transcript_key", ["event_time", "is_arrival"])
    events = ordering.arrange(upload_timeline(records, settings).distinct())
    matched = ordering.min_after(
        events, F.when(F.col("is_arrival"), F.col("event_time")), "transcribed_at"
    )
    latency_ms = F.floor(
        seconds_between(F.col("event_time"), F.col("transcribed_at")) * 1000
    ).cast("bigint")
    return matched.filter(~F.col("is_arrival")).select(
        "audio_key",
        F.col("event_time").alias("uploaded_at"),
        "transcribed_at",
        latency_ms.alias("latency_ms"),
    )


def transcription_usage(
    records: DataFrame,
    requests: DataFrame,
    recordings: Bucket,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate job counts and audio duration by day and origin, both overall and for repeat jobs on the same key.

    Jobs are pre-aggregated by key, day and origin. A key's earliest group contains its only non-repeat job, so
    individual jobs never need ranking. Only recordings that have a job are read.
    """
    uploads = deduplicate_records(
        screen_uploads(records, settings).filter(F.isnull("skip_reason"))
    )
    auto_jobs = uploads.select(
        "audio_key", "received_at", F.lit("auto").alias("origin")
    )
    backfill_jobs = explode_requests(requests).select(
        "audio_key", "received_at", F.lit("backfill").alias("origin")
    )
    job_counts = materialize(
        auto_jobs.unionByName(backfill_jobs)
        .groupBy(
            "audio_key", F.col("received_at").cast("date").alias("usage_day"), "origin"
        )
        .agg(F.count("*").alias("jobs"), F.min("received_at").alias("first_at"))
    )
    job_recordings = recordings.scan(
        job_counts.select("audio_key").distinct(), "audio_key"
    )
    with_durations = job_counts.join(recording_durations(job_recordings), "audio_key")
    is_earliest = (
        F.row_number().over(
            Window.partitionBy("audio_key").orderBy("first_at", "origin")
        )
        == 1
    )
    with_repeats = with_durations.withColumn(
        "repeats", F.col("jobs") - is_earliest.cast("int")
    )
    duration_ms = F.zeroifnull("duration_ms")
    return with_repeats.groupBy("usage_day", "origin").agg(
        F.sum("jobs").alias("jobs"),
        F.sum(F.col("jobs") * duration_ms).alias("audio_ms"),
        F.sum("repeats").alias("repeat_jobs"),
        F.sum(F.col("repeats") * duration_ms).alias("repeat_ms"),
    )
