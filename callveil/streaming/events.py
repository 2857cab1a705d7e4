"""Streaming queries that deduplicate and monitor storage events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callveil.functions.times import time_slot
from callveil.operators.events import (
    EVENT_KEY,
    RECORD_KEY,
    event_object_key,
    event_error_reason,
    is_upload,
    rejected_records,
    unpack_deliveries,
    upload_timeline,
)
from callveil.session import run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.streaming.runner import deduplicate_stream, start_stream

TRANSCRIPT_TIMEOUT = timedelta(minutes=15)
BURST_GAP = timedelta(minutes=30)

_ALERT_SCHEMA = "transcript_key string, audio_key string, uploaded_at timestamp_ntz, deadline timestamp_ntz"
_BURST_SCHEMA = (
    "audio_key string, first_at timestamp_ntz, last_at timestamp_ntz, writes bigint"
)


def start_event_dedup(
    deliveries: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Deduplicate storage events into the `events` table, regardless of delivery id or how late a duplicate arrives.

    Invalid records are also deduplicated, and written to `quarantine`.
    """
    records = unpack_deliveries(deliveries).withColumn("problem", event_error_reason())
    lineage_cols = (
        F.when(F.isnotnull("problem"), F.col(name)).alias(name)
        for name in (*RECORD_KEY, "received_at")
    )
    deduplicated = deduplicate_stream(
        records.select(*EVENT_KEY, "problem", *lineage_cols)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            outputs.spark,
            lambda: outputs.table("events").append(
                batch.filter(F.isnull("problem")).select(*EVENT_KEY), batch_id
            ),
            lambda: outputs.table("quarantine").append(
                rejected_records(batch, F.col("problem")), batch_id
            ),
        )

    return start_stream(
        deduplicated, outputs.table("records"), outputs, process_batch, every
    )


def start_overdue_watch(
    deliveries: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    timeout: timedelta = TRANSCRIPT_TIMEOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `open_alerts` table of uploads that have no matching transcript within `timeout`.

    Matching uses event time only. A new upload is checked against all transcript arrivals since its upload time,
    and late arrival events clear the alerts they match. Read the table with `overdue_uploads`.
    """
    timeline = outputs.table("timeline")
    alerts = outputs.keyed_table(
        "open_alerts", "transcript_key", "uploaded_at"
    ).hashed_by("transcript_key")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        event_time = F.col("event_time")
        uploads = batch.filter(~F.col("is_arrival")).select(
            "transcript_key",
            "audio_key",
            event_time.alias("uploaded_at"),
            (event_time + timeout).alias("deadline"),
        )
        new_arrivals = batch.filter("is_arrival")
        pending = alerts.read(
            _ALERT_SCHEMA,
            before=batch_id,
            among=new_arrivals.select("transcript_key").distinct(),
        )
        history = timeline.read(batch.schema, before=batch_id).filter("is_arrival")
        arrivals = new_arrivals.unionByName(
            history.filter(event_time >= uploads.agg(F.min("uploaded_at")).scalar())
        )
        alerts.replace(
            pending,
            _find_unmatched_uploads(
                uploads.unionByName(pending).distinct(), arrivals, timeout
            ),
            batch_id,
        )

    return start_stream(
        upload_timeline(unpack_deliveries(deliveries), settings),
        timeline,
        outputs,
        process_batch,
        every,
    )


def _find_unmatched_uploads(
    uploads: DataFrame, arrivals: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the uploads that have no transcript arrival within `timeout`.

    Joining on key and time slot reduces hot-key skew and avoids a many-to-many join. Each slot is `timeout` long,
    so an upload only needs to check two arrivals: the last in its own slot and the first in the next.
    """
    seconds = int(timeout.total_seconds())
    time, offset = F.col("event_time"), F.col("ahead")
    slot_bounds = (
        arrivals.select("*", F.explode(F.lit([0, 1])).alias("ahead"))
        .groupBy("transcript_key", (time_slot(time, seconds) - offset).alias("slot"))
        .agg(
            F.max(F.when(offset == 0, time)).alias("own_last"),
            F.min(F.when(offset == 1, time)).alias("next_first"),
        )
    )
    has_transcript = (F.col("own_last") >= F.col("uploaded_at")) | (
        F.col("next_first") <= F.col("deadline")
    )
    return (
        uploads.withColumn("slot", time_slot(F.col("uploaded_at"), seconds))
        .join(slot_bounds, ["transcript_key", "slot"], "left")
        .filter(~has_transcript.eqNullSafe(True))
        .select(*uploads.columns)
    )


def overdue_uploads(outputs: Outputs, now: Column | None = None) -> DataFrame:
    """Return open alerts with a deadline before `now`. Once the stream has ended, omit `now` to get all of them."""
    alerts = (
        outputs.keyed_table("open_alerts", "transcript_key", "uploaded_at")
        .read(_ALERT_SCHEMA)
        .drop("transcript_key")
    )
    return alerts if now is None else alerts.filter(F.col("deadline") < now)


def start_burst_watch(
    deliveries: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    gap: timedelta = BURST_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Group each key's writes less than `gap` apart into sessions in the `series` table; see `upload_bursts`.

    Spark's session window needs a watermark and would drop late writes, which can extend a session or merge two.
    Instead, new writes are pre-aggregated into slots of length `gap`, since a slot cannot span two sessions, and
    then merged with the stored sessions. This limits a key to a few rows per slot regardless of its write rate.
    """
    sessions = outputs.keyed_table("series", "audio_key", "first_at").hashed_by(
        "audio_key"
    )

    def process_batch(writes: DataFrame, batch_id: int) -> None:
        slot = time_slot(F.col("event_time"), int(gap.total_seconds())).alias("slot")
        partial_sessions = writes.groupBy("audio_key", slot).agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.count("*").alias("writes"),
        )
        stored = sessions.read(
            _BURST_SCHEMA, before=batch_id, among=writes.select("audio_key").distinct()
        )
        sessions.replace(
            stored,
            _merge_sessions(partial_sessions.drop("slot").unionByName(stored), gap),
            batch_id,
        )

    uploads = unpack_deliveries(deliveries).filter(
        is_upload(settings) & F.isnotnull("event_time")
    )
    new_writes = deduplicate_stream(
        uploads.select(event_object_key(settings).alias("audio_key"), "event_time")
    )
    return start_stream(
        new_writes, outputs.table("writes"), outputs, process_batch, every
    )


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("audio_key").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_pause", F.col("first_at") >= prev_max_end + gap
    )
    with_session_ids = flagged.withColumn(
        "number", F.count_if("after_pause").over(window)
    )
    merged = with_session_ids.groupBy("audio_key", "number").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("writes").alias("writes"),
    )
    return merged.drop("number")


def upload_bursts(outputs: Outputs, min_writes: int = 2) -> DataFrame:
    """Return the stored sessions that have at least `min_writes` writes."""
    sessions = outputs.keyed_table("series", "audio_key", "first_at").read(
        _BURST_SCHEMA
    )
    return sessions.filter(F.col("writes") >= min_writes)
