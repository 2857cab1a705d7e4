"""Streaming queries and end-to-end pipelines, run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.operators.calls import CALL_KEY
from callveil.operators.events import RECORD_KEY
from callveil.operators.muting import MUTE_RESULT_COLUMNS
from callveil.operators.notifications import delivery_outcome
from callveil.plans import delivering, protecting
from callveil.queries import (
    BOTH_CHANNELS_SETTINGS,
    dry_run_transport,
    prepare_indexed_job,
)
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse
from callveil.streaming import automatic, events, live


def auto_transcribe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a transcription job for each recording upload event, skipping the muting step's own output."""
    tables, outputs = prepare_indexed_job(spark, data_dir, "auto-transcribe")
    automatic.start_auto_transcribe(
        tables.stream("object_events"), tables.audio_bucket(), outputs
    ).awaitTermination()
    outcomes = outputs.table("upload_outcomes").read()
    return outcomes.select(
        *RECORD_KEY,
        "audio_key",
        "outcome",
        "job_id",
        "media_uri",
        "output_key",
        "language_code"
    )


def auto_analyze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze each transcript in the event stream, muting audio and sending notifications if it contains PII."""
    tables, outputs = prepare_indexed_job(spark, data_dir, "auto-analyze")
    automatic.start_auto_analyze(
        tables.stream("object_events"),
        tables.transcript_bucket(),
        tables.audio_bucket(),
        outputs,
        BOTH_CHANNELS_SETTINGS,
    ).awaitTermination()
    reports = outputs.table("reports").read()
    return reports.select(
        *RECORD_KEY,
        "transcript_key",
        "audio_key",
        "status",
        "mute_status",
        *MUTE_RESULT_COLUMNS,
        "notified"
    )


def stream_send_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both alerts to files for each transcript with PII in the event stream, and return the delivery receipts."""
    tables, outputs = prepare_indexed_job(spark, data_dir, "send-alerts")
    automatic.start_sending_alerts(
        tables.stream("object_events"),
        tables.transcript_bucket(),
        dry_run_transport(outputs),
        outputs,
        BOTH_CHANNELS_SETTINGS,
    ).awaitTermination()
    receipts = (
        delivering.stream_receipts(outputs)
        .read()
        .withColumn("outcome", delivery_outcome())
    )
    return receipts.select(
        *RECORD_KEY,
        "channel",
        "transcript_key",
        "notification_id",
        "outcome",
        "body_sha256"
    )


def protect_uploads_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, through muting and notification, for each recording upload event."""
    tables, outputs = prepare_indexed_job(spark, data_dir, "protect-uploads")
    pipeline = protecting.Protection.over(tables, outputs, BOTH_CHANNELS_SETTINGS)
    automatic.start_protecting_uploads(
        tables.stream("object_events"), pipeline
    ).awaitTermination()
    return pipeline.outcomes.read()


def backfill_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every requested key, and count the outcomes per request."""
    tables = Warehouse(spark, data_dir)
    pipeline = protecting.Protection.over(
        tables, Outputs.fresh(spark, "protect-backfill"), BOTH_CHANNELS_SETTINGS
    )
    return protecting.backfill_end_to_end(tables.table("transcribe_requests"), pipeline)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate storage events that were delivered more than once."""
    outputs = Outputs.fresh(spark, "event-dedup")
    deliveries = Warehouse(spark, data_dir).stream("object_events", spread=True)
    events.start_event_dedup(deliveries, outputs).awaitTermination()
    return outputs.table("events").read()


def stream_overdue_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose transcript did not arrive within 15 minutes."""
    outputs = Outputs.fresh(spark, "overdue")
    deliveries = Warehouse(spark, data_dir).stream("object_events", spread=True)
    events.start_overdue_watch(deliveries, outputs).awaitTermination()
    return events.overdue_uploads(outputs)


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time windows in which the same key was repeatedly overwritten."""
    outputs = Outputs.fresh(spark, "bursts")
    deliveries = Warehouse(spark, data_dir).stream("object_events", spread=True)
    events.start_burst_watch(deliveries, outputs).awaitTermination()
    return events.upload_bursts(outputs)


def stream_hourly_pii_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by hour and entity type as transcripts arrive."""
    outputs = Outputs.fresh(spark, "hourly-counts")
    files = Warehouse(spark, data_dir).stream("transcript_files", spread=True)
    live.start_hourly_counts(files, outputs).awaitTermination()
    return live.hourly_counts_table(outputs).read()


def stream_live_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the intervals to mute in each call as its words arrive."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "live-redaction")
    live.start_live_redaction(
        tables.stream("spoken_words"), tables.rules(), outputs
    ).awaitTermination()
    return (
        live.hidden_items_table(outputs)
        .read()
        .select(*CALL_KEY, F.inline("hidden_items"))
    )


def stream_mute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each recording's requested mute coverage as mute requests arrive."""
    outputs = Outputs.fresh(spark, "mute-coverage")
    live.start_mute_coverage(
        Warehouse(spark, data_dir).stream("mute_requests"), outputs
    ).awaitTermination()
    return live.coverage_table(outputs).read()
