"""Streaming pipelines triggered by storage notifications.

Deliveries are deduplicated by id in the state store, and each batch's records are appended to the `records` table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callveil.operators.analysis import analysis_report, is_analyzed, lookup_transcripts
from callveil.operators.audit import intake_entries, log_entries
from callveil.operators.events import (
    RECORD_KEY,
    event_object_key,
    delivery_error_reason,
    is_transcript_arrival,
    rejected_records,
    unpack_deliveries,
)
from callveil.operators.intake import JOB_COLUMNS, jobs_for_uploads, screen_uploads
from callveil.operators.notifications import is_notified
from callveil.plans.analyzing import dispatch_notifications
from callveil.plans.muting import check_mutable, mute_from_reports
from callveil.plans.protecting import Protection, is_failure
from callveil.scale.joins import salted_lookup_join
from callveil.scale.repeats import drop_repeats
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sinks.transports import Transport
from callveil.sources.buckets import Bucket
from callveil.streaming.runner import start_stream
from callveil.vocabulary import MUTED, STARTED


def _start_record_stream(
    deliveries: DataFrame,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each batch, writing malformed bodies and non-storage records to `event_quarantine`."""

    def on_batch(records: DataFrame, batch_id: int) -> None:
        rejected = rejected_records(records, delivery_error_reason())
        run_concurrently(
            outputs.spark,
            lambda: process_batch(records, batch_id),
            lambda: outputs.table("event_quarantine").append(rejected, batch_id),
        )

    records = unpack_deliveries(drop_repeats(deliveries, "delivery_id"))
    return start_stream(records, outputs.table("records"), outputs, on_batch, every)


def start_auto_transcribe(
    deliveries: DataFrame,
    recordings: Bucket,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a transcription job for every upload that is sampled and was not written by the muting step.

    Writes `upload_outcomes` (one row per upload), `jobs` (started jobs only) and `audit_log`.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        uploads = jobs_for_uploads(
            screen_uploads(records, settings), recordings, settings
        )
        outcomes = outputs.table("upload_outcomes").append(uploads, batch_id)
        started_jobs = outcomes.filter(F.col("outcome") == STARTED).select(*JOB_COLUMNS)
        run_concurrently(
            outputs.spark,
            lambda: outputs.table("jobs").append(started_jobs, batch_id),
            lambda: outputs.audit_log.append(intake_entries(outcomes), batch_id),
        )

    return _start_record_stream(deliveries, outputs, process_batch, every)


def start_auto_analyze(
    deliveries: DataFrame,
    transcripts: Bucket,
    recordings: Bucket,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    every: str | None = None,
    transport: Transport | None = None,
) -> StreamingQuery:
    """Analyze each arriving transcript and, if it contains PII, mute the recording and send notifications.

    A transcript is read, and its recording muted, once per batch even if several records reference it. Writes
    `reports` (one row per record), `audit_log`, the `dispatch_notifications` tables, and the muted files and their
    tables. Notifications are sent even if muting fails, since that case requires manual intervention.
    """
    check_mutable(recordings, settings)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        arrivals, analyzed = _analyze_arrivals(records, transcripts, settings)
        mute_results = mute_from_reports(
            analyzed, recordings, outputs, settings, batch_id
        )
        per_transcript = analyzed.drop("received_at").join(
            mute_results, "transcript_key", "left"
        )
        per_record = salted_lookup_join(
            arrivals, per_transcript, "transcript_key", RECORD_KEY, "inner"
        )
        reports = outputs.table("reports").append(
            per_record.select("*", is_notified(settings)), batch_id
        )

        analysis_errors = log_entries(
            reports.filter(~is_analyzed()), "analysis", "status", *RECORD_KEY
        )
        mute_errors = log_entries(
            reports.filter(F.col("mute_status") != MUTED),
            "mute",
            "mute_status",
            *RECORD_KEY
        )
        run_concurrently(
            outputs.spark,
            lambda: dispatch_notifications(
                reports, outputs, settings, transport, batch_id, RECORD_KEY
            ),
            lambda: outputs.audit_log.append(
                analysis_errors.unionByName(mute_errors), batch_id
            ),
        )

    return _start_record_stream(deliveries, outputs, process_batch, every)


def start_sending_alerts(
    deliveries: DataFrame,
    transcripts: Bucket,
    transport: Transport,
    outputs: Outputs,
    settings: Settings,
    every: str | None = None,
) -> StreamingQuery:
    """Send notifications for each arriving transcript that contains PII, without processing any audio.

    Writes the `dispatch_notifications` tables. Rejected notifications are not retried here; use
    `deliver_notifications` to retry them.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        arrivals, analyzed = _analyze_arrivals(records, transcripts, settings)
        reports = salted_lookup_join(
            arrivals,
            analyzed.drop("received_at"),
            "transcript_key",
            RECORD_KEY,
            "inner",
        )
        dispatch_notifications(
            materialize(reports), outputs, settings, transport, batch_id, RECORD_KEY
        )

    return _start_record_stream(deliveries, outputs, process_batch, every)


def _analyze_arrivals(
    records: DataFrame, transcripts: Bucket, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the transcript arrival records and one materialized report per distinct transcript."""
    key = event_object_key(settings).alias("transcript_key")
    arrivals = records.filter(is_transcript_arrival(settings)).select(
        *RECORD_KEY, "received_at", key
    )
    keys = arrivals.groupBy("transcript_key").agg(
        F.max("received_at").alias("received_at")
    )
    return arrivals, materialize(
        analysis_report(lookup_transcripts(keys, transcripts, settings), settings)
    )


def start_protecting_uploads(
    deliveries: DataFrame, protection: Protection, every: str | None = None
) -> StreamingQuery:
    """Run the full `protection` pipeline on every upload, and log each skip and failure to `audit_log`.

    A new event for an existing key is reprocessed, since the recording may have been overwritten. If the
    findings are unchanged, the output rows and files are identical and no duplicate notification is sent.
    """
    outputs = protection.outputs
    settings = protection.settings

    def process_batch(records: DataFrame, batch_id: int) -> None:
        uploads = screen_uploads(records, settings)
        keys = (
            uploads.filter(F.isnull("skip_reason"))
            .groupBy("audio_key")
            .agg(
                F.lit(settings.default_language).alias("language_code"),
                F.max("received_at").alias("received_at"),
            )
        )
        outcomes = protection.run(keys, batch_id)
        failures = outcomes.filter(is_failure()).select("audio_key", "outcome")
        joined = salted_lookup_join(uploads, failures, "audio_key", RECORD_KEY)
        audit_rows = joined.withColumn(
            "outcome", F.coalesce("skip_reason", "outcome")
        ).filter(F.isnotnull("outcome"))
        outputs.audit_log.append(intake_entries(audit_rows), batch_id)

    return _start_record_stream(deliveries, outputs, process_batch, every)
