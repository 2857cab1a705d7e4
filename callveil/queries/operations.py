"""Pipeline monitoring queries: progress, PII leaks, cost, delivery and quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callveil.operators.calls import gather_indexed_calls
from callveil.operators.events import event_records
from callveil.plans import analyzing, indexing
from callveil.reports import (
    assurance,
    delivery,
    dossiers,
    estimates,
    inventory,
    quality,
    traffic,
)
from callveil.sinks.outputs import Outputs
from callveil.sources.buckets import IndexedBucket
from callveil.sources.warehouse import Warehouse


def reconcile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recording's processing stage, and identify orphaned transcripts."""
    tables = Warehouse(spark, data_dir)
    return inventory.reconcile_buckets(
        tables.table("recordings"), tables.transcript_files()
    )


def recording_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the large tables by key, and use the indexes to look up the stored data for each requested recording."""
    tables = Warehouse(
        spark, data_dir, Outputs.fresh(spark, "dossiers").indexes, follow=False
    )
    indexing.index_tables(tables)
    return dossiers.recording_dossiers(
        tables.table("analyze_requests"),
        IndexedBucket(tables.index("recordings"), "content"),
        IndexedBucket(tables.index("transcript_files"), "body"),
        partial(gather_indexed_calls, tables.index("spoken_words")),
    )


def find_unmuted_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other objects whose audio is identical to a recording that contains PII."""
    tables = Warehouse(spark, data_dir)
    return inventory.unmuted_duplicates(
        tables.table("recordings"), tables.transcript_files()
    )


def trace_redaction_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of muted copies, including copies of copies, to the original recording."""
    return inventory.trace_redaction_chains(
        Warehouse(spark, data_dir).table("recordings")
    )


def verify_muted_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each muted copy is silent wherever PII was detected."""
    tables = Warehouse(spark, data_dir)
    return assurance.verify_muted_copies(
        tables.audio_bucket(), tables.transcript_files()
    )


def trace_audible_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each manually labeled span is still audible, and identify the stage that caused the leak."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "audible-pii")
    buckets = tables.audio_bucket(), tables.transcript_bucket()
    return analyzing.trace_audible_pii(
        tables.table("job_reviews"), tables.table("spoken_words"), *buckets, outputs
    )


def audit_transcript_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transcripts with inconsistent text, tags and timings."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "consistency")
    return analyzing.audit_transcript_consistency(
        tables.transcript_files(), tables.audio_bucket(), outputs
    )


def scan_residual_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan stored transcripts for unredacted PII."""
    tables = Warehouse(spark, data_dir)
    return assurance.residual_pii(tables.transcript_files(), tables.rules())


def intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel drop-off from upload to notification for each day's new uploads."""
    tables = Warehouse(spark, data_dir)
    return traffic.intake_funnel(
        event_records(tables.deliveries()),
        tables.table("recordings"),
        tables.transcript_files(),
        tables.table("delivery_attempts"),
    )


def transcription_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency between each upload and its transcript."""
    return traffic.transcription_latency(
        event_records(Warehouse(spark, data_dir).deliveries())
    )


def transcription_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily audio duration submitted for transcription, and how much of it was resubmitted."""
    tables = Warehouse(spark, data_dir)
    records = event_records(tables.deliveries())
    return traffic.transcription_usage(
        records, tables.table("transcribe_requests"), tables.audio_bucket()
    )


def approx_distinct_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct recordings uploaded each day and over the trailing week."""
    return estimates.estimate_distinct_uploads(
        event_records(Warehouse(spark, data_dir).deliveries())
    )


def approx_heavy_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys that account for the largest share of the speech recognition workload."""
    return estimates.heavy_hitter_recordings(
        Warehouse(spark, data_dir).table("spoken_words")
    )


def notification_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful deliveries, latency and duplicate deliveries by channel and day."""
    return delivery.delivery_stats(
        Warehouse(spark, data_dir).table("delivery_attempts")
    )


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of repeated delivery failures on a notification channel."""
    return delivery.delivery_outages(
        Warehouse(spark, data_dir).table("delivery_attempts")
    )


def recognizer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify recordings whose recognizer output is unreliable due to low confidence or bad timings."""
    return quality.recognizer_quality(Warehouse(spark, data_dir).table("spoken_words"))


def recognizer_word_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second recognizer's word error rate against the speech service's transcripts."""
    tables = Warehouse(spark, data_dir)
    return quality.word_error_rate(
        tables.table("spoken_words"), tables.transcript_files()
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time intervals tagged by the speech service with those redacted by the rules."""
    tables = Warehouse(spark, data_dir)
    return quality.compare_detectors(
        tables.table("spoken_words"), tables.rules(), tables.transcript_files()
    )


def evaluate_pii_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against manually labeled spans."""
    tables = Warehouse(spark, data_dir)
    return quality.evaluate_rules(tables.spread("reviewed_calls"), tables.rules())
