"""Queries that derive reports, detections and notifications from stored transcripts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.operators import analysis, notifications, sentiment, transcripts
from callveil.plans import analyzing, delivering, ingest, merging
from callveil.queries import BOTH_CHANNELS_SETTINGS, CATCH_UP_LOADS, dry_run_transport
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse


def resolve_transcript_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transcript's recording key and muted-copy key, alongside the legacy first-match result."""
    return transcripts.resolve_keys(
        Warehouse(spark, data_dir).table("transcript_files")
    )


def flag_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transcripts that contain PII with a quick text-only check; the flag is null if undetermined."""
    texts = transcripts.read_texts(Warehouse(spark, data_dir).transcript_files())
    return transcripts.flag_pii(texts).select("transcript_key", "contains_pii")


def analysis_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transcripts that cannot be analyzed, with the reason; their recordings must be retranscribed."""
    return analysis.analysis_errors(
        analysis.analyze_files(Warehouse(spark, data_dir).transcript_files())
    )


def pii_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's PII detections with their entity types and timings."""
    return transcripts.pii_detections(Warehouse(spark, data_dir).transcript_files())


def merge_split_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent detections of the same entity type into one mention."""
    return transcripts.merge_split_detections(
        Warehouse(spark, data_dir).transcript_files()
    )


def flatten_transcript_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the timed items of all transcripts into one table."""
    return ingest.index_transcript_items(
        Warehouse(spark, data_dir).transcript_files(), Outputs.fresh(spark, "items")
    )


def analyze_transcript_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report for every stored transcript: PII found, clean, or error."""
    files = Warehouse(spark, data_dir).transcript_files()
    return analyzing.analyze_transcript_store(
        files, Outputs.fresh(spark, "reports")
    ).select(
        "transcript_key",
        "audio_key",
        "status",
        "message",
        "contains_pii",
        "redact_original_audio",
        "audio_uri",
        "transcript_uri",
        "transcript_text",
        "pii_detections",
    )


def analyze_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each analysis request, including sentiment."""
    tables = Warehouse(spark, data_dir)
    scorer = partial(
        sentiment.score_sentiment, lexicon=tables.table("sentiment_lexicon")
    )
    responses = analyzing.analyze_on_demand(
        tables.table("analyze_requests"),
        tables.transcript_bucket(),
        scorer,
        Outputs.fresh(spark, "on-demand"),
    )
    return responses.select(
        "request_id",
        "audio_key",
        "status",
        "message",
        "contains_pii",
        "audio_uri",
        "transcript_uri",
        "transcript_text",
        F.array_size("pii_detections").alias("detections"),
        "sentiment",
        *sentiment.SCORE_COLUMNS,
    )


def upsert_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transcripts as incremental loads, upserting the current report for each recording."""
    outputs = Outputs.fresh(spark, "current-reports")
    for load in merging.split_loads_by_time(
        Warehouse(spark, data_dir).transcript_files(), "modified_at", CATCH_UP_LOADS
    ):
        merging.upsert_report_table(load, outputs)
    return merging.read_current_reports(outputs)


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentiment label and four scores for every transcript that has text."""
    tables = Warehouse(spark, data_dir)
    texts = transcripts.filter_with_text(
        transcripts.read_texts(tables.transcript_files())
    )
    lexicon = tables.table("sentiment_lexicon")
    return sentiment.score_sentiment(
        texts.select("transcript_key", "transcript_text"), lexicon
    )


def webhook_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON webhook payload for each transcript that contains PII."""
    reports = analysis.pii_reports(Warehouse(spark, data_dir).transcript_files())
    return notifications.webhook_payloads(reports, BOTH_CHANNELS_SETTINGS)


def chat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat alert for each transcript that contains PII."""
    reports = analysis.pii_reports(Warehouse(spark, data_dir).transcript_files())
    return notifications.chat_alerts(reports, BOTH_CHANNELS_SETTINGS)


def deliver_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver notifications with no prior successful attempt, as a dry run that writes to files."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "delivery")
    outbox = notifications.outbox(
        analysis.pii_reports(tables.transcript_files()), BOTH_CHANNELS_SETTINGS
    )
    return delivering.deliver_notifications(
        outbox, dry_run_transport(outputs), outputs, tables.table("delivery_attempts")
    )
