"""Queries for mute requests and audio processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.operators import analysis, mute_requests
from callveil.operators import muting as audio
from callveil.plans import muting, releasing
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse


def probe_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which recordings can be muted, with their format, duration and amount of silence."""
    return audio.probe_recordings(
        Warehouse(spark, data_dir).table("recordings").select("audio_key", "content")
    )


def derive_mute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mute request for every transcript that contains PII."""
    return analysis.redaction_requests(
        analysis.pii_reports(Warehouse(spark, data_dir).transcript_files())
    )


def validate_mute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each mute request before any audio is processed."""
    validated = mute_requests.validate_mute_requests(
        Warehouse(spark, data_dir).table("mute_requests")
    )
    return mute_requests.validation_responses(validated).distinct()


def merge_mute_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted requests into non-overlapping mute intervals per recording."""
    validated = mute_requests.validate_mute_requests(
        Warehouse(spark, data_dir).table("mute_requests")
    )
    return mute_requests.merge_mute_intervals(validated)


def mute_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each mute request to a copy of its recording."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "muted")
    outcomes = muting.mute_recordings(
        tables.table("mute_requests"), tables.audio_bucket(), outputs
    )
    return outcomes.select(
        "request_id", "audio_key", "status", *audio.MUTE_RESULT_COLUMNS
    )


def mute_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mute every recording that has PII in its transcript but no muted copy."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "backlog")
    outcomes = muting.mute_backlog(
        tables.audio_bucket(), tables.transcript_files(), outputs
    )
    return outcomes.select(
        "audio_key",
        F.col("detections").alias("intervals"),
        "status",
        *audio.MUTE_RESULT_COLUMNS
    )


def repair_muted_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate muted copies that leak PII or cannot be verified."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "repair")
    outcomes = muting.repair_muted_copies(
        tables.audio_bucket(), tables.transcript_files(), outputs
    )
    return outcomes.select(
        "audio_key", "verdict", "untimed", "status", *audio.MUTE_RESULT_COLUMNS
    )


def release_safe_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean originals and verified muted copies, and report the reason for each withheld call."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "release")
    return releasing.release_safe_recordings(
        tables.table("recordings"),
        tables.transcript_files(),
        tables.rules(),
        outputs.files("release"),
        outputs,
    )
