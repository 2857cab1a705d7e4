"""Queries for storage events, sampling and transcription jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.audio.recognizers import find_sound_bursts, as_batch_recognizer
from callveil.operators import audit, events, intake
from callveil.plans import auditing, batching, ingest, merging, transcribing
from callveil.queries import CATCH_UP_LOADS
from callveil.settings import DEFAULTS
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse

SAMPLE_PERCENTS = (0, 10, 30, 100)


def read_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the storage notifications into a typed table with one row per record."""
    deliveries = Warehouse(spark, data_dir).deliveries()
    return ingest.ingest_object_events(
        deliveries, Outputs.fresh(spark, "object-events")
    )


def route_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event record to transcription or analysis, or mark it as rejected or ignored."""
    records = events.read_object_events(Warehouse(spark, data_dir).deliveries())
    return events.route_events(records).select(
        *events.RECORD_KEY, "object_key", "route"
    )


def sample_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's sampling decision at every percentage in `SAMPLE_PERCENTS`."""
    decisions = [
        F.struct(
            F.lit(percent).alias("sample_percent"),
            intake.sampling_skip_reason(percent, DEFAULTS.sample_seed).alias(
                "skip_reason"
            ),
        )
        for percent in SAMPLE_PERCENTS
    ]
    decisions_df = (
        Warehouse(spark, data_dir)
        .table("recordings")
        .select("audio_key", F.inline(F.array(*decisions)))
    )
    return decisions_df.select(
        "audio_key",
        "sample_percent",
        F.isnull("skip_reason").alias("kept"),
        "skip_reason",
    )


def skip_self_written_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stored recordings written by the muting step, and those with no storage event."""
    tables = Warehouse(spark, data_dir)
    return intake.recording_origins(
        tables.table("recordings"), events.event_records(tables.deliveries())
    )


def plan_transcription_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one job specification per requested key, for the entity types that have a rule."""
    tables = Warehouse(spark, data_dir)
    jobs = intake.plan_jobs(
        intake.explode_requests(tables.table("transcribe_requests")), intake.ENTRY_KEY
    )
    entity_types = F.lit([rule.entity_type for rule in tables.rules()])
    return jobs.withColumn("entity_types", entity_types).select(
        *intake.ENTRY_KEY, *intake.JOB_COLUMNS
    )


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill requests to report which jobs would start and which would fail."""
    tables = Warehouse(spark, data_dir)
    jobs = intake.jobs_for_requests(
        tables.table("transcribe_requests"), tables.audio_bucket()
    )
    return jobs.select(*intake.ENTRY_KEY, "audio_key", "outcome")


def backfill_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the jobs of each backfill request, and list the started and failed ones in request order."""
    tables = Warehouse(spark, data_dir)
    responses = transcribing.backfill_transcriptions(
        tables.table("transcribe_requests"),
        tables.audio_bucket(),
        Outputs.fresh(spark, "backfill"),
    )
    return responses.select(
        "request_id",
        "status",
        "language_code",
        F.col("startedJobs.s3Uri").alias("started_uris"),
        F.col("jobErrors.s3Uri").alias("failed_uris"),
    )


def plan_missing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill requests for recordings that have no transcript."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "missing-backfill")
    return transcribing.plan_missing_backfill(
        tables.table("recordings"), tables.table("transcript_files"), outputs
    )


def transcribe_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timed sound bursts in every recording, including rows for silent and unreadable recordings."""
    recordings = Warehouse(spark, data_dir).table("recordings")
    words = transcribing.transcribe_recordings(
        recordings, find_sound_bursts, Outputs.fresh(spark, "transcribe")
    )
    return words.select("audio_key", "pos", "status", "start_ms", "end_ms", "content")


def transcribe_backfill_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sound bursts in all requested recordings, batched by language and similar duration."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "batched-backfill")
    return batching.transcribe_backfill_in_batches(
        tables.table("transcribe_requests"),
        tables.audio_bucket(),
        as_batch_recognizer(find_sound_bursts),
        outputs,
    )


def merge_bucket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event history as incremental loads, merging them into a table of each bucket's objects."""
    outputs = Outputs.fresh(spark, "bucket-state")
    loads = merging.split_loads_by_time(
        Warehouse(spark, data_dir).deliveries(), "received_at", CATCH_UP_LOADS
    )
    for load in loads:
        merging.merge_bucket_state(load, outputs)
    return merging.read_bucket_state(outputs)


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of skips, job outcomes and failures across all stages."""
    return _write_audit_log(
        Warehouse(spark, data_dir), Outputs.fresh(spark, "audit-log")
    )


def daily_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skips, job outcomes and failures by stage and day from the partitioned audit log."""
    outputs = Outputs.fresh(spark, "audit-summary")
    _write_audit_log(Warehouse(spark, data_dir), outputs)
    return audit.daily_summary(outputs.audit_log.read(audit.LOG_ENTRY))


def _write_audit_log(tables: Warehouse, outputs: Outputs) -> DataFrame:
    return auditing.audit_log(
        records=events.event_records(tables.deliveries()),
        transcribe_requests=tables.table("transcribe_requests"),
        analyze_requests=tables.table("analyze_requests"),
        mute_requests=tables.table("mute_requests"),
        recordings=tables.audio_bucket(),
        transcripts=tables.transcript_bucket(),
        outputs=outputs,
    )
