"""Build transcription jobs from upload events and backfill requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.arrays import or_empty
from callveil.functions.keys import object_uri, stable_id
from callveil.functions.sampling import is_sampled
from callveil.operators.events import (
    RECORD_KEY,
    event_object_key,
    is_creation,
    is_self_written,
    route_events,
)
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket

ENTRY_KEY = ("request_id", "key_pos")
JOB_COLUMNS = (
    "job_id",
    "audio_key",
    "media_uri",
    "media_format",
    "language_code",
    "output_bucket",
    "output_key",
    "redaction_type",
    "redaction_output",
    "entity_types",
)


def sampling_skip_reason(percent: float, seed: int) -> Column:
    """Return the skip reason if `audio_key` is outside the deterministic `percent` sample, else null."""
    return F.when(~is_sampled(F.col("audio_key"), percent, seed), v.SKIPPED_BY_SAMPLING)


def sample_recordings(df: DataFrame, percent: float, seed: int) -> DataFrame:
    """Add `skip_reason`, which is null for the recordings to transcribe."""
    return df.withColumn("skip_reason", sampling_skip_reason(percent, seed))


def skip_self_writes(sampled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Also mark the muting step's own output as skipped, to prevent an infinite transcribe-and-mute loop."""
    self_write_reason = F.when(is_self_written(settings), v.SKIPPED_AS_SELF_WRITTEN)
    return sampled.withColumn(
        "skip_reason", F.coalesce("skip_reason", self_write_reason)
    )


def skip_self_written_files(files: DataFrame, writes: DataFrame) -> DataFrame:
    """Add `skip_reason` like `skip_self_writes`, for folder scans, which lack writer metadata.

    Matching uses lineage, not file naming. A file is self-written if its `audio_key`, `sha256` and `modified_ns` match
    the `output_key`, `output_sha256` and `written_ns` of a row in `writes`, which must be distinct. The timestamp
    distinguishes a later upload of identical content.
    """
    join_keys = ["audio_key", "sha256", "modified_ns"]
    self_writes = writes.select(
        "output_key", "output_sha256", "written_ns", F.lit(v.SKIPPED_AS_SELF_WRITTEN)
    )
    return files.join(self_writes.toDF(*join_keys, "skip_reason"), join_keys, "left")


def screen_uploads(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the records routed to transcription, with `audio_key` and `skip_reason`. Sampling is checked first."""
    uploads = route_events(records, settings).filter(F.col("route") == "transcribe")
    keyed = uploads.withColumn("audio_key", event_object_key(settings))
    screened = skip_self_writes(
        sample_recordings(keyed, settings.sample_percent, settings.sample_seed),
        settings,
    )
    return screened.select(*RECORD_KEY, "received_at", "audio_key", "skip_reason")


def recording_origins(
    recordings: DataFrame, records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each recording's last writer as `SELF`, `EXTERNAL`, or `UNKNOWN` if it has no creation event.

    Bucket listings lack writer metadata, so scans need this to skip the muting step's own output.
    """
    is_timestamped_write = (
        is_creation()
        & (F.col("bucket_name") == settings.audio_bucket)
        & F.col("event_time").isNotNull()
    )
    write_stats = (
        records.filter(is_timestamped_write)
        .groupBy(F.col("decoded_key").alias("audio_key"), "event_time")
        .agg(F.bool_or(is_self_written(settings)).alias("own"))
        .groupBy("audio_key")
        .agg(
            F.count("*").alias("writes"),
            F.max("event_time").alias("last_written_at"),
            F.max_by("own", "event_time").alias("own"),
        )
    )
    self_written = F.col("own")
    return recordings.join(write_stats, "audio_key", "left").select(
        "audio_key",
        F.zeroifnull("writes").alias("writes"),
        "last_written_at",
        F.when(self_written, "SELF")
        .when(~self_written, "EXTERNAL")
        .otherwise("UNKNOWN")
        .alias("origin"),
        F.when(self_written, v.SKIPPED_AS_SELF_WRITTEN).alias("skip_reason"),
    )


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode each backfill request into one row per key, in order. Duplicate and null keys are kept."""
    entries = F.posexplode("object_keys").alias("key_pos", "audio_key")
    return requests.select("request_id", "received_at", "language_code", entries)


def language_or_default(settings: Settings = DEFAULTS) -> Column:
    """Return the row's `language_code` unchanged, or the default if it is null or empty."""
    return F.coalesce(
        F.nullif("language_code", F.lit("")), F.lit(settings.default_language)
    )


def plan_jobs(
    df: DataFrame, key_cols: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the `JOB_COLUMNS`, a full job specification for a speech service, to rows with an `audio_key`.

    `key_cols` must uniquely identify a row. The job id is their hash, so it is stable across reruns and the
    service can detect duplicate jobs.
    """
    audio_key = F.col("audio_key")
    has_language_col = "language_code" in df.columns
    return df.withColumns(
        {
            "job_id": stable_id(F.struct(*key_cols)),
            "media_uri": object_uri(settings.audio_bucket, audio_key),
            "media_format": F.lit(settings.media_format),
            "language_code": (
                language_or_default(settings)
                if has_language_col
                else F.lit(settings.default_language)
            ),
            "output_bucket": F.lit(settings.transcripts_bucket),
            "output_key": F.concat(audio_key, F.lit(settings.transcript_suffix)),
            "redaction_type": F.lit(v.REDACTION_CATEGORY),
            "redaction_output": F.lit("redacted"),
            "entity_types": F.lit(list(settings.entity_types)),
        }
    )


def job_outcomes(
    jobs: DataFrame, key_cols: Sequence[str], recordings: Bucket
) -> DataFrame:
    """Add `outcome`: `STARTED` if the recording exists, else `ERROR`. Jobs fail independently."""
    checked = recordings.mark_stored(jobs, "audio_key", spread_by=key_cols)
    return checked.withColumn(
        "outcome", F.when(F.col("stored"), v.STARTED).otherwise(v.ERROR)
    ).drop("stored")


def jobs_for_uploads(
    uploads: DataFrame, recordings: Bucket, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each screened upload's `outcome` and, unless skipped, its job specification. `uploads` is read twice."""
    jobs = plan_jobs(
        job_outcomes(uploads, RECORD_KEY, recordings), RECORD_KEY, settings
    )
    spec_cols = [name for name in JOB_COLUMNS if name != "audio_key"]
    return jobs.select(
        *RECORD_KEY,
        "received_at",
        "audio_key",
        F.coalesce("skip_reason", "outcome").alias("outcome"),
        *(
            F.when(F.isnull("skip_reason"), F.col(name)).alias(name)
            for name in spec_cols
        ),
    )


def jobs_for_requests(
    requests: DataFrame, recordings: Bucket, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one job per requested key, with its `outcome`. Backfills bypass sampling and the suffix filter."""
    return plan_jobs(
        job_outcomes(explode_requests(requests), ENTRY_KEY, recordings),
        ENTRY_KEY,
        settings,
    )


def summarize_jobs(
    requests: DataFrame, jobs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the response to each request, with `startedJobs` and `jobErrors` in request order.

    The collected lists are bounded in size because all of a request's jobs came from a single row.
    """
    is_started = F.col("outcome") == v.STARTED
    entry = F.struct(
        F.when(is_started, v.JOB_STARTED_MESSAGE)
        .otherwise(v.JOB_FAILED_MESSAGE)
        .alias("message"),
        F.col("job_id").alias("jobId"),
        object_uri(settings.audio_bucket, F.coalesce("audio_key", F.lit(""))).alias(
            "s3Uri"
        ),
        F.when(~is_started, F.struct(F.lit(v.NOT_FOUND).alias("code"))).alias("error"),
    )

    def collect_sorted(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("key_pos", entry.alias("job"))))
        )["job"]

    job_lists = jobs.groupBy("request_id").agg(
        collect_sorted(is_started).alias("started"),
        collect_sorted(~is_started).alias("failed"),
    )
    return requests.join(job_lists, "request_id", "left").select(
        "request_id",
        F.when(F.isnull("object_keys"), v.NO_KEY_LIST).otherwise(v.OK).alias("status"),
        language_or_default(settings).alias("language_code"),
        or_empty(F.col("started")).alias("startedJobs"),
        or_empty(F.col("failed")).alias("jobErrors"),
    )
