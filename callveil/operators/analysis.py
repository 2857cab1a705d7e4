"""Build reports that classify transcripts as PII, clean or failed. A failure is never reported as clean."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions import documents
from callveil.functions.arrays import evaluate_once
from callveil.functions.keys import to_audio_key, object_uri, to_transcript_key
from callveil.operators.transcripts import (
    flag_pii,
    read_tagged_transcripts,
    read_transcripts,
    filter_transcript_files,
)
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket


def is_pii() -> Column:
    """Return whether a row's `status` indicates that PII was found."""
    return F.col("status") == v.PII


def is_analyzed() -> Column:
    """Return whether a row's `status` is a successful result rather than an error."""
    return F.col("status").isin(v.PII, v.CLEAN)


def classify(transcripts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign a `status` to each parsed transcript, populating `transcript_text` and `pii_detections` only for PII.

    Only the text determines PII versus clean. Malformed items are an error only in PII transcripts, where muting based
    on them could leave some PII audible. `stray_tags` flags transcripts with clean text but tagged items.
    """
    status, findings = _build_classification_columns(settings.redaction_tag)
    classified = (
        flag_pii(transcripts, settings.redaction_tag)
        .select("*", status)
        .withColumns(findings)
    )
    return classified.drop("parsed", "items", "contains_pii")


@cache
def _build_classification_columns(tag: str) -> tuple[Column, dict[str, Column]]:
    """Build the status and findings columns. Cached because building them is slower than running a small micro-batch."""
    status = (
        F.when(~F.col("parsed"), v.BAD_JSON)
        .when(F.isnull("transcript_text"), v.NO_TRANSCRIPT)
        .when(~F.col("contains_pii"), v.CLEAN)
        .when(documents.has_missing_elements(F.col("items")), v.BAD_ITEMS)
        .otherwise(v.PII)
    )
    findings = {
        "transcript_text": F.when(is_pii(), F.col("transcript_text")),
        "pii_detections": F.when(
            is_pii(), documents.extract_detections(F.col("items"), tag)
        ),
        "stray_tags": (F.col("status") == v.CLEAN)
        & (F.size(documents.find_tagged_items(F.col("items"), tag)) > 0),
    }
    return evaluate_once(status).alias("status"), findings


def lookup_transcripts(
    keys: DataFrame, transcripts: Bucket, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read and classify the file for each row's distinct `transcript_key`. Missing files get status `NOT_FOUND`.

    Only the requested files are parsed, and only their findings are joined.
    """
    files = transcripts.scan(keys, "transcript_key")
    bodies = files.select(
        "transcript_key", F.col("content").cast("string").alias("body")
    )
    joined = keys.join(
        classify(read_transcripts(bodies, verbatim=True), settings),
        "transcript_key",
        "left",
    )
    return joined.withColumn("status", F.coalesce("status", F.lit(v.NOT_FOUND)))


def analysis_report(
    classified: DataFrame, settings: Settings = DEFAULTS, on_demand: bool = False
) -> DataFrame:
    """Add the report columns, using null for fields that do not apply.

    With `on_demand`, the input must include the requested `audio_key`, and `transcript_uri` is built from that key.
    """
    if not on_demand:
        classified = classified.withColumn(
            "audio_key", to_audio_key(F.col("transcript_key"), settings)
        )
    uri_key = F.col("audio_key" if on_demand else "transcript_key")
    message = F.when(is_pii(), v.PII_MESSAGE).when(is_analyzed(), v.CLEAN_MESSAGE)
    return classified.withColumns(
        {
            "message": message.otherwise(v.ANALYSIS_FAILED_MESSAGE),
            "contains_pii": F.when(is_analyzed(), is_pii()),
            "redact_original_audio": F.when(is_pii(), settings.overwrite_original),
            "audio_uri": F.when(
                is_analyzed(), object_uri(settings.audio_bucket, F.col("audio_key"))
            ),
            "transcript_uri": F.when(
                is_analyzed(), object_uri(settings.transcripts_bucket, uri_key)
            ),
        }
    )


def analyze_files(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a report for every file with the transcript suffix, without a shuffle. Supports streaming DataFrames."""
    return analysis_report(
        classify(
            read_transcripts(filter_transcript_files(files, settings), verbatim=True),
            settings,
        ),
        settings,
    )


def pii_reports(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return only the reports with status PII. Files without a redaction tag are not parsed."""
    tagged = read_tagged_transcripts(
        filter_transcript_files(files, settings), settings.redaction_tag, verbatim=True
    )
    return analysis_report(classify(tagged, settings).filter(is_pii()), settings)


def requested_reports(
    requests: DataFrame, transcripts: Bucket, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an on-demand report for each distinct `audio_key` in `requests`."""
    audio_keys = requests.select("audio_key").distinct()
    lookup_keys = audio_keys.withColumn(
        "transcript_key", to_transcript_key(F.col("audio_key"), settings)
    )
    return analysis_report(
        lookup_transcripts(lookup_keys, transcripts, settings), settings, on_demand=True
    )


def analysis_errors(reports: DataFrame, *id_cols: str) -> DataFrame:
    """Return quarantine rows for failed reports, with `id_cols`, keys, `message` and `reason` but no transcript text."""
    failed = reports.filter(~is_analyzed())
    return failed.select(
        *id_cols,
        "transcript_key",
        "audio_key",
        "message",
        F.col("status").alias("reason"),
    )


def reports_needing_review(reports: DataFrame, *id_cols: str) -> DataFrame:
    """Return review rows for clean reports that have tagged items, since nothing is muted or sent for them."""
    return reports.filter("stray_tags").select(
        *id_cols, "transcript_key", "audio_key", F.lit(v.ITEMS_ONLY).alias("reason")
    )


def report_document(*extra_fields: Column) -> Column:
    """Build the report struct with the field names and order that downstream consumers expect."""
    return F.struct(
        "message",
        F.col("contains_pii").alias("containsPII"),
        F.col("redact_original_audio").alias("redactOriginalAudio"),
        F.col("audio_uri").alias("audioUri"),
        F.col("transcript_uri").alias("transcriptUri"),
        F.col("transcript_text").alias("transcriptText"),
        F.col("pii_detections").alias("piiDetections"),
        *extra_fields,
        F.when(~is_analyzed(), F.struct(F.col("status").alias("code"))).alias("error"),
    )


def with_mute_timestamps(reports: DataFrame) -> DataFrame:
    """Add `mute_time_stamps` with the raw detection timestamps, without sorting, merging or validating them."""
    timestamps = F.transform(
        "pii_detections", lambda detection: detection.dropFields("type", "redactions")
    )
    return reports.withColumn("mute_time_stamps", timestamps)


def redaction_requests(
    reports: DataFrame, settings: Settings = DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one mute request per PII report, or no rows if audio redaction is disabled."""
    reports_to_redact = with_mute_timestamps(
        reports.filter(is_pii() & F.lit(settings.redact_audio))
    )
    return reports_to_redact.select(
        "transcript_key", "audio_key", "mute_time_stamps", *keep
    )
