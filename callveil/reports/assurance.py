"""Checks that PII has been removed from muted audio and redacted transcripts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.audio.wav import NotPlayable, Wav
from callveil.functions.arrays import group_by_field, evaluate_once
from callveil.functions.documents import extract_detections
from callveil.functions.keys import to_audio_key, copy_key_of
from callveil.functions.spans import find_spans
from callveil.functions.times import valid_intervals
from callveil.operators.muting import recording_durations
from callveil.operators.transcripts import (
    key_by_recording,
    flag_pii,
    filter_with_text,
    read_tagged_transcripts,
    read_texts,
    read_transcripts,
)
from callveil.rules import Rule
from callveil.scale.tasks import add_computed_columns
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket
from callveil.vocabulary import ITEMS_ONLY, OK, TEXT_ONLY

_AUDIO_METRICS_SCHEMA = "layout array<bigint>, due bigint, audible bigint, rest string"


def copies_to_verify(
    recordings: Bucket, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return keys that have a transcript and a muted copy, with their valid `intervals` and `untimed` detection count."""
    detections = evaluate_once(
        extract_detections(F.col("items"), settings.redaction_tag)
    ).alias("detections")
    with_detections = read_transcripts(key_by_recording(files, settings)).select(
        "audio_key", "modified_at", detections
    )
    with_intervals = with_detections.withColumn(
        "intervals", valid_intervals(F.col("detections"))
    ).withColumns(
        {
            "untimed": F.size("detections") - F.size("intervals"),
            "copy_key": copy_key_of(F.col("audio_key")),
        }
    )
    with_stored_flag = recordings.mark_stored(
        materialize(with_intervals.drop("detections")), "copy_key"
    )
    return materialize(with_stored_flag.filter("stored").drop("stored"))


def evaluate_copies(candidates: DataFrame, recordings: Bucket) -> DataFrame:
    """Return a `verdict` for each row from `copies_to_verify` whose original exists.

    `differs` indicates whether the copy differs from the original outside the mute intervals. Originals and copies
    are reduced to counts and a digest in the task that reads them, so no audio is shuffled.
    """
    lookup_keys = candidates.select(
        "audio_key",
        "intervals",
        F.explode(F.array("audio_key", "copy_key")).alias("key"),
    )
    inputs = ["content", "intervals"]
    metrics = add_computed_columns(
        recordings.fetch(lookup_keys, "key"),
        _measure_audio,
        inputs,
        _AUDIO_METRICS_SCHEMA,
        drop=inputs,
    )
    is_copy = F.col("key") != F.col("audio_key")
    metrics_struct = F.struct("layout", "due", "audible", "rest")
    pairs = metrics.groupBy("audio_key").agg(
        F.max(F.when(~is_copy, metrics_struct)).alias("original"),
        F.max(F.when(is_copy, metrics_struct)).alias("copy"),
    )
    skip_reason = (
        F.when(F.isnull("original.layout") | F.isnull("copy.layout"), "UNREADABLE")
        .when(F.col("original.layout") != F.col("copy.layout"), "FORMAT_CHANGED")
        .when(F.isnull("copy.due"), "UNVERIFIABLE")
    )
    return pairs.filter(F.isnotnull("original")).select(
        "audio_key",
        skip_reason.when(F.col("copy.audible") > 0, "LEAK")
        .otherwise(OK)
        .alias("verdict"),
        *(
            F.when(skip_reason.isNull(), F.col(f"copy.{name}")).alias(f"{name}_frames")
            for name in ("due", "audible")
        ),
        F.when(
            skip_reason.isNull(), F.col("original.rest") != F.col("copy.rest")
        ).alias("differs"),
    )


def verify_muted_copies(
    recordings: Bucket, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Verify from the audio samples that each muted copy is silent wherever its transcript has a detection.

    `extra_frames` counts frames changed outside the mute intervals. Only copies with such changes need to be
    joined with the audio of their originals.
    """
    candidates = copies_to_verify(recordings, files, settings)
    verdicts = materialize(evaluate_copies(candidates, recordings))
    changed = materialize(
        candidates.join(verdicts.filter("differs"), "audio_key", "left_semi")
    )
    originals = recordings.fetch(changed.select("audio_key", "intervals"), "audio_key")
    copies = recordings.fetch(
        changed.select("audio_key", "copy_key"), "copy_key"
    ).withColumnRenamed("content", "copy")
    inputs = ["content", "copy", "intervals"]
    pairs = originals.join(copies.drop("copy_key").hint("merge"), "audio_key")
    extra_counts = add_computed_columns(
        pairs, _count_extra_frames, inputs, "extra bigint", drop=inputs
    )
    extra_frames = F.when(F.isnotnull("differs"), F.zeroifnull("extra"))
    return (
        verdicts.join(extra_counts, "audio_key", "left")
        .withColumn("extra_frames", extra_frames)
        .drop("differs", "extra")
    )


def _measure_audio(content: bytes, intervals: list[dict]) -> dict:
    try:
        wav = Wav.parse(content)
    except NotPlayable:
        return {}
    if not intervals:
        return {"layout": wav.layout}
    mute_mask = wav.covered(intervals)
    masked_digest = wav.silenced(mute_mask).sample_digest()
    return {
        "layout": wav.layout,
        "due": mute_mask.sum(),
        "audible": (mute_mask & wav.audible()).sum(),
        "rest": masked_digest,
    }


def _count_extra_frames(
    original_content: bytes, copy_content: bytes, intervals: list[dict]
) -> dict:
    original = Wav.parse(original_content)
    copy = Wav.parse(copy_content)
    return {
        "extra": (
            ~copy.covered(intervals) & (original.frames != copy.frames).any(axis=1)
        ).sum()
    }


def consistency_findings(
    files: DataFrame, recordings: Bucket, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per transcript and failed text, tag or timing consistency check, omitting the transcript text."""

    def is_untyped(detection: Column) -> Column:
        return (
            F.zeroifnull(F.array_size(F.array_compact(detection["redactions"]["type"])))
            == 0
        )

    tag = settings.redaction_tag
    parsed = filter_with_text(read_tagged_transcripts(files, tag))
    with_detections = parsed.select(
        "transcript_key",
        "transcript_text",
        evaluate_once(extract_detections(F.col("items"), tag)).alias("found"),
    )
    text_without_tags = F.replace("transcript_text", F.lit(tag))
    stats = materialize(
        with_detections.withColumn("intervals", valid_intervals(F.col("found"))).select(
            "transcript_key",
            to_audio_key(F.col("transcript_key"), settings).alias("audio_key"),
            ((F.length("transcript_text") - F.length(text_without_tags)) / len(tag))
            .cast("int")
            .alias("text_tags"),
            F.size("found").alias("detections"),
            F.size("intervals").alias("timed"),
            F.exists("found", is_untyped).alias("untyped"),
            F.array_max("intervals.last").alias("last_ms"),
        )
    )
    timed_keys = stats.filter(F.col("timed") > 0).select("transcript_key", "audio_key")
    durations = recording_durations(recordings.fetch(timed_keys, "audio_key")).drop(
        "audio_key"
    )
    tag_count = F.col("text_tags")
    detection_count = F.col("detections")
    checks = {
        TEXT_ONLY: (tag_count > 0) & (detection_count == 0),
        ITEMS_ONLY: (tag_count == 0) & (detection_count > 0),
        "COUNT_DIFFERS": (tag_count > 0)
        & (detection_count > 0)
        & (tag_count != detection_count),
        "BAD_TIMES": F.col("timed") < detection_count,
        "UNTYPED": F.col("untyped"),
        "PAST_END": F.col("last_ms") > F.col("duration_ms"),
    }
    findings = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    with_durations = stats.join(durations, "transcript_key", "left")
    return with_durations.select(
        "transcript_key",
        F.explode(findings).alias("finding"),
        tag_count,
        detection_count,
    )


def residual_pii(
    files: DataFrame, rules: Sequence[Rule], settings: Settings = DEFAULTS
) -> DataFrame:
    """Report PII that remains in redacted transcripts, by file and entity type.

    `reported_clean` flags the worst case: the call had no redaction tags, so it triggered neither muting nor alerts.
    """
    spans_by_type = group_by_field(
        find_spans(F.col("transcript_text"), rules), "entity_type"
    )
    texts = flag_pii(read_texts(files), settings.redaction_tag)
    return texts.select(
        "transcript_key", "contains_pii", F.explode(spans_by_type).alias("spans")
    ).select(
        "transcript_key",
        F.col("spans")[0]["entity_type"].alias("entity_type"),
        F.size("spans").alias("leaks"),
        F.array_min("spans.first").alias("first_start"),
        (~F.col("contains_pii")).alias("reported_clean"),
    )
