"""Audit stored audio against human PII annotations and identify the pipeline stage that left PII audible."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.audio.wav import NotPlayable, Wav, ms_range_to_frames
from callveil.functions.arrays import bind, evaluate_once
from callveil.functions.keys import copy_key_of
from callveil.functions.times import valid_intervals
from callveil.operators.analysis import is_analyzed, requested_reports
from callveil.operators.calls import CALL_KEY, aggregate_selected_calls, newest_calls
from callveil.scale.tasks import add_computed_columns
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket

NO_AUDIO, SILENT = "NO_AUDIO", "SILENT"


def audible_pii(
    reviews: DataFrame,
    spoken_words: DataFrame,
    recordings: Bucket,
    transcripts: Bucket,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per annotated span in each key's latest call, with its times, `finding` and `audible_frames`.

    Checks the muted copy, falling back to the original. The finding is the first that applies: `NO_AUDIO`;
    `UNCHECKABLE` if the audio is unplayable or the span has no valid times; `SILENT`; `UNANALYZED` without a readable
    transcript; `UNDETECTED` if no detection overlaps the span; `UNMUTED` without a copy; `LEAK`.
    The output contains no transcript text.
    """
    annotated = materialize(
        _annotated_spans(reviews, spoken_words).withColumn(
            "copy_key", copy_key_of(F.col("audio_key"))
        )
    )
    key_to_check = F.when(F.col("stored"), F.col("copy_key")).otherwise(
        F.col("audio_key")
    )
    calls = materialize(
        recordings.mark_stored(annotated, "copy_key").withColumn(
            "heard_key", key_to_check
        )
    )
    audio = recordings.fetch(
        calls.select("audio_key", "heard_key", "spans"), "heard_key"
    )
    input_cols = ["content", "spans"]
    frame_counts = add_computed_columns(
        audio,
        _count_audible_frames,
        input_cols,
        "audible array<bigint>",
        drop=[*input_cols, "heard_key"],
    )
    reports = requested_reports(calls, transcripts, settings).select(
        "audio_key",
        is_analyzed().alias("analyzed"),
        valid_intervals(F.col("pii_detections")).alias("detected"),
    )

    def classify_span(span: Column, index: Column) -> Column:
        frames = F.get("audible", index)
        detected = F.exists(
            "detected",
            lambda interval: (interval["first"] <= span["end_ms"])
            & (span["start_ms"] <= interval["last"]),
        )
        finding = (
            F.when(F.isnull("audible"), NO_AUDIO)
            .when(frames.isNull(), "UNCHECKABLE")
            .when(frames == 0, SILENT)
            .when(~F.col("analyzed"), "UNANALYZED")
            .when(~detected.eqNullSafe(True), "UNDETECTED")
            .when(~F.col("stored"), "UNMUTED")
            .otherwise("LEAK")
        )
        return span.withField("finding", finding).withField("audible_frames", frames)

    joined = calls.join(frame_counts, "audio_key", "left").join(reports, "audio_key")
    return joined.select(*CALL_KEY, F.inline(F.transform("spans", classify_span)))


def _annotated_spans(reviews: DataFrame, spoken_words: DataFrame) -> DataFrame:
    """Return the reviewed latest calls with their distinct, complete `spans` that cover a word, adding span times."""
    annotations = reviews.filter(F.size("pii_spans") > 0).select("job_id", "pii_spans")
    reviewed_calls = materialize(
        newest_calls(spoken_words).join(annotations, "job_id", "left_semi")
    )

    def align_span(span: Column) -> Column:
        def with_times(words: Column) -> Column:
            start = F.array_min(words["start_ms"])
            end = F.array_max(words["end_ms"])
            is_valid = (F.size(words) > 0) & span["entity_type"].isNotNull()
            return F.when(
                is_valid, span.withField("start_ms", start).withField("end_ms", end)
            )

        span_words = F.filter(
            "words",
            lambda word: word["pos"].between(span["first_pos"], span["last_pos"]),
        )
        return bind(span_words, with_times)

    spans = evaluate_once(
        F.array_compact(F.transform(F.array_distinct("pii_spans"), align_span))
    ).alias("spans")
    calls = aggregate_selected_calls(spoken_words, reviewed_calls).join(
        annotations, "job_id"
    )
    return calls.select(*CALL_KEY, spans).filter(F.size("spans") > 0)


def _count_audible_frames(content: bytes, spans: list[dict]) -> dict:
    try:
        wav = Wav.parse(content)
    except NotPlayable:
        return {"audible": []}
    audible_mask = wav.audible()

    def count_in_range(start_ms: int | None, end_ms: int | None) -> int | None:
        if None in (start_ms, end_ms) or start_ms > end_ms:
            return None
        return np.count_nonzero(
            audible_mask[ms_range_to_frames(start_ms, end_ms, wav.rate)]
        )

    return {
        "audible": [count_in_range(span["start_ms"], span["end_ms"]) for span in spans]
    }
