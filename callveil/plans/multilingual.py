"""Redact and mute each recording in its job's language, combining the results of all detectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.arrays import or_empty
from callveil.functions.keys import stable_id
from callveil.functions.times import to_utc_ntz, build_mute_time_stamps
from callveil.learning.classifier import Classifier
from callveil.learning.tagger import tag_calls
from callveil.operators.calls import (
    CALL_KEY,
    aggregate_calls,
    aggregate_selected_calls,
    newest_calls,
)
from callveil.operators.detection import spelled_digit_runs
from callveil.operators.multilingual import (
    SPAN_COLUMNS,
    call_languages,
    detect_in_any_language,
)
from callveil.operators.muting import MUTE_RESULT_COLUMNS
from callveil.operators.redaction import redacted_runs, redacted_documents
from callveil.operators.spoken_numbers import detect_spoken_numbers
from callveil.plans.muting import mute_or_resume, remove_stale_manifest_entries
from callveil.plans.protecting import is_failure
from callveil.plans.transcribing import transcript_table
from callveil.rules import Rule
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.files import withdraw_files, write_transcripts
from callveil.sinks.outputs import Outputs
from callveil.sources.buckets import Bucket


def run_all_detectors(
    spoken_words: DataFrame,
    languages: DataFrame,
    tagger: Classifier | None,
    settings: Settings = DEFAULTS,
    to_tag: DataFrame | None = None,
) -> DataFrame:
    """Return the PII spans found in all calls by `detect_in_any_language` and an optional trained `tagger`.

    The `spoken_numbers` setting adds spans from `detect_spoken_numbers`. `to_tag` limits the tagger to the given calls.
    """
    calls = aggregate_calls(spoken_words).join(languages, list(CALL_KEY))
    calls_to_tag = (
        calls if to_tag is None else calls.join(to_tag, list(CALL_KEY), "left_semi")
    )
    spans = detect_in_any_language(
        calls,
        settings,
        further_spans=tag_calls(calls_to_tag, tagger) if tagger else None,
    )
    if not settings.spoken_numbers:
        return spans
    number_spans = detect_spoken_numbers(calls, settings).withColumn(
        "evidence", F.lit("spoken_number")
    )
    return spans.union(number_spans.select(*SPAN_COLUMNS))


def mute_in_job_language(
    spoken_words: DataFrame,
    requests: DataFrame,
    recordings: Bucket,
    rules: Sequence[Rule],
    tagger: Classifier | None,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Redact and mute each recording's latest call using `rules`, language cues, `tagger` and spelled-code detection.

    Returns one row per key with its call, `language`, redacted `stretches`, `outcome` and mute result, also stored in
    `outcomes`. Writes `transcripts` and the muted copies with their tables. Neither is written for a call in a language
    without rules, since they could be mistaken for safe output; it goes to `review` like every other failure. Rows from
    earlier runs for such a key are removed, and its files are listed in `withdrawals` and `transcript_withdrawals`.
    """
    languages = materialize(call_languages(spoken_words, requests, settings))
    latest_calls = materialize(newest_calls(spoken_words))
    # Names are learned from all calls. The tagger scores each call independently, so it can skip older calls.
    spans = run_all_detectors(
        spoken_words, languages, tagger, settings, to_tag=latest_calls
    )
    redacted = _redact_calls(
        aggregate_selected_calls(spoken_words, latest_calls), spans, rules, settings
    )
    documents = redacted.join(languages, list(CALL_KEY))
    calls = materialize(recordings.mark_stored(materialize(documents), "audio_key"))
    skip_reason = (
        F.when(~F.col("stored"), v.NOT_FOUND)
        .when(~F.col("supported"), v.UNSUPPORTED_LANGUAGE)
        .when(F.size("stretches") == 0, v.CLEAN)
        .when(F.lit(not settings.redact_audio), v.MUTING_OFF)
    )
    mute_requests = calls.filter(skip_reason.isNull()).select(
        stable_id(*map(F.col, (*CALL_KEY, "stretches"))).alias("request_id"),
        to_utc_ntz(F.current_timestamp()).alias("received_at"),
        "audio_key",
        build_mute_time_stamps(
            F.col("stretches.start_ms"), F.col("stretches.end_ms")
        ).alias("mute_time_stamps"),
    )

    def store_transcripts() -> None:
        supported = calls.filter("supported").select(
            "transcript_key", *CALL_KEY, "body"
        )
        table = transcript_table(outputs)
        unsupported = calls.filter(~F.col("supported")).select("transcript_key")
        write_transcripts(table.upsert(supported), outputs)
        withdraw_files(
            table,
            unsupported,
            outputs.files("transcripts"),
            outputs.table("transcript_withdrawals"),
        )

    muted, _ = run_concurrently(
        outputs.spark,
        lambda: mute_or_resume(mute_requests, recordings, outputs),
        store_transcripts,
    )
    call_results = calls.join(
        muted.select("audio_key", "status", *MUTE_RESULT_COLUMNS), "audio_key", "left"
    )
    outcome = F.coalesce(skip_reason, "status").alias("outcome")
    outcomes = outputs.table("outcomes").refresh(
        call_results.select(
            "audio_key",
            "job_id",
            "language",
            "stretches",
            outcome,
            *MUTE_RESULT_COLUMNS
        )
    )
    failures = outcomes.filter(is_failure()).select(
        *CALL_KEY, "language", F.col("outcome").alias("reason")
    )
    outputs.table("review").refresh(failures)
    remove_stale_manifest_entries(outcomes.filter(F.col("outcome") != v.MUTED), outputs)
    return outcomes


def _redact_calls(
    calls: DataFrame, spans: DataFrame, rules: Sequence[Rule], settings: Settings
) -> DataFrame:
    span = F.struct("span_start", "span_end", "entity_type")
    spans_by_call = spans.groupBy(*CALL_KEY).agg(F.collect_set(span).alias("found"))
    spelled_spans = F.transform(
        spelled_digit_runs(),
        lambda digit_run: F.struct(
            F.array_min(digit_run["span_start"]).alias("span_start"),
            F.array_max(digit_run["span_end"]).alias("span_end"),
            F.lit(v.UNKNOWN_TYPE).alias("entity_type"),
        ),
    )
    annotated = calls.join(spans_by_call, list(CALL_KEY), "left").withColumn(
        "pii_spans", F.concat(or_empty(F.col("found")), spelled_spans)
    )
    return redacted_documents(
        annotated, rules, settings, details=[redacted_runs().alias("stretches")]
    )
