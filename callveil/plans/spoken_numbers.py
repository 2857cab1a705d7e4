"""Redact and mute PII in each recording's latest call, including numbers spoken as words."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.keys import stable_id
from callveil.functions.times import to_utc_ntz
from callveil.operators.analysis import (
    classify,
    is_analyzed,
    is_pii,
    redaction_requests,
)
from callveil.operators.calls import aggregate_latest_calls
from callveil.operators.muting import MUTE_RESULT_COLUMNS
from callveil.operators.redaction import number_runs, redacted_documents
from callveil.operators.transcripts import read_transcripts
from callveil.plans.muting import mute_or_resume, remove_stale_manifest_entries
from callveil.plans.protecting import is_failure
from callveil.plans.transcribing import transcript_table
from callveil.rules import Rule
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.files import write_transcripts
from callveil.sinks.outputs import Outputs
from callveil.sources.buckets import Bucket


def mute_spoken_numbers(
    spoken_words: DataFrame,
    recordings: Bucket,
    rules: Sequence[Rule],
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Redact and mute matches of `rules`, parsing e.g. "double four two one" as 4421; other words are left unchanged.

    Returns one row per key with its `number_runs`, `outcome`, `detections` and mute result, also stored in `outcomes`.
    Writes `transcripts`, the muted copies with their tables, and each failure to `review`, without transcript text.
    A rerun keeps copies that are already correct. The `spoken_numbers` setting enables this parsing in other pipelines.
    """
    settings = replace(settings, spoken_numbers=True)
    documents = redacted_documents(
        aggregate_latest_calls(spoken_words), rules, settings, [number_runs()]
    )
    stored = transcript_table(outputs).upsert(documents)
    reports = materialize(
        recordings.mark_stored(
            classify(read_transcripts(stored), settings), "audio_key"
        )
    )
    mute_requests = redaction_requests(reports.filter("stored"), settings).select(
        stable_id(F.col("audio_key"), F.col("mute_time_stamps")).alias("request_id"),
        to_utc_ntz(F.current_timestamp()).alias("received_at"),
        "audio_key",
        "mute_time_stamps",
    )
    muted, _ = run_concurrently(
        outputs.spark,
        lambda: mute_or_resume(mute_requests, recordings, outputs),
        lambda: write_transcripts(stored, outputs),
    )
    outcome = (
        F.when(~F.col("stored"), v.NOT_FOUND)
        .when(is_pii(), F.coalesce("mute_status", F.lit(v.MUTING_OFF)))
        .otherwise(F.col("status"))
    )
    detection_count = F.when(
        F.col("stored") & is_analyzed(), F.zeroifnull(F.array_size("pii_detections"))
    )
    mute_results = muted.select(
        "audio_key", F.col("status").alias("mute_status"), *MUTE_RESULT_COLUMNS
    )
    call_results = reports.join(mute_results, "audio_key", "left").withColumns(
        {"outcome": outcome, "detections": detection_count}
    )
    outcomes = outputs.table("outcomes").refresh(
        call_results.select(
            "audio_key", "number_runs", "outcome", "detections", *MUTE_RESULT_COLUMNS
        )
    )
    outputs.table("review").refresh(
        outcomes.filter(is_failure()).select(
            "audio_key", F.col("outcome").alias("reason")
        )
    )
    remove_stale_manifest_entries(outcomes.filter(F.col("outcome") != v.MUTED), outputs)
    return outcomes
