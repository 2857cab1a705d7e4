"""Transcribe and mute recordings too large for a single row or a worker's memory, such as multi-day recordings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.audio.recognizers import Recognizer
from callveil.objects import ObjectFolder
from callveil.operators.files import mark_superseded, mute_files
from callveil.operators.transcription import RECOGNITION_SCHEMA
from callveil.operators.windows import (
    DEFAULT_WINDOW_SETTINGS,
    WindowSettings,
    intervals_to_mute,
    assign_word_positions,
    plan_windows,
    recognize_windows,
    stitch_windows,
)
from callveil.plans.muting import (
    manifest_rows,
    manifest_table,
    remove_stale_manifest_entries,
)
from callveil.rules import Rule
from callveil.scale.joins import attach
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs


def mute_long_recordings(
    files: DataFrame, intervals: DataFrame, folder: ObjectFolder, outputs: Outputs
) -> DataFrame:
    """Write one copy of each `audio_key` in `folder` to `outputs.muted_audio`, with all of its `intervals` muted.

    Returns the `mute_files` results, which are also upserted into `mute_outcomes`. Written copies are recorded in
    `manifest`, and failures in `mute_quarantine`. Originals are not modified. Each copy is written atomically and
    depends only on its original and intervals, so an interrupted run is safe to retry. If a file fails, any previous
    copy is removed from the manifest and listed in `withdrawals`.
    """
    muted = mute_files(files, intervals, folder, outputs.muted_audio)
    outcomes = outputs.keyed_table("mute_outcomes", "audio_key").upsert(muted)
    status = F.col("status")
    written = manifest_rows(
        outcomes.filter(status == v.MUTED), outputs.muted_audio, "audio_key"
    )
    failed = outcomes.filter(~status.isin(v.MUTED, v.NO_INTERVALS)).select(
        "audio_key", status.alias("reason")
    )
    run_concurrently(
        outputs.spark,
        lambda: manifest_table(outputs).upsert(written),
        lambda: outputs.table("mute_quarantine").append_new(failed, failed.columns),
    )
    remove_stale_manifest_entries(failed.filter(F.isnotnull("audio_key")), outputs)
    return outcomes


def transcribe_long_recordings(
    files: DataFrame,
    folder: ObjectFolder,
    recognizer: Recognizer,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    windows: WindowSettings = DEFAULT_WINDOW_SETTINGS,
) -> DataFrame:
    """Transcribe each `audio_key` in `folder` in windows, and return the `words` table of timestamped words.

    `transcriptions` gets one row per key: its `status`, `windows`, `failed_windows`, first `error`, `word_count` and
    file version. A file with a failed window gets status `ERROR` and no words, since a partial transcript could be
    mistaken for a complete one. Unredacted results are stored in `recognized`, so a rerun processes only failed
    windows and those of new or overwritten files.
    """
    stitched, _ = _transcribe(files, folder, recognizer, outputs, settings, windows)
    return outputs.table("words").refresh(assign_word_positions(stitched))


def protect_long_recordings(
    files: DataFrame,
    folder: ObjectFolder,
    recognizer: Recognizer,
    rules: Sequence[Rule],
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    windows: WindowSettings = DEFAULT_WINDOW_SETTINGS,
) -> DataFrame:
    """Transcribe each file as in `transcribe_long_recordings`, and write a copy with all rule matches muted.

    No step loads a full recording or transcript into memory. Returns the `outcomes` table: each key's `outcome`
    (`CLEAN`, `ERROR` or its mute status), `error`, `output_key` and `muted_frames`. A file that is not fully transcribed
    gets no copy, and one overwritten during the run is marked `SUPERSEDED`. If a file's outcome is not `MUTED`, any
    existing copy is removed from the manifest and listed in `withdrawals`.
    """
    if settings.overwrite_original or not settings.redact_audio:
        raise ValueError(
            "this job writes muted copies; it needs redact_audio without overwrite_original"
        )
    stitched, transcriptions = _transcribe(
        files, folder, recognizer, outputs, settings, windows
    )
    intervals = materialize(intervals_to_mute(stitched, rules, settings))
    muted = mute_long_recordings(
        intervals.select("audio_key").distinct(), intervals, folder, outputs
    )
    results = muted.select(
        "audio_key", F.col("status").alias("mute_status"), "output_key", "muted_frames"
    )
    outcome = (
        F.when(F.isnotnull("error"), v.ERROR)
        .when(F.col("superseded"), v.SUPERSEDED)
        .otherwise(F.coalesce("mute_status", F.lit(v.CLEAN)))
    )
    copy_columns = (
        F.when(outcome == v.MUTED, F.col(name)).alias(name)
        for name in ("output_key", "muted_frames")
    )
    joined = mark_superseded(transcriptions, folder).join(results, "audio_key", "left")
    outcomes = outputs.table("outcomes").refresh(
        joined.select("audio_key", outcome.alias("outcome"), "error", *copy_columns)
    )
    remove_stale_manifest_entries(outcomes.filter(F.col("outcome") != v.MUTED), outputs)
    return outcomes


def _transcribe(
    files: DataFrame,
    folder: ObjectFolder,
    recognizer: Recognizer,
    outputs: Outputs,
    settings: Settings,
    windows: WindowSettings,
) -> tuple[DataFrame, DataFrame]:
    """Transcribe pending windows. Return the stitched windows of fully transcribed files and the `transcriptions` table."""
    planned = materialize(plan_windows(files, folder, windows, settings))
    table = outputs.keyed_table("recognized", "window_id")
    schema = f"window_id string, {RECOGNITION_SCHEMA}"
    pending = planned.join(
        table.read(schema).filter(F.isnull("error")), "window_id", "left_anti"
    )
    table.upsert(recognize_windows(pending, folder, recognizer, windows))
    recognized = planned.join(
        table.read(schema).withColumnRenamed("error", "failure"), "window_id", "left"
    )
    recognized = recognized.withColumn("error", F.coalesce("error", "failure")).drop(
        "failure"
    )
    stitched = materialize(stitch_windows(recognized, windows))
    failure_count = F.count("error")
    summary = stitched.groupBy("audio_key").agg(
        F.when(failure_count == 0, v.TRANSCRIBED).otherwise(v.ERROR).alias("status"),
        F.count("*").alias("windows"),
        failure_count.alias("failed_windows"),
        F.min_by("error", F.when(F.isnotnull("error"), F.col("window"))).alias("error"),
        F.when(failure_count == 0, F.sum(F.size("words"))).alias("word_count"),
        *(F.max(name).alias(name) for name in ("size_bytes", "modified_ns")),
    )
    transcriptions = outputs.table("transcriptions").refresh(summary)
    completed_keys = transcriptions.filter(F.isnull("error")).select("audio_key")
    return (
        attach(stitched, completed_keys, "audio_key", ["window"], "inner"),
        transcriptions,
    )
