"""Publish an archive of recordings for listeners who must not have access to PII."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.keys import (
    copy_key_of,
    escapes_root,
    is_original,
    to_transcript_key,
)
from callveil.objects import ObjectFolder
from callveil.operators.analysis import classify, is_analyzed
from callveil.operators.muting import recording_durations
from callveil.operators.transcripts import key_by_recording, read_transcripts
from callveil.reports.assurance import (
    consistency_findings,
    copies_to_verify,
    evaluate_copies,
    residual_pii,
)
from callveil.rules import Rule
from callveil.scale.joins import flag_matches
from callveil.scale.tasks import repartition_across_cluster, add_computed_columns
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.files import write_objects
from callveil.sinks.outputs import Outputs
from callveil.sources.buckets import FolderBucket, TableBucket

RELEASED_ORIGINAL = "RELEASED_ORIGINAL"
RELEASED_COPY = "RELEASED_COPY"

# Revokes listener access to the file at the given key. It runs in Spark tasks, possibly more than once.
WithdrawCallback = Callable[[str], object]


class IncompleteWithdrawalError(RuntimeError):
    """Raised when the release folder still contains files that are no longer verified as safe."""


def release_decisions(
    recordings: DataFrame,
    files: DataFrame,
    rules: Sequence[Rule],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each original's `decision` (its first failed check, or which object is safe) and `released_key`.

    A call is released only if its transcript is readable, is consistent internally and with the audio, and has no
    residual PII according to the rules. The call must also be clean or have a copy verified as muted.
    """
    key = F.col("audio_key")
    bucket = TableBucket(recordings, "audio_key", "content")
    originals = recording_durations(
        recordings.filter(is_original(key, settings)).select(key, "content")
    )
    statuses = classify(
        read_transcripts(key_by_recording(files, settings)), settings
    ).select(key, "status")
    verdicts = evaluate_copies(
        copies_to_verify(bucket, files, settings), bucket
    ).select(key, "verdict")
    check_results = originals.join(statuses, "audio_key", "left").join(
        verdicts, "audio_key", "left"
    )
    findings_by_flag = {
        "inconsistent": consistency_findings(files, bucket, settings).filter(
            F.col("finding") != "UNTYPED"
        ),
        "residual": residual_pii(files, rules, settings),
    }
    for flag, findings in findings_by_flag.items():
        flagged_keys = findings.select("transcript_key").distinct()
        check_results = flag_matches(
            check_results, to_transcript_key(key, settings), flagged_keys, flag
        )
    decisions = check_results.withColumn(
        "decision",
        F.when(escapes_root(key), v.BAD_KEY)
        .when(F.isnull("duration_ms"), "UNPLAYABLE")
        .when(F.isnull("status"), "UNTRANSCRIBED")
        .when(~is_analyzed(), "ANALYSIS_ERROR")
        .when(F.col("inconsistent"), "INCONSISTENT")
        .when(F.col("residual"), "RESIDUAL_PII")
        .when(F.col("status") == v.CLEAN, RELEASED_ORIGINAL)
        .when(F.isnull("verdict"), "UNMUTED")
        .when(F.col("verdict") != v.OK, v.FAULTY_COPY)
        .otherwise(RELEASED_COPY),
    )
    decision = F.col("decision")
    released_key = F.when(decision == RELEASED_ORIGINAL, key).when(
        decision == RELEASED_COPY, copy_key_of(key)
    )
    return decisions.select(key, decision, released_key.alias("released_key"))


def release_safe_recordings(
    recordings: DataFrame,
    files: DataFrame,
    rules: Sequence[Rule],
    release_folder: ObjectFolder,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    withdraw: WithdrawCallback | None = None,
) -> DataFrame:
    """Copy safe objects to `release_folder`, and return the `release_decisions` with each file's read-back `sha256`.

    Rebuilds `manifest` (released files) and `review` (withheld calls, with the reason). A previously released file
    that no longer qualifies is removed from the manifest and passed to `withdraw`. This library never deletes files
    itself, so any such file still in the folder afterwards is listed in `withdrawals`, and the job then raises
    `IncompleteWithdrawalError` once all its tables are written.
    """
    decisions = materialize(release_decisions(recordings, files, rules, settings))
    approved = decisions.filter(F.isnotnull("released_key")).drop("decision")
    archive = FolderBucket(release_folder)
    # Record keys before writing their files, so an interrupted run cannot leave untracked files.
    release_history = outputs.table("ever_released")
    release_history.append_new(approved.select("released_key"), ["released_key"])
    _withdraw_stale_files(
        release_history.read().join(approved, "released_key", "left_anti"),
        archive,
        outputs,
        withdraw,
    )

    objects = TableBucket(recordings, "audio_key", "content").fetch(
        approved, "released_key"
    )
    write_objects(objects, release_folder, "released_key", "content", outputs)
    digests = archive.fetch(approved, "released_key").select(
        "audio_key", F.sha2("content", 256).alias("sha256")
    )
    is_refused = F.isnotnull("released_key") & F.isnull("sha256")
    column_updates = {
        "decision": F.when(is_refused, v.REFUSED_KEY).otherwise(F.col("decision")),
        "released_key": F.when(~is_refused, F.col("released_key")),
    }
    result = outputs.table("decisions").refresh(
        decisions.join(digests, "audio_key", "left").withColumns(column_updates)
    )
    withheld = result.filter(F.isnull("released_key")).select(
        "audio_key", F.col("decision").alias("reason")
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.table("manifest").refresh(
            result.filter(F.isnotnull("released_key"))
        ),
        lambda: outputs.table("review").refresh(withheld),
    )
    if remaining := outputs.table("withdrawals").read().count():
        raise IncompleteWithdrawalError(
            f"{remaining} files in {release_folder.root} no longer qualify; see the table withdrawals"
        )
    return result


def _withdraw_stale_files(
    stale_keys: DataFrame,
    archive: FolderBucket,
    outputs: Outputs,
    withdraw: WithdrawCallback | None,
) -> None:
    def withdraw_file(key: str) -> dict:
        if withdraw and archive.folder.exists(key):
            withdraw(key)
        return {"remains": archive.folder.exists(key)}

    results = add_computed_columns(
        repartition_across_cluster(stale_keys, "released_key"),
        withdraw_file,
        ["released_key"],
        "remains boolean",
    )
    outputs.table("withdrawals").refresh(results.filter("remains").drop("remains"))
