"""Mute recordings, as copies or in place.

Every job here writes `mute_outcomes` (one row per request), `manifest` (one row per stored file) and
`mute_quarantine` (rejected and failed requests with their reason).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.arrays import closed_range, or_empty
from callveil.functions.keys import copy_key_of, is_original, to_transcript_key
from callveil.functions.times import build_mute_time_stamps
from callveil.objects import ObjectFolder
from callveil.operators.analysis import classify, redaction_requests
from callveil.operators.mute_requests import (
    filter_accepted_requests,
    deduplicate_requests,
    merge_overlapping_intervals,
    requested_intervals,
    validate_mute_requests,
)
from callveil.operators.muting import (
    LINEAGE_COLUMNS,
    MUTE_RESULT_COLUMNS,
    inspect_copies,
    mute_requested_recordings,
    sample_digests,
    read_file_durations,
)
from callveil.operators.transcripts import key_by_recording, read_tagged_transcripts
from callveil.reports.assurance import copies_to_verify, evaluate_copies
from callveil.scale.joins import flag_matches, salted_lookup_join
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.files import withdraw_files
from callveil.sinks.outputs import Outputs
from callveil.sinks.tables import KeyedTable
from callveil.sources.buckets import Bucket, FolderBucket

_REQUEST_COLUMNS = ("request_id", "received_at", "audio_key")


def mute_recordings(
    requests: DataFrame,
    recordings: Bucket,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mute a copy of the original for each request, store it in `outputs.muted_audio`, and return the outcomes.

    Every request is processed, but only the latest one per recording stores its result, so no two tasks write
    the same file. Requests for the same recording are distributed across tasks to avoid skew.
    """
    validated = _mark_latest_for_storage(
        validate_mute_requests(deduplicate_requests(requests)), outputs
    )
    return _mute_copies(validated, recordings, outputs, spread_by=["request_id"])


def mute_backlog(
    recordings: Bucket,
    files: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mute recordings that have PII in their transcript but no muted copy, and return the outcomes.

    Existing files are never overwritten. A file at an output key is valid only if it matches the current original with
    the currently required muting. Otherwise it is quarantined as a `FAULTY_COPY` and removed from the manifest. Valid
    copies that an earlier run added to the manifest are excluded from the returned outcomes.
    """
    requests = materialize(_requests_for_originals(files, settings))
    with_original = (
        recordings.mark_stored(requests, "audio_key").filter("stored").drop("stored")
    )
    with_copy_flag = recordings.mark_stored(
        with_original.withColumn("copy_key", copy_key_of(F.col("audio_key"))),
        "copy_key",
    )
    backlog = with_copy_flag.filter(~F.col("stored")).select(
        *requests.columns, F.size("mute_time_stamps").alias("detections")
    )
    manifest = manifest_table(outputs).read("output_key string, output_sha256 string")
    planned = _plan_resumed_requests(backlog, outputs, replace=False)
    unchanged = planned.select(
        "output_key", F.col("found.sha256").alias("output_sha256")
    ).join(manifest, manifest.columns)
    outcomes = _execute_mute_plan(planned, recordings, outputs)
    remove_stale_manifest_entries(outcomes.filter(F.col("status") != v.MUTED), outputs)
    return outcomes.join(unchanged, "output_key", "left_anti").select(*outcomes.columns)


def mute_or_resume(
    requests: DataFrame, recordings: Bucket, outputs: Outputs
) -> DataFrame:
    """Process one request per recording, and return the outcomes.

    An existing output is kept if it matches the current original with the required muting, and replaced otherwise.
    """
    return _execute_mute_plan(
        _plan_resumed_requests(requests, outputs, replace=True), recordings, outputs
    )


def remove_stale_manifest_entries(unmuted: DataFrame, outputs: Outputs) -> None:
    """Remove the manifest entries for copies of stored `audio_key`s that are no longer muted.

    This library never deletes files, so any file remaining at one of their output keys is listed in `withdrawals`.
    """
    keys = unmuted.select(copy_key_of(F.col("audio_key")).alias("output_key"))
    withdraw_files(
        manifest_table(outputs), keys, outputs.muted_audio, outputs.table("withdrawals")
    )


def manifest_table(outputs: Outputs) -> KeyedTable:
    """Return the manifest table: one row per stored muted file, with digests linking it to its source bytes."""
    return outputs.keyed_table("manifest", "output_key").hashed_by("output_key")


def manifest_rows(
    written: DataFrame, target: ObjectFolder, *id_columns: str
) -> DataFrame:
    """Build the `manifest_table` rows for files written to `target`."""
    constants = F.lit(target.root).alias("folder"), F.lit(v.MUTED_MESSAGE).alias(
        "message"
    )
    return written.select(
        *id_columns, *MUTE_RESULT_COLUMNS, *LINEAGE_COLUMNS, *constants
    )


def repair_muted_copies(
    recordings: Bucket,
    files: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild from its original each copy that leaks PII or cannot be verified, and return one row per recording.

    Mutes the intervals the copy was verified against, regardless of the transcript text. Outcomes include the old
    copy's `verdict` and the number of `untimed` detections. Those cannot be muted, so they go to `review`.
    """
    candidates = copies_to_verify(recordings, files, settings)
    faulty = (
        evaluate_copies(candidates, recordings)
        .filter(F.col("verdict") != v.OK)
        .join(candidates, "audio_key")
    )
    requests = faulty.select(
        to_transcript_key(F.col("audio_key"), settings).alias("request_id"),
        F.col("modified_at").alias("received_at"),
        "audio_key",
        build_mute_time_stamps(F.col("intervals.first"), F.col("intervals.last")).alias(
            "mute_time_stamps"
        ),
        "verdict",
        "untimed",
    )
    outcomes = _mute_copies(
        _mark_all_for_storage(validate_mute_requests(requests)), recordings, outputs
    )
    incomplete = outcomes.filter(F.col("untimed") > 0).select(
        "audio_key", "untimed", F.lit("BAD_TIMES").alias("reason")
    )
    outputs.table("review").refresh(incomplete)
    return outcomes


def mute_recordings_in_place(
    requests: DataFrame, recordings: FolderBucket, outputs: Outputs, settings: Settings
) -> DataFrame:
    """Overwrite each requested recording with its muted version, and return the outcomes.

    This is destructive, so it requires `settings.overwrite_original`. All requests for a recording are applied in
    one rewrite, and `muted_frames` counts the frames in the union of their intervals. Muting is idempotent, so the
    job can be rerun after an interruption.
    """
    if not settings.overwrite_original:
        raise ValueError(
            "muting in place destroys the originals; switch overwrite_original on to allow it"
        )
    check_mutable(recordings, settings)
    return _mute_in_place(
        validate_mute_requests(deduplicate_requests(requests)), recordings, outputs
    )


def describe_stored_objects(
    keys: DataFrame, recordings: Bucket, outcomes: DataFrame
) -> DataFrame:
    """Read back the objects at `keys` after in-place muting; return their request and frame counts and PCM digests."""
    applied = (
        outcomes.filter(F.col("status") == v.MUTED)
        .groupBy("audio_key")
        .agg(
            F.count("*").alias("requests_applied"),
            F.max("muted_frames").alias("muted_frames"),
        )
    )
    stored = sample_digests(recordings.fetch(keys, "audio_key")).join(
        applied, "audio_key", "left"
    )
    count_columns = ["requests_applied", "muted_frames"]
    return stored.fillna(0, count_columns).select(
        "audio_key", *count_columns, "pcm_sha256"
    )


def check_mutable(recordings: Bucket, settings: Settings) -> None:
    """Raise `ValueError` if in-place muting is enabled but the recordings are not in a `FolderBucket`."""
    if (
        settings.redact_audio
        and settings.overwrite_original
        and not isinstance(recordings, FolderBucket)
    ):
        raise ValueError(
            "overwrite_original needs the recordings as files, in a FolderBucket"
        )


def mute_from_reports(
    reports: DataFrame,
    recordings: Bucket,
    outputs: Outputs,
    settings: Settings,
    load: int | None,
) -> DataFrame:
    """Mute the PII in `reports` according to `settings`; return `transcript_key`, `mute_status` and the mute result.

    `reports` must be materialized and have one row per transcript, with its `received_at`.
    """
    validated = validate_mute_requests(_requests_from_reports(reports, settings))
    if settings.redact_audio and settings.overwrite_original:
        outcomes = _mute_in_place(validated, recordings, outputs, load)
    else:
        outcomes = _mute_copies(
            _mark_latest_for_storage(validated, outputs, load),
            recordings,
            outputs,
            load,
        )
    column_mapping = {"request_id": "transcript_key", "status": "mute_status"}
    return outcomes.select(*column_mapping, *MUTE_RESULT_COLUMNS).withColumnsRenamed(
        column_mapping
    )


def _requests_from_reports(reports: DataFrame, settings: Settings) -> DataFrame:
    requests = redaction_requests(reports, settings, keep=("received_at",))
    return requests.withColumnRenamed("transcript_key", "request_id")


def _requests_for_originals(files: DataFrame, settings: Settings) -> DataFrame:
    original_transcripts = key_by_recording(files, settings).filter(
        is_original(F.col("audio_key"), settings)
    )
    reports = classify(
        read_tagged_transcripts(original_transcripts, settings.redaction_tag), settings
    )
    return _requests_from_reports(
        reports.withColumnRenamed("modified_at", "received_at"), settings
    )


def _mark_all_for_storage(validated: DataFrame) -> DataFrame:
    """Set `store` for every request. Assumes at most one request per recording."""
    return validated.withColumn("store", F.lit(True))


def _mark_latest_for_storage(
    validated: DataFrame, outputs: Outputs, load: int | None = None
) -> DataFrame:
    """Set `store` for the latest accepted request of each recording.

    Requests already in the manifest are also compared, so a late-arriving request does not overwrite a newer result.
    """
    candidates = filter_accepted_requests(validated).select(*_REQUEST_COLUMNS)
    if manifest_table(outputs).exists(load):
        affected_keys = candidates.select(
            copy_key_of(F.col("audio_key")).alias("output_key")
        ).distinct()
        previous_entries = manifest_table(outputs).read(
            before=load, among=affected_keys
        )
        candidates = candidates.unionByName(previous_entries.select(*_REQUEST_COLUMNS))
    latest = candidates.groupBy("audio_key").agg(
        F.max(F.struct("received_at", "request_id")).alias("latest")
    )
    latest_ids = latest.select("latest.request_id")
    return flag_matches(validated, F.col("request_id"), latest_ids, "store")


def _plan_output_keys(validated: DataFrame) -> DataFrame:
    return materialize(
        validated.withColumn("output_key", copy_key_of(F.col("audio_key")))
    )


def _plan_resumed_requests(
    requests: DataFrame, outputs: Outputs, replace: bool
) -> DataFrame:
    """Plan one request per recording, with `found` describing any existing file at its output key."""
    planned = _plan_output_keys(_mark_all_for_storage(validate_mute_requests(requests)))
    copies = inspect_copies(
        filter_accepted_requests(planned).select("output_key"), outputs.muted_audio
    )
    return materialize(
        planned.join(copies, "output_key", "left").withColumn("replace", F.lit(replace))
    )


def _mute_copies(
    validated: DataFrame,
    recordings: Bucket,
    outputs: Outputs,
    load: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Apply each accepted request to its own copy of the original, and write those marked `store`."""
    return _execute_mute_plan(
        _plan_output_keys(validated), recordings, outputs, load, spread_by
    )


def _execute_mute_plan(
    planned: DataFrame,
    recordings: Bucket,
    outputs: Outputs,
    load: int | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Execute the accepted requests in the plan, and record an outcome for every request."""
    resume_columns = [name for name in ("found", "replace") if name in planned.columns]
    accepted = filter_accepted_requests(planned).select(
        "request_id", "audio_key", "intervals", "output_key", "store", *resume_columns
    )
    muted = mute_requested_recordings(
        accepted, recordings, outputs.muted_audio, spread_by
    )
    return _record_outcomes(
        planned.drop(*resume_columns).join(muted, "request_id", "left"),
        outputs.muted_audio,
        outputs,
        load,
    )


def _mute_in_place(
    validated: DataFrame,
    recordings: FolderBucket,
    outputs: Outputs,
    load: int | None = None,
) -> DataFrame:
    """Rewrite each recording once, with the intervals of all its accepted requests."""
    validated = materialize(validated)
    latest_id = F.max(F.struct("received_at", "request_id"))["request_id"].alias(
        "latest_id"
    )
    keys = filter_accepted_requests(validated).groupBy("audio_key").agg(latest_id)
    durations = materialize(read_file_durations(keys, recordings.folder))

    # Merge intervals and drop those past the end of the recording before collecting them into one row.
    # This bounds the array size by the duration in milliseconds, regardless of the number of requests.
    merged_intervals = materialize(
        merge_overlapping_intervals(requested_intervals(validated).drop("request_id"))
    )
    intervals = (
        salted_lookup_join(
            merged_intervals, durations, "audio_key", ["stretch_pos"], "inner"
        )
        .filter(F.col("start_ms") <= F.col("duration_ms"))
        .groupBy("audio_key")
        .agg(
            F.collect_list(closed_range(F.col("start_ms"), F.col("end_ms"))).alias(
                "intervals"
            )
        )
    )
    merged_requests = durations.join(intervals, "audio_key", "left").select(
        "audio_key",
        F.struct("audio_key", "latest_id").alias("request_id"),
        or_empty(F.col("intervals")).alias("intervals"),
        F.col("audio_key").alias("output_key"),
        F.lit(True).alias("store"),
    )
    muted = mute_requested_recordings(merged_requests, recordings, recordings.folder)
    results = (
        muted.select("request_id.*", "*")
        .drop("request_id")
        .withColumn("output_key", F.col("audio_key"))
    )
    applied = salted_lookup_join(
        validated.drop("intervals"), results, "audio_key", ["request_id"]
    )
    is_latest = F.col("request_id").eqNullSafe(F.col("latest_id"))
    return _record_outcomes(
        applied.withColumn("store", is_latest).drop("latest_id"),
        recordings.folder,
        outputs,
        load,
    )


def _record_outcomes(
    results: DataFrame, target: ObjectFolder, outputs: Outputs, load: int | None
) -> DataFrame:
    """Resolve each request's final status, upsert the outcomes, and update the manifest and quarantine from them."""
    is_muted = F.col("status") == v.MUTED
    outcomes = (
        results.withColumn(
            "status", F.coalesce("error_code", "status", F.lit(v.NOT_FOUND))
        )
        .withColumns(
            {name: F.when(is_muted, F.col(name)) for name in MUTE_RESULT_COLUMNS}
        )
        .drop("error_code", "intervals")
    )
    stored = outputs.keyed_table("mute_outcomes", "request_id").upsert(outcomes, load)
    manifest_entries = manifest_rows(
        stored.filter(is_muted & F.col("store")), target, *_REQUEST_COLUMNS
    )
    failed = stored.filter(~is_muted).select(
        *_REQUEST_COLUMNS, F.col("status").alias("reason")
    )
    quarantine = outputs.table("mute_quarantine").hashed_by("request_id")
    run_concurrently(
        outputs.spark,
        lambda: manifest_table(outputs).upsert(manifest_entries, load),
        lambda: quarantine.append_new(failed, ["request_id", "reason"], load),
    )
    return stored.drop("store")
