"""Inspect and mute recordings referenced by key. Tasks stream the files, so recordings can be of any length."""

from collections import deque
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.audio.blocks import (
    Layout,
    MutedBlockStream,
    compute_sha256,
    to_sorted_intervals,
)
from callveil.audio.wav import NotPlayable
from callveil.functions.keys import copy_key_of
from callveil.objects import OPEN_ERRORS, ObjectFolder, InvalidKeyError
from callveil.scale.tasks import (
    repartition_across_cluster,
    add_computed_columns,
    map_groups,
)

_LINEAGE_SCHEMA = (
    "muted_frames bigint, pcm_sha256 string, source_sha256 string, output_sha256 string"
)
_MUTED_FILE_SCHEMA = f"""
    audio_key string, status string, sample_rate int, channels int, bits int, frames bigint, intervals bigint,
    output_key string, {_LINEAGE_SCHEMA}"""


class _ConcurrentModificationError(Exception):
    """Raised when a file changes while its muted version is being written."""


def inspect_files(listing: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Add each file's `sha256` and `status` (as in `probe_recordings`) to the output of `list_files`.

    The status is `UNREADABLE` if the file cannot be opened, or `SUPERSEDED` if it has changed since it was listed.
    """

    def inspect_file(key: str, size_bytes: int, modified_ns: int) -> dict:
        try:
            with folder.open(key) as file:
                result = {"sha256": compute_sha256(file), "status": v.OK}
                Layout.read(file)
        except NotPlayable as error:
            result["status"] = str(error)
        except OPEN_ERRORS:
            return {"status": v.UNREADABLE}
        return (
            result
            if folder.stat(key) == (key, size_bytes, modified_ns)
            else {"status": v.SUPERSEDED}
        )

    return add_computed_columns(
        listing,
        inspect_file,
        ["key", "size_bytes", "modified_ns"],
        "sha256 string, status string",
    )


def mark_superseded(versions: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Add `superseded`: true if the file at `audio_key` no longer matches the row's `size_bytes` and `modified_ns`."""

    def check_version(*version: str | int) -> dict:
        return {"superseded": folder.stat(version[0]) != version}

    version_cols = ["audio_key", "size_bytes", "modified_ns"]
    return add_computed_columns(
        repartition_across_cluster(versions, "audio_key"),
        check_version,
        version_cols,
        "superseded boolean",
    )


def mute_files(
    files: DataFrame, intervals: DataFrame, source: ObjectFolder, target: ObjectFolder
) -> DataFrame:
    """Write a copy of each recording with its `intervals` (`start_ms` to `end_ms`, inclusive) muted.

    Returns one row per `audio_key` in either input, with its `status`, format and number of `intervals`. `MUTED` rows
    also have the mute result and the source and output digests. The copy's samples are read back and verified. No copy
    is written for a file with no intervals, or with a null, negative or reversed interval.

    Intervals with the same start are merged before the shuffle, then streamed to the file's task in sorted order.
    Copies are written as a side effect of evaluation, so persist the result instead of recomputing it.
    """
    valid_start = F.when(
        F.col("start_ms").between(0, F.col("end_ms")), F.col("start_ms")
    )
    interval_rows = intervals.select(
        "audio_key", valid_start.alias("start_ms"), "end_ms", F.lit(1).alias("n")
    )
    all_rows = interval_rows.unionByName(
        files.select("audio_key", F.lit(0).alias("n")), allowMissingColumns=True
    )
    merged = all_rows.groupBy("audio_key", "start_ms").agg(
        F.max("end_ms").alias("end_ms"), F.sum("n").alias("n")
    )
    sorted_intervals = repartition_across_cluster(
        merged, "audio_key"
    ).sortWithinPartitions("audio_key", "start_ms")
    mute_inputs = sorted_intervals.withColumn(
        "output_key", copy_key_of(F.col("audio_key"))
    )

    def mute_recording(rows: Iterator[dict]) -> Iterator[dict]:
        # The row with a null start sorts first and holds the count of invalid intervals.
        first_row = next(rows)
        result = {"audio_key": first_row["audio_key"], "intervals": 0}

        def iter_valid_intervals() -> Iterator[tuple[int, int]]:
            for row in chain([first_row], rows):
                result["intervals"] += row["n"]
                if row["start_ms"] is not None:
                    yield row["start_ms"], row["end_ms"]

        valid_intervals = iter_valid_intervals()
        if first_row["start_ms"] is None and first_row["n"]:
            result["status"] = v.BAD_INTERVAL
        else:
            result |= _mute_file(
                source,
                first_row["audio_key"],
                valid_intervals,
                target,
                first_row["output_key"],
            )
        deque(valid_intervals, maxlen=0)
        yield result

    return map_groups(mute_inputs, "audio_key", mute_recording, _MUTED_FILE_SCHEMA)


def _mute_file(
    source: ObjectFolder,
    key: str | None,
    intervals: Iterator[tuple[int, int]],
    target: ObjectFolder,
    output_key: str,
) -> dict:
    if key is None or not source.exists(key):
        return {"status": v.NOT_FOUND}
    with source.open(key) as file:
        first_interval = next(intervals, None)
        try:
            muted_stream = MutedBlockStream(file, chain([first_interval], intervals))
        except NotPlayable:
            return {"status": v.UNSUPPORTED_FORMAT}
        layout = muted_stream.layout
        metadata = {
            "sample_rate": layout.rate,
            "channels": layout.channels,
            "bits": layout.bits,
            "frames": layout.frames,
        }
        if first_interval is None:
            return {**metadata, "status": v.NO_INTERVALS, "muted_frames": 0}
        try:
            target.write(output_key, muted_stream)
        except InvalidKeyError:
            return {**metadata, "status": v.REFUSED_KEY}
    with target.open(output_key) as output_file:
        if (
            compute_sha256(output_file, Layout.read(output_file).samples)
            != muted_stream.result["pcm_sha256"]
        ):
            raise OSError(f"{output_key} does not hold the samples that were written")
    return {
        **metadata,
        **muted_stream.result,
        "status": v.MUTED,
        "output_key": output_key,
    }


def plan_rewrites(requests: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Do a dry run of muting the `intervals` in the file at each `audio_key`.

    Adds the mute result and the source and output digests, which are null if the file no longer matches `sha256`.
    """

    def plan_rewrite(key: str, sha256: str, intervals: list[dict]) -> dict:
        try:
            with folder.open(key) as file:
                result = MutedBlockStream(
                    file, to_sorted_intervals(intervals)
                ).rehearse()
        except (NotPlayable, *OPEN_ERRORS):
            return {}
        return result if result["source_sha256"] == sha256 else {}

    return add_computed_columns(
        repartition_across_cluster(requests, "audio_key"),
        plan_rewrite,
        ["audio_key", "sha256", "intervals"],
        _LINEAGE_SCHEMA,
    )


def apply_rewrites(plans: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Write each planned file to its `output_key`, and add its `status` and modification time (`written_ns`).

    An existing file is overwritten only if its modification time equals `replaces_ns`. Any other version is left in
    place, and is treated as the output of an earlier attempt if it has the planned digest. Otherwise the status is
    `SUPERSEDED` (a new upload replaced the recording) or `KEY_TAKEN` (another file exists at the copy's key). This
    makes the operation idempotent, even though it may overwrite its own input.
    """

    def rewrite_file(
        key: str,
        intervals: list[dict],
        output_key: str,
        digest: str | None,
        replaces_ns: int | None,
    ) -> dict:
        initial_stat = folder.stat(output_key)

        def verify_stream(muted_stream: MutedBlockStream) -> Iterator[memoryview]:
            yield from muted_stream
            if (
                muted_stream.result["output_sha256"] != digest
                or folder.stat(output_key) != initial_stat
            ):
                raise _ConcurrentModificationError

        try:
            if initial_stat and initial_stat.modified_ns != replaces_ns:
                with folder.open(output_key) as file:
                    if compute_sha256(file) != digest:
                        return {
                            "status": v.SUPERSEDED if output_key == key else v.KEY_TAKEN
                        }
            else:
                with folder.open(key) as file:
                    folder.write(
                        output_key,
                        verify_stream(
                            MutedBlockStream(file, to_sorted_intervals(intervals))
                        ),
                    )
        except InvalidKeyError:
            return {"status": v.REFUSED_KEY}
        except (_ConcurrentModificationError, NotPlayable, FileNotFoundError):
            return {"status": v.SUPERSEDED}
        final_stat = folder.stat(output_key)
        return (
            {"status": v.MUTED, "written_ns": final_stat.modified_ns}
            if final_stat
            else {"status": v.SUPERSEDED}
        )

    input_cols = [
        "audio_key",
        "intervals",
        "output_key",
        "output_sha256",
        "replaces_ns",
    ]
    result_schema = "status string, written_ns bigint"
    return add_computed_columns(
        repartition_across_cluster(plans, "audio_key"),
        rewrite_file,
        input_cols,
        result_schema,
        drop=["intervals", "replaces_ns"],
    )
