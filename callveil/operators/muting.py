"""Inspect recordings and mute intervals in them.

Audio is passed to Python once per bundle of requests and is never sent back: tasks write their own output files and
return only counts and digests.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.audio.blocks import (
    Layout,
    MutedBlockStream,
    compute_sha256,
    to_sorted_intervals,
)
from callveil.audio.wav import NotPlayable, Wav
from callveil.objects import ObjectFolder, InvalidKeyError
from callveil.scale.joins import collect_salted_groups
from callveil.scale.tasks import repartition_across_cluster, add_computed_columns
from callveil.sources.buckets import Bucket, FolderBucket
from callveil.vocabulary import FAULTY_COPY, MUTED, OK, REFUSED_KEY, UNSUPPORTED_FORMAT

REQUESTS_PER_BUNDLE = 64

MUTE_RESULT_COLUMNS = ("output_key", "muted_frames", "pcm_sha256")
# Whole-file digests of the source recording and of the output derived from it.
LINEAGE_COLUMNS = ("source_sha256", "output_sha256")

_MUTED_SCHEMA = "status string, muted_frames bigint, pcm_sha256 string, source_sha256 string, output_sha256 string"
_EXISTING_COPY_SCHEMA = (
    "found struct<sha256: string, format: array<bigint>, pcm_sha256: string>"
)
_PROBE_SCHEMA = """
    status string, sample_rate int, channels int, bits int,
    frames bigint, duration_ms bigint, silent_frames bigint"""


def probe_recordings(recordings: DataFrame) -> DataFrame:
    """Replace `content` with format, length and silence metrics. `status` is `OK`, `EMPTY`, `NOT_WAV` or `BAD_WAV`."""

    def probe(content: bytes) -> dict:
        try:
            wav = Wav.parse(content)
        except NotPlayable as exc:
            return {"status": str(exc)}
        return {
            "status": OK,
            "sample_rate": wav.rate,
            "channels": wav.channels,
            "bits": wav.bits,
            "frames": len(wav.frames),
            "duration_ms": wav.duration_ms,
            "silent_frames": len(wav.frames) - wav.audible().sum(),
        }

    return add_computed_columns(
        recordings, probe, ["content"], _PROBE_SCHEMA, drop=["content"]
    )


def recording_durations(recordings: DataFrame) -> DataFrame:
    """Replace `content` with `duration_ms` (null if unplayable)."""
    return _measure_recordings(
        recordings,
        "duration_ms",
        "bigint",
        lambda content: Wav.parse(content).duration_ms,
    )


def sample_digests(recordings: DataFrame) -> DataFrame:
    """Replace `content` with `pcm_sha256`, the digest of its samples (null if unplayable)."""
    return _measure_recordings(
        recordings,
        "pcm_sha256",
        "string",
        lambda content: Wav.parse(content).sample_digest(),
    )


def file_digests(recordings: DataFrame) -> DataFrame:
    """Return the size and whole-file SHA-256 of each recording, playable or not."""
    length = F.octet_length("content").cast("bigint")
    return recordings.select(
        "audio_key", length.alias("file_bytes"), F.sha2("content", 256).alias("sha256")
    )


def _measure_recordings(
    recordings: DataFrame, name: str, data_type: str, measure: Callable[[bytes], object]
) -> DataFrame:
    def compute(content: bytes) -> dict:
        try:
            return {name: measure(content)}
        except NotPlayable:
            return {}

    return add_computed_columns(
        recordings, compute, ["content"], f"{name} {data_type}", drop=["content"]
    )


def read_file_durations(keys: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Like `recording_durations`, but read only the file header for each `audio_key`. Missing files are skipped."""

    def read_duration(key: str) -> dict:
        if not folder.exists(key):
            return {"stored": False}
        try:
            with folder.open(key) as file:
                layout = Layout.read(file)
        except NotPlayable:
            return {"stored": True}
        return {"stored": True, "duration_ms": layout.frames * 1000 // layout.rate}

    durations = add_computed_columns(
        repartition_across_cluster(keys, "audio_key"),
        read_duration,
        ["audio_key"],
        "stored boolean, duration_ms bigint",
    )
    return durations.filter("stored").drop("stored")


def attach_audio(
    requests: DataFrame, recordings: Bucket, salt_columns: Sequence[str] = ()
) -> DataFrame:
    """Fetch each requested recording as `content`, with its requests in `members`. Missing recordings are skipped.

    If requests can share a recording, pass `salt_columns` that distinguish them, so hot keys are split across rows.
    """
    bundles, shard_columns = _bundle_requests(requests, salt_columns)
    return recordings.fetch(bundles, "audio_key", shard_columns)


def _bundle_requests(
    requests: DataFrame, salt_columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the requests bundled into `members` arrays, and the columns that distinguish a recording's bundles."""
    if salt_columns:
        return collect_salted_groups(
            requests, "audio_key", salt_columns, REQUESTS_PER_BUNDLE
        ), ["shard"]
    member = F.struct(*(name for name in requests.columns if name != "audio_key"))
    return requests.select("audio_key", F.array(member).alias("members")), []


def mute_requested_recordings(
    requests: DataFrame,
    recordings: Bucket,
    target: ObjectFolder,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Combine `attach_audio` and `mute_audio`. Files are streamed, not loaded into rows, so they can be any size."""
    if not isinstance(recordings, FolderBucket):
        return mute_audio(attach_audio(requests, recordings, salt_columns), target)
    (bundles, shard_columns), folder = (
        _bundle_requests(requests, salt_columns),
        recordings.folder,
    )
    repartitioned = repartition_across_cluster(bundles, "audio_key", *shard_columns)
    return _mute_bundles(
        repartitioned,
        "audio_key",
        lambda key: folder.open(key) if folder.exists(key) else None,
        target,
    )


def mute_audio(bundles: DataFrame, target: ObjectFolder) -> DataFrame:
    """Apply the requests from `attach_audio`: mute their `intervals` and, if `store` is set, write to `output_key`.

    Returns `request_id`, `status`, `muted_frames`, `pcm_sha256` and, for stored files, the `LINEAGE_COLUMNS`. Requests
    with identical intervals in one row are applied once. Nothing is written for an unplayable recording or a key the
    target rejects. Files are written as a side effect of evaluation, so materialize the result to avoid recomputing it.

    A request may include `found`, the `inspect_copies` metadata for its output key. The existing file is kept if its
    format and samples match the expected output. Otherwise it is overwritten if `replace` is set, or reported as
    `FAULTY_COPY` if not.
    """
    return _mute_bundles(bundles, "content", pa.BufferReader, target)


def inspect_copies(keys: DataFrame, folder: ObjectFolder) -> DataFrame:
    """Add `found`, the format and digests of the file at `output_key` (null if missing), for `mute_audio` to verify."""

    def inspect(key: str) -> dict:
        if not folder.exists(key):
            return {}
        with folder.open(key) as file:
            metadata = {"sha256": compute_sha256(file)}
            with suppress(NotPlayable):
                layout = Layout.read(file)
                metadata |= {
                    "format": layout.format,
                    "pcm_sha256": compute_sha256(file, layout.samples),
                }
        return {"found": metadata}

    return add_computed_columns(
        repartition_across_cluster(keys, "output_key"),
        inspect,
        ["output_key"],
        _EXISTING_COPY_SCHEMA,
    )


def _mute_bundles(
    bundles: DataFrame,
    audio_column: str,
    open_audio: Callable[..., pa.NativeFile | None],
    target: ObjectFolder,
) -> DataFrame:
    def mute(recording: bytes | str, members: list[dict]) -> dict:
        if (file := open_audio(recording)) is None:
            return {}
        results = {}
        with file:
            for request in sorted(members, key=lambda member: not member["store"]):
                if (intervals := _stretches(request)) not in results:
                    results[intervals] = _apply_mute_request(file, request, target)
        return {"results": [results[_stretches(request)] for request in members]}

    inputs = [audio_column, "members"]
    muted = add_computed_columns(
        bundles.select(*inputs),
        mute,
        inputs,
        f"results array<struct<{_MUTED_SCHEMA}>>",
        drop=[audio_column],
    )
    return muted.select(F.inline(F.arrays_zip("members", "results"))).select(
        "members.request_id", "results.*"
    )


def _stretches(request: dict) -> tuple[tuple[int, int], ...]:
    return to_sorted_intervals(request["intervals"])


def _apply_mute_request(
    file: pa.NativeFile, request: dict, target: ObjectFolder
) -> dict:
    existing = request.get("found")
    should_store = request["store"]
    skip_write = False
    try:
        stream = MutedBlockStream(file, _stretches(request), whole_files=should_store)
        target.check(request["output_key"])
        if existing or not should_store:
            expected = list(stream.layout.format), stream.rehearse()["pcm_sha256"]
            skip_write = (
                not should_store
                or (existing["format"], existing["pcm_sha256"]) == expected
            )
        if not skip_write:
            if existing and not request["replace"]:
                return {"status": FAULTY_COPY}
            target.write(request["output_key"], stream)
    except NotPlayable:
        return {"status": UNSUPPORTED_FORMAT}
    except InvalidKeyError:
        return {"status": REFUSED_KEY}
    return {
        "status": MUTED,
        **stream.result,
        **({"output_sha256": existing["sha256"]} if existing and skip_write else {}),
    }
