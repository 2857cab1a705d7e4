"""Test that block-wise muting matches in-memory muting byte for byte and uses constant memory."""

import hashlib
import struct
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callveil.audio import blocks
from callveil.audio.blocks import Layout, MutedBlockStream
from callveil.audio.wav import NotPlayable, Wav
from callveil.objects import ObjectFolder
from callveil.plans.long_recordings import mute_long_recordings
from callveil.plans.muting import manifest_table
from tests.builders import make_chunk, make_nonsilent_wav, make_wav
from tests.compare import files_in, rows

INTERVAL_SCHEMA = "audio_key string, start_ms bigint, end_ms bigint"
INTERVAL_STRATEGY = st.lists(st.integers(0, 400), min_size=2, max_size=2).map(sorted)


def mute_in_memory(content: bytes, intervals) -> Wav:
    wav = Wav.parse(content)
    return wav.silenced(
        wav.covered({"first": first, "last": last} for first, last in intervals)
    )


def rf64_header(sample_bytes: int) -> bytes:
    """Build an RF64 header for 8 kHz, 16-bit audio."""
    ds64_chunk = make_chunk(
        b"ds64", struct.pack("<QQQI", sample_bytes + 72, sample_bytes, 0, 0)
    )
    unknown_size = b"\xff" * 4
    return (
        b"RF64"
        + unknown_size
        + b"WAVE"
        + ds64_chunk
        + make_wav([], rate=8000)[12:-4]
        + unknown_size
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(-100, 100), max_size=90),
    st.sampled_from([(200, 8, 1), (441, 16, 2), (250, 24, 3), (1000, 32, 1)]),
    st.lists(INTERVAL_STRATEGY, max_size=6).map(sorted),
    st.integers(1, 70),
)
def test_streamed_muting_matches_in_memory_for_any_block_size(
    samples, layout, intervals, block_bytes
):
    content = make_wav(
        samples,
        *layout,
        before=make_chunk(b"LIST", b"odd"),
        after=make_chunk(b"note", b"data"),
    )
    expected = mute_in_memory(content, intervals)
    stream = MutedBlockStream(pa.BufferReader(content), intervals)
    with patch.object(blocks, "BLOCK_BYTES", block_bytes):
        assert b"".join(stream) == expected.content
    assert stream.result == {
        "muted_frames": expected.covered(
            {"first": first, "last": last} for first, last in intervals
        ).sum(),
        "pcm_sha256": expected.sample_digest(),
        "source_sha256": hashlib.sha256(content).hexdigest(),
        "output_sha256": hashlib.sha256(expected.content).hexdigest(),
    }


@settings(deadline=None, max_examples=500)
@given(st.integers(0, 70), st.integers(0, 60), st.binary(max_size=2))
def test_header_validation_matches_in_memory_parser(length, offset, noise):
    def try_parse(parse):
        try:
            parsed = parse()
        except NotPlayable as exc:
            return str(exc)
        return (
            parsed.rate,
            parsed.channels,
            parsed.bits,
            parsed.samples.start,
            parsed.samples.stop,
        )

    # Intentionally corrupt the file by overwriting bytes and truncating it.
    valid_wav = make_wav([1, 2, 3], before=make_chunk(b"LIST", b"odd"))
    content = (valid_wav[:offset] + noise + valid_wav[offset + len(noise) :])[:length]
    assert try_parse(lambda: Layout.read(pa.BufferReader(content))) == try_parse(
        lambda: Wav.parse(content)
    )


def test_reads_size_from_rf64_header_for_files_over_4_gib(tmp_path):
    header, size = rf64_header(5 << 30), 5 << 30
    with open(tmp_path / "days.wav", "wb") as sparse_file:
        sparse_file.write(header)
        sparse_file.truncate(len(header) + size)
    with ObjectFolder(str(tmp_path)).open("days.wav") as file:
        assert Layout.read(file) == Layout(
            8000, 1, 16, range(len(header), len(header) + size)
        )


def test_peak_memory_is_independent_of_file_size_and_interval_count(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1 << 16)
    folder = ObjectFolder(str(tmp_path))
    peak_bytes = []
    for seconds in (20, 2000):
        header = make_wav([], rate=8000)[:-4] + struct.pack("<I", 16_000 * seconds)
        folder.write("line.wav", [header, *[b"\1" * 16_000] * seconds])
        tracemalloc.start()
        with folder.open("line.wav") as file:
            stream = MutedBlockStream(
                file, ((1000 * second, 1000 * second + 10) for second in range(seconds))
            )
            folder.write("copy.wav", stream)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert stream.result["muted_frames"] == 81 * seconds
    assert peak_bytes[1] < 1.2 * peak_bytes[0] < 1 << 20


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    def yield_block_then_fail():
        yield b"half"
        raise RuntimeError("made-up crash")

    folder = ObjectFolder(str(tmp_path))
    folder.write("a.wav", b"old")
    with pytest.raises(RuntimeError):
        folder.write("a.wav", yield_block_then_fail())
    assert files_in(folder) == {"a.wav": b"old"}


def test_every_file_is_muted_or_reports_a_reason_across_reruns(
    spark, tmp_path, outputs
):
    too_long_key = "x" * 250 + ".wav"
    folder = ObjectFolder(str(tmp_path / "in"))
    originals = {
        key: make_nonsilent_wav(30)
        for key in ("a.wav", "quiet.wav", "reversed.wav", too_long_key)
    } | {"broken.wav": b"?"}
    for key, content in originals.items():
        folder.write(key, content)
    intervals = [
        (start, start + length) for start in range(0, 31_000, 25) for length in (0, 6)
    ] * 2
    error_cases = [
        (key, 0, 5) for key in ("broken.wav", "gone.wav", "reversed.wav", too_long_key)
    ] + [("reversed.wav", 9, 8)]
    intervals_df = spark.createDataFrame(
        error_cases + [("a.wav", *interval) for interval in intervals], INTERVAL_SCHEMA
    )
    files_df = spark.createDataFrame([("a.wav",), ("quiet.wav",)], "audio_key string")
    expected = mute_in_memory(originals["a.wav"], intervals)
    for _ in range(2):
        outcomes = mute_long_recordings(files_df, intervals_df, folder, outputs)
        assert rows(outcomes, "audio_key", "status", "intervals", "muted_frames") == [
            ("a.wav", "MUTED", len(intervals), 2400),
            ("broken.wav", "UNSUPPORTED_FORMAT", 1, None),
            ("gone.wav", "NOT_FOUND", 1, None),
            ("quiet.wav", "NO_INTERVALS", 0, 0),
            ("reversed.wav", "BAD_INTERVAL", 2, None),
            (too_long_key, "REFUSED_KEY", 1, None),
        ]
        assert (
            files_in(outputs.muted_audio) == {"a-redacted.wav": expected.content}
            and files_in(folder) == originals
        )
    digests = tuple(
        hashlib.sha256(content).hexdigest()
        for content in (originals["a.wav"], expected.content)
    )
    assert rows(manifest_table(outputs).read(), "source_sha256", "output_sha256") == [
        digests
    ]
    assert outputs.table("mute_quarantine").read().count() == 4

    folder.write("a.wav", b"overwritten")
    mute_long_recordings(files_df, intervals_df, folder, outputs)
    assert manifest_table(outputs).read().isEmpty()
    assert rows(outputs.table("withdrawals").read(), "output_key") == [
        ("a-redacted.wav",)
    ]
