"""Test that muting changes exactly the requested frames, regardless of sample format."""

import io
import wave
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callveil.audio.recognizers import find_sound_bursts
from callveil.audio.wav import NotPlayable, Wav
from callveil.plans.muting import mute_recordings
from tests.builders import at, make_chunk, make_nonsilent_wav, recording_row, make_wav
from tests.compare import files_in, rows

INTERVALS = st.lists(
    st.lists(st.integers(0, 400), min_size=2, max_size=2).map(sorted), max_size=4
)


def mute(content, intervals):
    audio = Wav.parse(content)
    return bytes(
        audio.silenced(
            audio.covered({"first": start, "last": end} for start, end in intervals)
        ).content
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sampled_from([8, 16, 24, 32]),
    st.integers(1, 3),
    st.integers(1, 2000),
    st.integers(0, 99),
    INTERVALS,
)
def test_muting_silences_requested_frames_and_preserves_other_bytes(
    bits, channels, rate, num_frames, intervals
):
    def build_wav(samples):
        return make_wav(
            samples,
            rate,
            bits,
            channels,
            before=make_chunk(b"LIST", b"odd"),
            after=make_chunk(b"note", b"end"),
        )

    samples = [i % 100 + 1 for i in range(num_frames * channels)]
    mute_mask = [
        any(start <= Fraction(1000 * frame, rate) <= end for start, end in intervals)
        for frame in range(num_frames)
    ]
    muted = mute(build_wav(samples), intervals)
    assert muted == build_wav(
        [0 if mute_mask[i // channels] else sample for i, sample in enumerate(samples)]
    )
    assert mute(muted, reversed(intervals)) == muted
    with wave.open(io.BytesIO(muted)) as reader:
        assert reader.getparams()[:4] == (channels, bits // 8, rate, num_frames)


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 60), st.binary(max_size=6), st.integers(0, 80))
def test_corrupted_file_parses_or_raises_not_playable(offset, noise, length):
    valid_wav = make_wav(range(12))
    try:
        audio = Wav.parse(
            (valid_wav[:offset] + noise + valid_wav[offset + len(noise) :])[:length]
        )
    except NotPlayable as error:
        assert str(error) in ("EMPTY", "NOT_WAV", "BAD_WAV")
    else:
        assert 0 < audio.rate < 2**31
        assert len(audio.audible()) == len(audio.levels()) == len(audio.frames)


@pytest.mark.parametrize("bits", [8, 16, 24, 32])
def test_bursts_end_after_exactly_40_ms_below_threshold(bits):
    threshold = 2 ** (bits - 4)
    samples = [
        threshold,
        *[threshold - 1] * 38,
        -threshold,
        *[1 - threshold] * 39,
        -8 * threshold,
    ]
    words = find_sound_bursts(make_wav(samples, 1000, bits), "en-US", "wav")
    assert [word[:2] for word in words] == [(0, 39), (79, 79)]


def test_rejects_compressed_recordings_without_writing_audio(warehouse, outputs):
    # Synthetic content prefixed with the FLAC magic bytes.
    tables = warehouse(
        recordings=[recording_row("a.flac", b"fLaC" + make_nonsilent_wav(1))],
        mute_requests=[(1, at(0), "a.flac", [("0", "0.5")])],
    )
    outcomes_df = mute_recordings(
        tables.table("mute_requests"), tables.audio_bucket(), outputs
    )
    assert rows(outcomes_df, "status") == [("UNSUPPORTED_FORMAT",)] and not files_in(
        outputs.muted_audio
    )
