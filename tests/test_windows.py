"""Tests that windowed transcription yields the same words as whole-file transcription. All recordings are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest

from callveil.audio.blocks import read_clip
from callveil.audio.recognizers import find_sound_bursts
from callveil.audio.wav import NotPlayable, Wav
from callveil.operators.windows import WindowSettings
from callveil.plans.long_recordings import (
    protect_long_recordings,
    transcribe_long_recordings,
)
from callveil.plans.muting import manifest_table
from tests.builders import make_chunk, make_wav
from tests.compare import files_in, rows

SHORT_WINDOWS = WindowSettings(seconds=4, margin_seconds=2)
SPEECH_AMPLITUDE = 5000


def speech(seed: int, word_count: int, rate=441, **wav_options) -> bytes:
    rng = random.Random(seed)
    amplitude = 2 ** (wav_options.get("bits", 16) - 2)
    frames = [
        s
        for _ in range(word_count)
        for s in [1] * rng.randint(60, 200) + [amplitude] * rng.randint(1, 300)
    ]
    return make_wav(
        [sample for sample in frames for _ in range(wav_options.get("channels", 1))],
        rate,
        **wav_options
    )


def stage_recordings(outputs, files: dict[str, bytes], *extra_keys):
    input_folder = outputs.files("in")
    for key, content in files.items():
        input_folder.write(key, content)
    return (
        outputs.spark.createDataFrame(zip([*files, *extra_keys]), "audio_key string"),
        input_folder,
    )


def test_read_clip_preserves_format_and_returns_frames_in_range():
    content = make_wav(
        [n % 100 for n in range(17)],
        rate=5,
        bits=8,
        before=make_chunk(b"LIST", b"x"),
        after=make_chunk(b"note", b"y"),
    )
    clip = Wav.parse(read_clip(pa.BufferReader(content), 2, 9, max_bytes=7))
    assert clip.layout == (5, 1, 8, 7) and clip.levels()[:, 0].tolist() == list(
        range(10, 17)
    )
    with pytest.raises(NotPlayable, match="CLIP_TOO_LARGE"):
        read_clip(pa.BufferReader(content), 0, 9, max_bytes=7)


def test_timestamp_jitter_between_windows_does_not_drop_or_duplicate_words(outputs):
    def recognize_with_jitter(content, *job_args):
        jitter_ms = zlib.crc32(content) % 101 - 50
        return [
            (start + jitter_ms, end + jitter_ms, str(end - start))
            for start, end, *_ in find_sound_bursts(content, *job_args)
        ]

    valid_wavs = {
        "long.wav": speech(1, 1500),
        "_stereo.wav": speech(2, 30, bits=24, channels=2),
        "none.wav": make_wav([]),
    }
    inputs = stage_recordings(
        outputs,
        {**valid_wavs, "empty.wav": b""},
        "long.wav",
        "gone.wav",
        "../up.wav",
        None,
    )
    words = sorted(
        rows(
            transcribe_long_recordings(
                *inputs, recognize_with_jitter, outputs, windows=SHORT_WINDOWS
            ).drop("language_code")
        )
    )
    expected_words = [
        (key, *word)
        for key in sorted(valid_wavs)
        for word in enumerate(find_sound_bursts(valid_wavs[key], "", ""))
    ]
    assert [(key, pos, duration) for key, pos, _, _, duration, _ in words] == [
        (key, pos, str(burst.end_ms - burst.start_ms))
        for key, pos, burst in expected_words
    ]
    assert all(
        abs(word[2] - burst.start_ms) <= 50
        for word, (_, _, burst) in zip(words, expected_words)
    )
    assert rows(
        outputs.table("transcriptions").read(),
        "audio_key",
        "status",
        "error",
        "word_count",
    ) == [
        ("../up.wav", "ERROR", "NOT_FOUND", None),
        ("_stereo.wav", "TRANSCRIBED", None, 30),
        ("empty.wav", "ERROR", "NotPlayable: EMPTY", None),
        ("gone.wav", "ERROR", "NOT_FOUND", None),
        ("long.wav", "TRANSCRIBED", None, 1500),
        ("none.wav", "TRANSCRIBED", None, 0),
    ]


def test_rerun_reprocesses_only_failed_windows_and_overwritten_files(outputs):
    audio_keys_df, input_folder = stage_recordings(
        outputs,
        {"a.wav": make_wav(([1] * 20 + [SPEECH_AMPLITUDE] + [1] * 19) * 3, rate=10)},
    )

    def run(name, fails_on_frames=None):
        def recognize(content, *job_args):
            if len(Wav.parse(content).frames) == fails_on_frames:
                raise TimeoutError("no answer")
            return [
                (start, end, name)
                for start, end, *_ in find_sound_bursts(content, *job_args)
            ]

        return rows(
            transcribe_long_recordings(
                audio_keys_df, input_folder, recognize, outputs, windows=SHORT_WINDOWS
            ),
            "pos",
            "content",
        )

    assert run("first", fails_on_frames=80) == []
    transcriptions_df = (
        outputs.table("transcriptions").read().drop("size_bytes", "modified_ns")
    )
    assert rows(transcriptions_df) == [
        ("a.wav", "ERROR", 3, 1, "TimeoutError: no answer", None)
    ]
    assert run("second") == [(0, "first"), (1, "second"), (2, "first")]
    input_folder.write("a.wav", make_wav([SPEECH_AMPLITUDE] + [1] * 99, rate=10))
    assert run("third") == [(0, "third")]


def test_mutes_card_number_spanning_window_boundary(outputs, rules):
    vocabulary = ["so", "0000", "0018"]

    def make_recording(transcript: str) -> bytes:
        return make_wav(
            [
                s
                for word in transcript.split()
                for s in [SPEECH_AMPLITUDE + vocabulary.index(word)] * 50 + [1] * 150
            ],
            rate=100,
        )

    def recognize(content, *job_args):
        levels = Wav.parse(content).levels()[:, 0]
        return [
            (start, end, vocabulary[levels[start // 10] - SPEECH_AMPLITUDE])
            for start, end, *_ in find_sound_bursts(content, *job_args)
        ]

    audio_keys_df, input_folder = stage_recordings(
        outputs,
        {
            "a.wav": make_recording("so so 0000 0000 0000 0018 so"),
            "b.wav": make_recording("so"),
        },
        "c",
    )

    def run():
        outcomes_df = protect_long_recordings(
            audio_keys_df,
            input_folder,
            recognize,
            rules,
            outputs,
            windows=WindowSettings(8, 2),
        )
        return rows(outcomes_df, "audio_key", "outcome", "muted_frames")

    assert run() == [
        ("a.wav", "MUTED", 650),
        ("b.wav", "CLEAN", None),
        ("c", "ERROR", None),
    ]
    (muted_wav,) = files_in(outputs.muted_audio).values()
    assert (~Wav.parse(muted_wav).audible()).nonzero()[0].tolist() == list(
        range(400, 1050)
    )
    input_folder.write("a.wav", b"broken")
    assert run()[0] == ("a.wav", "ERROR", None)
    assert rows(outputs.table("withdrawals").read(), "output_key") == [
        ("a-redacted.wav",)
    ]


def test_recording_overwritten_during_transcription_is_superseded_not_muted(
    outputs, rules
):
    audio_keys_df, input_folder = stage_recordings(
        outputs, {"a.wav": make_wav([SPEECH_AMPLITUDE] * 20, rate=10)}
    )
    replacement_wav = make_wav([SPEECH_AMPLITUDE] * 30, rate=10)

    def recognize_and_overwrite(*_):
        input_folder.write("a.wav", replacement_wav)
        return [(0, 500, "000-12-3456")]

    outcomes_df = protect_long_recordings(
        audio_keys_df, input_folder, recognize_and_overwrite, rules, outputs
    )
    assert rows(outcomes_df, "outcome", "output_key") == [("SUPERSEDED", None)]
    assert manifest_table(outputs).read().isEmpty()
    assert rows(outputs.table("withdrawals").read(), "output_key") == [
        ("a-redacted.wav",)
    ]
