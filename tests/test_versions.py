"""Each file version in a watched folder is processed once, skipping the pipeline's own writes. Calls are synthetic."""

import hashlib
import os
import time
from dataclasses import replace

import pytest

from callveil.objects import ObjectFolder
from callveil.plans.muting import manifest_table
from callveil.queries import BOTH_CHANNELS_SETTINGS
from callveil.sinks.tables import Table
from callveil.sources.buckets import FolderBucket
from callveil.streaming.versions import (
    start_analyzing_versions,
    start_protecting_versions,
)
from callveil.vocabulary import SKIPPED_AS_SELF_WRITTEN
from tests.builders import pii_item, transcript_json, make_wav
from tests.compare import files_in, rows

COPY_SETTINGS = replace(BOTH_CHANNELS_SETTINGS, entity_types=["PIN"])
IN_PLACE_SETTINGS = replace(COPY_SETTINGS, overwrite_original=True)
CLEAN_CALL = make_wav([1] * 4)


def make_pin_recording(amplitude: int, muted: bool = False) -> bytes:
    """Build a recording with an optionally muted PIN in its second and third milliseconds."""
    return make_wav([amplitude, *[0 if muted else amplitude] * 2, amplitude])


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture
def folder(tmp_path):
    watched_folder = ObjectFolder(str(tmp_path / "watched"))
    watched_folder.create()
    return watched_folder


def test_empty_transcript_is_quarantined_and_next_version_is_processed(
    folder, outputs, tmp_path
):
    audio_folder = ObjectFolder(str(tmp_path / "audio"))
    audio_folder.write("a.wav", make_pin_recording(5))
    for body in ("", transcript_json([pii_item("0.001", "0.002", "PIN")])):
        folder.write("redacted-a.wav.json", body.encode())
        os.utime(f"{folder.root}/redacted-a.wav.json", (5, 5))
        start_analyzing_versions(
            folder.root, outputs, BOTH_CHANNELS_SETTINGS, FolderBucket(audio_folder)
        ).awaitTermination()
    assert rows(outputs.table("reports").read(), "version", "status") == [
        (1, "BAD_JSON"),
        (2, "PII"),
    ]
    assert rows(outputs.table("quarantine").read(), "version", "reason") == [
        (1, "BAD_JSON")
    ]
    assert rows(outputs.table("outbox").read(), "version", "channel") == [
        (2, "chat"),
        (2, "webhook"),
    ]
    assert files_in(outputs.muted_audio) == {
        "a-redacted.wav": make_pin_recording(5, muted=True)
    }
