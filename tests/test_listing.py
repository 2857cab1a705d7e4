"""Test that recursive listing finds every file regardless of name, size or depth."""

import hashlib
import os

import pytest

from callveil.objects import ObjectFolder
from callveil.operators.analysis import analysis_errors, analyze_files
from callveil.plans.inventory import inventory_bucket_folders
from callveil.sources import folders, listing
from callveil.sources.folders import read_recordings, read_transcript_files
from callveil.sources.listing import list_files
from tests.builders import make_nonsilent_wav, pii_item, transcript_json, word_item
from tests.compare import files_in, rows


def make_object_folder(path, contents: dict[str, bytes]) -> ObjectFolder:
    folder = ObjectFolder(str(path))
    folder.create()
    for key, content in contents.items():
        folder.write(key, content)
    return folder


def test_lists_wide_and_deep_tree_recursively(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "REQUESTS_PER_FOLDER", 3)
    keys = [
        f"{prefix}/{day}/call.wav"
        for prefix in ("a", "_b", ".c", "d e+%20é")
        for day in range(6)
    ]
    contents = {key: key.encode() for key in keys} | {
        "top": b"",
        "/".join("deeper") + "/_.wav": b"1",
    }
    folder = make_object_folder(tmp_path, contents)
    (tmp_path / "nothing" / "here").mkdir(parents=True)
    expected = [
        (key, len(content), (tmp_path / key).stat().st_mtime_ns)
        for key, content in contents.items()
    ]
    assert rows(list_files(spark, folder)) == sorted(expected, key=repr)
    assert rows(list_files(spark, folder, "nothing")) == []
    assert rows(list_files(spark, folder, "top"), "key") == [("top",)]
    with pytest.raises(FileNotFoundError):
        list_files(spark, folder, "misspelt")


def test_read_recordings_includes_empty_hidden_and_oversized_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "LARGEST_CONTENT", 3)
    folder = make_object_folder(
        tmp_path,
        {"empty.wav": b"", "_a/.b.wav": b"ab", "huge.wav": b"abcd", "_SUCCESS": b""},
    )
    actual = rows(
        read_recordings(spark, folder.root), "audio_key", "size_bytes", "content"
    )
    assert actual == [
        ("_a/.b.wav", 2, b"ab"),
        ("empty.wav", 0, b""),
        ("huge.wav", 4, None),
    ]


def test_empty_transcript_is_reported_as_bad_json(spark, tmp_path):
    folder = make_object_folder(
        tmp_path,
        {
            "redacted-a.wav.json": b"",
            "_b.json": transcript_json([word_item("hi")]).encode(),
        },
    )
    errors = analysis_errors(analyze_files(read_transcript_files(spark, folder.root)))
    assert rows(errors, "audio_key", "reason") == [("a.wav", "BAD_JSON")]


def test_inventory_lists_all_files_and_quarantines_invalid_ones(
    spark, tmp_path, outputs
):
    # Includes intentionally corrupted files.
    recordings = {
        "_a.wav": (make_nonsilent_wav(1), "OK"),
        "b": (b"", "EMPTY"),
        ".c/d.wav": (make_nonsilent_wav(1)[:-1], "BAD_WAV"),
    }
    transcripts = {
        ".a.json": (transcript_json([pii_item("0", "1", "PIN")]).encode(), "PII"),
        "b.json": (b"", "BAD_JSON"),
        "c.json": (b"\xff\xfe", "BAD_JSON"),
        "d.JSON": (b"{", "IGNORED"),
    }
    buckets = {"audio-bucket": recordings, "transcriptions-bucket": transcripts}
    roots = [
        make_object_folder(
            tmp_path / name, {key: file[0] for key, file in files.items()}
        )
        for name, files in buckets.items()
    ]
    (tmp_path / "audio-bucket" / os.fsdecode(b"caf\xe9.wav")).write_bytes(b"12")
    files_before = list(map(files_in, roots))
    inventory = inventory_bucket_folders(roots[0].root, roots[1].root, outputs)
    expected = [("audio-bucket", r"caf\xe9.wav", 2, None, "UNREADABLE")] + [
        (name, key, len(content), hashlib.sha256(content).hexdigest(), status)
        for name, files in buckets.items()
        for key, (content, status) in files.items()
    ]
    assert rows(inventory.drop("modified_at")) == sorted(expected, key=repr)
    invalid_files = [
        (name, key, status)
        for name, key, *_, status in expected
        if status not in ("OK", "PII", "IGNORED")
    ]
    assert rows(outputs.table("quarantine").read()) == sorted(invalid_files, key=repr)
    assert list(map(files_in, roots)) == files_before
