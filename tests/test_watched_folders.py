"""Folders are watched by the executors, and each file is processed once. All test data is synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from callveil.objects import ObjectFolder
from callveil.sinks.tables import Table
from callveil.sources import folders as sources
from callveil.streaming.runner import start_file_stream
from tests.builders import make_wav
from tests.compare import files_in, rows


@pytest.fixture
def folder(tmp_path):
    return ObjectFolder(str(tmp_path / "watched"))


def read_driver_checkpoint(outputs) -> bytes:
    """Return a stream's concatenated checkpoint files, excluding the executor-managed state store."""
    files = files_in(ObjectFolder(outputs.checkpoint))
    return b"".join(
        content for name, content in files.items() if not name.startswith("state/")
    )


def test_files_arriving_before_replay_are_processed_exactly_once(
    spark, folder, outputs
):
    processed_batches = []

    def record_batch(batch_df, load_id):
        processed_batches.append((load_id, rows(batch_df, "transcript_key")))

    def ingest_file(key, batch_handler):
        folder.write(key, b"{}")
        files_df = sources.watch_transcript_files(spark, folder.root)
        start_file_stream(
            files_df, "transcript_key", outputs.table("files"), outputs, batch_handler
        ).awaitTermination()

    ingest_file("a.json", record_batch)
    with pytest.raises(StreamingQueryException, match="division by zero"):
        ingest_file("b.json", lambda *_: 1 / 0)
    ingest_file("c.json", record_batch)
    ingest_file("a.json", record_batch)
    assert processed_batches == [
        (0, [("a.json",)]),
        (1, [("b.json",)]),
        (2, [("c.json",)]),
    ]


def test_files_per_batch_limits_batch_size(spark, folder, outputs):
    for name in "abc":
        folder.write(f"{name}.json", b"{}")
    files_df = sources.watch_transcript_files(spark, folder.root, files_per_batch=2)
    batch_sizes = []
    start_file_stream(
        files_df,
        "transcript_key",
        outputs.table("files"),
        outputs,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert batch_sizes == [2, 1]


def test_write_and_read_avoid_file_and_folder_metadata_calls(folder, monkeypatch):
    folder.write("day/first.wav", b"first")
    filesystem_spy = Mock(wraps=folder._files, type_name="local")
    monkeypatch.setattr(folder, "_files", filesystem_spy)
    folder.write("day/second.wav", b"second")
    assert folder.read("day/second.wav") == b"second"
    assert [name for name, *_ in filesystem_spy.method_calls] == [
        "open_output_stream",
        "move",
        "open_input_file",
    ]
    assert [
        folder.read(key)
        for key in ("day", "day/absent.wav", "day/first.wav/below", "../outside")
    ] == [None] * 4
