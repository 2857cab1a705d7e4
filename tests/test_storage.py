"""Test that file and table writes are atomic, idempotent and confined to their root folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callveil.objects import ObjectFolder
from callveil.operators.muting import file_digests
from callveil.plans.ingest import ingest_transcript_folder
from callveil.session import run_concurrently, get_checkpoint_dir
from callveil.settings import Settings
from callveil.sinks import tables
from callveil.sinks.files import write_objects
from callveil.sources import folders
from callveil.sources.buckets import FolderBucket, IndexedBucket, TableBucket
from callveil.sources.folders import read_recordings
from callveil.sources.key_index import KeyIndex
from tests.awkward import EDGE_CASE_KEYS
from tests.builders import transcript_json, word_item
from tests.compare import files_in, rows


def test_every_object_is_written_at_its_key_or_quarantined(spark, tmp_path, outputs):
    folder = ObjectFolder(str(tmp_path / "deep" / "root"))
    quarantine_reasons = {
        **dict.fromkeys(
            [
                "a//double.wav",
                "../outside.wav",
                "/absolute.wav",
                "a/../../climb.wav",
                "",
            ],
            "NOT_A_PATH",
        ),
        **dict.fromkeys(["a/./top.wav", "a/", "nul\0.wav"], "NOT_A_PATH"),
        **dict.fromkeys(
            ["x" * 256, "é" * 128, "/".join(["y" * 250] * 20)], "KEY_TOO_LONG"
        ),
        **dict.fromkeys(["old", "old/file/below", "old/file/far/below"], "KEY_CLASH"),
    }
    long_key = "/".join(["z" * 250] * 6) + ".wav"
    keys = {*EDGE_CASE_KEYS, *quarantine_reasons, long_key}
    folder.write("old/file", b"old/file")
    objects_df = spark.createDataFrame(
        [(key, key) for key in keys], "name string, body string"
    )
    for _ in range(2):
        write_objects(objects_df, folder, "name", "body", outputs)
    expected_files = {
        key: key.encode() for key in {*keys, "old/file"} - quarantine_reasons.keys()
    }
    assert files_in(folder) == expected_files and len(
        files_in(ObjectFolder(str(tmp_path / "deep")))
    ) == len(expected_files)
    assert rows(outputs.table("file_quarantine").read(), "key", "reason") == sorted(
        quarantine_reasons.items(), key=repr
    )
    assert all(folder.read(key) == expected_files.get(key) for key in [*keys, "absent"])
    assert (long_key,) in rows(read_recordings(spark, folder.root), "audio_key")


def test_folder_scan_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    folder = ObjectFolder(str(tmp_path))
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    for n in range(100):
        folder.write(f"{n}.wav", bytes(100))
    baseline_partitions = read_recordings(session, folder.root).rdd.getNumPartitions()
    monkeypatch.setattr(folders, "BYTES_PER_TASK", 200)
    assert (
        baseline_partitions
        < read_recordings(session, folder.root).rdd.getNumPartitions()
        == 50
    )


def test_interrupted_write_preserves_previous_file_and_leaves_no_temp_files(
    tmp_path, monkeypatch
):
    folder = ObjectFolder(f"file://{tmp_path}")
    folder.write("a.wav", b"old")

    def fail_after_partial_write(path, content):
        Path(path).write_bytes(content[:1])
        raise OSError("disk full")

    monkeypatch.setattr(folder, "_put", fail_after_partial_write)
    with pytest.raises(OSError):
        folder.write("a.wav", b"new")
    assert files_in(folder) == {"a.wav": b"old"}


def test_folder_scan_preserves_object_keys(spark, tmp_path):
    folder = ObjectFolder(str(tmp_path / "odd [root] 100%"))
    keys = [
        "top.wav",
        "a/with space+plus%20.wav",
        "a/réunion🎵.wav",
        "day=1/[x]{y}*.wav",
    ]
    for key in [*keys, "a/other.mp3", "a/UPPER.WAV"]:
        folder.write(key, b"abc")
    digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert rows(file_digests(read_recordings(spark, folder.root + "/"))) == sorted(
        (key, 3, digest) for key in keys
    )
    assert rows(
        read_recordings(spark, folder.root, Settings(media_format="mp3")), "audio_key"
    ) == [("a/other.mp3",)]


def test_malformed_transcripts_are_reported_and_quarantined(spark, tmp_path, outputs):
    folder = ObjectFolder(str(tmp_path / "in"))
    body = transcript_json([word_item("héllo")]).replace(", ", ",\n").encode()
    # All but the first file are intentionally malformed.
    contents = {
        "a/good.json": body,
        "list.json": b"[{},{}]",
        "cut.json": body[:-1],
        "bytes.json": b"\xff\xfe",
    }
    for key, content in contents.items():
        folder.write(key, content)
    ingested_df = ingest_transcript_folder(spark, folder.root, outputs)
    malformed_keys = ["bytes.json", "cut.json", "list.json"]
    assert rows(ingested_df) == [
        ("a/good.json", True, "héllo", 1),
        *((key, False, None, None) for key in malformed_keys),
    ]
    assert rows(outputs.table("quarantine").read()) == [
        (key, "BAD_JSON") for key in malformed_keys
    ]


@pytest.mark.parametrize("spread_by", [(), ["id"]])
def test_bucket_implementations_return_same_results(spark, tmp_path, spread_by):
    objects = {"a/_hidden.wav": b"1", "empty.wav": b"", "unasked.wav": b"2"}
    folder = ObjectFolder(str(tmp_path / "files"))
    for key, content in objects.items():
        folder.write(key, content)
    objects_df = spark.createDataFrame(
        list(objects.items()), "name string, bytes binary"
    )
    keys = ["a/_hidden.wav", "a/_hidden.wav", "empty.wav", "absent.wav", None]
    requests_df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    objects_df.write.parquet(str(tmp_path / "table"))
    index = KeyIndex(
        spark,
        str(tmp_path / "table"),
        "name string, bytes binary",
        "name",
        str(tmp_path / "index"),
    )
    for bucket in (
        FolderBucket(folder),
        TableBucket(objects_df, "name", "bytes"),
        IndexedBucket(index, "bytes"),
    ):
        assert rows(bucket.fetch(requests_df, "key", spread_by), "id", "content") == [
            (0, b"1"),
            (1, b"1"),
            (2, b""),
        ]
        assert rows(
            bucket.mark_stored(requests_df, "key", spread_by), "id", "stored"
        ) == [(n, n < 3) for n in range(5)]


def test_loads_are_idempotent_and_failed_loads_are_not_committed(spark, outputs):
    table = outputs.table("numbers")
    assert rows(table.read("id bigint")) == []
    table.append(spark.range(2), load=0)
    assert rows(table.append(spark.range(5, 9), load=0)) == [(0,), (1,)]
    with pytest.raises(PySparkException):
        table.append(
            spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()), load=1
        )
    assert not table.holds(1) and rows(table.read()) == [(0,), (1,)]
    table.append_new(spark.range(3), ["id"], load=1)
    assert rows(table.read()) == [(0,), (1,), (2,)]
    table.refresh(spark.range(7, 8))
    assert rows(table.read()) == [(7,)]


def test_load_compaction_preserves_rows(spark, outputs, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    state_table = outputs.keyed_table("state", "id")
    log_table = outputs.table("log")
    expected = {}
    for load in range(7):
        updates_df = spark.range(load, load + 2).withColumn("value", F.lit(load))
        deletes_df = spark.range(load - 3, load - 2) if load % 2 else None
        assert rows(state_table.upsert(updates_df, removed=deletes_df)) == [
            (load, load),
            (load + 1, load),
        ]
        assert rows(state_table.read(updates_df.schema, before=load)) == sorted(
            expected.items()
        )
        expected.update({load: load, load + 1: load})
        expected.pop(load - 3 if load % 2 else None, None)
        log_table.append(spark.range(load, load + 1))
    assert rows(state_table.read()) == sorted(expected.items())
    assert rows(log_table.read()) == [(load,) for load in range(7)]
    obsolete_folders = {Path(path).name for path in log_table.obsolete_folders()}
    active_ranges = [
        name.rpartition("-")[0]
        for name in ObjectFolder(log_table.path).children()
        if name not in obsolete_folders
    ]
    assert active_ranges == [
        "00000000-00000003",
        "00000004-00000005",
        "00000006-00000006",
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_all_finish_before_error_propagates(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
