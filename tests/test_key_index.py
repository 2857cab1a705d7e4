"""Check that indexed lookups match a full table scan and scale with the number of keys, not the table size."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callveil.sinks import partitions
from callveil.sources.warehouse import Warehouse
from tests.builders import append_table_file, spoken_word_rows
from tests.compare import rows, count_shuffled_rows


def write_recordings_file(
    folder: Path, name: str, objects: dict[str, bytes], mtime: int | None = None
) -> Path:
    """Write a Parquet file with two rows per row group to the `recordings` table."""
    path = folder / "recordings.parquet" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"audio_key": list(objects), "content": list(objects.values())}),
        path,
        row_group_size=2,
    )
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def corrupt_file(path: Path) -> None:
    """Zero out a file so that parsing it fails, preserving its size and mtime so it looks unchanged in a listing."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_indexed_warehouse(spark, folder: Path, follow: bool = True) -> Warehouse:
    return Warehouse(spark, str(folder), str(folder / "indexes"), follow)


def make_keys_df(spark, *keys):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(keys))).alias("audio_key")
    )


def test_lookup_cost_is_independent_of_table_size(spread_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "BYTES_PER_PARTITION", 6000)
    target_file_ids = range(0, 100, 10)
    shuffled_row_counts = []
    for num_files in (100, 1000):
        folder = tmp_path / str(num_files)
        files = [
            write_recordings_file(
                folder, f"{n}.parquet", {f"{n}/{i}.wav": b"%d" % n for i in range(5)}
            )
            for n in range(num_files)
        ]
        tables = make_indexed_warehouse(spread_spark, folder)
        tables.index("recordings").refresh()
        for file_id in set(range(num_files)) - set(target_file_ids):
            corrupt_file(files[file_id])
        result = tables.audio_bucket().fetch(
            make_keys_df(spread_spark, *(f"{n}/3.wav" for n in target_file_ids)),
            "audio_key",
        )
        assert rows(result) == [(f"{n}/3.wav", b"%d" % n) for n in target_file_ids]
        assert all("/indexes/" in file for file in result.inputFiles()) and len(
            result.inputFiles()
        ) <= len(target_file_ids)
        shuffled_row_counts.append(count_shuffled_rows(result))
    assert shuffled_row_counts[0] == shuffled_row_counts[1]


def test_index_tracks_table_changes_without_rescanning_unchanged_files(spark, tmp_path):
    def fetch_recordings():
        return dict(
            rows(
                make_indexed_warehouse(spark, tmp_path)
                .audio_bucket()
                .fetch(make_keys_df(spark, *"abcdx"), "audio_key")
            )
        )

    first_file = write_recordings_file(tmp_path, "1.parquet", {"a": b"1"}, 1000)
    unrequested_file = write_recordings_file(tmp_path, "0.parquet", {"z": b"0"}, 1000)
    write_recordings_file(
        tmp_path, "_temporary/0/unfinished.parquet", {"x": b"not committed"}
    )
    assert fetch_recordings() == {"a": b"1"}
    corrupt_file(unrequested_file)
    second_file = write_recordings_file(
        tmp_path, "day=2/2.parquet", {"b": b"2", "d": b"2"}, 2000
    )
    assert fetch_recordings() == {"a": b"1", "b": b"2", "d": b"2"}

    write_recordings_file(tmp_path, "backdated.parquet", {"c": b"3"}, 5)
    write_recordings_file(
        tmp_path,
        "day=2/2.parquet",
        {"y": b"", "w": b"", "b": b"rewritten"},
        int(second_file.stat().st_mtime),
    )
    first_file.unlink()
    assert fetch_recordings() == {"b": b"rewritten", "c": b"3"}

    # Simulate a crash after writing index entries but before updating the checkpoint.
    (tmp_path / "indexes" / "recordings" / "_indexed.json").write_text("{}")
    assert fetch_recordings() == {"b": b"rewritten", "c": b"3"}


def test_missing_or_stale_shared_index_raises_instead_of_dropping_recordings(
    spark, tmp_path
):
    write_recordings_file(tmp_path, "1.parquet", {"a": b"1"}, 1000)
    tables = make_indexed_warehouse(spark, tmp_path, follow=False)
    with pytest.raises(FileNotFoundError, match="no index"):
        tables.audio_bucket().mark_stored(make_keys_df(spark, "a"), "audio_key")
    tables.index("recordings").refresh()
    write_recordings_file(tmp_path, "1.parquet", {"b": b"1"}, 2000)
    with pytest.raises(PySparkException, match="changed since it was indexed"):
        tables.audio_bucket().fetch(make_keys_df(spark, "a"), "audio_key").collect()


def test_reads_only_latest_call_for_overwritten_key(spread_spark, tmp_path):
    latest_words = spoken_word_rows(3, "hot.wav", "the newest call of all", minutes=50)
    for batch in (
        latest_words[:2],
        latest_words[1:] + spoken_word_rows(3, "other.wav", "same job id"),
    ):
        append_table_file(tmp_path, "spoken_words", batch)
    latest_call_files = set(tmp_path.glob("spoken_words.parquet/*"))
    for job_id in range(4, 9):
        append_table_file(
            tmp_path,
            "spoken_words",
            spoken_word_rows(job_id, "hot.wav", "an older call", minutes=job_id),
        )
    tables = make_indexed_warehouse(spread_spark, tmp_path)
    tables.index("spoken_words").refresh()
    for path in set(tmp_path.glob("spoken_words.parquet/*")) - latest_call_files:
        corrupt_file(path)
    calls = tables.newest_calls(make_keys_df(spread_spark, "hot.wav", "absent.wav"))
    assert rows(calls, "audio_key", "job_id", "text") == [
        ("hot.wav", 3, "the newest call of all")
    ]
