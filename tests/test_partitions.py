"""Test partition pruning: a batch reads and shuffles only the relevant part of a table's history."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callveil.objects import ObjectFolder
from callveil.sinks import partitions, tables
from callveil.sinks.partitions import partition_by_key_hash
from tests.builders import at
from tests.compare import rows, count_shuffled_rows

DAY = 24 * 60


def folders_read(df) -> set[str]:
    return {"/".join(Path(file).parts[-3:-1]) for file in df.inputFiles()}


@pytest.mark.parametrize(
    ("mebibytes", "depth"), [(0, 0), (16, 0), (17, 1), (256, 1), (257, 2), (10**9, 4)]
)
def test_partition_depth_scales_with_load_size(spark, mebibytes, depth):
    assert partition_by_key_hash("key").depth_for(mebibytes << 20) == depth


def test_rows_read_and_shuffled_stay_bounded_as_history_grows(
    spread_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "BYTES_PER_PARTITION", 30_000)

    def make_notifications(start, stop):
        return spread_spark.range(start, stop, numPartitions=1).select(
            F.md5(F.col("id").cast("string")).alias("id")
        )

    batch = make_notifications(-2, 3)
    read_counts = []
    shuffle_counts = []
    for size in (2500, 40_000):
        outbox = tables.Table(spread_spark, str(tmp_path / str(size))).hashed_by("id")
        outbox.append(make_notifications(0, size))
        assert rows(outbox.unseen(batch, ["id"])) == rows(make_notifications(-2, 0))
        read_counts.append(outbox.read(near=batch).count())
        shuffle_counts.append(count_shuffled_rows(outbox.unseen(batch, ["id"])))
    assert max(read_counts) < 1000 and shuffle_counts[0] == shuffle_counts[1] <= 8


def test_compaction_and_hash_partitioning_preserve_rows(spark, outputs, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    monkeypatch.setattr(partitions, "BYTES_PER_PARTITION", 2000)
    table, expected = outputs.keyed_table("state", "id").hashed_by("id"), {}
    for load in range(5):
        updates_df = spark.range(10 * load, 10 * load + 30, numPartitions=1).withColumn(
            "value", F.lit(load)
        )
        table.upsert(updates_df, removed=F.col("id") % 5 == load)
        expected |= {
            key: None if key % 5 == load else load
            for key in range(10 * load, 10 * load + 30)
        }
    expected_rows = sorted(
        ((key, value) for key, value in expected.items() if value is not None), key=repr
    )
    assert any("depth" in file for file in table.read().inputFiles())
    assert rows(outputs.keyed_table("state", "id").read()) == expected_rows
    assert rows(table.read(among=spark.range(0, 70, 7))) == [
        row for row in expected_rows if row[0] % 7 == 0
    ]


class FolderOnlyTable(tables.Table):
    """Table stub that writes each load as a folder with no data, so thousands of loads run in seconds."""

    def _save(self, df, first, last, depth):
        part = tables._Part(first, last, tables._new_part_name(first, last), depth)
        self._folder.write(f"{part.name}/_SUCCESS", b"")
        return part

    def _scan(self, parts, schema, near=None):
        return [load for part in parts for load in range(part.last, part.first - 1, -1)]


def test_listing_cost_stays_low_as_load_count_grows(spark, tmp_path, monkeypatch):
    original_children = ObjectFolder.children
    listed_names = []
    listing_counts = []

    def spy_children(folder, prefix=""):
        listed_names.extend(names := original_children(folder, prefix))
        return names

    monkeypatch.setattr(ObjectFolder, "children", spy_children)
    table = FolderOnlyTable(spark, str(tmp_path))
    batch = spark.range(1)
    for load in range(1100):
        assert not table.holds(load) and table.next_load() == load
        table.append(batch, load)
        listed_names.clear()
        assert table.read() == list(range(load, -1, -1))
        listing_counts.append(len(listed_names))
    assert (
        max(listing_counts) < 100
        and listing_counts[1024 + 26] <= listing_counts[256 + 26] + 6
    )
    assert all(
        table.read(before=load) == list(range(load - 1, -1, -1))
        for load in range(0, 1100, 37)
    )
    # Each of the four 256-load compactions supersedes 15 earlier compactions and reads its last 16 loads directly.
    assert len(table.obsolete_folders()) == 1088 + 4 * 15


def test_nested_load_folders_handle_gaps_interruptions_replays_and_refresh(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    table = outputs.table("log")

    def append_loads(*loads):
        for load in loads:
            table.append(spark.range(load, load + 1, numPartitions=1), load)

    def read_ids(before=None):
        return sorted(row.id for row in table.read("id bigint", before).collect())

    append_loads(0, 1, 2, 3, 4)
    assert not any(
        name.startswith("loads-") for name in ObjectFolder(table.path).children()
    )
    monkeypatch.setattr(tables, "LOADS_PER_FOLDER", 2)
    append_loads(5, 8, 9)
    incomplete_part = tables._new_part_name(8, 9)
    ObjectFolder(table.path).write(
        f"{incomplete_part}/part-0.parquet", b"made up: a merge that was cut off"
    )
    append_loads(10)
    assert rows(table.append(spark.range(50, 60), 9)) == [(9,)]
    assert read_ids() == [0, 1, 2, 3, 4, 5, 8, 9, 10] and read_ids(before=9) == [
        0,
        1,
        2,
        3,
        4,
        5,
        8,
    ]
    assert f"{table.path}/{incomplete_part}" in table.obsolete_folders()
    append_loads(11, 12)
    table.refresh(spark.range(100, 101))
    append_loads(14, 15, 16)
    assert (
        read_ids() == [14, 15, 16, 100]
        and read_ids(before=15) == [14, 100]
        and read_ids(before=13)[-2:] == [11, 12]
    )
