"""Python worker memory usage stays bounded regardless of a task's row count. All test data is synthetic."""

import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from callveil.scale import tasks

MEGABYTE = 1024 * 1024


def peak_results_in_memory(
    spark, row_count: int, value_factory, value_type: str
) -> int:
    """Return the peak number of results held in memory while a single task processes `row_count` rows."""

    class Result(dict):
        """A dict subclass that supports weak references."""

    result_refs = []

    def compute(_):
        result = Result(
            value=value_factory(),
            held=1 + sum(ref() is not None for ref in result_refs),
        )
        result_refs.append(weakref.ref(result))
        return result

    result_df = tasks.add_computed_columns(
        spark.range(row_count, numPartitions=1),
        compute,
        ["id"],
        f"value {value_type}, held int",
    )
    result_count, peak_count = result_df.agg(F.count("value"), F.max("held")).first()
    assert result_count == row_count
    return peak_count


def test_memory_is_bounded_for_large_array_results(spark):
    assert (
        peak_results_in_memory(spark, 100, lambda: ["word"] * 10_000, "array<string>")
        <= 20
    )


def test_recordings_are_sent_to_worker_in_small_batches(spark, monkeypatch):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    content = F.repeat(F.lit("x"), MEGABYTE).cast("binary").alias("content")
    recordings_df = spark.newSession().range(40, numPartitions=1).select(content)
    map_in_arrow = type(recordings_df).mapInArrow
    monkeypatch.setattr(
        type(recordings_df),
        "mapInArrow",
        lambda df, *_: map_in_arrow(df, count_rows, "rows bigint"),
    )
    batch_sizes = [
        batch.rows
        for batch in tasks.add_computed_columns(
            recordings_df, dict, ["content"], "error string"
        ).collect()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 5


def test_memory_is_bounded_for_large_binary_results(spark):
    assert peak_results_in_memory(spark, 40, lambda: bytes(MEGABYTE), "binary") <= 5
