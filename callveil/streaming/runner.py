"""Run streaming queries that write each micro-batch to every output table exactly once."""

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callveil.objects import ObjectFolder
from callveil.session import PARTITIONS_SETTING, conf_defaults, get_parallelism
from callveil.sinks.outputs import Outputs
from callveil.sinks.tables import KeyedTable, Table

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FINISHED_LOADS = "finished_loads"
_BEGUN_BATCH = "begun_batch"


def start_stream(
    df: DataFrame,
    landing_table: Table | KeyedTable,
    outputs: Outputs,
    process_batch: Callable[[DataFrame, int], object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch to `landing_table`, then call `process_batch` with the stored rows and the batch id.

    This lets `process_batch` reread the batch and survive executor loss without recomputing the streaming
    operators, and gives it the same rows on replay. It should use the batch id for its own writes. A keyed
    `landing_table` upserts the updates from a streaming aggregation.
    """
    _check_resumable(landing_table, outputs)
    write_batch = (
        landing_table.upsert
        if isinstance(landing_table, KeyedTable)
        else landing_table.append
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if landing_table.holds(batch_id):
            # A replayed batch is not rewritten, but its stateful operators must still run to commit their state.
            batch.write.format("noop").mode("append").save()
        stored = write_batch(batch, batch_id)
        if process_batch:
            process_batch(stored, batch_id)

    return start_batches(df, on_batch, outputs, every)


def start_file_stream(
    df: DataFrame,
    key_col: str,
    landing_table: Table,
    outputs: Outputs,
    process_load: Callable[[DataFrame, int], object] | None = None,
    every: str | None = None,
    rows_per_load: int | None = None,
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Like `start_stream`, but for files in a watched folder, each uniquely identified by `key_col`.

    A replayed micro-batch rescans the folder and may find additional files, so load ids are independent of batch ids.
    An interrupted load is completed first, and the replay's remaining files go into the next load. Each micro-batch
    produces one load, or several of about `rows_per_load` rows. A scan with no new files produces none.

    A micro-batch is cached until its loads are written. If a file yields many rows, keep them nested in a single row
    and pass an `unpack` function to expand them when writing to `landing_table`.
    """
    _check_resumable(landing_table, outputs)
    progress = ObjectFolder(outputs.root)

    def commit_load(new_rows: DataFrame, load_id: int) -> None:
        stored = landing_table.append(unpack(new_rows) if unpack else new_rows, load_id)
        if process_load:
            process_load(stored, load_id)
        progress.write(FINISHED_LOADS, b"%d" % (load_id + 1))

    def on_scan(batch: DataFrame, batch_id: int) -> None:
        for pending_load_id in range(
            int(progress.read(FINISHED_LOADS) or 0), landing_table.next_load()
        ):
            commit_load(batch.limit(0), pending_load_id)
        is_first_attempt = progress.read(_BEGUN_BATCH) == b"%d" % (batch_id - 1)
        progress.write(_BEGUN_BATCH, b"%d" % batch_id)
        try:
            row_count = batch.persist(StorageLevel.DISK_ONLY).count()
            new_rows = (
                batch if is_first_attempt else landing_table.unseen(batch, [key_col])
            )
            num_loads = (
                math.ceil(row_count / rows_per_load)
                if rows_per_load
                else min(row_count, 1)
            )
            for shard in range(num_loads):
                commit_load(
                    new_rows.filter(F.pmod(F.xxhash64(key_col), num_loads) == shard),
                    landing_table.next_load(),
                )
        finally:
            batch.unpersist()

    return start_batches(df, on_scan, outputs, every)


def _check_resumable(landing_table: Table | KeyedTable, outputs: Outputs) -> None:
    if landing_table.exists() and not ObjectFolder(outputs.checkpoint).children():
        # Batch ids would restart at 0, making new batches indistinguishable from replays of existing loads.
        raise ValueError(
            f"{outputs.root} holds tables but no checkpoint; restore it or use a new output folder"
        )


def start_batches(
    df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Call `on_batch` for each micro-batch, using `every` as the trigger interval or `availableNow` if unset."""
    writer = (
        df.writeStream.foreachBatch(on_batch)
        .outputMode("update")
        .option("checkpointLocation", outputs.checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    spark = df.sparkSession
    # The query clones the session on start, so it retains these settings after the block exits.
    with conf_defaults(
        spark, {**STATE_DEFAULTS, PARTITIONS_SETTING: str(get_parallelism(spark))}
    ):
        return writer.start()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` sends all copies of a row to one task, whereas an aggregation combines them before
    the shuffle. In a streaming query, `current_timestamp` is the micro-batch timestamp and is stable across replays.
    """
    grouped = df.withColumn("_seen", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
