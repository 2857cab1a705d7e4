"""Run Python on executors where Spark has no built-in functions: audio bytes, object stores and transports."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callveil.session import get_parallelism

# Buffered results are flushed once they reach this size. A worker needs several times as much memory to convert them.
FLUSH_BYTES = 4 * 1024 * 1024
ROWS_PER_BATCH = 1024

# Approximate size of one list element, such as a timed word, as Python objects.
_ENTRY_BYTES = 200

# A row can be a whole file, so rows reach Python in batches of about this size.
INPUT_BYTES = 4 * 1024 * 1024
_INPUT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def repartition_across_cluster(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition `rows` by `columns` across the whole cluster, regardless of data size.

    Use this for rows that represent a file to open or a message to send, which Spark would pack into one task by size.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), F.xxhash64(*columns))


def repartition_if_few_splits(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Repartition `rows` by their first column if the source table `like` has too few splits to saturate the cluster.

    The rows of a large table are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * like.rdd.getNumPartitions() > cores
        else rows.repartition(cores, rows.columns[0])
    )


def to_batches(
    rows: Iterable[tuple | dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert a stream of small rows to Arrow batches, buffering at most `ROWS_PER_BATCH` at a time."""
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))


def map_groups(
    rows: DataFrame,
    group_col: str,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply `func` to each run of consecutive rows with the same `group_col`. The result has the schema `output_ddl`.

    The caller must co-locate and sort each group. Rows are streamed to `func`, so a group need not fit in memory.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        groups = groupby(input_rows, lambda row: row[group_col])
        return to_batches(
            (row for _, group_rows in groups for row in func(group_rows)), arrow_schema
        )

    return _map_small_batches(rows, process_partition, schema)


def add_computed_columns(
    rows: DataFrame,
    func: Callable[..., dict],
    input_cols: Sequence[str],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `added_ddl` from the dict `func` returns for each row's `input_cols`. Missing fields are null.

    Rows are transferred in Arrow batches, and only the current row is converted to Python objects. List large input
    columns in `drop` to avoid serializing them back to the JVM.
    """
    retained_fields = [field for field in rows.schema if field.name not in drop]
    retained_cols = [field.name for field in retained_fields]
    added_schema = StructType.fromDDL(added_ddl)
    added_cols = added_schema.names
    added_type = pa.struct(to_arrow_schema(added_schema))

    def build_output_batch(
        batch: pa.RecordBatch, end: int, results: list[dict]
    ) -> pa.RecordBatch:
        retained = batch.select(retained_cols).slice(end - len(results), len(results))
        return pa.record_batch(
            retained.columns + pa.array(results, added_type).flatten(),
            retained_cols + added_cols,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for num_processed, values in enumerate(
                zip(*(batch.column(name) for name in input_cols)), start=1
            ):
                results.append(func(*(value.as_py() for value in values)))
                buffered_bytes += sum(map(_estimate_size_bytes, results[-1].values()))
                if buffered_bytes >= FLUSH_BYTES or num_processed == batch.num_rows:
                    yield build_output_batch(batch, num_processed, results)
                    results, buffered_bytes = [], 0

    return _map_small_batches(
        rows, process_partition, StructType(retained_fields + added_schema.fields)
    )


def _estimate_size_bytes(value: object) -> int:
    """Estimate the size in bytes of a variable-length value. Fixed-size values count as 0."""
    if isinstance(value, list):
        return len(value) * _ENTRY_BYTES
    return len(value) if isinstance(value, bytes | str) else 0


def _map_small_batches(
    rows: DataFrame,
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply `mapInArrow` with batches of `INPUT_BYTES`, unless the session already configures a batch size.

    Spark reads the setting at execution time, so it is left set on the session.
    """
    if rows.sparkSession.conf.get(_INPUT_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_INPUT_BYTES_SETTING, INPUT_BYTES)
    return rows.mapInArrow(run, schema)
