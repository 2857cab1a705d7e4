"""Utilities for processing texts as NumPy arrays in bounded chunks inside Spark tasks."""

import pickle
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Chunks are small enough for the arrays derived from them to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 12

SPACE = ord(" ")
IS_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_MULTIPLIER = 0x9E3779B97F4A7C15

T = TypeVar("T")


@dataclass(frozen=True)
class Texts:
    """Concatenated texts: text `i` is `data[offsets[i]:offsets[i + 1]]`, in UTF-8 bytes unless normalized by `fold`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(np.frombuffer(data or b"", np.uint8), offsets).slice(0, len(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def slice(self, start: int, stop: int) -> "Texts":
        """Return the texts with indices in `[start, stop)`."""
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position in `data`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def fold(self, categories: str) -> tuple["Texts", np.ndarray]:
        """Normalize to lowercase code points, collapsing each run of characters outside `categories` to one space.

        `categories` holds the first letters of Unicode categories. Each normalized text starts and ends with a space.
        The second return value is each symbol's offset in its original text, in code points.
        """
        padded = [f" {text.decode(errors='replace')} " for text in self]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        starts = counts_to_offsets([len(text) for text in padded])
        frequencies = np.bincount(code_points)
        lookup_table = np.full(len(frequencies), SPACE, np.uint32)
        for code_point in np.flatnonzero(frequencies).tolist():
            if unicodedata.category(chr(code_point))[0] in categories:
                lookup_table[code_point] = ord(chr(code_point).lower()[0])
        symbols = lookup_table.take(code_points)
        keep_mask = symbols != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts[:-1]] = True
        positions = np.flatnonzero(keep_mask)
        normalized = Texts(symbols[positions], np.searchsorted(positions, starts))
        return normalized, positions - np.repeat(starts[:-1] + 1, normalized.lengths)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_chunk_bounds(
    offsets: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield `(start, stop)` for chunks limited to `max_size` and `max_rows`. An oversized row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right"))
            - 1
            - start
        )
        stop = start + max(1, min(rows_within_limit, max_rows or rows_within_limit))
        yield start, stop
        start = stop


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window of `width` symbols. Only the high bits are well mixed."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    symbol_hashes = symbols.astype(np.uint64) * np.uint64(_MULTIPLIER)
    hashes, covered = symbol_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_MULTIPLIER, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_MULTIPLIER) + symbol_hashes[covered:]
            covered += 1
    return hashes


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a task's rows in bounded chunks, each paired with its `text` column as `Texts`."""
    for batch in batches:
        texts = Texts.of(batch.column("text"))
        for start, stop in iter_chunk_bounds(texts.offsets, max_bytes, CHUNK_ROWS):
            yield batch.slice(start, stop - start), texts.slice(start, stop)


def map_texts(
    df: DataFrame, func: Callable[[Texts], Mapping[str, Any]], result_ddl: str
) -> DataFrame:
    """Replace the `text` column with the columns in `result_ddl`, which `func` returns by name for each chunk.

    `func` returns one result per text, unless it includes a `row` entry mapping each result to its text's index.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(passthrough_fields + StructType.fromDDL(result_ddl).fields)
    new_fields = list(to_arrow_schema(schema))[len(passthrough_fields) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            results, other_columns = func(texts), chunk.drop_columns("text").columns
            passthrough_columns = (
                [column.take(results["row"]) for column in other_columns]
                if "row" in results
                else other_columns
            )
            new_columns = [
                pa.array(results[field.name], field.type) for field in new_fields
            ]
            yield pa.record_batch(passthrough_columns + new_columns, schema.names)

    return df.mapInArrow(map_batches, schema)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast along with the data it captures, so the caller must limit its size. Unlike broadcasting this
    package's objects directly, this does not require the package to be installed on the executors.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = pickle.loads(broadcast.value["build"])()
        return broadcast.value["built"]

    return get_or_create
