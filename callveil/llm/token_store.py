"""Binary storage for token ids, with random access to any token without decoding its neighbours.

A store is a folder. `manifest` is a Parquet `Table` that lists the files under `files` with the corpus offset of their
first token. A file is `MAGIC` followed by sections, each an 8-byte length prefix and a payload padded to a multiple of
8 bytes. All numbers are little-endian. The sections are the document ids (int64), their null mask (one byte per id),
the document start offsets plus the final end offset (int64), and the sections of `dac.DirectCodes`.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.llm.dac import DirectCodes
from callveil.llm.documents import is_in_file_order, split_label, with_row_order
from callveil.llm.texts import (
    Texts,
    iter_chunk_bounds,
    counts_to_offsets,
    cache_per_worker,
    iter_text_chunks,
)
from callveil.llm.tokenizing import PieceEncoder
from callveil.objects import ObjectFolder
from callveil.scale.joins import salted_lookup_join
from callveil.scale.running import Ordering
from callveil.scale.tasks import repartition_across_cluster
from callveil.session import materialize, qualify_path
from callveil.sinks.tables import Table

MAGIC = b"DACTOK01"
FILE_TOKENS = 1 << 22

_WRITTEN_FILES_SCHEMA = (
    "file string, n_tokens bigint, n_documents bigint, run string, sequence bigint"
)
_TOKENS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class TokenFile:
    """A file of complete documents. Document `i` has id `doc_ids[i]` and the tokens in `[offsets[i], offsets[i + 1])`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: DirectCodes

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenFile":
        """Create a view of a file's content, which may be memory-mapped, without decoding any tokens."""
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("this is not a token file")
        sections, position = [], len(MAGIC)
        while position < len(content):
            size = int.from_bytes(content[position : position + 8], "little")
            sections.append(np.frombuffer(content, np.uint8, size, position + 8))
            position += 8 + size + -size % 8
        doc_ids, null_mask, offsets, *code_sections = sections
        nullable_doc_ids = pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool))
        return cls(
            nullable_doc_ids,
            offsets.view("<i8"),
            DirectCodes.from_sections(code_sections),
        )

    def to_bytes(self) -> bytes:
        doc_ids = np.asarray(self.doc_ids.fill_null(0), "<i8")
        null_mask = np.asarray(self.doc_ids.is_null())
        parts = [MAGIC]
        for section in (
            doc_ids,
            null_mask,
            self.offsets.astype("<i8"),
            *self.codes.sections(),
        ):
            parts += [
                section.nbytes.to_bytes(8, "little"),
                section.tobytes(),
                bytes(-section.nbytes % 8),
            ]
        return b"".join(parts)


class TokenStore:
    """A tokenized corpus stored in `folder`, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        folder = qualify_path(spark, folder)
        self._files = ObjectFolder(f"{folder}/files")
        self._manifest = Table(spark, f"{folder}/manifest")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int = 0,
        order_by: Column | str | None = "doc_id",
        file_tokens: int = FILE_TOKENS,
    ) -> None:
        """Tokenize the full `text` of each row of `docs`, append `end_id`, and write in ascending `order_by` order.

        Null or empty text produces only `end_id`. Duplicate rows are preserved. Nulls sort last, and a hash of the
        text breaks ties. Each file holds about `file_tokens` tokens; longer documents are not split. File names
        include a content hash and files are visible only once the manifest lists them, so tasks and entire writes are
        safe to retry. Other columns are ignored regardless of their names, and empty input produces an empty store.

        If `order_by` is None, the input order is preserved. Rows of a Parquet table are then encoded without a
        shuffle, and only the list of written files is sorted.
        """
        encoder = cache_per_worker(
            self._spark,
            partial(PieceEncoder, Path(tokenizer_file).read_text(encoding="utf-8")),
        )
        write_partition = partial(
            _write_files,
            files=self._files,
            encoder=encoder,
            end_id=end_id,
            file_tokens=file_tokens,
        )
        written_files = _partition_into_runs(docs, order_by).mapInArrow(
            write_partition, _WRITTEN_FILES_SCHEMA
        )
        ordering = Ordering("all", ["run", "sequence"])
        ordered_files = ordering.arrange(
            materialize(written_files).withColumn("all", F.lit(0))
        )
        manifest_df = ordering.sum_before(
            ordered_files, F.col("n_tokens"), "first_token"
        )
        self._manifest.refresh(
            manifest_df.select("file", "first_token", "n_tokens", "n_documents")
        )

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per file."""
        return self._manifest.read()

    def documents(self) -> DataFrame:
        """Read all documents: `doc_id`, corpus offset `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""
        read_partition = partial(_read_documents, files=self._files)
        manifest_df = repartition_across_cluster(
            self.manifest().select("file", "first_token"), "file"
        )
        return manifest_df.mapInArrow(
            read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each corpus `position`. Null and out-of-range positions are dropped."""
        position = F.col("position")
        first_token = F.col("first_token")
        last_token = first_token + F.col("n_tokens") - 1
        range_bins = F.explode(
            F.sequence(
                F.floor(first_token / FILE_TOKENS), F.floor(last_token / FILE_TOKENS)
            )
        )
        binned_positions = positions.select(
            position.cast("bigint"), F.floor(position / FILE_TOKENS).alias("zone")
        )
        candidates = salted_lookup_join(
            binned_positions,
            self.manifest().withColumn("zone", range_bins),
            "zone",
            ["position"],
            "inner",
            FILE_TOKENS,
        )
        file_offsets = candidates.where(
            position.between(first_token, last_token)
        ).select("file", position, (position - first_token).alias("place"))
        read_partition = partial(_read_tokens, files=self._files)
        return file_offsets.sortWithinPartitions("file").mapInArrow(
            read_partition, "position bigint, token_id bigint"
        )


def _partition_into_runs(docs: DataFrame, order_by: Column | str | None) -> DataFrame:
    """Partition `doc_id` and `text` into sorted runs, each handled by one task. The `run` label orders the runs."""
    doc_columns = F.col("doc_id").cast("bigint"), "text"
    if order_by is None:
        docs, order_by = with_row_order(docs)
        if is_in_file_order(docs):
            return docs.select(split_label(docs).alias("run"), *doc_columns)
    sort_key = F.struct(F.isnull(order_by), order_by, F.xxhash64("text")).alias("place")
    sorted_docs = (
        docs.select(sort_key, *doc_columns)
        .repartitionByRange("place")
        .sortWithinPartitions("place")
    )
    return sorted_docs.select(
        F.format_string("%010d", F.spark_partition_id()).alias("run"), "doc_id", "text"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    def split_batches_by_run() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch.column("run")).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *ends]))

    for run, run_batches in groupby(
        split_batches_by_run(), key=lambda batch: batch.column("run")[0].as_py()
    ):
        yield from _write_run(run, run_batches, **options)


def _write_run(
    run: str,
    batches: Iterator[pa.RecordBatch],
    files: ObjectFolder,
    encoder: Callable[[], PieceEncoder],
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    def iter_file_parts() -> Iterator[tuple[int, pa.Array, Texts]]:
        """Yield encoded documents, grouped by the index of the file in which they start."""
        token_offset = 0
        for chunk, texts in iter_text_chunks(batches):
            ids = encoder().encode(texts)
            ids = Texts(
                np.insert(ids.data, ids.offsets[1:], end_id),
                counts_to_offsets(ids.lengths + 1),
            )
            file_indices, starts = np.unique(
                (token_offset + ids.offsets[:-1]) // file_tokens, return_index=True
            )
            for file_index, start, stop in zip(
                file_indices.tolist(), starts, [*starts[1:], len(ids)]
            ):
                yield file_index, chunk.column("doc_id").take(
                    np.arange(start, stop)
                ), ids.slice(start, stop)
            token_offset += len(ids.data)

    partition_id = TaskContext.get().partitionId()
    for sequence, parts in groupby(
        iter_file_parts(), key=lambda file_part: file_part[0]
    ):
        _, doc_ids, ids = zip(*parts)
        offsets = counts_to_offsets(np.concatenate([part.lengths for part in ids]))
        codes = DirectCodes.encode(np.concatenate([part.data for part in ids]))
        content = TokenFile(pa.concat_arrays(doc_ids), offsets, codes).to_bytes()
        name = f"{partition_id:06d}-{sequence:05d}-{hashlib.sha256(content).hexdigest()[:16]}.dac"
        files.write(name, content)
        counts = {"n_tokens": [offsets[-1]], "n_documents": [len(offsets) - 1]}
        yield pa.record_batch(
            {"file": [name], **counts, "run": [run], "sequence": [sequence]}
        )


def _open_token_file(files: ObjectFolder, name: str) -> TokenFile:
    if (content := files.read(name)) is None:
        raise FileNotFoundError(
            f"the manifest lists {name}, which is not in {files.root}"
        )
    return TokenFile.from_bytes(content)


def _read_documents(
    batches: Iterator[pa.RecordBatch], files: ObjectFolder
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        file = _open_token_file(files, entry["file"])
        for start, stop in iter_chunk_bounds(file.offsets, _TOKENS_PER_CHUNK):
            offsets = file.offsets[start : stop + 1]
            ids = file.codes.slice(offsets[0], offsets[-1])
            packed_ids = (
                Texts(ids.view(np.uint8), (offsets - offsets[0]) * ids.itemsize)
                .to_arrow()
                .cast(pa.binary())
            )
            columns = [
                file.doc_ids[start:stop],
                entry["first_token"] + offsets[:-1],
                np.diff(offsets),
                packed_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_tokens(
    batches: Iterator[pa.RecordBatch], files: ObjectFolder
) -> Iterator[pa.RecordBatch]:
    file_groups = (
        group
        for batch in batches
        for group in batch.to_pandas().groupby("file", sort=False)
    )
    for name, parts in groupby(file_groups, key=lambda group: group[0]):
        codes = _open_token_file(files, name).codes
        for _, rows in parts:
            ids = codes.take(rows["place"].to_numpy()).astype(np.int64)
            yield pa.record_batch(
                {"position": rows["position"].to_numpy(), "token_id": ids}
            )
