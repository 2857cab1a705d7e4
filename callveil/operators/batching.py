"""Batch transcription. The model pads each batch to its longest recording, so recordings are grouped by duration."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callveil.audio.recognizers import BatchRecognizer
from callveil.functions.keys import stable_id
from callveil.operators.transcription import RECOGNITION_SCHEMA, recognition_result
from callveil.scale.running import Ordering
from callveil.scale.tasks import repartition_across_cluster, map_groups
from callveil.settings import DEFAULTS, Settings
from callveil.sources.buckets import Bucket, FolderBucket

MAX_BATCH_BYTES = 1024 * 1024

# Each task bin-packs about this many batches at a time, no matter how many recordings share a language and duration.
BATCHES_PER_PAGE = 64


def plan_batches(
    jobs: DataFrame, max_bytes: int = MAX_BATCH_BYTES, run: int = 0
) -> DataFrame:
    """Assign a `batch_id` to distinct `(audio_key, language_code)` rows using their `size_bytes` and `duration_ms`.

    Each batch has one language and holds at most `max_bytes`, unless it is a single recording. Its longest duration is
    at most twice its shortest plus one second, treating null as 0. Batches and ids are deterministic for the same jobs
    and `run`.
    """
    if max_bytes < 1:
        raise ValueError("a batch must be allowed at least one byte")
    duration_bucket = F.length(F.bin(F.expr("coalesce(duration_ms, 0) div 1000 + 1")))
    weight = F.least(F.greatest("size_bytes", F.lit(1)), F.lit(max_bytes))
    bucketed = jobs.withColumns(
        {"_kind": stable_id(F.col("language_code"), duration_bucket), "_weight": weight}
    )
    ordering = Ordering("_kind", ["audio_key"])
    with_offsets = ordering.sum_before(
        ordering.arrange(bucketed), F.col("_weight"), "_page"
    )
    paged = with_offsets.withColumn(
        "_page", F.expr(f"_page div {BATCHES_PER_PAGE * max_bytes}")
    )

    def pack_page(page: pa.Table) -> pa.Table:
        sorted_page = page.sort_by(
            [("_weight", "descending"), ("audio_key", "ascending")]
        )
        bins = _first_fit(sorted_page["_weight"].to_pylist(), max_bytes)
        return sorted_page.append_column("_bin", pa.array(bins, pa.int32()))

    packed = paged.groupBy("_kind", "_page").applyInArrow(
        pack_page, StructType([*paged.schema]).add("_bin", "integer")
    )
    return packed.select(
        *jobs.columns,
        stable_id(F.lit(run), F.struct("_kind", "_page", "_bin")).alias("batch_id"),
    )


def _first_fit(weights: list[int], capacity: int) -> Iterator[int]:
    """Yield a bin index for each weight using first-fit bin packing, which leaves at most one bin half empty."""
    remaining_capacity = np.full(2 * sum(weights) // capacity + 2, capacity)
    for weight in weights:
        bin_index = int((remaining_capacity >= weight).argmax())
        remaining_capacity[bin_index] -= weight
        yield bin_index


def transcribe_batches(
    batched_jobs: DataFrame,
    recordings: Bucket,
    recognizer: BatchRecognizer,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Call the recognizer once per batch from `plan_batches` and return each job's `words` or `error`.

    A failed batch is split in half and retried recursively to isolate bad recordings. Files are read directly by the
    batch's task, while recordings stored in a table are shuffled to it once. Jobs with a missing recording are dropped.
    """
    jobs = batched_jobs.select("audio_key", "language_code", "batch_id")
    media_format = settings.media_format

    def partition_by_batch(df: DataFrame) -> DataFrame:
        return repartition_across_cluster(df, "batch_id").sortWithinPartitions(
            "batch_id", "audio_key"
        )

    def recognize(contents: list[bytes], language_code: str) -> list[dict]:
        try:
            responses = list(recognizer(contents, language_code, media_format))
            if len(responses) != len(contents):
                raise ValueError(
                    f"{len(responses)} answers for {len(contents)} recordings"
                )
        except Exception as error:
            if mid := len(contents) // 2:
                return recognize(contents[:mid], language_code) + recognize(
                    contents[mid:], language_code
                )
            responses = [error]
        return list(map(recognition_result, responses))

    def transcribe_batch(rows: Iterator[dict]) -> Iterator[dict]:
        batch = list(rows)
        results = recognize(
            [job.pop("content") for job in batch], batch[0]["language_code"]
        )
        return (job | result for job, result in zip(batch, results))

    if isinstance(recordings, FolderBucket):
        audio = recordings.with_content(partition_by_batch(jobs), "audio_key")
    else:
        audio = partition_by_batch(recordings.fetch(jobs, "audio_key"))
    output_schema = (
        f"audio_key string, language_code string, batch_id string, {RECOGNITION_SCHEMA}"
    )
    return map_groups(audio, "batch_id", transcribe_batch, output_schema)
