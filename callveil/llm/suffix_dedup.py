"""Exact substring deduplication: remove all repeated passages from a corpus using a bucketed suffix array.

Each suffix is bucketed by its anchor (minimizer): the substring with the lowest hash in its first `min_bytes` bytes.
Suffixes with the same prefix therefore share a bucket and are adjacent after sorting. Consecutive suffixes usually
have the same anchor and are shuffled together as one contiguous substring, called a stretch, so the shuffle size is a
small multiple of the repeated text instead of one row per byte.

1. Count anchors without shuffling any text. Suffixes whose anchor occurs once cannot be duplicates.
2. Extract the remaining stretches and deduplicate them. Split oversized buckets again using longer anchors, up to the
   full `min_bytes`.
3. Sort each bucket using a difference cover. A suffix is unique if its prefix matches neither neighbour's.
4. Keep a byte if every window that contains it is unique.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import bind
from callveil.llm.difference_cover import SuffixSorter
from callveil.llm.texts import (
    CHUNK_BYTES,
    Texts,
    iter_chunk_bounds,
    map_texts,
    counts_to_offsets,
    ragged_range,
    window_hashes,
)
from callveil.scale.joins import attach
from callveil.session import materialize, materialize_as_table

BUCKET_STRETCHES = 512

# Anchor length for each bucketing pass, as a fraction of `min_bytes`.
_ANCHOR_SHARES = (0.16, 0.64, 0.92, 1.0)
# The document key is two numeric columns, because hash aggregation supports those as buffer types.
_DOCUMENT = ["doc_id", "variant"]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_stretches: int = BUCKET_STRETCHES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes for each row of `docs` (`doc_id`, `text`).

    A UTF-8 byte is removed if it lies in a window of `min_bytes` bytes that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including overlapping ones, and matches never cross documents.
    `removed` lists the maximal runs as `(start, end)`, end exclusive; a run may split a character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows count as repeats.
    Rows with null or equal ids are separate documents. Texts of any length are searched in full. `bucket_stretches`
    limits the size of a bucket sorted by one task and does not affect the result. Other columns are ignored
    regardless of their names, and empty input produces no rows.
    """
    if min_bytes < 1 or bucket_stretches < 1:
        raise ValueError("min_bytes and bucket_stretches must be positive")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    corpus = docs.select(
        "doc_id", F.hash("text").alias("variant"), text_bytes.alias("text")
    )
    anchor_lengths = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _ANCHOR_SHARES}
    )

    unique_anchor_ranges = materialize_as_table(
        _merge_ranges_by_document(
            _find_unique_anchor_ranges(corpus, min_bytes, anchor_lengths[0])
        ),
        "lone-suffixes",
    )
    unique_range_dfs = [unique_anchor_ranges.select(*_DOCUMENT, F.inline("unique"))]
    pending = _find_unresolved_regions(
        _with_unique_suffixes(
            corpus.filter(F.length("text") >= min_bytes), unique_anchor_ranges
        ),
        min_bytes,
    )
    for anchor in anchor_lengths:
        stretches = materialize_as_table(
            _distinct_stretches(pending, min_bytes, anchor), "stretches"
        )
        is_oversized = (F.col("count") > bucket_stretches) & F.lit(anchor < min_bytes)
        oversized_buckets = materialize(
            stretches.groupBy("bucket").count().filter(is_oversized)
        )
        flagged = attach(stretches, oversized_buckets, "bucket", ["text"])
        unique_range_dfs.append(
            materialize_as_table(
                _sort_buckets(flagged.filter(F.col("count").isNull()), min_bytes),
                "unique-suffixes",
            )
        )
        if oversized_buckets.isEmpty():
            break
        pending = flagged.filter(F.col("count").isNotNull())
    return _remove_repeated_spans(
        _with_unique_suffixes(
            corpus,
            _merge_ranges_by_document(reduce(DataFrame.unionByName, unique_range_dfs)),
        ),
        min_bytes,
    )


def _sections(regions: DataFrame, min_bytes: int) -> DataFrame:
    """Split long texts into overlapping sections that partition their suffixes, to bound task memory."""
    last_start = F.length("text") - min_bytes
    offset = F.col("skipped")
    exploded = regions.withColumn(
        "skipped",
        F.explode(
            F.when(
                last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(CHUNK_BYTES))
            )
        ),
    )
    section = F.col("text").substr(offset + 1, F.lit(CHUNK_BYTES + min_bytes - 1))
    return exploded.withColumns(
        {"start": F.col("start") + offset, "text": section}
    ).drop("skipped")


def _find_unique_anchor_ranges(
    corpus: DataFrame, min_bytes: int, anchor: int
) -> DataFrame:
    """Return the ranges of suffixes whose anchor occurs only once in the corpus."""
    count_anchors = partial(_count_anchors, min_bytes=min_bytes, anchor=anchor)
    sections = _sections(corpus.withColumn("start", F.lit(0)), min_bytes)
    runs = map_texts(
        sections, count_anchors, "bucket bigint, offset int, count int, copies bigint"
    )
    runs = runs.withColumn("start", F.col("start") + F.col("offset")).withColumn(
        "end", F.col("start") + F.col("count")
    )
    # Only single-row groups pass the filter, so min() returns that row's values.
    min_exprs = [F.min(name).alias(name) for name in (*_DOCUMENT, "start", "end")]
    return (
        runs.groupBy("bucket")
        .agg(F.sum("copies").alias("copies"), *min_exprs)
        .filter(F.col("copies") == 1)
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into a sorted `unique` array, merging adjacent ranges."""
    bounds = ranges.groupBy(*_DOCUMENT).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    starts = F.sort_array(F.array_except("starts", "ends"))
    ends = F.sort_array(F.array_except("ends", "starts"))
    return bounds.select(*_DOCUMENT, F.zip_with(starts, ends, _span).alias("unique"))


def _with_unique_suffixes(corpus: DataFrame, unique_ranges: DataFrame) -> DataFrame:
    join_key = F.struct(*_DOCUMENT).alias("document")
    joined = corpus.select(join_key, "text").join(
        unique_ranges.select(join_key, "unique"), "document", "left"
    )
    return joined.select(
        "document.*", "text", F.coalesce("unique", F.array()).alias("unique")
    )


def _find_unresolved_regions(corpus: DataFrame, min_bytes: int) -> DataFrame:
    """Return the text regions containing the suffixes not yet known to be unique."""

    def make_region(gap: Column, text: Column) -> Column:
        return F.struct(
            gap["start"].alias("start"), F.lit(1).alias("copies"), text.alias("text")
        )

    gaps = _find_gaps(F.col("unique"), F.length("text") - min_bytes + 1)
    return corpus.select(
        *_DOCUMENT, F.inline(_map_spans(gaps, make_region, further=min_bytes - 1))
    )


def _distinct_stretches(regions: DataFrame, min_bytes: int, anchor: int) -> DataFrame:
    """Split regions into distinct single-bucket stretches. The source location is valid only when `copies` is 1."""
    split_texts = partial(_split_into_stretches, min_bytes=min_bytes, anchor=anchor)
    sections = _sections(
        regions.select(*_DOCUMENT, "start", "copies", "text"), min_bytes
    )
    stretches = map_texts(
        sections, split_texts, "bucket bigint, offset int, text binary"
    )
    return stretches.groupBy("bucket", "text").agg(
        *(F.min(name).alias(name) for name in _DOCUMENT),
        F.min(F.col("start") + F.col("offset")).alias("start"),
        F.sum("copies").alias("copies"),
    )


def _sort_buckets(stretches: DataFrame, min_bytes: int) -> DataFrame:
    """Return the unique suffix ranges in size-limited buckets, skipping buckets that hold only duplicated stretches."""
    members = F.collect_list(F.struct(*_DOCUMENT, "start", "copies", "text")).alias(
        "stretches"
    )
    buckets = (
        stretches.repartition("bucket")
        .groupBy("bucket")
        .agg(members, F.min("copies").alias("fewest"))
    )
    schema = stretches.select(*_DOCUMENT, "start", F.col("start").alias("end")).schema
    candidate_buckets = buckets.filter(F.col("fewest") == 1).select("stretches")
    return candidate_buckets.mapInArrow(
        partial(_find_unique_ranges, min_bytes=min_bytes), schema
    )


def _remove_repeated_spans(corpus: DataFrame, min_bytes: int) -> DataFrame:
    # Even length() copies a binary column, so compute it once per row rather than once per span.
    with_size = corpus.withColumn("size", F.length("text"))
    size = F.col("size")
    overlap = min_bytes - 1

    def to_retained_span(run: Column) -> Column:
        start = F.when(run["start"] > 0, run["start"] + overlap).otherwise(0)
        return _span(
            start, F.when(run["end"] < size - overlap, run["end"]).otherwise(size)
        )

    retained_spans = F.when(size < min_bytes, F.array(_span(F.lit(0), size))).otherwise(
        F.transform("unique", to_retained_span)
    )
    substrings = _map_spans(
        F.col("staying"), lambda _, span_bytes: span_bytes.cast("string")
    )
    return with_size.withColumn("staying", _drop_empty_spans(retained_spans)).select(
        "doc_id",
        size.cast("bigint").alias("n_bytes"),
        _find_gaps(F.col("staying"), size).alias("removed"),
        F.concat_ws("", substrings).cast("binary").alias("kept"),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _drop_empty_spans(spans: Column) -> Column:
    return F.filter(spans, lambda span: span["start"] < span["end"])


def _find_gaps(spans: Column, size: Column) -> Column:
    """Return the intervals of `[0, size)` not covered by the sorted, disjoint `spans`."""
    return _drop_empty_spans(
        F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], size),
            _span,
        )
    )


def _map_spans(
    spans: Column, func: Callable[[Column, Column], Column], further: int = 0
) -> Column:
    """Apply `func` to each span and its bytes of `text`. Binds `text` once, as each reference copies a binary column."""

    def map_span(text: Column, span: Column) -> Column:
        return func(
            span, text.substr(span["start"] + 1, span["end"] - span["start"] + further)
        )

    return bind(
        F.col("text"),
        lambda text: F.transform(spans, lambda span: map_span(text, span)),
    )


def _find_bucket_runs(
    texts: Texts, hashes: np.ndarray, min_bytes: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, chunk offset, length and bucket of each bounded run of suffixes that share a bucket."""
    window_size = min_bytes - anchor + 1
    min_hashes, covered = hashes, 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_long_enough = texts.lengths >= min_bytes
    is_boundary = np.zeros(len(min_hashes) + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[texts.offsets[:-1][is_long_enough]] = is_boundary[
        texts.offsets[1:][is_long_enough] - min_bytes + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    num_parts = -(-np.diff(boundaries) // window_size)
    run_starts = np.repeat(boundaries[:-1], num_parts) + window_size * ragged_range(
        0, num_parts
    )
    counts = np.minimum(np.repeat(boundaries[1:], num_parts) - run_starts, window_size)
    text_indices = texts.owners(run_starts)
    in_bounds = run_starts + min_bytes <= texts.offsets[text_indices + 1]
    return (
        text_indices[in_bounds],
        run_starts[in_bounds],
        counts[in_bounds],
        min_hashes[run_starts[in_bounds]],
    )


def _count_anchors(texts: Texts, min_bytes: int, anchor: int) -> dict:
    hashes = window_hashes(texts.data, anchor)
    text_indices, run_starts, counts, buckets = _find_bucket_runs(
        texts, hashes, min_bytes, anchor
    )
    # A run can contain internal duplicates, but only if its anchor repeats within it.
    hash_counts = counts + min_bytes - anchor
    occurrences = np.flatnonzero(
        hashes[ragged_range(run_starts, hash_counts)] == np.repeat(buckets, hash_counts)
    )
    copies = np.diff(np.searchsorted(occurrences, counts_to_offsets(hash_counts)))
    offsets = run_starts - texts.offsets[text_indices]
    return {
        "row": text_indices,
        "bucket": buckets.view(np.int64),
        "offset": offsets,
        "count": counts,
        "copies": copies,
    }


def _split_into_stretches(texts: Texts, min_bytes: int, anchor: int) -> dict:
    text_indices, run_starts, counts, buckets = _find_bucket_runs(
        texts, window_hashes(texts.data, anchor), min_bytes, anchor
    )
    sizes = counts + min_bytes - 1
    stretches = Texts(
        texts.data[ragged_range(run_starts, sizes)], counts_to_offsets(sizes)
    ).to_arrow()
    offsets = run_starts - texts.offsets[text_indices]
    return {
        "row": text_indices,
        "bucket": buckets.view(np.int64),
        "offset": offsets,
        "text": stretches,
    }


def _find_unique_ranges(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the unique suffix ranges, processing buckets in blocks of bounded size."""
    for batch in batches:
        bucket_offsets = counts_to_offsets(
            batch.column("stretches").value_lengths().to_numpy()
        )
        stretches = pa.RecordBatch.from_struct_array(
            batch.column("stretches").flatten()
        )
        texts = Texts.of(stretches.column("text"))
        for start, stop in iter_chunk_bounds(
            texts.offsets[bucket_offsets], CHUNK_BYTES
        ):
            low = bucket_offsets[start]
            high = bucket_offsets[stop]
            block = stretches[low:high]
            row_indices, starts, ends = _find_unique_in_block(
                texts.slice(low, high),
                bucket_offsets[start:stop] - low,
                block.column("copies").to_numpy(),
                min_bytes,
            )
            base_offsets = block.column("start").to_numpy()[row_indices]
            range_columns = [
                pa.array(base_offsets + offsets, pa.int32())
                for offsets in (starts, ends)
            ]
            yield pa.record_batch(
                block.select(_DOCUMENT).take(row_indices).columns + range_columns,
                [*_DOCUMENT, "start", "end"],
            )


def _find_unique_in_block(
    stretches: Texts, bucket_starts: np.ndarray, copies: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Sort each bucket's suffixes and return the runs of unique ones as stretch index and relative start and end."""
    data = stretches.data
    counts = stretches.lengths - min_bytes + 1
    positions = ragged_range(stretches.offsets[:-1], counts)
    order = SuffixSorter(data).sort(positions, np.add.reduceat(counts, bucket_starts))
    prefixes = np.ndarray(
        len(data) - min_bytes + 1, f"V{min_bytes}", data, strides=(1,)
    )[positions[order]]
    adjacent_matches = np.flatnonzero(prefixes[:-1] == prefixes[1:])
    is_unique = np.repeat(copies == 1, counts)
    is_unique[order[adjacent_matches]] = is_unique[order[adjacent_matches + 1]] = False

    unique_positions = positions[is_unique]
    stretch_indices = stretches.owners(unique_positions)
    run_starts = np.flatnonzero(
        np.diff(unique_positions + stretch_indices, prepend=-2) != 1
    )
    start_offsets = (
        unique_positions[run_starts] - stretches.offsets[stretch_indices[run_starts]]
    )
    return (
        stretch_indices[run_starts],
        start_offsets,
        start_offsets + np.diff(run_starts, append=len(unique_positions)),
    )
