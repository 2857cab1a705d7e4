"""A hierarchical index that links 64-bit fingerprints within a given Hamming distance.

Fingerprints that are adjacent in Gray code order share many bits. Each index node covers a range of that order and
stores only its members' common bit pattern, as their bitwise AND (`every`) and bitwise OR (`some`). The bits that are
fixed in both of two nodes but differ give a lower bound on the Hamming distance. The bound never decreases at deeper
levels, so a node pair that exceeds the threshold is pruned along with its subtrees. See Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce" (EDBT 2015).

There is one tree per cell, a bucket of fingerprints that match exactly on certain bit blocks. Any linked pair must
share a cell. Pages of fingerprints are searched within tasks and the upper levels with joins, so no task has to load
an entire cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.llm.texts import iter_chunk_bounds, counts_to_offsets, ragged_range
from callveil.scale.components import spanning_stars
from callveil.scale.running import Ordering
from callveil.session import materialize_as_table

PAGE_SIZE = 2048

_BITS = 64
_UPPER_FAN_OUT = 16
_LOWER_FAN_OUT = 2
_PAIRS_PER_STEP = 1 << 16
_FINGERPRINTS_PER_CHUNK = 1 << 18


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges `(left, right)` with the same connected components as the graph of pairs within `max_distance`.

    `fingerprints` must be materialized and have distinct values in `fingerprint`. Each task emits a spanning forest of
    the pairs it finds, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")
    masks = cell_masks(fingerprints.count(), max_distance, page_size)
    pages = materialize_as_table(
        _build_pages(fingerprints, masks, page_size), "fingerprint-pages"
    )
    last_page = pages.agg(F.max("node")).first()[0] or 0
    height = 0
    while _UPPER_FAN_OUT**height <= last_page:
        height += 1
    pairs = None
    for level in reversed(range(height)):
        parents = _join_node_pairs(
            _build_parent_nodes(pages, _UPPER_FAN_OUT**level), pairs
        )
        pairs = materialize_as_table(
            _find_close_child_pairs(parents, max_distance), "close-nodes"
        )
    page_pairs = _join_node_pairs(pages, pairs).select(
        "left", F.when(~F.col("same"), F.col("right")).alias("right")
    )
    return page_pairs.mapInArrow(
        partial(_link_pages, max_distance=max_distance), "left bigint, right bigint"
    )


def cell_masks(count: int, max_distance: int, page_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    Of `max_distance + num_shared` blocks, at least `num_shared` must be identical. More shared blocks mean more masks
    but smaller cells, so use the fewest (up to three) for which `count` fingerprints fill about one page per cell.
    """
    num_shared = next(
        (
            n
            for n in (1, 2)
            if count <= page_size * 2 ** (_BITS * n / (max_distance + n))
        ),
        3,
    )
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(range(_BITS), max_distance + num_shared)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_shared)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def gray_rank(code: Column) -> Column:
    """Return the index of `code` in the reflected Gray sequence, minus 2 ** 63 so it sorts correctly when signed."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    """Split each cell, in Gray code order, into numbered pages with their bit pattern and fingerprints (`below`)."""
    code = F.col("fingerprint")
    cells = F.array(
        *(F.xxhash64(F.lit(mask), code.bitwiseAND(F.lit(mask))) for mask in masks)
    )
    entries = fingerprints.select(code, gray_rank(code).alias("rank")).withColumn(
        "cell", F.explode(cells)
    )
    order = Ordering("cell", ["rank"])
    indexed = order.sum_before(order.arrange(entries), F.lit(1), "place")
    return indexed.groupBy(
        "cell", F.floor(F.col("place") / page_size).alias("node")
    ).agg(
        F.bit_and(code).alias("every"),
        F.bit_or(code).alias("some"),
        F.sort_array(F.collect_list(F.struct("rank", code)))["fingerprint"].alias(
            "below"
        ),
    )


def _build_parent_nodes(pages: DataFrame, pages_per_child: int) -> DataFrame:
    """Build the nodes of one upper level, each with its children's bit patterns in `below`."""
    children = pages.groupBy(
        "cell", F.floor(F.col("node") / pages_per_child).alias("child")
    ).agg(F.bit_and("every").alias("every"), F.bit_or("some").alias("some"))
    return children.groupBy(
        "cell", F.floor(F.col("child") / _UPPER_FAN_OUT).alias("node")
    ).agg(F.collect_list(F.struct("child", "every", "some")).alias("below"))


def _join_node_pairs(nodes: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Return the child lists to compare, for each node paired with itself and for each candidate pair in `pairs`."""
    children = F.col("below")
    self_pairs = nodes.select(
        "cell",
        children.alias("left"),
        children.alias("right"),
        F.lit(True).alias("same"),
    )
    self_pairs = self_pairs.filter(F.size("left") > 1)
    if pairs is None:
        return self_pairs
    for side in ("left", "right"):
        side_nodes = nodes.select(
            "cell", F.col("node").alias(f"{side}_node"), children.alias(side)
        )
        pairs = pairs.join(side_nodes.hint("merge"), ["cell", f"{side}_node"])
    return self_pairs.union(pairs.select("cell", "left", "right", F.lit(False)))


def _find_close_child_pairs(parents: DataFrame, max_distance: int) -> DataFrame:
    children = parents.withColumn("left", F.explode("left")).withColumn(
        "right", F.explode("right")
    )
    left, right = F.col("left"), F.col("right")
    only_left = left["every"].bitwiseAND(F.bitwise_not(right["some"]))
    only_right = right["every"].bitwiseAND(F.bitwise_not(left["some"]))
    is_close = (left["child"] < right["child"]) & (
        F.bit_count(only_left.bitwiseOR(only_right)) <= max_distance
    )
    return children.filter(is_close).select(
        "cell", left["child"].alias("left_node"), right["child"].alias("right_node")
    )


@dataclass(frozen=True)
class _Level:
    """One tree level across multiple pages. The children of node `i` are in `range(children[i], children[i + 1])`."""

    every: np.ndarray
    some: np.ndarray
    children: np.ndarray | None = None

    def differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (self.every[left] & ~self.some[right])
            | (self.every[right] & ~self.some[left])
        )

    def child_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_offset, right_offset = np.divmod(
            np.arange(_LOWER_FAN_OUT**2)[:, None], _LOWER_FAN_OUT
        )
        left_ids = self.children[left] + left_offset
        right_ids = self.children[right] + right_offset
        valid = (
            (left_ids < self.children[left + 1])
            & (right_ids < self.children[right + 1])
            & (left_ids <= right_ids)
        )
        return left_ids[valid], right_ids[valid]


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from comparing each `left` page with its `right` page, or with itself if `right` is null."""
    for batch in batches:
        sizes = np.stack(
            [side.value_lengths().fill_null(0).to_numpy() for side in batch.columns]
        )
        for start, stop in iter_chunk_bounds(
            counts_to_offsets(sizes.sum(axis=0)), _FINGERPRINTS_PER_CHUNK
        ):
            codes = np.concatenate(
                [side[start:stop].flatten().to_numpy() for side in batch.columns]
            )
            lengths = sizes[:, start:stop]
            has_right = sizes[1, start:stop] > 0
            left = np.arange(stop - start)
            right = np.where(has_right, len(left) + np.cumsum(has_right) - 1, left)
            edges = np.empty((2, 0), np.int64)
            compacted_size = 0
            for pairs in _search_close_pairs(
                _build_levels(codes, lengths[lengths > 0]), left, right, max_distance
            ):
                edges = np.hstack([edges, codes[pairs]])
                if edges.shape[1] > 2 * compacted_size + _PAIRS_PER_STEP:
                    edges = spanning_stars(edges)
                    compacted_size = edges.shape[1]
            yield pa.record_batch(list(spanning_stars(edges)), ["left", "right"])


def _build_levels(codes: np.ndarray, sizes: np.ndarray) -> list[_Level]:
    """Build tree levels bottom-up over consecutive pages of the given `sizes`, ending with one root per page."""
    levels = [_Level(codes.view(np.uint64), codes.view(np.uint64))]
    while sizes.max() > 1:
        offsets = counts_to_offsets(sizes)
        sizes = -(-sizes // _LOWER_FAN_OUT)
        starts = np.repeat(offsets[:-1], sizes) + _LOWER_FAN_OUT * ragged_range(
            0, sizes
        )
        every = np.bitwise_and.reduceat(levels[-1].every, starts)
        some = np.bitwise_or.reduceat(levels[-1].some, starts)
        levels.append(_Level(every, some, np.append(starts, offsets[-1])))
    return levels


def _search_close_pairs(
    levels: list[_Level], left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of close fingerprints under the given top-level node pairs, depth-first to bound memory."""
    *lower_levels, top_level = levels
    is_close = top_level.differences(left, right) <= max_distance
    left, right = left[is_close], right[is_close]
    if not lower_levels:
        yield np.stack([left, right])[:, left != right]
        return
    for start in range(0, len(left), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        yield from _search_close_pairs(
            lower_levels,
            *top_level.child_pairs(left[chunk], right[chunk]),
            max_distance,
        )
