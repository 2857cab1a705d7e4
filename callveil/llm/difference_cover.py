"""Sort buckets of suffixes of one block of text without building its full suffix array.

A difference cover is a set of residues modulo `PERIOD` such that any two positions can be shifted into the set by the
same small offset. Once the suffixes at the cover positions are ranked, two suffixes that share their first `PERIOD`
bytes are ordered by a single rank comparison, regardless of the length of their common prefix. See Kärkkäinen, "Fast
BWT in small space by blockwise suffix sorting" (2007).
"""

import numpy as np

PERIOD = 21
# Every number from 1 to 20 is the difference of two of these residues, modulo the period.
COVER = (0, 1, 4, 14, 16)

_ON_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_SHIFT = (_ON_COVER[:, None] & _ON_COVER[None, :]).argmax(axis=2)
_KEY_BYTES = 4


class SuffixSorter:
    """Sorts a byte block's suffixes using the ranks of a difference cover sample (under a quarter of the suffixes)."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(PERIOD + _KEY_BYTES, np.uint8)])
        self._keys = np.ndarray(
            len(data) + PERIOD, f">u{_KEY_BYTES}", padded, strides=(1,)
        ).astype(np.uint32)
        sample = np.add.outer(np.arange(0, len(data), PERIOD), COVER).ravel()
        sample = sample[sample < len(data)]
        # Ranks past the end are negative and decreasing, so a suffix sorts before longer ones that start with it.
        self._sample_rank = (
            len(data) - 1 - np.arange(len(data) + PERIOD, dtype=np.int32)
        )
        self._sample_rank[sample] = self._rank_sample(sample)

    def sort(self, positions: np.ndarray, bucket_sizes: np.ndarray) -> np.ndarray:
        """Return the indices that sort the suffixes at distinct `positions` within each consecutive bucket."""
        ranks = np.repeat(np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes)
        tied = self._rank_by_prefix(positions, ranks)
        pivots = np.empty(len(positions), np.int64)
        rng = np.random.default_rng(0)
        while len(tied):
            # Run one quicksort partition step on all tied groups at once. The last write sets each group's pivot.
            rng.shuffle(tied)
            starts, group = positions[tied], ranks[tied]
            pivots[group] = starts
            shift = _SHIFT[starts % PERIOD, pivots[group] % PERIOD]
            side = (
                np.sign(
                    self._sample_rank[starts + shift]
                    - self._sample_rank[pivots[group] + shift]
                )
                + 1
            )
            tied = _refine_ranks(ranks, tied, side)
        order = np.empty_like(ranks)
        order[ranks] = np.arange(len(ranks))
        return order

    def _rank_by_prefix(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Refine `ranks` in place by at least the first `PERIOD` bytes, and return the indices that are still tied."""
        tied = np.arange(len(positions))
        for depth in range(0, PERIOD, _KEY_BYTES):
            tied = _refine_ranks(ranks, tied, self._keys[positions[tied] + depth])
        return tied

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        Only the sample is needed, since a sample position plus a multiple of the period is also a sample position.
        """
        count = len(sample)
        ranks = np.zeros(count, np.int64)
        tied = self._rank_by_prefix(sample, ranks)
        step = len(COVER)
        while len(tied):
            next_ranks = np.where(
                tied + step < count,
                count + ranks.take(tied + step, mode="clip"),
                count - 1 - tied,
            )
            tied = _refine_ranks(ranks, tied, next_ranks)
            step = 2 * step
        return ranks


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in `ranks` in place using 32-bit `keys`, and return the indices that are still tied.

    A rank is the number of items known to be smaller.
    """
    if not len(tied):
        return tied
    packed = ranks[tied] << 32 | keys
    order = np.argsort(packed)
    packed, tied, indices = packed[order], tied[order], np.arange(len(tied))
    old_ranks = packed >> 32
    old_starts, new_starts = (
        np.concatenate([[True], values[1:] != values[:-1]])
        for values in (old_ranks, packed)
    )
    ranks[tied] = (
        old_ranks
        + np.maximum.accumulate(indices * new_starts)
        - np.maximum.accumulate(indices * old_starts)
    )
    return tied[~(new_starts & np.append(new_starts[1:], True))]
