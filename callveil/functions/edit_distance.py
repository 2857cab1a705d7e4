"""Token-level edit distance, implemented in Python because Spark's `levenshtein` only compares characters."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def edit_distance(source: Sequence[Hashable], target: Sequence[Hashable]) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn `source` into `target`.

    Uses Myers' bit-vector algorithm (JACM 1999). Each column of the dynamic programming matrix is encoded as bit
    vectors of +1 and -1 deltas, so 10,000-word calls take milliseconds and do not need to be truncated.
    """
    match_masks = defaultdict(int)
    for index, token in enumerate(source):
        match_masks[token] |= 1 << index
    mask = (1 << len(source)) - 1
    vert_pos, vert_neg = mask, 0
    for token in target:
        match_or_neg = match_masks.get(token, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return len(target) + vert_pos.bit_count() - vert_neg.bit_count()
