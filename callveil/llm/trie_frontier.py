"""Find all word pairs at edit distance 1 with a breadth-first trie search, using one join per level.

A search state `(word, position, node, edits)` means that the first `position` characters of `word` reach `node` with
that many edits. Each level joins the frontier of states with the outgoing edges. A state that reaches the end of
another word with one edit is a match. Three optimizations keep the frontier small without missing any pairs:

- There is one trie per word length. A word searches its own trie for substitutions, and the trie of words one character
  shorter for deletions. An insertion is found as a deletion from the other word.
- A single edit leaves one half of a word unchanged. Each trie is therefore built both forwards and backwards, and the
  search starts at the midpoint, skipping the nodes with the highest fan-out.
- Edges are path-compressed, so a very long word needs no more levels than a short one.

A node is identified by its trie and prefix, and has at most one edge per character. Joins on skewed nodes are salted,
so no task holds a whole trie, and the work is linear in the total number of characters in the vocabulary.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import bind, evaluate_once
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize_as_table

STATES_PER_SHARD = 20_000

_FORWARDS, _BACKWARDS = ">", "<"


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the distinct `(word, near)` pairs that differ by one inserted, deleted or substituted code point.

    `words` must have distinct, non-null values in its `word` column, and is read more than once.
    """
    frontier = _build_initial_states(words)
    levels = []
    is_skewed = True
    while not levels or not frontier.isEmpty():
        # A node never has more states than its parent, so skip the skew check after the first level without skew.
        is_skewed = (
            is_skewed
            and not frontier.groupBy("node")
            .count()
            .filter(F.col("count") > STATES_PER_SHARD)
            .isEmpty()
        )
        if is_skewed:
            moves = salted_lookup_join(
                frontier,
                _build_next_edges(frontier),
                "node",
                ["word"],
                "inner",
                STATES_PER_SHARD,
            )
        else:
            moves = frontier.join(
                _build_next_edges(frontier.repartition("node")).hint("merge"), "node"
            )
        levels.append(materialize_as_table(_advance(moves), "trie-frontier"))
        frontier = levels[-1].filter(~F.col("terminal")).drop("terminal")

    def restore_direction(text: Column) -> Column:
        return F.when(F.col("node").startswith(_BACKWARDS), F.reverse(text)).otherwise(
            text
        )

    matched_word = F.substr("node", F.instr("node", ":") + 1)
    terminal_states = reduce(DataFrame.union, levels).filter("terminal")
    return terminal_states.select(
        restore_direction(F.col("word")).alias("word"),
        restore_direction(matched_word).alias("near"),
    ).distinct()


def _build_initial_states(words: DataFrame) -> DataFrame:
    """Build four states per word, each at a trie's midpoint. `surplus` is the word's length minus the trie's word length."""

    def build_state(direction: str, length_diff: int) -> Column:
        oriented_word = F.col("word") if direction == _FORWARDS else F.reverse("word")
        length = F.length("word") - length_diff
        midpoint = F.shiftright(length + int(direction == _FORWARDS), 1)
        return F.struct(
            oriented_word.alias("word"),
            midpoint.alias("position"),
            F.concat(
                F.lit(direction),
                length.cast("string"),
                F.lit(":"),
                F.left(oriented_word, midpoint),
            ).alias("node"),
            F.lit(0).alias("edits"),
            F.lit(length_diff).alias("surplus"),
        )

    states = (
        build_state(direction, length_diff)
        for direction in (_FORWARDS, _BACKWARDS)
        for length_diff in (0, 1)
    )
    return words.select(F.inline(F.array(*states)))


def _build_next_edges(frontier: DataFrame) -> DataFrame:
    """Build one level's edges (`node`, `label`, `terminal`) from the zero-edit states of words in their own trie.

    An edge's label is the common prefix of the minimum and maximum suffix in its branch. `endings` is a bitmask with one
    hash bit set per word.
    """
    suffixes = frontier.filter((F.col("edits") == 0) & (F.col("surplus") == 0)).select(
        "node", _remaining_suffix().alias("rest")
    )
    branches = suffixes.groupBy("node", F.left("rest", F.lit(1))).agg(
        F.min("rest").alias("least"),
        F.max("rest").alias("greatest"),
        F.bit_or(_suffix_hash_bit(F.col("rest"))).alias("endings"),
    )
    min_suffix = F.col("least")
    max_suffix = F.col("greatest")
    label = F.when(min_suffix == max_suffix, min_suffix).otherwise(
        F.left(min_suffix, _common_prefix_length(min_suffix, max_suffix))
    )
    return branches.select(
        "node",
        label.alias("label"),
        (min_suffix == max_suffix).alias("terminal"),
        "endings",
    )


def _advance(moves: DataFrame) -> DataFrame:
    """Advance each state along the edges that match its word exactly or with its one allowed edit.

    The edit is applied at the first mismatch. Equal-length pairs are found only from the lexicographically smaller word.
    """
    suffix = _remaining_suffix()
    label = F.col("label")
    length_diff = F.col("surplus")
    is_unedited = F.col("edits") == 0
    matches_exactly = F.when(F.col("terminal"), suffix == label).otherwise(
        suffix.startswith(label)
    )

    def matches_with_edit_at(offset: Column) -> Column:
        edited = F.concat(
            F.left(label, offset + 1 - length_diff),
            F.substr("word", F.col("position") + offset + 2),
        )
        may_exist = F.col("endings").bitwiseAND(_suffix_hash_bit(edited)) != 0
        return (
            is_unedited
            & ((length_diff == 1) | (suffix < label))
            & edited.startswith(label)
            & may_exist
        )

    # At most one edge per node matches on the first character, so most edges can be pruned in the join itself.
    first_char_matches = F.left(suffix, F.lit(1)) == F.left(label, F.lit(1))
    candidates = moves.filter(first_char_matches | matches_with_edit_at(F.lit(0)))
    cost = F.when(matches_exactly, 0).when(
        ~first_char_matches
        | bind(_common_prefix_length(suffix, label), matches_with_edit_at),
        1,
    )
    states = candidates.select("*", evaluate_once(cost).alias("cost")).select(
        "word",
        (F.col("position") + F.length(label) + F.col("cost") * length_diff).alias(
            "position"
        ),
        F.concat("node", label).alias("node"),
        (F.col("edits") + F.col("cost")).alias("edits"),
        "surplus",
        "terminal",
    )
    return states.filter((F.col("edits") == 1) | (is_unedited & ~F.col("terminal")))


def _remaining_suffix() -> Column:
    return F.substr("word", F.col("position") + 1)


def _suffix_hash_bit(suffix: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash(suffix).bitwiseAND(63)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two different strings, using binary search."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate_length = prefix_length + F.call_function(
            "shiftleft", F.lit(1), exponent
        )
        return F.when(
            F.left(left, candidate_length) == F.left(right, candidate_length),
            candidate_length,
        ).otherwise(prefix_length)

    exponents = F.sequence(F.log2(F.length(right) + 1).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), extend_prefix)
