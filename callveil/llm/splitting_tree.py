"""Allocate exact quotas to shards with the distribution of a uniform shuffle, without ranking individual items.

The root holds the per-source quotas. Each node fills the left half of its shards to capacity with a multivariate
hypergeometric sample and assigns the remaining items to the right half. All randomness is derived from a hash of the
seed and the node, so tasks are safe to retry.

Each tree handles one small group of sources. The capacity of each shard for each group is computed by recursively
splitting the group totals, which preserves the distribution.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import bind, array_sum
from callveil.scale.tasks import repartition_across_cluster
from callveil.session import materialize_as_table

SOURCES_PER_TREE = 128

_LEVELS_PER_STAGE = 6
# By Hoeffding's bound, the probability of deviating from the mean by more than sqrt(20 * n) is below double precision.
_TAIL_FACTOR = 20


def split_quotas(
    quotas: DataFrame,
    num_shards: int,
    seed: int,
    sources_per_tree: int = SOURCES_PER_TREE,
) -> DataFrame:
    """Return `(shard, source_key, first, count)` rows assigning a shard `count` of a source's slots from index `first`.

    `quotas` has the columns `source_key` and `quota`. Each slot is assigned exactly once, and shard totals differ by
    at most one. A node is a row with two counters for each of about `sources_per_tree` sources, regardless of the
    total number of sources, shards and items.
    """
    if num_shards < 1 or sources_per_tree < 2:
        raise ValueError("need at least one shard, and two sources per tree")
    num_sources, num_items = quotas.agg(
        F.count("*"), F.zeroifnull(F.sum("quota"))
    ).first()
    num_trees = max(1, math.ceil(num_sources / sources_per_tree))
    by_tree = quotas.groupBy(
        F.pmod(F.xxhash64("source_key"), F.lit(num_trees)).alias("tree")
    )
    if num_trees > 1:
        tree_quotas = by_tree.agg(F.sum("quota")).toDF("source_key", "quota")
        tree_allocations = split_quotas(tree_quotas, num_shards, seed, sources_per_tree)
        capacities = materialize_as_table(
            tree_allocations.withColumnRenamed("source_key", "tree"), "mix-room"
        )
    else:
        base_count, remainder = divmod(num_items, num_shards)
        count = base_count + (F.col("shard") < remainder).cast("bigint")
        capacities = (
            quotas.sparkSession.range(num_shards)
            .toDF("shard")
            .withColumns({"tree": F.lit(0), "count": count})
        )

    zero = F.lit(0).cast("bigint")
    root_slots = F.struct(
        "source_key", zero.alias("first"), F.col("quota").cast("bigint").alias("count")
    )
    nodes = by_tree.agg(
        zero.alias("shard"), F.sort_array(F.collect_list(root_slots)).alias("slots")
    )
    for level in reversed(range((num_shards - 1).bit_length())):
        nodes = _split_nodes(
            nodes,
            capacities,
            1 << level,
            F.xxhash64(F.lit(seed), F.lit(num_trees), F.lit(level), "tree", "shard"),
        )
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_across_cluster(
                materialize_as_table(nodes, "mix-nodes"), "tree", "shard"
            )
    return nodes.select("shard", F.inline("slots")).filter(F.col("count") > 0)


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items in `draws` draws without replacement. Deterministic for a given `seed`.

    Uses the Gumbel-max trick: a single pass accumulates log weights from successive probability ratios and keeps the
    outcome that maximizes log weight plus Gumbel noise. The sample is exact and needs no normalizing constant.
    """
    mean = F.zeroifnull(F.try_divide(draws.cast("double") * good, good + bad))
    max_deviation = (
        F.sqrt(F.least(good, bad, draws, good + bad - draws) * _TAIL_FACTOR) + 1
    )
    lower_bound = F.greatest(F.lit(0), draws - bad, F.floor(mean - max_deviation))
    upper_bound = F.least(good, draws, F.ceil(mean + max_deviation))

    def update_best(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = F.struct(
            (acc["log_weight"] - F.log(-F.log(uniform))).alias("score"),
            outcome.alias("outcome"),
        )
        ratio = (
            (good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (bad - draws + outcome + 1)
        )
        log_weight = acc["log_weight"] + F.log(ratio)
        return F.struct(
            log_weight.alias("log_weight"),
            F.greatest(acc["best"], candidate).alias("best"),
        )

    null_candidate = F.lit(None).cast("struct<score: double, outcome: bigint>")
    initial_state = F.struct(
        F.lit(0.0).alias("log_weight"), null_candidate.alias("best")
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_best
    )["best"]["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample how `draws` items split across categories of size `counts`, drawing each against the remaining ones."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("items"),
            remaining_draws.alias("draws"),
            drawn.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining_items = acc["items"] - count
        outcome = hypergeometric(
            count, remaining_items, acc["draws"], F.xxhash64(seed, F.size(acc["drawn"]))
        )
        return bind(
            outcome,
            lambda n: make_state(
                remaining_items, acc["draws"] - n, F.array_append(acc["drawn"], n)
            ),
        )

    return F.aggregate(
        counts,
        make_state(array_sum(counts), draws, F.array().cast("array<bigint>")),
        sample_category,
    )["drawn"]


def _split_nodes(
    nodes: DataFrame, capacities: DataFrame, half_width: int, seed: Column
) -> DataFrame:
    """Split each node, which covers `2 * half_width` shards starting at `shard`, in two. Empty children are dropped."""
    shard = F.col("shard")
    left_halves = capacities.filter(shard % (2 * half_width) < half_width).groupBy(
        "tree", (shard - shard % half_width).alias("shard")
    )
    with_capacity = nodes.join(
        left_halves.agg(F.sum("count").alias("left_room")), ["tree", "shard"], "left"
    )

    def make_child(
        first_shard: Column, allocate: Callable[[Column, Column], Column]
    ) -> Column:
        slots = F.filter(
            F.zip_with("slots", "drawn", allocate),
            lambda slot_range: slot_range["count"] > 0,
        )
        return F.struct(first_shard.alias("shard"), slots.alias("slots"))

    def allocate_remaining(slots: Column, drawn: Column) -> Column:
        return slots.withField("first", slots["first"] + drawn).withField(
            "count", slots["count"] - drawn
        )

    left_child = make_child(shard, lambda slots, drawn: slots.withField("count", drawn))
    drawn = multivariate_hypergeometric(
        F.col("slots.count"), F.zeroifnull("left_room"), seed
    )
    children = with_capacity.withColumn("drawn", drawn).select(
        "tree",
        F.inline(
            F.array(left_child, make_child(shard + half_width, allocate_remaining))
        ),
    )
    return children.filter(F.size("slots") > 0)
