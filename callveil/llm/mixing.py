"""Mix sources by target weight and split the result into shuffled shards using only DataFrame functions.

Weights are converted to target word counts. Each source's documents are put in a seeded order, repeated as needed to
reach the target, and split into equal-sized blocks. A splitting tree allocates per-source block counts to each shard,
shards take disjoint ranges of the permuted blocks, and each shard is shuffled independently. These steps run on
metadata rows without text, and no source is ever collected into a single task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callveil.llm.documents import (
    WORD,
    document_key,
    deduplicate_by_key,
    join_documents,
)
from callveil.llm.splitting_tree import split_quotas
from callveil.scale.joins import attach
from callveil.scale.running import Ordering
from callveil.session import get_parallelism, materialize_as_table

_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, with at most `max_repeats` copies per document."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 4096
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            self.share >= 0
            and min(self.max_repeats, self.block_words, self.shard_blocks) >= 1
        ):
            raise ValueError(
                "share must not be negative, and max_repeats, block_words and shard_blocks be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """Sampling and sharding plan for a mix, without the document text.

    - `documents`: one row per document, with `key`, `source_key`, `size` in words and the input row `count`.
    - `sources`: one row per source, with `source_key`, `source`, `weight`, `source_size` and `target` in words.
    - `draws`: one row per copy, with `key`, `source_key`, `size`, `epoch`, `block`, `shard` and in-shard `position`.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return each document's sampled word count (`taken`, including repeats) and the `shards` of its copies."""
        usage = self.draws.groupBy("key", "source_key").agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        joined = attach(self.documents, self.sources, "source_key", ["key"]).join(
            usage, ["key", "source_key"], "left"
        )
        sampled_words = F.zeroifnull("taken").alias("taken")
        shards = F.coalesce("shards", F.array()).alias("shards")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            shards,
        )

    def apply(self, docs: DataFrame, place: str | None = None) -> DataFrame:
        """Return one row of `docs` per sampled copy, with all columns, ordered by shard and position.

        If `place` is given, add or replace a struct column of that name containing `shard` and `position`.
        """
        deduplicated = deduplicate_by_key(
            docs, self.documents.filter(F.col("count") > 1), "source"
        )
        slot = F.struct("shard", "position", "source_key")
        slots = self.draws.groupBy("key").agg(F.collect_list(slot).alias("slots"))
        copies = join_documents(deduplicated, slots).select(
            F.struct("docs.*").alias("row"), F.inline("decisions.slots")
        )
        source_matches = copies.filter(
            _source_key(F.col("row.source")) == F.col("source_key")
        )
        position_cols = [F.struct("shard", "position").alias(place)] if place else []
        # Shards are equal in size, so they can be range-partitioned evenly without sampling.
        n_partitions = min(
            self.shards,
            max(get_parallelism(docs.sparkSession), self.shards // _SHARDS_PER_TASK),
        )
        partitioned = source_matches.repartitionById(
            n_partitions,
            F.floor(F.col("shard") * n_partitions / self.shards).cast("int"),
        )
        doc_cols = (
            F.col("row")[name].alias(name) for name in docs.columns if name != place
        )
        return partitioned.sortWithinPartitions("shard", "position").select(
            *doc_cols, *position_cols
        )


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a weighted mix of `docs` (`doc_id`, `text`, `source`).

    `weight` is an expression over `source` and `source_rank`, its zero-based rank in code point order. Null is treated
    as a separate source and sorts last; null or negative weights count as zero. Each target is capped at `max_repeats`
    times the source size, and the excess is redistributed by weight. Documents are never truncated, so a source's word
    count can differ from its target by up to half a document.

    Null or empty texts have size 0 and are never sampled. Rows are deduplicated on id, text and source; other rows stay
    separate even if their ids are equal or null. The plan is deterministic for the same rows and seed. Extra columns
    are ignored regardless of name, and empty input produces an empty mix.
    """
    size = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("bigint").alias("size")
    )
    metadata = docs.select(
        document_key(), _source_key(F.col("source")).alias("source_key"), size
    )
    documents = materialize_as_table(
        metadata.groupBy(*metadata.columns).count(), "mix-sizes"
    )
    sources = materialize_as_table(
        _compute_targets(_weighted_sources(documents, weight), config), "mix-sources"
    )
    copies = materialize_as_table(
        _sample_copies(documents, sources, config), "mix-copies"
    )
    return MixPlan(documents, sources, *_assign_shards(copies, config))


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves source order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _weighted_sources(documents: DataFrame, weight: Column) -> DataFrame:
    key = F.col("source_key")
    ordering = Ordering("all", ["source_key"])
    sizes = materialize_as_table(
        documents.groupBy(key).agg(
            F.sum("size").alias("source_size"), F.lit(0).alias("all")
        ),
        "mix-sources",
    )
    ranked = ordering.sum_before(ordering.arrange(sizes), F.lit(1), "source_rank")
    with_source = ranked.withColumn(
        "source", F.when(key != "1", F.substr(key, F.lit(2)))
    )
    weighted = with_source.select(
        key, "source", F.greatest(weight, F.lit(0.0)).alias("weight"), "source_size"
    )
    return materialize_as_table(weighted, "mix-sources")


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= limit)
        remaining_words = F.sum("source_size") * float(config.share) - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit)
            )
        words_per_weight = next_words_per_weight


def _sample_copies(
    documents: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per sampled copy, with the source block in which it starts.

    Each source contributes full epochs, then the longest prefix of its seeded order that still fits the target, then
    the one extra document, if any, that brings the total closest to the target.
    """
    size = F.col("size")
    word_offset = F.col("before")
    source_size = F.col("source_size")
    ordering = Ordering("source_key", ["draw", "key"])
    hashed = (
        documents.filter(size > 0)
        .drop("count")
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "key"))
    )
    with_offsets = attach(
        ordering.sum_before(ordering.arrange(hashed), size, "before"),
        sources,
        "source_key",
        ["key"],
    )
    with_offsets = materialize_as_table(
        with_offsets.withColumn("epochs", F.floor(F.col("target") / source_size)),
        "mix-order",
    )

    remaining_words = F.col("target") - F.col("epochs") * source_size
    overflow_docs = with_offsets.filter(word_offset + size > remaining_words)
    prefix_sizes = materialize_as_table(
        overflow_docs.groupBy("source_key").agg(F.min(word_offset).alias("filled")),
        "mix-ends",
    )
    shortfall = remaining_words - F.col("filled")
    candidates = attach(overflow_docs, prefix_sizes, "source_key", ["key"]).filter(
        size < 2 * shortfall
    )
    best_fit = F.min(F.struct(F.abs(size - shortfall), "before", "filled")).alias(
        "closer"
    )
    best_fit_docs = materialize_as_table(
        candidates.groupBy("source_key").agg(best_fit), "mix-ends"
    )

    is_best_fit = F.col("closer.before").eqNullSafe(word_offset)
    repeats = F.col("epochs") + (
        (word_offset + size <= remaining_words) | is_best_fit
    ).cast("int")
    sampled = attach(with_offsets, best_fit_docs, "source_key", ["key"]).filter(
        repeats > 0
    )
    copies = sampled.withColumn("epoch", F.explode(F.sequence(F.lit(0), repeats - 1)))
    offset_in_epoch = F.when(
        is_best_fit & (F.col("epoch") == F.col("epochs")), F.col("closer.filled")
    ).otherwise(word_offset)
    block = F.floor(
        (F.col("epoch") * source_size + offset_in_epoch) / config.block_words
    )
    return copies.select("key", "source_key", "size", "epoch", block.alias("block"))


def _assign_shards(copies: DataFrame, config: MixConfig) -> tuple[DataFrame, int]:
    """Assign each copy a shard and a position within it. Return the assignments and the shard count."""
    seed = F.lit(config.seed)
    ordering = Ordering("source_key", ["draw", "block"])
    blocks = materialize_as_table(
        copies.select("source_key", "block").distinct(), "mix-blocks"
    )
    permuted = ordering.arrange(
        blocks.withColumn("draw", F.xxhash64(seed, "source_key", "block"))
    )
    n_shards = max(1, math.ceil(blocks.count() / config.shard_blocks))
    quotas = split_quotas(
        blocks.groupBy("source_key").agg(F.count("*").alias("quota")),
        n_shards,
        config.seed,
    )
    slots = quotas.withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    block_shards = ordering.sum_before(permuted, F.lit(1), "slot").join(
        slots.hint("merge"), ["source_key", "slot"]
    )
    sharded = copies.join(
        block_shards.select("source_key", "block", "shard"), ["source_key", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "epoch", "key"), "key", "source_key", "epoch"
    )
    return (
        sharded.select(
            *copies.columns,
            "shard",
            (F.row_number().over(shard_window) - 1).alias("position")
        ),
        n_shards,
    )
