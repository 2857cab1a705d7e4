"""Tests for source mixing: per-source targets, the splitting tree and shard assignment."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callveil.llm.mixing import MixConfig, plan_mix
from callveil.llm.queries import source_mix
from callveil.llm.splitting_tree import hypergeometric, split_quotas
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    """Compute targets with weights 1, 2, 3 in source order, capped at 3x source size with the excess redistributed."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(report, entries):
    sizes = defaultdict(list)
    sampled_words = Counter()
    for _, text, source in entries:
        sizes[source].append(count_words(text))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (n, count_words(text)) for n, text, _ in entries
    )
    for row in report:
        assert (row.source_size, row.target) == (
            sum(sizes[row.source]),
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.shards) <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= max(sizes[source]) / 2
        for source, target in targets.items()
    )


def test_draws_follow_hypergeometric_distribution(spark):
    params = spark.createDataFrame(
        [(6, 9, 7), (5, 1, 5), (0, 0, 0), (10**7,) * 3], "good long, bad long, n long"
    )
    trials = params.withColumn(
        "salt",
        F.explode(F.sequence(F.lit(1), F.when(F.col("n") < 9, 6000).otherwise(60))),
    )
    outcomes = defaultdict(Counter)
    for good, bad, n, successes in trials.withColumn(
        "salt", hypergeometric(*map(F.col, trials.columns))
    ).collect():
        outcomes[good, bad, n][successes] += 1
    stddev = math.sqrt(
        sum(
            (successes - 5e6) ** 2
            for successes in outcomes.pop((10**7,) * 3).elements()
        )
        / 60
    )
    assert stddev == pytest.approx(math.sqrt(1e7 / 8), rel=0.3)
    for (good, bad, n), counts in outcomes.items():
        for successes in range(n + 1):
            prob = (
                math.comb(good, successes)
                * math.comb(bad, n - successes)
                / math.comb(good + bad, n)
            )
            assert abs(counts[successes] - 6000 * prob) <= 4 * math.sqrt(
                6000 * prob * (1 - prob)
            )


@pytest.mark.parametrize(("shards", "small_sources"), [(1, 0), (77, 0), (5, 30_000)])
def test_split_quotas_assigns_each_slot_once_and_balances_shards(
    spark, shards, small_sources
):
    quotas = {"a": 1000, "b": 1, "c": 333, "d": 0} | {
        str(n): n % 4 for n in range(small_sources)
    }
    allocations = split_quotas(
        spark.createDataFrame(list(quotas.items()), "source_key string, quota int"),
        shards,
        0,
    )
    slots, totals = defaultdict(list), Counter()
    for shard, source, first_slot, count in allocations.collect():
        slots[source] += range(first_slot, first_slot + count)
        totals[shard] += count
    assert all(
        sorted(slots[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert (
        sorted(totals) == list(range(shards))
        and max(totals.values()) - min(totals.values()) <= 1
    )


def test_many_small_trees_match_uniform_shuffle_distribution(spark):
    n_sources, quota, n_shards = 1500, 6, 3
    quotas = spark.range(n_sources).select(
        F.col("id").cast("string").alias("source_key"), F.lit(quota).alias("quota")
    )
    observed = Counter(
        rows(split_quotas(quotas, n_shards, 0, sources_per_tree=12), "shard", "count")
    )
    n_slots = n_sources * quota
    shard_size = n_sources * quota // n_shards
    for count in range(1, quota + 1):
        prob = (
            math.comb(shard_size, count)
            * math.comb(n_slots - shard_size, quota - count)
            / math.comb(n_slots, quota)
        )
        for shard in range(n_shards):
            assert abs(observed[shard, count] - n_sources * prob) <= 4 * math.sqrt(
                n_sources * prob * (1 - prob)
            )


def test_mix_handles_skewed_sources_and_edge_case_rows(spread_spark):
    sources = ["hot"] * 5 + ["", "Z", "é", None, "\uffff", "🎵"]
    entries = [
        (n, random_text(n, 5 + n % 20), "en", sources[n % 11]) for n in range(400)
    ]
    entries += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, random_text("other", 9), "en", "Z"),
        entries[0],
    ]
    entries += [
        (500, None, "en", "wordless"),
        (501, "tiny source", "en", "tiny"),
        (501, "tiny source", "en", "Z"),
    ]
    docs = with_conflicting_columns(documents(spread_spark, entries))
    weight = F.col("source_rank") % 3 + 1
    config = MixConfig(block_words=40, shard_blocks=16)
    plan = plan_mix(docs, weight, config)
    report = plan.report().collect()
    assert_meets_targets(
        report, {(doc_id, text, source) for doc_id, text, _, source in entries}
    )

    draws = sorted(plan.draws.collect(), key=lambda draw: (draw.shard, draw.position))
    assignments = {(draw.source_key, draw.block, draw.shard) for draw in draws}
    block_counts = Counter(shard for _, _, shard in assignments)
    assert (
        len(assignments) == len({assignment[:2] for assignment in assignments})
        and max(block_counts.values()) - min(block_counts.values()) <= 1
    )
    assert all(
        len(
            {
                source
                for source, _, assigned_shard in assignments
                if assigned_shard == shard
            }
        )
        > 2
        for shard in block_counts
    )
    assert rows(plan_mix(docs.repartition(5), weight, config).draws) == sorted(
        map(tuple, draws), key=repr
    )

    mixed_df = plan.apply(docs)
    output_ids = [row.doc_id for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns and Counter(output_ids) == Counter(
        draw.key.doc_id for draw in draws
    )
    first_shard_ids = [draw.key.doc_id for draw in draws if draw.shard == 0]
    assert any(
        output_ids[i : i + len(first_shard_ids)] == first_shard_ids
        for i in range(len(output_ids))
    )


def test_mix_caps_repeats_of_long_text_and_skips_zero_weight_sources(spark):
    docs = documents(
        spark,
        [
            (0, "a " * 300_000, "en", "long"),
            (1, "b", "en", "unwanted"),
            (2, "c", "en", None),
        ],
    )
    weight = F.when(F.col("source") == "long", 1).when(
        F.col("source") == "unwanted", -1
    )
    report = plan_mix(docs, weight, MixConfig(share=9, max_repeats=2)).report()
    assert rows(report, "doc_id", "target", "taken") == [
        (0, 600_000, 600_000),
        (1, 0, 0),
        (2, 0, 0),
    ]


def test_empty_table(spark):
    docs = documents(spark, [])
    plan = plan_mix(docs, F.lit(1))
    assert plan.report().isEmpty() and plan.apply(docs).isEmpty()


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    report = source_mix(spark, sample_dir)
    entries = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert_meets_targets(report.collect(), entries)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))
