"""Test that skew-resistant operators match standard Spark results and that physical plans scale to large inputs."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callveil.operators.analysis import lookup_transcripts
from callveil.operators.calls import aggregate_latest_calls
from callveil.operators.muting import REQUESTS_PER_BUNDLE, attach_audio
from callveil.queries.catalog import QUERIES
from callveil.scale import components, joins, tasks
from callveil.scale.components import connected_components
from callveil.scale.running import Ordering
from callveil.sources.warehouse import Warehouse
from tests.builders import (
    make_nonsilent_wav,
    append_table_file,
    recording_row,
    spoken_word_rows,
    transcript_row,
    transcript_json,
    word_item,
)
from tests.compare import assert_same_rows, get_physical_plan, rows


@pytest.fixture
def lopsided(spread_spark):
    """Return 6,000 skewed rows: one third share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spread_spark.range(6000).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 50), 0) AS value"
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(lopsided, how):
    lookup_df = lopsided.filter("key <> '7'").groupBy("key").count()
    joined_df = joins.salted_lookup_join(
        lopsided, lookup_df, "key", ["id"], how, rows_per_shard=20
    )
    assert_same_rows(
        joined_df, lopsided.join(lookup_df, "key", how).select(*joined_df.columns)
    )
    assert max_partition_fraction(joined_df.filter("count IS NULL OR count > 0")) < 0.17


def test_hot_keys_beyond_broadcast_limit_are_still_joined(lopsided, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    lookup_df = lopsided.groupBy("key").count()
    joined_df = joins.salted_lookup_join(
        lopsided, lookup_df, "key", ["id"], rows_per_shard=2
    )
    assert_same_rows(
        joined_df, lopsided.join(lookup_df, "key", "left").select(*joined_df.columns)
    )


def test_salted_group_size_is_bounded_regardless_of_hot_key_count(
    lopsided, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    groups_df = joins.collect_salted_groups(lopsided, "key", ["id"], rows_per_shard=20)
    assert groups_df.agg(F.max(F.size("members"))).first()[0] == 40
    assert groups_df.select("key", "shard").distinct().count() == groups_df.count()
    assert_same_rows(
        groups_df.select("key", F.inline("members")).select(*lopsided.columns), lopsided
    )
    assert get_physical_plan(groups_df).count("Exchange hashpartitioning(key") == 1


@pytest.mark.parametrize("spread_by", [(), ["request_id"]])
def test_fetch_returns_same_audio_when_keys_exceed_broadcast_limit(
    sample, monkeypatch, spread_by
):
    def fetch_audio_digests():
        audio_df = sample.audio_bucket().fetch(
            sample.table("analyze_requests"), "audio_key", spread_by
        )
        return audio_df.select("request_id", F.md5("content"))

    baseline_df = fetch_audio_digests()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    # A Bloom filter this small passes nearly every key; false positives must not affect the result.
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    assert ("BroadcastHashJoin [audio_key" in get_physical_plan(baseline_df)) == (
        not spread_by
    )
    assert "BroadcastHashJoin [audio_key" not in get_physical_plan(
        fetch_audio_digests()
    )
    assert_same_rows(fetch_audio_digests(), baseline_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 200)
    numbers_df = spread_spark.range(50_000)
    filtered_df = joins.bloom_filter_by_keys(
        numbers_df, numbers_df.filter("id < 1000"), "id"
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() < 2000
    )


@pytest.fixture
def scattered(spread_spark, warehouse):
    """Return a warehouse with six calls in separate files and a micro-batch that requests one of them."""
    folder = warehouse().folder
    for n in range(6):
        append_table_file(
            folder, "recordings", [recording_row(f"{n}.wav", make_nonsilent_wav(1))]
        )
        append_table_file(
            folder,
            "transcript_files",
            [transcript_row(f"{n}.wav", transcript_json([word_item("hello")]))],
        )
        append_table_file(
            folder,
            "spoken_words",
            spoken_word_rows(n, f"{n}.wav", "old words")
            + spoken_word_rows(10 + n, f"{n}.wav", "new words", 5),
        )
    batch_df = spread_spark.createDataFrame(
        [("3.wav", "redacted-3.wav.json")], "audio_key string, transcript_key string"
    )
    return Warehouse(spread_spark, folder), batch_df


@pytest.mark.parametrize(
    ("payload", "read"),
    [
        (
            "content",
            lambda tables, batch_df: tables.audio_bucket().fetch(batch_df, "audio_key"),
        ),
        (
            "content",
            lambda tables, batch_df: tables.audio_bucket().fetch(
                batch_df, "audio_key", ["transcript_key"]
            ),
        ),
        (
            "body",
            lambda tables, batch_df: lookup_transcripts(
                batch_df, tables.transcript_bucket()
            ),
        ),
        (
            "content",
            lambda tables, batch_df: aggregate_latest_calls(
                tables.table("spoken_words"), batch_df
            ),
        ),
    ],
    ids=["audio", "hot audio", "bodies", "words"],
)
def test_micro_batch_lookup_prunes_rows_and_files_by_key(
    scattered, monkeypatch, payload, read
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result_df = read(*scattered)
    plan_lines = get_physical_plan(result_df).splitlines()
    (scan_index,) = (
        n
        for n, line in enumerate(plan_lines)
        if "FileScan" in line and f"{payload}#" in line
    )
    first_join_or_shuffle = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Join|Exchange", line)
    )
    assert re.search("BroadcastHashJoin .*LeftSemi", first_join_or_shuffle)

    # Corrupt the non-matching files to verify that they are not opened after pruning.
    for path in Path(scattered[0].folder).glob("*.parquet/*.parquet"):
        if "3.wav" not in str(pq.read_table(path).to_pylist()):
            path.write_bytes(b"made unreadable")
    assert len(result_df.collect()) == 1


def test_hot_recording_is_attached_once_per_request_bundle(spread_spark, warehouse):
    bucket = Warehouse(
        spread_spark,
        warehouse(recordings=[recording_row("hot.wav", make_nonsilent_wav(1))]).folder,
    ).audio_bucket()
    requests_df = spread_spark.range(10 * REQUESTS_PER_BUNDLE).withColumn(
        "audio_key", F.lit("hot.wav")
    )
    sizes = [
        size
        for (size,) in rows(
            attach_audio(requests_df, bucket, ["id"]), F.size("members")
        )
    ]
    assert len(sizes) == 10 and sum(sizes) == requests_df.count()


def test_running_aggregates_match_window_functions_and_distribute_hot_keys(lopsided):
    input_df = lopsided.fillna({"key": "other"})
    value = F.col("value")
    ordering = Ordering("key", ["id"])
    partitioned_df = ordering.arrange(input_df)
    assert max_partition_fraction(partitioned_df) < 0.17
    actual_df = ordering.sum_before(partitioned_df, value, "sum")
    actual_df = ordering.min_after(
        ordering.max_before(actual_df, value, "max"), value, "min"
    )
    window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    expected_df = input_df.select(
        "id",
        F.zeroifnull(F.sum(value).over(window.orderBy("id"))).alias("sum"),
        F.max(value).over(window.orderBy("id")).alias("max"),
        F.min(value).over(window.orderBy(F.desc("id"))).alias("min"),
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_connected_components_of_chain_star_and_ring(spread_spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 50)
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 600)
    chain = nodes[:300]
    star = nodes[300:550]
    ring = nodes[550:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    rng.shuffle(edges)
    actual_df = connected_components(
        spread_spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = {
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    }
    assert rows(actual_df) == sorted(expected, key=repr)


def test_large_results_are_returned_in_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(tasks, "FLUSH_BYTES", 10)
    result_df = tasks.add_computed_columns(
        spark.range(9, numPartitions=1),
        lambda n: {"data": bytes(n)},
        ["id"],
        "data binary",
    )
    assert rows(result_df) == [(n, bytes(n)) for n in range(9)]


@pytest.mark.parametrize(
    "name",
    [
        "pii_detections",
        "webhook_payloads",
        "pii_rate_spikes",
        "reconcile_buckets",
        "approx_distinct_uploads",
    ],
)
def test_each_body_is_parsed_once(spark, sample_dir, name):
    assert (
        get_physical_plan(QUERIES[name](spark, sample_dir)).count(
            "from_json(StructField(values"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["detect_pii_spans", "redact_timed_words", "redact_selected_entities"]
)
def test_redaction_shuffles_once_and_applies_rules_once_in_jvm(
    spark, sample_dir, rules, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == ["hashpartitioning(job_id"]
    assert plan.count("$3") == len(rules)
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    ["reconcile_buckets", "intake_funnel", "trace_redaction_loops", "job_outcomes"],
)
def test_metadata_queries_do_not_read_audio_content(spark, sample_dir, name):
    assert "content:binary" not in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_audio_fetch_avoids_shuffle_when_keys_fit_broadcast_limit(sample):
    audio_df = sample.audio_bucket().fetch(
        sample.table("analyze_requests").select("audio_key"), "audio_key"
    )
    assert "hashpartitioning" not in get_physical_plan(audio_df)


@pytest.mark.parametrize("name", ["top_exposed_recordings", "pii_cue_phrases"])
def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )
