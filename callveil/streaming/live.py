"""Incrementally updated tables derived from transcripts, recognized words and mute requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callveil.functions.times import truncate_to_hour
from callveil.operators.calls import CALL_KEY, aggregate_selected_calls
from callveil.operators.mute_requests import (
    deduplicate_requests,
    merge_overlapping_intervals,
    requested_intervals,
    validate_mute_requests,
)
from callveil.operators.redaction import hidden_items
from callveil.operators.transcripts import redactions_by_type
from callveil.rules import Rule
from callveil.session import materialize, run_concurrently
from callveil.sinks.outputs import Outputs
from callveil.sinks.tables import KeyedTable
from callveil.streaming.runner import start_stream
from callveil.vocabulary import TAG


def hourly_counts_table(outputs: Outputs) -> KeyedTable:
    """Return the table of redaction counts, transcript counts and spoken duration per hour and entity type."""
    return outputs.keyed_table("hourly_counts", "hour_start", "entity_type")


def hidden_items_table(outputs: Outputs) -> KeyedTable:
    """Return the table of current `hidden_items`, with one row per call."""
    return outputs.keyed_table("hidden_items", *CALL_KEY)


def coverage_table(outputs: Outputs) -> KeyedTable:
    """Return the table of mute request counts and merged mute duration per recording."""
    return outputs.keyed_table("coverage", "audio_key").hashed_by("audio_key")


def start_hourly_counts(
    files: DataFrame, outputs: Outputs, every: str | None = None, tag: str = TAG
) -> StreamingQuery:
    """Keep the `hourly_counts_table` up to date. Late files count toward the hour of their modification time."""
    hour = truncate_to_hour(F.col("modified_at")).alias("hour_start")
    counts = (
        redactions_by_type(files, tag)
        .groupBy(hour, "entity_type")
        .agg(
            F.sum(F.size("redactions")).alias("redactions"),
            F.count("*").alias("transcripts"),
            F.sum("total_ms").alias("total_ms"),
        )
    )
    return start_stream(counts, hourly_counts_table(outputs), outputs, every=every)


def start_live_redaction(
    spoken_words: DataFrame,
    rules: Sequence[Rule],
    outputs: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the `hidden_items_table` up to date as words arrive.

    The query is stateless. Words are appended to the `words` table, and each batch rescans the affected calls,
    reading only their partitions. This detects numbers split across batches and lets a late word retract an
    item. `words` is unredacted, so it needs the same access controls as the recognizer's output.
    """
    words = outputs.table("words").hashed_by("job_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_keys = materialize(batch.select(*CALL_KEY).distinct())
        calls = aggregate_selected_calls(
            words.read(batch.schema, near=affected_keys), affected_keys
        )
        hidden_items_table(outputs).upsert(hidden_items(calls, rules), batch_id)

    return start_stream(spoken_words, words, outputs, process_batch, every)


def start_mute_coverage(
    requests: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Keep the `coverage_table` up to date, and write rejected requests to `quarantine`.

    New intervals are merged with the existing rows for their keys in the `stretches` table. A key's intervals
    are never collected into a single state value or task.
    """
    coverage = coverage_table(outputs)
    intervals_table = outputs.keyed_table(
        "stretches", "audio_key", "start_ms"
    ).hashed_by("audio_key")

    def process_batch(validated: DataFrame, batch_id: int) -> None:
        is_rejected = F.isnotnull("error_code")
        new_counts = validated.filter(F.col("audio_key") != "").select(
            "audio_key",
            (~is_rejected).cast("bigint").alias("accepted"),
            is_rejected.cast("bigint").alias("rejected"),
            F.col("received_at").alias("last_received_at"),
        )
        affected_keys = new_counts.select("audio_key").distinct()
        intervals = requested_intervals(validated).drop("request_id")
        stored = intervals_table.read(
            intervals.schema, before=batch_id, among=affected_keys
        )
        merged = materialize(
            merge_overlapping_intervals(intervals.unionByName(stored)).drop(
                "stretch_pos"
            )
        )
        all_counts = new_counts.unionByName(
            coverage.read(new_counts.schema, before=batch_id, among=affected_keys)
        )
        updated = (
            all_counts.unionByName(merged, allowMissingColumns=True)
            .groupBy("audio_key")
            .agg(
                F.sum("accepted").alias("accepted"),
                F.sum("rejected").alias("rejected"),
                F.count("start_ms").cast("int").alias("stretches"),
                F.zeroifnull(F.sum(F.col("end_ms") - F.col("start_ms"))).alias(
                    "covered_ms"
                ),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        rejected = (
            validated.filter(is_rejected)
            .drop("intervals")
            .withColumnRenamed("error_code", "reason")
        )
        run_concurrently(
            outputs.spark,
            lambda: intervals_table.replace(stored, merged, batch_id),
            lambda: coverage.upsert(updated, batch_id),
            lambda: outputs.table("quarantine").append(rejected, batch_id),
        )

    validated = validate_mute_requests(deduplicate_requests(requests))
    return start_stream(
        validated, outputs.table("requests"), outputs, process_batch, every
    )
