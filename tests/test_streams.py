"""Streaming results match batch results when input is split, duplicated, reordered or interrupted."""

import hashlib
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from callveil.objects import ObjectFolder
from callveil.plans.muting import mute_recordings
from callveil.queries import BOTH_CHANNELS_SETTINGS
from callveil.queries.sql import build_statement
from callveil.settings import Settings
from callveil.sinks.tables import KeyedTable, Table
from callveil.sources.buckets import FolderBucket
from callveil.sources.folders import watch_transcript_files
from callveil.sources.warehouse import Warehouse
from callveil.streaming import automatic, events, live
from tests import awkward
from tests.builders import (
    transcript_event,
    at,
    delivery_row,
    make_nonsilent_wav,
    append_table_file,
    recording_row,
    spoken_word_rows,
    transcript_row,
    pii_item,
    transcript_json,
    upload_event,
    make_wav,
)
from tests.compare import query_duckdb, assert_same_rows, files_in, rows


@pytest.fixture
def static(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to a table, then run a streaming query until all available input is processed."""

    def run(table_name, batch, start_query):
        append_table_file(tmp_path / "feed", table_name, batch)
        start_query(
            Warehouse(spark, str(tmp_path / "feed")).stream(table_name)
        ).awaitTermination()

    return run


@pytest.fixture
def in_waves(feed, monkeypatch):
    """Stream an edge-case table in three batches, failing the second just before it writes to `failing_table`."""

    def run(table_name, start_query, failing_table):
        def inject_failure(write):
            def wrapper(table, *args, **kwargs):
                if table.path.endswith(f"/{failing_table}"):
                    raise OSError("made-up crash")
                return write(table, *args, **kwargs)

            return wrapper

        input_rows = awkward.tables()[table_name]
        feed(table_name, input_rows[0::3], start_query)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "append", inject_failure(Table.append))
            patch.setattr(KeyedTable, "upsert", inject_failure(KeyedTable.upsert))
            feed(table_name, input_rows[1::3], start_query)
        feed(table_name, input_rows[2::3], start_query)

    return run


def assert_matches(df, data_dir, query_name):
    expected = query_duckdb(data_dir, build_statement(query_name))
    assert_same_rows(df.select(*expected.column_names), expected)


def test_auto_transcribe(in_waves, static, outputs):
    in_waves(
        "object_events",
        lambda stream_df: automatic.start_auto_transcribe(
            stream_df, static.audio_bucket(), outputs
        ),
        "jobs",
    )
    outcomes_df = outputs.table("upload_outcomes").read()
    assert_matches(outcomes_df, static.folder, "auto_transcribe_stream")
    assert rows(outputs.table("jobs").read(), "job_id") == rows(
        outcomes_df.filter("outcome = 'STARTED'"), "job_id"
    )
    audit_rows = rows(outputs.table("audit_log").read(), "source_id", "pos", "event")
    assert audit_rows == rows(outcomes_df, "delivery_id", "record_pos", "outcome")
    quarantined_rows = rows(outputs.table("event_quarantine").read())
    assert len(set(quarantined_rows)) == len(quarantined_rows)
    assert {row[-1] for row in quarantined_rows} == {
        "NO_BODY",
        "BAD_JSON",
        "NO_RECORDS",
        "FOREIGN_SOURCE",
    }


def test_auto_analyze(in_waves, static, outputs):
    def start_query(stream_df):
        buckets = static.transcript_bucket(), static.audio_bucket()
        return automatic.start_auto_analyze(
            stream_df, *buckets, outputs, BOTH_CHANNELS_SETTINGS
        )

    in_waves("object_events", start_query, "quarantine")
    reports_df = outputs.table("reports").read()
    assert_matches(reports_df, static.folder, "auto_analyze_stream")
    notification_ids = rows(outputs.table("outbox").read(), "notification_id")
    assert (
        len(notification_ids)
        == len(set(notification_ids))
        == 2 * reports_df.filter("notified").count()
    )
    output_keys = {key for (key,) in rows(reports_df, "output_key") if key}
    assert set(files_in(outputs.muted_audio)) == output_keys
    assert (
        outputs.table("quarantine").read().count()
        == reports_df.filter("contains_pii IS NULL").count()
    )


def test_pii_tag_only_in_items_is_flagged_for_review(warehouse, outputs):
    tables = warehouse(
        object_events=[delivery_row(1, transcript_event("a.wav"))],
        transcript_files=[
            transcript_row(
                "a.wav", transcript_json([pii_item("1", "2", "SSN")], "no tag here")
            )
        ],
    )
    buckets = tables.transcript_bucket(), tables.audio_bucket()
    automatic.start_auto_analyze(
        tables.stream("object_events"), *buckets, outputs
    ).awaitTermination()
    assert rows(outputs.table("reports").read(), "status") == [("CLEAN",)]
    assert rows(
        outputs.table("review").read(), "delivery_id", "audio_key", "reason"
    ) == [(1, "a.wav", "ITEMS_ONLY")]


def test_event_dedup(in_waves, static, outputs):
    in_waves(
        "object_events",
        lambda stream_df: events.start_event_dedup(stream_df, outputs),
        "quarantine",
    )
    assert_matches(outputs.table("events").read(), static.folder, "stream_dedup_events")
    quarantined_rows = rows(outputs.table("quarantine").read())
    assert len(set(quarantined_rows)) == len(quarantined_rows) > 0


def test_overdue_transcripts(in_waves, static, outputs):
    in_waves(
        "object_events",
        lambda stream_df: events.start_overdue_watch(stream_df, outputs),
        "open_alerts",
    )
    assert_matches(
        events.overdue_uploads(outputs), static.folder, "stream_overdue_transcripts"
    )
    early_overdue_df = events.overdue_uploads(
        outputs, now=F.lit(str(at(16))).cast("timestamp_ntz")
    )
    assert set(rows(early_overdue_df, "deadline")) == {(at(15),)}


def test_upload_bursts(in_waves, static, outputs):
    in_waves(
        "object_events",
        lambda stream_df: events.start_burst_watch(stream_df, outputs),
        "series",
    )
    assert_matches(events.upload_bursts(outputs), static.folder, "stream_upload_bursts")


def test_hourly_counts(in_waves, static, outputs):
    in_waves(
        "transcript_files",
        lambda stream_df: live.start_hourly_counts(stream_df, outputs),
        "hourly_counts",
    )
    assert_matches(
        live.hourly_counts_table(outputs).read(),
        static.folder,
        "stream_hourly_pii_counts",
    )


def test_live_redaction(in_waves, static, outputs, rules):
    in_waves(
        "spoken_words",
        lambda stream_df: live.start_live_redaction(stream_df, rules, outputs),
        "hidden_items",
    )
    items_df = (
        live.hidden_items_table(outputs).read().select("*", F.inline("hidden_items"))
    )
    assert_matches(items_df, static.folder, "stream_live_redaction")


def test_mute_coverage(in_waves, static, outputs):
    in_waves(
        "mute_requests",
        lambda stream_df: live.start_mute_coverage(stream_df, outputs),
        "stretches",
    )
    assert_matches(
        live.coverage_table(outputs).read(), static.folder, "stream_mute_coverage"
    )


def test_late_words_create_and_retract_items_across_batch_replay(feed, outputs, rules):
    def ingest_and_get_redacted_spans(batch):
        feed(
            "spoken_words",
            batch,
            lambda stream_df: live.start_live_redaction(stream_df, rules, outputs),
        )
        return rows(
            live.hidden_items_table(outputs).read().select(F.inline("hidden_items")),
            "first_pos",
            "last_pos",
        )

    # The synthetic digits match a card number until the late-arriving middle word splits them.
    words = spoken_word_rows(1, "a.wav", "4111 1111 um 1111 1111")
    assert ingest_and_get_redacted_spans(words[:2]) == []
    # Simulate a crash after the first batch is written but before it is committed to the checkpoint.
    for commit_file in Path(
        outputs.checkpoint.removeprefix("file://"), "commits"
    ).iterdir():
        commit_file.unlink()
    assert ingest_and_get_redacted_spans(words[3:]) == [(0, 4)]
    assert ingest_and_get_redacted_spans(words[2:3]) == []


def test_stream_rejects_existing_tables_without_checkpoint(spark, static, outputs):
    outputs.table("records").append(spark.range(1))
    with pytest.raises(ValueError, match="no checkpoint"):
        events.start_event_dedup(static.stream("object_events"), outputs)


def test_running_stream_reads_recordings_added_after_start(warehouse, outputs):
    tables = warehouse(object_events=[delivery_row(1, upload_event("a.wav"))])
    deliveries_df = tables.stream("object_events", files_per_batch=1)
    query = automatic.start_auto_transcribe(
        deliveries_df, tables.audio_bucket(), outputs, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_table_file(
            tables.folder, "recordings", [recording_row("a.wav", make_nonsilent_wav(1))]
        )
        append_table_file(
            tables.folder, "object_events", [delivery_row(2, upload_event("a.wav"))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(outputs.table("upload_outcomes").read(), "delivery_id", "outcome") == [
        (1, "ERROR"),
        (2, "STARTED"),
    ]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(sample_percent=0), ["PROBABILITY_SKIP_TRANSCRIPTION_S3_EVENT"] * 2),
        (
            Settings(decode_event_keys=True),
            ["STARTED", "SKIPPED_TRANSCRIPTION_S3_EVENT"],
        ),
        (Settings(auto_transcribe=False), []),
    ],
)
def test_intake_settings(warehouse, outputs, settings, expected):
    delivery = delivery_row(
        1, upload_event("a+b.wav"), upload_event("a+b.wav", writer="redactor-function")
    )
    tables = warehouse(
        object_events=[delivery],
        recordings=[recording_row("a b.wav", make_nonsilent_wav(1))],
    )
    deliveries_df = tables.stream("object_events")
    automatic.start_auto_transcribe(
        deliveries_df, tables.audio_bucket(), outputs, settings
    ).awaitTermination()
    assert rows(
        outputs.table("upload_outcomes").read(), "record_pos", "outcome"
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    ("redact_audio", "samples"), [(True, [5, 0, 0, 5]), (False, [5, 5, 5, 5])]
)
def test_muting_overwrite_and_notification_channel_settings(
    warehouse, outputs, tmp_path, redact_audio, samples
):
    tables = warehouse(
        object_events=[delivery_row(1, transcript_event("a.wav"))],
        transcript_files=[
            transcript_row(
                "a.wav", transcript_json([pii_item("0.001", "0.002", "PIN")])
            )
        ],
    )
    audio_bucket = FolderBucket(ObjectFolder(str(tmp_path / "audio")))
    audio_bucket.folder.write("a.wav", make_wav([5, 5, 5, 5]))
    settings = replace(
        BOTH_CHANNELS_SETTINGS,
        webhook_url="",
        overwrite_original=True,
        redact_audio=redact_audio,
    )
    deliveries_df = tables.stream("object_events")
    automatic.start_auto_analyze(
        deliveries_df, tables.transcript_bucket(), audio_bucket, outputs, settings
    ).awaitTermination()
    assert files_in(audio_bucket.folder) == {
        "a.wav": make_wav(samples)
    } and not files_in(outputs.muted_audio)
    assert rows(outputs.table("outbox").read(), "channel") == [("chat",)]
