"""Tests for the side outputs and rerun behavior of the batch jobs. All calls are synthetic."""

import hashlib
import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from callveil.audio.wav import Wav
from callveil.objects import ObjectFolder
from callveil.operators import analysis, notifications, sentiment
from callveil.operators.calls import aggregate_latest_calls
from callveil.operators.events import event_records
from callveil.operators.identifiers import find_calls
from callveil.operators.transcripts import key_by_recording
from callveil.plans import analyzing, auditing, indexing, ingest, merging, muting
from callveil.queries import BOTH_CHANNELS_SETTINGS
from callveil.queries.catalog import QUERIES
from callveil.queries.sql import build_statement
from callveil.reports.assurance import verify_muted_copies
from callveil.scale import joins
from callveil.settings import Settings
from callveil.sources.buckets import FolderBucket, TableBucket
from callveil.sources.warehouse import Warehouse
from tests.builders import (
    at,
    delivery_row,
    make_nonsilent_wav,
    recording_row,
    spoken_word_rows,
    transcript_row,
    pii_item,
    transcript_json,
    upload_event,
    make_wav,
    word_item,
)
from tests.compare import query_duckdb, assert_same_rows, files_in, rows

PIN_TRANSCRIPT = transcript_json(
    [word_item("Great"), pii_item("0.001", "0.002", "PIN")]
)


def read_json_lines(table):
    parts = (
        content
        for name, content in files_in(ObjectFolder(table.path)).items()
        if name.endswith(".json")
    )
    return [json.loads(line) for content in parts for line in content.splitlines()]


def test_single_call_produces_report_and_muted_audio(warehouse, outputs):
    detections = [
        ("2.43", "2.93", "NAME"),
        ("11.55", "13.569", "CREDIT_DEBIT_NUMBER"),
        ("14.439", "19.729", "CREDIT_DEBIT_NUMBER"),
        ("22.36", "27.129", "SSN"),
    ]
    tables = warehouse(
        transcript_files=[
            transcript_row(
                "call.wav",
                transcript_json(
                    [
                        word_item("Hello"),
                        *(pii_item(*detection) for detection in detections),
                    ]
                ),
            )
        ],
        recordings=[recording_row("call.wav", make_nonsilent_wav(30, rate=8000))],
        analyze_requests=[(1, at(0), "call.wav"), (2, at(0), "other.wav")],
    )
    scorer = partial(
        sentiment.score_sentiment, lexicon=tables.table("sentiment_lexicon")
    )
    for _ in range(2):
        analyzing.analyze_on_demand(
            tables.table("analyze_requests"),
            tables.transcript_bucket(),
            scorer,
            outputs,
        )
    success_response, not_found_response = sorted(
        read_json_lines(outputs.table("responses")),
        key=lambda response: response["request_id"],
    )
    assert success_response["report"] == {
        "message": "Analysis complete",
        "containsPII": True,
        "redactOriginalAudio": False,
        "audioUri": "s3://audio-bucket/call.wav",
        "transcriptUri": "s3://transcriptions-bucket/call.wav",
        "transcriptText": "Hello [PII] [PII] [PII] [PII]",
        "piiDetections": [
            {
                "type": "[PII]",
                "start_time": start,
                "end_time": end,
                "redactions": [
                    {"confidence": "1.0", "type": entity_type, "category": "PII"}
                ],
            }
            for start, end, entity_type in detections
        ],
        "intelligence": {
            "sentiment": "NEUTRAL",
            "sentimentScore": {
                "Mixed": 0.0,
                "Negative": 0.0,
                "Neutral": 1.0,
                "Positive": 0.0,
            },
        },
    }
    assert not_found_response["report"] == {
        "message": "Error analyzing audio recording",
        "error": {"code": "NOT_FOUND"},
    }
    assert rows(outputs.table("audit_log").read(), "source_id", "event") == [
        (2, "NOT_FOUND")
    ]

    muting.mute_backlog(tables.audio_bucket(), tables.transcript_files(), outputs)
    muted_copy = Wav.parse(outputs.muted_audio.read("call-redacted.wav"))
    assert (len(muted_copy.frames), (~muted_copy.audible()).sum()) == (240_000, 100_628)


@pytest.mark.parametrize("settings", [Settings(), Settings(sentiment=False)])
def test_reports_are_produced_when_sentiment_fails_or_is_disabled(
    warehouse, outputs, settings
):
    def failing_scorer(texts):
        columns = ("sentiment", *sentiment.SCORE_COLUMNS)
        return texts.withColumns(
            dict.fromkeys(columns, F.raise_error("made-up failure"))
        )

    tables = warehouse(
        transcript_files=[transcript_row("a.wav", PIN_TRANSCRIPT)],
        analyze_requests=[(1, at(0), "a.wav")],
    )
    requests = tables.table("analyze_requests")
    responses = analyzing.analyze_on_demand(
        requests, tables.transcript_bucket(), failing_scorer, outputs, settings
    )
    assert rows(responses, "status", "transcript_text", "sentiment") == [
        ("PII", "Great [PII]", None)
    ]


def test_sentiment_scores_are_unchanged_when_lexicon_exceeds_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    expected = query_duckdb(awkward_dir, build_statement("score_sentiment"))
    assert_same_rows(QUERIES["score_sentiment"](spark, awkward_dir), expected)


def test_disabled_steps_return_no_rows_and_number_formatting_is_preserved(warehouse):
    body = PIN_TRANSCRIPT.replace('"confidence": "1.0"', '"confidence": 0.00050')
    reports = analysis.analyze_files(
        warehouse(transcript_files=[transcript_row("a.wav", body)]).table(
            "transcript_files"
        )
    )
    assert (
        '"confidence":"0.00050"'
        in notifications.webhook_payloads(reports, BOTH_CHANNELS_SETTINGS).first().body
    )
    for step in (
        notifications.webhook_payloads,
        notifications.chat_alerts,
        notifications.outbox,
    ):
        assert step(reports, Settings()).isEmpty()
    assert analysis.redaction_requests(reports, Settings(redact_audio=False)).isEmpty()


def test_ingestion_and_audit_log_are_idempotent(warehouse, outputs):
    tables = warehouse(
        object_events=[delivery_row(1, upload_event("a.wav"))] * 2 + [(2, at(0), "{")]
    )
    for _ in range(2):
        assert rows(
            ingest.ingest_object_events(tables.deliveries(), outputs), "object_key"
        ) == [("a.wav",)]
        log = auditing.audit_log(
            records=event_records(tables.deliveries()),
            recordings=tables.audio_bucket(),
            transcripts=tables.transcript_bucket(),
            outputs=outputs,
            **{
                name: tables.table(name)
                for name in ("transcribe_requests", "analyze_requests", "mute_requests")
            },
        )
        assert rows(log) == [("intake", 1, 0, "a.wav", "ERROR", at(0))]
    assert rows(outputs.table("quarantine").read(), "delivery_id", "reason") == [
        (2, "BAD_JSON")
    ]


def test_analyze_transcript_store_is_idempotent(warehouse, outputs):
    items_only_transcript = transcript_json([pii_item("1", "2", "SSN")], "no tag here")
    tables = warehouse(
        transcript_files=[
            transcript_row("a.wav", PIN_TRANSCRIPT),
            transcript_row("b.wav", "{}"),
            transcript_row("c.wav", items_only_transcript),
        ]
    )
    for _ in range(2):
        analyzing.analyze_transcript_store(tables.transcript_files(), outputs)
    assert rows(outputs.table("reports").read(), "status") == [
        ("CLEAN",),
        ("NO_TRANSCRIPT",),
        ("PII",),
    ]
    assert rows(outputs.table("review").read(), "audio_key", "reason") == [
        ("c.wav", "ITEMS_ONLY")
    ]
    assert rows(outputs.table("quarantine").read(), "audio_key", "reason") == [
        ("b.wav", "NO_TRANSCRIPT")
    ]


def test_late_arriving_older_request_does_not_overwrite_muted_copy(warehouse, outputs):
    requests = [
        (1, at(9), "a.wav", [("0", "0")]),
        (2, at(1), "a.wav", [("0.001", "9")]),
        (3, at(9), "a.wav", []),
    ]
    requests += [
        (4, at(0), "broken.wav", [("0", "1")]),
        (5, at(0), "../a.wav", [("0", "1")]),
    ]
    recordings = [
        recording_row("a.wav", make_wav([5, 5])),
        recording_row("broken.wav", b"?"),
    ]
    tables = warehouse(mute_requests=requests, recordings=recordings)
    all_requests = tables.table("mute_requests")
    for batch in (all_requests, all_requests.filter("request_id > 1")):
        muting.mute_recordings(batch, tables.audio_bucket(), outputs)
        assert files_in(outputs.muted_audio) == {"a-redacted.wav": make_wav([0, 5])}
    manifest = outputs.keyed_table("manifest", "output_key").read()
    assert rows(manifest, "request_id", "pcm_sha256") == [
        (1, hashlib.sha256(b"\0\0\5\0").hexdigest())
    ]
    reasons = rows(outputs.table("mute_quarantine").read(), "request_id", "reason")
    assert reasons == [(3, "NO_INTERVALS"), (4, "UNSUPPORTED_FORMAT"), (5, "BAD_KEY")]


def test_unwritable_output_key_is_never_reported_as_muted(warehouse, outputs):
    key = "x" * 250 + ".wav"
    tables = warehouse(
        recordings=[recording_row(key, make_wav([5, 5]))],
        mute_requests=[(n, at(n), key, [("0", str(n))]) for n in range(2)],
    )
    outcomes = muting.mute_recordings(
        tables.table("mute_requests"), tables.audio_bucket(), outputs
    )
    assert rows(outcomes, "status", "output_key") == [("REFUSED_KEY", None)] * 2
    assert outputs.table("mute_quarantine").read().count() == 2 and not files_in(
        outputs.muted_audio
    )


def test_task_retry_after_write_is_idempotent(warehouse, outputs):
    class FailOnceFolder(ObjectFolder):
        def write(self, key, content):
            super().write(key, content)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    keys = [f"{n}.wav" for n in range(3)]
    tables = warehouse(
        recordings=[recording_row(key, make_wav([5, 5])) for key in keys],
        mute_requests=[(n, at(0), key, [("0", "0")]) for n, key in enumerate(keys)],
    )
    outputs.muted_audio = FailOnceFolder(outputs.muted_audio.root)
    outcomes = muting.mute_recordings(
        tables.table("mute_requests"), tables.audio_bucket(), outputs
    )
    assert rows(outcomes, "request_id", "status") == [(n, "MUTED") for n in range(3)]
    assert files_in(outputs.muted_audio) == {
        f"{n}-redacted.wav": make_wav([0, 5]) for n in range(3)
    }


def test_muting_in_place_is_opt_in_and_accumulates(warehouse, outputs, tmp_path):
    tables = warehouse(
        mute_requests=[
            (1, at(0), "a.wav", [("0", "0")]),
            (2, at(0), "a.wav", [("0.002", "9")]),
        ]
    )
    requests = tables.table("mute_requests")
    folder_bucket = FolderBucket(ObjectFolder(str(tmp_path / "audio")))
    folder_bucket.folder.write("a.wav", make_wav([5, 5, 5]))
    folder_bucket.folder.write("other.wav", b"untouched")
    for bucket, settings in (
        (folder_bucket, Settings()),
        (tables.audio_bucket(), Settings(overwrite_original=True)),
    ):
        with pytest.raises(ValueError):
            muting.mute_recordings_in_place(requests, bucket, outputs, settings)
    for request_id in (2, 1):
        single_request = requests.filter(F.col("request_id") == request_id)
        muting.mute_recordings_in_place(
            single_request, folder_bucket, outputs, Settings(overwrite_original=True)
        )
    assert files_in(folder_bucket.folder) == {
        "a.wav": make_wav([0, 5, 0]),
        "other.wav": b"untouched",
    }
    assert rows(outputs.keyed_table("manifest", "output_key").read(), "output_key") == [
        ("a.wav",)
    ]


def test_backlog_validates_copies_against_current_original_and_rerun_returns_only_failures(
    warehouse, outputs
):
    # The trailing marker bytes would be lost if the job regenerated the valid copy.
    copies_by_name = {
        "finished": make_wav([5, 0, 0, 5]) + b"marked",
        "unmuted": make_wav([5] * 4),
        "junk": b"from before the stop",
    }
    copies_by_name |= {
        "frameless": make_wav([]),
        "shortened": make_wav([5, 0, 0]),
        "foreign": make_wav([7, 0, 0, 7]),
    }
    originals = {
        "a": make_wav([5] * 4),
        "b": make_wav([5] * 4),
        **dict.fromkeys(copies_by_name, make_wav([5] * 4)),
        "broken": b"?",
    }
    tables = warehouse(
        recordings=[
            recording_row(f"{name}.wav", content) for name, content in originals.items()
        ],
        transcript_files=[
            transcript_row(f"{name}.wav", PIN_TRANSCRIPT) for name in originals
        ],
    )
    existing_copies = {
        f"{name}-redacted.wav": content for name, content in copies_by_name.items()
    }
    for key, content in existing_copies.items():
        outputs.muted_audio.write(key, content)
    failures = [
        ("broken.wav", "UNSUPPORTED_FORMAT"),
        *((f"{name}.wav", "FAULTY_COPY") for name in sorted(copies_by_name)[1:]),
    ]
    first_run = muting.mute_backlog(
        tables.audio_bucket(), tables.transcript_files(), outputs
    )
    muted = [(f"{name}.wav", "MUTED") for name in ("a", "b", "finished")]
    assert rows(first_run, "audio_key", "status") == sorted(failures + muted)
    manifest_rows = rows(
        muting.manifest_table(outputs).read(), "audio_key", "muted_frames", "pcm_sha256"
    )
    assert manifest_rows[2:] == [
        ("finished.wav", 2, Wav.parse(copies_by_name["finished"]).sample_digest())
    ]

    updated_content = F.when(
        F.col("audio_key") == "b.wav", F.lit(make_wav([6] * 4))
    ).otherwise(F.col("content"))
    updated_bucket = TableBucket(
        tables.table("recordings").withColumn("content", updated_content),
        "audio_key",
        "content",
    )
    second_run = muting.mute_backlog(updated_bucket, tables.transcript_files(), outputs)
    failures.insert(0, ("b.wav", "FAULTY_COPY"))
    assert rows(second_run, "audio_key", "status") == failures
    assert (
        rows(outputs.table("mute_quarantine").read(), "audio_key", "reason") == failures
    )
    assert rows(muting.manifest_table(outputs).read(), "audio_key") == [
        ("a.wav",),
        ("finished.wav",),
    ]
    new_copies = dict.fromkeys(
        ["a-redacted.wav", "b-redacted.wav"], make_wav([5, 0, 0, 5])
    )
    assert files_in(outputs.muted_audio) == new_copies | existing_copies


def test_repair_reports_all_faulty_copies_and_repaired_copies_leak_no_pii(
    spark, large_sample, outputs
):
    bucket = large_sample.audio_bucket()
    files = large_sample.transcript_files()
    faulty_copies = rows(
        verify_muted_copies(bucket, files).filter("verdict <> 'OK'"),
        "audio_key",
        "verdict",
    )
    repairs = muting.repair_muted_copies(bucket, files, outputs)
    assert rows(repairs, "audio_key", "verdict") == faulty_copies
    assert repairs.filter("verdict = 'LEAK' AND status <> 'MUTED'").isEmpty()

    # A muted copy can be the source of another copy, so use one folder per pair to avoid key collisions.
    repaired_copies = files_in(outputs.muted_audio)
    muted_keys = repairs.filter("status = 'MUTED'").select("audio_key", "output_key")
    pairs = (
        bucket.fetch(muted_keys, "audio_key")
        .join(key_by_recording(files), "audio_key")
        .collect()
    )
    objects = [(f"{n}/a.wav", pair.content) for n, pair in enumerate(pairs)]
    objects += [
        (f"{n}/a-redacted.wav", repaired_copies[pair.output_key])
        for n, pair in enumerate(pairs)
    ]
    repaired_bucket = TableBucket(
        spark.createDataFrame(objects, "key string, content binary"), "key", "content"
    )
    transcripts = spark.createDataFrame(
        [transcript_row(f"{n}/a.wav", pair.body) for n, pair in enumerate(pairs)],
        files.schema,
    )
    assert rows(
        verify_muted_copies(repaired_bucket, transcripts), "verdict", "extra_frames"
    ) == [("OK", 0)] * len(repaired_copies)


def test_identifier_index_finds_calls_by_value_only_with_matching_secret(
    spark, warehouse, outputs, rules
):
    words = spoken_word_rows(1, "a.wav", "+1 (202) 555-0143") + spoken_word_rows(
        2, "b.wav", "202-555-0143"
    )
    words += spoken_word_rows(3, "c.wav", "202-555-0144")
    index = indexing.index_identifiers(
        warehouse(spoken_words=words).table("spoken_words"), rules, "made-up", outputs
    )
    lookup_values = spark.createDataFrame(
        [("PHONE", "202 555 0143")], "entity_type string, value string"
    )
    assert rows(find_calls(index, lookup_values, "made-up"), "audio_key") == [
        ("a.wav",),
        ("b.wav",),
    ]
    assert find_calls(index, lookup_values, "another").isEmpty()


def out_of_order_loads(df, time_column):
    earlier_load, later_load = merging.split_loads_by_time(df, time_column, 2)
    return later_load, earlier_load, earlier_load


def test_bucket_state_merge_handles_out_of_order_and_duplicate_loads(
    spark, awkward_dir, outputs
):
    for load in out_of_order_loads(
        Warehouse(spark, awkward_dir).deliveries(), "received_at"
    ):
        merging.merge_bucket_state(load, outputs)
    assert_same_rows(
        merging.read_bucket_state(outputs),
        query_duckdb(awkward_dir, build_statement("merge_bucket_state")),
    )
    quarantined_rows = rows(outputs.table("quarantine").read())
    assert len(set(quarantined_rows)) == len(quarantined_rows) > 0


def test_report_upsert_handles_out_of_order_and_duplicate_loads(
    spark, awkward_dir, outputs
):
    for load in out_of_order_loads(
        Warehouse(spark, awkward_dir).transcript_files(), "modified_at"
    ):
        merging.upsert_report_table(load, outputs)
    assert_same_rows(
        merging.read_current_reports(outputs),
        query_duckdb(awkward_dir, build_statement("upsert_report_table")),
    )
