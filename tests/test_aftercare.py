"""Test releasing safe recordings and re-redacting stored transcripts. All calls are synthetic."""

import hashlib
import json
import re

import pytest

from callveil.objects import ObjectFolder
from callveil.plans.releasing import IncompleteWithdrawalError, release_safe_recordings
from callveil.plans.reredacting import reredact_stored_transcripts
from callveil.sinks.tables import KeyedTable
from tests.builders import (
    recording_row,
    transcript_row,
    pii_item,
    transcript_json,
    make_wav,
    word_item,
)
from tests.compare import files_in, rows

LOUD = make_wav([5] * 4)
MUTED = make_wav([5, 0, 0, 5])
PIN_CALL = transcript_json([pii_item("0.001", "0.002")])
CLEAN_CALL = transcript_json([word_item("hello")])


def test_releases_only_verified_recordings_and_withdraws_stale_ones(
    warehouse, outputs, rules, tmp_path
):
    calls = {
        "../up": (LOUD, CLEAN_CALL, "BAD_KEY"),
        "broken": (b"?", CLEAN_CALL, "UNPLAYABLE"),
        "clean": (LOUD, CLEAN_CALL, "RELEASED_ORIGINAL"),
        "cut": (LOUD, "{", "ANALYSIS_ERROR"),
        "leaky": (LOUD, PIN_CALL, "FAULTY_COPY"),
        "missed": (LOUD, transcript_json([word_item("000-12-3456")]), "RESIDUAL_PII"),
        "muted": (LOUD, PIN_CALL, "RELEASED_COPY"),
        "new": (LOUD, None, "UNTRANSCRIBED"),
        "stray": (
            LOUD,
            transcript_json([pii_item("0", "0", "PIN")], "hello"),
            "INCONSISTENT",
        ),
        "waiting": (LOUD, PIN_CALL, "UNMUTED"),
        "x" * 300: (LOUD, CLEAN_CALL, "REFUSED_KEY"),
    }
    copies = [
        recording_row("muted-redacted.wav", MUTED),
        recording_row("leaky-redacted.wav", LOUD),
    ]
    tables = warehouse(
        recordings=[
            recording_row(f"{name}.wav", content)
            for name, (content, _, _) in calls.items()
        ]
        + copies,
        transcript_files=[
            transcript_row(f"{name}.wav", body)
            for name, (_, body, _) in calls.items()
            if body
        ],
    )
    recordings_df = tables.table("recordings")
    files = tables.transcript_files()
    archive = tmp_path / "archive"
    release_folder = ObjectFolder(str(archive))
    decisions_df = release_safe_recordings(
        recordings_df, files, rules, release_folder, outputs
    )
    assert rows(decisions_df, "audio_key", "decision") == [
        (f"{name}.wav", call[2]) for name, call in calls.items()
    ]
    assert files_in(release_folder) == {"clean.wav": LOUD, "muted-redacted.wav": MUTED}
    digests = sorted(
        (key, hashlib.sha256(content).hexdigest())
        for key, content in files_in(release_folder).items()
    )
    assert rows(outputs.table("manifest").read(), "released_key", "sha256") == digests
    assert outputs.table("review").read().count() == len(calls) - 2

    rerun_args = (
        recordings_df.filter("audio_key <> 'clean.wav'"),
        files,
        rules,
        release_folder,
        outputs,
    )
    with pytest.raises(IncompleteWithdrawalError):
        release_safe_recordings(*rerun_args)
    assert rows(outputs.table("withdrawals").read()) == [("clean.wav",)]
    assert rows(outputs.table("manifest").read(), "released_key") == [
        ("muted-redacted.wav",)
    ]
    release_safe_recordings(*rerun_args, withdraw=lambda key: (archive / key).unlink())
    assert (
        files_in(release_folder) == {"muted-redacted.wav": MUTED}
        and outputs.table("withdrawals").read().isEmpty()
    )


def make_writable_table(files, outputs):
    table = outputs.keyed_table("transcript_files", "transcript_key")
    table.upsert(files)
    return table


def test_missed_pii_is_redacted_exactly_once_after_failed_upsert(
    warehouse, outputs, rules, monkeypatch
):
    ambiguous_item = {**word_item("4111", "3", "4"), "speaker": "é"}
    ambiguous_item["alternatives"].append({"content": "4112"})
    items = [
        pii_item("0", "1", "NAME"),
        word_item("pin", "1", "2"),
        None,
        word_item(""),
        ambiguous_item,
        *[word_item("1111")] * 3,
        word_item("bye"),
    ]
    transcript = json.loads(transcript_json(items, "[PII] pin 4111 1111 1111 1111 bye"))
    transcript["results"]["transcripts"] += [None, {"transcript": "000-12-3456"}]
    bodies = {
        "both": json.dumps(transcript)[:-1] + ', "rate": 0.10e1}',
        "clean": json.dumps(json.loads(PIN_CALL), indent=1),
        "cut": transcript_json([word_item("000-12-3456")])[:-1],
        "items": transcript_json([word_item("000-12-3456", "5", "6")], ""),
        "text": transcript_json(None, "000-12-3456"),
    }
    files = warehouse(
        transcript_files=[transcript_row(name, body) for name, body in bodies.items()]
    ).transcript_files()
    table = make_writable_table(files, outputs)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        reredact_stored_transcripts(table, rules, outputs)

    mute_intervals = [("0", "1"), ("3", "4"), *[(None, None)] * 3]
    assert rows(reredact_stored_transcripts(table, rules, outputs)) == [
        ("redacted-both.json", "[PII] pin [PII] bye", 1, 4, mute_intervals),
        ("redacted-clean.json", "[PII]", 0, 0, [("0.001", "0.002")]),
        ("redacted-items.json", "", 0, 1, [("5", "6")]),
        ("redacted-text.json", "[PII]", 1, 0, []),
    ]
    stored_bodies = dict(rows(table.read(), "transcript_key", "body"))
    assert all(
        stored_bodies[f"redacted-{name}.json"] == bodies[name]
        for name in ("clean", "cut")
    )
    assert stored_bodies["redacted-both.json"].endswith('"rate":0.10e1}')
    assert not re.search("111|4112|3456", stored_bodies["redacted-both.json"])
    redacted_items = json.loads(stored_bodies["redacted-both.json"])["results"]["items"]
    assert redacted_items[:5] == [
        *items[:4],
        {**pii_item("3", "4", "CREDIT_DEBIT_NUMBER", "PIN"), "speaker": "é"},
    ]
    assert redacted_items[5:] == [
        *[pii_item(None, None, "CREDIT_DEBIT_NUMBER")] * 3,
        items[-1],
    ]
    expected_requests = [("both", mute_intervals), ("items", [("5", "6")])]
    assert (
        rows(outputs.table("mute_requests").read(), "audio_key", "mute_time_stamps")
        == expected_requests
    )
    expected_reviews = [
        ("redacted-items.json", "ITEMS_ONLY"),
        ("redacted-text.json", "TEXT_ONLY"),
    ]
    assert rows(outputs.table("review").read()) == expected_reviews
    assert rows(outputs.table("quarantine").read()) == [
        ("redacted-cut.json", "BAD_JSON")
    ]


def test_reredaction_preserves_deeply_nested_field(warehouse, outputs, rules):
    nested = '[{"a":' * 450 + "[]" + "}]" * 450
    body = (
        transcript_json([word_item("000-12-3456", "5", "6")])[:-1]
        + f',"extra":{nested}}}'
    )
    table = make_writable_table(
        warehouse(transcript_files=[transcript_row("deep", body)]).transcript_files(),
        outputs,
    )
    assert rows(
        reredact_stored_transcripts(table, rules, outputs),
        "transcript_text",
        "hidden_items",
    ) == [("[PII]", 1)]
    assert table.read().first().body.endswith(f"{nested}}}")


def test_reredaction_matches_regex_reference_on_sample(sample, outputs, rules):
    def find_pii_spans(text):
        return [
            match.span(2)
            for rule in rules
            for match in re.finditer(rule.regex, text, re.ASCII)
        ]

    files = sample.transcript_files()
    actual = {
        row[0]: row
        for row in reredact_stored_transcripts(
            make_writable_table(files, outputs), rules, outputs
        ).collect()
    }
    for key, _, body in files.collect():
        if key in actual:
            results = json.loads(body)["results"]
            first_alternatives = (
                ((item or {}).get("alternatives") or [{}])[0] or {}
                for item in results.get("items") or []
            )
            words = [
                alternative["content"]
                for alternative in first_alternatives
                if alternative.get("content")
            ]
            char_to_word = [
                word_index
                for i, content in enumerate(words)
                for word_index in [*[i] * len(content), None]
            ]
            redacted_indices = {
                word_index
                for start, end in find_pii_spans(" ".join(words))
                for word_index in char_to_word[start:end]
            } - {None}
            assert (
                actual[key].hidden_items
                == len(redacted_indices)
                <= len(actual[key].mute_time_stamps)
            )
            assert bool(actual[key].new_tags) == bool(
                find_pii_spans(results["transcripts"][0]["transcript"])
            )
            assert not find_pii_spans(actual[key].transcript_text)
    assert sum(row.hidden_items for row in actual.values()) > 0
