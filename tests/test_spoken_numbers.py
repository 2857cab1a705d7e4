"""Test that spoken numbers are parsed and muted at the matching audio offsets. All calls are synthetic."""

import json
import random
import re
from dataclasses import replace

from callveil.audio.wav import Wav
from callveil.operators.calls import aggregate_calls
from callveil.operators.redaction import redacted_documents
from callveil.plans.muting import manifest_table
from callveil.plans.spoken_numbers import mute_spoken_numbers
from callveil.settings import DEFAULTS
from tests.builders import make_nonsilent_wav, recording_row, spoken_word_rows
from tests.compare import files_in, rows


def text_of(body: str | bytes) -> str:
    return json.loads(body)["results"]["transcripts"][0]["transcript"]


def test_mutes_spoken_codes_and_preserves_other_numbers(warehouse, outputs, rules):
    text_by_key = {
        "pairs.wav": "my pin is forty-eight twenty-one, for two cards",
        "double.wav": "pin double four two one",
        "order.wav": "order forty-eight twenty-one",
        "broken.wav": "pin ten ten",
        "gone.wav": "pin ten ten",
    }
    tables = warehouse(
        spoken_words=[
            row
            for n, (key, text) in enumerate(text_by_key.items())
            for row in spoken_word_rows(n, key, text)
        ],
        recordings=[
            recording_row(key, make_nonsilent_wav(4, rate=10))
            for key in list(text_by_key)[:3]
        ]
        + [recording_row("broken.wav", b"?")],
    )
    words_df = tables.table("spoken_words")
    outcomes_df = mute_spoken_numbers(words_df, tables.audio_bucket(), rules, outputs)
    assert rows(outcomes_df, "audio_key", "number_runs", "outcome", "detections") == [
        ("broken.wav", 1, "UNSUPPORTED_FORMAT", 1),
        ("double.wav", 1, "MUTED", 1),
        ("gone.wav", 1, "NOT_FOUND", None),
        ("order.wav", 1, "CLEAN", 0),
        ("pairs.wav", 2, "MUTED", 1),
    ]
    copies = files_in(outputs.muted_audio)
    silent_frames = {
        key: (~Wav.parse(copy).audible()).nonzero()[0].tolist()
        for key, copy in copies.items()
    }
    assert silent_frames == {
        "pairs-redacted.wav": list(range(12, 20)),
        "double-redacted.wav": list(range(4, 20)),
    }
    texts = sorted(map(text_of, files_in(outputs.files("transcripts")).values()))
    assert texts == [
        "my pin is [PII] for two cards",
        text_by_key["order.wav"],
        *["pin [PII]"] * 3,
    ]
    assert rows(outputs.table("review").read()) == [
        ("broken.wav", "UNSUPPORTED_FORMAT"),
        ("gone.wav", "NOT_FOUND"),
    ]

    mute_spoken_numbers(
        words_df.filter("NOT (job_id = 1 AND pos = 0)"),
        tables.audio_bucket(),
        rules,
        outputs,
    )
    assert files_in(outputs.muted_audio) == copies
    assert rows(manifest_table(outputs).read(), "output_key") == [
        ("pairs-redacted.wav",)
    ]
    assert rows(outputs.table("withdrawals").read(), "output_key") == [
        ("double-redacted.wav",)
    ]


def test_numerals_and_labeled_spans_are_still_redacted(warehouse, rules):
    calls_df = aggregate_calls(
        warehouse(
            spoken_words=spoken_word_rows(1, "a", "Ada pin 4821 cvv triple six")
        ).table("spoken_words")
    )
    labeled_df = calls_df.selectExpr(
        "*",
        "array(struct(0 AS span_start, 3 AS span_end, 'NAME' AS entity_type)) AS pii_spans",
    )
    document = redacted_documents(
        labeled_df, rules, replace(DEFAULTS, spoken_numbers=True)
    ).first()
    assert text_of(document.body) == "[PII] pin [PII] cvv [PII]"
