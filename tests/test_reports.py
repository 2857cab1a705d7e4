"""Test each report's ties and boundary conditions on synthetic rows against hand-computed results."""

from datetime import date

import pytest

from callveil.queries.catalog import QUERIES
from tests.builders import (
    transcript_event,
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
from tests.compare import rows

DAY = 24 * 60
PII = transcript_json([pii_item("0.001", "0.002", "PIN")])
CLEAN = transcript_json([word_item("hello")])
BROKEN = "{"


def march(day):
    return date(2025, 3, day)


@pytest.fixture
def report(spark, warehouse):
    return lambda name, **tables: rows(QUERIES[name](spark, warehouse(**tables).folder))


def files(**bodies):
    return [transcript_row(f"{name}.wav", body) for name, body in bodies.items()]


def recording_rows(*keys, content=b"x"):
    return [recording_row(key, content) for key in keys]


def test_reconciliation_assigns_first_matching_state(report):
    keys = [
        "a.wav",
        "a-redacted.wav",
        "b.wav",
        "c.wav",
        "c-redacted.wav",
        "d.wav",
        "e.wav",
        "f-redacted.wav",
        "G.WAV",
    ]
    transcripts = [
        *files(a=PII, b=PII, c=CLEAN, d=BROKEN, f=BROKEN),
        ("e.wav.json", at(0), PII),
    ]
    assert report(
        "reconcile_buckets",
        recordings=recording_rows(*keys),
        transcript_files=transcripts,
    ) == [
        ("a.wav", "MUTED", True),
        ("b.wav", "UNMUTED", False),
        ("c.wav", "CLEAN", True),
        ("d.wav", "ANALYSIS_ERROR", False),
        ("e.wav", "UNTRANSCRIBED", False),
        ("f.wav", "ORPHAN_TRANSCRIPT", True),
    ]


def test_duplicates_report_min_source_key_and_ignore_empty_files(report):
    recordings = recording_rows(
        "b.wav", "B.wav", "b-redacted.wav", "other.mp3"
    ) + recording_rows("empty.wav", "too.wav", content=b"")
    transcripts = [
        *files(b=PII, B=PII, empty=PII),
        transcript_row("b-redacted.wav", PII),
    ]
    actual = report(
        "find_unmuted_duplicates", recordings=recordings, transcript_files=transcripts
    )
    assert actual == [
        ("b-redacted.wav", "B.wav", 2, True),
        ("other.mp3", "B.wav", 2, False),
    ]


def test_missing_copy_breaks_redaction_chain(report):
    keys = [f"a{'-redacted' * n}.wav" for n in range(6)]
    actual = report(
        "trace_redaction_loops",
        recordings=recording_rows(*keys[:3], *keys[4:], content=b"12345"),
    )
    expected = [(keys[1], keys[0], keys[0], 1, 5), (keys[2], keys[1], keys[0], 2, 10)]
    assert actual == sorted([*expected, (keys[5], keys[4], keys[4], 1, 5)])


def test_muted_copies_are_verified_per_frame_with_inclusive_bounds(report):
    copies = {
        "ok": [5, 0, 0, 5],
        "wide": [0, 0, 0, 5],
        "leak": [5, 0, 5, 4],
        "short": [5, 0, 0],
        "untimed": [5] * 4,
    }
    recordings = [
        recording_row(f"{name}-redacted.wav", make_wav(samples))
        for name, samples in copies.items()
    ]
    recordings += recording_rows(
        *(f"{name}.wav" for name in [*copies, "junk", "alone"]),
        content=make_wav([5] * 4),
    )
    transcripts = files(
        **dict.fromkeys(["ok", "wide", "leak", "short", "junk", "alone", "gone"], PII),
        untimed=CLEAN,
    )
    recordings += recording_rows("junk-redacted.wav", "gone-redacted.wav")
    assert report(
        "verify_muted_copies", recordings=recordings, transcript_files=transcripts
    ) == [
        ("junk.wav", "UNREADABLE", None, None, None),
        ("leak.wav", "LEAK", 2, 1, 1),
        ("ok.wav", "OK", 2, 0, 0),
        ("short.wav", "FORMAT_CHANGED", None, None, None),
        ("untimed.wav", "UNVERIFIABLE", None, None, None),
        ("wide.wav", "OK", 2, 0, 1),
    ]


def test_consistency_audit_allows_tag_ending_at_recording_end(report):
    transcripts = files(
        exact=transcript_json([pii_item("0", "1.0004", "PIN")]),
        past=transcript_json([pii_item("0", "1.0005", "PIN")]),
        text=transcript_json([], "[PII][PII] [pii]"),
        items=transcript_json([pii_item("0", "1", "PIN")], ""),
        mixed=transcript_json(
            [pii_item("2", "1", None), pii_item("0", "0", "PIN")], "[PII]"
        ),
    )
    recordings = recording_rows("exact.wav", "past.wav", content=make_nonsilent_wav(1))
    actual = report(
        "audit_transcript_consistency",
        transcript_files=transcripts,
        recordings=recordings,
    )
    assert [(key[9:-9], *rest) for key, *rest in actual] == [
        ("items", "ITEMS_ONLY", 0, 1),
        ("mixed", "BAD_TIMES", 1, 2),
        ("mixed", "COUNT_DIFFERS", 1, 2),
        ("mixed", "UNTYPED", 1, 2),
        ("past", "PAST_END", 1, 1),
        ("text", "TEXT_ONLY", 2, 0),
    ]


def test_residual_pii_is_counted_per_type_with_code_point_offsets(report):
    transcripts = files(
        a=transcript_json(None, "🎵 pin 4111 1111 1111 1111"),
        b=transcript_json([], "[PII] 000-12-3456 000-12-3456"),
    )
    assert report("scan_residual_pii", transcript_files=transcripts) == [
        ("redacted-a.wav.json", "CREDIT_DEBIT_NUMBER", 1, 6, True),
        ("redacted-a.wav.json", "PIN", 1, 6, True),
        ("redacted-b.wav.json", "SSN", 2, 6, False),
    ]


def test_funnel_stage_requires_all_previous_stages(report):
    events = [
        delivery_row(1, *(upload_event(f"{name}.wav") for name in "abcdefg")),
        delivery_row(2, upload_event("g.wav"), minutes=DAY),
    ]
    events += [
        delivery_row(
            3,
            upload_event("own.wav", writer="redactor-function"),
            upload_event("late.wav", writer=None),
            minutes=DAY,
        )
    ]
    statuses = {"a": 200, "e": 200, "f": 300, "g": 299}
    assert report(
        "intake_funnel",
        object_events=events,
        recordings=recording_rows(
            *(f"{name}.wav" for name in "bcdefg"),
            "f-redacted.wav",
            "g-redacted.wav",
            "d-redacted.wav",
        ),
        transcript_files=files(a=PII, c=BROKEN, d=CLEAN, e=PII, f=PII, g=PII),
        delivery_attempts=[
            (ord(k), at(0), f"redacted-{k}.wav.json", "chat", statuses[k], None)
            for k in statuses
        ],
    ) == [(march(10), 1, 0, 0, 0, 0, 0, 0), (march(9), 7, 6, 5, 4, 3, 2, 1)]


def test_latency_uses_first_transcript_at_or_after_upload(report):
    uploads = [upload_event("a.wav", minutes) for minutes in (1, 2, 3, 3, 9)]
    non_utc_upload = {**upload_event("b.wav"), "eventTime": "2025-03-09T03:00:00+02:00"}
    events = [
        delivery_row(
            1,
            *uploads,
            non_utc_upload,
            transcript_event("a.wav", 0),
            transcript_event("a.wav", 1),
            transcript_event("a.wav", 5),
        )
    ]
    assert report("transcription_latency", object_events=events) == [
        ("a.wav", at(1), at(1), 0),
        ("a.wav", at(2), at(5), 180_000),
        ("a.wav", at(3), at(5), 120_000),
        ("a.wav", at(9), None, None),
    ]


def test_usage_orders_automatic_job_first_on_timestamp_tie(report):
    assert report(
        "transcription_usage",
        object_events=[
            delivery_row(1, upload_event("a.wav"), upload_event("missing.wav"))
        ]
        * 2,
        transcribe_requests=[
            (1, at(0), ["a.wav", "junk.wav", "junk.wav"], None),
            (2, at(DAY), ["a.wav"], None),
        ],
        recordings=[
            recording_row("a.wav", make_nonsilent_wav(2)),
            *recording_rows("junk.wav", "unasked.wav"),
        ],
    ) == [
        (march(10), "backfill", 1, 2000, 1, 2000),
        (march(9), "auto", 1, 2000, 0, 0),
        (march(9), "backfill", 3, 2000, 2, 2000),
    ]


def test_weekly_upload_window_covers_current_and_previous_six_days(report):
    uploads = [(0, "a.wav"), (6, "b.wav"), (7, "b.wav"), (7, "B.wav"), (7, "B.wav")]
    events = [
        delivery_row(n, upload_event(key), minutes=day * DAY)
        for n, (day, key) in enumerate(uploads)
    ]
    actual = report("approx_distinct_uploads", object_events=events * 2)
    assert sorted(actual) == [
        (march(9), 1, 1, 1),
        (march(15), 1, 1, 2),
        (march(16), 3, 2, 2),
    ]


def test_heavy_hitter_threshold_is_inclusive(report):
    words = (
        spoken_word_rows(1, "big", [None] * 2996)
        + spoken_word_rows(2, "edge", "a") * 3
        + spoken_word_rows(3, "small", "a")
    )
    assert report("approx_heavy_recordings", spoken_words=words) == [
        ("big", 2996, 3000),
        ("edge", 3, 3000),
    ]


def test_delivery_attempts_break_timestamp_ties_by_id(report):
    attempt_specs = [
        (2, 0, "a", 200),
        (1, 0, "a", None),
        (3, DAY, "a", 299),
        (4, 0, "b", 199),
        (5, 0.5, "b", 200),
    ]
    attempt_specs += [(6, 0, "c", 200), (7, DAY, "d", 300)]
    attempts = [
        (n, at(minutes), key, "chat", status, None)
        for n, minutes, key, status in attempt_specs
    ]
    assert report("notification_delivery_stats", delivery_attempts=attempts * 2) == [
        ("chat", march(10), 1, 1, 0, 0, 0, None, None),
        ("chat", march(9), 3, 6, 3, 1, 1, 10.0, 30.0),
    ]


def test_outage_requires_five_failures_and_ends_only_on_success(report):
    statuses = [*[500] * 4, 200, *[None] * 5, 204, *[300] * 5]
    attempts = [
        (n, at(n // 2 * DAY), f"key{n % 2}", "chat", status, None)
        for n, status in enumerate(statuses)
    ]
    attempts += [attempts[0], (99, at(3 * DAY), "key0", "webhook", 200, None)]
    assert report("delivery_outages", delivery_attempts=attempts) == [
        ("chat", 11, at(5 * DAY), at(7 * DAY), 5, 2, None),
        ("chat", 5, at(2 * DAY), at(4 * DAY), 5, 2, at(5 * DAY)),
    ]


def test_recognizer_quality_ignores_missing_confidences_and_duplicate_rows(report):
    word_specs = [
        (1, 5, 5, "a", 0.5),
        (1, 6, 5, "b", 0.25),
        (2, None, 5, "c", float("nan")),
        (2, 0, 1, "d", None),
    ]
    word_specs += [(2, 0, 1, "", 0.1)]
    words = [
        (job_id, "k", pos, *rest, at(0))
        for pos, (job_id, *rest) in enumerate(word_specs)
    ] + spoken_word_rows(3, "mute", [None])
    actual = report("recognizer_quality", spoken_words=words * 2)
    assert actual == [("k", 2, 4, 1, 2, 1, 0.375), ("mute", 1, 0, 1, 0, 0, None)]


def test_word_error_rate_breaks_ties_by_highest_job_id(report):
    words = (
        spoken_word_rows(1, "a.wav", "wrong call")
        + spoken_word_rows(2, "a.wav", "IT'S here, now ok")
        + spoken_word_rows(3, "b.wav", "um")
    )
    transcripts = files(
        a=transcript_json([], "it s there now"), b=transcript_json([], "..."), c=PII
    )
    actual = report(
        "recognizer_word_error_rate",
        spoken_words=words + spoken_word_rows(4, "c.wav", "x"),
        transcript_files=transcripts,
    )
    assert actual == [("a.wav", 4, 5, 2, 0.5), ("b.wav", 0, 1, 1, None)]


def test_adjacent_tags_do_not_overlap(report):
    words = spoken_word_rows(
        1, "a.wav", "000-12-3456 and 000-12-3457"
    ) + spoken_word_rows(2, "b.wav", "hello")
    tagged_body = transcript_json(
        [
            pii_item("0.3", "0.8"),
            pii_item("0.9", "0.9"),
            pii_item("1.099", "2"),
            pii_item("2", "1"),
        ]
    )
    actual = report(
        "compare_detectors",
        spoken_words=words,
        transcript_files=files(a=tagged_body, b=CLEAN),
    )
    assert actual == [("a.wav", 3, 2, 1, 1), ("b.wav", 0, 0, 0, 0)]


def test_true_positive_requires_exact_span_match(report):
    labeled_spans = [
        (0, 11, "SSN"),
        (0, 11, "SSN"),
        (12, 22, "SSN"),
        (None, 3, "PIN"),
        (0, 1, "OTHER"),
    ]
    reviews = [
        (1, "000-12-3456 000-12-3457 pin 4821", None, True, labeled_spans),
        (2, "000-12-3456", None, False, None),
    ]
    actual = [
        row
        for row in report("evaluate_pii_rules", reviewed_calls=reviews)
        if row[1:] != (0, 0, 0, None, None)
    ]
    assert actual == [
        ("OTHER", 0, 1, 0, None, 0.0),
        ("PIN", 1, 0, 0, 0.0, None),
        ("SSN", 2, 2, 1, 0.5, 0.5),
    ]


def test_rollup_excludes_errors_from_pii_rate(report):
    transcripts = [
        transcript_row("x/a", PII),
        transcript_row("x/b", CLEAN),
        transcript_row("x/c", BROKEN, DAY - 60),
        transcript_row("top", PII),
    ]
    assert report("pii_exposure_rollup", transcript_files=transcripts) == [
        ("folder", "", None, 1, 1, 0, 0, 1, 1.0),
        ("folder", "x", None, 3, 1, 1, 1, 1, 0.5),
        ("folder_day", "", march(9), 1, 1, 0, 0, 1, 1.0),
        ("folder_day", "x", march(10), 1, 0, 0, 1, 0, None),
        ("folder_day", "x", march(9), 2, 1, 1, 0, 1, 0.5),
        ("total", None, None, 4, 2, 1, 1, 2, 2 / 3),
    ]


def test_rate_spike_threshold_is_inclusive(report):
    bodies_by_day = {0: [PII, PII, CLEAN], 7: [PII] * 3, 8: [PII] * 2, 16: [PII] * 3}
    transcripts = [
        transcript_row(f"x/{day}-{n}", body, day * DAY)
        for day, bodies in bodies_by_day.items()
        for n, body in enumerate(bodies)
    ]
    assert sorted(report("pii_rate_spikes", transcript_files=transcripts)) == [
        ("x", march(9), 3, 2 / 3, None, False),
        ("x", march(16), 3, 1.0, 2 / 3, True),
        ("x", march(17), 2, 1.0, 1.0, False),
        ("x", march(25), 3, 1.0, None, False),
    ]


def test_exposure_counts_overlaps_once_and_breaks_ties_by_key(report):
    two_second_body = transcript_json(
        [pii_item("0", "1"), pii_item("0.5", "2"), pii_item("0.5", "2")]
    )
    transcripts = [
        transcript_row(f"x/{name}", two_second_body) for name in "kjihgfedcbZ"
    ]
    transcripts += [
        transcript_row("x/long", transcript_json([pii_item("0", "2.001")])),
        transcript_row("y/none", transcript_json([pii_item("1", "1")])),
    ]
    actual = sorted(report("top_exposed_recordings", transcript_files=transcripts))
    assert [row[3:] for row in actual] == [
        ("x/long", 2001),
        *((f"x/{name}", 2000) for name in "Zbcdefghi"),
    ]


def test_card_disclosures_match_codes_within_30_seconds_excluding_self_matches(report):
    card = pii_item("40", "41", "CREDIT_DEBIT_NUMBER")
    codes = [
        pii_item("10", "11", "PIN"),
        pii_item("70", None, "CREDIT_DEBIT_CVV"),
        pii_item("70.001", "71", "PIN"),
    ]
    transcripts = files(
        a=transcript_json(
            [card, card, *codes, pii_item(None, "1", "CREDIT_DEBIT_EXPIRY")]
        ),
        b=transcript_json([pii_item("1", "2", "PIN", "CREDIT_DEBIT_NUMBER")]),
    )
    actual = report(
        "card_data_disclosures",
        transcript_files=transcripts,
        recordings=recording_rows("a-redacted.wav"),
    )
    assert actual == [("redacted-a.wav.json", "a.wav", 2, 10_000, False, False, True)]


def test_low_confidence_threshold_is_exclusive(report):
    items = [
        pii_item("0", "1", "PIN", "SSN", confidence="0.8"),
        pii_item("2", "1", "PIN", confidence="0.7"),
    ]
    transcripts = files(
        a=transcript_json(items),
        b=transcript_json(
            [pii_item("0", "2", "PIN", confidence=None), pii_item(None, None)]
        ),
    )
    assert report("entity_type_summary", transcript_files=transcripts) == [
        ("PIN", 3, 2, 3000, 0.75, 0.7, 1),
        ("SSN", 1, 1, 1000, 0.8, 0.8, 0),
        ("UNKNOWN", 1, 1, 0, None, None, 0),
    ]


def test_entity_cooccurrence_is_counted_once_per_file(report):
    types_by_file = {
        "a": ["pin", "SSN", "SSN"],
        "b": ["SSN"],
        "c": ["NAME"],
        "d": [None],
    }
    transcripts = files(
        **{
            name: transcript_json([pii_item("0", "1", *types)])
            for name, types in types_by_file.items()
        }
    )
    assert report("entity_cooccurrence", transcript_files=transcripts) == [
        ("SSN", "pin", 1, 2, 1, 1.5)
    ]


def test_confidence_sweep_keeps_detections_at_threshold(report):
    transcripts = files(
        a=transcript_json([pii_item("0", "1", "PIN", confidence="0.7")]),
        b=transcript_json(
            [pii_item("2", "1", "PIN", confidence="0.95"), pii_item("0", "1")]
        ),
    )
    assert report("confidence_threshold_sweep", transcript_files=transcripts) == [
        *((percent, 3, 0, 0, 0, 0) for percent in (50, 60, 70)),
        *((percent, 2, 1, 1000, 1, 1) for percent in (80, 90, 95)),
        (99, 1, 2, 1000, 2, 1),
    ]


def test_cue_phrase_is_two_unredacted_items_before_detection(report):
    pin = pii_item("0", "1", "PIN")
    name = pii_item("0", "1", "NAME")
    items = [
        word_item("one"),
        pin,
        word_item("My"),
        word_item("PIN"),
        pin,
        pin,
        name,
        word_item("my"),
        word_item("pin"),
        pin,
        word_item("x"),
        name,
    ]
    items += [word_item("b"), word_item(","), pin, word_item("a"), word_item(","), pin]
    actual = report("pii_cue_phrases", transcript_files=files(a=transcript_json(items)))
    assert actual == [
        ("PIN", 1, "my pin", 2),
        ("PIN", 2, "a ,", 1),
        ("PIN", 3, "b ,", 1),
    ]


def test_sentiment_is_counted_once_per_call_and_entity_type(report):
    transcripts = files(
        a=transcript_json([pii_item("0", "1", "PIN", "PIN", "SSN")], "GOOD [PII]"),
        b=transcript_json([pii_item("0", "1", "PIN")], "good bad bad"),
        c=transcript_json([pii_item("0", "1", None)], ""),
        d=BROKEN,
    )
    assert report("sentiment_by_entity_type", transcript_files=transcripts) == [
        ("NONE", 1, 0, 0, 1, 0, 0.0, 0.0),
        ("PIN", 2, 1, 0, 0, 1, 0.25, 0.125),
        ("SSN", 1, 1, 0, 0, 0, 0.5, 0.0),
    ]


def test_length_quantiles_include_zero_and_exclude_negative_durations(report):
    items = [
        *[pii_item("1", "1", "PIN")] * 2,
        pii_item("0", "3", "PIN"),
        pii_item("2", "1", "SSN"),
        pii_item("0", "0.5"),
    ]
    actual = report(
        "approx_detection_length_quantiles",
        transcript_files=files(a=transcript_json(items)),
    )
    assert actual == [
        ("PIN", 3, 0, 3000, 3000, 3000),
        ("UNKNOWN", 1, 500, 500, 500, 500),
    ]


def test_sampled_file_without_text_counts_as_clean(report):
    transcripts = [
        transcript_row(f"{folder}/{n}", body)
        for folder, body in (("all", PII), ("none", BROKEN))
        for n in range(100)
    ]
    actual = report(
        "estimate_pii_rate_by_sampling",
        transcript_files=[*transcripts, ("redacted-all/x.txt", at(0), CLEAN)],
    )
    assert [(folder, count, rate) for folder, count, _, rate in actual] == [
        ("all", 100, 1.0),
        ("none", 100, 0.0),
    ]
    assert all(15 < sample_size < 45 for _, _, sample_size, _ in actual)
