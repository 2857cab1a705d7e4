"""Check column expressions against plain Python reference implementations. All texts are synthetic."""

import posixpath
import random
import re
from datetime import datetime
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callveil import schemas
from callveil.functions import arrays, documents, keys, times
from callveil.functions.edit_distance import edit_distance
from callveil.functions.spans import find_spans
from callveil.languages import builtin_rules
from callveil.operators.calls import aggregate_calls
from callveil.operators.redaction import redact_text, redact_words
from callveil.rules import Rule
from callveil.settings import Settings
from tests.awkward import UTTERANCES
from tests.builders import spoken_word_rows
from tests.compare import rows, reference_edit_distance


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return (
            df.select(column_fn(F.col("value")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )

    return evaluate


def random_texts(count):
    rng = random.Random(1)
    fragments = [*UTTERANCES, *" ".join(UTTERANCES).split(" "), "\n", "_", "é", "٣"]
    return [
        "".join(rng.choice(fragments) + rng.choice([" ", " ", ""]) for _ in range(8))
        for _ in range(count)
    ]


def test_copy_keys_split_extensions_like_posixpath(apply):
    names = [
        "".join(chars)
        for length in range(6)
        for chars in product("a./\n", repeat=length)
    ]
    assert apply(keys.copy_key_of, names) == [
        "-redacted".join(posixpath.splitext(name)) for name in names
    ]


def test_to_audio_key_respects_suffix_and_legacy_settings(apply):
    names = ["redacted-x/a.wav.t+t", "x/redacted-a.wav.t+t", "unredacted-a.t+t.wav.t+t"]
    anchored = Settings(transcript_suffix=".t+t")
    legacy = Settings(transcript_suffix=".t+t", legacy_keys=True)
    assert apply(lambda key: keys.to_audio_key(key, anchored), names) == [
        "x/a.wav",
        "x/a.wav",
        "unredacted-a.t+t.wav",
    ]
    assert apply(lambda key: keys.to_audio_key(key, legacy), names) == [
        "x/a.wav",
        "x/a.wav",
        "una.wav.t+t",
    ]


def test_millisecond_conversions_are_exact(apply):
    expected = {
        "1.001": 1001,
        "0.0005": 1,
        "0.0004" + "9" * 60: 0,
        "999999999.9995": 10**12,
        "007": 7000,
        "1.": None,
    }
    assert apply(times.to_millis, expected) == list(expected.values())
    assert apply(times.to_seconds_text, [0, 5, 13569, None], "bigint") == [
        "0.000",
        "0.005",
        "13.569",
        None,
    ]


def test_parse_instant_returns_utc_regardless_of_session_time_zone(apply):
    expected = {
        "2025-03-09T02:30:00.123456789Z": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-09T04:30:00+02:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00": None,
        "2025-13-09T02:30:00Z": None,
    }
    assert apply(
        lambda text: times.parse_instant(text, any_offset=True), expected
    ) == list(expected.values())
    offset_timestamps = ["2025-03-09T04:30:00+02:00", "2025-03-09T02:30:00+00:00"]
    assert apply(times.parse_instant, offset_timestamps) == [
        None,
        datetime(2025, 3, 9, 2, 30),
    ]


def test_running_totals_handle_varying_array_lengths(apply):
    cases = [list(range(3, 3 + length)) for length in range(35)]
    assert apply(arrays.running_totals, cases, "array<int>") == [
        list(accumulate(numbers)) for numbers in cases
    ]


def test_merged_ranges_cover_the_same_points(apply):
    rng = random.Random(2)
    cases = [
        [tuple(sorted(rng.choices(range(25), k=2))) for _ in range(rng.randrange(5))]
        for _ in range(300)
    ]
    for ranges, merged in zip(
        cases, apply(arrays.merge_ranges, cases, "array<struct<first: int, last: int>>")
    ):
        half_step_points = [
            point
            for interval in merged
            for point in range(2 * interval["first"], 2 * interval["last"] + 1)
        ]
        assert half_step_points == sorted(
            {
                point
                for first, last in ranges
                for point in range(2 * first, 2 * last + 1)
            }
        )


def test_find_spans_matches_python_regex_search(apply, rules):
    extended_rules = (*rules, Rule("OTHER", "ca(rd) ([0-9]+) 1111"))
    texts = random_texts(300)
    for text, spans in zip(
        texts, apply(lambda column: find_spans(column, extended_rules), texts)
    ):
        expected = [
            (match.start(2), match.end(2) - 1, rule.entity_type, match[2])
            for rule in extended_rules
            for match in re.finditer(rule.regex, text, re.ASCII)
        ]
        assert sorted(tuple(span.values()) for span in spans) == sorted(expected)


def test_text_with_fifty_thousand_spans_is_fully_redacted(spark, rules):
    filler = "🎵 no numbers here " * 100
    text = filler + "réf 000-12-3456, then some words. " * 50_000 + filler
    redacted = redact_text(
        spark.createDataFrame([(text,)], "text string"), rules
    ).first()
    assert redacted == (
        filler + "réf [PII], then some words. " * 50_000 + filler,
        50_000,
        ["SSN"],
    )


def test_redacts_external_detector_spans_along_with_builtin_rule_matches(warehouse):
    calls = aggregate_calls(
        warehouse(
            spoken_words=spoken_word_rows(1, "a.wav", "ada clave 4821 ok bye")
        ).table("spoken_words")
    )
    external_spans = F.expr("array((-2, 3, 'NAME'), (12, 16, 'PIN'), (90, 99, 'SSN'))")
    annotated_calls = calls.withColumn(
        "pii_spans",
        external_spans.cast(
            "array<struct<span_start:int,span_end:int,entity_type:string>>"
        ),
    )
    spanish_rules = builtin_rules("es")
    assert rows(redact_text(annotated_calls, spanish_rules), "redacted_text") == [
        ("[PII] clave [PII]k bye",)
    ]
    items = rows(
        redact_words(annotated_calls, spanish_rules),
        "item_pos",
        "content",
        "word_count",
    )
    assert items == [(0, "[PII]", 1), (1, "clave", 1), (2, "[PII]", 2), (3, "bye", 1)]


def test_field_type_mismatch_does_not_invalidate_document(apply):
    bodies = [
        '{"results":{"transcripts":[{"transcript":"a"}],"items":{"no":"list"}}}',
        '{"results":5}',
        '{"a":NaN}',
    ]
    parsed = apply(
        lambda body: documents.parse_json_object(body, schemas.TRANSCRIPT_OUTLINE),
        bodies,
    )
    assert parsed == [
        {"results": {"transcripts": [{"transcript": "a"}], "items": None}},
        {"results": None},
        None,
    ]


@pytest.mark.parametrize(
    "form",
    ['%s],"x":[1', '%s],"complete":true} junk', '1],"values":[%s', '%s,{}],"x":[1'],
)
def test_parse_json_object_rejects_injection_into_json_wrapper(apply, form):
    body = form % '{"results":{"transcripts":[{"transcript":"clean"}]}}'
    assert apply(
        lambda text: documents.parse_json_object(text, schemas.TRANSCRIPT_TEXT), [body]
    ) == [None]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_edit_distance_matches_reference_implementation(source, target):
    assert edit_distance(source, target) == reference_edit_distance(source, target)
