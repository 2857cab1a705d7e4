"""Tests for parsing, detecting and muting spoken numbers in four languages. All calls and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from callveil.audio.wav import Wav
from callveil.functions.cardinals import build_number_readings
from callveil.languages import LANGUAGES
from callveil.operators.calls import aggregate_calls
from callveil.operators.multilingual import detect_in_any_language
from callveil.operators.spoken_numbers import detect_spoken_numbers
from callveil.plans.multilingual import mute_in_job_language
from callveil.queries.catalog import QUERIES
from callveil.settings import Settings
from tests.builders import at, make_nonsilent_wav, recording_row, spoken_word_rows
from tests.compare import files_in, get_physical_plan, rows
from tests.sayings import spell_cardinal, spell_digit_pairs

NUMERIC_ENTITY_TYPES = (
    "BANK_ACCOUNT_NUMBER",
    "BANK_ROUTING",
    "CREDIT_DEBIT_CVV",
    "CREDIT_DEBIT_NUMBER",
    "PIN",
)


def collect_number_readings(
    spark, language_code: str, texts: list[str]
) -> list[list[str]]:
    words = F.transform(
        F.split("text", " "), lambda word: F.struct(word.alias("content"))
    )
    readings_col = F.transform(
        build_number_readings(words, LANGUAGES[language_code].numerals),
        lambda reading: F.array_join(reading["content"], " "),
    )
    return [
        readings
        for (readings,) in spark.createDataFrame(zip(texts), "text string")
        .select(readings_col)
        .collect()
    ]


def collect_detections(warehouse, utterances: list[tuple[str, str]]) -> list[tuple]:
    words = [
        (*row, code)
        for n, (code, text) in enumerate(utterances)
        for row in spoken_word_rows(n, "a.wav", text)
    ]
    tables = warehouse(regional_words=words)
    return sorted(
        (
            row.job_id,
            row.language,
            row.entity_type,
            utterances[row.job_id][1][row.span_start : row.span_end],
            row.confidence,
        )
        for row in QUERIES["detect_spoken_numbers"](
            tables.spark, tables.folder
        ).collect()
    )


@pytest.mark.parametrize("code", LANGUAGES)
def test_spelled_out_cardinals_round_trip(spark, code):
    numbers = [
        *range(2200),
        21_000,
        101_000,
        999_999,
        *random.Random(3).sample(range(1_000_000), 2000),
    ]
    actual = collect_number_readings(
        spark, code, [f"x {spell_cardinal(number, code)}." for number in numbers]
    )
    assert [readings[0] for readings in actual] == [
        f"x {number}." for number in numbers
    ]


@pytest.mark.parametrize("code", LANGUAGES)
def test_readings_include_all_three_and_four_digit_codes_spoken_in_pairs(spark, code):
    digit_strings = [
        f"{number:0{length}d}" for length in (3, 4) for number in range(10**length)
    ]
    actual = collect_number_readings(
        spark, code, [spell_digit_pairs(digits, code) for digits in digit_strings]
    )
    assert [
        digits
        for digits, readings in zip(digit_strings, actual)
        if digits not in readings
    ] == []


def test_ambiguous_number_boundaries_and_pauses_yield_alternative_readings(spark):
    utterances = [
        "soixante douze",
        "QUATRE, euh 8 zero?",
        "12 34 sixième",
        "vingt deux, trois. un",
        "",
    ]
    assert collect_number_readings(spark, "fr", utterances) == [
        ["72", "6012"],
        ["4, euh 80?", "480?"],
        [],
        ["22, 3. 1", "223. 1", "202, 3. 1", "2023. 1"],
        [],
    ]
    assert collect_number_readings(
        spark, "en", ["forty-eight hundred", "double oh seven"]
    ) == [["4800", "48100"], ["007"]]
    assert collect_number_readings(
        spark, "de", ["zweimal funf dreimal null", "acht und vierzig"]
    ) == [["55000"], ["48"]]


def test_rules_match_spoken_numbers_in_requested_and_detected_languages(warehouse):
    spoken_card_number = spell_digit_pairs("0000000000000018", "de")
    utterances = [
        ("es-MX", "Mi clave es cuatro mil ochocientos veintiuno, faltan dos días"),
        ("fr-CA", "Le code secret est soixante douze"),
        ("en-US", f"Meine Karte ist {spoken_card_number} danke"),
        ("es", "Vivo en Calle Mayor ciento treinta y siete."),
        (None, "cvv is four, uh eight, two"),
        ("en", "call five fifty-five oh one oh oh one ninety-nine"),
        ("en", "routing triple oh twelve thirty-four fifty-six"),
        ("en", "order forty-eight twenty-one and pin 4821"),
        ("pt-BR", "A senha é quatro oito dois um"),
    ]
    assert collect_detections(warehouse, utterances) == [
        (0, "es", "PIN", "cuatro mil ochocientos veintiuno,", 1.0),
        (1, "fr", "PIN", "soixante douze", 1.0),
        (2, "de", "CREDIT_DEBIT_NUMBER", spoken_card_number, 1.0),
        (3, "es", "ADDRESS", "Calle Mayor ciento treinta y siete.", 1.0),
        (4, "en", "CREDIT_DEBIT_CVV", "four, uh eight, two", 1.0),
        (5, "en", "PHONE", "five fifty-five oh one oh oh one ninety-nine", 0.5),
        (6, "en", "BANK_ROUTING", "triple oh twelve thirty-four fifty-six", 1.0),
    ]


def test_edge_case_calls_are_processed_without_extra_shuffles_or_python_udfs(warehouse):
    malformed_words = spoken_word_rows(
        1, "a", ["😀 two", None, "PIN", "", " ten", "  ", "ten "]
    )
    untimed_words = [
        (*row[:3], None, None, *row[5:])
        for row in spoken_word_rows(2, "a", "pin ten ten")
    ]
    long_call_words = spoken_word_rows(
        3, "a", ["nine"] * 10_000 + ["uh"] * 10_000 + ["one.", "cvv", "six", "hundred"]
    )
    words = warehouse(
        spoken_words=malformed_words
        + malformed_words
        + untimed_words
        + long_call_words
        + spoken_word_rows(4, "a", [None])
    ).table("spoken_words")
    calls = aggregate_calls(words).withColumn("language", F.lit("en"))
    detections = detect_spoken_numbers(calls)
    assert get_physical_plan(detections).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(detections)
    assert rows(
        detections, "job_id", "first_pos", "last_pos", "start_ms", "end_ms"
    ) == [
        (1, 4, 6, 1600, 2700),
        (2, 1, 2, None, None),
        (3, 20_002, 20_003, 8_000_800, 8_001_500),
    ]
    assert rows(
        detect_spoken_numbers(calls, Settings(entity_types="PIN")), "job_id"
    ) == [(1,), (2,)]


def test_numeric_entities_in_regional_calls_are_still_detected_when_spelled_out(
    large_sample, warehouse
):
    job_languages = large_sample.table("job_reviews").selectExpr(
        "job_id", "heard_language AS language", "true AS supported"
    )
    calls = aggregate_calls(large_sample.table("regional_words")).join(
        job_languages, "job_id"
    )
    calls = calls.filter(F.col("language").isin(*LANGUAGES))

    def spell_out_numbers(text: str, language_code: str) -> list[str]:
        number_pattern = r"(?<!\S)\d+(?:-\d+)*(?=[.,?!]*(?!\S))"
        return re.sub(
            number_pattern,
            lambda match: spell_digit_pairs(match[0].replace("-", ""), language_code),
            text,
        ).split()

    spelled_words = [
        (*row, code)
        for job_id, code, text in rows(calls, "job_id", "language", "text")
        for row in spoken_word_rows(job_id, "a.wav", spell_out_numbers(text, code))
    ]
    expected = set(
        rows(
            detect_in_any_language(calls, Settings(entity_types=NUMERIC_ENTITY_TYPES)),
            "job_id",
            "entity_type",
        )
    )
    actual = QUERIES["detect_spoken_numbers"](
        calls.sparkSession, warehouse(regional_words=spelled_words).folder
    )
    actual = set(
        rows(
            actual.filter(F.col("entity_type").isin(*NUMERIC_ENTITY_TYPES)),
            "job_id",
            "entity_type",
        )
    )
    # Allow a 1% mismatch: a word dropped by the recognizer can leave adjacent numbers that merge when spelled out.
    assert len(expected) > 300 and len(actual ^ expected) <= 0.01 * len(expected), (
        len(expected),
        actual ^ expected,
    )


def test_spelled_out_spanish_pin_is_muted_in_output_audio(warehouse, outputs, rules):
    tables = warehouse(
        spoken_words=spoken_word_rows(
            1, "es.wav", "Mi clave es cuarenta y ocho veintiuno. Dos tarjetas"
        ),
        recordings=[recording_row("es.wav", make_nonsilent_wav(4, rate=10))],
        transcribe_requests=[(1, at(0), ["es.wav"], "es-US")],
    )
    inputs = (
        tables.table("spoken_words"),
        tables.table("transcribe_requests"),
        tables.audio_bucket(),
    )
    outcomes = mute_in_job_language(
        *inputs, rules, None, outputs, Settings(spoken_numbers=True)
    )
    assert rows(outcomes, "stretches", "outcome") == [([(3, 6, 1200, 2700)], "MUTED")]
    (muted_copy,) = files_in(outputs.muted_audio).values()
    assert (~Wav.parse(muted_copy).audible()).nonzero()[0].tolist() == list(
        range(12, 28)
    )
    assert b"Mi clave es [PII] Dos tarjetas" in outputs.files("transcripts").read(
        "redacted-es.wav.json"
    )
