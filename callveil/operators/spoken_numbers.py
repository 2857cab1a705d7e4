"""Detect PII containing spelled-out numbers, in every language spoken in a call.

Digit-based rules run on each reading (candidate numeric interpretation) of a call, and all matches are mapped back to
the spoken words. All processing is row-level. The output contains only positions, never the digits.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import (
    closed_range,
    extent,
    group_by_field,
    evaluate_once,
    or_empty,
    overlapping_groups,
)
from callveil.functions.cardinals import build_number_readings
from callveil.functions.spans import extract_digits, find_spans
from callveil.languages import LANGUAGES, SHAPE_RULES, Language
from callveil.operators.calls import CALL_KEY, words_with_offsets
from callveil.operators.multilingual import is_language_spoken
from callveil.operators.redaction import spans_to_word_ranges
from callveil.rules import DIGIT
from callveil.settings import DEFAULTS, Settings

# Speech omits the separators that the rules need for these types, so unmatched numbers are classified by digit count.
TYPES_BY_LENGTH = {9: "SSN", 10: "PHONE"}

# A fixed score, like the rule confidences. Length alone is ambiguous: the match could also be an order number.
LENGTH_CONFIDENCE = 0.5


def detect_spoken_numbers(
    calls: DataFrame,
    settings: Settings = DEFAULTS,
    languages: Mapping[str, Language] = LANGUAGES,
) -> DataFrame:
    """Return one row per PII word range containing a spelled-out number. `calls` must include their `call_languages`.

    Each range has its `language`, `entity_type`, `first_pos` and `last_pos`, its offsets in the call's text, its minimum
    `start_ms` and maximum `end_ms` (null if no word has one) and a `confidence`. Ranges of the same type that share a
    word are merged and take the language of the highest-confidence match. PII written entirely in digits and languages
    without `numerals` are left to the other detectors. No shuffle is needed.
    """
    ranges_per_language = (
        or_empty(
            F.when(is_language_spoken(code, language), _pii_word_ranges(code, language))
        )
        for code, language in languages.items()
        if language.numerals
    )
    findings = F.flatten(
        F.transform(
            overlapping_groups(F.concat(*ranges_per_language)), _prefer_rule_matches
        )
    )
    selected = F.filter(
        findings, lambda finding: finding["entity_type"].isin(*settings.entity_types)
    )
    groups = F.flatten(
        F.transform(group_by_field(selected, "entity_type"), overlapping_groups)
    )
    matched = calls.select(
        *CALL_KEY, "words", evaluate_once(groups).alias("groups")
    ).filter(F.size("groups") > 0)
    with_offsets = matched.select(
        *CALL_KEY, "groups", evaluate_once(words_with_offsets()).alias("placed")
    )
    return with_offsets.select(
        *CALL_KEY, F.inline(F.transform("groups", _merge_findings))
    )


def _pii_word_ranges(code: str, language: Language) -> Column:
    """Return the ranges of spoken words that contain PII in any reading."""
    rules = [rule for rule in (*SHAPE_RULES, *language.rules()) if DIGIT in rule.regex]

    def match_reading(written: Column) -> Column:
        def has_number(hit: Column) -> Column:
            return F.exists(
                F.slice(written, hit["first"] + 1, _word_count(hit)),
                lambda word: word["is_number"],
            )

        def to_spoken_range(hit: Column) -> Column:
            details = (
                hit[name].alias(name)
                for name in ("entity_type", "confidence", "by_rule")
            )
            first = written[hit["first"]]["first"]
            last = written[hit["last"]]["last"]
            return closed_range(first, last, *details, F.lit(code).alias("language"))

        rule_matches = F.filter(
            spans_to_word_ranges(
                written, find_spans(F.array_join(written["content"], " "), rules)
            ),
            has_number,
        )
        candidates = F.concat(
            F.transform(
                rule_matches, lambda hit: hit.withField("by_rule", F.lit(True))
            ),
            _match_by_length(written),
        )
        return F.transform(candidates, to_spoken_range)

    return F.flatten(
        F.transform(
            build_number_readings(F.col("words"), language.numerals), match_reading
        )
    )


def _match_by_length(written: Column) -> Column:
    types = F.create_map(
        *(F.lit(part) for entry in TYPES_BY_LENGTH.items() for part in entry)
    )

    def build_candidate(word: Column, index: Column) -> Column:
        entity_type = F.when(
            word["is_number"],
            F.try_element_at(types, F.length(extract_digits(word["content"]))),
        )
        details = F.lit(LENGTH_CONFIDENCE).alias("confidence"), F.lit(False).alias(
            "by_rule"
        )
        return closed_range(index, index, entity_type.alias("entity_type"), *details)

    return F.filter(
        F.transform(written, build_candidate),
        lambda candidate: candidate["entity_type"].isNotNull(),
    )


def _prefer_rule_matches(claims: Column) -> Column:
    """Return the rule matches in a group of overlapping candidates, or the whole group if there are none."""
    rule_matches = F.filter(claims, lambda candidate: candidate["by_rule"])
    return F.when(F.array_contains(claims["by_rule"], True), rule_matches).otherwise(
        claims
    )


def _word_count(word_range: Column) -> Column:
    return word_range["last"] - word_range["first"] + 1


def _merge_findings(findings: Column) -> Column:
    merged_range = extent(findings)
    words = F.slice("placed", merged_range["first"] + 1, _word_count(merged_range))
    language_scores = F.transform(
        findings,
        lambda finding: F.struct(
            finding["confidence"], finding["language"].alias("language")
        ),
    )
    return F.struct(
        F.array_max(language_scores)["language"].alias("language"),
        findings[0]["entity_type"].alias("entity_type"),
        F.array_min(words["pos"]).alias("first_pos"),
        F.array_max(words["pos"]).alias("last_pos"),
        F.array_min(words["span_start"]).alias("span_start"),
        F.array_max(words["span_end"]).alias("span_end"),
        F.array_min(words["start_ms"]).alias("start_ms"),
        F.array_max(words["end_ms"]).alias("end_ms"),
        F.array_max(findings["confidence"]).alias("confidence"),
    )
