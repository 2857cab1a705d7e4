"""Detect PII in the languages spoken in each call, including names with no preceding cue phrase."""

import secrets
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import (
    bind,
    closed_range,
    extent,
    group_by_field,
    evaluate_once,
    or_empty,
    overlapping_groups,
)
from callveil.functions.spans import find_spans
from callveil.languages import CAPITALIZED, LANGUAGES, SHAPE_RULES, Language
from callveil.operators.calls import CALL_KEY
from callveil.operators.intake import explode_requests
from callveil.rules import Rule
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings

# Minimum count and fraction of a word's occurrences that must follow a name cue for it to be treated as a known name.
MIN_CUED_MENTIONS = 2
MIN_CUED_RATIO = 0.5

SPAN_COLUMNS = (
    *CALL_KEY,
    "language",
    "entity_type",
    "span_start",
    "span_end",
    "evidence",
)

_CAPITALIZED_RUN = Rule("NAME", rf"([\p{{Ll}},] +)({CAPITALIZED}(?: +{CAPITALIZED})*)")


def normalize_language_code(code: Column) -> Column:
    """Return the lowercase primary language subtag (` FR-ca` becomes `fr`), or null if the code is null or blank."""
    return F.nullif(F.lower(F.trim(F.substring_index(code, "-", 1))), F.lit(""))


def requested_languages(requests: DataFrame) -> DataFrame:
    """Return each key's `language` from the latest request that specifies one for it."""
    entries = explode_requests(requests).withColumn(
        "language", normalize_language_code(F.col("language_code"))
    )
    latest = F.max(F.struct("received_at", "request_id", "language"))
    return (
        entries.filter(F.isnotnull("language"))
        .groupBy("audio_key")
        .agg(latest["language"].alias("language"))
    )


def call_languages(
    spoken_words: DataFrame,
    requests: DataFrame,
    settings: Settings = DEFAULTS,
    languages: Mapping[str, Language] = LANGUAGES,
) -> DataFrame:
    """Resolve each call's `language` and flag whether it is `supported`.

    The words' `language_code` takes precedence if present, followed by the latest language requested for the key,
    then the default.
    """
    word_language = (
        normalize_language_code(F.col("language_code"))
        if "language_code" in spoken_words.columns
        else F.lit(None).cast("string")
    )
    calls = spoken_words.groupBy(*CALL_KEY).agg(F.max(word_language).alias("own"))
    joined = salted_lookup_join(
        calls, requested_languages(requests), "audio_key", ["job_id"]
    )
    language = F.coalesce(
        "own", "language", normalize_language_code(F.lit(settings.default_language))
    )
    return joined.select(
        *CALL_KEY,
        language.alias("language"),
        language.isin(*languages).alias("supported"),
    )


def detect_in_any_language(
    calls: DataFrame,
    settings: Settings = DEFAULTS,
    languages: Mapping[str, Language] = LANGUAGES,
    further_spans: DataFrame | None = None,
) -> DataFrame:
    """Return one row per detected span, with its `entity_type`, offsets and `evidence`.

    `calls` must include the columns from `call_languages`. Each call is scanned in its assigned language and any other
    detected in its text, since callers switch languages and requests can be wrong. A span's `language` is that of the
    matching cue, falling back to the call's. Capitalized words outside any `pattern` match are treated as names if
    they form a multi-word run (`capitals`) or mostly appear after a name cue across all calls (`known_name`).
    `further_spans` adds rows with the same schema from another detector.

    A call in an unsupported language may contain undetected PII. To keep it from looking clean, it also gets a row
    with the evidence `unsupported_language` and no span.
    """
    candidates = calls.select(
        "*", evaluate_once(_pattern_spans(languages)).alias("patterns")
    ).select(
        *CALL_KEY,
        F.inline(
            F.concat(
                "patterns",
                _unmatched_capitalized_spans(F.col("patterns"), languages),
                _unsupported_language_warning(),
            )
        ),
    )
    # Compare names by hash so that no plaintext is written to shared storage.
    word_hashes = F.transform(
        F.split("value", " +"),
        lambda word: F.xxhash64(F.lit(secrets.token_hex(16)), word),
    )
    hashed_spans = materialize(
        candidates.withColumn("words", word_hashes).drop("value")
    )
    is_unresolved = F.isnull("evidence")
    unresolved = hashed_spans.filter(is_unresolved).withColumn(
        "word", F.col("words")[0]
    )
    known_name_spans = salted_lookup_join(
        unresolved, _infer_known_names(hashed_spans), "word", ["job_id"], "inner"
    ).drop("word")
    spans = hashed_spans.filter(~is_unresolved).unionByName(
        known_name_spans.fillna({"evidence": "known_name"})
    )
    spans = spans.withColumns(
        {"span_start": F.col("first"), "span_end": F.col("last") + 1}
    ).select(*SPAN_COLUMNS)
    if further_spans is not None:
        spans = spans.union(further_spans.select(*SPAN_COLUMNS))
    return spans.filter(
        F.isnull("entity_type") | F.col("entity_type").isin(*settings.entity_types)
    )


def is_language_spoken(code: str, language: Language) -> Column:
    """Return whether the language is assigned to the call or one of its markers appears in the text."""
    return (F.col("language") == code) | F.col("text").rlike(
        rf"(?iu)(?<!\p{{L}})(?:{language.markers})(?!\p{{L}})"
    )


def _pattern_spans(languages: Mapping[str, Language]) -> Column:
    """Match the shape rules and the rules for the row's languages, merging overlapping spans of the same type."""
    call_language = F.col("language")

    def match_rules(rules: Sequence[Rule], language: Column) -> Column:
        return F.transform(
            find_spans(F.col("text"), rules),
            lambda span: span.withField("language", language),
        )

    def match_language_rules(code: str, language: Language) -> Column:
        return or_empty(
            F.when(
                is_language_spoken(code, language),
                match_rules(language.rules(), F.lit(code)),
            )
        )

    def merge_spans(group: Column) -> Column:
        bounds = extent(group)
        entity_type = group[0]["entity_type"]
        name = F.when(entity_type == "NAME", group[0]["value"]).alias("value")
        language = F.when(
            F.array_contains(group["language"], call_language), call_language
        ).otherwise(group[0]["language"])
        fields = (
            entity_type.alias("entity_type"),
            name,
            language.alias("language"),
            F.lit("pattern").alias("evidence"),
        )
        return closed_range(bounds["first"], bounds["last"], *fields)

    spans = F.concat(
        match_rules(SHAPE_RULES, call_language),
        *(match_language_rules(*entry) for entry in languages.items()),
    )
    return F.transform(
        F.flatten(
            F.transform(group_by_field(spans, "entity_type"), overlapping_groups)
        ),
        merge_spans,
    )


def _unmatched_capitalized_spans(
    pattern_spans: Column, languages: Mapping[str, Language]
) -> Column:
    """Find mid-sentence runs of capitalized words that overlap no pattern match. Single words get null `evidence`."""
    noun_capitalization_checks = (
        is_language_spoken(code, language)
        for code, language in languages.items()
        if language.capitalizes_nouns
    )

    def find_candidates(capitals_imply_name: Column) -> Column:
        def add_evidence(span: Column) -> Column:
            evidence = F.when(
                capitals_imply_name & span["value"].contains(" "), "capitals"
            )
            return span.withField("language", F.col("language")).withField(
                "evidence", evidence
            )

        return F.transform(find_spans(F.col("text"), [_CAPITALIZED_RUN]), add_evidence)

    candidates = bind(
        ~reduce(or_, noun_capitalization_checks, F.lit(False)), find_candidates
    )
    non_overlapping = F.flatten(
        F.filter(
            overlapping_groups(F.concat(pattern_spans, candidates)),
            lambda group: F.size(group) == 1,
        )
    )
    return F.filter(
        non_overlapping, lambda span: ~span["evidence"].eqNullSafe("pattern")
    )


def _unsupported_language_warning() -> Column:
    null_fields = (
        F.lit(None).alias(name) for name in ("first", "last", "entity_type", "value")
    )
    warning = F.struct(
        *null_fields, "language", F.lit("unsupported_language").alias("evidence")
    )
    return or_empty(F.when(~F.col("supported"), F.array(warning)))


def _infer_known_names(hashed_spans: DataFrame) -> DataFrame:
    """Return the hashes of words that mostly appear after a name cue across all calls."""
    cued_count = F.count_if(F.col("evidence") == "pattern")
    words = hashed_spans.select(F.explode("words").alias("word"), "evidence")
    word_counts = words.groupBy("word").agg(
        cued_count.alias("announced"), F.count("*").alias("seen")
    )
    threshold = F.greatest(F.lit(MIN_CUED_MENTIONS), MIN_CUED_RATIO * F.col("seen"))
    return word_counts.filter(F.col("announced") >= threshold).select("word")
