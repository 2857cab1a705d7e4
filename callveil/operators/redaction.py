"""Redact PII in text and timestamped words, and build redacted transcript documents.

All transformations here are row-level, so they add no shuffle after `aggregate_calls`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import (
    bind,
    closed_range,
    find_gaps,
    merge_ranges,
    evaluate_once,
    or_empty,
    overlapping_groups,
    split_into_runs,
    sorted_distinct,
    array_sum,
)
from callveil.functions.keys import to_transcript_key
from callveil.functions.numbers import written_words
from callveil.functions.spans import (
    find_spans,
    normalize_external_spans,
    replace_with_tags,
    span_confidence,
)
from callveil.functions.times import interval_duration_ms, to_seconds_text
from callveil.operators.calls import CALL_KEY
from callveil.rules import Rule, select_rules
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import REDACTION_CATEGORY, TAG


def with_spans(
    texts: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add `spans`: the rule matches plus the entries of the optional `pii_spans` column.

    External detectors and human reviewers can use that column to add spans to any redaction in this module. It holds
    `(span_start, span_end, entity_type)` with zero-based code point offsets, end exclusive.
    """
    spans = _rule_spans(text, tuple(rules))
    if "pii_spans" in texts.columns:
        spans = F.concat(
            spans, normalize_external_spans(F.col(text), F.col("pii_spans"))
        )
    return texts.select("*", evaluate_once(spans).alias("spans"))


@lru_cache(maxsize=16)
def _rule_spans(text: str, rules: tuple[Rule, ...]) -> Column:
    """Return the rule-matching expression, cached as building it is slower than running it on a small micro-batch."""
    return find_spans(F.col(text), rules)


def redact_text(
    texts: DataFrame, rules: Sequence[Rule], text: str = "text", tag: str = TAG
) -> DataFrame:
    """Replace the text column with `redacted_text`, its number of `tags` and the detected `entity_types`.

    Overlapping spans are merged into one tag; adjacent spans stay separate.
    """
    matched = with_spans(texts, rules, text).select(
        "*", evaluate_once(merge_ranges(F.col("spans"))).alias("merged")
    )
    return matched.select(
        *(name for name in texts.columns if name != text),
        replace_with_tags(F.col(text), F.col("merged"), tag).alias("redacted_text"),
        F.size("merged").alias("tags"),
        sorted_distinct(F.col("spans.entity_type")).alias("entity_types"),
    )


def spans_to_word_ranges(words: Column, spans: Column) -> Column:
    """Map each span in the words' joined text to the word range it overlaps, with its entity type and confidence."""
    # Map each character of the call's text to its word index. A space belongs to the preceding word.
    char_to_word = F.flatten(
        F.transform(
            words,
            lambda word, index: F.array_repeat(index, F.length(word["content"]) + 1),
        )
    )

    def to_word_ranges(word_indices: Column) -> Column:
        ranges = F.transform(
            spans,
            lambda span: closed_range(
                word_indices[span["first"] + 1],
                word_indices[span["last"]],
                span["entity_type"].alias("entity_type"),
                span_confidence(span).alias("confidence"),
            ),
        )
        return F.filter(
            ranges, lambda word_range: word_range["first"] <= word_range["last"]
        )

    return bind(char_to_word, to_word_ranges)


def _redacted_word_ranges(words: Column, spans: Column) -> Column:
    """Return the sorted, disjoint word ranges that the spans overlap, with their timestamps and `findings`."""
    return or_empty(
        F.when(
            F.size(spans) > 0,
            _merge_word_ranges(words, spans_to_word_ranges(words, spans)),
        )
    )


def _merge_word_ranges(words: Column, word_ranges: Column) -> Column:
    def merge_group(findings: Column) -> Column:
        first = findings[0]["first"]
        last = F.array_max(findings["last"])
        covered_words = F.slice(words, first + 1, last - first + 1)
        return closed_range(
            first,
            last,
            F.array_min(covered_words["start_ms"]).alias("start_ms"),
            F.array_max(covered_words["end_ms"]).alias("end_ms"),
            sorted_distinct(findings["entity_type"]).alias("entity_types"),
            findings.alias("findings"),
        )

    return F.transform(overlapping_groups(word_ranges), merge_group)


def _with_redacted_ranges(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return with_spans(calls, rules).select(
        *CALL_KEY, "words", _redacted_ranges_column()
    )


@cache
def _redacted_ranges_column() -> Column:
    return evaluate_once(_redacted_word_ranges(F.col("words"), F.col("spans"))).alias(
        "hidden"
    )


def _with_redacted_spoken_numbers(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Like `_with_redacted_ranges`, but run the rules on the `written` words and map matches back to spoken words."""
    words, written = F.col("words"), F.col("written")
    has_external_spans = "pii_spans" in calls.columns
    external_ranges = (
        spans_to_word_ranges(
            words, normalize_external_spans(F.col("text"), F.col("pii_spans"))
        )
        if has_external_spans
        else F.array()
    )
    normalized = calls.select(
        *CALL_KEY,
        "words",
        external_ranges.alias("marked"),
        evaluate_once(written_words(words)).alias("written"),
    )
    matched = with_spans(
        normalized.withColumn("text", F.array_join("written.content", " ")), rules
    )

    def to_spoken_range(hit: Column) -> Column:
        return hit.withField("first", written[hit["first"]]["first"]).withField(
            "last", written[hit["last"]]["last"]
        )

    rule_ranges = F.transform(
        spans_to_word_ranges(written, F.col("spans")), to_spoken_range
    )
    redacted_ranges = _merge_word_ranges(words, F.concat(rule_ranges, "marked"))
    return matched.select(
        *CALL_KEY, "words", "written", evaluate_once(redacted_ranges).alias("hidden")
    )


def number_runs() -> Column:
    """Count the spelled-out numbers, as a `details` column for `redacted_documents`. Requires `spoken_numbers`."""
    return F.size(F.filter("written", lambda word: word["is_number"])).alias(
        "number_runs"
    )


def _items(
    map_word: Callable[[Column], Column], map_range: Callable[[Column], Column]
) -> Column:
    """Map a row's `words` and `hidden` to an ordered array: one element per unredacted word or redacted range."""

    def map_gap_and_range(gap: Column, stretch: Column) -> Column:
        unredacted = F.transform(
            F.slice("words", gap["start"], gap["length"]), map_word
        )
        return F.concat(
            unredacted,
            or_empty(F.when(stretch.isNotNull(), F.array(map_range(stretch)))),
        )

    return F.flatten(
        F.zip_with(
            find_gaps(F.col("hidden"), F.size("words")), "hidden", map_gap_and_range
        )
    )


def _redacted_call_text(tag: str = TAG) -> Column:
    return F.array_join(_items(lambda word: word["content"], lambda _: F.lit(tag)), " ")


def _word_count(stretch: Column) -> Column:
    return stretch["last"] - stretch["first"] + 1


def redact_words(calls: DataFrame, rules: Sequence[Rule], tag: str = TAG) -> DataFrame:
    """Return one row per item in each call: an unredacted word, or a timestamped tag replacing a span's words.

    A word is fully redacted if a span covers any part of it, and spans that share a word are merged into one item.
    """

    def build_item(
        content: Column, interval: Column, entity_types: Column, word_count: Column
    ) -> Column:
        return F.struct(
            content.alias("content"),
            interval["start_ms"].alias("start_ms"),
            interval["end_ms"].alias("end_ms"),
            entity_types.cast("array<string>").alias("entity_types"),
            word_count.alias("word_count"),
        )

    items = _items(
        lambda word: build_item(word["content"], word, F.array(), F.lit(1)),
        lambda stretch: build_item(
            F.lit(tag), stretch, stretch["entity_types"], _word_count(stretch)
        ),
    )
    rows = _with_redacted_ranges(calls, rules).select(
        *CALL_KEY, F.posexplode(items).alias("item_pos", "item")
    )
    return rows.select(*CALL_KEY, "item_pos", "item.*")


def hidden_items(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per call with `hidden_items`: the positions and timestamps of words to redact, without content."""
    words = F.col("words")
    items = F.transform(
        "hidden",
        lambda stretch: F.struct(
            words[stretch["first"]]["pos"].alias("first_pos"),
            words[stretch["last"]]["pos"].alias("last_pos"),
            *(
                stretch[name].alias(name)
                for name in ("start_ms", "end_ms", "entity_types")
            ),
        ),
    )
    return _with_redacted_ranges(calls, rules).select(
        *CALL_KEY, items.alias("hidden_items")
    )


def redacted_runs() -> Column:
    """Return maximal timestamped runs of consecutive redacted words, as a `details` column for `redacted_documents`."""
    words = F.col("words")
    return F.transform(
        split_into_runs(
            F.col("hidden"),
            lambda previous, stretch: stretch["first"] == previous["last"] + 1,
        ),
        lambda run: F.struct(
            words[run[0]["first"]]["pos"].alias("first_pos"),
            words[F.array_max(run["last"])]["pos"].alias("last_pos"),
            F.array_min(run["start_ms"]).alias("start_ms"),
            F.array_max(run["end_ms"]).alias("end_ms"),
        ),
    )


def flag_redacted_words(calls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per word with its unredacted content, its index in the call (`place`) and an `is_hidden` flag."""
    flags = _items(
        lambda _: F.lit([False]),
        lambda stretch: F.array_repeat(F.lit(True), _word_count(stretch)),
    )
    flagged = F.zip_with(
        "words",
        F.flatten(flags),
        lambda word, is_hidden: word.withField("is_hidden", is_hidden),
    )
    rows = _with_redacted_ranges(calls, rules).select(
        *CALL_KEY, F.posexplode(flagged).alias("place", "word")
    )
    return rows.select(*CALL_KEY, "place", "word.*")


def compare_profiles(
    calls: DataFrame, rules: Sequence[Rule], profiles: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Redact each call with each profile (a named set of entity types) and compute redaction metrics.

    The rules run once per call, regardless of the number of profiles.
    """
    profile_structs = [
        F.struct(
            F.lit(name).alias("profile"),
            F.lit(
                [rule.entity_type for rule in select_rules(rules, entity_types)]
            ).alias("selected"),
        )
        for name, entity_types in profiles.items()
    ]
    selected = F.filter(
        "spans", lambda span: F.array_contains("selected", span["entity_type"])
    )
    redacted = (
        with_spans(calls, rules)
        .select(*CALL_KEY, "words", "spans", F.inline(F.array(*profile_structs)))
        .select(
            *CALL_KEY,
            "words",
            "profile",
            evaluate_once(_redacted_word_ranges(F.col("words"), selected)).alias(
                "hidden"
            ),
        )
    )
    return redacted.select(
        *CALL_KEY,
        "profile",
        _redacted_call_text().alias("redacted_text"),
        F.size("hidden").alias("tags"),
        array_sum(F.transform("hidden", _word_count)).cast("int").alias("hidden_words"),
        array_sum(
            F.transform(
                "hidden", lambda s: interval_duration_ms(s["start_ms"], s["end_ms"])
            )
        ).alias("hidden_ms"),
    )


def redacted_documents(
    calls: DataFrame,
    rules: Sequence[Rule],
    settings: Settings = DEFAULTS,
    details: Sequence[Column] = (),
) -> DataFrame:
    """Build one transcript document per call, as JSON in `body`, redacting the entity types selected in `settings`."""

    def build_item(
        interval: Column, content: Column, confidence: Column, redactions: Column
    ) -> Column:
        alternative = F.struct(
            content.alias("content"),
            confidence.cast("string").alias("confidence"),
            redactions.alias("redactions"),
        )
        return F.struct(
            F.lit("pronunciation").alias("type"),
            to_seconds_text(interval["start_ms"]).alias("start_time"),
            to_seconds_text(interval["end_ms"]).alias("end_time"),
            F.array(alternative).alias("alternatives"),
        )

    def build_redaction(stretch: Column, entity_type: Column) -> Column:
        type_findings = F.filter(
            stretch["findings"], lambda finding: finding["entity_type"] == entity_type
        )
        return F.struct(
            F.array_max(type_findings["confidence"]).cast("string").alias("confidence"),
            entity_type.alias("type"),
            F.lit(REDACTION_CATEGORY).alias("category"),
        )

    def build_tag_item(stretch: Column) -> Column:
        redactions = F.transform(
            stretch["entity_types"],
            lambda entity_type: build_redaction(stretch, entity_type),
        )
        return build_item(
            stretch, F.lit(settings.redaction_tag), F.lit(None), redactions
        )

    results = F.struct(
        F.array(
            F.struct(_redacted_call_text(settings.redaction_tag).alias("transcript"))
        ).alias("transcripts"),
        _items(
            lambda word: build_item(
                word, word["content"], word["confidence"], F.lit(None)
            ),
            build_tag_item,
        ).alias("items"),
    )
    add_redacted_ranges = (
        _with_redacted_spoken_numbers
        if settings.spoken_numbers
        else _with_redacted_ranges
    )
    return add_redacted_ranges(
        calls, select_rules(rules, settings.entity_types)
    ).select(
        to_transcript_key(F.col("audio_key"), settings).alias("transcript_key"),
        *CALL_KEY,
        F.to_json(
            F.struct(results.alias("results")), {"ignoreNullFields": "true"}
        ).alias("body"),
        *details,
    )
