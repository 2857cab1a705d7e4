"""Find rule match spans in text and redact them."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from callveil.functions.arrays import (
    bind,
    closed_range,
    find_gaps,
    or_empty,
    running_totals,
)
from callveil.rules import DIGIT, Rule
from callveil.vocabulary import TAG

# Two Unicode noncharacters. The first delimits matches; the second replaces any delimiter already in the text.
_MARKER = "\uffff"
_MARKER_REPLACEMENT = "\ufffe"

# Fixed scores, not probabilities: a card number that fails the Luhn check may have been mistranscribed.
_HIGH_CONFIDENCE = 1.0
_LOW_CONFIDENCE = 0.5

_BLOCK_CHARS = 256

# Takes a 1-based start position and a length.
Substring = Callable[[Column, Column], Column]


def find_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the leftmost non-overlapping matches of each rule as ranges `(first, last, entity_type, value)`.

    Positions are 0-based code point offsets. Spans from different rules may overlap. Null text yields no spans.
    Most rules do not match most texts, so each is prefiltered by cheaper checks: its clues and screening pattern.
    """

    def apply_rules(sanitized: Column, rule_group: Sequence[Rule]) -> Column:
        return F.array(*(_mark_matches(sanitized, rule) for rule in rule_group))

    def search(sanitized: Column) -> Column:
        numeric = F.when(
            sanitized.rlike(DIGIT),
            apply_rules(sanitized, [rule for rule in rules if DIGIT in rule.clues]),
        )
        marked = F.concat(
            or_empty(numeric),
            apply_rules(sanitized, [rule for rule in rules if DIGIT not in rule.clues]),
        )
        return F.flatten(F.transform(F.array_compact(marked), _locate_matches))

    spans = bind(F.replace(text, F.lit(_MARKER), F.lit(_MARKER_REPLACEMENT)), search)
    return F.filter(spans, lambda span: span["value"] != "")


def _mark_matches(text: Column, rule: Rule) -> Column:
    """Split the text at the start of each match, inserting the match's cue and value at the split point.

    No built-in function returns the offsets of all matches. They can be derived from the segments
    `text, cue, value, text, ...` after a single regex pass.
    """
    marked = F.regexp_replace(
        text, rule.exact_pattern, f"{_MARKER}$1{_MARKER}$3{_MARKER}$0"
    )
    prefilters = [
        *(text.contains(clue) for clue in sorted(rule.clues - {DIGIT})),
        text.rlike(rule.screening_pattern),
    ]
    return F.when(
        reduce(and_, prefilters),
        F.struct(
            F.lit(rule.entity_type).alias("entity_type"),
            F.split(marked, _MARKER).alias("pieces"),
        ),
    )


def _locate_matches(marked: Column) -> Column:
    segments = marked["pieces"]
    preceding_texts = F.filter(
        segments, lambda _, index: (index % 3 == 0) & (index < F.size(segments) - 1)
    )

    def build_span(match_start: Column, match_index: Column) -> Column:
        first = match_start + F.length(segments[match_index * 3 + 1])
        value = segments[match_index * 3 + 2]
        entity_type = marked["entity_type"].alias("entity_type")
        return closed_range(
            first, first + F.length(value) - 1, entity_type, value.alias("value")
        )

    return F.transform(
        running_totals(F.transform(preceding_texts, lambda segment: F.length(segment))),
        build_span,
    )


def labelled_spans(pii_spans: Column) -> Column:
    """Return the distinct, complete annotations in `pii_spans` as ranges `(first, last, entity_type)`."""
    required_fields = ("span_start", "span_end", "entity_type")
    complete_spans = F.filter(
        pii_spans,
        lambda span: reduce(and_, (span[name].isNotNull() for name in required_fields)),
    )
    return F.transform(
        F.array_distinct(complete_spans),
        lambda span: closed_range(
            span["span_start"],
            span["span_end"] - 1,
            span["entity_type"].alias("entity_type"),
        ),
    )


def normalize_external_spans(text: Column, pii_spans: Column) -> Column:
    """Clip externally detected spans to the text bounds and convert them to the `find_spans` schema."""

    def clip_spans(substring: Substring, length: Column) -> Column:
        def clip_span(span: Column) -> Column:
            first = F.greatest(span["first"], F.lit(0))
            last = F.least(span["last"], length - 1)
            value = F.when(first <= last, substring(first + 1, last - first + 1))
            return closed_range(
                first,
                last,
                span["entity_type"].alias("entity_type"),
                value.alias("value"),
            )

        return F.filter(
            F.transform(labelled_spans(pii_spans), clip_span),
            lambda span: span["value"] != "",
        )

    return or_empty(
        bind(
            F.length(text),
            lambda length: _with_indexed_substring(
                text, lambda substring: clip_spans(substring, length)
            ),
        )
    )


def _with_indexed_substring(
    text: Column, func: Callable[[Substring], Column]
) -> Column:
    """Call `func` with a substring function that, unlike `substr`, does not slow down as the offset grows."""

    def with_blocks(blocks: Column) -> Column:
        def substring(start: Column, length: Column) -> Column:
            block_index = ((start - 1) / _BLOCK_CHARS).cast("int")
            offset = (start - 1) % _BLOCK_CHARS
            covering_blocks = F.slice(
                blocks,
                block_index + 1,
                ((offset + length) / _BLOCK_CHARS).cast("int") + 1,
            )
            return F.array_join(covering_blocks, "").substr(offset + 1, length)

        return func(substring)

    return bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0), with_blocks
    )


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def span_confidence(span: Column) -> Column:
    """Return the confidence score of a rule match. Low-confidence spans are still redacted."""
    is_card = span["entity_type"] == "CREDIT_DEBIT_NUMBER"
    fails_luhn = ~F.call_function("luhn_check", extract_digits(span["value"]))
    return F.when(is_card & fails_luhn, _LOW_CONFIDENCE).otherwise(_HIGH_CONFIDENCE)


def replace_with_tags(text: Column, ranges: Column, tag: str = TAG) -> Column:
    """Replace each range in the text with one tag. The ranges must be sorted and disjoint."""

    def extract_unredacted(substring: Substring) -> Column:
        return F.transform(
            find_gaps(ranges, F.length(text)),
            lambda gap: substring(gap["start"], gap["length"]),
        )

    return F.when(
        F.size(ranges) > 0,
        F.array_join(_with_indexed_substring(text, extract_unredacted), tag),
    ).otherwise(text)
