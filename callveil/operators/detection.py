"""Detect PII in text and timestamped words. The output contains only positions, never the matched values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import or_empty, split_into_runs
from callveil.functions.numbers import ONES
from callveil.functions.spans import find_spans, span_confidence
from callveil.operators.calls import CALL_KEY, words_with_offsets
from callveil.rules import Rule

_DIGIT_WORD_PATTERN = rf"(?i)\A[ .,?!]*(?:{'|'.join(ONES)})[ .,?!]*\z"


def detect_pii(
    df: DataFrame,
    rules: Sequence[Rule],
    keep_cols: Sequence[str],
    text_col: str = "text",
) -> DataFrame:
    """Return one row per rule match with `keep_cols`, `entity_type`, `span_start`, `span_end` and `confidence`.

    Offsets are zero-based, end-exclusive and measured in code points. No shuffle is needed.
    """
    spans = df.select(
        *keep_cols, F.explode(find_spans(F.col(text_col), rules)).alias("span")
    )
    return spans.select(
        *keep_cols,
        "span.entity_type",
        F.col("span.first").alias("span_start"),
        (F.col("span.last") + 1).alias("span_end"),
        span_confidence(F.col("span")).alias("confidence"),
    )


def is_digit_word(content: Column) -> Column:
    """Return whether a word is a spelled-out digit, ignoring case and surrounding punctuation."""
    return content.rlike(_DIGIT_WORD_PATTERN)


def spelled_digit_runs(min_digits: int = 3) -> Column:
    """Return the runs of at least `min_digits` consecutive digit words in a call's `words_with_offsets`."""
    digit_words = F.filter(
        words_with_offsets(), lambda word: is_digit_word(word["content"])
    )
    runs = split_into_runs(
        digit_words, lambda previous, word: word["place"] == previous["place"] + 1
    )
    has_min_digits = (
        F.size(F.filter("words", lambda word: is_digit_word(word["content"])))
        >= min_digits
    )
    return or_empty(
        F.when(has_min_digits, F.filter(runs, lambda run: F.size(run) >= min_digits))
    )


def detect_spelled_digits(calls: DataFrame, min_digits: int = 3) -> DataFrame:
    """Detect codes that callers read out digit by digit, which numeric patterns cannot match."""
    return calls.select(
        *CALL_KEY, F.explode(spelled_digit_runs(min_digits)).alias("code")
    ).select(
        *CALL_KEY,
        F.array_min("code.pos").alias("first_pos"),
        F.array_max("code.pos").alias("last_pos"),
        F.size("code").alias("digits"),
        F.array_min("code.start_ms").alias("start_ms"),
        F.array_max("code.end_ms").alias("end_ms"),
    )
