"""Lexicon-based sentiment scoring with four classes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.scale.joins import attach

SCORE_COLUMNS = ("score_mixed", "score_negative", "score_neutral", "score_positive")

# Takes `(transcript_key, transcript_text)` and returns `transcript_key`, `sentiment` and the `SCORE_COLUMNS`.
Scorer = Callable[[DataFrame], DataFrame]


def score_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace `transcript_text` with its lexicon hit counts, a `sentiment` and four scores that sum to 1.

    Pairs of opposite-polarity hits count as mixed, remaining hits count toward their own polarity, and neutral has a
    fixed weight of 1. `texts` has one row per `transcript_key`; `lexicon` holds `(term, polarity)`.
    """
    hit_counts = _count_lexicon_matches(texts, lexicon)
    positive = F.col("positive_hits")
    negative = F.col("negative_hits")
    paired = F.least(positive, negative)
    weights = {
        "MIXED": 2 * paired,
        "NEGATIVE": negative - paired,
        "POSITIVE": positive - paired,
        "NEUTRAL": F.lit(1),
    }
    max_weight = F.greatest(*weights.values())
    return hit_counts.select(
        *(name for name in texts.columns if name != "transcript_text"),
        positive,
        negative,
        F.coalesce(
            *(F.when(weight == max_weight, label) for label, weight in weights.items())
        ).alias("sentiment"),
        *(
            (weights[label] / (positive + negative + 1)).alias(f"score_{label.lower()}")
            for label in sorted(weights)
        ),
    )


def sentiment_section() -> Column:
    """Build a report section from the sentiment columns; null if `sentiment` is null."""
    scores = F.struct(
        *(
            F.col(name).alias(name.removeprefix("score_").title())
            for name in SCORE_COLUMNS
        )
    )
    section = F.struct("sentiment", scores.alias("sentimentScore"))
    return F.when(F.isnotnull("sentiment"), section).alias("intelligence")


def _count_lexicon_matches(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Join words to the lexicon and count matches map-side, so only two counts per text are shuffled."""
    group_columns = [name for name in texts.columns if name != "transcript_text"]
    words = texts.select(
        *group_columns,
        F.explode_outer(F.regexp_extract_all("transcript_text", F.lit(r"\p{L}+"), 0)),
    )
    terms = words.select(*group_columns, F.lower("col").alias("term"))
    with_polarity = attach(
        terms, lexicon.select("term", "polarity"), "term", ["transcript_key"]
    )
    return with_polarity.groupBy(*group_columns).agg(
        F.count_if(F.col("polarity") > 0).cast("int").alias("positive_hits"),
        F.count_if(F.col("polarity") < 0).cast("int").alias("negative_hits"),
    )
