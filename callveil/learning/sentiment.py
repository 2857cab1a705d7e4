"""A four-class sentiment model. Unlike the lexicon-based scorer, it can learn negation and phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import bind
from callveil.learning.classifier import (
    Classifier,
    TrainingConfig,
    publish_model,
    get_label_score,
)
from callveil.operators.sentiment import Scorer
from callveil.sinks.outputs import Outputs

SENTIMENTS = ("MIXED", "NEGATIVE", "NEUTRAL", "POSITIVE")
TRAINING = TrainingConfig(buckets=1 << 14, iterations=25, penalty=1e-3)


def _extract_features(text: Column) -> Column:
    """Extract unigrams and bigrams. Punctuation is kept as a token so that no bigram spans two sentences."""

    def build_ngrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens,
            lambda token, index: F.concat_ws(" ", F.get(tokens, index - 1), token),
        )
        return F.array_union(tokens, bigrams)

    return bind(
        F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[.!?]"), 0
        ),
        build_ngrams,
    )


def predict_sentiment(
    texts: DataFrame, text_col: str, classifier: Classifier
) -> DataFrame:
    """Replace the column named by `text_col` with `predicted_sentiment` and the four class scores."""
    scored = classifier.predict(
        texts.withColumn("features", _extract_features(F.col(text_col))).drop(text_col)
    )
    scores = {f"score_{label.lower()}": get_label_score(label) for label in SENTIMENTS}
    return (
        scored.withColumnRenamed("predicted", "predicted_sentiment")
        .withColumns(scores)
        .drop("scores")
    )


def as_scorer(classifier: Classifier) -> Scorer:
    """Wrap a trained model as a sentiment `Scorer` for on-demand reports."""

    def score(texts: DataFrame) -> DataFrame:
        predictions = predict_sentiment(texts, "transcript_text", classifier)
        return predictions.withColumnRenamed("predicted_sentiment", "sentiment")

    return score


def train_and_predict_sentiment(
    reviews: DataFrame, outputs: Outputs, config: TrainingConfig = TRAINING
) -> DataFrame:
    """Train on labelled excerpts that are not held out, and write scores for all excerpts to `predictions`."""
    is_labelled = F.col("sentiment").isin(*SENTIMENTS)
    examples = reviews.filter(is_labelled & ~F.col("held_out")).select(
        _extract_features(F.col("excerpt")).alias("features"),
        F.col("sentiment").alias("label"),
    )
    classifier = Classifier.fit(examples, config, fallback="NEUTRAL")
    excerpts = reviews.select("review_id", "held_out", "sentiment", "excerpt")
    predictions = outputs.table("predictions").refresh(
        predict_sentiment(excerpts, "excerpt", classifier)
    )
    is_correct = (F.col("predicted_sentiment") == F.col("sentiment")).cast("int")
    holdout = predictions.filter(is_labelled & F.col("held_out"))
    publish_model(
        classifier,
        holdout.agg(F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")),
        outputs,
    )
    return predictions.drop("sentiment")
