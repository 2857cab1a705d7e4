"""Test that models meet holdout metric thresholds, do not leak holdout labels, and can be reloaded."""

import re

import pytest
from pyspark.sql import functions as F

from callveil.learning import entity_types, risk, sentiment, tagger
from callveil.learning.classifier import Classifier, TrainingConfig
from callveil.operators.calls import aggregate_calls
from callveil.operators.redaction import flag_redacted_words
from callveil.queries.catalog import QUERIES
from callveil.queries.sql import build_statement
from callveil.sinks.outputs import Outputs
from tests.builders import (
    spoken_word_rows,
    transcript_row,
    pii_item,
    transcript_json,
    word_item,
)
from tests.compare import query_duckdb, get_physical_plan, rows


def read_quality_metric(outputs):
    return outputs.table("quality").read().first()[1]


def test_sentiment(spark, sample, outputs):
    reviews = sample.table("reviewed_calls")
    predictions = sentiment.train_and_predict_sentiment(reviews, outputs)
    scored = predictions.join(reviews.drop("held_out"), "review_id").collect()
    holdout_rows = [row for row in scored if row.held_out and row.sentiment]
    accuracy = sum(
        row.predicted_sentiment == row.sentiment for row in holdout_rows
    ) / len(holdout_rows)
    assert len(scored) == reviews.count()
    assert read_quality_metric(outputs) == pytest.approx(accuracy) and accuracy >= 0.65
    for row in scored:
        scores = {
            label: row[f"score_{label.lower()}"] for label in sentiment.SENTIMENTS
        }
        assert sum(scores.values()) == pytest.approx(1, abs=1e-6)
        assert scores[row.predicted_sentiment] == max(scores.values())

    labels = rows(predictions, "review_id", "predicted_sentiment")
    relabeled_df = reviews.withColumn(
        "sentiment", F.when(F.col("held_out"), "MIXED").otherwise(F.col("sentiment"))
    )
    new_predictions = sentiment.train_and_predict_sentiment(
        relabeled_df.repartition(3), Outputs.fresh(spark, "again")
    )
    assert rows(new_predictions, "review_id", "predicted_sentiment") == labels
    texts = reviews.selectExpr(
        "review_id AS transcript_key", "excerpt AS transcript_text"
    )
    assert (
        rows(
            sentiment.as_scorer(Classifier.load(outputs))(texts),
            "transcript_key",
            "sentiment",
        )
        == labels
    )


@pytest.mark.parametrize(
    ("known", "expected"), [("false", "NEUTRAL"), ("sentiment = 'MIXED'", "MIXED")]
)
def test_sentiment_with_fewer_than_two_labels(sample, outputs, known, expected):
    reviews = sample.table("reviewed_calls").filter(f"held_out OR {known}")
    predictions = sentiment.train_and_predict_sentiment(reviews, outputs)
    assert set(
        rows(predictions, "predicted_sentiment", f"score_{expected.lower()}")
    ) == {(expected, 1.0)}
    assert Classifier.load(outputs) == Classifier((expected,))


def test_tagger(spark, sample, outputs, warehouse, rules):
    reviews = sample.table("reviewed_calls")
    predicted_tags = {
        row[:3]: row[3]
        for row in tagger.train_and_predict_pii_tags(reviews, outputs).collect()
    }
    tokens, pairs = [], []
    for review in reviews.collect():
        for start, end in (
            match.span() for match in re.finditer("[^ ]+", review.excerpt or "")
        ):
            tokens.append((review.review_id, start, end))
            if review.held_out and review.pii_spans is not None:
                types = [
                    tag
                    for span_start, span_end, tag in review.pii_spans
                    if span_start < end and start < span_end
                ]
                pairs.append((min(types, default="NONE"), predicted_tags[tokens[-1]]))
    f1 = (
        2
        * sum(label == pred != "NONE" for label, pred in pairs)
        / sum(2 - pair.count("NONE") for pair in pairs)
    )
    assert sorted(predicted_tags) == sorted(tokens)
    assert read_quality_metric(outputs) == pytest.approx(f1) and f1 >= 0.88

    relabeled_df = reviews.withColumn(
        "pii_spans", F.when(F.col("held_out"), F.array()).otherwise(F.col("pii_spans"))
    )
    new_predictions = tagger.train_and_predict_pii_tags(
        relabeled_df, Outputs.fresh(spark, "again")
    )
    assert {row[:3]: row[3] for row in new_predictions.collect()} == predicted_tags

    # Synthetic call: the rules redact the number but have no context cue for the name.
    call = spoken_word_rows(
        1, "a.wav", "My social is 000-12-3456. It is filed under Ada Quill. Okay."
    )
    calls = aggregate_calls(warehouse(spoken_words=call).table("spoken_words"))
    missed = tagger.find_missed_pii(calls, rules, Classifier.load(outputs))
    assert rows(missed) == [(1, "a.wav", "NAME", 8, 9, 3200, 3900)]


def test_find_missed_pii_meets_holdout_precision_and_recall(spark, large_sample, rules):
    missed = QUERIES["find_missed_pii"](spark, large_sample.folder)
    flagged = {
        (span.job_id, pos)
        for span in missed.collect()
        for pos in range(span.first_pos, span.last_pos + 1)
    }
    reviews = large_sample.table("job_reviews").filter(
        "held_out AND pii_spans IS NOT NULL"
    )
    spans = reviews.select("job_id", F.inline("pii_spans")).dropna().collect()
    labeled = {
        (span.job_id, pos)
        for span in spans
        for pos in range(span.first_pos, span.last_pos + 1)
    }
    calls = aggregate_calls(
        large_sample.table("spoken_words").join(reviews, "job_id", "left_semi")
    )
    unredacted = set(
        rows(flag_redacted_words(calls, rules).filter("NOT is_hidden"), "job_id", "pos")
    )
    true_positives = len(unredacted & flagged & labeled)
    assert (
        true_positives >= 0.85 * len(unredacted & flagged)
        and true_positives >= 0.85 * len(unredacted & labeled) > 0
    )


def test_training_supports_hundreds_of_entity_types(warehouse, outputs):
    calls = [
        transcript_json([word_item(f"cue{n}"), pii_item("0", "1", f"MADE_UP_{n}")])
        for n in range(260)
    ]
    files = [transcript_row(f"{n}.wav", body) for n, body in enumerate(calls)]
    files.append(transcript_row("late.wav", calls[259], minutes=20_000))
    table = warehouse(transcript_files=files).table("transcript_files")
    predictions = entity_types.train_and_predict_entity_types(
        table, outputs, TrainingConfig(1 << 10, 3, 1e-4)
    )
    assert predictions.count() == 261 and rows(
        predictions.filter("held_out"), "predicted_type"
    ) == [("MADE_UP_259",)]


def test_entity_types(spark, sample, outputs):
    predictions = entity_types.train_and_predict_entity_types(
        sample.transcript_files(), outputs
    ).collect()
    holdout_rows = [row for row in predictions if row.held_out and row.known_type]
    accuracy = sum(row.predicted_type == row.known_type for row in holdout_rows) / len(
        holdout_rows
    )
    assert read_quality_metric(outputs) == pytest.approx(accuracy) and accuracy >= 0.9
    assert {row.predicted_type for row in predictions} <= {
        row.known_type for row in predictions if not row.held_out
    }

    is_held_out = F.col("transcript_key").isin(
        [row.transcript_key for row in holdout_rows]
    )
    new_body = F.when(
        is_held_out, F.replace("body", F.lit('"NAME"'), F.lit('"FORGED"'))
    ).otherwise(F.col("body"))
    relabeled_df = sample.transcript_files().withColumn("body", new_body)
    rescored = entity_types.train_and_predict_entity_types(
        relabeled_df, Outputs.fresh(spark, "again")
    ).collect()
    assert "FORGED" in {row.known_type for row in rescored}
    assert {row[:2]: row.predicted_type for row in rescored} == {
        row[:2]: row.predicted_type for row in predictions
    }


def test_predicts_entity_type_for_every_detection_in_edge_case_files(
    spark, awkward_dir
):
    expected = query_duckdb(
        awkward_dir, build_statement("pii_detections") + " WHERE redaction_pos = 0"
    ).to_pylist()
    predictions = QUERIES["learn_entity_type_from_context"](spark, awkward_dir)
    assert predictions.filter("predicted_type IS NULL").isEmpty()
    assert rows(predictions, "transcript_key", "detection_pos", "known_type") == sorted(
        (
            (row["transcript_key"], row["detection_pos"], row["entity_type"])
            for row in expected
        ),
        key=repr,
    )


def test_recording_risk(spark, large_sample, outputs):
    recordings = large_sample.table("recordings")
    files = large_sample.transcript_files()
    scored = sorted(risk.train_and_predict_risk(recordings, files, outputs).collect())
    positives, negatives = (
        [row.risk for row in scored if row.held_out and row.contains_pii is label]
        for label in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert all(0 <= row.risk <= 1 for row in scored)
    assert read_quality_metric(outputs) == pytest.approx(auc) and auc >= 0.72

    is_held_out = F.col("transcript_key").isin(
        [f"redacted-{row.audio_key}.json" for row in scored if row.held_out]
    )
    relabeled_df = files.withColumn(
        "body",
        F.when(is_held_out, transcript_json([], "[PII]")).otherwise(F.col("body")),
    )
    rescored = sorted(
        risk.train_and_predict_risk(
            recordings, relabeled_df, Outputs.fresh(spark, "again")
        ).collect()
    )
    assert [row.risk for row in rescored] == pytest.approx(
        [row.risk for row in scored], abs=1e-6
    )


def test_spelled_digit_regex_is_evaluated_once_per_token(spark):
    # Synthetic tokens mapped to their expected word and shape features.
    expected = {
        "plain": ("plain", "x"),
        "nine": ("#", "#"),
        "Two,": ("#", "#"),
        "Émile": ("émile", "Xx"),
        "B12": ("b99", "X99"),
        "a1@example.com": ("a9@example.com", "@"),
    }
    tokens = spark.createDataFrame(
        [(token, 0, token) for token in expected], "text string, pos int, token string"
    )
    features_df = tagger.with_features(tokens, "text")
    assert {row.text: row.features[:2] for row in features_df.collect()} == {
        token: [f"word|{normalized}", f"shape|{shape}"]
        for token, (normalized, shape) in expected.items()
    }
    assert get_physical_plan(features_df.select("features")).count("zero|one") == 1
