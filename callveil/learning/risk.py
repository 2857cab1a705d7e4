"""Predict which recordings contain PII from the bucket listing alone, to prioritize them for transcription."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.functions.keys import get_folder, is_original
from callveil.learning.classifier import (
    Classifier,
    TrainingConfig,
    make_feature,
    is_in_last_week,
    publish_model,
    get_label_score,
)
from callveil.operators.transcripts import key_by_recording, flag_pii, read_texts
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs

TRAINING = TrainingConfig(buckets=1 << 12, iterations=12, penalty=2e-3)


def _with_features(recordings: DataFrame) -> DataFrame:
    """Add folder, time and size features. Size bins are cumulative, so similar sizes share features."""
    modified_at = F.col("modified_at")
    size_bins = F.sequence(
        F.lit(0), F.floor(2 * F.log2(F.greatest("size_bytes", F.lit(1))))
    )
    features = F.array(
        make_feature("folder", get_folder(F.col("audio_key"))),
        make_feature("weekday", F.dayofweek(modified_at.cast("date"))),
        make_feature("time of day", F.floor(F.hour(modified_at) / 4)),
    )
    return recordings.withColumn(
        "features",
        F.concat(features, F.transform(size_bins, lambda s: make_feature("size", s))),
    )


def predict_risk(recordings: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `risk`, the probability that a recording contains PII."""
    scored = classifier.predict(_with_features(recordings))
    return scored.select(*recordings.columns, get_label_score("true").alias("risk"))


def train_and_predict_risk(
    recordings: DataFrame,
    files: DataFrame,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    config: TrainingConfig = TRAINING,
) -> DataFrame:
    """Train on transcribed recordings before the last week, and write scores for all originals to `predictions`.

    With no training data, every recording is treated as at risk.
    """
    ground_truth = flag_pii(read_texts(key_by_recording(files, settings))).select(
        "audio_key", "contains_pii"
    )
    originals = recordings.filter(is_original(F.col("audio_key"), settings)).select(
        "audio_key",
        "size_bytes",
        "modified_at",
        is_in_last_week(recordings).alias("held_out"),
    )
    dataset = materialize(originals.join(ground_truth, "audio_key", "left"))
    is_labelled = F.isnotnull("contains_pii")
    examples = dataset.filter(is_labelled & ~F.col("held_out")).withColumn(
        "label", F.col("contains_pii").cast("string")
    )
    classifier = Classifier.fit(_with_features(examples), config, fallback="true")
    scored = predict_risk(dataset, classifier).select(
        "audio_key", "contains_pii", "held_out", "risk"
    )
    predictions = outputs.table("predictions").refresh(scored)
    publish_model(
        classifier,
        _area_under_roc(predictions.filter(is_labelled & F.col("held_out"))),
        outputs,
    )
    return predictions


def _area_under_roc(holdout: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a recording with PII outranks one without, counting ties as half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(
        holdout.withColumn("label", F.col("contains_pii").cast("double"))
    )
    has_both_classes = F.bool_or("contains_pii") & ~F.bool_and("contains_pii")
    return holdout.agg(
        F.count("*").alias("rows"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )
