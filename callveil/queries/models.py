"""Queries that train each model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from callveil.learning import entity_types, risk, sentiment, tagger
from callveil.operators.calls import aggregate_calls
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the sentiment of every excerpt."""
    reviews = Warehouse(spark, data_dir).spread("reviewed_calls")
    return sentiment.train_and_predict_sentiment(
        reviews, Outputs.fresh(spark, "sentiment-model")
    )


def learn_pii_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a PII tagger and predict the entity type of each token in every excerpt."""
    reviews = Warehouse(spark, data_dir).spread("reviewed_calls")
    return tagger.train_and_predict_pii_tags(
        reviews, Outputs.fresh(spark, "tagger-model")
    )


def find_missed_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans in each call that a trained tagger would mute but the rules miss."""
    tables = Warehouse(spark, data_dir)
    classifier = tagger.train_tagger(tables.spread("reviewed_calls"))
    return tagger.find_missed_pii(
        aggregate_calls(tables.table("spoken_words")), tables.rules(), classifier
    )


def learn_entity_type_from_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each detection's entity type from its context."""
    files = Warehouse(spark, data_dir).transcript_files()
    return entity_types.train_and_predict_entity_types(
        files, Outputs.fresh(spark, "entity-type-model")
    )


def learn_recording_pii_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each recording's probability of containing PII from pre-transcription features."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "risk-model")
    return risk.train_and_predict_risk(
        tables.table("recordings"), tables.transcript_files(), outputs
    )
