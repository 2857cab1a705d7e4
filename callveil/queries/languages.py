"""Queries for multilingual PII detection and muting."""

from pyspark.sql import DataFrame, SparkSession

from callveil.learning.classifier import Classifier
from callveil.learning.tagger import train_call_tagger
from callveil.operators import spoken_numbers
from callveil.operators.calls import CALL_KEY, aggregate_calls
from callveil.operators.multilingual import call_languages
from callveil.plans import multilingual
from callveil.session import materialize
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse


def detect_pii_in_any_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each call's requested and spoken languages, including names without a cue phrase."""
    return _detect_spans(Warehouse(spark, data_dir), "spoken_words")


def detect_regional_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run multilingual PII detection on regional desk calls, which have their own language code."""
    return _detect_spans(Warehouse(spark, data_dir), "regional_words")


def detect_spoken_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect codes, card numbers and addresses given as number words, in four languages, across all desks."""
    tables = Warehouse(spark, data_dir)
    words = tables.table("regional_words").unionByName(
        tables.table("spoken_words"), allowMissingColumns=True
    )
    languages = call_languages(words, tables.table("transcribe_requests"))
    return spoken_numbers.detect_spoken_numbers(
        aggregate_calls(words).join(languages, list(CALL_KEY))
    )


def mute_in_job_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mute rule matches, PII with foreign-language cues, names without cues and spelled-out codes in every recording."""
    tables = Warehouse(spark, data_dir)
    return multilingual.mute_in_job_language(
        tables.table("spoken_words"),
        tables.table("transcribe_requests"),
        tables.audio_bucket(),
        tables.rules(),
        _train_tagger(tables),
        Outputs.fresh(spark, "job-language"),
    )


def _train_tagger(tables: Warehouse) -> Classifier:
    words = tables.table("spoken_words").unionByName(
        tables.table("regional_words").drop("language_code")
    )
    return train_call_tagger(
        words, tables.table("job_reviews"), tables.table("reviewed_calls")
    )


def _detect_spans(tables: Warehouse, name: str) -> DataFrame:
    languages = materialize(
        call_languages(tables.table(name), tables.table("transcribe_requests"))
    )
    return multilingual.run_all_detectors(
        tables.table(name), languages, _train_tagger(tables)
    )
