"""Analytics queries on the type, location and frequency of spoken PII."""

from pyspark.sql import DataFrame, SparkSession

from callveil.operators.analysis import analyze_files
from callveil.operators.transcripts import pii_detections
from callveil.reports import entities, estimates, exposure
from callveil.sources.warehouse import Warehouse


def pii_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls that contain PII by folder and day, with subtotals."""
    return exposure.pii_exposure_rollup(
        analyze_files(Warehouse(spark, data_dir).transcript_files())
    )


def pii_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's daily rate of calls with PII, and flag spikes."""
    return exposure.pii_rate_spikes(
        analyze_files(Warehouse(spark, data_dir).transcript_files())
    )


def top_exposed_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 calls per folder by total PII duration."""
    return exposure.top_exposed_recordings(
        Warehouse(spark, data_dir).transcript_files()
    )


def card_data_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls in which a card number and its security code or PIN were spoken close together."""
    tables = Warehouse(spark, data_dir)
    return exposure.card_data_disclosures(
        tables.transcript_files(), tables.table("recordings")
    )


def entity_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize detection count, duration and confidence by entity type."""
    return entities.entity_type_summary(Warehouse(spark, data_dir).transcript_files())


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entity types co-occur in the same call."""
    return entities.entity_cooccurrence(Warehouse(spark, data_dir).transcript_files())


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much PII would remain audible at each confidence threshold."""
    return entities.confidence_threshold_sweep(
        Warehouse(spark, data_dir).transcript_files()
    )


def pii_cue_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 phrases that most often precede each entity type."""
    return entities.pii_cue_phrases(Warehouse(spark, data_dir).transcript_files())


def sentiment_by_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call sentiment by the type of PII disclosed."""
    tables = Warehouse(spark, data_dir)
    return entities.sentiment_by_entity_type(
        tables.transcript_files(), tables.table("sentiment_lexicon")
    )


def approx_detection_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of detection duration per entity type."""
    return estimates.detection_length_quantiles(
        pii_detections(Warehouse(spark, data_dir).transcript_files())
    )


def estimate_pii_rate_by_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each folder's rate of calls with PII from a 30% sample."""
    return estimates.sampled_pii_rate(
        Warehouse(spark, data_dir).table("transcript_files")
    )
