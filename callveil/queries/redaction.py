"""Queries for PII detection and redaction in recognized speech and plain text."""

from pyspark.sql import DataFrame, SparkSession

from callveil.operators import calls, detection, identifiers, redaction
from callveil.plans import indexing, transcribing
from callveil.sinks.outputs import Outputs
from callveil.sources.warehouse import Warehouse
from callveil.vocabulary import ALL_TYPES

# Redaction profiles to compare, each a set of entity types.
PROFILES = {
    "payment": (
        "BANK_ACCOUNT_NUMBER",
        "BANK_ROUTING",
        "CREDIT_DEBIT_CVV",
        "CREDIT_DEBIT_EXPIRY",
        "CREDIT_DEBIT_NUMBER",
        "PIN",
    ),
    "identity": ("ADDRESS", "EMAIL", "NAME", "PHONE", "SSN"),
    "all": (ALL_TYPES,),
}

# For demo use only. Pass a real secret to `plans.indexing.index_identifiers`.
DEMO_SECRET = "demo"


def assemble_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one transcript per call from unordered, duplicated and incomplete recognizer output."""
    return calls.assemble_transcripts(Warehouse(spark, data_dir).table("spoken_words"))


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each call's text using the rules."""
    tables = Warehouse(spark, data_dir)
    return detection.detect_pii(
        calls.aggregate_calls(tables.table("spoken_words")),
        tables.rules(),
        calls.CALL_KEY,
    )


def detect_spelled_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect codes that callers read out digit by digit."""
    return detection.detect_spelled_digits(
        calls.aggregate_calls(Warehouse(spark, data_dir).table("spoken_words"))
    )


def redact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with redaction tags."""
    tables = Warehouse(spark, data_dir)
    return redaction.redact_text(tables.spread("documents"), tables.rules())


def redact_timed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every call's items, replacing the words of each PII span with one timed redaction tag."""
    tables = Warehouse(spark, data_dir)
    return redaction.redact_words(
        calls.aggregate_calls(tables.table("spoken_words")), tables.rules()
    )


def redact_selected_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much of each call the payment, identity and all-types profiles redact."""
    tables = Warehouse(spark, data_dir)
    return redaction.compare_profiles(
        calls.aggregate_calls(tables.table("spoken_words")), tables.rules(), PROFILES
    )


def write_redacted_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a redacted transcript of each recording's latest call, and summarize the stored documents."""
    tables = Warehouse(spark, data_dir)
    latest_calls = calls.aggregate_latest_calls(tables.table("spoken_words"))
    documents = transcribing.store_redacted_transcripts(
        latest_calls, tables.rules(), Outputs.fresh(spark, "transcripts")
    )
    return transcribing.describe_documents(documents)


def index_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the identifiers spoken in calls by keyed hash, and count the mentions of each."""
    tables = Warehouse(spark, data_dir)
    outputs = Outputs.fresh(spark, "identifiers")
    index = indexing.index_identifiers(
        tables.table("spoken_words"), tables.rules(), DEMO_SECRET, outputs
    )
    return identifiers.summarize_identifiers(index)


def link_calls_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group calls about the same person or household by their shared identifiers."""
    tables = Warehouse(spark, data_dir)
    return identifiers.link_calls(tables.table("spoken_words"), tables.rules())
