"""Load raw events and transcripts into typed tables, and quarantine unreadable input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callveil.operators.events import (
    RECORD_KEY,
    deduplicate_records,
    drop_empty_deliveries,
    rejected_records,
    unpack_deliveries,
)
from callveil.operators.transcripts import flatten_items, read_transcripts
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sources.folders import read_transcript_files
from callveil.vocabulary import BAD_JSON


def ingest_object_events(deliveries: DataFrame, outputs: Outputs) -> DataFrame:
    """Append new records to `records` and return the full table. Write bodies without records to `quarantine`."""
    unpacked = materialize(
        deduplicate_records(unpack_deliveries(deliveries, any_offset=True))
    )
    records = drop_empty_deliveries(unpacked)
    table = outputs.table("records")
    rejected = rejected_records(unpacked, F.col("body_problem"))
    run_concurrently(
        outputs.spark,
        lambda: table.append_new(records, RECORD_KEY),
        lambda: outputs.table("quarantine").append_new(rejected, RECORD_KEY),
    )
    return table.read(records.schema)


def ingest_transcript_folder(
    spark: SparkSession, root: str, outputs: Outputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recursively load a folder into `transcripts`, one row per file, and list malformed files in `quarantine`."""
    parsed = read_transcripts(read_transcript_files(spark, root, settings))
    transcripts = parsed.select(
        "transcript_key",
        "parsed",
        "transcript_text",
        F.array_size("items").alias("item_count"),
    )
    stored = outputs.table("transcripts").refresh(transcripts)
    malformed = stored.filter(~F.col("parsed")).select(
        "transcript_key", F.lit(BAD_JSON).alias("reason")
    )
    outputs.table("quarantine").refresh(malformed)
    return stored


def index_transcript_items(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Rebuild and return the searchable `items` table from the stored transcripts."""
    return outputs.table("items").refresh(flatten_items(files))
