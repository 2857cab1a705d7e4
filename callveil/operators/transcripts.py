"""Parse stored transcript documents into tables of keys, items, detections and mentions.

Each document is parsed once, and none of these transformations shuffle.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import schemas
from callveil.functions import documents
from callveil.functions.arrays import (
    group_by_field,
    evaluate_once,
    split_into_runs,
    array_sum,
)
from callveil.functions.keys import to_audio_key, copy_key_of, to_transcript_key
from callveil.functions.times import interval_duration_ms, to_millis
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import TAG, UNKNOWN_TYPE


def _parse_documents(files: DataFrame, document: Column) -> DataFrame:
    parsed = files.select("*", evaluate_once(document).alias("document")).drop("body")
    return parsed.withColumns(
        {
            "parsed": F.isnotnull("document"),
            "transcript_text": documents.get_transcript_text(F.col("document")),
        }
    )


def read_transcripts(files: DataFrame, verbatim: bool = False) -> DataFrame:
    """Replace each file's `body` with `parsed`, `transcript_text` and `items` (the JSON of each item).

    A body that is not a JSON object yields no text or items. With `verbatim`, numeric confidence values keep their
    original JSON formatting. This requires an extra pass and is only needed for reports.
    """
    parsed = _parse_documents(files, documents.parse_outline(F.col("body"), verbatim))
    return parsed.withColumn("items", F.col("document.results.items")).drop("document")


def read_texts(files: DataFrame) -> DataFrame:
    """Parse only the transcript text. Skipping the items makes this much cheaper than `read_transcripts`."""
    return _parse_documents(
        files, documents.parse_json_object(F.col("body"), schemas.TRANSCRIPT_TEXT)
    ).drop("document")


def read_tagged_transcripts(
    files: DataFrame, tag: str = TAG, verbatim: bool = False
) -> DataFrame:
    """Filter out files that cannot contain the redaction tag, then parse the rest with `read_transcripts`."""
    return read_transcripts(
        files.filter(documents.may_contain_tag(F.col("body"), tag)), verbatim
    )


def filter_with_text(transcripts: DataFrame) -> DataFrame:
    """Keep transcripts with non-null text, including empty strings."""
    return transcripts.filter(F.isnotnull("transcript_text"))


def filter_transcript_files(
    files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep files whose key ends with the transcript suffix; only these are analyzed."""
    return files.filter(F.col("transcript_key").endswith(settings.transcript_suffix))


def key_by_recording(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `audio_key` and keep only files stored under the canonical transcript key, making `audio_key` unique."""
    keyed = files.withColumn(
        "audio_key",
        to_audio_key(F.col("transcript_key"), replace(settings, legacy_keys=False)),
    )
    return keyed.filter(
        F.col("transcript_key") == to_transcript_key(F.col("audio_key"), settings)
    )


def flag_pii(transcripts: DataFrame, tag: str = TAG) -> DataFrame:
    """Add `contains_pii`, indicating whether the text contains the tag. Null text yields null, not false."""
    return transcripts.withColumn(
        "contains_pii", F.col("transcript_text").contains(tag)
    )


def resolve_keys(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Derive each file's recording and muted-copy keys, and flag mismatches with the legacy first-match rule."""
    key = F.col("transcript_key")
    resolved = files.select(
        key,
        to_audio_key(key, replace(settings, legacy_keys=False)).alias("audio_key"),
        to_audio_key(key, replace(settings, legacy_keys=True)).alias(
            "legacy_audio_key"
        ),
    )
    return resolved.withColumns(
        {
            "differs": F.col("audio_key") != F.col("legacy_audio_key"),
            "copy_key": copy_key_of(F.col("audio_key")),
            "found_on_demand": key == to_transcript_key(F.col("audio_key"), settings),
        }
    )


def flatten_items(files: DataFrame, tag: str = TAG) -> DataFrame:
    """Return one row per transcript item, with its times in milliseconds and its first alternative.

    An item or alternative that is not a JSON object is parsed as null without affecting the others.
    """
    parsed_items = F.transform("items", documents.salvage_item)
    items = read_transcripts(files).select(
        "transcript_key", F.posexplode(parsed_items).alias("item_pos", "item")
    )
    item = F.col("item")
    return items.select(
        "transcript_key",
        "item_pos",
        item["type"].alias("item_type"),
        to_millis(item["start_time"]).alias("start_ms"),
        to_millis(item["end_time"]).alias("end_ms"),
        F.zeroifnull(F.array_size(item["alternatives"])).alias("alternatives"),
        documents.get_item_content(item).alias("content"),
        documents.to_number(F.get(item["alternatives"], 0)["confidence"]).alias(
            "confidence"
        ),
        documents.is_tag_item(item, tag).alias("is_pii"),
    )


def extract_redactions(items: Column, tag: str = TAG) -> Column:
    """Return one struct per redaction of each detection. A detection without redactions yields one with a null type."""

    def build_entries(detection: Column, detection_pos: Column) -> Column:
        redactions = detection["redactions"]
        return F.transform(
            F.when(F.array_size(redactions) > 0, redactions).otherwise(
                F.array(F.lit(None))
            ),
            lambda redaction, redaction_pos: F.struct(
                detection_pos.alias("detection_pos"),
                redaction_pos.alias("redaction_pos"),
                redaction["type"].alias("entity_type"),
                redaction["category"].alias("category"),
                documents.to_number(redaction["confidence"]).alias("confidence"),
                to_millis(detection["start_time"]).alias("start_ms"),
                to_millis(detection["end_time"]).alias("end_ms"),
            ),
        )

    return F.flatten(
        F.transform(documents.extract_detections(items, tag), build_entries)
    )


def pii_detections(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per redaction, with its PII type and time range. No confidence threshold is applied."""
    keyed = files.withColumn(
        "audio_key", to_audio_key(F.col("transcript_key"), settings)
    )
    redactions = F.inline(extract_redactions(F.col("items"), settings.redaction_tag))
    return read_tagged_transcripts(keyed, settings.redaction_tag).select(
        "transcript_key", "audio_key", redactions
    )


def redactions_by_type(files: DataFrame, tag: str = TAG) -> DataFrame:
    """Return one row per file and `entity_type` (`UNKNOWN` if null), with its `redactions` and their `total_ms`.

    Grouping within each row lets downstream aggregations count files without a distinct count, even when streaming.
    """
    redactions = F.transform(
        extract_redactions(F.col("items"), tag),
        lambda entry: entry.withField(
            "entity_type", F.coalesce(entry["entity_type"], F.lit(UNKNOWN_TYPE))
        ),
    )
    groups = F.explode(group_by_field(redactions, "entity_type")).alias("redactions")
    durations = F.transform(
        "redactions",
        lambda entry: interval_duration_ms(entry["start_ms"], entry["end_ms"]),
    )
    grouped = read_tagged_transcripts(files, tag).select(
        *(name for name in files.columns if name != "body"), groups
    )
    return grouped.withColumns(
        {
            "entity_type": F.col("redactions")[0]["entity_type"],
            "total_ms": array_sum(durations),
        }
    )


def extract_mentions(items: Column, tag: str = TAG) -> Column:
    """Group consecutive tagged items of the same entity type into mentions, each representing one spoken value."""

    def normalize_item(item: Column) -> Column:
        return F.struct(
            item["place"].alias("place"),
            F.coalesce(
                documents.get_first_entity_type(item["tags"][0]), F.lit(UNKNOWN_TYPE)
            ).alias("entity_type"),
            to_millis(item["start_time"]).alias("start_ms"),
            to_millis(item["end_time"]).alias("end_ms"),
        )

    def is_same_mention(previous: Column, item: Column) -> Column:
        return (item["place"] == previous["place"] + 1) & (
            item["entity_type"] == previous["entity_type"]
        )

    return F.transform(
        split_into_runs(
            F.transform(documents.find_tagged_items(items, tag), normalize_item),
            is_same_mention,
        ),
        lambda run: F.struct(
            run[0]["place"].alias("first_item_pos"),
            run[0]["entity_type"].alias("entity_type"),
            F.size(run).alias("item_count"),
            F.array_min(run["start_ms"]).alias("start_ms"),
            F.array_max(run["end_ms"]).alias("end_ms"),
        ),
    )


def merge_split_detections(files: DataFrame, tag: str = TAG) -> DataFrame:
    """Return one row per mention, so that a card number split across several tags is counted once."""
    return read_tagged_transcripts(files, tag).select(
        "transcript_key", F.inline(extract_mentions(F.col("items"), tag))
    )
