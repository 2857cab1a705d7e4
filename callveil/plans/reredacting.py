"""Re-redact stored transcripts and request any additional muting, without re-transcribing the audio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.functions.documents import extract_detections
from callveil.functions.keys import to_audio_key, stable_id
from callveil.functions.times import to_utc_ntz
from callveil.operators.analysis import with_mute_timestamps
from callveil.operators.reredaction import apply_corrections, find_corrections
from callveil.operators.transcripts import (
    filter_with_text,
    read_texts,
    read_transcripts,
)
from callveil.rules import Rule, select_rules
from callveil.session import run_concurrently, materialize_as_table
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sinks.tables import KeyedTable


def reredact_stored_transcripts(
    transcripts: KeyedTable,
    rules: Sequence[Rule],
    outputs: Outputs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Re-redact documents in `transcripts` that still match the rules, then read back and summarize all documents.

    A document with newly redacted items gets a row in `mute_requests` with all its detections. One that gained tags
    only in its text or only in its items goes to `review`, and a file without text goes to `quarantine`. Documents are
    upserted last and in a single load, so an interrupted run can be retried without creating duplicate requests.
    """
    files = transcripts.read()
    tag = settings.redaction_tag
    corrections = find_corrections(
        files, select_rules(rules, settings.entity_types), tag
    )
    counts = {
        "new_tags": F.col("versions")[0]["tags"],
        "hidden_items": F.size(F.array_distinct("hits.place")),
    }
    changed = materialize_as_table(
        apply_corrections(corrections, tag)
        .withColumns(counts)
        .drop("versions", "hits"),
        "corrections",
    )

    requests = _with_detection_timestamps(
        changed.filter(F.col("hidden_items") > 0), tag
    ).select(
        stable_id(F.col("transcript_key"), F.col("mute_time_stamps")).alias(
            "request_id"
        ),
        to_utc_ntz(F.current_timestamp()).alias("received_at"),
        to_audio_key(F.col("transcript_key"), settings).alias("audio_key"),
        "mute_time_stamps",
    )
    review_reason = F.when(F.col("hidden_items") == 0, v.TEXT_ONLY).when(
        F.col("new_tags") == 0, v.ITEMS_ONLY
    )
    review_rows = changed.select(
        "transcript_key", review_reason.alias("reason")
    ).filter(F.isnotnull("reason"))
    quarantine_reason = (
        F.when(F.col("parsed"), v.NO_TRANSCRIPT).otherwise(v.BAD_JSON).alias("reason")
    )
    missing_text = (
        read_texts(files)
        .filter(F.isnull("transcript_text"))
        .select("transcript_key", quarantine_reason)
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.table("mute_requests").append_new(requests, ["request_id"]),
        lambda: outputs.table("review").append_new(review_rows, review_rows.columns),
        lambda: outputs.table("quarantine").refresh(missing_text),
    )
    transcripts.upsert(changed.select(*files.columns))

    stored = _with_detection_timestamps(transcripts.read(), tag).select(
        "transcript_key", "transcript_text", "mute_time_stamps"
    )
    summary = stored.join(
        changed.select("transcript_key", *counts), "transcript_key", "left"
    ).fillna(0, list(counts))
    return summary.select(
        "transcript_key", "transcript_text", *counts, "mute_time_stamps"
    )


def _with_detection_timestamps(files: DataFrame, tag: str) -> DataFrame:
    parsed = filter_with_text(read_transcripts(files))
    return with_mute_timestamps(
        parsed.withColumn("pii_detections", extract_detections(F.col("items"), tag))
    )
