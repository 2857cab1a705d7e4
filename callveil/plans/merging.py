"""Maintain state tables with incremental merges.

Each merge uses a maximum and a set union, so it is idempotent and the result does not depend on load order
or on how the input is split into loads. Only the keys present in a load are rewritten.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import sorted_distinct
from callveil.functions.keys import to_audio_key
from callveil.functions.times import time_slot
from callveil.operators.analysis import analyze_files, is_analyzed
from callveil.operators.events import (
    RECORD_KEY,
    event_error_reason,
    is_creation,
    is_removal,
    rejected_records,
    unpack_deliveries,
)
from callveil.operators.transcripts import filter_transcript_files
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs

_OBJECT_KEY = ["bucket_name", "object_key"]


def split_loads_by_time(
    df: DataFrame, time_column: str, num_loads: int
) -> Iterator[DataFrame]:
    """Split `df` into `num_loads` consecutive time ranges with similar row counts, to backfill a state table incrementally."""
    epoch_seconds = time_slot(F.col(time_column), 1)
    fractions = [step / num_loads for step in range(1, num_loads + 1)]
    quantiles = (
        df.agg(F.percentile_approx(epoch_seconds, fractions)).first()[0]
        or [0] * num_loads
    )
    boundaries = [
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '{end}' SECOND")
        for end in quantiles[:-1]
    ]
    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        load = (
            df if lower_bound is None else df.filter(F.col(time_column) > lower_bound)
        )
        yield (
            load
            if upper_bound is None
            else load.filter(F.col(time_column) <= upper_bound)
        )


def merge_bucket_state(deliveries: DataFrame, outputs: Outputs) -> None:
    """Merge one load of storage notifications into the `objects` table; read it with `read_bucket_state`.

    Keeps the record with the latest event time, regardless of arrival order. Ties prefer removals, then the larger
    size. `versions` counts an object's rows in the `creations` table. Unusable records are written to `quarantine`.
    """
    error_reason = F.coalesce(
        event_error_reason(), F.when(~(is_creation() | is_removal()), "OTHER_EVENT")
    )
    unpacked = materialize(
        unpack_deliveries(deliveries).drop("decoded_key", "principal_id")
    )
    changes = unpacked.filter(error_reason.isNull()).select(
        *_OBJECT_KEY,
        is_creation().alias("present"),
        F.col("event_time").alias("last_event_time"),
        F.when(is_creation(), F.col("size_bytes")).alias("size_bytes"),
    )
    creations = (
        changes.filter("present").select(*_OBJECT_KEY, "last_event_time").distinct()
    )
    creations_table = outputs.table("creations")
    objects_table = outputs.keyed_table("objects", *_OBJECT_KEY)
    run_concurrently(
        outputs.spark,
        lambda: creations_table.append_new(creations, creations.columns),
        lambda: outputs.table("quarantine").append_new(
            rejected_records(unpacked, error_reason).distinct(), RECORD_KEY
        ),
    )

    affected_keys = changes.select(*_OBJECT_KEY).distinct()
    candidates = changes.unionByName(
        objects_table.read(changes.schema, among=affected_keys)
    )
    version_counts = (
        creations_table.read(creations.schema)
        .groupBy(*_OBJECT_KEY)
        .count()
        .join(affected_keys, _OBJECT_KEY, "left_semi")
    )
    sort_key = F.struct(
        "last_event_time", (~F.col("present")).alias("removed"), "size_bytes", "present"
    )
    merged = (
        candidates.unionByName(version_counts, allowMissingColumns=True)
        .groupBy(*_OBJECT_KEY)
        .agg(
            F.max(sort_key).alias("decided"),
            F.zeroifnull(F.max("count")).alias("versions"),
        )
        .select(
            *_OBJECT_KEY,
            "decided.present",
            "decided.last_event_time",
            "decided.size_bytes",
            "versions",
        )
    )
    objects_table.upsert(merged)


def read_bucket_state(outputs: Outputs) -> DataFrame:
    """Return the current state of every object seen in an event, including deleted objects."""
    return outputs.keyed_table("objects", *_OBJECT_KEY).read()


def upsert_report_table(
    files: DataFrame, outputs: Outputs, settings: Settings = DEFAULTS
) -> None:
    """Analyze one load of transcripts and upsert the reports into the `current_reports` table.

    Keeps one report per recording, preferring successful analyses over errors, then the latest file, then the greatest key.
    `file_keys` tracks all files seen; the naming convention limits these to a few per recording.
    """
    reports = analyze_files(files, settings).select(
        "audio_key",
        "transcript_key",
        "modified_at",
        "status",
        F.array_size("pii_detections").alias("detections"),
        F.array("transcript_key").alias("file_keys"),
    )
    affected_keys = filter_transcript_files(files, settings).select(
        to_audio_key(F.col("transcript_key"), settings).alias("audio_key")
    )
    table = outputs.keyed_table("current_reports", "audio_key").hashed_by("audio_key")
    candidates = reports.unionByName(table.read(reports.schema, among=affected_keys))
    sort_key = F.struct(
        is_analyzed().alias("analyzed"),
        "modified_at",
        "transcript_key",
        "status",
        "detections",
    )
    merged = (
        candidates.groupBy("audio_key")
        .agg(
            F.max(sort_key).alias("won"),
            sorted_distinct(F.flatten(F.collect_set("file_keys"))).alias("file_keys"),
        )
        .select(
            "audio_key",
            "won.transcript_key",
            "won.modified_at",
            "won.status",
            "won.detections",
            "file_keys",
        )
    )
    table.upsert(merged)


def read_current_reports(outputs: Outputs) -> DataFrame:
    """Return the current report for each recording, with the number of candidate transcripts in `files`."""
    state = outputs.keyed_table("current_reports", "audio_key").read()
    return state.withColumn("files", F.size("file_keys")).drop("file_keys")
