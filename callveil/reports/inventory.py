"""Inventory, reconciliation and backfill reports for the recording and transcript buckets."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callveil.functions.documents import may_contain_tag
from callveil.functions.keys import (
    to_audio_key,
    copy_key_of,
    get_extension,
    get_folder,
    is_original,
    strip_extension,
)
from callveil.operators.analysis import classify, is_analyzed
from callveil.operators.transcripts import (
    key_by_recording,
    flag_pii,
    read_texts,
    read_transcripts,
    filter_transcript_files,
)
from callveil.scale.joins import flag_matches, salted_lookup_join
from callveil.scale.running import Ordering
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import CLEAN, COPY_MARKER, MUTED


def reconcile_buckets(
    recordings: DataFrame, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each original recording's processing state and identify orphaned transcripts. No audio is read."""
    key = F.col("audio_key")
    stored_keys = recordings.select("audio_key")
    originals = stored_keys.filter(is_original(key, settings)).withColumn(
        "stored", F.lit(True)
    )
    transcripts = classify(
        read_transcripts(
            key_by_recording(files, settings).filter(is_original(key, settings))
        ),
        settings,
    )
    joined = originals.join(
        transcripts.select("audio_key", "status"), "audio_key", "full"
    )
    state = (
        F.when(F.isnull("stored"), "ORPHAN_TRANSCRIPT")
        .when(F.isnull("status"), "UNTRANSCRIBED")
        .when(~is_analyzed(), "ANALYSIS_ERROR")
        .when(F.col("status") == CLEAN, CLEAN)
        .when(F.col("has_copy"), MUTED)
        .otherwise("UNMUTED")
    )
    return flag_matches(joined, copy_key_of(key), stored_keys, "has_copy").select(
        key, state.alias("state"), "has_copy"
    )


def missing_backfill_batches(
    recordings: DataFrame,
    files: DataFrame,
    batch_size: int = 25,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group non-empty recordings that have no transcript into backfill batches per folder, oldest first."""
    audio_key = to_audio_key(F.col("transcript_key"), settings)
    transcribed = filter_transcript_files(files, settings).select(
        audio_key.alias("audio_key")
    )
    pending = (
        recordings.filter(
            is_original(F.col("audio_key"), settings) & (F.col("size_bytes") > 0)
        )
        .join(transcribed, "audio_key", "left_anti")
        .select(
            get_folder(F.col("audio_key")).alias("folder"),
            "modified_at",
            "audio_key",
            "size_bytes",
        )
    )
    ordering = Ordering("folder", ["modified_at", "audio_key"])
    indexed = ordering.sum_before(ordering.arrange(pending), F.lit(1), "place")
    return indexed.groupBy(
        "folder", F.floor(F.col("place") / batch_size).cast("int").alias("batch_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "audio_key")))["audio_key"].alias(
            "object_keys"
        ),
        F.sum("size_bytes").alias("total_bytes"),
    )


def unmuted_duplicates(
    recordings: DataFrame, files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find byte-identical duplicates of recordings that contain PII, including those named as muted copies.

    Files are compared by a SHA-256 digest computed during the scan, which avoids audio shuffles and pairwise comparison.
    """
    candidates = key_by_recording(files, settings).filter(
        may_contain_tag(F.col("body"), settings.redaction_tag)
    )
    pii_keys = (
        flag_pii(read_texts(candidates), settings.redaction_tag)
        .filter("contains_pii")
        .select("audio_key")
    )
    digests = recordings.filter(F.octet_length("content") > 0).select(
        "audio_key",
        F.sha2("content", 256).alias("digest"),
        F.col("audio_key").contains(COPY_MARKER).alias("poses_as_muted"),
    )
    objects = materialize(
        flag_matches(digests, F.col("audio_key"), pii_keys, "holds_pii")
    )
    is_source = F.col("holds_pii") & ~F.col("poses_as_muted")
    sources = (
        objects.filter(is_source)
        .groupBy("digest")
        .agg(F.min("audio_key").alias("source_key"), F.count("*").alias("sources"))
    )
    duplicates = salted_lookup_join(
        objects.filter(~is_source), sources, "digest", ["audio_key"], "inner"
    )
    return duplicates.select("audio_key", "source_key", "sources", "poses_as_muted")


def trace_redaction_chains(recordings: DataFrame) -> DataFrame:
    """Trace each muted copy, including copies of copies, to the root of its chain, with cumulative copy sizes.

    A key encodes its lineage: its *family* is the key without trailing copy markers, and its *generation* is the
    marker count. A chain is a run of consecutive generations, so a gaps-and-islands window finds chains of any length
    without iterating. A family has at most one key per generation, so the maximum key length bounds its size.
    """
    key = F.col("audio_key")
    base_key = F.regexp_replace(
        strip_extension(key), rf"(?:{re.escape(COPY_MARKER)})++\z", ""
    )
    generations = recordings.select(
        key,
        "size_bytes",
        F.struct(base_key, get_extension(key)).alias("family"),
        ((F.length(strip_extension(key)) - F.length(base_key)) / len(COPY_MARKER))
        .cast("int")
        .alias("generation"),
    )
    family_window = Window.partitionBy("family").orderBy("generation")
    chain_window = Window.partitionBy("family", "chain").orderBy("generation")
    lineage = generations.withColumn(
        "chain", F.col("generation") - F.row_number().over(family_window)
    ).select(
        key,
        F.lag(key).over(chain_window).alias("parent_key"),
        F.first(key).over(chain_window).alias("root_key"),
        (F.row_number().over(chain_window) - 1).alias("depth"),
        (
            F.sum("size_bytes").over(chain_window)
            - F.first("size_bytes").over(chain_window)
        ).alias("chain_bytes"),
    )
    return lineage.filter(F.col("depth") > 0)
