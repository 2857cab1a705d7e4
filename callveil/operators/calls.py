"""Aggregate word-level recognizer output into calls.

A *call* is one recognizer run over one recording, so its size is bounded by the length of a conversation. An
audio key has no such bound, since a recorder can overwrite it indefinitely. Words are therefore always grouped
by call, which limits skew by splitting a hot key into one group per run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import running_totals
from callveil.scale.joins import prune_files_by_keys, bloom_filter_by_keys
from callveil.session import materialize
from callveil.sources.key_index import KeyIndex

CALL_KEY = ("job_id", "audio_key")


def is_word(content: Column) -> Column:
    """Return whether a recognizer row has non-empty content. Never null."""
    return content.isNotNull() & (content != "")


def aggregate_calls(spoken_words: DataFrame) -> DataFrame:
    """Return one row per call with its ordered `words` and its `text`. Uses one shuffle and supports streaming.

    Rows are deduplicated. `missing_positions` counts the positions with no row, up to the highest position seen.
    """
    word_struct = F.struct("pos", "start_ms", "end_ms", "content", "confidence")
    calls = spoken_words.groupBy(*CALL_KEY).agg(
        F.sort_array(F.collect_set(word_struct)).alias("rows")
    )
    positions = F.col("rows.pos")
    expected_count = F.greatest(F.array_max(positions).cast("bigint") + 1, F.lit(0))
    missing_count = expected_count - F.size(F.filter(positions, lambda pos: pos >= 0))
    return _with_words(
        calls.withColumn("missing_positions", missing_count), F.col("rows")
    ).drop("rows")


def calls_from_transcriptions(transcriptions: DataFrame) -> DataFrame:
    """Convert `transcribe` output to calls without a shuffle. The job id is a hash of the audio key and words."""
    indexed_words = F.transform("words", lambda word, pos: word.withField("pos", pos))
    calls = transcriptions.select(
        F.xxhash64("audio_key", "words").alias("job_id"), "audio_key", "words"
    )
    return _with_words(calls, indexed_words)


def _with_words(calls: DataFrame, rows: Column) -> DataFrame:
    with_words = calls.withColumn(
        "words", F.filter(rows, lambda row: is_word(row["content"]))
    )
    return with_words.withColumn("text", F.array_join("words.content", " "))


def words_with_offsets() -> Column:
    """Return a call's `words`, each with its array index (`place`) and text offsets (`span_start`, `span_end`)."""
    cumulative_lengths = running_totals(
        F.transform("words", lambda word: F.length(word["content"]) + 1)
    )

    def add_offsets(end: Column, index: Column) -> Column:
        word = F.col("words")[index].withField("place", index)
        return word.withField(
            "span_start", end - 1 - F.length(word["content"])
        ).withField("span_end", end - 1)

    return F.transform(cumulative_lengths, add_offsets)


def newest_calls(spoken_words: DataFrame) -> DataFrame:
    """Return the latest call per key by `emitted_at`. The larger job id breaks ties; ids are not chronological."""
    end_times = spoken_words.groupBy(*CALL_KEY).agg(
        F.max("emitted_at").alias("ended_at")
    )
    latest_job_id = F.max(F.struct("ended_at", "job_id"))["job_id"]
    return (
        end_times.groupBy("audio_key")
        .agg(latest_job_id.alias("job_id"))
        .select(*CALL_KEY)
    )


def aggregate_selected_calls(
    spoken_words: DataFrame, selected_calls: DataFrame
) -> DataFrame:
    """Run `aggregate_calls` on `selected_calls` only, filtering out other calls' words before the shuffle."""
    return aggregate_calls(
        bloom_filter_by_keys(spoken_words, selected_calls, "job_id")
    ).join(selected_calls, list(CALL_KEY), "left_semi")


def aggregate_latest_calls(
    spoken_words: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Aggregate the latest call per `audio_key`, optionally restricted to `keys`, which must be materialized."""
    if keys is None:
        return aggregate_selected_calls(spoken_words, newest_calls(spoken_words))
    pruned_words = prune_files_by_keys(spoken_words, keys, "audio_key")
    latest_calls = newest_calls(bloom_filter_by_keys(pruned_words, keys, "audio_key"))
    return aggregate_selected_calls(
        pruned_words, latest_calls.join(keys, "audio_key", "left_semi")
    )


def gather_indexed_calls(index: KeyIndex, keys: DataFrame) -> DataFrame:
    """Like `aggregate_latest_calls`, but use an index of call end times to avoid reading a key's older calls."""
    entries = index.locate(keys)
    latest_calls = materialize(
        newest_calls(entries).join(keys, "audio_key", "left_semi")
    )
    words = index.rows_at(
        entries.join(latest_calls, list(CALL_KEY), "left_semi"), "job_id"
    )
    return aggregate_calls(words).join(latest_calls, list(CALL_KEY), "left_semi")


def assemble_transcripts(spoken_words: DataFrame) -> DataFrame:
    """Return each call's unredacted text, word count, time range, missing position count and `is_newest` flag."""
    latest_calls = newest_calls(spoken_words).withColumn("newest", F.lit(True))
    calls = aggregate_calls(spoken_words).join(latest_calls, list(CALL_KEY), "left")
    return calls.select(
        *CALL_KEY,
        F.col("text").alias("transcript_text"),
        F.size("words").alias("word_count"),
        F.array_min("words.start_ms").alias("start_ms"),
        F.array_max("words.end_ms").alias("end_ms"),
        "missing_positions",
        F.isnotnull("newest").alias("is_newest"),
    )
