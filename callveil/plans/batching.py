"""Process backfill requests with a recognizer that accepts multiple recordings per call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.audio.recognizers import BatchRecognizer
from callveil.functions.arrays import array_sum
from callveil.functions.keys import stable_id
from callveil.operators.audit import LOG_KEY, log_entries
from callveil.operators.batching import (
    MAX_BATCH_BYTES,
    plan_batches,
    transcribe_batches,
)
from callveil.operators.intake import ENTRY_KEY, explode_requests, language_or_default
from callveil.operators.muting import recording_durations
from callveil.operators.transcription import explode_words
from callveil.scale.joins import salted_lookup_join
from callveil.session import materialize, run_concurrently
from callveil.settings import DEFAULTS, Settings
from callveil.sinks.outputs import Outputs
from callveil.sources.buckets import Bucket

_JOB_KEY = ["audio_key", "language_code"]


def transcribe_backfill_in_batches(
    requests: DataFrame,
    recordings: Bucket,
    recognizer: BatchRecognizer,
    outputs: Outputs,
    settings: Settings = DEFAULTS,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Transcribe each requested recording once per requested language, in batches of at most `max_bytes`.

    Returns the `outcomes` table: each job's `status` (`TRANSCRIBED`, `ERROR` or `NOT_FOUND`), `batch_id`, `word_count`
    and `speech_ms`. Recognition results are stored in `recognized` and exploded into `words`, one row per word. Each
    request entry is logged to `audit_log` with its job's status. A rerun submits only jobs without a stored result,
    such as those whose recording arrived late, and does not write duplicate words.
    """
    entries = explode_requests(requests).withColumn(
        "language_code", language_or_default(settings)
    )
    jobs = materialize(
        entries.filter(F.isnotnull("audio_key")).select(*_JOB_KEY).distinct()
    )
    results = _recognize_pending(
        jobs, recordings, recognizer, outputs, settings, max_bytes
    )
    status = (
        F.when(F.isnull("batch_id"), v.NOT_FOUND)
        .when(F.isnull("error"), v.TRANSCRIBED)
        .otherwise(v.ERROR)
    )
    metrics = results.withColumns(
        {
            "word_count": F.array_size("words"),
            "speech_ms": array_sum(
                F.transform("words", lambda word: word["end_ms"] - word["start_ms"])
            ),
        }
    )
    outcomes = outputs.table("outcomes").refresh(
        jobs.join(metrics, _JOB_KEY, "left").select(
            *_JOB_KEY, status.alias("status"), "batch_id", "word_count", "speech_ms"
        )
    )

    job_id = stable_id(F.struct(*_JOB_KEY)).alias("job")
    entry_statuses = salted_lookup_join(
        entries.select("*", job_id), outcomes.select(job_id, "status"), "job", ENTRY_KEY
    )
    audit_entries = log_entries(
        entry_statuses, "backfill", F.coalesce("status", F.lit(v.NO_KEY)), *ENTRY_KEY
    )
    words_table = outputs.table("words")
    run_concurrently(
        outputs.spark,
        lambda: words_table.append(
            explode_words(words_table.unseen(results, _JOB_KEY))
        ),
        lambda: outputs.audit_log.append_new(audit_entries, [*LOG_KEY, "event"]),
    )
    return outcomes


def _recognize_pending(
    jobs: DataFrame,
    recordings: Bucket,
    recognizer: BatchRecognizer,
    outputs: Outputs,
    settings: Settings,
    max_bytes: int,
) -> DataFrame:
    """Transcribe jobs without a stored result, append the results to `recognized`, and return the full table."""
    table = outputs.table("recognized")
    pending = materialize(table.unseen(jobs, _JOB_KEY))
    audio = recordings.fetch(pending.select("audio_key").distinct(), "audio_key")
    metadata = materialize(
        recording_durations(audio.withColumn("size_bytes", F.octet_length("content")))
    )
    batched = materialize(
        plan_batches(
            pending.join(metadata, "audio_key"), max_bytes, run=table.next_load()
        )
    )
    return table.read(
        table.append(
            transcribe_batches(batched, recordings, recognizer, settings)
        ).schema
    )
