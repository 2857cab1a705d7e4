"""Test that batched transcription matches unbatched output, makes far fewer calls and respects batch limits."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callveil.audio.recognizers import find_sound_bursts, as_batch_recognizer
from callveil.objects import ObjectFolder
from callveil.operators import batching
from callveil.operators.batching import MAX_BATCH_BYTES, plan_batches
from callveil.operators.muting import recording_durations
from callveil.operators.transcription import transcribe, explode_words
from callveil.plans.batching import transcribe_backfill_in_batches
from callveil.queries.sql import prepend_ctes
from callveil.settings import Settings
from callveil.sources.buckets import FolderBucket
from callveil.sources.warehouse import Warehouse
from tests.builders import at
from tests.compare import query_duckdb, assert_same_rows, rows


def checked_batches(jobs_df, max_bytes: int) -> dict[str, list]:
    """Return jobs grouped by batch ID, asserting that each batch meets the language, duration and size constraints."""
    batches = defaultdict(list)
    for job in jobs_df.collect():
        batches[job.batch_id].append(job)
    for batch in batches.values():
        durations = [
            job.duration_ms for job in batch if job.duration_ms is not None
        ] or [0]
        assert (
            len({job.language_code for job in batch}) == 1
            and max(durations) <= 2 * min(durations) + 1000
        )
        assert len(batch) == 1 or sum(job.size_bytes for job in batch) <= max_bytes
    return batches


def test_skewed_language_is_packed_into_pages_of_nearly_full_batches(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(batching, "BATCHES_PER_PAGE", 16)
    jobs_df = spread_spark.range(6000).selectExpr(
        "string(id) AS audio_key",
        "if(id % 10 = 0, 'fr-FR', 'en-US') AS language_code",
        "if(id = 1, 5000, pmod(hash(id), 400)) AS size_bytes",
        "get(array(NULL, 0, 999, 1000, 2999, 3000, 7000), int(id % 7)) AS duration_ms",
    )
    planned_df = plan_batches(jobs_df, max_bytes=1000)
    batches = checked_batches(planned_df, 1000)
    batched_jobs = [job for batch in batches.values() for job in batch]
    assert len(batched_jobs) == 6000 and sum(
        job.size_bytes for job in batched_jobs
    ) > 0.93 * 1000 * len(batches)
    assert_same_rows(plan_batches(jobs_df.repartition(5), max_bytes=1000), planned_df)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_batched_transcription_matches_unbatched(request, spark, outputs, data):
    tables = Warehouse(spark, request.getfixturevalue(data))
    call_count = spark.sparkContext.accumulator(0)

    def counting_recognizer(*args):
        call_count.add(1)
        return as_batch_recognizer(find_sound_bursts)(*args)

    jobs_df = transcribe_backfill_in_batches(
        tables.table("transcribe_requests"),
        tables.audio_bucket(),
        counting_recognizer,
        outputs,
    )
    assert_same_rows(
        jobs_df.drop("batch_id"),
        query_duckdb(tables.folder, prepend_ctes("SELECT * FROM requested_speech")),
    )
    audio_df = jobs_df.join(
        tables.table("recordings").withColumn("size_bytes", F.octet_length("content")),
        "audio_key",
    )
    assert_same_rows(
        outputs.table("words").read(),
        explode_words(transcribe(audio_df, find_sound_bursts)),
    )
    assert (
        call_count.value
        == len(checked_batches(recording_durations(audio_df), MAX_BATCH_BYTES))
        < audio_df.count() / 3
    )


@pytest.mark.parametrize("failure", ["raises", "answers too few"])
def test_isolates_failed_recording_and_skips_completed_jobs_on_rerun(
    warehouse, outputs, tmp_path, failure
):
    folder = ObjectFolder(str(tmp_path / "audio"))
    keys = ["a", "b", "bad", "c", "late"]
    requests_df = warehouse(
        transcribe_requests=[(1, at(0), [*keys, "a", None], "")]
    ).table("transcribe_requests")
    recognized_count = requests_df.sparkSession.sparkContext.accumulator(0)

    def failing_recognizer(contents, language_code, media_format):
        if b"bad" in contents and failure == "raises":
            raise MemoryError("made-up failure of a whole call")
        recognized_count.add(0 if b"bad" in contents else len(contents))
        return [
            [(0, 7, f"{content.decode()} in {language_code}")]
            for content in contents
            if content != b"bad"
        ]

    for available_keys in (keys[:-1], keys):
        for key in available_keys:
            folder.write(key, key.encode())
        german_settings = Settings(default_language="de")
        jobs_df = transcribe_backfill_in_batches(
            requests_df,
            FolderBucket(folder),
            failing_recognizer,
            outputs,
            german_settings,
        )
    assert rows(jobs_df, "audio_key", "status") == [
        (key, "ERROR" if key == "bad" else "TRANSCRIBED") for key in keys
    ]
    words = rows(outputs.table("words").read(), "audio_key", "content")
    assert (
        words == [(key, None if key == "bad" else f"{key} in de") for key in keys]
        and recognized_count.value == 4
    )
    late_or_null_key_df = outputs.audit_log.read().filter("pos IN (4, 6)")
    assert rows(late_or_null_key_df, "pos", "event") == [
        (4, "NOT_FOUND"),
        (4, "TRANSCRIBED"),
        (6, "NO_KEY"),
    ]
