"""Apply a user-supplied speech recognizer to a DataFrame of recordings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.audio.recognizers import Recognizer, Word, as_batch_recognizer
from callveil.scale.tasks import add_computed_columns
from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import ERROR, TRANSCRIBED

RECOGNITION_SCHEMA = """
    words array<struct<start_ms: bigint, end_ms: bigint, content: string, confidence: double>>, error string"""


def transcribe(
    recordings: DataFrame, recognizer: Recognizer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace each row's `content` with its timestamped `words`, or with the `error` that the recognizer raised.

    Uses the `language_code` column if present, otherwise the default language. The audio is not shuffled, and a
    failure affects only its own recording.
    """
    if "language_code" not in recordings.columns:
        recordings = recordings.withColumn(
            "language_code", F.lit(settings.default_language)
        )
    media_format = settings.media_format

    def recognize(content: bytes, language_code: str) -> dict:
        return recognition_result(
            *as_batch_recognizer(recognizer)([content], language_code, media_format)
        )

    return add_computed_columns(
        recordings,
        recognize,
        ["content", "language_code"],
        RECOGNITION_SCHEMA,
        drop=["content"],
    )


def recognition_result(answer: Iterable[Word] | Exception) -> dict:
    """Convert a recognizer's output for one recording to a dict with either `words` or `error`."""
    if isinstance(answer, Exception):
        return {"error": f"{type(answer).__name__}: {answer}"}
    try:
        return {"words": [_validate_word(*word) for word in answer]}
    except Exception as exc:
        return recognition_result(exc)


def _validate_word(
    start_ms: float, end_ms: float, content: str, confidence: float | None = None
) -> tuple:
    """Cast a word's fields early, so an invalid value fails only its recording rather than the whole task."""
    return (
        int(start_ms),
        int(end_ms),
        str(content),
        None if confidence is None else float(confidence),
    )


def explode_words(transcribed: DataFrame) -> DataFrame:
    """Return one `WORD` row per word. A recording with no words gets one `SILENT` or `ERROR` row with `pos` -1."""
    words = transcribed.select(
        "audio_key", "language_code", "error", F.posexplode_outer("words")
    )
    status = (
        F.when(F.isnotnull("error"), ERROR)
        .when(F.isnull("pos"), "SILENT")
        .otherwise("WORD")
    )
    position = F.coalesce("pos", F.lit(-1)).alias("pos")
    return words.select(
        "audio_key", "language_code", position, status.alias("status"), "col.*", "error"
    )


def speech_summary(words: DataFrame) -> DataFrame:
    """Aggregate `explode_words` output into each recording's status, word count and total speech duration."""
    is_transcribed = F.count("error") == 0
    return words.groupBy("audio_key").agg(
        F.when(is_transcribed, TRANSCRIBED).otherwise(ERROR).alias("status"),
        F.when(is_transcribed, F.count_if(F.col("pos") >= 0))
        .cast("int")
        .alias("word_count"),
        F.when(
            is_transcribed, F.zeroifnull(F.sum(F.col("end_ms") - F.col("start_ms")))
        ).alias("speech_ms"),
    )
