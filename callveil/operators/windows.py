"""Transcribe files of any length in overlapping windows, and stitch the results together.

Rows contain keys and ranges, never audio. Each task reads only the bytes for its own windows, so one long file can
use the whole cluster and memory usage depends only on the window length. Adjacent windows are joined on
`(audio_key, window)`, which avoids collecting all of a file's words in one task.

Words in the overlap are recognized twice, usually with slightly different timestamps. The stitch boundary (`seam`) is
therefore placed in the longest pause near the window edge, where small timing differences cannot drop or duplicate a word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil import vocabulary as v
from callveil.audio.blocks import Layout, read_clip
from callveil.audio.recognizers import Recognizer, as_batch_recognizer
from callveil.audio.wav import NotPlayable
from callveil.functions.arrays import evaluate_once, or_empty
from callveil.functions.keys import stable_id
from callveil.objects import OPEN_ERRORS, FileEntry, ObjectFolder
from callveil.operators.calls import calls_from_transcriptions
from callveil.operators.intake import language_or_default
from callveil.operators.redaction import redacted_runs, redacted_documents
from callveil.operators.transcription import RECOGNITION_SCHEMA, recognition_result
from callveil.rules import Rule
from callveil.scale.running import Ordering
from callveil.scale.tasks import repartition_across_cluster, add_computed_columns
from callveil.session import materialize
from callveil.settings import DEFAULTS, Settings

WINDOW_KEY = ["audio_key", "window"]

_CLIP_COLUMNS = (
    "audio_key",
    "size_bytes",
    "modified_ns",
    "language_code",
    "from_second",
    "to_second",
)


@dataclass(frozen=True)
class WindowSettings:
    """Settings for splitting a file into overlapping windows.

    Attributes:
        seconds: Window length, excluding margins.
        margin_seconds: Extra audio read on each side. Words longer than half the margin may be truncated.
        max_bytes: Maximum audio size a task holds in memory. A window that exceeds it fails.
    """

    seconds: int = 60
    margin_seconds: int = 10
    max_bytes: int = 256 * 1024 * 1024

    def __post_init__(self) -> None:
        if not 1 <= self.margin_seconds <= self.seconds / 2:
            raise ValueError("the margin must last from one second to half a window")


DEFAULT_WINDOW_SETTINGS = WindowSettings()


def plan_windows(
    files: DataFrame,
    folder: ObjectFolder,
    windows: WindowSettings = DEFAULT_WINDOW_SETTINGS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per `audio_key` and `window`, reading only the file headers.

    A missing or unplayable file gets a single window with its `error`. A file with no frames also gets a single window.
    Null keys are dropped and repeated keys are deduplicated, using the maximum `language_code` if that column exists.
    `window_id` changes with the file version, language and window range.
    """

    def read_metadata(key: str) -> dict:
        if not (file_entry := folder.stat(key)):
            return {"error": v.NOT_FOUND}
        try:
            with folder.open(key) as file:
                layout = Layout.read(file)
        except (NotPlayable, *OPEN_ERRORS) as exc:
            return recognition_result(exc)
        return {**file_entry._asdict(), "seconds": -(-layout.frames // layout.rate)}

    language = (
        language_or_default(settings)
        if "language_code" in files.columns
        else F.lit(settings.default_language)
    )
    keys = (
        files.filter(F.isnotnull("audio_key"))
        .groupBy("audio_key")
        .agg(F.max(language).alias("language_code"))
    )
    schema = "size_bytes bigint, modified_ns bigint, seconds bigint, error string"
    metadata = add_computed_columns(
        repartition_across_cluster(keys, "audio_key"),
        read_metadata,
        ["audio_key"],
        schema,
    )
    last_window = F.greatest(F.ceil(F.col("seconds") / windows.seconds) - 1, F.lit(0))
    start = F.col("window") * windows.seconds
    planned = metadata.select(
        "*", F.explode(F.sequence(F.lit(0), last_window)).alias("window")
    ).withColumns(
        {
            "is_last": F.col("window") == last_window,
            "from_second": F.greatest(start - windows.margin_seconds, F.lit(0)),
            "to_second": F.least(
                start + windows.seconds + windows.margin_seconds,
                F.zeroifnull("seconds"),
            ),
        }
    )
    return planned.drop("seconds").withColumn(
        "window_id", stable_id(F.struct("window", *_CLIP_COLUMNS))
    )


def recognize_windows(
    planned: DataFrame,
    folder: ObjectFolder,
    recognizer: Recognizer,
    windows: WindowSettings = DEFAULT_WINDOW_SETTINGS,
) -> DataFrame:
    """Return the `words` or `error` for each `window_id`, with word times relative to the start of the file.

    Each window is sent to the recognizer as a standalone WAV file, and a failure affects only that window. A file
    overwritten since planning gets the error `SUPERSEDED`, so that two different calls are never stitched together.
    """

    def recognize(
        key: str,
        size_bytes: int,
        modified_ns: int,
        language_code: str,
        start: int,
        stop: int,
    ) -> dict:
        try:
            with folder.open(key) as file:
                clip = read_clip(file, start, stop, windows.max_bytes)
        except (NotPlayable, *OPEN_ERRORS) as exc:
            return recognition_result(exc)
        if folder.stat(key) != FileEntry(key, size_bytes, modified_ns):
            return {"error": v.SUPERSEDED}
        return recognition_result(
            *as_batch_recognizer(recognizer)([clip], language_code, "wav")
        )

    def add_window_offset(word: Column) -> Column:
        offset = F.col("from_second") * 1000
        return word.withField("start_ms", word["start_ms"] + offset).withField(
            "end_ms", word["end_ms"] + offset
        )

    pending = repartition_across_cluster(
        planned.filter(F.isnull("error")).select("window_id", *_CLIP_COLUMNS),
        "window_id",
    )
    results = add_computed_columns(
        pending, recognize, _CLIP_COLUMNS, RECOGNITION_SCHEMA
    )
    return results.select(
        "window_id", F.transform("words", add_window_offset).alias("words"), "error"
    )


def stitch_windows(
    recognized: DataFrame, windows: WindowSettings = DEFAULT_WINDOW_SETTINGS
) -> DataFrame:
    """Filter each planned window's `words` to those starting between its stitch boundaries. Reads the input twice."""
    with_boundary = recognized.select(
        "*",
        evaluate_once(F.when(~F.col("is_last"), _stitch_boundary(windows))).alias(
            "seam"
        ),
    )
    previous = with_boundary.select(
        "audio_key",
        (F.col("window") + 1).alias("window"),
        F.col("seam").alias("earlier_seam"),
    )

    def is_in_bounds(word: Column) -> Column:
        start = word["start_ms"]
        return ~((start < F.col("earlier_seam")) | (start >= F.col("seam"))).eqNullSafe(
            True
        )

    stitched = with_boundary.join(previous, WINDOW_KEY, "left").withColumn(
        "words", F.filter(or_empty(F.col("words")), is_in_bounds)
    )
    return stitched.select(*recognized.columns)


def _stitch_boundary(windows: WindowSettings) -> Column:
    """Return the midpoint of the longest pause within half a margin of the window end, or the window end if none exists."""
    window_end_ms = (F.col("window") + 1) * windows.seconds * 1000
    radius_ms = windows.margin_seconds * 500

    def measure_pause(previous_end: Column, next_start: Column) -> Column:
        start = F.greatest(previous_end, window_end_ms - radius_ms)
        end = F.least(next_start, window_end_ms + radius_ms)
        return F.struct(
            (end - start).alias("length"),
            F.shiftright(start + end + 1, 1).alias("middle"),
        )

    pause_starts = F.array_prepend(
        F.sort_array("words.end_ms"), window_end_ms - radius_ms
    )
    longest_pause = F.array_max(
        F.zip_with(pause_starts, F.sort_array("words.start_ms"), measure_pause)
    )
    return F.when(longest_pause["length"] > 0, longest_pause["middle"]).otherwise(
        window_end_ms
    )


def assign_word_positions(stitched: DataFrame) -> DataFrame:
    """Explode the materialized `stitched` windows into one row per word, with its `pos` in the whole file."""
    ordering = Ordering("audio_key", ["window"])
    counts = materialize(
        stitched.select(*WINDOW_KEY, F.size("words").cast("bigint").alias("word_count"))
    )
    offsets = ordering.sum_before(
        ordering.arrange(counts), F.col("word_count"), "earlier"
    ).select(*WINDOW_KEY, "earlier")
    words = stitched.join(offsets, WINDOW_KEY).select(
        "audio_key", "language_code", "earlier", F.posexplode("words")
    )
    return words.select(
        "audio_key",
        "language_code",
        (F.col("earlier") + F.col("pos")).alias("pos"),
        "col.*",
    )


def intervals_to_mute(
    stitched: DataFrame, rules: Sequence[Rule], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the `audio_key`, `start_ms` and `end_ms` of rule matches in the materialized `stitched` windows.

    Each window is concatenated with the next, so rules still match if a boundary splits a value or separates it from its cue.
    """
    next_windows = stitched.select(
        "audio_key",
        (F.col("window") - 1).alias("window"),
        F.col("words").alias("later_words"),
    )
    combined_words = F.concat("words", or_empty(F.col("later_words")))
    pairs = calls_from_transcriptions(
        stitched.join(next_windows, WINDOW_KEY, "left").withColumn(
            "words", combined_words
        )
    )
    redacted = redacted_documents(
        pairs, rules, settings, [redacted_runs().alias("stretches")]
    )
    return (
        redacted.select("audio_key", F.inline("stretches"))
        .select("audio_key", "start_ms", "end_ms")
        .distinct()
    )
