"""Object key conventions that link recordings, transcripts and muted copies."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from callveil.settings import DEFAULTS, Settings
from callveil.vocabulary import COPY_MARKER, STORAGE_SCHEME, TRANSCRIPT_PREFIX


def get_folder(key: Column) -> Column:
    """Return the text before the first slash, or an empty string if the key has no slash."""
    return F.when(key.contains("/"), F.substring_index(key, "/", 1)).otherwise("")


def get_extension(key: Column) -> Column:
    """Return the file extension including its dot, or an empty string. Leading dots in the file name are ignored."""
    return F.regexp_extract(
        F.substring_index(key, "/", -1), r"(?s)\A\.*[^.].*(\.[^.]*)\z", 1
    )


def strip_extension(key: Column) -> Column:
    """Return the key without its extension."""
    return F.left(key, F.length(key) - F.length(get_extension(key)))


def copy_key_of(audio_key: Column) -> Column:
    """Return the key of a recording's muted copy."""
    return F.concat(
        strip_extension(audio_key), F.lit(COPY_MARKER), get_extension(audio_key)
    )


def is_original(audio_key: Column, settings: Settings = DEFAULTS) -> Column:
    """Check whether the key refers to a recording in the configured format that is not a muted copy."""
    suffix = settings.audio_suffix
    return audio_key.endswith(suffix) & ~audio_key.endswith(COPY_MARKER + suffix)


def to_transcript_key(audio_key: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the key of a recording's redacted transcript."""
    return F.concat(
        F.lit(TRANSCRIPT_PREFIX), audio_key, F.lit(settings.transcript_suffix)
    )


def to_audio_key(transcript_key: Column, settings: Settings = DEFAULTS) -> Column:
    """Derive the recording key from a transcript key.

    Strips one trailing suffix, and one prefix from the start of the key or, failing that, of its file name. With
    `settings.legacy_keys`, removes the first occurrence of each instead, regardless of position.
    """
    if settings.legacy_keys:
        return _remove_first_occurrence(
            _remove_first_occurrence(transcript_key, TRANSCRIPT_PREFIX),
            settings.transcript_suffix,
        )
    without_suffix = F.regexp_replace(
        transcript_key, re.escape(settings.transcript_suffix) + r"\z", ""
    )
    return F.when(
        transcript_key.startswith(TRANSCRIPT_PREFIX),
        F.substr(without_suffix, F.lit(len(TRANSCRIPT_PREFIX) + 1)),
    ).otherwise(
        F.regexp_replace(
            without_suffix, rf"/{re.escape(TRANSCRIPT_PREFIX)}(?=[^/]*\z)", "/"
        )
    )


def _remove_first_occurrence(text: Column, substring: str) -> Column:
    return F.array_join(F.split(text, re.escape(substring), 2), "")


def escapes_root(key: Column) -> Column:
    """Check for path traversal: whether the key is an absolute path or contains a `..` segment."""
    return key.startswith("/") | F.array_contains(F.split(key, "/"), "..")


def object_uri(bucket: str, key: Column) -> Column:
    """Return the object's URI, or null if the key is null."""
    return F.concat(F.lit(f"{STORAGE_SCHEME}{bucket}/"), key)


def stable_id(*cols: Column) -> Column:
    """Hash `cols` into a deterministic ID that is stable across task retries and reruns."""
    aliased_cols = (col.alias(str(index)) for index, col in enumerate(cols))
    return F.substring(F.sha2(F.to_json(F.struct(*aliased_cols)), 256), 1, 32)
