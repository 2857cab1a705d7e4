"""Deployment settings, validated once on construction."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field, fields
from numbers import Real

from callveil.vocabulary import ALL_TYPES, ENTITY_TYPES, MEDIA_FORMATS, TAG


def validate_percentage(percent: float) -> None:
    """Raise `ValueError` unless `percent` is a number from 0 to 100. NaN also fails the range check."""
    if (
        isinstance(percent, bool)
        or not isinstance(percent, Real)
        or not 0 <= percent <= 100
    ):
        raise ValueError(
            f"the sampling percentage must be a number from 0 to 100, not {percent!r}"
        )


def validate_media_format(media_format: str) -> None:
    """Raise `ValueError` for a format that a speech service would not accept."""
    if media_format not in MEDIA_FORMATS:
        raise ValueError(
            f"the media format must be one of {', '.join(MEDIA_FORMATS)}, not {media_format!r}"
        )


def resolve_entity_types(entity_types: str | Iterable[str]) -> tuple[str, ...]:
    """Parse a list or comma-separated string into sorted entity types. `ALL` selects every type.

    A misspelt or empty selection is rejected, because it would silently leave PII unredacted.
    """
    selected = set(
        entity_types.split(",") if isinstance(entity_types, str) else entity_types
    )
    unknown = selected - {ALL_TYPES, *ENTITY_TYPES}
    if unknown:
        raise ValueError(f"unknown entity types: {sorted(unknown)}")
    if not selected:
        raise ValueError("select at least one entity type")
    return ENTITY_TYPES if ALL_TYPES in selected else tuple(sorted(selected))


@dataclass(frozen=True)
class Settings:
    """Transcription, redaction and notification settings.

    Attributes:
        audio_bucket: Name of the recordings bucket, as it appears in events and URIs.
        transcripts_bucket: Name of the transcripts bucket.
        media_format: Format and file extension of the recordings.
        transcript_suffix: Suffix of transcript keys.
        default_language: Language for jobs that do not specify one.
        auto_transcribe: Whether upload events trigger transcriptions.
        sample_percent: Percentage of uploaded keys to transcribe.
        sample_seed: Seed that determines which keys are sampled.
        writer_name: Substring of the principal ID that writes muted audio; its uploads are skipped.
        decode_event_keys: URL-decode event keys instead of using them verbatim.
        legacy_keys: Derive recording keys with the legacy first-match rule.
        entity_types: PII entity types to redact, or `ALL`.
        spoken_numbers: Whether the rules also match spelled-out numbers: English ones up to ninety-nine, and
            in the multilingual jobs those below a million in every supported language.
        redaction_tag: Placeholder that replaces PII in a transcript.
        redact_audio: Whether recordings that contain PII are muted.
        overwrite_original: Replace a recording instead of storing a muted copy.
        sentiment: Whether on-demand reports include sentiment.
        webhook_url: Endpoint for full reports; empty disables the channel.
        chat_url: Endpoint for short chat alerts; empty disables the channel.
    """

    audio_bucket: str = "audio-bucket"
    transcripts_bucket: str = "transcriptions-bucket"
    media_format: str = "wav"
    transcript_suffix: str = ".json"
    default_language: str = "en-US"
    auto_transcribe: bool = True
    sample_percent: float = 100
    sample_seed: int = 42
    writer_name: str = "redactor-function"
    decode_event_keys: bool = False
    legacy_keys: bool = False
    entity_types: tuple[str, ...] = ENTITY_TYPES
    spoken_numbers: bool = False
    redaction_tag: str = TAG
    redact_audio: bool = True
    overwrite_original: bool = False
    sentiment: bool = True
    # These URLs often contain a token, so exclude them from the repr to keep them out of logs.
    webhook_url: str = field(default="", repr=False)
    chat_url: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        validate_percentage(self.sample_percent)
        validate_media_format(self.media_format)
        object.__setattr__(
            self, "entity_types", resolve_entity_types(self.entity_types)
        )
        # Without a type check, the truthy string "false" in a settings file would enable overwriting.
        for setting in fields(self):
            if setting.type in (bool, str) and not isinstance(
                getattr(self, setting.name), setting.type
            ):
                raise ValueError(f"{setting.name} must be a {setting.type.__name__}")
        required = (
            "audio_bucket",
            "transcripts_bucket",
            "transcript_suffix",
            "default_language",
            "writer_name",
        )
        for name in required:
            if not getattr(self, name):
                raise ValueError(f"{name} must not be empty")
        # Transcripts are prefiltered on the tag before parsing, so it must not contain characters that JSON may escape.
        if not re.fullmatch("[!-~]+", self.redaction_tag) or set(
            self.redaction_tag
        ) & set('"/\\'):
            raise ValueError(
                "redaction_tag must be visible ASCII characters other than quotes and slashes"
            )
        if self.audio_bucket == self.transcripts_bucket:
            raise ValueError("recordings and transcripts need separate buckets")

    @property
    def audio_suffix(self) -> str:
        """The key suffix that identifies recordings."""
        return f".{self.media_format}"


DEFAULTS = Settings()
