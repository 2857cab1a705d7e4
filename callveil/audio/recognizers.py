"""Speech recognizer interfaces and a simple amplitude-based implementation that detects sound bursts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from callveil.audio.wav import Wav

_WORD_GAP_MS = 40
_LOUD_BITS_BELOW_FULL = 4


class Word(NamedTuple):
    """A recognized word with its start and end times."""

    start_ms: int
    end_ms: int
    content: str
    confidence: float | None = None


# Called with (content, language_code, media_format); raises if it cannot process the recording. Each task
# gets its own copy, so a callable object can load its model lazily and cache it for the whole task.
Recognizer = Callable[[bytes, str, str], Iterable[Word]]

# Batch variant for recordings in the same language. Returns one result per recording, in input order: either the
# recognized words or the exception that caused the failure.
BatchRecognizer = Callable[
    [Sequence[bytes], str, str], Iterable[Iterable[Word] | Exception]
]


def as_batch_recognizer(recognizer: Recognizer) -> BatchRecognizer:
    """Adapt a single-recording recognizer to the batch interface."""

    def recognize(
        contents: Sequence[bytes], language_code: str, media_format: str
    ) -> Iterator[list[Word] | Exception]:
        for content in contents:
            try:
                yield list(recognizer(content, language_code, media_format))
            except Exception as exc:
                yield exc

    return recognize


def find_sound_bursts(
    content: bytes, language_code: str, media_format: str
) -> list[Word]:
    """Return a placeholder word for each burst of loud frames. This detects voice activity but does not transcribe.

    A frame is loud if its first channel reaches 1/8 of full scale. A burst ends after 40 ms without a loud frame.
    """
    wav = Wav.parse(content)
    amplitudes = wav.levels()[:, 0]
    threshold = 2 ** (wav.bits - _LOUD_BITS_BELOW_FULL)
    loud_indices = np.flatnonzero(
        (amplitudes >= threshold) | (amplitudes <= -threshold)
    )
    if not len(loud_indices):
        return []
    pauses = np.flatnonzero(np.diff(loud_indices) * 1000 >= _WORD_GAP_MS * wav.rate)
    starts = loud_indices[np.append(0, pauses + 1)] * 1000 // wav.rate
    ends = loud_indices[np.append(pauses, -1)] * 1000 // wav.rate
    return [
        Word(start, end, "<sound>")
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
