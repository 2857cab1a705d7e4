"""Zero-copy access to integer PCM audio in a RIFF/WAVE container.

Muting overwrites sample bytes without decoding or re-encoding, so the rest of the file is preserved byte for byte,
including any extra chunks.
"""

import hashlib
import struct
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np

_INTEGER_PCM = 1
_SAMPLE_BITS = (8, 16, 24, 32)


class NotPlayable(ValueError):
    """Raised when samples cannot be read. `Wav.parse` sets the message to `EMPTY`, `NOT_WAV` or `BAD_WAV`."""


@dataclass(frozen=True)
class Wav:
    """A parsed WAV file. A *frame* holds one sample per channel, and frame i occurs at i / rate seconds."""

    content: bytes | bytearray
    rate: int
    channels: int
    bits: int
    samples: slice

    @classmethod
    def parse(cls, content: bytes) -> "Wav":
        """Parse the WAV header, raising `NotPlayable` if the file is invalid or unsupported."""
        if not content:
            raise NotPlayable("EMPTY")
        if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
            raise NotPlayable("NOT_WAV")
        chunks = _find_chunks(content, {b"fmt ", b"data"})
        return cls(
            content, *parse_pcm_format(content[chunks[b"fmt "]]), chunks[b"data"]
        )

    @property
    def frames(self) -> np.ndarray:
        """A zero-copy byte view of all complete frames, with one row per frame."""
        frame_bytes = self.channels * self.bits // 8
        data = np.frombuffer(self.content, np.uint8)[self.samples]
        return data[: len(data) - len(data) % frame_bytes].reshape(-1, frame_bytes)

    @property
    def layout(self) -> tuple[int, int, int, int]:
        """The sample rate, channel count, bit depth and frame count, all of which muting must preserve."""
        return self.rate, self.channels, self.bits, len(self.frames)

    @property
    def duration_ms(self) -> int:
        """The duration in milliseconds, rounded down."""
        return len(self.frames) * 1000 // self.rate

    @property
    def silence(self) -> int:
        """The byte value that encodes silence."""
        return get_silence_byte(self.bits)

    def sample_digest(self) -> str:
        """Return the SHA-256 hex digest of the sample data, excluding headers and padding."""
        return hashlib.sha256(memoryview(self.content)[self.samples]).hexdigest()

    def audible(self) -> np.ndarray:
        """Return a boolean mask of the frames with at least one non-silent channel."""
        return (self.frames != self.silence).any(axis=1)

    def levels(self, frame_slice: slice = slice(None)) -> np.ndarray:
        """Decode the selected frames to zero-centered signed integers, with one column per channel."""
        frames = self.frames[frame_slice]
        sample_width = self.bits // 8
        if sample_width == 1:
            return frames.astype(np.int32) - self.silence
        padded = np.zeros((len(frames), self.channels, 4), np.uint8)
        padded[:, :, 4 - sample_width :] = frames.reshape(
            len(frames), self.channels, sample_width
        )
        return padded.view("<i4")[:, :, 0] >> (32 - self.bits)

    def covered(self, intervals: Iterable[Mapping[str, int]]) -> np.ndarray:
        """Return an exact boolean mask of the frames within any of the inclusive millisecond intervals."""
        mask = np.zeros(len(self.frames), bool)
        for interval in intervals:
            mask[ms_range_to_frames(interval["first"], interval["last"], self.rate)] = (
                True
            )
        return mask

    def silenced(self, mask: np.ndarray) -> "Wav":
        """Return a copy with the masked frames muted on all channels."""
        muted = replace(self, content=bytearray(self.content))
        muted.frames[mask] = self.silence
        return muted


def parse_pcm_format(fmt_chunk: bytes) -> tuple[int, int, int]:
    """Parse a `fmt ` chunk into `(rate, channels, bits)`. Raise `NotPlayable` unless it is valid integer PCM."""
    if len(fmt_chunk) < 16:
        raise NotPlayable("BAD_WAV")
    encoding, channels, rate, _, _, bits = struct.unpack_from("<HHiIHH", fmt_chunk)
    if (
        encoding != _INTEGER_PCM
        or bits not in _SAMPLE_BITS
        or rate <= 0
        or channels == 0
    ):
        raise NotPlayable("BAD_WAV")
    return rate, channels, bits


def get_silence_byte(bit_depth: int) -> int:
    """Return the byte value that encodes silence. Only 8-bit samples are unsigned."""
    return 128 if bit_depth == 8 else 0


def ms_range_to_frames(first_ms: int, last_ms: int, sample_rate: int) -> slice:
    """Convert an inclusive millisecond range to a slice of frame indices."""
    return slice(
        max(-(-first_ms * sample_rate // 1000), 0),
        max(last_ms * sample_rate // 1000 + 1, 0),
    )


def _find_chunks(content: bytes, required_ids: set[bytes]) -> dict[bytes, slice]:
    """Locate the first chunk with each required ID. Raise `NotPlayable` if any is missing or truncated."""
    chunks, position = {}, 12
    while len(chunks) < len(required_ids):
        start = position + 8
        end = start + int.from_bytes(content[position + 4 : start], "little")
        if end > len(content):
            raise NotPlayable("BAD_WAV")
        chunk_id = bytes(content[position : position + 4])
        if chunk_id in required_ids:
            chunks.setdefault(chunk_id, slice(start, end))
        position = end + (end - start) % 2
    return chunks
