"""Stream WAV files of any size using byte-range reads, holding only one block in memory at a time.

WAV files over 4 GiB use RF64 (EBU Tech 3306), which stores the sample data size in a `ds64` chunk.
"""

import hashlib
import struct
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyarrow import NativeFile

from callveil.audio.wav import (
    NotPlayable,
    ms_range_to_frames,
    parse_pcm_format,
    get_silence_byte,
)

BLOCK_BYTES = 4 * 1024 * 1024
MAX_RIFF_SIZE = 0xFFFFFFFF
# Some recorders switch to RF64 as early as 2 GiB. Smaller files could fit in a row, so they follow `Wav.parse` rules.
RF64_THRESHOLD_BYTES = 1 << 31


@dataclass(frozen=True)
class Layout:
    """The audio format of a valid WAV file and the byte range of its sample data."""

    rate: int
    channels: int
    bits: int
    samples: range

    @classmethod
    def read(cls, file: NativeFile) -> "Layout":
        """Read the layout from the chunk headers only. Like `Wav.parse`, raise `NotPlayable` for invalid files."""
        file_size = file.size()
        if not file_size:
            raise NotPlayable("EMPTY")
        riff_header = file.read_at(12, 0)
        is_rf64 = file_size > RF64_THRESHOLD_BYTES and riff_header[:4] == b"RF64"
        if not (is_rf64 or riff_header[:4] == b"RIFF") or riff_header[8:] != b"WAVE":
            raise NotPlayable("NOT_WAV")
        chunks, position = {}, 12
        while not {b"fmt ", b"data"} <= chunks.keys():
            header = file.read_at(8, min(position, file_size))
            start = position + 8
            chunk_id = header[:4]
            length = int.from_bytes(header[4:], "little")
            if (
                is_rf64
                and chunk_id == b"data"
                and length == MAX_RIFF_SIZE
                and len(chunks.get(b"ds64", ())) >= 16
            ):
                length = int.from_bytes(
                    file.read_at(8, chunks[b"ds64"].start + 8), "little"
                )
            if start + length > file_size:
                raise NotPlayable("BAD_WAV")
            chunks.setdefault(chunk_id, range(start, start + length))
            position = start + length + length % 2
        fmt_range = chunks[b"fmt "][:16]
        return cls(
            *parse_pcm_format(file.read_at(len(fmt_range), fmt_range.start)),
            chunks[b"data"]
        )

    @property
    def format(self) -> tuple[int, int, int]:
        return self.rate, self.channels, self.bits

    @property
    def frame_bytes(self) -> int:
        return self.channels * self.bits // 8

    @property
    def frames(self) -> int:
        return len(self.samples) // self.frame_bytes


class MutedBlockStream:
    """An iterable over a file's blocks with the given intervals muted, equivalent to `Wav.silenced`.

    `intervals` are inclusive millisecond ranges sorted by start; they may overlap and are consumed lazily. Each
    iteration makes one pass over the file. Afterwards, `result` holds `muted_frames`, the `pcm_sha256` of the output
    samples and, if `whole_files` is set, `source_sha256` and `output_sha256`.
    """

    def __init__(
        self,
        file: NativeFile,
        intervals: Iterable[tuple[int, int]],
        whole_files: bool = True,
    ):
        self._file = file
        self._stretches = intervals
        self._whole_files = whole_files
        self.layout, self.result = Layout.read(file), {}

    def __iter__(self) -> Iterator[memoryview]:
        self.result, digests = {"muted_frames": 0}, defaultdict(hashlib.sha256)
        mute_ranges, offset = self._silent_bytes(), 0
        mute_range = next(mute_ranges, None)
        for source_block in read_blocks(self._file):
            block = np.frombuffer(source_block, np.uint8).copy()
            while mute_range and mute_range.start < offset + len(block):
                block[_to_block_slice(mute_range, offset)] = get_silence_byte(
                    self.layout.bits
                )
                if mute_range.stop > offset + len(block):
                    break
                mute_range = next(mute_ranges, None)
            digests["pcm_sha256"].update(
                block[_to_block_slice(self.layout.samples, offset)]
            )
            if self._whole_files:
                digests["source_sha256"].update(source_block)
                digests["output_sha256"].update(block)
            offset += len(block)
            yield block.data
        self.result |= {name: digest.hexdigest() for name, digest in digests.items()}

    def rehearse(self) -> dict:
        """Do a dry run: consume the stream, discard the blocks and return `result`."""
        deque(self, maxlen=0)
        return self.result

    def _silent_bytes(self) -> Iterator[range]:
        layout, prev_stop = self.layout, 0
        for first_ms, last_ms in self._stretches:
            frames = ms_range_to_frames(first_ms, last_ms, layout.rate)
            start = max(frames.start, prev_stop)
            stop = min(frames.stop, layout.frames)
            if start < stop:
                self.result["muted_frames"] += stop - start
                prev_stop = stop
                yield layout.samples[
                    start * layout.frame_bytes : stop * layout.frame_bytes
                ]


def to_sorted_intervals(
    intervals: Iterable[Mapping[str, int]],
) -> tuple[tuple[int, int], ...]:
    """Convert a request's intervals to sorted, deduplicated `(first, last)` tuples for `MutedBlockStream`."""
    return tuple(
        sorted({(interval["first"], interval["last"]) for interval in intervals})
    )


def read_blocks(file: NativeFile, byte_range: range | None = None) -> Iterator[bytes]:
    """Lazily read a file, or a byte range of it, in blocks."""
    byte_range = range(file.size()) if byte_range is None else byte_range
    return (
        file.read_at(min(BLOCK_BYTES, byte_range.stop - start), start)
        for start in byte_range[::BLOCK_BYTES]
    )


def read_clip(
    file: NativeFile, from_second: int, to_second: int, max_bytes: int
) -> bytes:
    """Return the audio between two whole seconds as a WAV file in the source format, reading only those samples."""
    layout = Layout.read(file)
    width = layout.frame_bytes
    byte_rate = layout.frame_bytes * layout.rate
    clip = layout.samples[: layout.frames * width][
        from_second * byte_rate : to_second * byte_rate
    ]
    if len(clip) > max_bytes:
        raise NotPlayable("CLIP_TOO_LARGE")
    fmt_chunk = struct.pack(
        "<HHIIHH",
        1,
        layout.channels,
        layout.rate,
        byte_rate % 2**32,
        width % 2**16,
        layout.bits,
    )
    padding = bytes(len(clip) % 2)
    header = struct.pack(
        "<4sI8sI16s4sI",
        b"RIFF",
        36 + len(clip) + len(padding),
        b"WAVEfmt ",
        16,
        fmt_chunk,
        b"data",
        len(clip),
    )
    return b"".join([header, *read_blocks(file, clip), padding])


def compute_sha256(file: NativeFile, byte_range: range | None = None) -> str:
    """Return the SHA-256 hex digest of a file or a byte range of it."""
    digest = hashlib.sha256()
    for block in read_blocks(file, byte_range):
        digest.update(block)
    return digest.hexdigest()


def _to_block_slice(byte_range: range, offset: int) -> slice:
    return slice(max(byte_range.start - offset, 0), max(byte_range.stop - offset, 0))
