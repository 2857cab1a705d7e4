"""Directly addressable codes (DACs): a compressed integer sequence that supports random access.

Each value is split into chunks, least significant first. Level `l` stores the `l`-th chunk of every value that has
one, plus a continuation bitmap. The number of set bits before a value's bit is its position in the next level, which
a rank directory provides in constant time. See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to
variable-length codes" (2013).
"""

from dataclasses import dataclass

import numpy as np

from callveil.llm.texts import counts_to_offsets

# Bits per chunk at each level, 32 in total.
CHUNK_BITS = (8, 4, 4, 8, 8)

_WORDS_PER_ENTRY = 8
_BITS_PER_ENTRY = 64 * _WORDS_PER_ENTRY


@dataclass(frozen=True)
class _Level:
    bits: int
    chunks: np.ndarray
    continues: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, bits: int, chunks: np.ndarray, continues: np.ndarray) -> "_Level":
        if bits == 4:
            chunks = np.pad(chunks, (0, len(chunks) % 2))
            chunks = chunks[::2] | chunks[1::2] << 4
        padded = np.pad(
            continues, (0, _BITS_PER_ENTRY - len(continues) % _BITS_PER_ENTRY)
        )
        bitmap = np.packbits(padded, bitorder="little")
        popcounts = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, _WORDS_PER_ENTRY)
            .sum(axis=1)
        )
        return cls(
            bits, chunks, bitmap, counts_to_offsets(popcounts)[:-1].astype("<u4")
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each of `positions`."""
        entry, bit_offset = np.divmod(positions, _BITS_PER_ENTRY)
        words = self.continues.view("<u8").reshape(-1, _WORDS_PER_ENTRY)[entry]
        prefix_lengths = bit_offset[:, None] - 64 * np.arange(_WORDS_PER_ENTRY)
        prefix_bits = np.where(
            prefix_lengths > 0,
            words << (64 - prefix_lengths.clip(1, 64)).astype(np.uint64),
            0,
        )
        return self.directory[entry] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation bits at `positions`."""
        chunks = (
            self.chunks[positions]
            if self.bits == 8
            else self.chunks[positions // 2] >> 4 * (positions % 2) & 15
        )
        return chunks, self.continues[positions // 8] >> positions % 8 & 1

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks and continuation bits in the range `[start, stop)`."""
        flags = np.unpackbits(
            self.continues[start // 8 : stop // 8 + 1], bitorder="little"
        ).view(bool)
        chunks = self.chunks[start:stop]
        if self.bits == 4:
            packed = self.chunks[start // 2 : stop // 2 + 1]
            chunks = np.stack([packed & 15, packed >> 4], axis=1).ravel()[start % 2 :][
                : stop - start
            ]
        return chunks, flags[start % 8 :][: stop - start]


@dataclass(frozen=True)
class DirectCodes:
    """DAC-encoded token ids. Each id is stored as its frequency rank, so common ids need only one chunk."""

    symbols: np.ndarray
    levels: tuple[_Level, ...]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "DirectCodes":
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_by_id = np.zeros(len(counts), np.uint32)
        rank_by_id[symbols] = np.arange(len(symbols))
        remaining, levels = rank_by_id[ids], []
        while len(remaining) or not levels:
            bits = CHUNK_BITS[len(levels)]
            continues = remaining >= 1 << bits
            levels.append(
                _Level.of(bits, remaining.astype(np.uint8) & (1 << bits) - 1, continues)
            )
            remaining = remaining.compress(continues) >> bits
        return cls(symbols.astype("<u4"), tuple(levels))

    @classmethod
    def from_sections(cls, sections: list[np.ndarray]) -> "DirectCodes":
        """Build an instance from byte arrays without copying or decoding them. Inverse of `sections`."""
        parts = zip(
            CHUNK_BITS,
            sections[1::3],
            sections[2::3],
            (part.view("<u4") for part in sections[3::3]),
        )
        return cls(sections[0].view("<u4"), tuple(_Level(*level) for level in parts))

    def sections(self) -> list[np.ndarray]:
        """Return the symbol table, followed by each level's chunks, continuation bitmap and rank directory."""
        parts = (
            (level.chunks, level.continues, level.directory) for level in self.levels
        )
        return [self.symbols, *(part for level in parts for part in level)]

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at arbitrary `positions`, using one lookup per level for each."""
        ranks = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            chunks, continues = level.at(positions)
            ranks[pending] |= chunks.astype(np.int64) << shift
            continuing = np.flatnonzero(continues)
            pending = pending[continuing]
            positions = level.rank(positions[continuing])
            shift = shift + level.bits
        return self.symbols[ranks]

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in the range `[start, stop)`. Their chunks are contiguous at every level."""
        ranks = np.zeros(stop - start, np.int64)
        pending = np.arange(stop - start)
        shift = 0
        for level in self.levels:
            chunks, continues = level.between(start, stop)
            ranks[pending] |= chunks.astype(np.int64) << shift
            start, stop = level.rank(np.array([start, stop]))
            pending = pending.compress(continues)
            shift = shift + level.bits
        return self.symbols[ranks]
