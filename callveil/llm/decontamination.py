"""Find approximate matches of benchmark text in documents using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of `n` characters and a copy of it with `k` edits share at least `n + 1 - q * (k + 1)`
substrings of length `q`, all on `k + 1` adjacent diagonals. Shared q-grams are therefore counted in overlapping
diagonal bands, with a sliding window along each band, and only passages that reach this threshold are aligned. The
filter has no false negatives within the edit budget. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for
finding all epsilon-matches over a given length" (2006).
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.llm.documents import document_key, drop_documents
from callveil.llm.texts import (
    SPACE,
    Texts,
    iter_chunk_bounds,
    map_texts,
    counts_to_offsets,
    cache_per_worker,
    ragged_range,
    window_hashes,
)
from callveil.scale.joins import BROADCAST_BYTES
from callveil.scale.running import Ordering
from callveil.session import materialize, materialize_as_table

_SYMBOL_BYTES = 4

# There is roughly one passage per benchmark character, and each pass processes as many as fit in a broadcast.
PASSAGES_PER_PASS = BROADCAST_BYTES // _SYMBOL_BYTES

# An item shorter than a passage is a common phrase if its document frequency exceeds both this fraction and this count.
COMMON_PHRASE_FRACTION = 0.001
COMMON_PHRASE_DOCUMENTS = 20

_LETTERS_MARKS_AND_NUMBERS = "LMN"
_STARTS_PER_SECTION = 1 << 12
_FILTER_BITS = 24
_SYMBOLS_PER_STEP = 1 << 18
_HITS_PER_STEP = 1 << 20
_ALIGNMENTS_PER_STEP = 1 << 12
_PHRASES_PER_STEP = 1 << 16

logger = logging.getLogger(__name__)


class OrdinaryLanguage(ValueError):
    """Raised when a benchmark item is a common phrase, so filtering on it would drop uncontaminated documents."""


@dataclass(frozen=True)
class Matching:
    """Match criteria. A leak is a benchmark passage that occurs with at most `max_edit_rate` edits per character.

    A passage is any `passage_chars` consecutive characters, or any `passage_words` consecutive words spanning fewer
    characters. A shorter item is itself a passage. A passage of `n` characters is allowed fewer than `n / q` edits,
    since more could alter every q-gram. Items under `2 * q` characters must therefore match exactly. Such an item is
    treated as a single q-gram, including its surrounding spaces, and matches only on word boundaries.
    """

    passage_chars: int = 80
    passage_words: int = 13
    max_edit_rate: float = 0.075
    q: int = 10

    def __post_init__(self):
        if not (2 <= 2 * self.q <= self.passage_chars and self.max_edit_rate >= 0):
            raise ValueError(
                "need 2 <= 2 * q <= passage_chars and no negative edit rate"
            )
        if self.q >= 2 * self.passage_words:
            raise ValueError(
                "need q < 2 * passage_words, so that a passage of one-letter words holds a q-gram"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            (lengths * self.max_edit_rate + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        ).clip(0)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    passages_per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair where the document contains a passage of the item.

    `docs` must contain `doc_id` and `text`, and `benchmark` an integer `item_id` and `text`. Texts are compared in full
    after lowercasing and collapsing each run of non-alphanumeric characters to one space. The result contains `key`,
    `doc_id`, `item_id`, the minimum `edits` of any passage, and the `start` and `end` of the span covering all matches
    in the original text. Offsets are in code points and accurate to within the edit budget.

    Null and empty texts never match. Null ids are treated as regular ids, and both inputs are deduplicated.
    Items with no letters or digits cannot be searched for, and their ids are logged as a warning.
    Other columns are ignored regardless of name. If either input is empty, no rows are returned.

    Documents are never shuffled. They are scanned once per `passages_per_pass` benchmark characters. The default of
    16 million builds an index of about 400 MB in each Python worker; lower it for workers with less memory.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    sections = map_texts(
        items, partial(_split_into_sections, matching=matching), "section binary"
    ).distinct()
    ordering = Ordering("all", ["item_id", "section"])
    size = F.floor(F.length("section") / _SYMBOL_BYTES)
    with_offsets = ordering.sum_before(
        ordering.arrange(sections.withColumn("all", F.lit(0))), size, "number"
    )
    with_offsets = materialize(
        with_offsets.withColumn("block", F.floor(F.col("number") / passages_per_pass))
    )
    corpus = docs.select(document_key(), "text")

    def search_block(block_id: int) -> DataFrame:
        block = (
            with_offsets.filter(F.col("block") == block_id)
            .select("item_id", "section")
            .toArrow()
            .to_pydict()
        )
        if blank_ids := [
            item_id
            for item_id, section in zip(block["item_id"], block["section"])
            if not _count_section_chars(section)
        ]:
            logger.warning(
                "Benchmark items without letters or digits cannot be searched for: %s",
                blank_ids,
            )
        get_index = cache_per_worker(
            docs.sparkSession, partial(_BlockIndex, block, matching)
        )
        return map_texts(
            corpus,
            lambda texts: get_index().search(texts),
            "item_id bigint, edits int, start int, end int",
        )

    block_ids = sorted(
        row.block for row in with_offsets.select("block").distinct().collect()
    ) or [0]
    leaks = (
        reduce(DataFrame.union, map(search_block, block_ids))
        .groupBy("key", "item_id")
        .agg(
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    return leaks.select("key", "key.doc_id", "item_id", "edits", "start", "end")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    ordinary_share: float = COMMON_PHRASE_FRACTION,
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks`, preserving all columns.

    Raises `OrdinaryLanguage` with the item id if a short item, such as `The`, would drop more than `ordinary_share` of
    the documents. Remove the item from the benchmark, or increase `ordinary_share` to drop them anyway.
    """
    leaks = materialize_as_table(find_leaks(docs, benchmark, matching), "leaks")
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    is_short = (F.size(words) < matching.passage_words) & (
        F.length(F.array_join(words, " ")) < matching.passage_chars
    )
    short_items = benchmark.filter(is_short).select(F.col("item_id").alias("short_id"))
    counts = (
        leaks.groupBy("item_id")
        .count()
        .filter(F.col("count") > COMMON_PHRASE_DOCUMENTS)
    )
    top_item = (
        counts.join(short_items, F.col("item_id").eqNullSafe(F.col("short_id")), "semi")
        .orderBy(F.desc("count"))
        .first()
    )
    if top_item and top_item["count"] > ordinary_share * docs.count():
        raise OrdinaryLanguage(
            f"the short benchmark item {top_item['item_id']} occurs in {top_item['count']} documents"
        )
    return drop_documents(docs, leaks)


def _split_into_sections(items: Texts, matching: Matching) -> dict:
    """Normalize items and split them into bounded-length sections that overlap so every passage fits within one.

    Each section includes one extra symbol on either side, used to check whether it starts and ends on a word boundary.
    """
    normalized, _ = items.fold(_LETTERS_MARKS_AND_NUMBERS)
    rows, sections = [], []
    for row in range(len(normalized)):
        symbols = normalized.slice(row, row + 1).data
        last_start = max(0, len(symbols) - 2 - matching.passage_chars)
        for start in range(0, last_start + 1, _STARTS_PER_SECTION):
            rows.append(row)
            sections.append(
                symbols[
                    start : start + _STARTS_PER_SECTION + matching.passage_chars + 1
                ].tobytes()
            )
    return {"row": np.array(rows, np.int64), "section": sections}


def _count_section_chars(section: bytes) -> int:
    return max(0, len(section) // _SYMBOL_BYTES - 2)


def _list_passages(
    sections: Texts, matching: Matching
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset in `sections.data` and the length of every passage, sorted by start offset."""
    widths = np.minimum(sections.lengths - 2, matching.passage_chars)
    counts = sections.lengths - 1 - widths
    spaces = np.flatnonzero(sections.data == SPACE)
    left = spaces[: -matching.passage_words]
    right = spaces[matching.passage_words :]
    span_lengths = right - left - 1
    is_shorter = (sections.owners(left) == sections.owners(right)) & (
        span_lengths < widths[sections.owners(left)]
    )
    starts = np.concatenate(
        [ragged_range(sections.offsets[:-1] + 1, counts), left[is_shorter] + 1]
    )
    lengths = np.concatenate([np.repeat(widths, counts), span_lengths[is_shorter]])
    order = np.argsort(starts, kind="stable")
    return starts[order], lengths[order]


class _BlockIndex:
    """Index of one benchmark block, using exact lookup for short items and passage matching for the rest."""

    def __init__(self, block: dict[str, list], matching: Matching):
        self._items = np.array(block["item_id"], object)
        lengths = np.fromiter(map(_count_section_chars, block["section"]), np.int64)
        is_long = lengths >= 2 * matching.q
        groups = (
            [(is_long, partial(_PassageIndex, matching=matching))]
            if is_long.any()
            else []
        )
        groups += [
            (lengths == length, _PhraseIndex)
            for length in np.unique(lengths[~is_long])
            if length
        ]
        self._parts = [
            (np.flatnonzero(mask), factory(list(compress(block["section"], mask))))
            for mask, factory in groups
        ]

    def search(self, texts: Texts) -> dict:
        """Return the verified matches in a batch of documents."""
        normalized, source_offsets = texts.fold(_LETTERS_MARKS_AND_NUMBERS)
        verified = [np.empty((5, 0), np.int64)]
        for section_ids, index in self._parts:
            for matches in index.matches(normalized):
                matches[1] = section_ids[matches[1]]
                verified.append(_merge_matches(matches))
        rows, sections, edits, *bounds = np.hstack(verified)
        start, end = source_offsets[
            np.clip(
                bounds, normalized.offsets[rows] + 1, normalized.offsets[rows + 1] - 1
            )
        ]
        return {
            "row": rows,
            "item_id": self._items[sections],
            "edits": edits,
            "start": start,
            "end": end,
        }


class _PhraseIndex:
    """Exact-match index of equal-length short items, padded with spaces so that only whole words match."""

    def __init__(self, encoded: list[bytes]):
        phrases = np.frombuffer(b"".join(encoded), f"S{len(encoded[0])}")
        self._numbers = np.argsort(phrases)
        self._width = len(encoded[0]) // _SYMBOL_BYTES
        self._phrases = phrases[self._numbers]

    def matches(self, normalized: Texts) -> Iterator[np.ndarray]:
        """Yield the document, section, edit distance, start and end of exact matches, in batches."""
        if len(normalized.data) < self._width:
            return
        windows = sliding_window_view(normalized.data, self._width)
        positions = np.flatnonzero((windows[:, 0] == SPACE) & (windows[:, -1] == SPACE))
        for batch_start in range(0, len(positions), _PHRASES_PER_STEP):
            starts = positions[batch_start : batch_start + _PHRASES_PER_STEP]
            candidates = windows[starts].view(self._phrases.dtype).ravel()
            left, right = (
                np.searchsorted(self._phrases, candidates, side)
                for side in ("left", "right")
            )
            sections = self._numbers[ragged_range(left, right - left)]
            starts = np.repeat(starts, right - left)
            fields = [
                normalized.owners(starts),
                sections,
                np.zeros_like(starts),
                starts + 1,
                starts + self._width - 1,
            ]
            yield np.stack(fields)[:, np.argsort(sections, kind="stable")]


class _PassageIndex:
    """Q-gram index of benchmark sections, stored as a single sorted array.

    Each entry packs a q-gram's hash prefix, its section and its offset in that section. Hash collisions only add false
    positives, which alignment rejects. Values that depend on passage length are precomputed in lookup tables.
    """

    def __init__(self, encoded: list[bytes], matching: Matching):
        symbols = np.frombuffer(b"".join(encoded), np.uint32)
        sections = Texts(
            symbols,
            counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
            // _SYMBOL_BYTES,
        )
        self._sections, self._q = sections, matching.q
        all_lengths = np.arange(matching.passage_chars + 1)
        self._budgets = matching.budget(all_lengths)
        self._needed = all_lengths + 1 - matching.q * (self._budgets + 1)
        self._starts, self._lengths, self._least_needed = map(
            np.concatenate, zip(*self._passages_by_lot(matching))
        )
        # A band is two adjacent strips of diagonals, so all diagonals of a match fall within a single band.
        self._strip = int(self._budgets[self._lengths.max()]) + 1
        self._window = matching.passage_chars - matching.q
        self._reach = matching.passage_chars + 2 * self._strip
        self._gap = int(sections.lengths.max()) + 2 * self._strip

        self._offset_bits = int(sections.lengths.max()).bit_length()
        self._place_mask = (1 << self._offset_bits + len(sections).bit_length()) - 1
        self._entries, self._filter = self._index_grams()

    def _passages_by_lot(
        self, matching: Matching
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield passage starts, passage lengths and each section's minimum q-gram hit threshold, in batches."""
        start_dtype, length_dtype = map(
            np.min_scalar_type, (len(self._sections.data), matching.passage_chars)
        )
        for start, stop in iter_chunk_bounds(self._sections.offsets, _SYMBOLS_PER_STEP):
            batch = self._sections.slice(start, stop)
            starts, lengths = _list_passages(batch, matching)
            min_hits = np.minimum.reduceat(
                self._needed[lengths], np.searchsorted(starts, batch.offsets[:-1])
            )
            yield (starts + self._sections.offsets[start]).astype(
                start_dtype
            ), lengths.astype(length_dtype), min_hits

    def _index_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the sorted index entries and a membership filter keyed by the top bits of each hash."""
        counts = self._sections.lengths - 1 - self._q
        bounds = counts_to_offsets(counts)
        entries = np.empty(bounds[-1], np.int64)
        hash_filter = np.zeros(1 << _FILTER_BITS, bool)
        for start, stop in iter_chunk_bounds(self._sections.offsets, _SYMBOLS_PER_STEP):
            batch = self._sections.slice(start, stop)
            offsets = ragged_range(1, counts[start:stop])
            sections = np.repeat(np.arange(start, stop), counts[start:stop])
            hashes = window_hashes(batch.data, self._q)[
                batch.offsets[sections - start] + offsets
            ]
            hash_filter[_top_bits(hashes)] = True
            entries[bounds[start] : bounds[stop]] = (
                self._leading_bits(hashes) | sections << self._offset_bits | offsets
            )
        entries.sort()
        return entries, hash_filter

    def _leading_bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & ~self._place_mask

    def matches(self, normalized: Texts) -> Iterator[np.ndarray]:
        """Yield the document, section, edit distance, start and end of passages matching within their edit budget."""
        for candidates in self._candidates(normalized):
            for start in range(0, candidates.shape[1], _ALIGNMENTS_PER_STEP):
                yield self._align(
                    normalized, *candidates[:, start : start + _ALIGNMENTS_PER_STEP]
                )

    def _candidates(self, normalized: Texts) -> Iterator[np.ndarray]:
        """Yield the document, passage and lowest diagonal wherever a band meets the q-gram lemma threshold."""
        positions, entry_starts, counts = self._shared_grams(normalized)
        # Insert gaps between documents so that no band contains diagonals from two documents.
        gaps = self._gap * np.arange(1, len(normalized) + 1)
        shifted = positions + gaps[normalized.owners(positions)]
        for start, stop in iter_chunk_bounds(counts_to_offsets(counts), _HITS_PER_STEP):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + self._reach)
            )
            hits = (
                self._entries[ragged_range(entry_starts[batch], counts[batch])]
                & self._place_mask
            )
            sections = hits >> self._offset_bits
            offsets = hits & (1 << self._offset_bits) - 1
            min_diagonals, hit_keys = self._promising_bands(
                sections, offsets, np.repeat(shifted[batch], counts[batch]) - offsets
            )
            rows = (
                np.searchsorted(
                    normalized.offsets[:-1] + gaps - self._gap,
                    min_diagonals,
                    side="right",
                )
                - 1
            )
            for bands, passages in self._promising_passages(hit_keys):
                yield np.stack(
                    [rows[bands], passages, min_diagonals[bands] - gaps[rows[bands]]]
                )

    def _shared_grams(
        self, normalized: Texts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, first index entry and entry count of each document q-gram found in the index."""
        hashes = window_hashes(normalized.data, self._q)
        positions = np.flatnonzero(self._filter.take(_top_bits(hashes)))
        # Look up q-grams in sorted order, so a large index is accessed sequentially rather than randomly.
        grams, inverse = np.unique(
            self._leading_bits(hashes[positions]), return_inverse=True
        )
        entry_starts = np.searchsorted(self._entries, grams)
        counts = (
            np.searchsorted(self._entries, grams | self._place_mask, side="right")
            - entry_starts
        )
        is_shared = counts[inverse] > 0
        return (
            positions[is_shared],
            entry_starts[inverse[is_shared]],
            counts[inverse[is_shared]],
        )

    def _promising_bands(
        self, sections: np.ndarray, offsets: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest diagonal of each band with enough hits for some passage, and those hits as sorted keys.

        Each key packs the band index into its high 32 bits and the position in the section data into its low 32 bits.
        """
        strip_keys = sections << 32 | diagonals // self._strip
        strips, hit_counts = np.unique(strip_keys, return_counts=True)
        hit_starts = counts_to_offsets(hit_counts)[:-1]
        hit_counts[:-1] += np.where(np.diff(strips) == 1, hit_counts[1:], 0)
        is_candidate = hit_counts >= self._least_needed[strips >> 32]
        hits = np.argsort(strip_keys)[
            ragged_range(hit_starts[is_candidate], hit_counts[is_candidate])
        ]
        bands = np.repeat(np.arange(is_candidate.sum()), hit_counts[is_candidate])
        positions = self._sections.offsets[sections[hits]] + offsets[hits]
        return strips[is_candidate] % (1 << 32) * self._strip, np.unique(
            bands << 32 | positions
        )

    def _promising_passages(
        self, hit_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Slide a window along each band and yield the (band, passage) pairs that meet the passage's hit threshold."""
        bands, positions = np.divmod(hit_keys, 1 << 32)
        # Count each passage's hits from the first hit at or after its start.
        lookback = np.minimum(np.diff(hit_keys, prepend=-1) - 1, self._window)
        min_starts, max_starts = (
            np.stack([positions - lookback, positions])
            .clip(0)
            .astype(self._starts.dtype)
        )
        first_passages = np.searchsorted(self._starts, min_starts)
        counts = (
            np.searchsorted(self._starts, max_starts, side="right") - first_passages
        )
        for start, stop in iter_chunk_bounds(counts_to_offsets(counts), _HITS_PER_STEP):
            passages = ragged_range(first_passages[start:stop], counts[start:stop])
            hit_starts = np.repeat(np.arange(start, stop), counts[start:stop])
            starts, lengths = self._extents(passages)
            last_grams = starts + lengths - self._q
            hit_stops = np.searchsorted(
                hit_keys, bands[hit_starts] << 32 | last_grams, side="right"
            )
            is_candidate = hit_stops - hit_starts >= self._needed[lengths]
            yield bands[hit_starts[is_candidate]], passages[is_candidate]

    def _extents(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of `passages`, cast to int64 to avoid overflow."""
        return self._starts[passages].astype(np.int64), self._lengths[passages].astype(
            np.int64
        )

    def _align(
        self,
        normalized: Texts,
        rows: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Run vectorized banded alignment and return the document, section, edit distance, start and end of each match.

        A match's lowest hit lies in the first strip of some band, and it deviates from that by at most its edit count.
        """
        starts, lengths = self._extents(passages)
        margin = self._strip - 1
        sections = self._sections.owners(starts)
        diagonals = diagonals + starts - self._sections.offsets[sections]
        band_offsets = np.arange(self._strip + 2 * margin, dtype=np.int32)[:, None]
        positions = (
            diagonals - margin + np.arange(lengths.max() + len(band_offsets))[:, None]
        )
        in_bounds = (positions >= normalized.offsets[rows]) & (
            positions < normalized.offsets[rows + 1]
        )
        text = np.where(in_bounds, normalized.data.take(positions, mode="clip"), 0)
        costs = np.zeros((len(band_offsets), len(rows)), np.int32)
        for i in range(lengths.max()):
            next_costs = costs + (
                text[i : i + len(band_offsets)]
                != self._sections.data.take(starts + i, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                i < lengths,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )
        edits = costs.min(axis=0)
        ends = diagonals - margin + costs.argmin(axis=0) + lengths
        return np.stack([rows, sections, edits, ends - lengths, ends])[
            :, edits <= self._budgets[lengths]
        ]


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge consecutive matches for the same document and section, since copied text matches at every offset."""
    run_starts = np.flatnonzero(np.diff(matches[:2], prepend=-1).any(axis=0))
    return np.vstack(
        [
            np.minimum.reduceat(matches[:4], run_starts, axis=1),
            np.maximum.reduceat(matches[4], run_starts),
        ]
    )


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
