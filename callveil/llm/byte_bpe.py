"""Byte-level BPE encoding (with character offsets) and decoding over Arrow batches.

Neither operation requires a shuffle. A byte-level token can contain a partial character, so offsets refer to whole
characters, and decoding concatenates the bytes of all tokens before interpreting them as text.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from callveil.llm.byte_ranks import read_ranks, to_bytes, tokenizer_from_ranks
from callveil.llm.texts import (
    CHUNK_BYTES,
    SPACE,
    Texts,
    iter_chunk_bounds,
    counts_to_offsets,
    cache_per_worker,
    iter_text_chunks,
)

# Words are deduplicated within a batch of this size, so each distinct word is tokenized once per batch.
BATCH_BYTES = 1 << 24
_WORDS_PER_INPUT = 256

_PACKED_ID = np.dtype("<u4")
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_NEVER_STARTS_WHITE_SPACE = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


class ByteLevelBpe:
    """Tokenizer for a `.tiktoken` rank file. Only the driver reads the file; its size bounds the broadcast size."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        tokenizer_json = tokenizer_from_ranks(read_ranks(ranks_path)).to_str()
        self._codec = cache_per_worker(spark, partial(_Codec, tokenizer_json))

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize each row's full `text`, returning `doc_id`, token `ids` and their `starts` and `ends` offsets.

        Offsets are zero-based, end-exclusive code point positions. A character split across tokens is included in the
        span of each. If `packed` is set, `ids` is a binary value of little-endian 32-bit integers instead of an array.

        Null or empty text produces no tokens, and invalid UTF-8 is treated as U+FFFD. There are no special tokens. Very
        long texts are encoded in chunks with identical results. Duplicate rows are preserved, other columns are
        ignored regardless of name, and empty input returns no rows.
        """
        input_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        get_codec = self._codec
        token_fields = StructType.fromDDL(
            f"ids {'binary' if packed else 'array<int>'}, starts array<int>, ends array<int>"
        )
        schema = StructType([input_df.schema["doc_id"], *token_fields])

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_chunks(batches, BATCH_BYTES):
                encoded = get_codec().encode(texts)
                for start, stop in iter_chunk_bounds(texts.offsets, CHUNK_BYTES):
                    ids = encoded.slice(start, stop)
                    char_offsets = get_codec().character_offsets(
                        texts.slice(start, stop), ids
                    )
                    columns = [
                        _pack_ids(ids) if packed else _to_list_array(ids),
                        *map(_to_list_array, char_offsets),
                    ]
                    yield pa.record_batch(
                        [batch.column("doc_id")[start:stop], *columns], schema.names
                    )

        return input_df.mapInArrow(encode_batches, schema)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `ids` (array or packed binary) into raw `content` bytes and a `text` string.

        A slice of a longer id sequence can start or end mid-character. Those bytes are returned in `head` and `tail`
        instead of `text`, so they can be concatenated with those of adjacent rows. Any other malformed character
        becomes U+FFFD in `text`. Null or unknown ids become U+FFFD in `content` as well.

        A null `ids` value is treated as empty, and packed bytes after the last complete id are ignored. All rows and
        columns are preserved, except that the four output columns are overwritten. Empty input returns no rows.
        """
        input_df = df.drop("content", "text", "head", "tail")
        get_codec = self._codec
        schema = StructType(
            [
                *input_df.schema,
                *StructType.fromDDL("content binary, head binary, tail binary"),
            ]
        )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = _read_ids(batch.column("ids"))
                for start, stop in iter_chunk_bounds(ids.offsets, CHUNK_BYTES):
                    contents = list(get_codec().decode(ids.slice(start, stop)))
                    new_columns = (
                        pa.array(values, pa.binary())
                        for values in (
                            contents,
                            *zip(*map(_get_partial_characters, contents)),
                        )
                    )
                    yield pa.record_batch(
                        [*batch[start:stop].columns, *new_columns], schema.names
                    )

        head_len = F.length("head")
        tail_len = F.length("tail")
        complete_chars = F.substring(
            "content", head_len + 1, F.length("content") - head_len - tail_len
        ).cast("string")
        return input_df.mapInArrow(decode_batches, schema).withColumn(
            "text", F.make_valid_utf8(complete_chars)
        )


class _Codec:
    """Per-worker tokenizer and id-to-bytes lookup table. Id sequences use the flat `Texts` layout."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, but by default tokenizers starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._unknown = max(bytes_by_id) + 1
        self._tokens = pa.array(
            [
                bytes_by_id.get(token_id, _REPLACEMENT)
                for token_id in range(self._unknown + 1)
            ]
        )
        self._sizes = pc.binary_length(self._tokens).to_numpy()

    def encode(self, texts: Texts) -> Texts:
        """Return the token ids of each text, splitting it into words and tokenizing each distinct word once."""
        is_boundary = _find_word_starts(texts)
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = Texts(texts.data, bounds).to_arrow().dictionary_encode()
        ids = _to_list_array(self._encode_words(Texts.of(words.dictionary))).take(
            words.indices
        )
        return Texts(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, texts.offsets)].astype(int),
        )

    def _encode_words(self, words: Texts) -> Texts:
        """Encode words, concatenating those the pre-tokenizer will split again. Token sizes give the word offsets."""
        is_input_start = ~_find_word_starts(words)[words.offsets]
        is_input_start[::_WORDS_PER_INPUT] = True
        inputs = Texts(words.data, words.offsets[is_input_start])
        id_chunks = [np.empty(0, np.int32)]
        for start, stop in iter_chunk_bounds(inputs.offsets, CHUNK_BYTES):
            batch = [text.decode() for text in inputs.slice(start, stop)]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
        ids = np.concatenate(id_chunks)
        return Texts(
            ids, np.searchsorted(counts_to_offsets(self._sizes[ids]), words.offsets)
        )

    def character_offsets(self, texts: Texts, ids: Texts) -> tuple[Texts, Texts]:
        """Return each token's start and exclusive end offsets, expanded to whole characters."""
        chars_before = counts_to_offsets(~_is_continuation_byte(texts.data))
        byte_offsets = counts_to_offsets(self._sizes[ids.data])
        text_starts = np.repeat(chars_before[texts.offsets[:-1]], ids.lengths)
        starts = chars_before[byte_offsets[:-1] + 1] - 1
        ends = chars_before[byte_offsets[1:]]
        return Texts(starts - text_starts, ids.offsets), Texts(
            ends - text_starts, ids.offsets
        )

    def decode(self, ids: Texts) -> Texts:
        """Decode each id sequence to bytes."""
        is_known = (ids.data >= 0) & (ids.data < self._unknown)
        tokens = Texts.of(
            self._tokens.take(np.where(is_known, ids.data, self._unknown))
        )
        return Texts(tokens.data, tokens.offsets[ids.offsets])


def _find_word_starts(texts: Texts) -> np.ndarray:
    """Return a mask over all bytes plus the end position, flagging spaces before non-whitespace in the same text.

    These are safe split points: the pre-tokenizer regex always starts a match there and treats each side independently.
    """
    is_word_start = np.zeros(len(texts.data) + 1, bool)
    is_word_start[:-2] = (texts.data[:-1] == SPACE) & _NEVER_STARTS_WHITE_SPACE[
        texts.data[1:]
    ]
    is_word_start[texts.offsets[1:] - 1] = False
    return is_word_start


def _is_continuation_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    return byte & 0xC0 == 0x80


def _get_partial_characters(content: bytes) -> tuple[bytes, bytes]:
    """Return the incomplete UTF-8 sequences at the start and end of `content`."""
    head_len = next(
        (
            size
            for size, byte in enumerate(content[:3])
            if not _is_continuation_byte(byte)
        ),
        3,
    )
    for size, byte in enumerate(reversed(content[-3:]), start=1):
        if not _is_continuation_byte(byte):
            expected_size = 1 + (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0)
            return content[:head_len], (
                content[-size:] if size < expected_size and byte <= 0xF4 else b""
            )
    return content[:head_len], b""


def _to_list_array(numbers: Texts) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(numbers.offsets, pa.int32()), numbers.data.astype(np.int32, copy=False)
    )


def _pack_ids(ids: Texts) -> pa.Array:
    return (
        Texts(ids.data.astype(_PACKED_ID), ids.offsets * _PACKED_ID.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _read_ids(column: pa.Array) -> Texts:
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return Texts(
            column.flatten().fill_null(-1).to_numpy(), counts_to_offsets(lengths)
        )
    packed = Texts.of(column)
    counts, remainders = np.divmod(packed.lengths, _PACKED_ID.itemsize)
    aligned_bytes = packed.data
    if remainders.any():
        aligned_bytes = b"".join(
            row[: len(row) - remainder] for row, remainder in zip(packed, remainders)
        )
    return Texts(np.frombuffer(aligned_bytes, _PACKED_ID), counts_to_offsets(counts))
