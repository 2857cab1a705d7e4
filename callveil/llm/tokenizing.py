"""Tokenization that matches the tokenizers library exactly, with a cache to avoid re-encoding repeated words."""

import codecs
import json
import re
import string
from functools import reduce
from itertools import chain
from operator import or_

import numpy as np
from tokenizers import Tokenizer

from callveil.llm.texts import IS_WHITE_SPACE, Texts, counts_to_offsets, ragged_range

CACHE_BITS = 20

# A cache key holds the piece's zero-padded bytes, with its length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)
_KEY_MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_MAX_IDS_PER_SLOT = 12

# UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
# A byte-level model maps printable bytes to themselves and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

_OTHER, _WHITE, _NEWLINE, _ALPHANUMERIC, _PUNCTUATION = range(5)
_BYTE_CLASS = np.where(IS_WHITE_SPACE, _WHITE, _OTHER).astype(np.uint8)
_BYTE_CLASS[ord("\n")] = _NEWLINE
_BYTE_CLASS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASS[list(string.punctuation.encode())] = _PUNCTUATION
# Exclude brackets, pipes and underscores, since they appear in special tokens.
_IS_WORD_TERMINATOR = (_BYTE_CLASS == _PUNCTUATION) & ~np.isin(
    np.arange(256), list(b"<>[]|_")
)


class PieceEncoder:
    """Encodes texts with the tokenizer defined by `tokenizer_json`, without adding special tokens.

    A byte-level tokenizer pre-tokenizes text with a regex before applying merges. Texts are therefore split into
    pieces where that regex is guaranteed to split, and the library is called only for pieces missing from a cache of
    `2 ** cache_bits` recent entries. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_bits: int = CACHE_BITS):
        self._may_cut = _uses_byte_level_splitting(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._shift = np.uint64(64 - cache_bits)
        self._keys = np.zeros((1 << cache_bits, len(_KEY_MIXERS)), np.uint64)
        self._counts = np.zeros(len(self._keys), np.uint8)
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids = np.zeros((len(self._keys), _MAX_IDS_PER_SLOT), id_type)

    def encode(self, texts: Texts) -> Texts:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        is_split = (
            _find_safe_split_points(texts.data)
            if self._may_cut
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_split[texts.offsets] = True
        pieces = Texts(texts.data, np.flatnonzero(is_split))
        keys = _build_cache_keys(pieces)
        slots = ((keys @ _KEY_MIXERS) >> self._shift).view(np.int64)
        cached_ids = self._ids.take(slots, axis=0).ravel()
        counts = self._counts[slots].astype(np.int64)
        starts = np.arange(len(pieces)) * _MAX_IDS_PER_SLOT

        key_diffs = reduce(or_, (self._keys.take(slots, axis=0) ^ keys).T)
        misses = np.flatnonzero(key_diffs)
        inverse_indices, new_ids = self._ask_library(pieces, misses)
        starts[misses], counts[misses] = (
            len(cached_ids) + new_ids.offsets[inverse_indices],
            new_ids.lengths[inverse_indices],
        )
        all_ids = np.concatenate([cached_ids, new_ids.data])

        cacheable = misses[
            (pieces.lengths[misses] < _KEY_BYTES)
            & (counts[misses] <= _MAX_IDS_PER_SLOT)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._keys[target_slots], self._counts[target_slots] = (
            keys[cacheable[first_indices]],
            counts[cacheable[first_indices]],
        )
        self._ids[target_slots] = all_ids.take(
            starts[cacheable[first_indices], None] + np.arange(_MAX_IDS_PER_SLOT),
            mode="clip",
        )
        offsets = counts_to_offsets(counts)[
            np.searchsorted(pieces.offsets, texts.offsets)
        ]
        return Texts(all_ids[ragged_range(starts, counts)], offsets)

    def _ask_library(
        self, pieces: Texts, indices: np.ndarray
    ) -> tuple[np.ndarray, Texts]:
        """Deduplicate and encode the pieces at `indices`. Return the inverse indices and the ids per distinct piece."""
        content = pieces.data.tobytes()
        piece_to_index = {}
        bounds = zip(
            pieces.offsets[indices].tolist(), pieces.offsets[indices + 1].tolist()
        )
        inverse_indices = [
            piece_to_index.setdefault(content[start:end], len(piece_to_index))
            for start, end in bounds
        ]
        encoded_pieces = list(map(self._encode_piece, piece_to_index))
        ids = np.fromiter(chain.from_iterable(encoded_pieces), np.uint32)
        return np.array(inverse_indices, np.int64), Texts(
            ids, counts_to_offsets(list(map(len, encoded_pieces)))
        )

    def _encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece. Plain words need no pre-tokenization and go straight to the model, which is 3x as fast."""
        if self._may_cut and _PLAIN_WORD_PATTERN.fullmatch(piece):
            return [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(piece, "strict", _BYTE_ALPHABET)[0]
                )
            ]
        return self._tokenizer.encode(
            piece.decode(errors="replace"), add_special_tokens=False
        ).ids


def _build_cache_keys(pieces: Texts) -> np.ndarray:
    """Pack each piece into a key of three uint64 values. Oversized pieces get a length that matches no cached key."""
    sizes = np.minimum(pieces.lengths, _KEY_BYTES)
    windows = np.ndarray(
        len(pieces.data),
        f"V{_KEY_BYTES}",
        np.pad(pieces.data, (0, _KEY_BYTES)),
        strides=(1,),
    )
    keys = windows[pieces.offsets[:-1]].view(np.uint8).reshape(
        -1, _KEY_BYTES
    ) & _KEY_MASKS.take(sizes, axis=0)
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _uses_byte_level_splitting(config: dict) -> bool:
    """Return whether the byte-level regex alone determines where a text is split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_normalizer_or_dropout = config.get("normalizer") or config["model"].get(
        "dropout"
    )
    return (
        is_plain_byte_level
        and not has_normalizer_or_dropout
        and not any(map(_may_conflict_with_splits, config.get("added_tokens") or []))
    )


def _may_conflict_with_splits(added_token: dict) -> bool:
    """Return whether an added token could span a split point or occur inside a plain word."""
    content = added_token["content"].encode()
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    spans_split = (
        b"\n" in content
        or _find_safe_split_points(np.frombuffer(content, np.uint8)).any()
    )
    return bool(
        is_context_sensitive or spans_split or _PLAIN_WORD_PATTERN.fullmatch(content)
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex always splits, with an extra entry for the end.

    Splits occur before whitespace that follows a visible character, between a letter or digit and punctuation, and
    after a single newline. Characters beyond Latin-1 are left to the library.
    """
    byte_classes = _BYTE_CLASS.take(data)
    # In UTF-8, 0xC3 is the lead byte of the Latin-1 letters, and also of the multiplication and division signs.
    lead_indices = np.flatnonzero(data[:-1] == 0xC3)
    lead_indices = lead_indices[
        (data[lead_indices + 1] & 0xC0 == 0x80)
        & (data[lead_indices + 1] & 0xDF != 0x97)
    ]
    byte_classes[lead_indices] = byte_classes[lead_indices + 1] = _ALPHANUMERIC
    is_visible = byte_classes >= _ALPHANUMERIC
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & (
        (byte_classes[1:] == _WHITE) | (byte_classes[1:] == _NEWLINE)
    )
    is_split[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & _IS_WORD_TERMINATOR.take(
        data[1:]
    )
    is_split[2:-1] |= (
        is_visible[:-2] & (byte_classes[1:-1] == _NEWLINE) & is_visible[2:]
    )
    return is_split
