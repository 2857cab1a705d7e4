"""Build a byte-level Hugging Face tokenizer from a BPE rank file.

Each line of a rank file contains a base64-encoded token and its rank, which is also its id. Merges are implicit: the
adjacent pair whose concatenation has the lowest rank is merged first. The `tokenizers` library instead requires an
explicit merge list, with each byte represented by a printable character.
"""

import base64
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

# Byte-to-Unicode mapping: printable Latin-1 bytes map to themselves, and the rest to consecutive code points from 256.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CHAR = {
    byte: 256 + index for index, byte in enumerate(sorted(set(range(256)) - _VISIBLE))
}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}


def to_characters(token: bytes) -> str:
    """Convert token bytes to the string representation used by `tokenizers`."""
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def to_bytes(token: str) -> bytes:
    """Convert a token string back to bytes. Inverse of `to_characters`."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a tokenizer that splits on the standard byte-level regex and encodes each match according to `ranks`.

    A match that is itself in the vocabulary gets that id, even if no merges produce it. There are no special tokens.
    """
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"the ranks lack {len(missing)} single bytes, which would vanish from the texts"
        )
    if len(set(ranks.values())) < len(ranks):
        raise ValueError("two tokens have the same rank")
    pairs = filter(
        None, (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    )
    merges = [(to_characters(left), to_characters(right)) for left, right in pairs]
    vocabulary = {to_characters(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the pair whose merge produces `token`, or None if merging by rank never produces it.

    The pair is independent of context: wherever the token is formed, no earlier merge has crossed its boundaries.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        candidates = [left + right for left, right in pairwise(parts)]
        best_merge = min(
            (pair for pair in candidates if pair in ranks), key=ranks.get, default=None
        )
        if best_merge is None:
            return None
        index = candidates.index(best_merge)
        parts[index : index + 2] = [best_merge]
    return parts if len(parts) == 2 else None
