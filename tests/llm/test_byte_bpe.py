"""Tests for byte-level BPE: token IDs match tiktoken, offsets match the tokenizers library, and text round-trips."""

import base64
import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from callveil.llm import byte_bpe
from callveil.llm.byte_bpe import ByteLevelBpe
from callveil.llm.byte_ranks import (
    read_ranks,
    to_bytes,
    to_characters,
    tokenizer_from_ranks,
)
from callveil.llm.queries import RANKS_FILE, token_round_trips
from callveil.llm.texts import Texts
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x7f\0'.,-7٣²aaeßİ語🎵",
    *map(
        chr,
        (
            0x85,
            0xA0,
            0xAB,
            0x301,
            0x1680,
            0x180E,
            0x2003,
            0x200B,
            0x2028,
            0x3000,
            0xFEFF,
        ),
    ),
    *("'s", "'ll", "the", "Привет", "<|endoftext|>"),
]


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def random_texts(seed: int, count: int, fragments=FRAGMENTS) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_in_task(ranks, texts) -> list[bytes]:
    return list(
        byte_bpe._Codec(tokenizer_from_ranks(ranks).to_str()).encode(
            Texts.of(pa.array(texts))
        )
    )


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return read_ranks(ranks_path)


@pytest.fixture(scope="module")
def tokenizer(spark, ranks_path):
    return ByteLevelBpe(spark, ranks_path)


def test_byte_to_character_mapping_is_printable_and_reversible():
    chars = to_characters(bytes(range(256)))
    assert (
        len(set(chars)) == 256
        and chars.isprintable()
        and to_bytes(chars) == bytes(range(256))
    )


def test_word_splitting_preserves_token_ids(ranks):
    texts = random_texts(1, 30_000)
    encode = make_reference_encoder(ranks)
    assert encode_in_task(ranks, texts) == [
        pack_token_ids(encode(text)) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    ranks = dict(SINGLE_BYTES)
    for _ in range(60):
        ranks.setdefault(
            "".join(rng.choices("aab ", k=rng.randint(2, 5))).encode(), len(ranks)
        )
    texts = random_texts(seed, 500, ["a", "aa", "b", "ab", " "])
    encode = make_reference_encoder(ranks)
    assert encode_in_task(ranks, texts) == [
        pack_token_ids(encode(text)) for text in texts
    ]


def test_edge_case_and_long_texts_round_trip_with_correct_ids_and_offsets(
    spark, tokenizer, ranks
):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(2, 200),
        random_text(1, 50_000),
        "語" * 20_000,
        " " * 5000,
    ]
    entries = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = tokenizer.encode(with_conflicting_columns(documents(spark, entries)))
    decoded_df = tokenizer.decode(
        with_conflicting_columns(encoded_df).withColumn("text", F.lit(1))
    )
    encode = make_reference_encoder(ranks)
    reference_tokenizer = tokenizer_from_ranks(ranks)
    result = decoded_df.toArrow().to_pylist()
    assert sorted((row["doc_id"] for row in result), key=repr) == sorted(
        (entry[0] for entry in entries), key=repr
    )
    for row in result:
        text = dict(entries)[row["doc_id"]] or ""
        assert row["ids"] == encode(text)
        assert (
            list(zip(row["starts"], row["ends"]))
            == reference_tokenizer.encode(text).offsets
        )
        assert (row["content"], row["text"], row["head"], row["tail"]) == (
            text.encode(),
            text,
            b"",
            b"",
        )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_invalid_utf8_bytes_are_replaced(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert rows(
        tokenizer.decode(tokenizer.encode(invalid_df, packed=True)), "text"
    ) == [("a\N{REPLACEMENT CHARACTER}b",)]


def test_characters_split_across_token_windows_can_be_reassembled(spark, tmp_path):
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in SINGLE_BYTES.items()
        )
    )
    text = "a🎵é語z"
    ids = list(text.encode())
    windows = [
        (split_at, side, window_ids)
        for split_at in range(len(ids) + 1)
        for side, window_ids in enumerate((ids[:split_at], ids[split_at:]))
    ]
    windows_df = spark.createDataFrame(windows, "cut int, side int, ids array<bigint>")
    decoded = sorted(ByteLevelBpe(spark, str(path)).decode(windows_df).collect())
    for left, right in zip(decoded[::2], decoded[1::2]):
        assert left.text + (left.tail + right.head).decode() + right.text == text


def test_decode_handles_null_and_unknown_ids(spark, tokenizer, ranks):
    a_id = ranks[b"a"]
    replacement = "\N{REPLACEMENT CHARACTER}"
    array_df = spark.createDataFrame(
        [(None,), ([a_id, None, -5, 10**6, a_id],)], "ids array<int>"
    )
    assert rows(tokenizer.decode(array_df), "text") == [
        ("",),
        (f"a{replacement * 3}a",),
    ]
    binary_df = spark.createDataFrame(
        [
            (None,),
            (pack_token_ids([a_id]) + b"\1",),
            (pack_token_ids([2**32 - 1, a_id]),),
        ],
        "ids binary",
    )
    assert rows(tokenizer.decode(binary_df.coalesce(1)), "text") == [
        ("",),
        ("a",),
        (f"{replacement}a",),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert rows(tokenizer.decode(tokenizer.encode(documents(spark, [])))) == []


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, {**SINGLE_BYTES, b"ab": 0}],
    ids=["bytes missing", "rank repeated"],
)
def test_rejects_missing_bytes_and_duplicate_ranks(ranks):
    with pytest.raises(ValueError):
        tokenizer_from_ranks(ranks)


def test_sample_documents_round_trip(spark, sample_dir, ranks):
    def build_expected_row(doc, encode=make_reference_encoder(ranks)):
        ids = encode(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests, len(doc["text"])

    expected = map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    assert rows(token_round_trips(spark, sample_dir)) == sorted(expected, key=repr)
