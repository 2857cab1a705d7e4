"""Test suffix sorting against a naive sort, and substring deduplication against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callveil.llm.difference_cover import COVER, PERIOD, SuffixSorter
from callveil.llm.queries import repeated_passages
from callveil.llm.suffix_dedup import remove_repeats
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 30, b"\0" * 50]),
    min_size=1,
    max_size=30,
)


def reference_dedup(texts, length):
    """Yield the byte size, removed spans and remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in contents
        for pos in range(len(data) - length + 1)
    )
    for data in contents:
        mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def assert_matches_reference(spark, entries, length, **options):
    result_rows = remove_repeats(
        with_conflicting_columns(documents(spark, entries)), length, **options
    ).collect()
    reference = reference_dedup([text for _, text in entries], length)
    expected = [(doc_id, *result) for (doc_id, _), result in zip(entries, reference)]
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(1, 4))
def test_sorts_suffixes_with_long_common_prefixes_per_bucket(data, num_buckets):
    buckets = [range(start, len(data), num_buckets) for start in range(num_buckets)]
    positions = np.array([pos for bucket in buckets for pos in bucket])
    order = SuffixSorter(np.frombuffer(data, np.uint8)).sort(
        positions, np.array([len(bucket) for bucket in buckets])
    )
    assert positions[order].tolist() == [
        pos for bucket in buckets for pos in sorted(bucket, key=lambda pos: data[pos:])
    ]


def test_dedup_handles_boundaries_and_edge_case_rows(spark):
    def random_ascii(seed, size):
        return random_text(seed, size, ("ka", "lo", "mi", "ren", "tu"))[:size]

    exact = random_ascii(1, 200)
    short = random_ascii(2, 199)
    split = random_ascii(3, 300)
    intra_doc = random_ascii(4, 230)
    texts = [
        *EDGE_CASE_TEXTS,
        f"A{exact}B",
        exact,
        f"C{short}D",
        f"E{short}F",
        split[:150],
        split[150:],
        split,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "wz" * 101,
        "go " * 5000,
        f"{intra_doc}G{intra_doc}",
        f"ã{exact}é",
        f"{exact}{exact}!",
    ]
    texts += [random_text(5, 50_000) + exact + "è" + random_text(6, 9)]
    duplicate = (None, random_text(7, 60))
    assert_matches_reference(
        spark,
        [
            *enumerate(texts),
            duplicate,
            duplicate,
            (None, random_text(8, 60)),
            (9, random_text(9, 60)),
        ],
        200,
    )


@pytest.mark.parametrize("length", [1, 13, 40])
def test_splitting_skewed_buckets_preserves_result(spread_spark, length):
    rng = random.Random(length)
    common = random_text(0, 12)
    fragments = [common, common[:30], common[20:], "ab" * 9, "a", "b", "c", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(150)]
    assert_matches_reference(
        spread_spark, list(enumerate([*texts, "Q"])), length, bucket_stretches=2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_matches_reference_on_sample(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc, (size, spans, deduped) in zip(
            docs, reference_dedup([doc["text"] for doc in docs], 200)
        )
    ]
    assert sorted(rows(repeated_passages(spark, sample_dir))) == sorted(expected)
