"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callveil.llm.gray_index import cell_masks, gray_rank, find_hamming_edges
from callveil.llm.queries import near_duplicate_groups
from callveil.llm.simhash import drop_near_duplicates, simhash_fingerprints
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def close_pairs(codes, max_distance):
    values = np.array([code % 2**64 for code in codes], np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def reference_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A B C D",
        "a b c d e",
        "É a b c d a b c d",
        random_text(1, 70_000),
    ]
    actual = simhash_fingerprints(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert {row.key.doc_id: row.fingerprint % 2**64 for row in actual} == dict(
        enumerate(map(fingerprint, texts))
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes = (
        spark.range(-16, 16)
        .select(F.shiftleft("id", 59).alias("code"))
        .orderBy(gray_rank(F.col("code")))
    )
    sorted_codes = codes.toArrow()["code"].to_numpy().view(np.uint64)
    assert sorted_codes[0] == 0 and set(
        np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])
    ) == {1}


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_similar_fingerprints_share_a_cell_at_any_corpus_size(count):
    rng = random.Random(count)
    masks = cell_masks(count, 4, 2048)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize(("distance", "page_size"), [(4, 3), (2, 2048)])
def test_index_connected_components_match_brute_force(
    spread_spark, distance, page_size
):
    rng, codes = random.Random(5), {0, -1, -(2**63), 2**63 - 1}
    for walk in range(30):
        code = rng.getrandbits(64) - 2**63
        for _ in range(20):
            # Some random walks stay within one cell, and some steps exceed the Hamming distance threshold by one bit.
            code ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(63 if walk % 2 else 20), rng.randint(1, distance + 1)
                )
            )
            codes.add(code)
    codes = sorted(codes | {rng.getrandbits(22) << 30 for _ in range(300)})
    codes_df = spread_spark.createDataFrame(
        [(code,) for code in codes], "fingerprint bigint"
    )
    edges = [
        tuple(map(codes.index, edge))
        for edge in find_hamming_edges(codes_df, distance, page_size).collect()
    ]
    expected = reference_components(len(codes), close_pairs(codes, distance))
    assert (
        reference_components(len(codes), edges) == expected
        and 30 < len(set(expected)) < 700
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 50)
    entries = [
        (None, text),
        (5, text + " more"),
        (9, text.upper().replace("É", "é").replace("SSU", "ßu")),
    ]
    entries += [
        (5, other_text),
        (5, other_text),
        (7, None),
        (6, " "),
        (None, random_text(3, 50)),
    ]
    entries += [(100 + n, text) for n in range(50)]
    docs = with_conflicting_columns(documents(spark, entries))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, text + " more"),
        (5, other_text),
        (6, " "),
        (None, random_text(3, 50)),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == sorted(expected, key=repr)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    codes = [fingerprint(doc["text"]) for doc in docs]
    roots = reference_components(len(codes), close_pairs(codes, 4))
    expected = [
        (doc["doc_id"], f"{code:016x}", docs[root]["doc_id"])
        for doc, code, root in zip(docs, codes, roots)
    ]
    assert sorted(rows(near_duplicate_groups(spark, sample_dir))) == expected
