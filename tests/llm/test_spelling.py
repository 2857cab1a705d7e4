"""Tests for spelling groups against a brute-force search of all single-character edits. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from callveil.llm import trie_frontier
from callveil.llm.spelling import group_spellings, normalize_spellings, extract_words
from callveil.llm.trie_frontier import find_one_edit_pairs
from callveil.scale import joins
from tests.compare import rows, reference_edit_distance
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def reference_tokenize(text: str | None) -> list[str]:
    return [
        re.sub("[A-Z]", lambda match: match[0].lower(), token)
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_groups(
    counts: Counter, min_length=7, min_count=2, dominance=10
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    parents = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        neighbours[word] = {
            word[:i] + char + word[i + n_deleted :] for i, char, n_deleted in edits
        } & counts.keys()
        neighbours[word].discard(word)
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = (
            most_frequent if counts.get(most_frequent, 0) >= dominance * n else None
        )

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    records = (
        (w, parents[w], find_root(w), n, len(neighbours[w]), counts.get(parents[w]))
        for w, n in counts.items()
    )
    return sorted(records, key=repr)


def make_words_df(spark, counts):
    return spark.createDataFrame(
        [(word,) for word in Counter(counts).elements()], "word string"
    )


def normalize_pairs(pairs):
    return sorted(tuple(sorted(pair)) for pair in pairs)


def test_one_edit_pairs_match_brute_force(spread_spark, monkeypatch):
    monkeypatch.setattr(trie_frontier, "STATES_PER_SHARD", 4)
    rng = random.Random(5)
    dense_words = {"".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in range(350)}
    edge_case_words = {
        "".join(rng.choices("a:é🎵<1", k=rng.randint(1, 4))) for _ in range(150)
    }
    expected = [
        pair
        for pair in combinations(dense_words | edge_case_words, 2)
        if reference_edit_distance(*pair) == 1
    ]
    assert normalize_pairs(
        find_one_edit_pairs(
            make_words_df(spread_spark, dense_words | edge_case_words)
        ).collect()
    ) == normalize_pairs(expected)


def test_long_words_and_common_prefixes_need_few_trie_levels(spark, monkeypatch):
    calls = []
    original_advance = trie_frontier._advance
    monkeypatch.setattr(
        trie_frontier,
        "_advance",
        lambda *args: calls.append(1) or original_advance(*args),
    )
    long_word = "é" * 100_000
    variants = [
        long_word[1:],
        "x" + long_word,
        long_word[:70_000] + "y" + long_word[70_001:],
    ]
    prefixed_words = [
        "k" * 300 + "".join(suffix) for suffix in product("abcdefgh", repeat=2)
    ]
    expected = [(long_word, variant) for variant in variants] + [
        (variants[0], variants[2])
    ]
    expected += [
        pair
        for pair in combinations(prefixed_words, 2)
        if reference_edit_distance(pair[0][-2:], pair[1][-2:]) == 1
    ]
    assert normalize_pairs(
        find_one_edit_pairs(
            make_words_df(spark, [long_word, *variants, *prefixed_words])
        ).collect()
    ) == normalize_pairs(expected)
    # One trie level for the common prefix, and one for each of the two suffix characters.
    assert len(calls) == 3


def test_grouping_applies_dominance_breaks_ties_and_resolves_chains(spark):
    chain = {
        "kalomireo": 2,
        "kalomire": 20,
        "kalomiru": 200,
        "kalimiru": 2000,
        "talimiru": 20_000,
    }
    tie = {"vorshaxu": 3, "vorshaéu": 30, "vorshazu": 30}
    others = {
        "dexquani": 3,
        "dexquano": 29,
        "dexquant": 1,
        "dexqua": 500,
        "dexquan": 2,
        "lonesome": 2,
    }
    counts = Counter(chain | tie | others)
    actual = rows(
        group_spellings(
            with_conflicting_columns(make_words_df(spark, {**counts, None: 5}))
        )
    )
    assert actual == reference_groups(counts)
    assert ("kalomireo", "kalomire", "talimiru", 2, 1, 20) in actual
    assert ("vorshaxu", "vorshazu", "vorshazu", 3, 2, 30) in actual
    assert ("dexquani", None, "dexquani", 3, 2, None) in actual


def test_extract_words_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLIERS Kalomiren's kalo×miren,ŁKALOMIREN9short",
        "Longer" * 50_000,
    ]
    entries = [*enumerate(texts), (9, texts[-2]), (None, "nameless")]
    expected = [
        (doc_id, word)
        for doc_id, text in entries
        for word in reference_tokenize(text)
        if len(word) >= 7
    ]
    assert rows(
        extract_words(with_conflicting_columns(documents(spark, entries)))
    ) == sorted(expected, key=repr)


def test_empty_table_has_no_groups(spark):
    assert rows(group_spellings(extract_words(documents(spark, [])))) == []


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(make_words_df(spark, []), dominance=1)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_normalize_spellings_replaces_only_variants_with_roots(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    groups = spark.createDataFrame(
        [("kalomren", "kalomiren"), ("kalomiren", "kalomiren")],
        "word string, root string",
    )
    corrections = {
        "kalomren": "kalomiren",
        "🎵Kalomren, KALOMREN-kalomrené\nkalomren7 KaloMiren": "🎵Kalomiren, KALOMIREN-kalomrené\nkalomiren7 KaloMiren",
        "kalomren tu " * 20_000: "kalomiren tu " * 20_000,
    }
    entries = [
        *enumerate([*corrections, *EDGE_CASE_TEXTS]),
        (0, "kalomren"),
        (0, "other"),
        (None, "kalomren"),
    ]
    docs, expected = (
        with_conflicting_columns(documents(spark, records)).selectExpr(
            "*", "1 AS word", "2 AS root", "3 AS corrections"
        )
        for records in (
            entries,
            [(doc_id, corrections.get(text, text)) for doc_id, text in entries],
        )
    )
    normalized_df = normalize_spellings(docs, groups)
    assert normalized_df.columns == docs.columns and rows(normalized_df) == rows(
        expected
    )
    assert normalize_spellings(docs.limit(0), groups).isEmpty()
