"""Check leak detection against brute-force edit distance, using deliberately corrupted copies of a synthetic benchmark."""

import random
import re
from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from callveil.llm import decontamination
from callveil.llm.decontamination import (
    Matching,
    OrdinaryLanguage,
    drop_contaminated,
    find_leaks,
)
from callveil.llm.queries import benchmark_leaks
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_distances(passages, text):
    """Return the minimum edit distance from each passage to any substring of the text."""
    text_chars = np.array(list(f" {text} "))
    positions = np.arange(len(text) + 3)
    distances = np.zeros((len(passages), len(positions)), int)
    for column in np.array(list(zip_longest(*passages, fillvalue="")))[:, :, None]:
        costs = np.hstack(
            [
                distances[:, :1] + 1,
                np.minimum(
                    distances[:, :-1] + (text_chars != column), distances[:, 1:] + 1
                ),
            ]
        )
        distances = np.where(
            column != "",
            np.minimum.accumulate(costs - positions, axis=1) + positions,
            distances,
        )
    return distances.min(axis=1)


def min_substring_distance(passage, text):
    return int(min_substring_distances([passage], text)[0])


def ngrams(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def extract_passages(item, matching):
    phrases = [
        " ".join(words) for words in ngrams(item.split(), matching.passage_words)
    ]
    return ngrams(item, matching.passage_chars) + [
        p for p in (item, *phrases) if len(p) < matching.passage_chars
    ]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("matching", "syllables"),
    [
        (Matching(), ("ka", "lo", "mi", "é", "ren")),
        (Matching(24, 9, 0.2, 3), ("a", "b", "ab")),
    ],
)
def test_candidate_filter_keeps_all_matches_within_edit_budget(
    spark, monkeypatch, matching, syllables
):
    monkeypatch.setattr(decontamination, "_HITS_PER_STEP", 500)
    rng = random.Random(4)
    items = [
        random_text(n, num_words, syllables)
        for n, num_words in enumerate([6, 9, 12, 14, 20])
    ]
    texts = [
        random_text(f"a{n}", n % 3, syllables)
        + apply_random_edits(rng, items[n % 5], n % 13)
        + random_text(f"b{n}", n % 4, syllables)
        for n in range(130)
    ]
    expected = []
    for item_id, item in enumerate(items):
        passages = extract_passages(item, matching)
        max_edits = matching.budget(np.array([len(passage) for passage in passages]))
        for doc_id, text in enumerate(texts):
            edits = min_substring_distances(passages, normalize_text(text))
            if len(item) >= 2 * matching.q and any(edits <= max_edits):
                expected.append((doc_id, item_id, int(edits[edits <= max_edits].min())))
            elif f" {item} " in f" {normalize_text(text)} ":
                expected.append((doc_id, item_id, 0))
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    leaks_df = find_leaks(
        documents(spark, texts), benchmark_df, matching, passages_per_pass=7
    )
    assert rows(leaks_df, "doc_id", "item_id", "edits") == sorted(expected, key=repr)
    assert 30 < len({doc_id for doc_id, _, _ in expected}) < len(texts)


def test_finds_excerpts_at_every_item_offset(spark):
    item = random_text(3, 50, ("ka", "lo", "mi", "é", "ren", "tu"))
    excerpts = [
        *ngrams(item, 80),
        *ngrams(item, 74),
        *map(" ".join, ngrams(item.split(), 13)),
    ]
    too_short = list(map(" ".join, ngrams(item.split(), 8)))
    docs_df = documents(
        spark, [f"xxx xxxx {excerpt} xxxx xxx" for excerpt in excerpts + too_short]
    )
    leaks_df = find_leaks(docs_df, spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA))
    assert sorted(row.doc_id for row in leaks_df.collect()) == list(
        range(len(excerpts))
    )


def test_finds_excerpts_across_section_boundaries_of_long_item(spark):
    item = random_text(5, 1300)
    excerpts = [*ngrams(item, 80), *map(" ".join, ngrams(item.split(), 13))]
    leaks_df = find_leaks(
        documents(spark, excerpts),
        spark.createDataFrame([(1, item)], BENCHMARK_SCHEMA),
        Matching(),
        5000,
    )
    assert sorted(rows(leaks_df, "doc_id", "edits")) == [
        (doc_id, 0) for doc_id in range(len(excerpts))
    ]


def test_ten_million_character_benchmark_needs_one_corpus_scan(spark, tmp_path):
    hex_digits = F.concat(
        F.sha2(F.col("id").cast("string"), 512), F.md5(F.col("id").cast("string"))
    )
    benchmark_df = (
        spark.range(50_000)
        .select("id", F.regexp_replace(hex_digits, "(.{4})", "$1 "))
        .toDF("item_id", "text")
    )
    assert benchmark_df.agg(F.sum(F.length("text"))).first()[0] == 10_000_000
    rng = random.Random(6)
    leaked_items = benchmark_df.filter("item_id % 499 = 0").collect()
    entries = [
        (
            item_id,
            f"{random_text(item_id, 20)} {apply_random_edits(rng, text[item_id % 100 :][:100], 4)}",
        )
        for item_id, text in leaked_items
    ]
    documents(
        spark, [*entries, *((-n, random_text(n, 200)) for n in range(1, 50))]
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))

    def count_scans(df):
        return df._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet")

    single_pass_df = find_leaks(docs_df, benchmark_df)
    multi_pass_df = find_leaks(docs_df, benchmark_df, passages_per_pass=4_000_000)
    assert (count_scans(single_pass_df), count_scans(multi_pass_df)) == (1, 3)
    actual = rows(single_pass_df, "doc_id", "item_id", "edits")
    assert actual == rows(multi_pass_df, "doc_id", "item_id", "edits")
    assert sorted(row[:2] for row in actual) == sorted(
        (item_id, item_id) for item_id, _ in leaked_items
    )


def test_handles_edge_case_rows_and_reports_leak_offsets(spark):
    item = random_text(1, 30)
    prefix = "🎵 ... " + random_text(2, 60_000) + "\n\n"
    reformatted = item.replace("ka", "KA").replace(" ", " -- ")
    entries = [
        *EDGE_CASE_TEXTS,
        (20, prefix + reformatted + "!"),
        (None, item),
        (None, item),
        (21, item[:60]),
        (22, item[60:120]),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*entries, (23, item), (23, "the same id, but clean")]
        ).coalesce(1)
    )
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one two three"),
    ]
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    spans = {
        20: (len(prefix), len(prefix + reformatted)),
        23: (0, len(item)),
        None: (0, len(item)),
    }
    expected = [
        (doc_id, item_id, 0, *span)
        for doc_id, span in spans.items()
        for item_id in (1, None)
    ]
    short_doc_id = EDGE_CASE_TEXTS.index("one two three")
    assert rows(find_leaks(docs_df, benchmark_df).drop("key")) == sorted(
        [*expected, (short_doc_id, 4, 0, 0, 13)], key=repr
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        {*range(len(EDGE_CASE_TEXTS)), 21, 22, 23} - {short_doc_id}
    )


def test_short_items_require_exact_whole_word_match(spark):
    items = [
        (1, "Who wrote Kalomi?"),
        (2, "who wrote kalomi"),
        (3, "Who wrote Mirenu?"),
        (4, "É"),
        (5, "7 + 35"),
    ]
    contaminated = ["Quiz: WHO  wrote Kalomi", "é, 7+35 é", "who wrote mirenu"]
    near_misses = [
        "who wrote kalomis",
        "who wrote kalami",
        "café 17 35",
        "who wrote",
        "kalomi",
    ]
    docs_df = documents(spark, contaminated + near_misses).coalesce(1)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    expected = [
        (0, 1, 0, 6, 23),
        (0, 2, 0, 6, 23),
        (1, 4, 0, 0, 9),
        (1, 5, 0, 3, 7),
        (2, 3, 0, 0, 16),
    ]
    assert rows(find_leaks(docs_df, benchmark_df).drop("key")) == expected
    assert sorted(
        row.text for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == sorted(near_misses)


def test_common_phrase_is_reported_and_raises_on_drop_by_default(spark):
    items = [(1, "who painted kalomi rentu"), (77, "The")]
    docs_df = documents(
        spark,
        [
            "So who paimted Kalomi Rentu?",
            "clean",
            *(f"the {random_text(n, 5)}" for n in range(30)),
        ],
    )
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    assert rows(
        find_leaks(docs_df, benchmark_df).groupBy("item_id", "edits").count()
    ) == [(1, 1, 1), (77, 0, 30)]
    with pytest.raises(OrdinaryLanguage, match="item 77 occurs in 30 documents"):
        drop_contaminated(docs_df, benchmark_df)
    assert rows(drop_contaminated(docs_df, benchmark_df, ordinary_share=1), "text") == [
        ("clean",)
    ]


def test_logs_unsearchable_item_ids(spark, caplog):
    benchmark_df = spark.createDataFrame(
        [(11, None), (12, ""), (13, "?!"), (14, "x"), (15, random_text(1, 30))],
        BENCHMARK_SCHEMA,
    )
    assert find_leaks(documents(spark, [None, "", "?!"]), benchmark_df).isEmpty()
    logged_ids = [
        item_id
        for record in caplog.records
        if record.name == decontamination.__name__
        for item_id in record.args[0]
    ]
    assert sorted(logged_ids) == [11, 12, 13]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, random_text(1, 30))]), ([random_text(1, 30)], [])]
)
def test_empty_tables(spark, texts, items):
    assert find_leaks(
        documents(spark, texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_query_finds_only_planted_leaks_and_near_matches_in_sample(spark, sample_dir):
    items = {
        item["item_id"]: normalize_text(item["text"])
        for item in read_sample_rows(sample_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize_text(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    actual = set(rows(benchmark_leaks(spark, sample_dir), "doc_id", "item_id"))
    assert exact_matches and exact_matches <= actual
    assert all(
        min_substring_distance(items[item_id], texts[doc_id]) < len(items[item_id]) / 2
        for doc_id, item_id in actual - exact_matches
    )
