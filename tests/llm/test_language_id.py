"""Tests for language identification: holdout accuracy and calibration. Generated languages are synthetic."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from callveil.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from callveil.llm.queries import document_languages, read_table
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(feature_bits=12, epochs=2)


def test_scores_match_dense_tf_idf_and_ftrl_reference(spark):
    config = TrainingConfig(ngram_sizes=(1, 2), feature_bits=19, epochs=3)
    docs = documents(
        spark,
        [
            (0, "kalo ka", "a"),
            (1, "lo mi mi", "b"),
            (2, "tu ka", "c"),
            (3, "kaka", "a"),
        ],
    )
    examples = docs.orderBy(F.xxhash64(F.xxhash64("lang", "text"))).collect()
    ngram_counts = [
        Counter([*row.text.replace(" ", ""), *map("".join, pairwise(f" {row.text} "))])
        for row in examples
    ]
    counts = np.array(
        [
            [counter[ngram] for ngram in sum(ngram_counts, Counter())]
            for counter in ngram_counts
        ]
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * (1 + np.log(5 / (1 + (counts > 0).sum(axis=0))))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def predict_proba(vector):
        return np.exp(weights @ vector) / np.exp(weights @ vector).sum()

    weights, z, n = np.zeros((3, 3, counts.shape[1]))
    for row, vector in list(zip(examples, vectors)) * config.epochs:
        gradient = np.outer(
            predict_proba(vector) - np.eye(3)["abc".index(row.lang)], vector
        )
        z += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / config.learning_rate * weights
        )
        n += gradient**2
        scale = (config.damping + np.sqrt(n)) / config.learning_rate + config.l2
        weights = np.where(
            np.abs(z) > config.l1, (np.sign(z) * config.l1 - z) / scale, 0
        )
    scores = dict(
        rows(
            identify_languages(docs, train_language_model(docs, config)),
            "doc_id",
            "score",
        )
    )
    assert [scores[row.doc_id] for row in examples] == pytest.approx(
        [predict_proba(x).max() for x in vectors], abs=1e-5
    )


def test_200_language_model_keeps_feature_count_and_stores_sparse_weights(spark):
    docs = documents(spark, [(n, chr(0x4E00 + n) * 3, f"l{n}") for n in range(200)])
    model = train_language_model(docs, TrainingConfig(epochs=1, l1=0.01))
    assert (
        len(model.idf) == 1 << TrainingConfig().feature_bits
        and len(model.weights.values) < 5000
    )
    assert rows(identify_languages(docs, model), "doc_id", "lang_pred") == rows(
        docs, "doc_id", "lang"
    )


def test_handles_edge_case_rows(spark):
    alphabets = {
        "latin": ("ka", "lo", "mi"),
        "greek": ("κα", "λο", "μι"),
        "han": ("中", "文", "字"),
    }
    entries = [
        (n, random_text(n, 9, syllables), lang)
        for lang, syllables in alphabets.items()
        for n in range(30)
    ] * 2
    entries += [(1, None, "none"), (2, "123", "digits"), (3, "ka lo", None)]
    model = train_language_model(
        with_conflicting_columns(documents(spark, entries)), FAST_TRAINING
    )
    assert model.languages == ("greek", "han", "latin") and len(model.idf) == 4096

    long_text = random_text(1, 20, alphabets["latin"]) + random_text(
        2, 60_000, alphabets["greek"]
    )
    test_entries = [
        (0, None),
        (1, ""),
        (2, "12 ?! 🎵"),
        (3, "KALO\0"),
        (4, long_text),
        (None, "文字"),
        (None, "文字"),
    ]
    predictions = rows(
        identify_languages(
            with_conflicting_columns(documents(spark, test_entries)), model
        )
    )
    assert predictions[:3] == [(n, "und", 0.0) for n in range(3)]
    assert [row[:2] for row in predictions[3:]] == [
        (3, "latin"),
        (4, "greek"),
        (None, "han"),
        (None, "han"),
    ]
    assert all(1 / 3 < score <= 1 for _, _, score in predictions[3:])
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("entries", "expected"), [([], ("und", 0.0)), ([(1, "ka", "only")], ("only", 1.0))]
)
def test_fewer_than_two_languages(spark, entries, expected):
    model = train_language_model(documents(spark, entries), FAST_TRAINING)
    assert rows(identify_languages(documents(spark, ["lo"]), model)) == [(0, *expected)]


def test_strong_l1_penalty_zeroes_weights_and_ties_resolve_to_first_language(spark):
    docs = documents(spark, [(0, "ka", "b"), (1, "lo", "a")])
    model = train_language_model(docs, TrainingConfig(feature_bits=8, epochs=1, l1=5))
    assert not len(model.weights.values) and rows(identify_languages(docs, model)) == [
        (0, "a", 0.5),
        (1, "a", 0.5),
    ]


def test_scores_are_calibrated_for_similar_languages(spread_spark):
    syllables = {
        "north": ("ka", "ka", "lo", "mi", "tu"),
        "south": ("ka", "lo", "lo", "mi", "tu"),
    }
    entries = [
        (n, random_text(n, 6, syllables[lang]), lang)
        for n, lang in enumerate(list(syllables) * 2500)
    ]
    model = train_language_model(documents(spread_spark, entries[:3000]), FAST_TRAINING)
    predictions = identify_languages(
        documents(spread_spark, entries[3000:]), model
    ).collect()
    accuracy = np.mean([row.lang_pred == entries[row.doc_id][2] for row in predictions])
    assert model.temperature != 1 and 0.75 < accuracy < 0.95
    assert np.mean([row.score for row in predictions]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_query_is_accurate_on_holdout_without_data_leakage(spark, sample_dir, tmp_path):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    predictions = sorted(rows(document_languages(spark, sample_dir)))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.97
    )

    is_held_out = F.col("doc_id").isin([row[0] for row in predictions if row[1]])
    overrides = {
        name: F.when(is_held_out, "forged").otherwise(F.col(name))
        for name in ("lang", "text")
    }
    read_table(spark, sample_dir, "documents").withColumns(overrides).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for before, after in zip(
        predictions, sorted(rows(document_languages(spark, str(tmp_path))))
    ):
        assert before[1] or after == pytest.approx(before)
