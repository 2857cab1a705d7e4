"""Tests for quality counts (against a Python reference) and the false rejection bound. Low-quality text is synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from callveil.llm.quality import (
    RULES,
    FalseRejectionGuarantee,
    binomial_upper_bound,
    drop_low_quality,
    evaluate_quality,
    nested_upper_bound,
    compute_quality_signals,
    select_cutoffs,
)
from callveil.llm.queries import quality_verdicts
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@cache
def plain_bound(lost, trials, level):
    """Compute the upper confidence bound by bisection on the binomial CDF, summed term by term."""
    low, high = 0.0, 1.0
    for _ in range(45):
        rate = (low + high) / 2
        cdf = sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(lost + 1)
        )
        low, high = (rate, high) if cdf > level else (low, rate)
    return high


def reference_cutoffs(holdout, n_strata, guarantee):
    """Greedily select cutoffs for one stratum's (steps, is_good) pairs by exhaustive search until none qualifies."""
    grid = range(-28, 29)
    level = (1 - guarantee.confidence) / (n_strata * len(RULES))
    n_good, remaining, budget = (
        sum(is_good for _, is_good in holdout),
        holdout,
        guarantee.max_false_rejection,
    )
    for _ in RULES:
        candidates = []
        for rule, cutoff in product(range(len(RULES)), grid):
            false_rejections = sum(
                is_good for steps, is_good in holdout if steps[rule] > cutoff
            )
            gain = sum(
                -guarantee.good_document_cost if is_good else 1
                for steps, is_good in remaining
                if steps[rule] > cutoff
            )
            adjusted_level = (
                level
                / 2
                / min(len(grid), (false_rejections + 1) * (false_rejections + 2))
            )
            if (
                gain > 0
                and 2 * false_rejections < n_good
                and (bound := plain_bound(false_rejections, n_good, adjusted_level))
                <= budget
            ):
                candidates.append((-gain, rule, -cutoff, false_rejections, bound))
        if not candidates:
            return
        _, rule, negated_cutoff, false_rejections, bound = min(candidates)
        remaining, budget = [
            trial for trial in remaining if trial[0][rule] <= -negated_cutoff
        ], budget - bound
        yield list(RULES)[
            rule
        ], -negated_cutoff, n_good, false_rejections, pytest.approx(bound)


def text_with_symbols(seed, n_symbols):
    return " ".join(
        word + "#" * (i < n_symbols)
        for i, word in enumerate(random_text(seed, 60).split())
    )


@pytest.mark.parametrize(("events", "trials"), [(0, 1), (0, 300), (7, 90), (400, 1000)])
def test_binomial_upper_bound_is_exact(events, trials):
    rate = binomial_upper_bound(events, trials, 0.001)
    cdf = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert (
        cdf == pytest.approx(0.001) and binomial_upper_bound(trials, trials, 0.001) == 1
    )


def test_nested_bounds_hold_simultaneously_for_all_cutoffs():
    trials = 200
    level = 0.2
    rates = np.geomspace(0.002, 0.6, 57)
    bounds = np.array([nested_upper_bound(k, trials, level) for k in range(trials + 1)])
    false_rejections = (np.random.default_rng(0).random((3000, trials, 1)) < rates).sum(
        axis=1
    )
    assert 0 < (bounds[false_rejections] < rates).any(axis=1).mean() <= level
    assert bounds[0] < binomial_upper_bound(0, trials, level / len(rates))


def test_selects_separate_cutoff_for_each_defect_type(spark):
    repetitive_texts = [
        " ".join(f"{word} {word}" for word in random_text(-n, 20).split())
        for n in range(1, 11)
    ]
    texts = [
        *repetitive_texts,
        *(text_with_symbols(n, 60) for n in range(10)),
        *(random_text(n, 40) for n in range(280)),
    ]
    labels = spark.createDataFrame(
        [(n, int(n >= 20)) for n in range(len(texts)) if n >= 20 or n % 2], LABEL_SCHEMA
    )
    failed_rules = dict(
        evaluate_quality(documents(spark, texts), labels)
        .select("doc_id", "failed_rules")
        .collect()
    )
    assert [failed_rules[n] for n in range(len(texts))] == [["stutter_share"]] * 10 + [
        ["symbols_per_word"]
    ] * 10 + [[]] * 280


@pytest.mark.parametrize(
    "guarantee", [FalseRejectionGuarantee(), FalseRejectionGuarantee(0.2, 0.8, 1)]
)
def test_selected_cutoffs_match_exhaustive_search(spark, guarantee):
    rng = random.Random(8)
    holdouts = {"large": [], "medium": [], "small": []}
    for holdout, size in zip(holdouts.values(), (1100, 450, 30)):
        for _ in range(size):
            is_good, defect_rule = rng.random() < 0.8, rng.randrange(len(RULES))
            steps = [
                round(rng.gauss(-2 if rule == defect_rule and not is_good else -12, 3))
                for rule in range(len(RULES))
            ]
            holdout.append((steps, is_good))
    trials = list(
        enumerate(
            (stratum, *trial)
            for stratum, holdout in holdouts.items()
            for trial in holdout
        )
    )
    signals = spark.createDataFrame(
        [((n, n), stratum, steps, False) for n, (stratum, steps, _) in trials],
        "key struct<doc_id: bigint, text_hash: bigint>, stratum string, steps array<int>, base_failed boolean",
    )
    labels = spark.createDataFrame(
        [(n, int(is_good)) for n, (_, _, is_good) in trials], LABEL_SCHEMA
    )
    expected = [
        (name, *cutoff)
        for name, holdout in holdouts.items()
        for cutoff in reference_cutoffs(holdout, 3, guarantee)
    ]
    actual = rows(
        select_cutoffs(signals, labels, guarantee),
        "stratum",
        "rule",
        "step",
        "n_good",
        "n_lost",
        "bound",
    )
    assert sorted(actual) == sorted(expected) and len(actual) >= 4


def test_counts_match_reference_for_edge_case_rows(spark):
    rng = random.Random(1)
    repeated_phrase = "a b c d e " * 2
    texts = [
        *EDGE_CASE_TEXTS,
        repeated_phrase + random_text(1, 40),
        repeated_phrase + random_text(1, 39),
        "a b c d e",
        "a b c d e",
        random_text(2, 70_000),
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "b ", "é#", "\n", "\r", "\x1c"], k=n))
        for n in range(120)
    ]
    entries = [
        *enumerate(texts),
        (None, random_text(3, 10)),
        (None, random_text(3, 10)),
        (0, random_text(4, 9), None),
    ]
    docs = with_conflicting_columns(documents(spark, entries))
    labels = spark.createDataFrame([(9, None), (None, 1), (-1, 0)], LABEL_SCHEMA)
    expected = sorted(
        ((entry[0], *base_counts(entry[1])) for entry in entries), key=repr
    )
    assert rows(
        evaluate_quality(docs, with_conflicting_columns(labels)), *BASE_COLUMNS, "kept"
    ) == [(*row, not row[-1]) for row in expected]
    filtered_df = drop_low_quality(docs, labels)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        row[:1] for row in expected if not row[-1]
    ]


def test_empty_tables(spark):
    assert drop_low_quality(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    ).isEmpty()


def test_per_stratum_cutoffs_meet_guarantee_on_unseen_documents(spread_spark):
    rng, entries, is_good = random.Random(3), [], []
    for lang, mean_symbols, count in [
        ("plain", 2, 3000),
        (None, 9, 3000),
        ("rare", 2, 60),
    ]:
        for _ in range(count):
            is_good.append(rng.random() < 0.7)
            n_symbols = (
                rng.expovariate(1 / mean_symbols)
                if is_good[-1]
                else mean_symbols * rng.uniform(2, 7)
            )
            entries.append(
                (len(entries), text_with_symbols(len(entries), n_symbols), lang)
            )
    docs = documents(spread_spark, entries)
    labels = spread_spark.createDataFrame(
        [(n, int(is_good[n])) for n in range(0, len(entries), 2)], LABEL_SCHEMA
    )
    # With no penalty for rejecting a good document, only the guarantee constrains the cutoffs.
    guarantee = FalseRejectionGuarantee(max_false_rejection=0.06, good_document_cost=0)

    cutoffs = select_cutoffs(compute_quality_signals(docs), labels, guarantee)
    bound_by_stratum = dict(cutoffs.groupBy("stratum").agg(F.sum("bound")).collect())
    assert (
        bound_by_stratum.keys() == {'["plain"]', "[null]"}
        and max(bound_by_stratum.values()) <= 0.06
    )
    is_kept = dict(
        evaluate_quality(docs, labels, guarantee=guarantee)
        .select("doc_id", "kept")
        .collect()
    )

    def get_rejection_rate(lang, label):
        kept_flags = [
            is_kept[n]
            for n, _, doc_lang in entries[1::2]
            if doc_lang == lang and is_good[n] == label
        ]
        return 1 - sum(kept_flags) / len(kept_flags)

    for lang in ("plain", None):
        assert (
            0 < get_rejection_rate(lang, True) <= 0.06
            and get_rejection_rate(lang, False) > 0.5
        )
    assert get_rejection_rate("rare", False) == 0


def test_duplicate_labelled_texts_count_as_one_trial(spark):
    entries = [random_text(1, 60)] * 2000 + [
        text_with_symbols(n, 60) for n in range(20)
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 2000)) for n in range(len(entries))], LABEL_SCHEMA
    )
    assert select_cutoffs(
        compute_quality_signals(documents(spark, entries)), labels
    ).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    actual = sorted(rows(quality_verdicts(spark, sample_dir), *BASE_COLUMNS, "kept"))
    docs = read_sample_rows(sample_dir, "documents")
    assert [row[:-1] for row in actual] == sorted(
        (doc["doc_id"], *base_counts(doc["text"])) for doc in docs
    )
    good_ids = {
        label["doc_id"]
        for label in read_sample_rows(sample_dir, "labels")
        if label["quality"]
    }
    assert all(
        is_kept != failed
        for doc_id, *_, failed, is_kept in actual
        if failed or doc_id in good_ids
    )
