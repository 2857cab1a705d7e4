"""Quality filters with a statistical guarantee on the false rejection rate.

Each rule has a score (higher is worse) and a fixed grid of candidate cutoffs. A labelled holdout set gives an exact
binomial (Clopper-Pearson) upper bound on the false rejection rate for every stratum, rule and cutoff. A weighted
Bonferroni correction makes these bounds hold simultaneously, so any cutoffs may be chosen as long as their bounds sum
to at most the allowed rate. See Angelopoulos et al., "Learn then Test" (2021).
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.llm.documents import document_key, drop_documents
from callveil.llm.texts import IS_WHITE_SPACE, Texts, map_texts
from callveil.scale.joins import attach
from callveil.session import materialize_as_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Candidate cutoffs are 2 ** (step / 4), from 1/128 to 128.
_STEPS_PER_DOUBLING = 4
_STEPS = range(-28, 29)

# UTF-8 byte values included in each count. Bytes from 0xC0 up are lead bytes of non-ASCII characters.
_BYTE_CLASSES = {
    "word_chars": [
        byte
        for byte in range(256)
        if not IS_WHITE_SPACE[byte] and not 0x80 <= byte < 0xC0
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_non_letters": list((string.punctuation + string.digits).encode()),
}
COUNTS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

# Each rule's score is a ratio of two counts: (numerator, denominator).
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
_CUTOFFS = "stratum string, rule string, step int, cutoff double, n_good bigint, n_lost bigint, bound double"


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """With probability `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`.

    The guarantee covers documents that pass the base rules. Subject to that limit, a cutoff is used only if it rejects
    more than `good_document_cost` bad holdout documents for each good one.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    good_document_cost: float = 10.0

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return `key`, `doc_id`, the `COUNTS`, `base_failed`, `failed_rules` and `kept` for each row of `docs`.

    `docs` has `doc_id`, `text` and the column named by `stratum_col`; `labels` has `doc_id` and `quality` (1 for good,
    0 for bad). The base rules reject texts with fewer than 10 words, including null and empty ones, and texts with over
    20% of their words in repeated 5-grams. Texts are never truncated. Null is treated as a separate stratum. A stratum
    with too few labels to certify any cutoff uses only the base rules. Duplicate rows are evaluated individually.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    signals = materialize_as_table(
        compute_quality_signals(docs, stratum_col), "quality-signals"
    )
    evaluated = _with_failed_rules(signals, select_cutoffs(signals, labels, guarantee))
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(
        "key",
        "key.doc_id",
        *COUNTS,
        "base_failed",
        "failed_rules",
        passes_rules.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Drop the rows rejected by `evaluate_quality`, along with any other rows that have the same id and text."""
    return drop_documents(
        docs,
        evaluate_quality(docs, labels, stratum_col, guarantee).where(~F.col("kept")),
    )


def compute_quality_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's `key`, `stratum` (a JSON array), `COUNTS`, `base_failed` and per-rule grid `steps`."""
    keyed_docs = docs.select(
        document_key(), F.to_json(F.array(stratum_col)).alias("stratum"), "text"
    )
    with_counts = map_texts(
        keyed_docs, _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    steps = F.array(
        *(
            _score_to_grid_step(F.try_divide(*count_cols))
            for count_cols in RULES.values()
        )
    )
    return with_counts.withColumns({"base_failed": base_failed, "steps": steps})


def select_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the selected cutoffs, each with its holdout false rejection count and an upper bound on the rate.

    A score equal to a cutoff passes. Each iteration greedily adds, per stratum, the certified cutoff with the highest
    gain on documents not yet rejected, preferring the loosest on ties. Null labels and labels for unknown documents are
    ignored, conflicting labels resolve to good, and duplicate texts count once because they are not independent trials.
    """
    doc_labels = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    passing = signals.where(~F.col("base_failed")).select("key.*", "stratum", "steps")
    trials = passing.join(doc_labels, "doc_id").groupBy(
        "stratum", F.col("text_hash").alias("key"), "steps"
    )
    holdout = materialize_as_table(
        trials.agg(F.max("good").alias("good")), "quality-holdout"
    )
    n_families = max(1, holdout.select("stratum").distinct().count()) * len(RULES)

    def select_next_cutoff(histogram: pd.DataFrame) -> pd.DataFrame:
        return _best_certified_cutoff(
            histogram, guarantee, (1 - guarantee.confidence) / n_families
        )

    cutoffs = None
    evaluated = holdout.withColumns({"failed_rules": F.array(), "spent": F.lit(0.0)})
    for _ in RULES:
        new_cutoffs = materialize_as_table(
            _build_holdout_histogram(evaluated)
            .groupBy("stratum")
            .applyInPandas(select_next_cutoff, _CUTOFFS),
            "quality-cutoffs",
        )
        cutoffs = new_cutoffs if cutoffs is None else cutoffs.union(new_cutoffs)
        if new_cutoffs.isEmpty():
            break
        evaluated = _with_failed_rules(holdout, cutoffs)
    return cutoffs


def nested_upper_bound(false_rejections: int, trials: int, alpha: float) -> float:
    """Return a false rejection rate bound that holds for all of a rule's cutoffs with probability at least 1 - `alpha`.

    Half of `alpha` is split evenly across the grid. The other half is split across the possible false rejection counts,
    weighted towards small ones: cutoffs are nested, so all those with the same count form a single hypothesis.
    """
    return binomial_upper_bound(
        false_rejections,
        trials,
        alpha / 2 / min(len(_STEPS), (false_rejections + 1) * (false_rejections + 2)),
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound for `events` in `trials` at significance level `alpha` (at most 0.5)."""
    if events >= trials:
        return 1.0
    # Skip lower terms, which are too small to affect a double-precision sum.
    counts = np.arange(max(0, events - 12 * math.isqrt(events) - 50), events + 1)
    log_coeffs = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            for k in counts
        ]
    )
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _score_to_grid_step(score: Column) -> Column:
    """Return the lowest grid step whose cutoff the score passes. Zero or undefined scores pass every cutoff."""
    step = F.ceil(F.log2(score) * _STEPS_PER_DOUBLING - 1e-9)
    return F.least(F.greatest(step, F.lit(_STEPS.start)), F.lit(_STEPS.stop)).cast(
        "int"
    )


def _steps_by_rule() -> Column:
    return F.map_from_arrays(F.lit(list(RULES)), "steps")


def _with_failed_rules(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add each row's `failed_rules` and the false rejection budget its stratum has `spent`."""
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.collect_list(F.struct("rule", "step")).alias("cutoffs"),
        F.sum("bound").alias("spent"),
    )
    exceeded = F.filter(
        "cutoffs", lambda cutoff: _steps_by_rule()[cutoff["rule"]] > cutoff["step"]
    )
    failed_rules = F.coalesce(
        F.sort_array(F.array_distinct(exceeded["rule"])), F.array()
    )
    joined = attach(
        df, materialize_as_table(by_stratum, "quality-cutoffs"), "stratum", ["key"]
    )
    return joined.select(
        *df.columns,
        failed_rules.alias("failed_rules"),
        F.zeroifnull("spent").alias("spent"),
    )


def _build_holdout_histogram(evaluated: DataFrame) -> DataFrame:
    """Count holdout documents by rule and step, giving a few hundred rows per stratum regardless of its size."""
    passes_rules = (F.size("failed_rules") == 0).alias("left")
    scores = evaluated.select(
        "stratum",
        "good",
        "spent",
        passes_rules,
        F.explode(_steps_by_rule()).alias("rule", "step"),
    )
    return scores.groupBy("stratum", "rule", "step").agg(
        F.count_if("good").alias("good"),
        F.count_if(F.col("left") & F.col("good")).alias("good_left"),
        F.count_if(F.col("left") & ~F.col("good")).alias("bad_left"),
        F.max("spent").alias("spent"),
    )


def _best_certified_cutoff(
    histogram: pd.DataFrame, guarantee: FalseRejectionGuarantee, alpha: float
) -> pd.DataFrame:
    stratum = histogram["stratum"][0]
    remaining_budget = guarantee.max_false_rejection - histogram["spent"][0]
    n_good = int(histogram["good"].sum()) // len(RULES)
    candidates = []
    for rule_index, rule in enumerate(RULES):
        counts = histogram[histogram["rule"] == rule]
        above_cutoff = counts["step"].to_numpy() > np.array(_STEPS)[:, None]
        for step, (false_rejections, marginal_good, marginal_bad) in zip(
            _STEPS, above_cutoff @ counts[["good", "good_left", "bad_left"]].to_numpy()
        ):
            gain = marginal_bad - guarantee.good_document_cost * marginal_good
            if gain > 0 and false_rejections < remaining_budget * n_good:
                candidates.append(
                    (gain, -rule_index, step, rule, int(false_rejections))
                )
    for _, _, step, rule, false_rejections in sorted(candidates, reverse=True):
        if (
            bound := nested_upper_bound(false_rejections, n_good, alpha)
        ) <= remaining_budget:
            return pd.DataFrame(
                [
                    (
                        stratum,
                        rule,
                        step,
                        2 ** (step / _STEPS_PER_DOUBLING),
                        n_good,
                        false_rejections,
                        bound,
                    )
                ]
            )
    return pd.DataFrame()


def _compute_text_counts(texts: Texts) -> dict:
    bounds = pairwise(texts.offsets.tolist())
    byte_counts = np.stack(
        [np.bincount(texts.data[start:end], minlength=256) for start, end in bounds]
    )
    lines_by_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    text_indices, word_ids = _encode_words(texts)
    equals_next = (word_ids[:-1] == word_ids[1:]) & (
        text_indices[:-1] == text_indices[1:]
    )
    return {
        **{
            name: byte_counts[:, byte_values].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "n_repeat_words": np.bincount(
            text_indices[_in_repeated_window(text_indices, word_ids)],
            minlength=len(texts),
        ),
        "n_stutters": np.bincount(text_indices[:-1][equals_next], minlength=len(texts)),
    }


def _encode_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary-encoded id of every word."""
    in_word = ~IS_WHITE_SPACE.take(texts.data)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[texts.offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = texts.data[in_word]
    words = Texts(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return (
        texts.owners(np.flatnonzero(is_word_start)),
        words.to_arrow().dictionary_encode().indices.to_numpy(),
    )


def _in_repeated_window(text_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    covered = np.zeros(len(word_ids), bool)
    n_windows = len(word_ids) - REPEAT_WINDOW + 1
    if n_windows <= 0:
        return covered
    # Give each window that crosses a text boundary a unique first field so it cannot match another window.
    group_ids = np.where(
        text_indices[:n_windows] == text_indices[-n_windows:],
        text_indices[:n_windows],
        ~np.arange(n_windows),
    )
    fields = np.stack(
        [
            group_ids,
            *(word_ids[offset : offset + n_windows] for offset in range(REPEAT_WINDOW)),
        ],
        1,
        dtype=np.int32,
    )
    windows = pa.Array.from_buffers(
        pa.binary(fields[0].nbytes), n_windows, [None, pa.py_buffer(fields)]
    )
    window_ids = windows.dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    for offset in range(REPEAT_WINDOW):
        covered[offset : offset + n_windows] |= is_repeated
    return covered
