"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) under L1 and L2 penalties (McMahan et al., "Ad Click
Prediction: a View from the Trenches", KDD 2013). Shards are trained in parallel, and their updates are averaged after
each epoch. Scores are calibrated by temperature scaling on a holdout set (Guo et al., "On Calibration of Modern Neural
Networks", ICML 2017).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callveil.llm.texts import (
    SPACE,
    Texts,
    map_texts,
    cache_per_worker,
    iter_text_chunks,
    window_hashes,
)
from callveil.scale.joins import attach
from callveil.scale.running import Ordering
from callveil.session import materialize, materialize_as_table

UNDETERMINED = "und"

# Training broadcasts eight bytes per language and observed feature. This limit allows 512 languages at 17 bits.
MAX_STATE_BYTES = 1 << 29

_LETTER = r"\p{L}"
_LETTERS_AND_MARKS = "LM"
_EXAMPLES_PER_SHARD = 800
_CALIBRATION_ONE_IN = 5
_TEMPERATURES = 2 ** np.linspace(-4, 4, 129)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. N-grams are hashed to `2 ** feature_bits` features, regardless of the language count.

    The weights are fitted on at most `examples_per_language` distinct, untruncated texts per language, sampled by hash;
    a fifth of them is held out for temperature scaling. Document frequencies are computed from all labelled texts.
    """

    examples_per_language: int = 1000
    ngram_sizes: tuple[int, ...] = (1, 2, 3, 4)
    feature_bits: int = 17
    epochs: int = 4
    learning_rate: float = 1.0
    damping: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def __post_init__(self):
        if not (
            1 <= self.feature_bits <= 19
            and min(self.examples_per_language, self.epochs, *self.ngram_sizes) >= 1
        ):
            raise ValueError(
                "feature_bits must lie between 1 and 19, and the counts and n-gram sizes be positive"
            )


@dataclass(frozen=True)
class _SparseRows:
    """A sparse matrix in CSR format: row `i` holds the entries in the slice `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dense_rows(self, width: int) -> Iterator[np.ndarray]:
        for start, stop in pairwise(self.offsets):
            row = np.zeros(width, self.values.dtype)
            row[self.features[start:stop]] = self.values[start:stop]
            yield row

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(
            entries, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier, with one sparse row of `weights` for each of its `languages`."""

    languages: tuple[str, ...]
    training: TrainingConfig
    idf: np.ndarray
    weights: _SparseRows
    temperature: float = 1.0

    def vectors(self, texts: Texts) -> _SparseRows:
        """Return L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequencies."""
        counts = _count_ngrams(texts, self.training)
        values = (1 + np.log(counts.values)) * self.idf.take(counts.features)
        norms = np.sqrt(counts.row_sums(values * values)).astype(np.float32)
        return replace(
            counts, values=values / np.repeat(norms, np.diff(counts.offsets))
        )

    def logits(self, texts: Texts) -> np.ndarray:
        """Return the logits before temperature scaling, with one row per text and one column per language."""
        vectors = self.vectors(texts)
        rows = self.weights.dense_rows(len(self.idf))
        return np.stack(
            [
                vectors.row_sums(row.take(vectors.features) * vectors.values)
                for row in rows
            ],
            axis=1,
        )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    Rows with a null language, a null text or a text without letters are skipped. Duplicate texts each count towards
    the document frequencies but form a single training example. With no examples, the model has no languages. Other
    columns are ignored, whatever their names. Raises `ValueError` if the optimizer state exceeds `MAX_STATE_BYTES`.
    """
    docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select("lang", "text")
    languages, sample = _draw_sample(docs, config.examples_per_language)
    doc_freqs, num_docs = _document_frequencies(docs, config)
    vocab = np.flatnonzero(doc_freqs)
    idf = (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)
    if 8 * len(languages) * len(vocab) > MAX_STATE_BYTES:
        raise ValueError(
            f"{len(languages)} languages and {len(vocab)} features are too many; lower feature_bits"
        )
    model = LanguageModel(
        languages,
        config,
        idf,
        _to_sparse_weights(np.zeros((len(languages), 0), np.float32), vocab),
    )
    if len(languages) < 2:
        return model
    model = _fit_weights(sample.filter(~F.col("aside")), model, vocab)
    return replace(model, temperature=_fit_temperature(sample.filter("aside"), model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language `lang_pred` and its probability `score` for each (`doc_id`, `text`) row.

    Texts are never truncated. A text that is null or has no letters gets `und` with score 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows each get a prediction.
    Other columns are ignored, whatever their names, and empty input returns no rows.
    """
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    texts = docs.select(
        "doc_id", F.when(F.col("text").rlike(_LETTER), F.col("text")).alias("text")
    )
    return map_texts(
        texts,
        lambda chunk: _predict(chunk, get_model()),
        "lang_pred string, score double",
    )


def _predict(texts: Texts, model: LanguageModel) -> dict:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    probs = np.exp(_log_softmax(model.logits(texts) / model.temperature))
    non_empty = texts.lengths > 0
    predictions = np.array(model.languages, object)[probs.argmax(axis=1)]
    return {
        "lang_pred": np.where(non_empty, predictions, UNDETERMINED),
        "score": probs.max(axis=1) * non_empty,
    }


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _count_ngrams(texts: Texts, config: TrainingConfig) -> _SparseRows:
    """Count the occurrences of each hashed n-gram in each text. Spaces mark word boundaries."""
    normalized, _ = texts.fold(_LETTERS_AND_MARKS)
    bits, keys = config.feature_bits, []
    row_keys = np.arange(len(normalized) + 1, dtype=np.uint32) << bits
    row_ids = np.repeat(row_keys[:-1], normalized.lengths)
    for size in config.ngram_sizes:
        features = (
            window_hashes(normalized.data, size) >> np.uint64(64 - bits)
        ).astype(np.uint32)
        is_valid = (
            row_ids[: len(features)] == row_ids[size - 1 :]
            if size > 1
            else normalized.data != SPACE
        )
        keys.append((features | row_ids[: len(features)]).compress(is_valid))
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(
        np.concatenate([[len(sorted_keys) > 0], sorted_keys[1:] != sorted_keys[:-1]])
    )
    unique_keys = sorted_keys[run_starts]
    counts = np.diff(run_starts, append=len(sorted_keys))
    features = (unique_keys & (1 << bits) - 1).astype(np.intp)
    return _SparseRows(
        np.searchsorted(unique_keys, row_keys), features, counts.astype(np.float32)
    )


def _document_frequencies(
    docs: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Return each feature's document frequency and the row count, which is accumulated in an extra final slot."""
    num_slots = (1 << config.feature_bits) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_slots, np.int64)
        for _, texts in iter_text_chunks(batches):
            totals += np.bincount(
                _count_ngrams(texts, config).features, minlength=num_slots
            )
            totals[-1] += len(texts)
        yield _entries(totals)

    frequencies = _sum_arrays(docs.select("text"), count_partition, (num_slots,))
    return frequencies[:-1], frequencies[-1]


def _sum_arrays(
    df: DataFrame, partition_fn: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the sparse `(place, value)` entries from `partition_fn` on the cluster, and collect an array of `shape`."""
    entries = df.mapInArrow(partition_fn, "place bigint, value double")
    indices, values = entries.groupBy("place").agg(F.sum("value")).toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), math.prod(shape)).reshape(
        shape
    )


def _entries(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "place": np.flatnonzero(values),
            "value": values[values != 0].astype(np.float64),
        }
    )


def _draw_sample(
    docs: DataFrame, max_per_language: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the sorted languages and the lowest-hash texts of each, with integer labels. Only hashes are ranked."""
    hashed = docs.withColumn("draw", F.xxhash64("lang", "text"))
    order = Ordering("lang", ["draw"])
    ranked = order.sum_before(
        order.arrange(hashed.select("lang", "draw").distinct()), F.lit(1), "place"
    )
    sampled = materialize(
        ranked.filter(F.col("place") < max_per_language).select("lang", "draw", "place")
    )
    languages = tuple(
        sorted(sampled.filter(F.col("place") == 0).toArrow().column("lang").to_pylist())
    )
    label = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    examples = attach(
        hashed, sampled.drop("lang"), "draw", ["text"], "inner"
    ).distinct()
    is_holdout = (F.col("place") + 1) % _CALIBRATION_ONE_IN == 0
    columns = [
        F.xxhash64("draw").alias("turn"),
        label.alias("label"),
        is_holdout.alias("aside"),
        "text",
    ]
    return languages, materialize_as_table(examples.select(*columns), "language-sample")


def _fit_weights(
    examples: DataFrame, model: LanguageModel, vocab: np.ndarray
) -> LanguageModel:
    """Fit the weights with FTRL, averaging the shard updates after each epoch.

    The optimizer state only has columns for the observed features in `vocab`, since all other weights stay zero.
    """
    num_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)
    shard_id = F.pmod("turn", F.lit(num_shards)).cast("int")
    sharded = materialize(
        examples.repartitionById(num_shards, shard_id).sortWithinPartitions("turn")
    )
    state = np.zeros((2, len(model.languages), len(vocab)), np.float32)
    for _ in range(model.training.epochs):
        get_epoch_inputs = cache_per_worker(
            examples.sparkSession, partial(tuple, (model, vocab, state))
        )
        total_delta = _sum_arrays(
            sharded, partial(_train_shard, start=get_epoch_inputs), state.shape
        )
        state = state + (total_delta / num_shards).astype(np.float32)
    return replace(
        model,
        weights=_to_sparse_weights(
            _compute_ftrl_weights(*state, model.training), vocab
        ),
    )


def _to_sparse_weights(weights: np.ndarray, features: np.ndarray) -> _SparseRows:
    rows, columns = np.nonzero(weights)
    return _SparseRows(
        np.searchsorted(rows, np.arange(len(weights) + 1)),
        features[columns],
        weights[rows, columns],
    )


def _compute_ftrl_weights(
    linear: np.ndarray, sum_sq: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights from the linear and squared-gradient accumulators.

    Both penalties apply, and a weight is zero wherever `abs(linear)` does not exceed the L1 penalty.
    """
    quadratic = (config.damping + np.sqrt(sum_sq)) / config.learning_rate + config.l2
    return -np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0) / quadratic


def _train_shard(
    batches: Iterator[pa.RecordBatch], start: Callable[[], tuple]
) -> Iterator[pa.RecordBatch]:
    """Run one pass of FTRL-Proximal over a shard and yield the optimizer state delta."""
    model, vocab, initial_state = start()
    linear, sum_sq = state = initial_state.copy()
    for chunk, texts in iter_text_chunks(batches):
        vectors = model.vectors(texts)
        for label, begin, end in zip(
            chunk.column("label").to_pylist(), vectors.offsets, vectors.offsets[1:]
        ):
            features = np.searchsorted(vocab, vectors.features[begin:end])
            values = vectors.values[begin:end]
            old_sq = sum_sq[:, features]
            weights = _compute_ftrl_weights(linear[:, features], old_sq, model.training)
            errors = np.exp(_log_softmax(weights @ values))
            errors[label] -= 1
            grad = np.outer(errors, values)
            sum_sq[:, features] = new_sq = old_sq + grad * grad
            linear[:, features] += (
                grad
                - (np.sqrt(new_sq) - np.sqrt(old_sq))
                / model.training.learning_rate
                * weights
            )
    yield _entries(state - initial_state)


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss on the holdout set, or 1 if the set is empty.

    As in Platt scaling, the labels are smoothed with a pseudocount of one. Otherwise a perfectly classified sample
    would drive the temperature to zero.
    """
    if not (count := holdout.count()):
        return 1.0
    get_model = cache_per_worker(holdout.sparkSession, lambda: model)
    smoothing = 1 / (count + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            logits = get_model().logits(texts)
            is_label = chunk.column("label").to_numpy()[:, None] == np.arange(
                logits.shape[1]
            )
            targets = np.where(
                is_label, 1 - smoothing, smoothing / (logits.shape[1] - 1)
            )
            yield _entries(
                np.array(
                    [
                        -(targets * _log_softmax(logits / temp)).sum()
                        for temp in _TEMPERATURES
                    ]
                )
            )

    return float(
        _TEMPERATURES[
            _sum_arrays(holdout, compute_losses, _TEMPERATURES.shape).argmin()
        ]
    )
