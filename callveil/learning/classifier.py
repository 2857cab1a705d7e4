"""A linear classifier over hashed text features, shared by all training jobs.

Feature hashing replaces a vocabulary. This keeps the model size fixed regardless of data volume, and a saved model
contains no plaintext names or numbers from the calls it was trained on.
"""

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callveil.functions.arrays import evaluate_once
from callveil.session import materialize, run_concurrently
from callveil.sinks.outputs import Outputs

logger = logging.getLogger(__name__)

HELD_OUT_DAYS = 7

# Floating-point sums across partitions vary slightly between runs. Round scores so that ties break consistently.
_SCORE_STEPS = 1e7


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: number of hash buckets, maximum optimizer iterations and L2 penalty."""

    buckets: int
    iterations: int
    penalty: float


@dataclass(frozen=True)
class Classifier:
    """Predicts one of `labels` from the string array column `features`. A single label needs no model."""

    labels: tuple[str, ...]
    model: LogisticRegressionModel | None = None

    @classmethod
    def fit(
        cls, examples: DataFrame, config: TrainingConfig, fallback: str
    ) -> "Classifier":
        """Train on `(features, label)` rows; with no examples, always predict `fallback`.

        Examples are deduplicated and weighted by count, which makes each iteration cheaper on repetitive speech. They
        are materialized as vectors to avoid rehashing the features on every pass.
        """
        example_counts = examples.groupBy("features", "label").count()
        vectorized = materialize(
            _vectorize(example_counts, config.buckets).drop("features")
        )
        labels = tuple(
            sorted(
                vectorized.select("label").distinct().toArrow().column(0).to_pylist()
            )
        )
        if len(labels) < 2:
            return cls(labels or (fallback,))
        indexed = vectorized.withColumn(
            "label", F.array_position(F.lit(list(labels)), F.col("label")) - 1
        )
        estimator = LogisticRegression(
            featuresCol="vector",
            weightCol="count",
            maxIter=config.iterations,
            regParam=config.penalty,
            standardization=False,
        )
        return cls(labels, estimator.fit(indexed))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `predicted` and `scores`, a map from each label to its probability."""
        if self.model is None:
            scored = df.withColumn("scores", F.lit([1.0]))
        else:
            predictions = self.model.transform(_vectorize(df, self.model.numFeatures))
            rounded = F.transform(
                vector_to_array("probability"),
                lambda p: F.rint(p * _SCORE_STEPS) / _SCORE_STEPS,
            )
            scored = predictions.select(
                *df.columns, evaluate_once(rounded).alias("scores")
            )
        labels = F.lit(list(self.labels))
        best_index = F.array_position("scores", F.array_max("scores")).cast("int")
        return scored.select(
            *(name for name in df.columns if name != "features"),
            F.element_at(labels, best_index).alias("predicted"),
            F.map_from_arrays(labels, "scores").alias("scores"),
        )

    def save(self, outputs: Outputs) -> None:
        """Save the model to a new folder under `files/model`, then point `current.json` at it."""
        folder = outputs.files("model")
        weights_dir = f"weights-{uuid.uuid4().hex}" if self.model else None
        if weights_dir:
            self.model.save(f"{folder.root}/{weights_dir}")
        folder.write(
            "current.json",
            json.dumps({"labels": self.labels, "weights": weights_dir}).encode(),
        )

    @classmethod
    def load(cls, outputs: Outputs) -> "Classifier":
        """Load the model most recently saved to `outputs`."""
        folder = outputs.files("model")
        if not folder.exists("current.json"):
            raise FileNotFoundError(f"no model in {folder.root}")
        metadata = json.loads(folder.read("current.json"))
        model = (
            LogisticRegressionModel.load(f"{folder.root}/{metadata['weights']}")
            if metadata["weights"]
            else None
        )
        return cls(tuple(metadata["labels"]), model)


def _vectorize(df: DataFrame, num_buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="features", outputCol="vector", numFeatures=num_buckets, binary=True
    ).transform(df)


def get_label_score(label: str) -> Column:
    """Return a label's probability from `scores`, or 0 for a label not seen in training."""
    return F.coalesce(F.try_element_at("scores", F.lit(label)), F.lit(0.0))


def make_feature(name: str, *parts: Column) -> Column:
    """Build a named feature string. Null parts are encoded as empty strings rather than skipped."""
    return F.concat_ws(
        "|",
        F.lit(name),
        *(F.coalesce(part.cast("string"), F.lit("")) for part in parts),
    )


def is_in_last_week(df: DataFrame) -> Column:
    """Check whether `modified_at` falls in the last week of the data, which is the time-based holdout set."""
    latest = df.agg(F.max("modified_at")).scalar()
    return F.col("modified_at") > latest - F.expr(f"INTERVAL {HELD_OUT_DAYS} DAYS")


def publish_model(classifier: Classifier, metrics: DataFrame, outputs: Outputs) -> None:
    """Save the model and write its single row of held-out metrics to the `quality` table."""
    _, saved_metrics = run_concurrently(
        outputs.spark,
        lambda: classifier.save(outputs),
        lambda: outputs.table("quality").refresh(metrics),
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("Held-out quality: %s", saved_metrics.first().asDict())
