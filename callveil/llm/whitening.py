"""PCA whitening: centre embeddings, project them onto their principal components, and scale to unit variance.

Fitting takes two passes, one for the mean and one for the scatter matrix. Each task computes partial sums that Spark
then aggregates, so no vectors are shuffled and the driver collects one value per pair of dimensions. Applying the
model takes one more pass, without a shuffle.

A vector is *valid* unless it is null, is empty, or contains a null, infinite or NaN value.
"""

import io
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from callveil.llm.jacobi import EPSILON, principal_axes
from callveil.llm.texts import counts_to_offsets
from callveil.objects import ObjectFolder

_FILE_NAME = "whitening.npz"


@dataclass(frozen=True)
class CompensatedMean:
    """A mean stored as an estimate plus a correction term, to avoid precision loss for vectors far from zero."""

    rough: np.ndarray
    rest: np.ndarray

    def subtract_from(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.rough - self.rest


@dataclass(frozen=True)
class Whitening:
    """A model fitted on `count` vectors. `components` has one unit column per eigenvalue, in descending order."""

    count: int
    centre: CompensatedMean
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def dimensions(self) -> int:
        """The input vector length that the model expects."""
        return len(self.components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.total_variance

    def apply(
        self, df: DataFrame, input_col: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add `output_col` with each vector's projection onto the components, scaled to unit variance.

        All rows and columns are preserved, except that an existing `output_col` is replaced. The result is null for
        vectors that are invalid or whose length does not match the model.
        """
        centre = self.centre
        projection = self.components / np.sqrt(self.eigenvalues)
        schema = StructType(df.drop(output_col).schema.fields[:])
        passthrough_cols = schema.names[:]

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_valid, vectors = _filter_valid_vectors(
                    batch.column(input_col), len(projection)
                )
                coordinates = (centre.subtract_from(vectors) @ projection).ravel()
                offsets = pa.array(
                    counts_to_offsets(is_valid * projection.shape[1]), pa.int32()
                )
                whitened = pa.ListArray.from_arrays(
                    offsets, coordinates, mask=pa.array(~is_valid)
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_cols).columns, whitened],
                    [*passthrough_cols, output_col],
                )

        return df.mapInArrow(whiten, schema.add(output_col, ArrayType(DoubleType())))

    def save(self, folder: ObjectFolder) -> None:
        """Save the model losslessly so that new vectors can be projected into the same space."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **vars(self.centre),
            **{name: value for name, value in vars(self).items() if name != "centre"},
        )
        folder.write(_FILE_NAME, buffer.getvalue())

    @classmethod
    def load(cls, folder: ObjectFolder) -> "Whitening":
        """Load the model most recently saved to `folder`."""
        with folder.open(_FILE_NAME) as file, np.load(io.BytesIO(file.read())) as saved:
            count = int(saved["count"])
            centre = CompensatedMean(saved["rough"], saved["rest"])
            return cls(
                count,
                centre,
                saved["eigenvalues"],
                saved["components"],
                float(saved["total_variance"]),
            )


def fit_whitening(
    df: DataFrame, input_col: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit the top `components` principal components (default: all) using the population covariance of all valid vectors.

    If vector lengths differ, only the most common length is used, with ties going to the longer one. Duplicate rows are
    each counted. Zero-variance directions are dropped, so empty input, a single row or identical vectors yield no
    components. Repeated eigenvalues get an arbitrary orthogonal basis of their eigenspace. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("ask for at least one component")
    count, centre, scatter = compute_scatter_matrix(df, input_col)
    sums_of_squares, axes = principal_axes(scatter)
    eigenvalues = sums_of_squares / max(count, 1)
    total_variance = float(scatter.trace()) / max(count, 1)
    return Whitening(
        count, centre, eigenvalues[:components], axes[:, :components], total_variance
    )


def identity_error(df: DataFrame, input_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 if no vector is valid."""
    count, _, scatter = compute_scatter_matrix(df, input_col)
    return float(np.abs(scatter / max(count, 1) - np.eye(len(scatter))).max(initial=0))


def compute_scatter_matrix(
    df: DataFrame, input_col: str
) -> tuple[int, CompensatedMean, np.ndarray]:
    """Return the count, mean and scatter matrix of the valid vectors of the most common length."""
    vectors = df.select(F.col(input_col).cast("array<double>"))
    count, mean = _count_and_mean(vectors)
    size = len(mean)
    if not count:
        return 0, CompensatedMean(mean, mean), np.zeros((0, 0))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        residual_sum = np.zeros(size)
        for batch in batches:
            centred = _filter_valid_vectors(batch.column(0), size)[1] - mean
            products += centred.T @ centred
            residual_sum += centred.sum(axis=0)
        yield pa.record_batch(
            {"sums": [np.concatenate([residual_sum, products[np.tril_indices(size)]])]}
        )

    partial_sums = vectors.mapInArrow(sum_outer_products, "sums array<double>").select(
        F.posexplode("sums")
    )
    sums = (
        partial_sums.groupBy("pos")
        .agg(F.sum("col"))
        .toArrow()
        .sort_by("pos")
        .column(1)
        .to_numpy()
    )
    if not np.isfinite(sums).all():
        raise OverflowError(
            f"the squares of the entries of {input_col} exceed the range of a double"
        )
    correction = sums[:size] / count
    scatter = np.zeros((size, size))
    scatter[np.tril_indices(size)] = scatter.T[np.tril_indices(size)] = sums[size:]
    scatter -= count * np.outer(correction, correction)
    # Zero out constant dimensions so that rounding error in the mean is not mistaken for variance.
    has_variance = scatter.diagonal() > count * (EPSILON * mean) ** 2
    return (
        count,
        CompensatedMean(mean, correction),
        scatter * np.outer(has_variance, has_variance),
    )


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    def sum_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = Counter(), Counter()
        for batch in batches:
            for size in filter(
                None, pc.list_value_length(batch.column(0)).unique().to_pylist()
            ):
                valid_vectors = _filter_valid_vectors(batch.column(0), size)[1]
                counts[size] += len(valid_vectors)
                sums[size] += valid_vectors.sum(axis=0)
        for size, count in (+counts).items():
            yield pa.record_batch({"size": [size], "n": [count], "sums": [sums[size]]})

    partial_sums = vectors.mapInArrow(
        sum_by_length, "size bigint, n bigint, sums array<double>"
    )
    grouped_sums = partial_sums.select("size", "n", F.posexplode("sums")).groupBy(
        "size", "pos"
    )
    totals = grouped_sums.agg(
        F.sum("n").alias("n"), F.sum("col").alias("total")
    ).groupBy("size", "n")
    totals_by_length = totals.agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("sums")
    )
    most_common = totals_by_length.orderBy(F.desc("n"), F.desc("size")).first()
    return (
        (most_common["n"], np.array(most_common["sums"]) / most_common["n"])
        if most_common
        else (0, np.zeros(0))
    )


def _filter_valid_vectors(
    vectors: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask of the valid vectors of length `size`, and a matrix with those vectors as rows."""
    mask = (pc.list_value_length(vectors).fill_null(0).to_numpy() == size) & (size > 0)
    values = vectors.filter(mask).flatten().cast(pa.float64(), safe=False)
    matrix = values.to_numpy(zero_copy_only=False).reshape(mask.sum(), size)
    is_finite = np.isfinite(matrix).all(axis=1)
    mask[np.flatnonzero(mask)[~is_finite]] = False
    return mask, matrix[is_finite]
