"""PCA whitening of embeddings, using Jacobi-Davidson to find the components without building a covariance matrix.

The solver only needs products of the covariance with a few vectors. Each product is one pass over the materialized
distinct embeddings: a task centres its rows, multiplies, and emits a partial sum of shape (dimensions, vectors).
No (dimensions, dimensions) matrix is ever built, and the driver holds only the search subspace.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import IntegralType

from lawledger.llm.jacobi_davidson import largest_eigenpairs
from lawledger.llm.vectors import to_list_array, to_matrix, filter_finite_vectors
from lawledger.sources.files import StorageFolder
from lawledger.sources.scratch import materialize_with_metrics, scratch_scope

# Components with less than this fraction of the first component's variance are indistinguishable from rounding error.
NEGLIGIBLE_VARIANCE = 1e-11
MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class Centroid:
    """Per-dimension count and sum of the entries in the fitted vectors. Sums are exact for integer embeddings."""

    counts: list[int]
    sums: list[Fraction]

    def remover(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that mean-centres vectors. Missing entries become 0 and extra dimensions are dropped."""
        means = [total / count for total, count in zip(self.sums, self.counts)]
        # Keep the residual from rounding each mean to a double. It matters when the mean is far larger than the spread.
        rounded_means = np.array(means, float)
        residuals = np.array([mean - Fraction(float(mean)) for mean in means], float)

        def subtract_mean(vectors: pa.Array) -> np.ndarray:
            is_present = (
                np.arange(len(means))
                < np.asarray(pc.list_value_length(vectors))[:, None]
            )
            return (
                to_matrix(vectors, len(means)) - rounded_means - residuals
            ) * is_present

        return subtract_mean


@dataclass(frozen=True)
class Whitening:
    """Principal components of `n` distinct vectors, stored as unit-length columns in descending order of variance.

    `total_variance` is the trace of the population covariance (divisor n). `identity_error` is the maximum absolute
    difference between the covariance of the whitened vectors and the identity matrix.
    """

    n: int
    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model losslessly, so later vectors map to the same space. Never overwrites an existing model."""
        model_json = json.dumps(
            asdict(self),
            default=lambda x: x.tolist() if isinstance(x, np.ndarray) else str(x),
        )
        if not StorageFolder(spark, folder).publish(MODEL_FILE, model_json):
            raise FileExistsError(f"{folder} already holds a model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        saved = json.loads(StorageFolder(spark, folder).read_text(MODEL_FILE))
        centroid = Centroid(
            saved["centre"]["counts"], list(map(Fraction, saved["centre"]["sums"]))
        )
        variances = np.array(saved["variances"], float)
        components = np.array(saved["components"], float).reshape(
            len(centroid.sums), len(variances)
        )
        return cls(
            **saved
            | {"centre": centroid, "components": components, "variances": variances}
        )


def fit_whitening(
    embeddings: DataFrame, n_components: int = 16, inner_steps: int = 4, seed: int = 0
) -> Whitening:
    """Fit up to `n_components` principal components to the distinct vectors in `embeddings` (vec_id, embedding).

    Rows with a null vec_id or embedding, or with a null or non-finite entry, are ignored, and vectors are
    deduplicated. Missing dimensions of shorter vectors are imputed with the mean. Zero-variance directions cannot be
    whitened and are dropped, so an empty table or a single vector yields no components. For equal variances, any
    orthonormal basis may be returned. Signs are normalized so each component's largest-magnitude entry is positive.
    """
    with scratch_scope(embeddings.sparkSession):
        vectors_df, metrics = materialize_with_metrics(
            filter_finite_vectors(embeddings).select("embedding").distinct()
        )
        n = metrics["rows"]
        centroid = _compute_centroid(vectors_df)
        n_dims = len(centroid.sums)

        def compute_mean(
            batch_sum_fn: Callable[[np.ndarray], np.ndarray],
        ) -> np.ndarray:
            return _sum_centred_batches(vectors_df, centroid, batch_sum_fn) / n

        def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
            return compute_mean(
                lambda centred: centred.T @ (centred @ vectors)
            ).reshape(vectors.shape)

        variances, components = largest_eigenpairs(
            multiply_by_covariance, n_dims, n_components, inner_steps, seed
        )
        is_significant = variances > NEGLIGIBLE_VARIANCE * variances.max(initial=0)
        variances, components = variances[is_significant], components[:, is_significant]
        if not len(variances):
            return Whitening(n, centroid, components, variances, 0.0, 0.0)
        components = components * np.where(
            components.max(axis=0) >= -components.min(axis=0), 1, -1
        )

        def sum_second_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ components / np.sqrt(variances)
            return np.append(np.square(centred).sum(), whitened.T @ whitened)

        total_variance, *covariance = compute_mean(sum_second_moments)
    identity_error = np.abs(covariance - np.eye(len(variances)).ravel()).max()
    return Whitening(
        n, centroid, components, variances, float(total_variance), float(identity_error)
    )


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Return vec_id, embedding and `whitened`, the centred vector projected onto the components at unit variance.

    Invalid rows are filtered out as in `fit_whitening`, but duplicates are kept. Other columns are dropped.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtract_mean = model.centre.remover()
        for batch in batches:
            whitened = (
                subtract_mean(batch["embedding"])
                @ model.components
                / np.sqrt(model.variances)
            )
            yield batch.append_column("whitened", to_list_array(whitened))

    vectors_df = filter_finite_vectors(embeddings)
    return vectors_df.mapInArrow(
        project,
        f"vec_id bigint, embedding {vectors_df.dtypes[1][1]}, whitened array<double>",
    )


def whitening_drift(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Measure drift as the mean, variance and largest_covariance of the whitened vectors per component (1-based).

    The fitted vectors score 0, 1 and 0, so large deviations mean the model should be refitted. largest_covariance is
    the maximum absolute covariance with any other component. Rows are filtered and deduplicated as in
    `fit_whitening`. If none remain, the result is empty.
    """
    spark, rows = embeddings.sparkSession, []

    def sum_moments(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ model.components / np.sqrt(model.variances)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    with scratch_scope(spark):
        vectors_df, metrics = materialize_with_metrics(
            filter_finite_vectors(embeddings).select("embedding").distinct()
        )
        if metrics["rows"] and (n_components := len(model.variances)):
            moments = (
                _sum_centred_batches(vectors_df, model.centre, sum_moments).reshape(
                    -1, n_components
                )
                / metrics["rows"]
            )
            means = moments[0]
            covariance = moments[1:] - np.outer(moments[0], moments[0])
            max_off_diagonal = np.abs(covariance * (1 - np.eye(n_components))).max(
                axis=0
            )
            rows = list(
                zip(
                    range(1, n_components + 1),
                    means.tolist(),
                    covariance.diagonal().tolist(),
                    max_off_diagonal.tolist(),
                )
            )
    return spark.createDataFrame(
        rows, "component int, mean double, variance double, largest_covariance double"
    )


def _compute_centroid(vectors_df: DataFrame) -> Centroid:
    is_integral = isinstance(
        vectors_df.schema["embedding"].dataType.elementType, IntegralType
    )
    entries = vectors_df.select(posexplode("embedding").alias("dimension", "entry"))
    sum_expr = F.sum(col("entry").cast("decimal(28, 0)" if is_integral else "double"))
    dimension_stats = sorted(
        entries.groupBy("dimension").agg(F.count("*"), sum_expr).collect()
    )
    return Centroid(
        [count for _, count, _ in dimension_stats],
        [Fraction(total) for *_, total in dimension_stats],
    )


def _sum_centred_batches(
    vectors_df: DataFrame,
    centroid: Centroid,
    batch_sum_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the flattened sum of `batch_sum_fn` over all centred batches. Partition sums are combined in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtract_mean = centroid.remover()
        total = np.ravel(
            sum(
                (batch_sum_fn(subtract_mean(batch["embedding"])) for batch in batches),
                start=0.0,
            )
        )
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cell_sums = (
        vectors_df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy()
