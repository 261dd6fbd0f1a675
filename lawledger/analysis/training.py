"""Shared ML helpers for term extraction, deterministic partitioning and reproducible training."""

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, flatten, transform

from lawledger.history.versions import with_articles
from lawledger.operators.frames import compute_once
from lawledger.sources.tables import Tables

# Training uses up to BASE_TASKS small partitions, and adds more only to limit partition size.
BASE_TASKS = 32
MIN_LAWS_PER_TASK = 4_000
MAX_LAWS_PER_TASK = 200_000

WEIGHT_DIGITS = 5
# Training stops at the convergence tolerance. MLlib also requires an iteration limit; reaching it is an error.
MOST_ITERATIONS = 10_000


def extract_version_terms(
    versions: DataFrame, history: Tables, tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Return law_version_id and `terms`, the tokens that `tokenize` extracts from all of the version's articles.

    A version's articles come from a single page, which bounds the size of each collected list.
    """
    articles = with_articles(versions.select("law_version_id"), history, "content_ar")
    version_texts = articles.groupBy("law_version_id").agg(
        collect_list("content_ar").alias("wordings")
    )
    return compute_once(
        version_texts, terms=flatten(transform("wordings", tokenize))
    ).drop("wordings")


def repartition_deterministically(laws: DataFrame, n_laws: int) -> DataFrame:
    """Repartition and sort by law_id so the layout depends only on the data and seeded training is reproducible."""
    n_partitions = max(
        min(n_laws // MIN_LAWS_PER_TASK + 1, BASE_TASKS), n_laws // MAX_LAWS_PER_TASK
    )
    return laws.repartition(n_partitions, "law_id").sortWithinPartitions("law_id")


def round_weights(weights: ArrayLike) -> list:
    """Round model weights to remove floating-point noise caused by task completion order."""
    return np.round(weights, WEIGHT_DIGITS).tolist()


def fit_to_convergence(
    method: Estimator, rows: DataFrame, get_iterations: Callable[[Model], int]
) -> Model:
    """Fit the estimator until its tolerance is met. `get_iterations` returns a fitted model's iteration count."""
    model = method.fit(rows, {method.maxIter: MOST_ITERATIONS})
    if get_iterations(model) >= MOST_ITERATIONS:
        raise RuntimeError(
            f"{type(method).__name__} has not converged after {MOST_ITERATIONS} iterations"
        )
    return model
