"""Materialize intermediate tables in the shared directory set by `spark.checkpoint.dir`.

A materialized table truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lawledger.sources.files import StorageFolder

# Codec for all table writes. With Snappy, Spark's default, hex digits and Arabic text are nearly twice as large.
COMPRESSION = "zstd"

_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a folder in the scratch space that does not exist yet."""
    scope = _scope.get()
    return (
        f"{scope[1] if scope else _get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block on exit. Intended for multi-step jobs.

    The tables are bound to `spark` even if they are created from a micro-batch, whose own session may have
    adaptive query execution disabled.
    """
    with StorageFolder(spark, _get_shared_root(spark)).temporary("scope-") as folder:
        token = _scope.set((spark, folder.uri))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch Parquet files and return a DataFrame that reads them back."""
    scope = _scope.get()
    spark = scope[0] if scope else rows.sparkSession
    path = new_folder(spark, "table")
    rows.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows, collecting a row count named `rows` and any additional metrics in the same pass."""
    rows, observation = observed(rows, **metrics)
    return materialize(rows), observation.get


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects a row count named `rows` and any additional metrics on the next action."""
    observation = Observation()
    metric_cols = (
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    )
    return rows.observe(observation, *metric_cols), observation


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lawledger-"))
    return sc.getCheckpointDir()
