"""Limit the size of the Arrow batches of text that Spark sends to Python workers."""

from pyspark.sql import DataFrame

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return `df` unchanged.

    An executor holds several off-heap copies of each task's batch, and Spark's default is 64 MB.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)
    return df
