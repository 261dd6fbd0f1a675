"""Approximate aggregates over the history at `path`, using fixed-size sketches that merge without shuffling rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from lawledger.history.versions import current_versions
from lawledger.sources.tables import open_tables

# 2^14 HyperLogLog registers give a standard error below one percent.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Return link counts and approximate distinct counts of laws and article texts per collection month.

    Also includes the approximate cumulative count of distinct article texts.
    """
    history = open_tables(spark, path)
    monthly_sketches = (
        history["article_versions"]
        .selectExpr("law_version_id", "xxhash64(content_hash) as wording")
        .join(history["law_versions"], "law_version_id")
        .groupBy(trunc("collected_at", "month").alias("month_start"))
        .agg(
            count("*").alias("n_links"),
            hll_sketch_agg("law_id", HLL_PRECISION).alias("laws"),
            hll_sketch_agg("wording", HLL_PRECISION).alias("wordings"),
        )
    )
    cumulative_sketch = hll_union_agg("wordings").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_links",
        hll_sketch_estimate("laws").alias("approx_laws"),
        hll_sketch_estimate("wordings").alias("approx_wordings"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_wordings_to_date"),
    )


def effective_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Return the min, median, p90 and max days from publication to effective date, per publication year."""
    history = open_tables(spark, path)
    lags = (
        history["laws"]
        .join(current_versions(history["law_versions"], "effective_date"), "law_id")
        .selectExpr(
            "year(publication_date) as publication_year",
            "datediff(effective_date, publication_date) as lag",
        )
        .where("lag is not null")
    )
    quantiles = percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY)
    return lags.groupBy("publication_year").agg(
        count("*").alias("n_laws"),
        F.min("lag").alias("min_lag"),
        quantiles[0].alias("median_lag"),
        quantiles[1].alias("p90_lag"),
        F.max("lag").alias("max_lag"),
    )
