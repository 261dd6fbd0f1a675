"""Topic clustering of regulations based on their text."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from lawledger.analysis.training import (
    fit_to_convergence,
    repartition_deterministically,
    extract_version_terms,
)
from lawledger.functions.text import words
from lawledger.history.versions import get_current_laws
from lawledger.operators.concurrency import run_concurrently
from lawledger.sources.scratch import materialize, materialize_with_metrics
from lawledger.sources.tables import open_tables

NUM_HASH_FEATURES = 2**15
KMEANS_RESTARTS = 3
TERMS_PER_TOPIC = 10
# Give terms that occur in every law a small weight, because cosine distance is undefined for a zero vector.
MIN_TERM_WEIGHT = 0.01


def regulation_topics(
    spark: SparkSession, path: str, n_topics: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster laws with k-means on TF-IDF vectors of their current text, and list each cluster's top terms."""
    history = open_tables(spark, path)
    current_laws = get_current_laws(history)
    tokenized_laws = (
        current_laws.join(
            extract_version_terms(current_laws, history, words), "law_version_id"
        )
        .where("size(terms) > 0")
        .selectExpr(
            "law_id",
            "bigint(size(terms)) as n_words",
            "array_distinct(terms) as vocabulary",
        )
    )
    hashing_tf = HashingTF(
        inputCol="vocabulary",
        outputCol="present",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    laws, metrics = materialize_with_metrics(hashing_tf.transform(tokenized_laws))
    assignments = _assign_topics(laws, metrics["rows"], n_topics, seed)
    # Safe to broadcast: the top terms table has at most `n_topics` rows.
    with_topic_terms = assignments.join(
        broadcast(_top_topic_terms(assignments)), "topic"
    )
    return with_topic_terms.select("law_id", "n_words", "topic", "topic_terms")


def _assign_topics(laws: DataFrame, n_laws: int, n_topics: int, seed: int) -> DataFrame:
    if n_laws < 2:
        return laws.withColumn("topic", lit(0))
    idf_weights = (
        IDF(inputCol="present", outputCol="features").fit(laws).idf.toArray()
        + MIN_TERM_WEIGHT
    )
    vectors = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="present", outputCol="features"
    ).transform(laws)
    model = _fit_best_kmeans(
        repartition_deterministically(vectors.select("law_id", "features"), n_laws),
        n_topics,
        seed,
    )
    return materialize(model.transform(vectors).drop("present", "features"))


def _fit_best_kmeans(vectors: DataFrame, n_topics: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts; one run can hit a local optimum that merges two topics."""

    def fit_kmeans(restart: int) -> KMeansModel:
        # With Euclidean distance, sparse vectors tend to collapse into one large cluster and a few singletons.
        kmeans = KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            initMode="random",
            predictionCol="topic",
        )
        return fit_to_convergence(
            kmeans.setSeed(seed * KMEANS_RESTARTS + restart),
            vectors,
            lambda m: m.summary.numIter,
        )

    models = run_concurrently(
        vectors.sparkSession,
        {
            f"start {restart}": partial(fit_kmeans, restart)
            for restart in range(KMEANS_RESTARTS)
        },
    )
    return min(models.values(), key=lambda model: round(model.summary.trainingCost, 3))


def _top_topic_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's top terms in rank order, favoring words frequent in its laws and rare in other topics."""
    counts = (
        assignments.select("topic", explode("vocabulary").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    weight = (
        col("count") / F.sum("count").over(Window.partitionBy("word")) * col("count")
    )
    rank_window = Window.partitionBy("topic").orderBy(desc("weight"), "word")
    return (
        counts.withColumn("weight", weight)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(sort_array(collect_list(struct("rank", "word"))).word.alias("topic_terms"))
    )
