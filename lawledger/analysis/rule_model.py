"""A classifier that cross-checks effective-date rules, trained on the stored diagnoses of older laws."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    transform,
    when,
    xxhash64,
)

from lawledger.analysis.training import extract_version_terms
from lawledger.functions.expressions import typed_literal, let
from lawledger.functions.text import words
from lawledger.history.versions import current_versions, with_diagnosis
from lawledger.operators.frames import compute_once
from lawledger.sources.scratch import materialize, materialize_with_metrics
from lawledger.sources.tables import open_tables

NO_RULE = "NONE"
# Weights are stored as integer multiples of this unit, so their sums do not depend on task completion order.
WEIGHT_UNIT = 1e-7


def effective_rule_model(
    spark: SparkSession, path: str, predict_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the rule of each law first collected on or after `predict_from`, using only its current text.

    A Bernoulli naive Bayes model is trained on all hashed word bigrams of the laws collected before that date. The fit
    is closed-form and the weights are a DataFrame joined to the laws, so there is no limit on model size.
    """
    history = open_tables(spark, path)
    current_laws = current_versions(history["law_versions"]).join(
        history["laws"], "law_id"
    )
    label = when(
        isnotnull("diagnosis"), coalesce("diagnosis.detected_rule", lit(NO_RULE))
    )
    laws = materialize(
        with_diagnosis(current_laws, history)
        .join(
            extract_version_terms(current_laws, history, _word_bigrams),
            "law_version_id",
            "left",
        )
        .select(
            "law_id",
            (col("collected_at") >= predict_from).alias("is_predicted"),
            label.alias("stored_rule"),
            expr("coalesce(array_distinct(terms), array()) as pairs"),
        )
    )
    predictions = _fit_and_predict(
        laws.where("not is_predicted and stored_rule is not null"),
        laws.where("is_predicted"),
    )
    return predictions.select("law_id", "stored_rule", "predicted_rule", "confidence")


def _fit_and_predict(train_df: DataFrame, laws: DataFrame) -> DataFrame:
    class_stats = sorted(
        train_df.groupBy("stored_rule")
        .agg(count("*"), F.sum(F.size("pairs")))
        .collect()
    )
    if not class_stats:
        return laws.withColumns(
            {"predicted_rule": lit(NO_RULE), "confidence": lit(0.0)}
        )
    rules, class_sizes, bigram_counts = zip(*class_stats)
    weights, absent_weight_sums = materialize_with_metrics(
        _fit_bigram_weights(
            train_df, rules, class_sizes, penalty=math.log1p(sum(bigram_counts))
        ),
        **{
            f"absent_{i}": coalesce(F.sum(f"absent_{i}"), lit(0))
            for i in range(len(rules))
        },
    )
    evidence = (
        laws.select("law_id", explode("pairs").alias("pair"))
        .join(weights, "pair")
        .groupBy("law_id")
        .agg(
            *(
                expr(f"sum(present_{i} - absent_{i}) as evidence_{i}")
                for i in range(len(rules))
            )
        )
    )
    log_odds = (
        math.log(size)
        + (coalesce(f"evidence_{i}", lit(0)) + absent_weight_sums[f"absent_{i}"])
        * WEIGHT_UNIT
        for i, size in enumerate(class_sizes)
    )
    scores = col("scores")
    odds = transform(scores, lambda score: exp(score - array_max(scores)))
    best_index = array_position(scores, array_max(scores)).cast("int")
    return compute_once(
        laws.join(evidence, "law_id", "left"), scores=array(*log_odds)
    ).withColumns(
        {
            "predicted_rule": element_at(
                typed_literal(list(rules), "array<string>"), best_index
            ),
            "confidence": 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x),
        }
    )


def _fit_bigram_weights(
    train_df: DataFrame,
    rules: tuple[str, ...],
    class_sizes: tuple[int, ...],
    penalty: float,
) -> DataFrame:
    """Compute how much each bigram's presence and absence contribute to the log odds of each rule i.

    Most bigrams are uninformative, so each bigram's weights are shrunk by the probability that it is informative.
    That probability is high only if conditioning its rate on the rule improves the log likelihood by more than
    `penalty`.
    """
    counts = (
        train_df.select("stored_rule", explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(
            (count("*") / (sum(class_sizes) + 1)).alias("overall"),
            *(
                count_if(col("stored_rule") == rule).alias(f"n_{i}")
                for i, rule in enumerate(rules)
            ),
        )
    )
    log_ratios = {}
    for i, size in enumerate(class_sizes):
        rate = f"(n_{i} + overall) / {size + 1}"
        log_ratios[f"present_{i}"] = expr(f"ln({rate} / overall)")
        log_ratios[f"absent_{i}"] = expr(f"ln((1 - {rate}) / (1 - overall))")
    gain = " + ".join(
        f"n_{i} * present_{i} + ({size} - n_{i}) * absent_{i}"
        for i, size in enumerate(class_sizes)
    )
    scored_bigrams = counts.withColumns(log_ratios).withColumn(
        "matters", 1 / (1 + exp(penalty - expr(gain)))
    )
    return scored_bigrams.selectExpr(
        "pair",
        *(
            f"bigint(rint(matters * {name} / {WEIGHT_UNIT})) as {name}"
            for name in log_ratios
        ),
    )


def _word_bigrams(text: Column) -> Column:
    def hash_bigrams(tokens: Column) -> Column:
        return array_compact(
            transform(
                tokens, lambda word, i: when(i > 0, xxhash64(get(tokens, i - 1), word))
            )
        )

    return let(words(text), hash_bigrams)
