"""A quality classifier built from a small set of interpretable rules over text statistics.

The model is fitted on a bounded sample of labelled documents and compiled into a single column expression. Scoring
a corpus is therefore a map stage with no Python UDFs that computes only the statistics the rules reference.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    exp,
    lit,
    when,
    xxhash64,
)

from lawledger.functions.expressions import let
from lawledger.llm.frames import repartition_if_small, select_texts
from lawledger.llm.rule_fitting import Rule, generate_candidate_rules, fit_rule_weights
from lawledger.llm.text_statistics import STATISTICS, compute_text_statistics


@dataclass(frozen=True)
class QualityModel:
    """Rule ensemble in which the log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null text is scored as empty text."""

        def compute_margin(statistics: Column) -> Column:
            terms = [
                when(
                    reduce(and_, (condition.test(statistics) for condition in rule)),
                    weight,
                ).otherwise(0.0)
                for rule, weight in self.weights.items()
            ]
            return aggregate(
                array(*terms), lit(self.intercept), lambda acc, term: acc + term
            )

        statistic_names = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )
        return 1 / (
            1
            + exp(
                -(
                    let(compute_text_statistics(text, statistic_names), compute_margin)
                    if statistic_names
                    else lit(self.intercept)
                )
            )
        )

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on at most `max_examples` labelled documents, sampled by a hash of doc_id.

    `labels` has the columns doc_id and label. Labels other than 0 and 1, conflicting labels and labels with no
    matching document are ignored, and duplicate doc_ids count once. With only one class, the model has no rules
    and always predicts that class; with no training examples, it scores 0.5.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    sampled_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
        .join(
            select_texts(documents).select("doc_id").distinct().hint("merge"),
            "doc_id",
            "left_semi",
        )
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_examples)
    )
    examples = (
        repartition_if_small(select_texts(documents))
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "label", compute_text_statistics(col("text")).alias("statistics")
        )
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    targets = examples["label"].to_numpy()
    rules = (
        generate_candidate_rules(features, targets, n_trees, depth, seed)
        if len(set(targets)) == 2
        else []
    )
    return QualityModel(*fit_rule_weights(rules, features, targets, penalty))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id and score per row, including duplicates. Other columns are ignored; empty input stays empty."""
    return repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, with all columns unchanged."""
    return documents.where(model.score(col("text")) >= min_score)
