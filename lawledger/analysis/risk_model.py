"""Predict which regulations are likely to be amended from their change history."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, exp, expr, lit

from lawledger.analysis.training import (
    fit_to_convergence,
    repartition_deterministically,
    round_weights,
)
from lawledger.history.versions import for_each_date, with_change_flag
from lawledger.sources.scratch import materialize_with_metrics
from lawledger.sources.tables import Tables, open_tables

FEATURES = (
    "log1p(past_versions)",
    "log1p(past_changes)",
    "(past_changes + 0.5D) / (past_versions + 1)",
    "log1p(days_known)",
    "log1p(days_quiet)",
)


def amendment_risk_model(
    spark: SparkSession,
    path: str,
    cutoff: date = date(2026, 6, 30),
    horizon_days: int = 92,
) -> DataFrame:
    """Return each regulation's probability of an article change within the horizon, with the actual outcome.

    A logistic regression is trained on features as of one horizon before the cutoff, so its labels are known by
    the cutoff. Data collected after the cutoff never leaks into a score.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    is_training = col("as_of") == training_cutoff
    features_df, metrics = materialize_with_metrics(
        _build_change_features(
            open_tables(spark, path), [training_cutoff, cutoff], horizon_days
        ),
        laws=count_if(is_training),
        changed=count_if(is_training & col("changed_next")),
    )
    risk = _fit_risk_model(
        features_df.where(is_training), metrics["laws"], metrics["changed"]
    )
    return features_df.where(~is_training).select(
        "law_id", "past_versions", "past_changes", "changed_next", risk.alias("risk")
    )


def _build_change_features(
    history: Tables, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per law and as-of date, labeled by whether it changed within the next horizon."""
    return (
        for_each_date(
            with_change_flag(history["law_versions"], history["article_versions"]),
            as_of_dates,
        )
        .withColumn("age", datediff("as_of", "collected_at"))
        .groupBy("law_id", "as_of")
        .agg(
            expr("count_if(age >= 0) as past_versions"),
            expr("count_if(age >= 0 and has_change) as past_changes"),
            expr("max(age) as days_known"),
            expr("min(age) filter (where age >= 0) as days_quiet"),
            F.max(col("has_change") & col("age").between(-horizon_days, -1)).alias(
                "changed_next"
            ),
        )
        .where("past_versions > 0")
        .join(history["laws"], "law_id", "left_semi")
    )


def _fit_risk_model(train_df: DataFrame, n_laws: int, n_changed: int) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if the training data has fewer than two classes.
    """
    if n_changed in (0, n_laws):
        return lit((n_changed + 1) / (n_laws + 2))
    features = [expr(feature) for feature in FEATURES]
    examples = repartition_deterministically(train_df, n_laws).select(
        array_to_vector(array(*features)).alias("features"),
        expr("double(changed_next) as label"),
    )
    model = fit_to_convergence(
        LogisticRegression(regParam=0.05), examples, lambda m: m.summary.totalIterations
    )
    intercept, *weights = round_weights(
        [model.intercept, *model.coefficients.toArray()]
    )
    return 1 / (
        1
        + exp(
            -sum(
                (feature * weight for feature, weight in zip(features, weights)),
                intercept,
            )
        )
    )
