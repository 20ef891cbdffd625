"""Univariate screening of numeric features against a boolean label, using only each feature's finite values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import cumulative_sums
from featureworks.operators.reshape import unpivot_finite_features, union_by_name
from featureworks.sources.storage import create_small_df


def label_correlation(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute each feature's class means and Pearson correlation with the label (null if either is constant).

    For a binary label, the correlation can be derived from the size, mean and variance of the two classes.
    """
    class_stats = (
        unpivot_finite_features(df, features, [label])
        .groupBy("feature", F.col(label).alias("label"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("var_pop(value) AS variance"),
            # Averaging identical values adds floating-point error that would look like a difference between classes.
            F.expr("if(var_pop(value) = 0, max(value), avg(value)) AS mean"),
        )
    )
    # Null-label placeholder rows keep features with no values in the result without affecting the aggregates.
    placeholders = create_small_df(df.sparkSession, zip(features), "feature string")
    moments = (
        union_by_name([class_stats, placeholders])
        .groupBy("feature")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("max(if(label, mean, NULL)) AS mean_true"),
            F.expr("max(if(NOT label, mean, NULL)) AS mean_false"),
            F.expr("sum(if(label, n, 0)) / sum(n) AS true_share"),
            F.expr("sum(n * variance) / sum(n) AS variance_within"),
        )
    )
    scaled_mean_diff = F.expr(
        "(mean_true - mean_false) * sqrt(true_share * (1 - true_share))"
    )
    correlation = F.try_divide(
        scaled_mean_diff,
        F.sqrt(F.col("variance_within") + scaled_mean_diff * scaled_mean_diff),
    )
    return moments.select(
        "feature", "n_rows", "mean_true", "mean_false", correlation.alias("correlation")
    )


def best_thresholds(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Find the threshold that maximises accuracy for each feature, and compute its exact ROC AUC.

    Direction ``above`` predicts true for values greater than the threshold and ``at_most`` for the others. Ties go
    to the smaller threshold, then to ``above``. Both results are derived from cumulative class counts over the
    distinct values, which avoids comparing rows pairwise.
    """
    counts = (
        unpivot_finite_features(df, features, [label])
        .groupBy("feature", "value")
        .agg(
            F.count_if(label).alias("trues"), F.count_if(~F.col(label)).alias("falses")
        )
    )
    candidates = cumulative_sums(
        counts, ["feature"], "value", ["trues", "falses"]
    ).selectExpr(
        "*",
        "(falses_before + falses) + (trues_total - trues_before - trues) AS correct_above",
        "(trues_before + trues) + (falses_total - falses_before - falses) AS correct_at_most",
    )
    rule = F.struct(
        F.least("correct_above", "correct_at_most").alias("n_wrong"),
        F.col("value").alias("threshold"),
        F.expr("if(correct_above >= correct_at_most, 'above', 'at_most')").alias(
            "direction"
        ),
    )
    best_rules = candidates.groupBy("feature").agg(
        F.expr("sum(trues + falses) AS n_rows"),
        F.min(rule).alias("rule"),
        F.expr(
            "try_divide(sum(trues * (falses_before + falses / 2)), double(sum(trues)) * sum(falses)) AS auc"
        ),
    )
    return best_rules.selectExpr(
        "feature",
        "n_rows",
        "rule.threshold",
        "rule.direction",
        "n_rows - rule.n_wrong AS n_correct",
        "(n_rows - rule.n_wrong) / n_rows AS accuracy",
        "auc",
    )
