"""Simple baseline predictors that any forest model should outperform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.features import non_finite_to_null
from featureworks.operators.linear import logistic_coefficients
from featureworks.operators.metrics import classification_report, confusion_counts
from featureworks.operators.scaling import Scaler
from featureworks.plans.titles import filter_labelled
from featureworks.schema import NUMERIC_FEATURES
from featureworks.session import cached

HIGH_VOTES_THRESHOLD = 1000
HIGH_WRITERS_THRESHOLD = 6
REG_PARAM = 0.005


def evaluate_rule_baselines(train_df: DataFrame) -> DataFrame:
    """Evaluate three rules on the labelled base rows: many ``votes``, many ``writers`` and ``never`` (always false)."""
    rules = {
        "votes": (
            non_finite_to_null(F.col("num_votes")) >= HIGH_VOTES_THRESHOLD
        ).eqNullSafe(True),
        "writers": F.col("num_writers") >= HIGH_WRITERS_THRESHOLD,
        "never": F.lit(False),
    }
    rule_structs = (
        F.struct(F.lit(name).alias("baseline"), rule.alias("prediction"))
        for name, rule in rules.items()
    )
    predictions = filter_labelled(train_df).select(
        "label", F.inline(F.array(*rule_structs))
    )
    return classification_report(confusion_counts(predictions, "baseline"), "baseline")


def fit_logistic_baseline(train_df: DataFrame, penalty: float = REG_PARAM) -> DataFrame:
    """Fit a logistic regression on the labelled base rows' scaled numeric features and return its coefficients."""
    with cached(train_df.select("label", *NUMERIC_FEATURES)) as numeric_df:
        scaler = Scaler.fit(numeric_df, NUMERIC_FEATURES)
        scaled_columns = {
            stats.feature: f"z_{stats.feature}" for stats in scaler.statistics
        }
        return logistic_coefficients(
            scaler.transform(filter_labelled(numeric_df)), scaled_columns, penalty
        )
