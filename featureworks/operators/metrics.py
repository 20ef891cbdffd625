"""Classification metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCORES = ("precision_score", "recall_score", "f1_score")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((F.col("label") == F.col("prediction")).cast("double"))


def confusion_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per ``label`` and ``prediction``. All metrics can be derived from this small confusion matrix."""
    return df.groupBy(*group_cols, "label", "prediction").count()


def classification_report(confusion_matrix: DataFrame, model_col: str) -> DataFrame:
    """Compute support, precision, recall, F1 and accuracy from the confusion counts of each model in ``model_col``.

    ``report_row`` is a class found among the labels or predictions, ``macro`` for the unweighted mean over classes,
    or ``weighted`` for the mean weighted by support. 0/0 is treated as 0.
    """
    # Each confusion matrix cell counts once for its actual class and once for its predicted class.
    contributions = confusion_matrix.repartition(model_col).selectExpr(
        model_col,
        "stack(2, string(label), count, 0L, if(label = prediction, count, 0L), string(prediction), 0L, count, 0L)"
        " AS (report_row, support, guessed, correct)",
    )
    counts = contributions.groupBy(model_col, "report_row").agg(
        *(F.sum(c).alias(c) for c in ("support", "guessed", "correct"))
    )
    model_window = Window.partitionBy(model_col)
    class_metrics = counts.withColumns(
        {
            "precision_score": F.expr("coalesce(try_divide(correct, guessed), 0d)"),
            "recall_score": F.expr("coalesce(try_divide(correct, support), 0d)"),
            "f1_score": F.expr("2 * correct / (support + guessed)"),
            "accuracy": F.sum("correct").over(model_window)
            / F.sum("support").over(model_window),
        }
    )
    # A per-class row is a mean over one class, so per-class, macro and weighted rows share one aggregation.
    weighted_metrics = class_metrics.selectExpr(
        "* EXCEPT (report_row)",
        "stack(3, report_row, 1L, 'macro', 1L, 'weighted', support) AS (report_row, weight)",
    )
    return weighted_metrics.groupBy(model_col, "report_row").agg(
        F.sum("support").alias("support"),
        *(
            F.expr(f"sum({score} * weight) / sum(weight) AS {score}")
            for score in _SCORES
        ),
        F.max("accuracy").alias("accuracy"),
    )
