"""Evaluate a saved model on new deliveries of labelled titles."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.operators.forest import predict
from featureworks.operators.joins import find_hot_keys, lookup_join
from featureworks.operators.metrics import classification_report, confusion_counts
from featureworks.plans.base_features import read_base_table
from featureworks.plans.preprocess import preprocess
from featureworks.plans.reports import report_findings, report_summary
from featureworks.plans.scoring import load_model
from featureworks.plans.titles import filter_labelled, report_unlabelled
from featureworks.sources.storage import materialize


def evaluate_delivery(
    model_path: str, raw: str, known_titles: DataFrame, output: str
) -> DataFrame:
    """Preprocess ``raw`` into ``output`` and return the saved model's metrics on its labelled training rows.

    Unlabelled rows are reported and excluded, as are rows whose title id is in ``known_titles``, since the model may
    have been trained on them. Neither the model nor its preprocessing stages are refitted.
    """
    spark = known_titles.sparkSession
    model = load_model(spark, model_path)
    preprocess(spark, raw, output)
    delivery = read_base_table(spark, output, "train")
    report_unlabelled(delivery, output)
    known_ids = (
        known_titles.select("tconst").distinct().withColumn("is_known", F.lit(True))
    )
    flagged = materialize(
        lookup_join(
            filter_labelled(delivery),
            known_ids,
            ["tconst"],
            hot=find_hot_keys(delivery, ["tconst"]),
        )
    )
    report_findings(
        flagged.filter("is_known").select("tconst", "primary_title"),
        output,
        "known_rows",
    )
    metrics = evaluate_model(model, flagged.filter(F.isnull("is_known")), "delivery")
    return report_summary(metrics, output, "delivery_scores")


def evaluate_model(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Return the classification report and ``majority_share`` for labelled base rows.

    The ``evaluated_on`` column is set to ``name``.
    """
    confusion = confusion_counts(
        predict(model, df).withColumn("evaluated_on", F.lit(name)), "evaluated_on"
    )
    window = Window.partitionBy("evaluated_on")
    majority_support = F.max(
        F.expr("if(report_row IN ('false', 'true'), support, NULL)")
    ).over(window)
    majority_share = majority_support / F.max("support").over(window)
    return classification_report(confusion, "evaluated_on").withColumn(
        "majority_share", majority_share
    )
