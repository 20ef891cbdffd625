"""Score titles with a saved model, and run the end-to-end pipeline from raw files to predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import MissingInputError
from featureworks.operators.forest import ForestSettings, predict
from featureworks.operators.reshape import stack_tables, union_by_name
from featureworks.plans.base_features import read_base_table, read_base_tables
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.preprocess import preprocess
from featureworks.plans.titles import filter_dataset, report_unlabelled
from featureworks.plans.training import TrainingSet, default_model_path, save_model
from featureworks.schema import HIDDEN_DATASETS
from featureworks.session import map_concurrently
from featureworks.sources.storage import exists, write_table


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model. It includes its medians, scales and title IDF weights, so no training data is needed."""
    if not exists(spark, path):
        raise MissingInputError(f"There is no model in {path}; train one first.")
    return PipelineModel.load(path)


def score_hidden(model_path: str, base: DataFrame, output: str) -> DataFrame:
    """Score the validation and test datasets, overwrite their prediction tables, and read them back."""
    spark = base.sparkSession
    predictions = predict(load_model(spark, model_path), base.drop("label"))

    def write_dataset(dataset: str) -> DataFrame:
        return write_table(
            filter_dataset(predictions, dataset), f"{output}/{dataset}_predictions"
        )

    return stack_tables(
        dict(
            zip(
                HIDDEN_DATASETS, map_concurrently(spark, write_dataset, HIDDEN_DATASETS)
            )
        ),
        "dataset",
    )


def run_project(
    spark: SparkSession,
    raw: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
    strict: bool = False,
    detect_dialects: bool = True,
) -> DataFrame:
    """Preprocess ``raw``, train and save the combined forest from the stored tables, and score the hidden titles.

    Returns every title row with its prediction and its ``subset``: ``fit``, ``holdout`` or ``unlabelled``.
    """
    preprocess(spark, raw, output, strict=strict, detect_dialects=detect_dialects)
    train = read_base_table(spark, output, "train")
    report_unlabelled(train, output, strict)
    data = TrainingSet.prepare(train, seed=settings.seed)
    model = data.fit(COMBINED, settings)
    model_path = save_model(spark, model, default_model_path(output))
    hidden_predictions = score_hidden(
        model_path, read_base_tables(spark, output, HIDDEN_DATASETS), output
    )

    all_train = union_by_name(
        [data.rows.drop("fold", "class_rank"), train.filter(F.isnull("label"))]
    )
    predictions = union_by_name(
        [
            hidden_predictions,
            predict(model, all_train).withColumn("dataset", F.lit("train")),
        ]
    )
    return predictions.fillna({"subset": "unlabelled"})
