"""Compute imputation values, scaling statistics and class weights from the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.casts import encode_label
from featureworks.operators.sampling import balanced_weights
from featureworks.operators.scaling import Scaler
from featureworks.operators.sketches import approx_quantiles, fill_missing
from featureworks.plans.titles import filter_labelled, filter_dataset, report_unlabelled
from featureworks.schema import NUMBER_COLUMNS, NUMERIC_FEATURES
from featureworks.sources.storage import write_table


def store_statistics(train: DataFrame, output: str) -> DataFrame:
    """Write the exact medians, means and scales of base rows. Load them for other data with ``Scaler.from_table``."""
    return write_table(
        Scaler.fit(train, NUMERIC_FEATURES).to_table(train.sparkSession),
        f"{output}/numeric_statistics",
    )


def impute_approx_medians(titles: DataFrame, output: str) -> DataFrame:
    """Impute missing numeric values in all datasets with approximate training medians, which are saved for reuse."""
    medians = approx_quantiles(filter_dataset(titles, "train"), NUMBER_COLUMNS, [50])
    fill_values = write_table(
        medians.selectExpr("feature", "quantile_value AS fill_value"),
        f"{output}/fill_values",
    )
    return fill_missing(titles, NUMBER_COLUMNS, dict(fill_values.collect()))


def add_class_weights(train: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Return the labelled rows with ``label_code`` and a class-balancing ``weight`` column.

    Unlabelled rows are reported and dropped; with ``strict`` they fail the run.
    """
    report_unlabelled(train, output, strict)
    return balanced_weights(
        filter_labelled(train).withColumn("label_code", encode_label(F.col("label"))),
        "label_code",
    )
