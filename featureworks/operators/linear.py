"""L2-regularised logistic regression for a boolean ``label``."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from featureworks.operators.forest import FeatureView, select_training_columns
from featureworks.operators.sampling import class_sizes
from featureworks.sources.storage import create_small_df

_SCHEMA = "term string, coefficient double, objective double"


def fit_logistic(
    rows: DataFrame, view: FeatureView, penalty: float, tolerance: float = 1e-6
) -> LogisticRegressionModel:
    """Minimise the mean log loss plus ``penalty`` times the sum of squared weights; the intercept is not penalised."""
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=tolerance, maxIter=500
    )
    return (
        estimator.setFeaturesCol(view.column)
        .setLabelCol("label_code")
        .fit(select_training_columns(rows, view))
    )


def logistic_coefficients(
    rows: DataFrame, terms: Mapping[str, str], penalty: float
) -> DataFrame:
    """Fit a model with ``fit_logistic`` and return its coefficients.

    ``terms`` maps term names to non-null columns. The result has one row per term and one for the intercept, each
    with the minimised ``objective``. If either class is missing there is no minimum, so the result is empty.
    """
    spark = rows.sparkSession
    if len(class_sizes(rows, "label")) < 2:
        return create_small_df(spark, [], _SCHEMA)
    assembled = VectorAssembler(
        inputCols=list(terms.values()), outputCol="features"
    ).transform(rows)
    model = fit_logistic(
        assembled, FeatureView("features", len(terms)), penalty, tolerance=1e-14
    )
    objective = model.summary.objectiveHistory[-1]
    coefficients = {
        "intercept": model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }
    return create_small_df(
        spark, ((*term, objective) for term in coefficients.items()), _SCHEMA
    )
