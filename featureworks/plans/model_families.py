"""Cross-validated model selection among random forest, gradient-boosted trees and logistic regression."""

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from featureworks.operators.forest import (
    BoostingSettings,
    ForestSettings,
    fit_boosted,
    fit_forest,
)
from featureworks.operators.linear import fit_logistic
from featureworks.operators.sampling import N_FOLDS
from featureworks.plans.baselines import REG_PARAM
from featureworks.plans.design_matrix import COMBINED
from featureworks.plans.reports import report_summary
from featureworks.plans.training import TrainingSet, report_holdout_scores, save_model
from featureworks.sources.storage import create_small_df

_FOLD_COLUMNS_DDL = ", ".join(f"accuracy_{fold} double" for fold in range(N_FOLDS))
_SCHEMA = (
    f"family string, n_fit bigint, n_holdout bigint, {_FOLD_COLUMNS_DDL}, mean_accuracy double, is_best boolean, "
    "holdout_accuracy double"
)


def search_families(
    data: TrainingSet,
    output: str,
    forest: ForestSettings = ForestSettings(),
    boosting: BoostingSettings = BoostingSettings(),
    penalty: float = REG_PARAM,
) -> DataFrame:
    """Cross-validate each model family on the same folds of the combined view and return one accuracy row per family.

    Only the best family is evaluated on the holdout set; ties go to the first listed. It is refitted and saved as
    ``models/best_family_model`` in ``output``. The forest's ``max_fit_rows`` caps the training rows for every family.
    """
    spark = data.rows.sparkSession
    view = data.featurizer.view(COMBINED)
    forest, boosting = data.sized(forest, forest.max_fit_rows), data.sized(
        boosting, forest.max_fit_rows
    )
    trainers = {
        "forest": partial(fit_forest, view=view, settings=forest),
        "boosted": partial(fit_boosted, view=view, settings=boosting),
        "logistic": partial(fit_logistic, view=view, penalty=penalty),
    }
    settings = zip(trainers, map(str, (forest, boosting, f"penalty={penalty}")))
    report_summary(
        create_small_df(spark, settings, "family string, settings string"),
        output,
        "family_settings",
    )

    cv_scores = dict(
        zip(
            trainers,
            data.cross_validate(COMBINED, list(trainers.values()), forest.max_fit_rows),
        )
    )
    best_family = max(cv_scores, key=lambda family: fmean(cv_scores[family]))
    model = data.fit_with(trainers[best_family], COMBINED, forest.max_fit_rows)
    save_model(spark, model, f"{output}/models/best_family_model")
    holdout_acc = (
        report_holdout_scores(
            data.holdout_confusion({best_family: model}, "family"), output
        )
        .first()
        .accuracy
    )

    def build_row(family: str) -> tuple:
        scores = cv_scores[family]
        is_best = family == best_family
        return (
            family,
            data.n_fit,
            data.n_holdout,
            *scores,
            fmean(scores),
            is_best,
            holdout_acc if is_best else None,
        )

    return create_small_df(spark, map(build_row, trainers), _SCHEMA)
