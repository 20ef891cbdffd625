"""Random search over random forest hyperparameters, scored by cross-validation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.operators.forest import (
    DEPTH_LIMIT,
    ForestSettings,
    FeatureView,
    predict,
)
from featureworks.operators.metrics import accuracy
from featureworks.operators.sampling import N_FOLDS, balanced_weights
from featureworks.session import map_concurrently
from featureworks.sources.storage import create_small_df

N_TRIALS = 30
PARALLEL_FITS = 4

Learner = Callable[[DataFrame], Transformer]

# Candidate values for each hyperparameter (384 combinations).
SEARCH_SPACE = {
    "n_trees": (100, 200, 400, 800),
    "max_depth": (5, 10, 20, None),
    "max_features": ("sqrt", "log2", "0.2", "0.5"),
    "min_split": (2, 5, 10),
    "class_weight": ("none", "balanced"),
}


@dataclass(frozen=True)
class Trial:
    """A hyperparameter configuration and its accuracy on each held-out fold."""

    number: int
    settings: ForestSettings
    fold_accuracies: tuple[float, ...]

    @property
    def mean_accuracy(self) -> float:
        return fmean(self.fold_accuracies)


def sample_settings(
    n_trials: int,
    base_settings: ForestSettings,
    search_space: Mapping[str, Sequence] = SEARCH_SPACE,
) -> list[ForestSettings]:
    """Sample configurations uniformly without replacement, seeded by ``base_settings.seed``.

    Increasing ``n_trials`` extends the sample without changing the earlier trials.
    """
    if n_trials < 1:
        raise ValueError(f"A search needs at least one trial, not {n_trials}.")
    param_names = sorted(search_space)
    grid = list(product(*(search_space[name] for name in param_names)))
    sampled_indices = np.random.RandomState(base_settings.seed).permutation(len(grid))[
        :n_trials
    ]
    return [
        replace(base_settings, **dict(zip(param_names, grid[index])))
        for index in sampled_indices
    ]


def cross_validate(
    train_df: DataFrame,
    validation_df: DataFrame,
    learners: Sequence[Learner],
    parallelism: int = PARALLEL_FITS,
) -> list[tuple[float, ...]]:
    """Return each learner's accuracy per ``fold`` of ``validation_df``, training on the other folds of ``train_df``.

    Each fold's training rows and class weights are prepared once and shared by all learners. Learners are submitted
    in the order given.
    """

    def prepare_train_df(fold: int) -> DataFrame:
        return balanced_weights(train_df.filter(F.col("fold") != fold), "label")

    def evaluate_fold(task: tuple[Learner, int]) -> float:
        fit, fold = task
        score = (
            predict(fit(train_dfs[fold]), validation_df.filter(F.col("fold") == fold))
            .agg(accuracy())
            .first()[0]
        )
        if score is None:
            raise DataError(
                f"Fold {fold} is empty; there are too few rows to cross-validate."
            )
        return score

    spark = train_df.sparkSession
    train_dfs = map_concurrently(spark, prepare_train_df, range(N_FOLDS))
    scores = map_concurrently(
        spark, evaluate_fold, product(learners, range(N_FOLDS)), parallelism
    )
    return [
        tuple(scores[start : start + N_FOLDS])
        for start in range(0, len(scores), N_FOLDS)
    ]


def sort_by_cost_desc(
    candidates: Sequence[ForestSettings], view: FeatureView
) -> list[ForestSettings]:
    """Sort configurations by estimated training cost, highest first, to avoid stragglers."""

    def estimate_cost(settings: ForestSettings) -> int:
        return (
            settings.n_trees
            * (settings.max_depth or DEPTH_LIMIT)
            * settings.features_per_split(view.width)
        )

    return sorted(candidates, key=estimate_cost, reverse=True)


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean accuracy, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.mean_accuracy, -trial.number))


def trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, accuracies and an ``is_best`` flag."""
    best = best_trial(trials)
    fold_fields = ", ".join(
        f"accuracy_{fold} double" for fold in range(len(best.fold_accuracies))
    )
    param_fields = "n_trees int, max_depth int, max_features string, min_split int, class_weight string"
    schema = f"trial int, {param_fields}, {fold_fields}, mean_accuracy double, is_best boolean"

    def to_row(trial: Trial) -> tuple:
        param_values = (getattr(trial.settings, name) for name in SEARCH_SPACE)
        return (
            trial.number,
            *param_values,
            *trial.fold_accuracies,
            trial.mean_accuracy,
            trial is best,
        )

    return create_small_df(spark, map(to_row, trials), schema)
