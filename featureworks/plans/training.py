"""Training job: split the labelled titles, optionally tune, compare three random forests and save the combined one."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import Self, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators import sampling, search
from featureworks.operators.forest import (
    MAX_DENSE_ROWS,
    BoostingSettings,
    ForestSettings,
    fit_forest,
    repartition_deterministically,
    predict,
    coalesce_for_scoring,
)
from featureworks.operators.metrics import classification_report, confusion_counts
from featureworks.operators.reshape import union_by_name
from featureworks.operators.search import (
    N_TRIALS,
    PARALLEL_FITS,
    Learner,
    Trial,
    best_trial,
    trial_table,
)
from featureworks.plans.base_features import read_base_table
from featureworks.plans.design_matrix import FeatureSet, Featurizer, standard_views
from featureworks.plans.reports import log, report_summary
from featureworks.plans.titles import filter_labelled, report_unlabelled
from featureworks.schema import NUMERIC_FEATURES, TITLE_COLUMNS
from featureworks.session import cached, map_concurrently
from featureworks.sources.storage import check_safe_to_overwrite, create_small_df

_ORDER = ("class_rank", "label")

Settings = TypeVar("Settings", ForestSettings, BoostingSettings)


@dataclass(frozen=True)
class Split:
    """A stratified split of labelled rows, with ``subset`` and ``fold`` (fit rows only) derived from ``class_rank``."""

    rows: DataFrame
    fit_sizes: sampling.ClassSizes
    holdout_sizes: sampling.ClassSizes

    @staticmethod
    def of(
        train: DataFrame, seed: int = sampling.SEED, use_holdout: bool = True
    ) -> "Split":
        """Split the labelled rows of a training table, raising if a class has fewer than two rows."""
        class_sizes = {False: 0, True: 0} | sampling.class_sizes(
            filter_labelled(train), "label"
        )
        target_sizes = sampling.holdout_sizes(class_sizes)
        held_out = target_sizes if use_holdout else dict.fromkeys(class_sizes, 0)
        df = sampling.rank_in_class(
            filter_labelled(train), "label", seed, identity=TITLE_COLUMNS
        ).withColumns(
            {
                "subset": sampling.assign_split_by_rank("label", held_out),
                "fold": sampling.assign_fold_by_rank(
                    "label", class_sizes, held_out=held_out
                ),
            }
        )
        return Split(
            df,
            {label: size - held_out[label] for label, size in class_sizes.items()},
            held_out,
        ).with_rows(df)

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy with ``rows`` repartitioned deterministically. Only the columns may differ, not the records."""
        return replace(
            self,
            rows=repartition_deterministically(
                rows, self.n_fit + self.n_holdout, *_ORDER
            ),
        )

    @property
    def n_fit(self) -> int:
        return sum(self.fit_sizes.values())

    @property
    def n_holdout(self) -> int:
        return sum(self.holdout_sizes.values())

    @property
    def fit_rows(self) -> DataFrame:
        return self.rows.filter(F.col("subset") == "fit")

    @property
    def holdout_rows(self) -> DataFrame:
        return self.rows.filter(F.col("subset") == "holdout")

    def sized(self, settings: Settings, max_rows: int | None) -> Settings:
        """Return the settings, enabling ``sparse`` if ``learning_rows`` is too large for MLlib's dense copy."""
        n_rows = self.n_fit if max_rows is None else min(self.n_fit, max_rows)
        return replace(settings, sparse=settings.sparse or n_rows > MAX_DENSE_ROWS)

    def learning_rows(self, max_rows: int | None) -> DataFrame:
        """Return all fit rows, or a stratified sample of the lowest ranks if there are more than ``max_rows``."""
        if max_rows is None or self.n_fit <= max_rows:
            return self.fit_rows
        cutoffs = {
            label: self.holdout_sizes[label] + n * max_rows // self.n_fit
            for label, n in self.fit_sizes.items()
        }
        return repartition_deterministically(
            self.fit_rows.filter(sampling.rank_below("label", cutoffs)),
            max_rows,
            *_ORDER,
        )


@dataclass(frozen=True)
class TrainingSet(Split):
    """A split together with its fitted featurizer.

    Imputation and scaling statistics come from the fit rows only. Title IDF weights do not use labels and are fitted
    on all training rows by default.
    """

    featurizer: Featurizer

    @classmethod
    def of_split(cls, split: Split, featurizer: Featurizer) -> Self:
        return cls(split.rows, split.fit_sizes, split.holdout_sizes, featurizer)

    @classmethod
    def prepare(
        cls,
        train: DataFrame,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        seed: int = sampling.SEED,
        use_holdout: bool = True,
        weights_from_fit_rows: bool = False,
    ) -> Self:
        """Split a training base table and fit its featurizer."""
        split = Split.of(train, seed, use_holdout)
        titles_df = split.fit_rows if weights_from_fit_rows else train
        return cls.of_split(split, Featurizer.fit(split.fit_rows, titles_df, numbers))

    def fit(
        self,
        features: FeatureSet,
        settings: ForestSettings,
        exclude_fold: int | None = None,
        stock: bool = True,
    ) -> PipelineModel:
        """Train a random forest on the fit rows and return a pipeline that preprocesses and scores base rows.

        Only a ``stock`` model can be saved.
        """
        learner = self._forest_learner(features, settings, stock)
        return self.fit_with(learner, features, settings.max_fit_rows, exclude_fold)

    def fit_with(
        self,
        learner: Learner,
        features: FeatureSet,
        max_rows: int | None,
        exclude_fold: int | None = None,
    ) -> PipelineModel:
        """Return a pipeline of the preprocessing stages and the model that ``learner`` fits on ``learning_rows``."""
        fit_df = self.learning_rows(max_rows)
        fit_df = (
            fit_df
            if exclude_fold is None
            else fit_df.filter(F.col("fold") != exclude_fold)
        )
        return PipelineModel(
            [
                *self.featurizer.stages(features),
                learner(self._vectors(fit_df, features)),
            ]
        )

    def cross_validate(
        self,
        features: FeatureSet,
        learners: Sequence[Learner],
        max_rows: int | None,
        parallelism: int = PARALLEL_FITS,
    ) -> list[tuple[float, ...]]:
        """Return each learner's accuracy on every full validation fold. All folds share the fitted featurizer."""
        with (
            cached(self._vectors(self.fit_rows, features)) as validation_df,
            cached(self._vectors(self.learning_rows(max_rows), features)) as fit_df,
        ):
            return search.cross_validate(fit_df, validation_df, learners, parallelism)

    def search(
        self,
        features: FeatureSet,
        base: ForestSettings,
        n_trials: int = N_TRIALS,
        parallelism: int = PARALLEL_FITS,
    ) -> list[Trial]:
        """Run a cross-validated random hyperparameter search with ``parallelism`` concurrent fits.

        All trials use ``sparse`` because they consider up to half the features per split, nearly all 0 in any row.
        """
        candidates = search.sample_settings(n_trials, replace(base, sparse=True))
        queue = search.sort_by_cost_desc(candidates, self.featurizer.view(features))
        learners = [
            self._forest_learner(features, settings, stock=False) for settings in queue
        ]
        scores = dict(
            zip(
                queue,
                self.cross_validate(features, learners, base.max_fit_rows, parallelism),
            )
        )
        return [
            Trial(number, settings, scores[settings])
            for number, settings in enumerate(candidates, start=1)
        ]

    def evaluate(
        self,
        candidates: Mapping[str, tuple[FeatureSet, ForestSettings]],
        name_col: str,
        stock: bool = True,
    ) -> tuple[dict[str, PipelineModel], DataFrame]:
        """Fit the named candidates concurrently and return their models and holdout confusion counts."""
        spark = self.rows.sparkSession
        fitted = map_concurrently(
            spark,
            lambda candidate: self.fit(*candidate, stock=stock),
            candidates.values(),
        )
        models = dict(zip(candidates, fitted))
        return models, self.holdout_confusion(models, name_col)

    def holdout_confusion(
        self, models: Mapping[str, PipelineModel], name_col: str
    ) -> DataFrame:
        """Return each model's holdout confusion counts, with the model name in ``name_col``."""
        holdout_df = coalesce_for_scoring(self.holdout_rows, self.n_holdout)

        def collect_counts(name: str) -> list[tuple]:
            return [
                (name, *row)
                for row in confusion_counts(predict(models[name], holdout_df)).collect()
            ]

        spark = self.rows.sparkSession
        schema = f"{name_col} string, label boolean, prediction boolean, count bigint"
        return create_small_df(
            spark, chain(*map_concurrently(spark, collect_counts, models)), schema
        )

    def _forest_learner(
        self, features: FeatureSet, settings: ForestSettings, stock: bool
    ) -> Learner:
        settings = self.sized(settings, settings.max_fit_rows)
        return partial(
            fit_forest,
            view=self.featurizer.view(features),
            settings=settings,
            stock=stock,
        )

    def _vectors(self, rows: DataFrame, features: FeatureSet) -> DataFrame:
        return self.featurizer.transform(rows, features).select(
            "label", "fold", self.featurizer.view(features).column
        )


@dataclass(frozen=True)
class TrainingResult:
    """Result of a training run. ``report`` holds the holdout metrics per view; ``trials`` is empty without tuning."""

    data: TrainingSet
    settings: ForestSettings
    trials: list[Trial]
    report: DataFrame
    model_path: str


def train_classifier(
    spark: SparkSession,
    folder: str,
    settings: ForestSettings = ForestSettings(),
    *,
    tune: bool = False,
    n_trials: int = N_TRIALS,
    parallelism: int = PARALLEL_FITS,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    compare_views: bool = True,
    save_path: str | None = None,
    strict: bool = False,
) -> TrainingResult:
    """Train on the base table in ``folder``, write the holdout report there and save the combined model.

    With ``tune``, the best trial of a random search on the combined view overrides ``settings`` for all views.
    ``numbers`` may include engineered features and any numeric column of the table. Without ``compare_views``, only the
    combined forest is trained. Unlabelled rows are reported; with ``strict`` they fail the run.
    """
    train = read_base_table(spark, folder, "train")
    report_unlabelled(train, folder, strict)
    training_set = TrainingSet.prepare(train, numbers, settings.seed)
    views = {
        name: view
        for name, view in standard_views(numbers).items()
        if compare_views or name == "combined"
    }

    trials = (
        training_set.search(views["combined"], settings, n_trials, parallelism)
        if tune
        else []
    )
    if trials:
        report_summary(trial_table(spark, trials), folder, "search_trials")
        best = best_trial(trials)
        settings = best.settings
        log.info(
            "Best of %d settings, with a mean accuracy of %.4f: %s",
            len(trials),
            best.mean_accuracy,
            settings,
        )

    model_path = save_path or default_model_path(folder, tune)

    def fit_and_score(name: str) -> DataFrame:
        model = training_set.fit(views[name], settings, stock=name == "combined")
        if name == "combined":
            save_model(spark, model, model_path)
        return training_set.holdout_confusion({name: model}, "feature_view")

    # Run the views concurrently so a finished forest can be saved and scored while the others are still training.
    report = report_holdout_scores(
        union_by_name(map_concurrently(spark, fit_and_score, views)), folder
    )
    return TrainingResult(training_set, settings, trials, report, model_path)


def report_holdout_scores(confusion_df: DataFrame, folder: str) -> DataFrame:
    """Write each model's accuracy and per-class metrics from the output of ``TrainingSet.holdout_confusion``."""
    return report_summary(
        classification_report(confusion_df, confusion_df.columns[0]),
        folder,
        "holdout_scores",
    )


def default_model_path(folder: str, tuned: bool = False) -> str:
    return (
        f"{folder}/models/{'combined_rf_tuned_model' if tuned else 'combined_rf_model'}"
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save a model and its preprocessing, overwriting any existing model. Load it with ``PipelineModel.load``."""
    check_safe_to_overwrite(spark, path, ("metadata", "stages"))
    model.write().overwrite().save(path)
    log.info("Saved the model in %s", path)
    return path
