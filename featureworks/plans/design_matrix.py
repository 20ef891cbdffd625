"""Turning base rows into the vectors that models learn from."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.casts import encode_label
from featureworks.functions.vectors import active_indices, vector_entries
from featureworks.operators.forest import FeatureView
from featureworks.operators.scaling import Scaler
from featureworks.operators.text import TermWeights
from featureworks.plans.derived_features import (
    DERIVED_FEATURES,
    add_derived_features,
    derived_stage,
)
from featureworks.plans.title_text import TITLE
from featureworks.plans.titles import filter_labelled
from featureworks.schema import NUMERIC_FEATURES
from featureworks.session import run_concurrently
from featureworks.sources.storage import write_table


@dataclass(frozen=True)
class FeatureSet:
    """Which scaled numbers go into a vector, and whether the slots of the title's words and word pairs follow."""

    name: str
    numbers: tuple[str, ...]
    with_title: bool
    with_pairs: bool = False


def standard_views(numbers: Sequence[str] = NUMERIC_FEATURES) -> dict[str, FeatureSet]:
    """The three feature sets that training compares: numeric, title and combined."""
    views = (
        FeatureSet("numeric", tuple(numbers), with_title=False),
        FeatureSet("title", (), with_title=True),
        FeatureSet("combined", tuple(numbers), with_title=True),
    )
    return {view.name: view for view in views}


COMBINED = standard_views()["combined"]


@dataclass(frozen=True)
class Featurizer:
    """Everything that is learnt before a model: medians, means, scales and title weights.

    Numbers and title vector are computed side by side on the same row. They line up one to one by construction,
    where a join on the title id would multiply repeated ids and lose null ones.
    """

    scaler: Scaler
    weights: TermWeights
    pair_weights: TermWeights | None = None
    derived: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        number_rows: DataFrame,
        title_rows: DataFrame,
        numbers: Sequence[str] = NUMERIC_FEATURES,
        with_pairs: bool = False,
    ) -> Self:
        """Learn the numeric statistics from ``number_rows`` and the title weights from ``title_rows``.

        ``numbers`` may name any numeric column of the rows. Engineered columns that they lack are computed.
        """
        derived = tuple(
            name
            for name in numbers
            if name in DERIVED_FEATURES and name not in number_rows.columns
        )
        number_rows = add_derived_features(number_rows, derived)
        learnt = run_concurrently(
            number_rows.sparkSession,
            lambda: Scaler.fit(number_rows, numbers),
            lambda: TermWeights.fit(title_rows, TITLE),
            lambda: (
                TermWeights.fit(title_rows, TITLE, pairs=True) if with_pairs else None
            ),
        )
        return cls(*learnt, derived)

    def view(self, features: FeatureSet) -> FeatureView:
        """The vector column that ``transform`` adds."""
        n_slots = sum(weights.n_slots for weights in self._weights_of(features))
        return FeatureView(f"{features.name}_features", len(features.numbers) + n_slots)

    def stages(self, features: FeatureSet) -> list[Transformer]:
        """Stock pipeline stages that lead from a base row to its vector."""
        stages = []
        inputs = [f"z_{number}" for number in features.numbers]
        if features.numbers:
            stages += [
                *([derived_stage(self.derived)] if self.derived else []),
                self.scaler.stage(),
            ]
        for position, weights in enumerate(self._weights_of(features)):
            stages += weights.stages(None if position else TITLE)
            inputs.append(weights.output_column)
        return [
            *stages,
            VectorAssembler(inputCols=inputs, outputCol=self.view(features).column),
        ]

    def _weights_of(self, features: FeatureSet) -> list[TermWeights]:
        return [self.weights] * features.with_title + [
            self.pair_weights
        ] * features.with_pairs

    def transform(self, rows: DataFrame, features: FeatureSet) -> DataFrame:
        """Add the vector of one feature set."""
        return (
            PipelineModel(self.stages(features))
            .transform(rows)
            .select(*rows.columns, self.view(features).column)
        )


def build_design_matrix(
    train: DataFrame, featurizer: Featurizer, path: str
) -> DataFrame:
    """Store ``tconst``, ``label`` (1 or 0) and the combined vector ``features`` of every labelled base row."""
    vectors = featurizer.transform(filter_labelled(train), COMBINED)
    features = F.col(featurizer.view(COMBINED).column).alias("features")
    return write_table(
        vectors.select("tconst", encode_label(F.col("label")).alias("label"), features),
        path,
    )


def explode_design_matrix(matrix: DataFrame, featurizer: Featurizer) -> DataFrame:
    """One row per vector and entry: every learnt number, and every slot that the title occupies, even if 0."""
    # Sparse vectors leave out zeros. An occupied slot holds 0 only if its weight is 0, and then every title has it.
    universal_slots = np.flatnonzero(
        featurizer.weights.doc_freq == max(featurizer.weights.n_documents, 1)
    )
    listed = [learnt.feature_index for learnt in featurizer.scaler.statistics]
    listed += (len(featurizer.scaler.features) + universal_slots).tolist()
    vector = F.col("features")
    left_out = F.array_except(F.lit(listed).cast("array<int>"), active_indices(vector))
    zeros = F.transform(
        left_out,
        lambda index: F.struct(index.alias("index"), F.lit(0.0).alias("value")),
    )
    entries = matrix.select(
        "tconst", "label", F.inline(F.concat(vector_entries(vector), zeros))
    )
    return entries.toDF("tconst", "label_code", "feature_index", "feature_value")
