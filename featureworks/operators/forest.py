"""Distributed training of random forests and gradient-boosted trees for a boolean ``label``, as MLlib models."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import DataError
from featureworks.functions.casts import encode_label
from featureworks.functions.vectors import active_indices, active_values
from featureworks.operators.forest_model import (
    build_boosted_model,
    forest_model,
    extract_forest_nodes,
)
from featureworks.operators.forest_votes import (
    ForestScorer,
    LevelwiseScorer,
    coalesce_batches,
)
from featureworks.operators.sampling import SEED, balanced_weights, class_sizes
from featureworks.operators.sparse_boosting import boost_trees
from featureworks.operators.sparse_trees import TreeGrowthSettings, grow_trees
from featureworks.operators.subtrees import Subtrees
from featureworks.session import checkpoint

# MLlib's maximum tree depth, used in place of an unlimited depth.
DEPTH_LIMIT = 30
# MLlib uses 8 kB per row of the combined view. Training on more rows than this uses the ``sparse`` learners.
MAX_DENSE_ROWS = 500_000

# MLlib uses four bytes per row per feature, so at 2,000 features a full partition takes 256 MB.
_MAX_ROWS_PER_PARTITION = 32_000
# Every task receives all trees grown so far; with tiny partitions, that overhead outweighs the added parallelism.
_MIN_ROWS_PER_PARTITION = 1_500
# Larger inputs get a multiple of this many partitions, so that the last wave of tasks leaves few cores idle.
_PARTITION_STEP = 8
_MAX_SCORED_ROWS_PER_TASK = 256_000

# Declares two classes to MLlib, which saves a pass over the data and works even if only one class is present.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Batch scoring scales with node count and tree traversal with depth, so MLlib's traversal is faster for larger trees.
_MAX_NODES_PER_TREE = 4096
_SCORERS = WeakKeyDictionary()

# With this few features nearly every node finds a split, so beyond this depth tree size scales with the row count.
_MAX_NARROW_WIDTH = 64
_MAX_SHALLOW_DEPTH = 12


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a random forest with bootstrap sampling and Gini impurity.

    A ``max_depth`` of None uses the limit of 30. ``max_features``, the number of features considered per split, is
    ``sqrt``, ``log2`` or a fraction such as ``0.2``. A split must leave at least half of ``min_split`` rows in each
    child. ``class_weight`` is ``none`` or ``balanced``. ``max_bins`` limits the candidate thresholds per feature.

    All training rows are used by default. For quick experiments, ``max_fit_rows`` caps them with a stratified sample.

    With ``sparse``, trees follow the same split rules but read only stored entries, which is far cheaper on wide
    vectors. It requires NumPy and PyArrow on the executors, and has its own binning and random sampling, so its trees
    differ from MLlib's.
    """

    n_trees: int = 200
    max_depth: int | None = None
    max_features: str = "sqrt"
    min_split: int = 2
    class_weight: str = "none"
    max_bins: int = 32
    seed: int = SEED
    max_fit_rows: int | None = None
    sparse: bool = False

    def features_per_split(self, width: int) -> int:
        """Return ``max_features`` as a feature count, rounded down, with a minimum of 1."""
        strategy = {"sqrt": math.sqrt, "log2": math.log2}.get(self.max_features)
        return max(
            1, int(strategy(width) if strategy else float(self.max_features) * width)
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees, where ``step_size`` is the learning rate.

    With ``sparse``, trees follow the same split rules but read only stored entries, using the sparse forest's binning.
    """

    n_trees: int = 12
    max_depth: int = 3
    step_size: float = 0.3
    seed: int = SEED
    sparse: bool = False


@dataclass(frozen=True)
class FeatureView:
    """The name and width of a feature vector column used for training."""

    column: str
    width: int


class InMemoryForest(Transformer):
    """A scoring-only forest that cannot be saved. Adds the positive-class ``probability`` column."""

    def __init__(self, score_fn: Callable[[DataFrame], DataFrame]) -> None:
        super().__init__()
        self._score = score_fn

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._score(dataset)


def repartition_deterministically(
    rows: DataFrame, n_rows: int, *order: str
) -> DataFrame:
    """Repartition, sort and checkpoint ``rows``, based only on the row count and the unique ``order`` columns.

    MLlib draws bootstrap samples by row position, so a seed reproduces a forest only with the same partitioning and
    row order.
    """
    n_partitions = _PARTITION_STEP * math.ceil(
        n_rows / (_PARTITION_STEP * _MAX_ROWS_PER_PARTITION)
    )
    n_partitions = max(
        1, min(n_partitions, math.ceil(n_rows / _MIN_ROWS_PER_PARTITION))
    )
    return checkpoint(
        rows.repartition(n_partitions, *order).sortWithinPartitions(*order)
    )


def coalesce_for_scoring(rows: DataFrame, n_rows: int) -> DataFrame:
    """Merge the small partitions from ``repartition_deterministically`` without a shuffle, to score in full batches."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        cores * max(1, math.ceil(n_rows / (cores * _MAX_SCORED_ROWS_PER_TASK)))
    )


def select_training_columns(rows: DataFrame, view: FeatureView) -> DataFrame:
    """Select ``label_code``, the feature vector and, if present, ``weight``."""
    label_code = encode_label(F.col("label")).alias("label_code", metadata=_TWO_CLASSES)
    return rows.select(label_code, view.column, *({"weight"} & set(rows.columns)))


def fit_forest(
    rows: DataFrame, view: FeatureView, settings: ForestSettings, stock: bool = True
) -> Transformer:
    """Train a random forest on all ``rows``. Balanced class weights are computed from them unless ``weight`` exists.

    ``stock`` requests a standard MLlib model, which holds every node as an object in the driver's JVM. Without it, a
    sparse forest is returned as an ``InMemoryForest``, and deep trees on narrow vectors stay on the executors.
    """
    balanced = settings.class_weight == "balanced"
    train_df = select_training_columns(
        (
            balanced_weights(rows, "label")
            if balanced and "weight" not in rows.columns
            else rows
        ),
        view,
    )
    forest = RandomForestClassifier(
        featuresCol=view.column,
        labelCol="label_code",
        numTrees=settings.n_trees,
        maxDepth=DEPTH_LIMIT if settings.max_depth is None else settings.max_depth,
        featureSubsetStrategy=str(settings.features_per_split(view.width)),
        minInstancesPerNode=math.ceil(settings.min_split / 2),
        maxBins=settings.max_bins,
        seed=settings.seed,
        cacheNodeIds=True,
    )
    forest = forest.setWeightCol("weight") if balanced else forest
    return (
        _fit_sparse(forest, train_df, view, stock)
        if settings.sparse
        else forest.fit(train_df)
    )


def _fit_sparse(
    forest: RandomForestClassifier, train_df: DataFrame, view: FeatureView, stock: bool
) -> Transformer:
    weight = F.col(forest.getWeightCol()) if forest.isSet("weightCol") else F.lit(1.0)
    class_counts = (
        train_df.groupBy("label_code", weight.alias("weight")).count().take(3)
    )
    weights = {label: weight for label, weight, _ in class_counts}
    if not class_counts or None in weights or len(weights) < len(class_counts):
        raise DataError(
            "A sparse forest needs rows that all have a label, and one weight for each class."
        )
    tree_settings = TreeGrowthSettings(
        width=view.width,
        n_trees=forest.getNumTrees(),
        max_depth=forest.getMaxDepth(),
        features_per_split=min(int(forest.getFeatureSubsetStrategy()), view.width),
        min_child_rows=forest.getMinInstancesPerNode(),
        max_bins=forest.getMaxBins(),
        class_weights=(weights.get(0, 1.0), weights.get(1, 1.0)),
        seed=forest.getSeed(),
    )
    vector = F.col(view.column)
    entries = _select_sparse_entries(train_df, view)
    n_rows = sum(size for *_, size in class_counts)
    if (
        not stock
        and view.width <= _MAX_NARROW_WIDTH
        and tree_settings.max_depth > _MAX_SHALLOW_DEPTH
    ):
        subtrees = Subtrees.grow(entries, n_rows, tree_settings)
        return InMemoryForest(lambda rows: subtrees.score(rows, vector))
    trees = grow_trees(entries, n_rows, tree_settings).pruned(
        tree_settings.class_weights
    )
    scoring_udf = _make_scoring_udf(LevelwiseScorer(trees, tree_settings.class_weights))
    if not stock:
        probability = scoring_udf(active_indices(vector), active_values(vector))
        return InMemoryForest(lambda rows: rows.withColumn("probability", probability))
    params = {param.name: value for param, value in forest.extractParamMap().items()}
    model = forest_model(train_df.sparkSession, trees, tree_settings, params)
    _SCORERS[model] = scoring_udf
    return model


def _select_sparse_entries(train_df: DataFrame, view: FeatureView) -> DataFrame:
    vector = F.col(view.column)
    return train_df.select(
        "label_code",
        active_indices(vector).alias("at"),
        active_values(vector).alias("values"),
    )


def fit_boosted(
    rows: DataFrame, view: FeatureView, settings: BoostingSettings
) -> Transformer:
    """Train gradient-boosted trees on all ``rows``."""
    gbt = GBTClassifier(
        featuresCol=view.column,
        labelCol="label_code",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    train_df = select_training_columns(rows, view)
    if not settings.sparse:
        return gbt.fit(train_df)
    if not (n_rows := sum(class_sizes(rows, "label").values())):
        raise DataError("Boosted trees need rows to learn from.")
    tree_settings = TreeGrowthSettings(
        view.width,
        1,
        settings.max_depth,
        view.width,
        1,
        gbt.getMaxBins(),
        (1.0, 1.0),
        settings.seed,
    )
    tree_weights = [1.0, *[float(settings.step_size)] * (settings.n_trees - 1)]
    trees = boost_trees(
        _select_sparse_entries(train_df, view), n_rows, tree_settings, tree_weights
    )
    params = {param.name: value for param, value in gbt.extractParamMap().items()}
    return build_boosted_model(
        rows.sparkSession, trees, tree_weights, view.width, params
    )


def predict(model: Transformer, rows: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and boolean ``prediction`` columns."""
    *feature_stages, classifier = (
        model.stages if isinstance(model, PipelineModel) else [model]
    )
    if (
        isinstance(classifier, RandomForestClassificationModel)
        and classifier not in _SCORERS
    ):
        _SCORERS[classifier] = _make_batch_scorer(rows.sparkSession, classifier)
    if scoring_udf := _SCORERS.get(classifier):
        scored_df = PipelineModel(feature_stages).transform(rows)
        vector = F.col(classifier.getFeaturesCol())
        probability = scoring_udf(active_indices(vector), active_values(vector))
    elif isinstance(classifier, InMemoryForest):
        scored_df = model.transform(rows)
        probability = F.col("probability")
    else:
        scored_df = model.transform(rows)
        probability = vector_to_array(F.col("probability"))[1]
    scored_df = scored_df.select(*rows.columns, probability.alias("probability"))
    return scored_df.withColumn("prediction", F.col("probability") > 0.5)


def _make_batch_scorer(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Callable[..., Column] | None:
    """Return a UDF that scores a vector's active indices and values, or None to fall back to MLlib scoring."""
    if (
        forest.numClasses != 2
        or forest.totalNumNodes > _MAX_NODES_PER_TREE * forest.getNumTrees
    ):
        return None
    nodes = extract_forest_nodes(spark, forest)
    if nodes["by_category"].to_numpy().any():
        return None
    return _make_scoring_udf(ForestScorer(nodes))


def _make_scoring_udf(votes: ForestScorer | LevelwiseScorer) -> Callable[..., Column]:
    @F.arrow_udf("double")
    def forest_probability(indices: pa.Array, values: pa.Array) -> pa.Array:
        return votes.probabilities(indices, values)

    @F.arrow_udf("double")
    def level_probability(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (votes.probabilities(*batch) for batch in coalesce_batches(batches))

    return (
        level_probability if isinstance(votes, LevelwiseScorer) else forest_probability
    )
