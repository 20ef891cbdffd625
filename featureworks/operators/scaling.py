"""Median imputation and standardisation of numeric columns.

MLlib's built-in stages give different results: its imputer never averages the two middle values, and its scaler uses
the sample standard deviation. The statistics are therefore fitted here and embedded in a standard ``SQLTransformer``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featureworks.errors import DataError
from featureworks.functions.features import non_finite_to_null
from featureworks.operators.ordering import cumulative_sums
from featureworks.operators.profile import value_histogram
from featureworks.sources.storage import create_small_df

STATISTICS_SCHEMA = "feature string, feature_index int, n_missing bigint, median_value double, mean_value double, scale_value double"


class FeatureStatistics(NamedTuple):
    """Fitted statistics for one feature. Mean and scale are computed after median imputation."""

    feature: str
    feature_index: int
    n_missing: int
    median_value: float
    mean_value: float
    scale_value: float


@dataclass(frozen=True)
class Scaler:
    """A fitted imputer and scaler. A feature whose values were all missing has no statistics and scales to null."""

    features: tuple[str, ...]
    statistics: tuple[FeatureStatistics, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the scaler on ``df``, treating null, NaN and infinite values as missing."""
        for feature in features:
            if feature not in df.columns:
                raise DataError(
                    f"There is no column {feature} among {', '.join(df.columns)}."
                )
            if not isinstance(df.schema[feature].dataType, NumericType):
                raise DataError(
                    f"The column {feature} is not numeric but {dict(df.dtypes)[feature]}."
                )
        return (
            cls.from_table(_fit_statistics(df, features), features)
            if features
            else cls((), ())
        )

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> Self:
        """Load a scaler from a statistics table with one row per feature."""
        statistics = (
            FeatureStatistics(*row)
            for row in table.select(*FeatureStatistics._fields).collect()
        )
        return cls(
            tuple(features),
            tuple(sorted(statistics, key=lambda stats: stats.feature_index)),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per fitted feature."""
        return create_small_df(spark, self.statistics, STATISTICS_SCHEMA)

    @property
    def output_columns(self) -> list[str]:
        return [f"z_{feature}" for feature in self.features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add an imputed, standardised ``z_<feature>`` column for every feature."""
        return df.selectExpr("*", *self._expressions("NULL"))

    def stage(self) -> SQLTransformer:
        """Return ``transform`` as a pipeline stage. A feature without statistics gives 0 to keep its vector index."""
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(self._expressions('0'))} FROM __THIS__"
        )

    def _expressions(self, default_sql: str) -> list[str]:
        scaled = dict.fromkeys(self.features, f"double({default_sql})")
        for feature, _, _, median, mean, scale in self.statistics:
            imputed = f"if(abs(`{feature}`) < double('Infinity'), `{feature}`, double('{median!r}'))"
            scaled[feature] = f"({imputed} - double('{mean!r}')) / double('{scale!r}')"
        return [
            f"{scaled[feature]} AS `{output_col}`"
            for feature, output_col in zip(self.features, self.output_columns)
        ]


def _fit_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact feature statistics in one scan.

    They are derived from each feature's sorted value counts. Spark's ``median`` would collect a column's distinct
    values in one task; here they stay range-partitioned regardless of cardinality.
    """
    counts = value_histogram(df, features).withColumn(
        "finite", non_finite_to_null(F.col("value"))
    )
    weighted_values = counts.selectExpr(
        "*", "if(finite IS NULL, 0, n_rows) AS present", "finite * n_rows AS mass"
    )

    def value_at_rank(rank: str) -> str:
        return f"max(if({rank} BETWEEN present_before AND present_before + present - 1, finite, NULL))"

    moments = (
        cumulative_sums(weighted_values, ["feature"], "value", ["present", "mass"])
        .withColumn("present_mean", F.try_divide("mass_total", "present_total"))
        .groupBy("feature")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(present) AS n_present"),
            F.expr(
                f"{value_at_rank('(present_total - 1) DIV 2')} / 2 + {value_at_rank('present_total DIV 2')} / 2 AS median"
            ),
            F.expr("max(present_mean) AS present_mean"),
            F.expr("sum(present * pow(finite - present_mean, 2)) AS present_squares"),
            F.expr("min(finite) = max(finite) AS is_constant"),
        )
        .filter("n_present > 0")
    )
    # Imputed values all equal the median, so their moments combine exactly with those of the observed values.
    missing_fraction = "((n_rows - n_present) / n_rows)"
    variance = f"(present_squares + n_present * {missing_fraction} * pow(median - present_mean, 2)) / n_rows"
    return moments.select(
        "feature",
        (F.array_position(F.lit(list(features)), F.col("feature")) - 1)
        .cast("int")
        .alias("feature_index"),
        F.expr("n_rows - n_present AS n_missing"),
        F.expr("median AS median_value"),
        F.expr(
            f"if(is_constant, median, present_mean + {missing_fraction} * (median - present_mean)) AS mean_value"
        ),
        F.expr(
            f"if(is_constant OR {variance} = 0, 1d, sqrt({variance})) AS scale_value"
        ),
    )
