"""The 13 features derived from title text, missing values, votes, age and runtime."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions import features
from featureworks.schema import TITLE_SCHEMA
from featureworks.sources.storage import create_small_df

# Ages use a fixed reference year so that a saved model gets the same feature values regardless of when it runs.
AGE_YEAR = 2025

# Runtime bucket boundaries, in minutes.
RUNTIME_EDGES = (0, 60, 90, 120, 150, 300)

# Maps each derived feature to the function that computes it, followed by that function's input columns.
_DEFINITIONS = {
    "title_length": (features.text_length, "primary_title"),
    "original_title_length": (features.text_length, "original_title"),
    "same_title": (features.same_text, "primary_title", "original_title"),
    "has_end_year": (features.presence_flag, "end_year"),
    "runtime_missing": (features.missing_flag, "runtime_minutes"),
    "start_year_missing": (features.missing_flag, "start_year"),
    "num_votes_missing": (features.missing_flag, "num_votes"),
    "log_num_votes": (features.log_count, "num_votes"),
    "movie_age": (
        lambda start_year: features.years_since(start_year, AGE_YEAR),
        "start_year",
    ),
    "runtime_bucket": (
        lambda runtime: features.bucketize(runtime, RUNTIME_EDGES),
        "runtime_minutes",
    ),
    "runtime_bucket_missing": (
        lambda runtime: features.bucket_missing_flag(runtime, RUNTIME_EDGES),
        "runtime_minutes",
    ),
    "title_word_count": (features.word_count, "primary_title"),
    "title_has_number": (features.has_digit, "primary_title"),
}

DERIVED_FEATURES = tuple(_DEFINITIONS)


def add_derived_features(
    titles: DataFrame, names: Sequence[str] = DERIVED_FEATURES
) -> DataFrame:
    """Add the derived feature columns to typed title rows in a single projection."""
    definitions = {name: _DEFINITIONS[name] for name in names}
    return titles.withColumns(
        {
            name: func(*map(F.col, inputs))
            for name, (func, *inputs) in definitions.items()
        }
    )


def derived_stage(names: Sequence[str] = DERIVED_FEATURES) -> SQLTransformer:
    """Return ``add_derived_features`` as a built-in Spark ML stage, using SQL generated from the analyzed plan."""
    empty_df = add_derived_features(
        create_small_df(SparkSession.active(), [], TITLE_SCHEMA), names
    )
    projection = empty_df._jdf.queryExecution().analyzed().projectList()
    expressions = (
        projection.apply(empty_df.columns.index(name)).sql() for name in names
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")
