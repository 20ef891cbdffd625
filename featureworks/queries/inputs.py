"""Typed input DataFrames shared by most queries, and their SQL equivalents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featureworks.plans.base_features import add_crew_counts
from featureworks.plans.titles import cast_titles
from featureworks.schema import DATASETS, NUMBER_COLUMNS, TITLE_COLUMNS
from featureworks.sources.tables import read_credits, read_raw_titles


def all_titles(
    spark: SparkSession, folder: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Return the typed title rows of the given datasets (all by default)."""
    return cast_titles(read_raw_titles(spark, folder, datasets)).select(
        "dataset", *TITLE_COLUMNS
    )


def train_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed title rows of the training dataset."""
    return all_titles(spark, folder, ["train"]).drop("dataset")


def all_base_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base rows (titles with crew counts) of all datasets, evaluated lazily."""
    return add_crew_counts(all_titles(spark, folder), read_credits(spark, folder))


def train_base_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base rows of the training dataset, evaluated lazily."""
    return add_crew_counts(train_titles(spark, folder), read_credits(spark, folder))


def number_sql(expr: str) -> str:
    pattern = (
        r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))"
    )
    return f"try_cast(regexp_extract({expr}, '^[[:space:]]*({pattern})[[:space:]]*$', 1) AS DOUBLE)"


def label_sql(expr: str) -> str:
    token = (
        f"lower(regexp_extract({expr}, '^[[:space:]]*([[:alnum:]]+)[[:space:]]*$', 1))"
    )
    return f"MAP(['true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'], [i < 5 FOR i IN range(10)])[{token}]"


def unpivot_sql(source_sql: str, features: Sequence[str], id_columns: str) -> str:
    """Build SQL that unpivots ``features`` into one (``feature``, ``value``) row per input row and feature."""
    structs = ", ".join(
        f"{{'feature': '{feature}', 'value': {feature}::DOUBLE}}"
        for feature in features
    )
    return f"SELECT {id_columns}, unnest([{structs}], recursive := true) FROM ({source_sql})"


TYPED_COLUMNS_SQL = f"""
    tconst, primary_title, original_title,
    {", ".join(f"{number_sql(column)} AS {column}" for column in NUMBER_COLUMNS)},
    {label_sql("label")} AS label
"""

RAW_TITLES_SQL = """
SELECT 'train' AS dataset, * FROM train_titles
UNION ALL BY NAME SELECT 'validation' AS dataset, * FROM validation_titles
UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_titles
"""

CREDITS_SQL = """
SELECT 'directing' AS relation, movie AS tconst, director AS person_id FROM directing
UNION ALL SELECT 'writing', movie, writer FROM writing
"""

CREW_COUNT_COLUMNS_SQL = """
    (SELECT count(*) FROM directing WHERE movie = tconst) AS num_directors,
    (SELECT count(*) FROM writing WHERE movie = tconst) AS num_writers
"""

ALL_TITLES_SQL = f"SELECT dataset, {TYPED_COLUMNS_SQL} FROM ({RAW_TITLES_SQL})"
TRAIN_TITLES_SQL = f"SELECT {TYPED_COLUMNS_SQL} FROM train_titles"
ALL_BASE_ROWS_SQL = f"SELECT *, {CREW_COUNT_COLUMNS_SQL} FROM ({ALL_TITLES_SQL})"
TRAIN_BASE_ROWS_SQL = f"SELECT *, {CREW_COUNT_COLUMNS_SQL} FROM ({TRAIN_TITLES_SQL})"
