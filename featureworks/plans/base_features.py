"""Base feature tables: typed title rows with their director and writer counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.joins import find_hot_keys, left_join_counts, filter_by_keys
from featureworks.operators.ordering import lowest_k, sort_by_key, with_row_index
from featureworks.operators.profile import (
    coverage_counts,
    null_profile,
    numeric_summary,
    value_histogram,
)
from featureworks.operators.reshape import stack_tables, union_by_name
from featureworks.plans.crew import count_crew_by_title
from featureworks.plans.reports import report_findings, report_preview
from featureworks.plans.titles import (
    cast_titles,
    clean_titles,
    invalid_labels,
    load_raw_titles,
    filter_dataset,
    parse_title_records,
)
from featureworks.schema import (
    BASE_COLUMNS,
    BASE_SCHEMA,
    COUNT_COLUMNS,
    DATASETS,
    NUMBER_COLUMNS,
    RELATIONS,
)
from featureworks.session import cached, checkpoint, map_concurrently
from featureworks.sources.storage import (
    materialize,
    read_stored,
    create_small_df,
    write_table,
)

HISTOGRAM_BINS = 15


def base_table_name(dataset: str) -> str:
    return f"{dataset}_features_base"


def add_crew_counts(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Add crew counts to every title row. Aggregating before the join avoids fan-out between directors and writers."""
    return left_join_counts(titles, count_crew_by_title(credits), "tconst")


def build_base_tables(
    raw_titles: DataFrame,
    credits: DataFrame,
    output_dir: str,
    strict: bool = False,
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write one base table per dataset, overwriting existing ones, and return the rows read back from storage.

    All input rows are kept. Only the training table has a label. The ``added`` columns follow the base columns.
    """
    spark = raw_titles.sparkSession
    titles = clean_titles(raw_titles, output_dir, strict)
    counts = count_crew_by_title(credits)
    hot_keys = find_hot_keys(titles, ["tconst"])

    def write_dataset(dataset: str) -> None:
        df = left_join_counts(
            _select_dataset_rows(titles, dataset), counts, "tconst", hot_keys
        )
        write_table(
            df.withColumns(added or {}), f"{output_dir}/{base_table_name(dataset)}"
        )

    with cached(counts):
        map_concurrently(spark, write_dataset, DATASETS)
    return read_base_tables(spark, output_dir)


def append_delivery(
    files: DataFrame, credits: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Append the title shards in ``files``, in any dialect, to the base tables and return the updated tables.

    Appended rows record their ``file_name``, so files that were already loaded are skipped. Existing rows are never
    overwritten or merged. Data quality findings are reported under ``latest_delivery``; with ``strict`` they fail the
    run before anything is appended.
    """
    spark = files.sparkSession
    report_dir = f"{folder}/latest_delivery"

    def read_current_tables() -> DataFrame:
        return union_by_name(
            [
                create_small_df(spark, [], "file_name string"),
                read_base_tables(spark, folder),
            ]
        )

    new_files = files.join(
        read_current_tables().select("file_name").distinct(), "file_name", "left_anti"
    )
    raw_titles = load_raw_titles(parse_title_records(new_files), report_dir, strict)
    report_findings(invalid_labels(raw_titles), report_dir, "invalid_labels", strict)
    titles = cast_titles(raw_titles).withColumnRenamed("source_file", "file_name")
    matching_credits = filter_by_keys(
        credits, titles, "tconst", find_hot_keys(credits, ["tconst"])
    )
    batch_df = materialize(add_crew_counts(titles, matching_credits))

    def append_dataset(dataset: str) -> None:
        _select_dataset_rows(batch_df, dataset).write.mode("append").parquet(
            f"{folder}/{base_table_name(dataset)}"
        )

    map_concurrently(spark, append_dataset, DATASETS)
    return read_current_tables()


def _select_dataset_rows(base_df: DataFrame, dataset: str) -> DataFrame:
    return filter_dataset(
        base_df if dataset == "train" else base_df.drop("label"), dataset
    )


def read_base_table(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read one base table: the base columns, then any extra columns. ``label`` is null outside the training set."""
    return read_stored(
        spark, f"{folder}/{base_table_name(dataset)}", BASE_SCHEMA, further_columns=True
    )


def read_base_tables(
    spark: SparkSession, folder: str, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Read and union several base tables, adding a ``dataset`` column."""
    tables = map_concurrently(
        spark, lambda dataset: read_base_table(spark, folder, dataset), datasets
    )
    return stack_tables(dict(zip(datasets, tables)), "dataset")


def profile_base(base_df: DataFrame, output_dir: str) -> DataFrame:
    """Return a one-row profile with each dataset's row count and statistics for the training set.

    The statistics cover crew coverage, missing values, runtimes and votes. A preview of the training rows is written
    to ``output_dir``.
    """
    report_preview(
        filter_dataset(base_df, "train"), output_dir, base_table_name("train")
    )
    profiles = base_df.groupBy("dataset").agg(
        F.count("*").alias("n_rows"),
        *coverage_counts(
            {relation.role: relation.count_column for relation in RELATIONS}
        ),
        *null_profile(NUMBER_COLUMNS),
        *numeric_summary({"runtime": "runtime_minutes", "votes": "num_votes"}),
    )

    def get_metric(dataset: str, metric: str) -> Column:
        return F.max(F.when(F.col("dataset") == dataset, F.col(metric)))

    profile = profiles.agg(
        *(get_metric(dataset, "n_rows").alias(f"n_{dataset}") for dataset in DATASETS),
        *(
            get_metric("train", metric).alias(metric)
            for metric in profiles.drop("dataset", "n_rows").columns
        ),
    )
    return profile.fillna(
        0, [metric for metric in profile.columns if metric.startswith(("n_", "with_"))]
    )


def crew_histograms(base_df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count the title rows for each of the ``n_bins`` smallest crew counts, per relation."""
    value_counts = checkpoint(value_histogram(base_df, COUNT_COLUMNS))
    lowest_bins = {
        relation.name: lowest_k(
            value_counts.filter(F.col("feature") == relation.count_column),
            n_bins,
            "value",
        )
        for relation in RELATIONS
    }
    histograms = stack_tables(lowest_bins, "relation")
    return histograms.selectExpr(
        "relation", "bigint(value) AS crew_count", "n_rows AS n_movies"
    )


def export_sorted(base_df: DataFrame, path: str) -> DataFrame:
    """Write base rows sorted by title id with a consecutive ``row_index``. Files cover disjoint index ranges."""
    return write_table(
        with_row_index(sort_by_key(base_df.select(*BASE_COLUMNS), "tconst")), path
    )
