"""Preprocessing job that builds the crew tables and base feature tables from a folder of raw files."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.reshape import stack_tables
from featureworks.plans.base_features import (
    base_table_name,
    build_base_tables,
    crew_histograms,
    profile_base,
)
from featureworks.plans.crew import (
    normalize_crew,
    read_all_crew_files,
    read_stored_credits,
)
from featureworks.plans.reports import log, report_summary
from featureworks.plans.titles import (
    load_raw_titles,
    filter_dataset,
    read_title_records,
)
from featureworks.schema import COUNT_COLUMNS, DATASETS, RELATIONS, columns_ddl
from featureworks.session import map_concurrently, run_concurrently
from featureworks.sources.storage import is_complete, read_stored, create_small_df

CREW_TABLES = tuple(relation.clean_table for relation in RELATIONS)
BASE_TABLES = tuple(base_table_name(dataset) for dataset in DATASETS)

_HISTORY_SCHEMA = "run_no int, table_name string, exit_code int, written boolean, n_rows bigint, n_credits bigint"


def preprocess(
    spark: SparkSession,
    raw: str,
    output: str,
    *,
    skip_normalize: bool = False,
    skip_build: bool = False,
    strict: bool = False,
    detect_dialects: bool = True,
) -> None:
    """Normalise the crew files in ``raw``, then build the base tables from its title shards and the crew tables.

    Each step overwrites only its own tables in ``output``, so an interrupted run can be resumed by skipping the
    completed steps. With ``strict``, a rejected file, a rejected record or an invalid label fails the run.
    Without ``detect_dialects``, every shard is parsed as comma-delimited with double quotes.
    """
    if not skip_normalize:
        files = read_all_crew_files(spark, raw)
        map_concurrently(
            spark,
            lambda relation: normalize_crew(files[relation], relation, output, strict),
            RELATIONS,
        )
    if not skip_build:
        credits = read_stored_credits(spark, output)
        raw_titles = load_raw_titles(
            read_title_records(spark, raw, detect_dialects), output, strict
        )
        base = build_base_tables(raw_titles, credits, output, strict)
        run_concurrently(
            spark,
            lambda: report_summary(profile_base(base, output), output, "base_profile"),
            lambda: report_summary(
                crew_histograms(filter_dataset(base, "train")),
                output,
                "crew_count_histograms",
            ),
        )


def run_with_exit_code(job: Callable[[], object]) -> int:
    """Run a job and return an exit code for a scheduler: 0 on success, or 1 after logging the error."""
    try:
        job()
    except Exception as error:
        log.error("The job failed: %s", error)
        log.debug("Where it failed:", exc_info=True)
        return 1
    return 0


def collect_run_history(
    spark: SparkSession, raw: str, output: str, runs: Sequence[Mapping[str, bool]]
) -> DataFrame:
    """Run preprocessing once per set of options and return the state of every table in ``output`` after each run.

    A table is recounted only when its files have changed.
    """
    history, counts = [], {}
    previous_files = {
        name: set(table.inputFiles())
        for name, table in _read_stored_tables(spark, output).items()
    }
    for run_no, options in enumerate(runs, start=1):
        exit_code = run_with_exit_code(
            partial(preprocess, spark, raw, output, **options)
        )
        tables = _read_stored_tables(spark, output)
        # Every write generates new file names, so a change in names means this run wrote the table.
        files = {name: set(table.inputFiles()) for name, table in tables.items()}
        counts = {
            name: cached
            for name, cached in counts.items()
            if files.get(name) == previous_files[name]
        }
        counts |= _count_table_rows(
            {name: table for name, table in tables.items() if name not in counts}
        )
        for name in CREW_TABLES + BASE_TABLES:
            n_rows, n_credits = counts.get(name, (None, None))
            written = files.get(name) != previous_files.get(name)
            history.append(
                (
                    run_no,
                    name,
                    exit_code,
                    written,
                    n_rows,
                    n_credits if name in BASE_TABLES else None,
                )
            )
        previous_files = files
    return create_small_df(spark, history, _HISTORY_SCHEMA)


def _read_stored_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    paths = {name: f"{output}/{name}" for name in CREW_TABLES + BASE_TABLES}
    counts_schema = columns_ddl(COUNT_COLUMNS, "bigint")
    return {
        name: read_stored(spark, path, counts_schema)
        for name, path in paths.items()
        if is_complete(spark, path)
    }


def _count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    counts = dict.fromkeys(tables, (0, 0))
    if tables:
        total_credits = F.sum(sum(F.col(column) for column in COUNT_COLUMNS))
        totals = (
            stack_tables(tables, "name")
            .groupBy("name")
            .agg(F.count("*"), total_credits)
            .collect()
        )
        counts.update({name: (n_rows, n_credits) for name, n_rows, n_credits in totals})
    return counts
