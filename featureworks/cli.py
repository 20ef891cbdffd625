"""The command line. Every command exits with 0 on success, or with 1 and the reason."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.forest import DEPTH_LIMIT, ForestSettings
from featureworks.operators.search import N_TRIALS, PARALLEL_FITS
from featureworks.plans.base_features import (
    append_delivery,
    read_base_table,
    read_base_tables,
)
from featureworks.plans.crew import read_stored_credits
from featureworks.plans.derived_features import DERIVED_FEATURES
from featureworks.plans.monitoring import evaluate_delivery
from featureworks.plans.preprocess import run_with_exit_code, preprocess
from featureworks.plans.reports import log
from featureworks.plans.scoring import run_project, score_hidden
from featureworks.plans.title_text import build_title_vectors
from featureworks.plans.titles import read_title_files
from featureworks.plans.training import default_model_path, train_classifier
from featureworks.queries import (
    crew_network,
    features,
    modelling,
    preprocessing,
    quality,
    streams,
    tables,
    updates,
)
from featureworks.schema import HIDDEN_DATASETS, NUMERIC_FEATURES
from featureworks.session import get_or_create_session
from featureworks.sources.storage import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        preprocessing,
        tables,
        features,
        quality,
        crew_network,
        modelling,
        updates,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(options.log_level)
    return run_with_exit_code(lambda: options.run(get_or_create_session(), options))


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn raw CSV and JSON files into crew tables and base feature tables."""
    preprocess(
        spark,
        options.raw,
        options.folder,
        skip_normalize=options.skip_normalize,
        skip_build=options.skip_build,
        strict=options.strict,
        detect_dialects=options.detect_dialects,
    )


def _append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append further title shards, in any dialects, to the stored base tables."""
    files = read_title_files(spark, options.shards)
    credits = read_stored_credits(spark, options.folder)
    append_delivery(files, credits, options.folder, options.strict)


def _vectorize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store TF-IDF vectors of the titles in the base tables."""
    build_title_vectors(read_base_tables(spark, options.folder), options.folder)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare numeric, title and combined forests on a holdout, and save the combined one."""
    train_classifier(
        spark,
        options.folder,
        _build_forest_settings(options),
        tune=options.tune,
        n_trials=options.trials,
        parallelism=options.parallel_fits,
        numbers=options.numbers,
        save_path=options.save,
        strict=options.strict,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store predictions for the validation and test titles, from a saved model."""
    unlabelled_tables = read_base_tables(spark, options.folder, HIDDEN_DATASETS)
    score_hidden(
        options.model or default_model_path(options.folder),
        unlabelled_tables,
        options.folder,
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Judge a saved model on a later delivery of labelled titles."""
    train_df = read_base_table(spark, options.folder, "train")
    evaluate_delivery(
        options.model or default_model_path(options.folder),
        options.delivery,
        train_df,
        options.output,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preprocess, train the combined forest and score, in one go."""
    run_project(
        spark,
        options.raw,
        options.folder,
        _build_forest_settings(options),
        options.strict,
        options.detect_dialects,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, and show or store its result."""
    result = QUERIES[options.name](spark, options.tables)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=60)


def _build_forest_settings(options: argparse.Namespace) -> ForestSettings:
    limits = dict(
        max_depth=options.max_depth,
        max_bins=options.max_bins,
        max_fit_rows=options.max_fit_rows or None,
    )
    return ForestSettings(n_trees=options.trees, seed=options.seed, **limits)


def _build_parser() -> argparse.ArgumentParser:
    raw_args, folder_args, strict_args, forest_args, model_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    raw_args.add_argument("raw", help="the folder of delivered files, loose or packed")
    raw_args.add_argument(
        "--detect-dialects",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="detect each shard's separator and quote, as by default, or assume commas and double quotes",
    )
    folder_args.add_argument(
        "folder", help="the folder of stored tables, reports and models"
    )
    strict_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty input instead of reporting it",
    )
    forest_args.add_argument(
        "--trees", type=int, default=ForestSettings.n_trees, help="default: %(default)s"
    )
    forest_args.add_argument(
        "--max-depth",
        type=int,
        help=f"default: {DEPTH_LIMIT}, the deepest that MLlib grows",
    )
    forest_args.add_argument(
        "--max-bins",
        type=int,
        default=ForestSettings.max_bins,
        help="thresholds per feature; default: %(default)s",
    )
    forest_args.add_argument(
        "--max-fit-rows",
        type=int,
        default=ForestSettings.max_fit_rows,
        help="the most rows that a forest learns from, or 0 for all; default: all",
    )
    model_args.add_argument(
        "--model", help="the saved model; default: the untuned one in the folder"
    )
    forest_args.add_argument(
        "--seed", type=int, default=ForestSettings.seed, help="default: %(default)s"
    )

    parser = argparse.ArgumentParser(prog="featureworks", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("preprocess", _preprocess, raw_args, folder_args, strict_args)
    command.add_argument(
        "--skip-normalize", action="store_true", help="reuse the stored crew tables"
    )
    command.add_argument(
        "--skip-build", action="store_true", help="stop after the crew tables"
    )

    command = add_command("append", _append, folder_args, strict_args)
    command.add_argument(
        "shards", help="the folder of further title shards, loose or packed"
    )

    add_command("vectorize", _vectorize, folder_args)

    command = add_command("train", _train, folder_args, forest_args, strict_args)
    command.add_argument(
        "--tune",
        action="store_true",
        help="search for settings, overriding trees and depth",
    )
    command.add_argument(
        "--trials",
        type=int,
        default=N_TRIALS,
        help="settings to try; default: %(default)s",
    )
    command.add_argument(
        "--parallel-fits",
        type=int,
        default=PARALLEL_FITS,
        help="while tuning; default: %(default)s",
    )
    command.add_argument(
        "--save", help="where to save the model; default: under models/ in the folder"
    )
    command.add_argument(
        "--numbers",
        nargs="+",
        default=NUMERIC_FEATURES,
        metavar="COLUMN",
        help=f"numeric columns of the stored table, by default %(default)s, or any of: {', '.join(DERIVED_FEATURES)}",
    )

    add_command("score", _score, folder_args, model_args)

    command = add_command("evaluate", _evaluate, folder_args, model_args)
    command.add_argument("delivery", help="the raw folder of the later delivery")
    command.add_argument("output", help="where its tables and the scores go")

    add_command("run", _run, raw_args, folder_args, forest_args, strict_args)

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("tables", help="the folder of input tables")
    command.add_argument(
        "--output", help="store the whole result here instead of showing its first rows"
    )
    return parser
