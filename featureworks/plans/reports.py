"""Write and log job reports.

Findings (such as rejected files), summaries, row counts and previews are always written to ``reports/`` in the
job's output folder. Findings are also logged at WARNING level, and the other reports at INFO level.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from featureworks.errors import DataError
from featureworks.operators.ordering import preview
from featureworks.operators.profile import table_shapes
from featureworks.session import run_concurrently
from featureworks.sources.storage import write_table

log = logging.getLogger("featureworks")


def report_findings(
    findings: DataFrame, output: str, name: str, strict: bool = False
) -> DataFrame:
    """Write the findings to the table ``reports/<name>``. With ``strict``, any finding fails the run."""
    path = f"{output}/reports/{name}"
    report = write_table(findings, path)
    log_or_raise_findings(report, path, strict)
    return report


def log_or_raise_findings(findings: DataFrame, path: str, strict: bool = False) -> None:
    """Log the count and a sample of any stored findings. With ``strict``, raise them as a ``DataError`` instead."""
    n_findings = findings.count()
    if n_findings == 0:
        return
    message = f"{n_findings} findings are listed in {path}"
    if strict:
        raise DataError(
            f"{message}, for example:\n{_format_summary(preview(findings))}"
        )
    log.warning(message)
    show("For example", preview(findings))


def report_summary(summary: DataFrame, output: str, name: str) -> DataFrame:
    """Write a small summary table to ``reports/<name>`` and log it."""
    report = write_table(summary, f"{output}/reports/{name}")
    show(name.replace("_", " ").capitalize(), report.orderBy(*report.columns))
    return report


def report_preview(df: DataFrame, output: str, name: str) -> None:
    """Write a five-row preview to ``reports/<name>_preview`` and log it."""
    # Coalesce so that a single task stops once it has enough rows; a plain limit would launch a task per partition.
    show(
        f"Preview of {name}",
        write_table(preview(df.coalesce(1)), f"{output}/reports/{name}_preview"),
    )


def report_contents(tables: Mapping[str, DataFrame], output: str, name: str) -> None:
    """Report the row counts of stored tables as ``<name>_row_counts``, along with a preview of the first table.

    Counting a Parquet table reads only its footers. Observing the write is not an option in Spark 4.1, where a
    session that has used an ``Observation`` can no longer serialize a newly fitted forest for its executors.
    """
    first_table = next(iter(tables.values()))
    row_counts = table_shapes(tables).select("table_name", "n_rows")
    run_concurrently(
        first_table.sparkSession,
        lambda: report_summary(row_counts, output, f"{name}_row_counts"),
        lambda: report_preview(first_table, output, name),
    )


def show(caption: str, summary: DataFrame) -> None:
    """Log a small DataFrame at INFO level."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s:\n%s", caption, _format_summary(summary))


def _format_summary(summary: DataFrame) -> str:
    return summary.toArrow().to_pandas().to_string(index=False, max_colwidth=60)
