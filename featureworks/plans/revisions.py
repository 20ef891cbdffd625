"""Upsert the revision feed into the stored training base table. Each revision is a full snapshot of a title."""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.errors import MissingInputError
from featureworks.operators.joins import (
    find_hot_keys,
    left_join_counts,
    lookup_join,
    filter_by_keys,
)
from featureworks.plans.crew import count_crew_by_title
from featureworks.plans.reports import report_findings
from featureworks.plans.titles import cast_titles
from featureworks.schema import BASE_SCHEMA, CREW_COUNT_SCHEMA, TITLE_COLUMNS
from featureworks.sources.commits import CommitTable
from featureworks.sources.storage import materialize, read_stored, write_table

_IS_REVISION = "revision_id IS NOT NULL"


def revision_order() -> Column:
    """Return the sort key for a title's revisions: ``revised_at`` (nulls first), then ``revision_id``."""
    return F.struct("revised_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest full row for each title id, with its revision count as ``n_revisions``.

    Partial aggregation keeps one row per title in each task, so a frequently revised title does not skew the shuffle.
    """
    by_title = revisions.filter(F.isnotnull("tconst")).groupBy("tconst")
    latest = by_title.agg(
        F.max_by(F.struct("*"), revision_order()).alias("newest"),
        F.count("*").alias("n_revisions"),
    )
    return latest.select("newest.*", "n_revisions")


def batch_by_arrival(revisions: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the revision feed into batches of roughly equal size, ordered by ``received_at``."""
    arrival_ms = F.expr(
        "timestampdiff(MILLISECOND, timestamp_ntz '1970-01-01', received_at)"
    )
    probabilities = [batch / n_batches for batch in range(1, n_batches)]
    quantiles = revisions.select(arrival_ms.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    bounds = pairwise([-math.inf, *quantiles, math.inf])
    return [
        revisions.filter((arrival_ms > lower) & (arrival_ms <= upper))
        for lower, upper in bounds
    ]


class RevisedTitles:
    """A training base table in ``folder`` that supports batch upserts. Each merge writes only the changed titles."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{BASE_SCHEMA}, revision_id bigint, revised_at timestamp_ntz"
        self._table = CommitTable(
            spark, f"{folder}/train_features_revised", schema, _apply_revisions
        )
        self._counts_path = f"{folder}/train_features_revised_crew_counts"
        self._folder = folder

    def create(self, train_titles: DataFrame, credits: DataFrame) -> None:
        """Write typed training rows with their crew counts. The counts are also saved for titles inserted later."""
        if self._table.last_commit() >= 0:
            raise FileExistsError(f"There already is a table in {self._table.path}.")
        counts = write_table(count_crew_by_title(credits), self._counts_path)
        null_metadata = {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp_ntz"),
        }
        self._table.commit(
            left_join_counts(train_titles, counts, "tconst").withColumns(null_metadata),
            0,
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert a batch of raw revisions. Those with a null title id are reported and skipped.

        A revision replaces all rows for its title, or inserts the title, unless an equal or newer revision is stored.
        """
        last_commit = self._table.last_commit()
        if last_commit < 0:
            raise MissingInputError(
                f"There is no table in {self._table.path}; create it first."
            )
        null_key_rows = revisions.filter(F.isnull("tconst")).select(
            "revision_id", "received_at", "primary_title"
        )
        report_findings(
            null_key_rows,
            self._folder,
            f"revisions_without_key/commit={last_commit + 1}",
        )

        incoming = materialize(
            get_latest_revisions(
                revisions.select(*TITLE_COLUMNS, "revision_id", "revised_at")
            )
        )
        existing = self._table.read(
            last_commit,
            lambda rows: filter_by_keys(rows.filter(_IS_REVISION), incoming, "tconst"),
        )
        versions = existing.select("tconst", revision_order().alias("stored"))
        upserts = lookup_join(incoming, versions, ["tconst"]).filter(
            F.isnull("stored") | (revision_order() > F.col("stored"))
        )
        counts = filter_by_keys(
            read_stored(self._table.spark, self._counts_path, CREW_COUNT_SCHEMA),
            incoming,
            "tconst",
        )
        self._table.commit(
            left_join_counts(cast_titles(upserts), counts, "tconst", hot=()),
            last_commit + 1,
        )

    def read(self) -> DataFrame:
        """Return the current snapshot: the base columns plus ``revision_id``, which is null for unrevised rows."""
        return self._table.read().drop("revised_at")


def _apply_revisions(rows: DataFrame) -> DataFrame:
    revisions = rows.filter(_IS_REVISION)
    revised_ids = revisions.select("tconst").distinct()
    originals = rows.filter(F.isnull("revision_id"))
    unchanged = lookup_join(
        originals,
        revised_ids,
        ["tconst"],
        "left_anti",
        find_hot_keys(originals, ["tconst"]),
    )
    return unchanged.unionByName(get_latest_revisions(revisions).drop("n_revisions"))
