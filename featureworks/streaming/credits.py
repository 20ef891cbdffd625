"""Incrementally maintain crew counts and base rows from credits and titles arriving in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureworks.operators.joins import find_hot_keys, left_join_counts, filter_by_keys
from featureworks.operators.reshape import stack_tables
from featureworks.plans.crew import count_crew_by_title
from featureworks.plans.titles import cast_titles
from featureworks.schema import (
    BASE_SCHEMA,
    COUNT_COLUMNS,
    CREW_COUNT_SCHEMA,
    TITLE_COLUMNS,
)
from featureworks.session import cached
from featureworks.sources.commits import CommitTable, merge_latest_by, merge_sum_by
from featureworks.streaming import batches


class LiveCrewCounts:
    """Maintains ``counts``, the director and writer counts for every credited title id."""

    def __init__(self, spark: SparkSession, output: str):
        self.counts = CommitTable(
            spark,
            f"{output}/live_crew_counts",
            CREW_COUNT_SCHEMA,
            merge_latest_by("tconst"),
        )

    def start(self, credits: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return batches.start(count_crew_by_title(credits), self.counts, every)


class LiveBaseTable:
    """Maintains the training base table. Titles are inserted on arrival and updated when credits arrive later.

    Credits are stored as counts, even if their title has not arrived yet. Every title row gets a unique ``row_id``,
    so an upsert replaces only that row and rows with duplicate title ids are never grouped together.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.rows = CommitTable(
            spark,
            f"{output}/live_base",
            f"row_id string, {BASE_SCHEMA}",
            merge_latest_by("row_id"),
        )
        self.credits = CommitTable(
            spark,
            f"{output}/live_base_credits",
            CREW_COUNT_SCHEMA,
            merge_sum_by("tconst"),
        )
        self._stored_hot: set[int] | None = None

    def start(
        self, raw_titles: DataFrame, credits: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Both inputs share one query, and therefore one micro-batch order."""
        events = {
            "title": raw_titles.select(*TITLE_COLUMNS),
            "credit": credits.select("relation", "tconst"),
        }
        return batches.start(
            stack_tables(events, "kind"), self.rows, every, self._store
        )

    def read(self) -> DataFrame:
        """Return the current base rows."""
        return self.rows.read().drop("row_id")

    def _store(self, events: DataFrame, batch_id: int) -> None:
        with cached(events):
            # Committing the credits materializes the cache, so the plans below have size statistics for the batch.
            batch_counts = self.credits.commit(
                _sort_by_id(count_crew_by_title(events.filter("kind = 'credit'"))),
                batch_id,
            )
            new_titles = cast_titles(
                events.filter("kind = 'title'").select(*TITLE_COLUMNS)
            )
            hot_keys = self._hot_ids(new_titles, batch_id)

            # Upsert existing rows that gain credits, plus new rows. Both start from the previous batch's counts.
            existing_rows = self.rows.read(
                batch_id - 1,
                lambda df: filter_by_keys(df, batch_counts, "tconst", hot_keys),
            )
            previous_counts = self.credits.read(
                batch_id - 1, lambda df: filter_by_keys(df, new_titles, "tconst")
            )
            new_rows = new_titles.withColumn(
                "row_id",
                F.concat_ws("-", F.lit(batch_id), F.monotonically_increasing_id()),
            )
            upserts = existing_rows.unionByName(
                left_join_counts(new_rows, previous_counts, "tconst", hot_keys)
            )

            deltas = batch_counts.toDF(
                "tconst", *(f"added_{column}" for column in COUNT_COLUMNS)
            )
            updated_counts = {
                column: F.col(column) + F.col(f"added_{column}")
                for column in COUNT_COLUMNS
            }
            self.rows.commit(
                _sort_by_id(
                    left_join_counts(upserts, deltas, "tconst", hot_keys).withColumns(
                        updated_counts
                    )
                ),
                batch_id,
            )

    def _hot_ids(self, new_titles: DataFrame, batch_id: int) -> list[int]:
        """Return the hot join keys of the batch and the stored rows. Stored rows are only rescanned periodically."""
        if self._stored_hot is None or batch_id % self.rows.snapshot_every == 0:
            self._stored_hot = set(
                find_hot_keys(self.rows.unmerged(batch_id - 1), ["tconst"])
            )
        self._stored_hot.update(find_hot_keys(new_titles, ["tconst"]))
        return sorted(self._stored_hot)


def _sort_by_id(df: DataFrame) -> DataFrame:
    """Sort each partition by title id, so Parquet pages cover narrow id ranges and lookups can skip most pages."""
    return df.sortWithinPartitions("tconst")
