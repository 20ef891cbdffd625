"""Streaming jobs over the revision feed, which contains late, out-of-order and duplicate events.

There is no watermark, since a revision counts however late it is. Events are deduplicated by ``revision_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featureworks.functions.features import non_finite_to_null
from featureworks.operators.forest import predict
from featureworks.operators.joins import left_join_counts, filter_by_keys
from featureworks.operators.profile import null_profile, numeric_summary
from featureworks.plans.revisions import get_latest_revisions
from featureworks.plans.scoring import load_model
from featureworks.plans.titles import cast_titles
from featureworks.schema import NUMBER_COLUMNS, TITLE_COLUMNS, TITLE_SCHEMA, columns_ddl
from featureworks.session import cached
from featureworks.sources.commits import CommitTable, merge_latest_by
from featureworks.streaming import batches

LATE_AFTER_HOURS = 24

_N_SALT_BUCKETS = 1024
_DAILY_COUNTS = (
    "n_revisions",
    "n_late",
    *(f"missing_{column}" for column in NUMBER_COLUMNS),
    "n_true",
    "n_false",
)
_DAILY_RUNTIMES = ("min_runtime", "max_runtime", "avg_runtime")


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Return the first event received for each ``revision_id``.

    On a stream, duplicates are dropped only after the shuffle. To avoid skew, a salted pass runs first, so that a
    heavily duplicated revision is partially deduplicated across many tasks before a single task handles the rest.
    """
    salted = revisions.withColumn("_salt", F.spark_partition_id() % _N_SALT_BUCKETS)
    return (
        salted.dropDuplicates(["revision_id", "_salt"])
        .drop("_salt")
        .dropDuplicates(["revision_id"])
    )


class LatestRevisions:
    """Maintains ``titles``: the latest state and revision count of each revised title."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{TITLE_SCHEMA}, revision_id bigint, n_revisions bigint"
        self.titles = CommitTable(
            spark, f"{output}/latest_revisions", schema, merge_latest_by("tconst")
        )

    def start(self, revisions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        deduplicated = deduplicate_revisions(
            revisions.select(*TITLE_COLUMNS, "revision_id", "revised_at")
        )
        return batches.start(
            cast_titles(get_latest_revisions(deduplicated)), self.titles, every
        )


class DailyRevisionProfile:
    """Maintains ``days``: volume, lateness, missing values, labels and runtimes per UTC day of ``revised_at``."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"revised_day date, {columns_ddl(_DAILY_COUNTS, 'bigint')}, {columns_ddl(_DAILY_RUNTIMES, 'double')}"
        self.days = CommitTable(
            spark,
            f"{output}/daily_revision_profile",
            schema,
            merge_latest_by("revised_day"),
        )

    def start(self, revisions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query. A late revision updates the row for its event date."""
        timestamped = revisions.filter(F.isnotnull("revised_at")).drop(
            "tconst", "primary_title", "original_title"
        )
        deduplicated = deduplicate_revisions(cast_titles(timestamped))
        daily_stats = (
            deduplicated.withColumn(
                "finite_runtime", non_finite_to_null(F.col("runtime_minutes"))
            )
            .groupBy(F.col("revised_at").cast("date").alias("revised_day"))
            .agg(
                F.expr("count(*) AS n_revisions"),
                F.expr(
                    f"count_if(received_at > revised_at + INTERVAL {LATE_AFTER_HOURS} HOURS) AS n_late"
                ),
                *null_profile(NUMBER_COLUMNS),
                F.expr("count_if(label) AS n_true"),
                F.expr("count_if(NOT label) AS n_false"),
                *numeric_summary({"runtime": "finite_runtime"}),
            )
        )
        return batches.start(daily_stats, self.days, every)


class RevisionScoring:
    """Appends one prediction per revision to ``predictions``, using a saved model that is never updated."""

    def __init__(
        self, spark: SparkSession, output: str, model_path: str, crew_counts: DataFrame
    ):
        """``crew_counts`` is read for every micro-batch, so it should be a materialized table."""
        schema = "revision_id bigint, tconst string, num_votes double, probability double, prediction boolean"
        self.predictions = CommitTable(spark, f"{output}/revision_predictions", schema)
        self._model = load_model(spark, model_path)
        self._crew_counts = crew_counts

    def start(self, revisions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return batches.start(
            deduplicate_revisions(revisions.drop("label")),
            self.predictions,
            every,
            self._score,
        )

    def _score(self, revisions: DataFrame, batch_id: int) -> None:
        with cached(cast_titles(revisions), now=True) as titles:
            base = left_join_counts(
                titles, filter_by_keys(self._crew_counts, titles, "tconst"), "tconst"
            )
            self.predictions.commit(predict(self._model, base), batch_id)
