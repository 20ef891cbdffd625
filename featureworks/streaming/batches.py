"""Run a stream in micro-batches with exactly-once semantics.

Spark logs each batch's input before running it and replays the last batch on restart. Each batch is committed under
its batch ID and skipped if that commit already exists, so a replay neither loses nor duplicates rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featureworks.plans.reports import log_or_raise_findings
from featureworks.sources.commits import CommitTable

# Late data is never dropped, so state grows with the number of keys. RocksDB keeps it on disk and uploads only changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


def start(
    stream: DataFrame,
    table: CommitTable,
    every: str | None = None,
    write_batch: Callable[[DataFrame, int], object] | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch's new and updated rows to ``table``, which also holds the checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. If set, the query runs until stopped; otherwise it stops
    after processing all available data. ``write_batch`` replaces the default commit. It may also write to other
    tables, but must commit to ``table`` last.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            # A replayed batch must still be computed, or the stream's state would not advance.
            batch.write.format("noop").mode("append").save()
        else:
            (write_batch or table.commit)(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _QUERY_START_LOCK, _session_defaults(
        stream.sparkSession, _STATE_STORE_DEFAULTS
    ):
        return writer.option("checkpointLocation", get_checkpoint_path(table)).start()


def get_checkpoint_path(table: CommitTable) -> str:
    """Return the checkpoint location of the stream that writes to ``table``."""
    return f"{table.path}/_checkpoint"


def quarantine(table: CommitTable, findings: DataFrame, batch_id: int) -> None:
    """Commit a batch's findings and log their count without failing the stream."""
    log_or_raise_findings(table.commit(findings, batch_id), table.path)


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any settings not already set in the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
