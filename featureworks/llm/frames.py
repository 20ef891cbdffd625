"""DataFrame helpers shared by the corpus operators: materialization, and passing a caller's columns through Arrow."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.operators.joins import find_hot_keys, lookup_join
from featureworks.sources.storage import materialize

BATCH_BYTES = 4 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots and backticks are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys. ``df`` must be cheap to scan."""
    return lookup_join(df, lookup_df, [key], how, find_hot_keys(df, [key]))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


class PassthroughColumns:
    """Passes a caller's columns through an operator under positional aliases to avoid name collisions.

    ``rows`` holds the passthrough columns followed by the ``inputs``. Columns listed in ``drop`` are excluded, and
    columns that share a name with a field of ``output_schema`` are replaced by that output.
    """

    def __init__(
        self,
        df: DataFrame,
        inputs: Mapping[str, Column],
        output_schema: str,
        drop: Sequence[str] = (),
    ):
        output_struct = StructType.fromDDL(output_schema)
        excluded = {name.lower() for name in (*output_struct.names, *drop)}
        name_by_alias = {
            f"_{position}": name for position, name in enumerate(df.columns)
        }
        passthrough_cols = [
            alias
            for alias, name in name_by_alias.items()
            if name.lower() not in excluded
        ]
        self.rows = (
            df.select("*", *inputs.values())
            .toDF(*name_by_alias, *inputs)
            .select(*passthrough_cols, *inputs)
        )
        self.schema = StructType(
            [*self.rows.schema.fields[: len(passthrough_cols)], *output_struct.fields]
        )
        self.names = [
            *(name_by_alias[alias] for alias in passthrough_cols),
            *output_struct.names,
        ]
        self.combine = _make_batch_combiner(
            passthrough_cols, to_arrow_schema(self.schema)
        )


def _make_batch_combiner(
    passthrough_cols: Sequence[str], schema: pa.Schema
) -> Callable[[pa.RecordBatch, Sequence], pa.RecordBatch]:
    def combine(batch: pa.RecordBatch, results: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(
                [*(batch[name] for name in passthrough_cols), *results],
                schema,
                strict=True,
            )
        ]
        return pa.record_batch(arrays, names=schema.names)

    return combine


def add_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    compute: Callable[[pa.RecordBatch], Sequence],
    output_schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the ``output_schema`` columns by applying ``compute`` to the ``inputs`` in batches of a few megabytes."""
    passthrough = PassthroughColumns(df, inputs, output_schema, drop)
    combine = passthrough.combine

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (combine(batch, compute(batch)) for batch in split_batches(batches))

    return passthrough.rows.mapInArrow(process_batches, passthrough.schema).toDF(
        *passthrough.names
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most ``BATCH_BYTES`` or a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of ``batches`` as dictionaries, converting a few megabytes at a time."""
    return (row for batch in split_batches(batches) for row in batch.to_pylist())
