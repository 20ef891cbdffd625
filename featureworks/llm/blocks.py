"""Aggregate word-level keys across the corpus and join the results back to the documents that contain them.

Shuffling one row per word costs several times the size of the text itself. Instead, documents are hash-partitioned into
blocks of a few megabytes. Each block pre-aggregates its keys and emits one compressed message per key hash range:

1. Each block sends a request listing its distinct keys, each with a value such as its count.
2. Each hash range computes its part of the global aggregate and joins it to the requested keys.
3. The aggregated values are returned to their blocks in request order.

If there are too many blocks for each to write to every range, keys are shuffled in several hops and re-aggregated at
each one. This keeps messages large and limits skew: even the hottest key reaches a task a bounded number of times.

Rows are assigned to blocks by id and sorted, so a task retried after executor loss sees the same block.
All passes reuse a single shuffle of the text.
"""

import math
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.llm.words import group_starts, lengths_to_offsets

BLOCK_BYTES = 8 * 2**20
MAX_FAN_OUT = 8192
FIRST_UNNAMED_RANK = 2**63 - 2**61

_SMALLEST_BLOCK_BYTES = 2**18
_BYTES_PER_ROW = 64
_CELLS = "sender int, receiver int, is_note boolean, packed binary"
_CELL_TYPES = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "is_note": pa.bool_(),
        "packed": pa.binary(),
    }
)


class Request(NamedTuple):
    """A block's distinct keys and their values. Keys are one or more hash columns, sorted by the first.

    ``notes`` holds integer arrays that are passed through to the reply to avoid recomputing them.
    """

    keys: Sequence[np.ndarray]
    values: np.ndarray
    notes: Sequence[np.ndarray] = ()


class Reply(NamedTuple):
    """The aggregate across all blocks for each requested key, along with the request's ``notes``."""

    values: np.ndarray
    notes: Sequence[np.ndarray]


def document_rank(doc_id: Column, text: Column) -> Column:
    """Return a document's sort key: its id or, if that is null, a very large number derived from its text hash."""
    return F.coalesce(
        doc_id.cast("bigint"),
        F.pmod(F.xxhash64(text), F.lit(2**61)) + FIRST_UNNAMED_RANK,
    )


class Blocks:
    """Rows with ``rank`` and ``text`` columns, hash-partitioned into blocks of about ``block_bytes``.

    Sizing the blocks takes one scan. A task needs about thirty times the block size in memory. With ``fill_cores``,
    a small corpus is split into smaller blocks so that it still uses the whole cluster.
    """

    def __init__(
        self, rows: DataFrame, block_bytes: int = BLOCK_BYTES, fill_cores: bool = True
    ):
        n_rows, text_bytes = rows.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        total_bytes = n_rows * _BYTES_PER_ROW + (text_bytes or 0)
        spark = rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        self.count = max(
            1,
            math.ceil(total_bytes / block_bytes),
            fill_cores * min(cores, total_bytes // _SMALLEST_BLOCK_BYTES),
        )
        self._partitions = min(
            self.count,
            max(MAX_FAN_OUT, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        self._rows = rows.withColumn(
            "block", F.pmod(F.xxhash64("rank"), F.lit(self.count)).cast("int")
        )

    def ask(
        self,
        build_request: Callable[..., Request],
        agg_func: np.ufunc,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate all blocks' requests by key and return the replies.

        ``build_request`` receives each block and, if ``replies`` is given, that block's previous ``Reply``.
        """
        route = _Route.among(self.count)

        def send_request(block: pa.RecordBatch, *reply: Reply) -> pa.RecordBatch:
            return route.cells(
                build_request(block, *reply), block["block"][0].as_py(), hop=0
            )

        return self._resolve(
            self.map(send_request, _CELLS, replies), agg_func, route, hop=1
        )

    def map(
        self,
        func: Callable[..., pa.RecordBatch],
        schema: StructType | str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by rank and text, also passing its ``Reply`` if ``replies`` is given."""

        def process_block(rows: pa.Table, *reply: Reply) -> pa.Table:
            (block,) = (
                rows.sort_by([("rank", "ascending"), ("text", "ascending")])
                .combine_chunks()
                .to_batches()
            )
            result = pa.Table.from_batches([func(block, *reply)])
            # Workers are reused across tasks, and each one's Arrow pool would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()
            return result

        blocks = self._grouped(self._rows, "block")
        if replies is None:
            return blocks.applyInArrow(lambda rows: process_block(rows), schema)
        cogrouped = blocks.cogroup(self._grouped(replies, "sender"))
        return cogrouped.applyInArrow(
            lambda rows, messages: process_block(rows, _build_reply(messages)), schema
        )

    def _resolve(
        self, messages: DataFrame, agg_func: np.ufunc, route: "_Route", hop: int
    ) -> DataFrame:
        """Aggregate messages by receiver and return the replies, forwarding partial aggregates until the last hop."""
        by_receiver = self._grouped(messages, "receiver")
        if hop == route.hops:
            return by_receiver.applyInArrow(
                lambda requests: _ReceivedRequests(requests, agg_func).answer(), _CELLS
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [
                    route.cells(
                        _ReceivedRequests(requests, agg_func).table,
                        requests["receiver"][0].as_py(),
                        hop,
                    )
                ]
            )

        def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
            return _ReceivedRequests(requests, agg_func).answer(
                _build_reply(replies).values
            )

        replies = self._resolve(
            by_receiver.applyInArrow(forward_requests, _CELLS), agg_func, route, hop + 1
        )
        return by_receiver.cogroup(self._grouped(replies, "sender")).applyInArrow(
            relay_replies, _CELLS
        )

    def _grouped(self, rows: DataFrame, key: str) -> GroupedData:
        return rows.repartitionById(self._partitions, key).groupBy(key)


class _Route(NamedTuple):
    """Butterfly routing: each hop replaces one base-``fan_out`` digit of the block id with that of the key range id."""

    hops: int
    fan_out: int

    @staticmethod
    def among(n_blocks: int) -> "_Route":
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_blocks)
        return _Route(
            hops, next(fan_out for fan_out in count(1) if fan_out**hops >= n_blocks)
        )

    def cells(self, request: Request, sender: int, hop: int) -> pa.RecordBatch:
        """Serialize a request into one message per receiver, plus one addressed to the sender holding the ``notes``."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        first_ranges = (
            sender - sender % (stride * self.fan_out) + stride * np.arange(self.fan_out)
        )
        lower_bounds = first_ranges.astype(np.uint64) * np.uint64(
            (2**64 - 1) // self.fan_out**self.hops
        )
        leading_key, *other_keys = request.keys
        offsets = np.append(
            np.searchsorted(leading_key, lower_bounds), len(leading_key)
        )
        messages = [(sender, sender, True, compress_arrays(request.notes))]
        for digit in np.flatnonzero(np.diff(offsets)):
            key_slice = slice(offsets[digit], offsets[digit + 1])
            deltas = np.diff(leading_key[key_slice], prepend=np.uint64(0))
            columns = [
                deltas,
                *(key[key_slice] for key in other_keys),
                request.values[key_slice],
            ]
            messages.append(
                (
                    sender,
                    first_ranges[digit] + sender % stride,
                    False,
                    compress_arrays(columns),
                )
            )
        return pa.record_batch(list(map(list, zip(*messages))), schema=_CELL_TYPES)


class _ReceivedRequests:
    """The messages sent to one receiver, with their values aggregated by key in ``table``."""

    def __init__(self, messages: pa.Table, agg_func: np.ufunc):
        self._cells = messages
        self._asking = np.flatnonzero(~messages["is_note"].to_numpy())
        payloads = [
            decompress_arrays(messages["packed"][i].as_py()) for i in self._asking
        ] or [[np.empty(0, np.int64)] * 2]
        self._cuts = lengths_to_offsets([len(deltas) for deltas, *_ in payloads])
        for payload in payloads:
            payload[0] = np.cumsum(payload[0]).view(np.uint64)
        *keys, values = map(np.concatenate, zip(*payloads))
        del payloads
        self._order = np.lexsort(keys[::-1])
        self._heads = group_starts(*(key[self._order] for key in keys))
        aggregates = agg_func.reduceat(values[self._order], self._heads)
        self.table = Request(
            [key[self._order[self._heads]] for key in keys], aggregates
        )

    def answer(self, aggregates: np.ndarray | None = None) -> pa.Table:
        """Return the messages with each key replaced by its value in ``aggregates`` (default: ``table.values``)."""
        joined = np.empty(len(self._order), np.int64)
        group_sizes = np.diff(self._heads, append=len(joined))
        joined[self._order] = np.repeat(
            self.table.values if aggregates is None else aggregates, group_sizes
        )
        packed = self._cells["packed"].to_pylist()
        for i, start, end in zip(self._asking, self._cuts, self._cuts[1:]):
            packed[i] = compress_arrays([joined[start:end]])
        return pa.table([*self._cells.columns[:-1], packed], schema=_CELL_TYPES)


def _build_reply(messages: pa.Table) -> Reply:
    *payloads, notes = messages.sort_by(
        [("is_note", "ascending"), ("receiver", "ascending")]
    )["packed"].to_pylist()
    return Reply(
        np.concatenate(
            [
                np.empty(0, np.int64),
                *(decompress_arrays(payload)[0] for payload in payloads),
            ]
        ),
        decompress_arrays(notes),
    )


def compress_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress integer arrays with zstd. Bytes are grouped by significance so that small values compress well."""
    byte_planes = b"".join(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
        for values in arrays
    )
    header = np.array([len(arrays), *map(len, arrays)], "<i4")
    return header.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress_arrays`` into signed 64-bit integer arrays."""
    (n_arrays,) = np.frombuffer(packed, "<i4", 1)
    offsets = 8 * lengths_to_offsets(np.frombuffer(packed, "<i4", n_arrays, offset=4))
    byte_planes = np.frombuffer(
        pa.decompress(packed[4 + 4 * n_arrays :], offsets[-1], "zstd", asbytes=True),
        np.uint8,
    )
    return [
        byte_planes[start:end].reshape(8, -1).T.ravel().view("<i8")
        for start, end in zip(offsets, offsets[1:])
    ]
