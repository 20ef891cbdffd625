"""Compute checksums of the turns and loss-masked text parsed from formatted chats, to audit a training set."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.llm.chat_templates import parse_tagged, unescape
from featureworks.llm.frames import iter_rows

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def digest_chats(examples: DataFrame) -> DataFrame:
    """Return one digest row per conversation rendered by ``format_chats`` with the tagged template.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text that contributes to the loss. Unsplit conversations are hashed without a shuffle. Hashing
    is sequential, so the parts of a split conversation are shuffled to one task and streamed in order.
    """
    schema = StructType(
        [examples.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA).fields]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(iter_rows(batches), itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_digest_conversation(parts)}
            for conv_id, parts in chats
        )
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_parts = (
        examples.where("in_parts")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        examples.where("NOT in_parts")
        .mapInArrow(digest_partition, schema)
        .union(sorted_parts.mapInArrow(digest_partition, schema))
    )


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        formatted = part["formatted"]
        turns = parse_tagged(formatted)
        loss_segments = (
            formatted[span["text_start"] : span["text_end"]]
            for span in part["spans"]
            if span["loss"]
        )
        loss_text = "".join(map(unescape, loss_segments))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, value in zip(counts, (turns, loss_text, formatted)):
            counts[name] += len(value)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
