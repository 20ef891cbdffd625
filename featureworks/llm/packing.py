"""Pack training examples into sequences using vector bin packing with the dot-product heuristic.

Each sequence has three limits: tokens, segments and loss tokens. Sequences are filled one at a time. Of the chunks
that still fit, the heuristic picks the one whose demand has the largest dot product with the remaining capacity, both
normalized by the limits (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Examples are partitioned into blocks by id, and each block is tokenized and packed by one task. Partitioning depends
only on the data, so the output is deterministic across runs and clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.blocks import BLOCK_BYTES, Blocks, document_rank
from featureworks.llm.frames import PassthroughColumns, broadcast_model, column
from featureworks.llm.tokenizer import TextEncoder

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, loss_tokens bigint, sequence_id bigint, offset bigint"
_SEQUENCES_PER_BLOCK = 2**32
# Each selection scans all pending chunks, so blocks with many short examples are packed in pools of up to this size.
_POOL_SIZE = 4096


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be positive.")


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    fill_gaps: bool = True,
    ids_as_bytes: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize the examples and assign every token to exactly one sequence.

    Each example is encoded as its prompt tokens (excluded from the loss), its text tokens and ``eos_id``. Examples
    that exceed a limit are split into chunks. With ``fill_gaps``, an example is also split to fill a sequence once no
    whole chunk fits. Without it, examples that fit in one sequence are never split, at the cost of some padding.

    Returns one row per chunk: the example's other columns, then ``start`` and ``length`` within the example,
    ``doc_tokens``, ``loss_tokens`` (the number of trailing tokens in the chunk that count toward the loss),
    ``sequence_id``, ``offset`` and ``token_ids``. These overwrite input columns with the same names. A null prompt or
    text is treated as empty. Each row is treated as a separate example, even if it is a duplicate or has a null id.

    ``token_ids`` is an array or, with ``ids_as_bytes``, little-endian 32-bit integers in the token shard format.
    """
    prompt = F.coalesce(column(prompt_col), F.lit("")) if prompt_col else F.lit("")
    text = F.concat_ws("", prompt, column(text_col))
    inputs = {
        "rank": document_rank(column(id_col), text),
        "text": text,
        "prompt_chars": F.length(prompt),
    }
    output_schema = (
        f"{_PIECE_SCHEMA}, token_ids {'binary' if ids_as_bytes else 'array<int>'}"
    )
    passthrough = PassthroughColumns(
        examples, inputs, output_schema, drop=[text_col, prompt_col or text_col]
    )
    combine = passthrough.combine
    encoder = broadcast_model(examples.sparkSession, TextEncoder(tokenizer_path))

    def pack_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds, prompt_tokens = _tokenize(block, encoder.value, eos_id)
        sizes = np.diff(bounds)
        example_idx, start, length, seq_idx, offset = np.array(
            list(place(sizes, prompt_tokens, limits, fill_gaps))
        ).T
        n_loss = _count_loss_tokens(length, prompt_tokens[example_idx] - start)
        sequence_id = block["block"][0].as_py() * _SEQUENCES_PER_BLOCK + seq_idx
        chunks = [
            ids[first : first + n]
            for first, n in zip(bounds[example_idx] + start, length)
        ]
        token_ids = (
            [chunk.astype("<u4").tobytes() for chunk in chunks]
            if ids_as_bytes
            else chunks
        )
        source_rows = block.drop_columns("text").take(example_idx)
        return combine(
            source_rows,
            [start, length, sizes[example_idx], n_loss, sequence_id, offset, token_ids],
        )

    return (
        Blocks(passthrough.rows, block_bytes, fill_cores=False)
        .map(pack_block, passthrough.schema)
        .toDF(*passthrough.names)
    )


def assemble_sequences(chunks: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Aggregate chunks into one row per sequence, with padded ``token_ids``, ``loss_mask`` and ``segment_lengths``.

    The input ``token_ids`` must be arrays, not bytes.
    """
    segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "token_ids"))
    )
    pad_length = (length - F.sum("length")).cast("int")
    grouped_df = chunks.groupBy("sequence_id").agg(
        segments.alias("parts"), pad_length.alias("gap")
    )
    loss_masks = F.expr(
        "transform(parts, p -> transform(p.token_ids, (id, i) -> i >= p.length - p.loss_tokens))"
    )
    return grouped_df.select(
        "sequence_id",
        F.concat(
            F.flatten("parts.token_ids"), F.array_repeat(F.lit(pad_id), F.col("gap"))
        ).alias("token_ids"),
        F.concat(
            F.flatten(loss_masks), F.array_repeat(F.lit(False), F.col("gap"))
        ).alias("loss_mask"),
        F.col("parts.length").alias("segment_lengths"),
    )


def _tokenize(
    block: pa.RecordBatch, encoder: TextEncoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, the example offsets into them, and the prompt lengths in tokens."""
    if pc.max(block["prompt_chars"]).as_py():
        examples = zip(block["text"].to_pylist(), block["prompt_chars"].to_pylist())
        ids, part_bounds = encoder.encode(
            pa.array([part for text, n in examples for part in (text[:n], text[n:])])
        )
        bounds = part_bounds[::2]
        prompt_tokens = np.diff(part_bounds)[::2]
    else:
        ids, bounds = encoder.encode(block["text"])
        prompt_tokens = np.zeros(len(block), np.int64)
    return (
        np.insert(ids, bounds[1:], eos_id),
        bounds + np.arange(len(bounds)),
        prompt_tokens,
    )


def _count_loss_tokens(
    length: np.ndarray, prompt_tokens_left: np.ndarray
) -> np.ndarray:
    return np.maximum(length - np.maximum(prompt_tokens_left, 0), 0)


def place(
    sizes: np.ndarray,
    prompt_tokens: np.ndarray,
    limits: SequenceLimits,
    fill_gaps: bool,
) -> Iterator[tuple[int, ...]]:
    """Pack examples of the given sizes, yielding (example index, start, length, sequence index, offset) per chunk."""
    chunks = []
    for example_idx, (size, n_prompt) in enumerate(
        zip(sizes.tolist(), prompt_tokens.tolist())
    ):
        start = 0
        while start < size:
            length = min(
                size - start,
                limits.tokens,
                max(n_prompt - start, 0) + limits.loss_tokens,
            )
            chunks.append((example_idx, start, length, n_prompt))
            start += length
    pools = np.array_split(np.array(chunks), -(-len(chunks) // _POOL_SIZE))
    sequences = (
        sequence
        for pool in pools
        for sequence in _fill_sequences(pool, limits, fill_gaps)
    )
    for seq_idx, sequence in enumerate(sequences):
        for example_idx, start, length, offset in sequence:
            yield example_idx, start, length, seq_idx, offset


def _fill_sequences(
    pool: np.ndarray, limits: SequenceLimits, fill_gaps: bool
) -> Iterator[list[tuple[int, ...]]]:
    example_idx, start, length, n_prompt = pool.T.copy()
    n_loss = _count_loss_tokens(length, n_prompt - start)
    while length.any():
        sequence = []
        tokens_left = limits.tokens
        loss_tokens_left = limits.loss_tokens
        while tokens_left and (segments_left := limits.segments - len(sequence)):
            dot_product = (
                length * (tokens_left / limits.tokens**2)
                + n_loss * (loss_tokens_left / limits.loss_tokens**2)
                + segments_left / limits.segments**2
            )
            fits = (length > 0) & (length <= tokens_left) & (n_loss <= loss_tokens_left)
            best = np.argmax(dot_product * fits)
            n_packed = length[best] * fits[best]
            if fill_gaps and not n_packed:
                max_prefix = np.minimum(
                    np.minimum(length, tokens_left),
                    np.maximum(n_prompt - start, 0) + loss_tokens_left,
                )
                best = np.argmax(max_prefix)
                n_packed = max_prefix[best]
            if not n_packed:
                break
            sequence.append(
                (example_idx[best], start[best], n_packed, limits.tokens - tokens_left)
            )
            n_loss_packed = _count_loss_tokens(n_packed, n_prompt[best] - start[best])
            tokens_left = tokens_left - n_packed
            loss_tokens_left = loss_tokens_left - n_loss_packed
            start[best], length[best], n_loss[best] = (
                start[best] + n_packed,
                length[best] - n_packed,
                n_loss[best] - n_loss_packed,
            )
        yield sequence
