"""Template-agnostic chat formatting with loss masks, using incremental rendering.

The template is treated as a black box that maps a list of turns to a string. Turn boundaries are found by rendering
successively longer prefixes of a conversation and comparing consecutive outputs. The text offsets within a turn are
found by rendering the same prefix with a placeholder for the last text. If an output does not start with the previous
one, the template rewrites history (for example, by dropping old reasoning), so the context the model saw at one turn
differs from what it sees later.
"""

from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.chat_templates import Turn, tagged_template
from featureworks.llm.frames import add_columns, column, stored
from featureworks.operators.joins import find_hot_keys, lookup_join
from featureworks.operators.ordering import sort_by_key, with_row_index

Template = Callable[[Sequence[Turn]], str]

_SPAN_TYPE = "struct<role:string,start:bigint,end:bigint,text_start:bigint,text_end:bigint,loss:boolean>"
_EXAMPLES_SCHEMA = f"examples array<struct<formatted:string,spans:array<{_SPAN_TYPE}>>>"
# The placeholders must differ in both their first and last characters, and be unlikely to be altered by a template.
_PLACEHOLDER_TEXTS = ("a", "b")


def format_chats(
    turns: DataFrame,
    template: Template = tagged_template,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render conversations, given as one row per turn, into training examples.

    Each example is a row with ``conv_id``, ``part``, ``version``, the ``formatted`` text, the per-turn ``spans``,
    ``rewrites_history`` and ``in_parts``. A span holds the role, the half-open code point ranges of the turn and of its
    text, and whether that text contributes to the loss. Every turn has a span in exactly one example.

    Most conversations produce one example. To bound task memory, those with more than ``turns_per_part`` turns are
    flagged ``in_parts`` and split into parts of that size, each rendered as a separate chat. When the template rewrites
    history, the previous output is emitted as an example and a new ``version`` starts, so each turn is trained on in
    its original context.

    Turn numbers are only used for ordering and may have gaps (e.g. timestamps). Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as repeated turns. A null role or text is treated as an empty
    string. Rows with a null id form a single conversation.
    """
    if turns_per_part < 1:
        raise ValueError("A part has at least one turn.")
    turn_number = column(turn_col).cast("bigint")
    turn = F.struct(
        F.isnull(turn_number).alias("unnumbered"),
        turn_number.alias("number"),
        *(
            F.coalesce(column(name), F.lit("")).alias(alias)
            for name, alias in ((role_col, "role"), (text_col, "text"))
        ),
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(F.struct(column(id_col).alias("conv_id")), turn).toDF(
        "chat", "turn"
    )
    long_chats = stored(
        df.groupBy("chat")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("chat")
    )
    hot_keys = find_hot_keys(df, ["chat"])
    short_df, long_df = (
        lookup_join(df, long_chats, ["chat"], how, hot_keys)
        for how in ("left_anti", "left_semi")
    )

    examples = _render_parts(
        short_df.withColumn("part", F.lit(0).cast("bigint")),
        template,
        loss_roles,
        in_parts=False,
    )
    if long_chats.isEmpty():
        return examples
    return examples.union(
        _render_parts(
            _assign_part_numbers(long_df, turns_per_part, hot_keys),
            template,
            loss_roles,
            in_parts=True,
        )
    )


def _assign_part_numbers(
    df: DataFrame, turns_per_part: int, hot_keys: Sequence[int]
) -> DataFrame:
    """Assign turns to parts with a range sort, which spreads even one conversation or duplicated row across tasks."""
    sorted_df = sort_by_key(df.select(F.struct("chat", "turn").alias("place")), "place")
    indexed_df = with_row_index(sorted_df.select("place.*"), "position")
    chat_offsets = indexed_df.groupBy("chat").agg(F.min("position").alias("opening"))
    joined_df = lookup_join(indexed_df, chat_offsets, ["chat"], "inner", hot_keys)
    return joined_df.selectExpr(
        "chat", "turn", f"(position - opening) DIV {turns_per_part} AS part"
    )


def _render_parts(
    df: DataFrame, template: Template, loss_roles: Collection[str], in_parts: bool
) -> DataFrame:
    def render_batch(batch: pa.RecordBatch) -> list:
        chats = (
            [(turn["role"], turn["text"]) for turn in chat]
            for chat in batch["turns"].to_pylist()
        )
        return [
            [list(render_incrementally(chat, template, loss_roles)) for chat in chats]
        ]

    parts = df.groupBy("chat.conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    rendered_df = add_columns(
        parts, {"turns": F.col("turns")}, render_batch, _EXAMPLES_SCHEMA, drop=["turns"]
    )
    versions = rendered_df.select(
        "*", F.posexplode("examples").alias("version", "example")
    )
    flags = (
        (F.size("examples") > 1).alias("rewrites_history"),
        F.lit(in_parts).alias("in_parts"),
    )
    return versions.select("conv_id", "part", "version", "example.*", *flags)


def render_incrementally(
    turns: Sequence[Turn], template: Template, loss_roles: Collection[str]
) -> Iterator[dict]:
    """Yield one example for a conversation, plus one for each time the template rewrites history.

    A template may change what follows the last text, such as an end marker that moves with each turn. This does not
    count as a rewrite; the earlier turn then ends where the two outputs diverge.
    """
    previous, spans = "", []
    for n_turns, (role, _) in enumerate(turns, start=1):
        current = template(turns[:n_turns])
        start = _common_prefix_length(previous, current)
        if spans and start < spans[-1]["text_end"]:
            yield {"formatted": previous, "spans": spans}
            spans = []
        text_start, text_end = _locate_text(turns[:n_turns], template, current)
        start = min(start, text_start)
        if spans:
            spans[-1]["end"] = start
        elif n_turns > 1:
            start = text_start
        text_fields = {
            "text_start": text_start,
            "text_end": text_end,
            "loss": role in loss_roles,
        }
        spans.append({"role": role, "start": start, "end": len(current), **text_fields})
        previous = current
    yield {"formatted": previous, "spans": spans}


def _locate_text(
    turns: Sequence[Turn], template: Template, rendered: str
) -> tuple[int, int]:
    """Return the offsets of the last turn's text in ``rendered`` by diffing against renders with placeholder text."""
    probe_a, probe_b = (
        template([*turns[:-1], (turns[-1][0], placeholder)])
        for placeholder in _PLACEHOLDER_TEXTS
    )
    start = min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, rendered),
    )
    probe_a, probe_b, tail = (
        text[start:][::-1] for text in (probe_a, probe_b, rendered)
    )
    return start, len(rendered) - min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, tail)
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix. Binary search keeps the comparisons in native string code."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if right.startswith(left[low:middle], low)
            else (low, middle - 1)
        )
    return low
