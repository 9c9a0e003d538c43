"""Prefix-target expansion: one training example per assistant turn, with all preceding turns as context.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Escaping prevents marker injection: a backslash is
inserted after each ``<`` that is followed by zero or more backslashes and a ``|``, and roles are percent-encoded.
Both steps are reversible, and ordinary text is unchanged.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    expr,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwright.llm.batches import limit_arrow_batch_size
from shelfwright.llm.rows import TEXT_EXPR
from shelfwright.toolkit.relational import join_lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BATCH_CHARS = 4 << 20
_LAST_LANE = 2**63 - 1

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_start": pa.int64(),
        "loss_end": pa.int64(),
        "is_whole": pa.bool_(),
    }
)


class _Turn(NamedTuple):
    conv_id: int | None
    lane: int
    is_last_lane: bool
    is_target: bool
    role: str
    text: str


def expand_prefixes(
    conversations: DataFrame, target_role: str = "assistant", turns_per_lane: int = 32
) -> DataFrame:
    """Expand rows of (``conv_id``, ``turn``, ``role``, ``text``) into one example per turn of ``target_role``.

    Each example has ``conv_id``, ``n_turns``, ``text``, and a loss span [``loss_start``, ``loss_end``) in code
    points that covers its last reply. ``is_whole`` flags the example containing the entire conversation. If the
    conversation does not end in a reply, this is an extra example with an empty loss span, so no turn is dropped.

    Output size is quadratic in conversation length. Turns are therefore bucketed by turn number (``lane``), and
    each bucket builds only the examples that end in it, from its own copy of the earlier turns.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last. Turns with duplicate numbers are all kept, ordered by role and then text. Nothing is truncated, so a
    conversation must fit in one row. Other columns are ignored, and empty input produces no examples.
    """
    limit_arrow_batch_size(conversations.sparkSession)
    turns = conversations.selectExpr(
        "struct(bigint(conv_id) AS id) AS conversation",
        "turn",
        f"coalesce(turn div {turns_per_lane}, {_LAST_LANE}) AS own_lane",
        "coalesce(role, '') AS role",
        f"{TEXT_EXPR} AS text",
    )
    buckets = turns.selectExpr("conversation", "own_lane AS lane").distinct()
    buckets = buckets.selectExpr(
        "*", "lane = max(lane) OVER (PARTITION BY conversation) AS is_last_lane"
    )
    replicated_turns = (
        join_lookup(turns, buckets, "conversation", "inner")
        .where("own_lane <= lane")
        .repartition("conversation", "lane")
    )
    sorted_turns = replicated_turns.sortWithinPartitions(
        "conversation.id", "lane", asc_nulls_last("turn"), "role", "text"
    )
    escaped = sorted_turns.select(
        "conversation.id",
        "lane",
        "is_last_lane",
        (col("role") == target_role) & expr("own_lane = lane"),
        url_encode("role"),
        regexp_replace("text", r"<(?=\\*\|)", r"<\\"),
    )
    return escaped.toDF(*_Turn._fields).mapInArrow(
        _expand_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(substring_index(turn, TURN_END, 1), "\n", 2)
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            _unescape(role_and_text[1]).alias("text"),
        )

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse_turn)


def extract_trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    return _unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = (
        _Turn(*values)
        for batch in batches
        for values in zip(*batch.to_pydict().values())
    )
    buffer, n_chars = [], 0
    for _, bucket_turns in itertools.groupby(
        turns, lambda turn: (turn.conv_id, turn.lane)
    ):
        for example in _generate_examples(bucket_turns):
            buffer.append(example)
            n_chars += len(example["text"])
            if n_chars >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, _EXAMPLE_SCHEMA)
                buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _EXAMPLE_SCHEMA)


def _generate_examples(turns: Iterable[_Turn]) -> Iterator[dict]:
    prefix = ""
    for n_turns, (turn, next_turn) in enumerate(
        itertools.pairwise(itertools.chain(turns, [None])), start=1
    ):
        prefix += f"{TURN_START}{turn.role}\n{turn.text}{TURN_END}"
        is_whole = turn.is_last_lane and next_turn is None
        if turn.is_target or is_whole:
            loss_end = len(prefix) - len(TURN_END)
            loss_start = loss_end - len(turn.text) if turn.is_target else loss_end
            yield dict(
                zip(
                    _EXAMPLE_SCHEMA.names,
                    (turn.conv_id, n_turns, prefix, loss_start, loss_end, is_whole),
                )
            )
