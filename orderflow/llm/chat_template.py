"""Render chat turns as training text with a loss mask, in a format that round-trips losslessly.

Roles and texts are escaped by inserting a backslash inside every control token and before every
backslash. Content therefore cannot open or close a turn, and unescaping restores the original.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderflow.llm.arrays import sizes_to_bounds, bounds_to_row_indices
from orderflow.llm.columns import let, sanitized_text


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``separator``, text and ``end``.

    ``reserved`` lists other strings that public tokenizers treat as control tokens. Loss is
    computed on the text of ``learned_roles`` turns, plus their end tokens if ``learn_end`` is set.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned_roles: Sequence[str] = ("assistant",)
    learn_end: bool = False

    def __post_init__(self) -> None:
        tokens = self._controls()
        first_chars = {token[:1] for token in tokens}
        for token in tokens:
            is_prefix = sum(other.startswith(token) for other in tokens) > 1
            if (
                len(token) < 2
                or "\\" in token
                or first_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{token!r} is too short, has a backslash, or can overlap"
                )

    def _controls(self) -> list[str]:
        return [self.start, self.separator, self.end, *self.reserved]

    def escape(self, text: Column) -> Column:
        patterns = (
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in self._controls()
        )
        return regexp_replace(text, "|".join([r"(?=\\)", *patterns]), r"\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def to_turn(fields: Column) -> Column:
            role = self.unescape(fields[1])
            text = self.unescape(fields[2])
            return struct(role.alias("role"), text.alias("text"))

        field_delimiter = f"{re.escape(self.start)}|{re.escape(self.separator)}"
        segments = array_remove(split(formatted, re.escape(self.end)), "")
        return transform(
            segments, lambda segment: let(split(segment, field_delimiter), to_turn)
        )


def collect_turns(messages: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into one ``turns`` array per ``conv_id``.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicates are preserved. A
    null role or text becomes empty, and rows with a null id form one conversation. Like a document,
    each conversation must fit in a single column value.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    content = struct(role, sanitized_text()).alias("content")
    sort_key = struct(col("turn").isNull(), "turn", content)
    turns = sort_array(collect_list(sort_key))["content"]
    return messages.groupBy("conv_id").agg(turns.alias("turns"))


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the template to each row's ``turns``, adding ``formatted`` and ``loss_spans`` columns.

    Each turn from ``learned_roles``, even an empty one, gets a span with a ``start`` and exclusive
    ``end`` in code points. A null role or text becomes empty. Null turns produce nulls, and an
    empty array produces empty text. Rows are formatted independently; empty input yields no rows.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[n], lit(""))) for n in ("role", "text")
        )
        header = concat(lit(template.start), role, lit(template.separator))
        return array(header, text, lit(template.end))

    def build_loss_span(turn: Column, i: Column) -> Column:
        ends = col("loss_spans")
        last_part = 2 if template.learn_end else 1
        span = struct(ends[3 * i].alias("start"), ends[3 * i + last_part].alias("end"))
        return when(turn["role"].isin(*template.learned_roles), span)

    return (
        chats.withColumn("formatted", flatten(transform("turns", render_turn)))
        .withColumn(
            "loss_spans", _running_sums(transform("formatted", lambda p: length(p)))
        )
        .withColumn("loss_spans", array_compact(transform("turns", build_loss_span)))
        .withColumn("formatted", array_join("formatted", ""))
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the text covered by the loss spans, without unescaping it."""

    def join_spans(text: str | None, row_spans: list[dict] | None) -> str | None:
        return text and "".join(text[span["start"] : span["end"]] for span in row_spans)

    @arrow_udf("string")
    def loss_text(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            [join_spans(t.as_py(), s.as_py()) for t, s in zip(texts, batch_spans)],
            pa.string(),
        )

    return loss_text(formatted, spans)


def _running_sums(lengths: Column) -> Column:
    """Compute cumulative sums per array. Spark's array functions would take quadratic time."""

    @arrow_udf("array<bigint>")
    def running_sums(lists: pa.Array) -> pa.Array:
        bounds = sizes_to_bounds(lists.value_lengths().fill_null(0).to_numpy())
        batch_cumsum = sizes_to_bounds(lists.flatten().to_numpy())
        row_cumsum = (
            batch_cumsum[1:] - batch_cumsum[bounds[bounds_to_row_indices(bounds)]]
        )
        return pa.ListArray.from_arrays(bounds.astype(np.int32), row_cumsum)

    return running_sums(lengths)
