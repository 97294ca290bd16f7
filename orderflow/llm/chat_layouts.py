"""Normalize JSON chat records into turns, detecting each layout by schema fingerprint.

A record's fingerprint is a hash of all its field paths, such as ``messages[].role``. Each distinct
fingerprint is matched against the declared layouts once, which selects the mapping for all records
that share it. Mappings are declarative and compile to Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    nullif,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from orderflow.llm.columns import let, unused_column_name, with_lookup_struct
from orderflow.llm.storage import store


@dataclass(frozen=True)
class Turn:
    """Maps the texts at ``paths`` to a turn, joined by blank lines. The first path is required."""

    role: str
    paths: Sequence[str]
    optional: bool = False

    def needs(self) -> list[Sequence[str]]:
        """Return the required path groups. A record must have at least one path from each."""
        return [] if self.optional else [self.paths[:1]]

    def turns(self, record: Column) -> Column:
        first, *rest = (_extract_text(record, path) for path in self.paths)
        text = concat_ws("\n\n", first, *(nullif(text, lit("")) for text in rest))
        return when(first.isNotNull(), array(_make_turn(lit(self.role), text)))


@dataclass(frozen=True)
class TurnList:
    """Maps each element of the array at ``path`` to a turn, using the first non-null of ``texts``.

    ``roles`` renames roles. Unmapped roles pass through, and a missing role or text becomes empty.
    """

    path: str
    role: str
    texts: Sequence[str]
    roles: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> list[Sequence[str]]:
        return [
            [f"{self.path}[].{name}" for name in names]
            for names in ([self.role], self.texts)
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = raw_role = coalesce(_extract_text(message, self.role), lit(""))
            for source_role, target_role in self.roles.items():
                role = when(raw_role == source_role, target_role).otherwise(role)
            return _make_turn(
                role,
                coalesce(*(_extract_text(message, t) for t in self.texts), lit("")),
            )

        return transform(_extract_list(record, self.path), to_turn)


@dataclass(frozen=True)
class Layout:
    name: str
    parts: Sequence[Turn | TurnList]


_SYSTEM_TURN = Turn("system", ["system"], optional=True)

# Common layouts in public chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, TurnList("messages", "role", ["content[].text", "content"])],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            TurnList(
                "conversations",
                "from",
                ["value"],
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "parts",
        [TurnList("contents", "role", ["parts[].text"], {"model": "assistant"})],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", ["question"]), Turn("assistant", ["answer"])],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``paths``, ``fingerprint``, ``layout`` and ``turns`` columns for each JSON ``record``.

    Each turn has a non-null ``role`` and ``text``. Fields outside the layout are ignored, and null
    fields are treated as missing. Records that are null, match no layout or cannot be parsed as a
    Spark variant are kept with null turns; use ``summarize_layouts`` to inspect them. Rows are
    mapped independently, so duplicates are preserved. Empty input produces an empty result.
    """
    if len({layout.name for layout in layouts}) != len(layouts) or not layouts:
        raise ValueError("there must be layouts, each with a name of its own")
    df = records.withColumn("paths", _field_paths(col("record").cast("string")))
    df = store(df.withColumn("fingerprint", xxhash64("paths")))
    schemas = df.select("fingerprint", "paths").dropDuplicates(["fingerprint"])
    layout_name = coalesce(
        *(when(_matches_layout(layout), layout.name) for layout in layouts)
    )
    layout_lookup = store(schemas.select("fingerprint", layout_name.alias("layout")))

    def to_turns(record: Column) -> Column:
        return coalesce(
            *(when(col("layout") == x.name, _extract_turns(x, record)) for x in layouts)
        )

    lookup_col = unused_column_name(df, "chosen")
    return (
        with_lookup_struct(df, lookup_col, col("fingerprint"), layout_lookup)
        .withColumn("layout", col(lookup_col)["layout"])
        .withColumn(
            "turns", let(try_parse_json(col("record").cast("string")), to_turns)
        )
        .drop(lookup_col)
    )


def summarize_layouts(normalized_df: DataFrame) -> DataFrame:
    """Count the records returned by ``normalize_turns`` by fingerprint, paths and layout."""
    return normalized_df.groupBy("fingerprint", "paths", "layout").count()


def _field_paths(record: Column) -> Column:
    @arrow_udf("array<string>")
    def field_paths(records: pa.Array) -> pa.Array:
        return pa.array(
            [_sorted_paths(text) for text in records], pa.list_(pa.string())
        )

    return field_paths(record)


def _sorted_paths(record: pa.Scalar) -> list[bytes]:
    try:
        paths = _iter_paths(json.loads(record.as_py() or "null"), "")
        return sorted(
            {path.removeprefix(".").encode(errors="replace") for path in paths}
        )
    except (ValueError, RecursionError):
        return []


def _iter_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield from _iter_paths(child, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from _iter_paths(element, f"{path}[]")
    elif value is not None:
        yield path


def _matches_layout(layout: Layout) -> Column:
    path_groups = (list(group) for part in layout.parts for group in part.needs())
    return reduce(
        and_, (arrays_overlap("paths", lit(g)) for g in path_groups), lit(True)
    )


def _extract_turns(layout: Layout, record: Column) -> Column:
    return flatten(array_compact(array(*(part.turns(record) for part in layout.parts))))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating all elements if the path traverses an array."""
    array_path, array_marker, rest = path.partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(_extract_list(value, array_path), lambda e: _extract_text(e, rest)),
        "",
    )
