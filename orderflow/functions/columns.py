"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a composite sort key that orders by ``columns`` with nulls last."""
    return struct(*(expr for name in columns for expr in (isnull(name), col(name))))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))
