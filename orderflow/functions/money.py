"""Exact arithmetic on monetary amounts. Values are never converted to floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from orderflow.functions.columns import ColumnOrName, as_column
from orderflow.schema import MONEY, MONEY_TOTAL


def total(amount: ColumnOrName = "amount") -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents).cast("decimal(20,0)") / 100).cast(MONEY)
