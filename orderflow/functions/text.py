"""Normalization of free-text names and statuses for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, upper

from orderflow.functions.columns import ColumnOrName


def lower_trim_name(name: ColumnOrName) -> Column:
    """Lowercase the name and trim leading and trailing spaces."""
    return lower(trim(name))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim the name, and collapse consecutive spaces."""
    return regexp_replace(lower_trim_name(name), " {2,}", " ")


def normalize_status(status: ColumnOrName) -> Column:
    """Uppercase the status and trim leading and trailing spaces."""
    return upper(trim(status))
