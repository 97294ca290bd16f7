"""Pre-filter rows against a large set of order ids without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from orderflow.sources.scratch import materialize

# An 8 MB bitmap. The size is prime so that ids with a constant stride still use every bit.
_BITS = 2**26 - 5


def _word_and_bit() -> tuple[Column, Column]:
    bit_index = pmod("order_id", lit(_BITS)).cast("int")
    return shiftright(bit_index, 6), call_function(
        "shiftleft", lit(1).cast("long"), bit_index % 64
    )


class IdBitmapFilter:
    """A bitmap filter over a table's ids, small enough to broadcast for any number of ids.

    Ids can collide on the same bit, so matches still need an exact check. The false positive rate
    grows with the number of ids. Rows with a null id never match.
    """

    def __init__(self, ids: DataFrame):
        word_index, mask = _word_and_bit()
        words = ids.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        self._words = broadcast(materialize(words))

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return all rows whose id is in the set or collides with an id in the set."""
        return self._rows(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match the filter, the complement of ``suspects``."""
        return self._rows(df, "left_anti")

    def _rows(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` against the bitmap. A semi join reads no rows if the bitmap is empty."""
        word_index, mask = _word_and_bit()
        is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
        return df.join(self._words, is_set, how)
