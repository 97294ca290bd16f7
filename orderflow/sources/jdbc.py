"""JDBC source for the orders table.

Queries use standard SQL. ``created_at`` is interpreted as UTC if the column has no time zone.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import TimestampNTZType

from orderflow.functions.times import from_micros, from_utc_ntz, to_utc_ntz
from orderflow.operators.id_sets import IdRange
from orderflow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderflow.sources.cursor import Cursor

_SAMPLES_PER_CONNECTION = 100


@dataclass(frozen=True)
class JdbcSource:
    """Reads orders in parallel, with one JDBC connection per ID range.

    Ranges are balanced by row count rather than ID span, so gaps and outlier IDs do not cause
    partition skew. ``max_connections`` limits the load on the database.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    rows_per_connection: int = 100_000

    def read(self, after: Cursor | None = None) -> DataFrame:
        condition = "1 = 1" if after is None else _after_cursor_predicate(after)
        row_count, max_created_at = self._extent(condition)
        if after is not None:
            # Each connection reads its own snapshot. Without a shared upper bound, a row from a
            # later snapshot could advance the cursor past a row that an earlier one missed.
            condition += f' AND "created_at" <= {_to_timestamp_literal(max_created_at or after.time)}'
        predicates = [
            f"{condition} AND {id_filter}"
            for id_filter in build_id_range_predicates(
                self._cut_points(condition, row_count)
            )
        ]
        return self._orders(predicates)

    def read_ids(self, ranges: Sequence[IdRange]) -> DataFrame:
        """Read the given ID ranges by primary key, without counting or sampling rows."""
        id_count = sum(high - low + 1 for low, high in ranges)
        num_connections = max(
            1, min(self.max_connections, id_count // self.rows_per_connection)
        )
        step = id_count // num_connections + 1
        predicates = [
            f'"order_id" BETWEEN {start} AND {min(high, start + step - 1)}'
            for low, high in ranges
            for start in range(low, high + 1, step)
        ]
        predicate_groups = (
            predicates[index::num_connections] for index in range(num_connections)
        )
        return self._orders(
            [f"({' OR '.join(group) or '1 = 0'})" for group in predicate_groups]
        )

    def create(
        self, orders: DataFrame, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Create the table and load ``orders`` into it, failing if it already exists."""
        column_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in (column_types or {}).items()
        )
        self._write(
            orders,
            "error",
            {"createTableColumnTypes": column_ddl} if column_ddl else {},
        )

    def _write(self, orders: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        options = {
            "numPartitions": str(self.max_connections),
            "batchsize": "10000",
            **options,
        }
        output_df = orders.select(*ORDER_COLUMNS).withColumn(
            "created_at", to_utc_ntz("created_at")
        )
        output_df.write.jdbc(self.url, self.table, mode, {**options, **self.properties})

    def _orders(self, predicates: list[str]) -> DataFrame:
        """Read the orders matching any of the predicates, using one connection per predicate."""
        raw_df = self._query(self.table, predicates)
        orders = raw_df.withColumn("created_at", _to_instant(raw_df, "created_at"))
        return orders.select(*(col(f.name).cast(f.dataType) for f in ORDER_SCHEMA))

    def _query(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _extent(self, condition: str) -> tuple[int, datetime | None]:
        """Query the database for the count and latest ``created_at`` of the matching rows."""
        stats_df = self._query(
            f'(SELECT COUNT(*) AS "matches", MAX("created_at") AS "newest"'
            f" FROM {self.table} WHERE {condition}) extent"
        )
        row_count, max_micros = stats_df.select(
            "matches", unix_micros(_to_instant(stats_df, "newest"))
        ).first()
        return int(row_count), None if max_micros is None else from_micros(max_micros)

    def _cut_points(self, condition: str, row_count: int) -> list[int]:
        """Sample IDs in the database to get the inclusive upper bound of each range but the last."""
        num_connections = min(
            self.max_connections, math.ceil(row_count / self.rows_per_connection)
        )
        if num_connections < 2:
            return []
        stride = math.ceil(row_count / (num_connections * _SAMPLES_PER_CONNECTION))
        sample_df = self._query(
            f'(SELECT "order_id" FROM (SELECT "order_id", ROW_NUMBER() OVER () AS place'
            f" FROM {self.table} WHERE {condition}) numbered WHERE MOD(place, {stride}) = 0) drawn"
        )
        ids = sorted(
            int(row.order_id) for row in sample_df.collect() if row.order_id is not None
        )
        samples_per_range = max(1, math.ceil(len(ids) / num_connections))
        return sorted(set(ids[samples_per_range - 1 : -1 : samples_per_range]))


def build_id_range_predicates(boundaries: list[int]) -> list[str]:
    """Build SQL predicates from ascending ID boundaries, so that each row matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    return [
        f'("order_id" <= {boundaries[0]} OR "order_id" IS NULL)',
        *(
            f'"order_id" > {low} AND "order_id" <= {high}'
            for low, high in pairwise(boundaries)
        ),
        f'"order_id" > {boundaries[-1]}',
    ]


def _after_cursor_predicate(cursor: Cursor) -> str:
    time = _to_timestamp_literal(cursor.time)
    if cursor.order_id is None:
        return f'"created_at" > {time}'
    return f'"created_at" >= {time} AND ("created_at" > {time} OR "order_id" > {cursor.order_id:d})'


def _to_timestamp_literal(timestamp: datetime) -> str:
    naive_utc = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return f"CAST('{naive_utc.isoformat(' ', 'microseconds')}' AS TIMESTAMP)"


def _to_instant(df: DataFrame, column_name: str) -> Column:
    is_ntz = isinstance(df.schema[column_name].dataType, TimestampNTZType)
    return from_utc_ntz(column_name) if is_ntz else col(column_name)
