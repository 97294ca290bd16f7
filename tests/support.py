"""Helpers for building test data and comparing results. All orders are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from orderflow.functions.times import utc
from orderflow.schema import MESSAGE_SCHEMA, ORDER_SCHEMA, build_schema
from orderflow.session import session_setting
from orderflow.sources.tables import TABLE_SCHEMAS, get_table_path

NOON = utc("2025-03-09 12:00:00")
PARTITIONED_ORDER_SCHEMA = build_schema(ORDER_SCHEMA, date=DateType())


def noon_plus(**offset) -> datetime:
    return NOON + timedelta(**offset)


def order(order_id, amount="10.00", created_at=NOON, **other) -> dict:
    return {
        "order_id": order_id,
        "customer_name": "Ana",
        "restaurant_name": "Corner Deli",
        "item": "Soup",
        "amount": None if amount is None else Decimal(amount),
        "order_status": "PLACED",
        "created_at": created_at,
        **other,
    }


def with_partition_date(row: dict) -> dict:
    """Return the order with a ``date`` partition value from ``created_at``, unless already set."""
    return {"date": row["created_at"] and row["created_at"].date(), **row}


def payload(row: dict) -> bytes:
    def serialize_value(value):
        return float(value) if isinstance(value, Decimal) else value.isoformat()

    return json.dumps(row, default=serialize_value).encode()


def make_message(
    offset: int, content: dict | bytes | None, published_at=NOON, partition=0
) -> dict:
    return {
        "topic_partition": partition,
        "message_offset": offset,
        "published_at": published_at,
        "payload": payload(content) if isinstance(content, dict) else content,
    }


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(
    spark, rows: list[dict], schema: StructType | str = ORDER_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, spark_schema), spark_schema)


def create_partitioned_orders_df(spark, rows: list[dict]) -> DataFrame:
    return create_df(
        spark, [with_partition_date(row) for row in rows], PARTITIONED_ORDER_SCHEMA
    )


def create_messages_df(spark, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, MESSAGE_SCHEMA)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return tuple(value) if isinstance(value, list) else value


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, normalizing timestamps to UTC."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def to_multiset(rows: DataFrame | pa.Table | list[dict]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(
        tuple(
            sorted(
                (k, round(v, 9) if isinstance(v, float) else v) for k, v in row.items()
            )
        )
        for row in (rows if isinstance(rows, list) else collect_records(rows))
    )


def collect_order_ids(df: DataFrame) -> list:
    return [row.order_id for row in df.select("order_id").orderBy("order_id").collect()]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the exported tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def read_data_files(folder) -> dict[str, bytes]:
    """Return the contents of each data file in a lake's date partitions, keyed by relative path."""
    files = Path(folder).glob("date=*/[!._]*")
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


@contextmanager
def stopping_after(monkeypatch, *methods: tuple[type, str]):
    """Inject a failure after any of ``methods`` returns and expect the streaming query to fail."""

    def inject_failure(method):
        def call_and_raise(*args, **kwargs):
            method(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        return call_and_raise

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        for cls, name in methods:
            patch.setattr(cls, name, inject_failure(getattr(cls, name)))
        yield


def get_physical_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


@contextmanager
def shuffled_bytes(spark, monkeypatch):
    """Record the uncompressed size of each shuffle for DataFrames written within the block."""
    sizes = []
    original_init = DataFrameWriter.__init__

    def record_shuffle_sizes(node):
        if node.nodeName() == "Exchange":
            sizes.append(node.metrics().apply("dataSize").value())
        for child_index in range(node.children().size()):
            record_shuffle_sizes(node.children().apply(child_index))

    def measure_and_init(writer, df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        record_shuffle_sizes(plan)
        original_init(writer, df)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", measure_and_init)
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            yield sizes


@contextmanager
def stage_reads(spark, folder: Path):
    """Count input records for each stage run within the block, using an event log in ``folder``."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    records_read = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield records_read
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            records_read[event["Stage ID"]] += event["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]
