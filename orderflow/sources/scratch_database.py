"""Scratch database tables of orders, for testing JDBC reads.

Set ``spark.orderflow.jdbc.url`` to choose the database, ``spark.orderflow.jdbc.user`` and
``.password`` if it needs credentials, and ``.table`` to override the generated table name. Without
a URL, the embedded Apache Derby database that ships with Spark is used. Other processes cannot
access it, so it only works in local mode.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, octet_length

from orderflow.schema import TEXT_COLUMNS
from orderflow.sources.jdbc import JdbcSource
from orderflow.sources.scratch import get_run_dir

JDBC_CONF_PREFIX = "spark.orderflow.jdbc."

_DERBY_VARCHAR_LIMIT = 32_672
_ROWS_PER_CONNECTION = 2_000


class ScratchTable(JdbcSource):
    """A table created by this run, and therefore safe to truncate."""

    def refill(self, orders_df: DataFrame) -> None:
        self._write(orders_df, "overwrite", {"truncate": "true"})


def create_scratch_order_table(
    orders_df: DataFrame, empty: bool = False
) -> ScratchTable:
    """Create a table for ``orders_df`` and load its rows unless ``empty`` is true."""
    spark = orders_df.sparkSession

    def get_conf(name: str) -> str | None:
        return spark.conf.get(JDBC_CONF_PREFIX + name, None)

    # Derby would otherwise write a log file into the working directory.
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = get_conf("url") or _build_embedded_derby_url(spark)
    source = ScratchTable(
        spark,
        url,
        table=get_conf("table") or f"orders_{uuid.uuid4().hex}",
        properties={
            name: get_conf(name) for name in ("user", "password") if get_conf(name)
        },
        max_connections=min(
            JdbcSource.max_connections, spark.sparkContext.defaultParallelism
        ),
        rows_per_connection=_ROWS_PER_CONNECTION,
    )
    column_types = (
        _infer_derby_text_types(orders_df) if url.startswith("jdbc:derby:") else None
    )
    source.create(orders_df.where(lit(not empty)), column_types)
    return source


def _build_embedded_derby_url(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    parsed_uri = urlparse((get_run_dir(spark) / "database").uri)
    database = (
        os.path.abspath(parsed_uri.path)
        if parsed_uri.scheme in ("", "file")
        else "memory:orders"
    )
    return f"jdbc:derby:{database};create=true"


def _infer_derby_text_types(orders_df: DataFrame) -> dict[str, str]:
    """Map text columns to VARCHAR where all values fit. The rest become CLOBs, which are slower.

    Spark sends nulls to Derby as CLOBs, so a column containing nulls cannot use VARCHAR.
    """
    length_checks = (
        octet_length(name) <= _DERBY_VARCHAR_LIMIT for name in TEXT_COLUMNS
    )
    violation_counts = orders_df.agg(
        *(count_if(~check.eqNullSafe(True)) for check in length_checks)
    ).first()
    varchar_columns = (
        name for name, count in zip(TEXT_COLUMNS, violation_counts) if not count
    )
    return dict.fromkeys(varchar_columns, f"VARCHAR({_DERBY_VARCHAR_LIMIT})")
