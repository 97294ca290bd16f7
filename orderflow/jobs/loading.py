"""Load insert statements into a file-based order table, enforcing database-style constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.constraints import accepted_orders, find_constraint_violations
from orderflow.sources.files import StagingPath, Location, PathLike
from orderflow.sources.orders import FileSource

log = logging.getLogger(__name__)


def load_inserts(
    table: FileSource, inserts: DataFrame, load_name: str, rejections_path: PathLike
) -> DataFrame:
    """Append the statements that satisfy all constraints and return the violations of the rest.

    One invalid row rejects its entire statement. Rejections are written to
    ``rejections_path/load_name`` before anything is appended. The load is idempotent: rerunning it
    with the same name completes any remaining work without adding duplicates.
    """
    reports_dir = Location(table.spark, rejections_path)
    report_path = reports_dir / load_name
    existing = table.read()
    if not report_path.exists():
        staging = StagingPath(reports_dir)
        find_constraint_violations(inserts, existing).write.parquet(
            staging.location.uri
        )
        staging.publish_as(report_path)
    rejections = table.spark.read.parquet(report_path.uri)

    if not table.has_batch(load_name):
        ids = existing.select("order_id").union(inserts.select("order_id"))
        max_id = ids.agg(F.max("order_id")).first()[0] or 0
        table.append(accepted_orders(inserts, rejections, max_id), load_name)
    log.info(
        "loaded %s; its rejected statements are listed in %s", load_name, report_path
    )
    return rejections
