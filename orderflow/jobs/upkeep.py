"""Run all routine lake maintenance as a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.jobs import repairs
from orderflow.jobs.compaction import compact
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.sources.lake import Lake


def run_maintenance(
    lake: Lake, source: DataFrame, totals: DailyTotals | None = None
) -> None:
    """Compact, deduplicate, fix mispartitioned rows, sync with the source and refresh daily totals.

    Each step is self-contained, so an interrupted run can simply be restarted.
    """
    compact(lake)
    repairs.deduplicate(lake)
    repairs.refile(lake)
    repairs.synchronize(lake, source)
    if totals:
        totals.follow(lake)
