"""Check that estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from orderflow.operators.id_sets import IdBitmap
from orderflow.plans import estimates
from orderflow.plans.common import MESSAGES_SQL, lake_orders
from tests.support import collect_records, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def count_distinct_values(rows, column):
    return len({row[column] for row in rows} - {None})


def test_approx_distinct_counts_by_date_and_overall_are_within_tolerance(
    spark, data_dir
):
    groups = defaultdict(list)
    for row in collect_records(lake_orders(spark, data_dir)):
        groups["date", row["date"]].append(row)
        groups["total", None].append(row)
    result = estimates.approx_distinct_by_date(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        group = groups[row.level, row.date]
        assert row.row_count == len(group)
        assert row.approx_orders == pytest.approx(
            count_distinct_values(group, "order_id"), rel=0.03
        )
        assert row.approx_customers == pytest.approx(
            count_distinct_values(group, "customer_name"), rel=0.03
        )


def test_approx_rolling_customer_counts_are_within_tolerance(spark, data_dir):
    daily_customers = defaultdict(set)
    for row in lake_orders(spark, data_dir).collect():
        if None not in (row.date, row.restaurant_name, row.customer_name):
            daily_customers[row.restaurant_name, row.date.toordinal()].add(
                row.customer_name
            )
    result = estimates.approx_rolling_customers(spark, data_dir).collect()
    assert len(result) == len(daily_customers)
    for row in result:
        trailing_week = [
            daily_customers[row.restaurant_name, row.date.toordinal() - days_ago]
            for days_ago in range(7)
        ]
        assert row.customers_1d == pytest.approx(len(trailing_week[0]), rel=0.03)
        assert row.customers_7d == pytest.approx(
            len(set().union(*trailing_week)), rel=0.03
        )


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        WITH {MESSAGES_SQL}
        SELECT CAST(published_at AS DATE) AS day,
            list_sort(list(epoch_us(published_at) - epoch_us(created_at))) AS lags
        FROM parsed WHERE created_at IS NOT NULL GROUP BY day"""
    lags_by_day = {
        row["day"]: row["lags"] for row in collect_records(run_sql(data_dir, sql))
    }
    result = estimates.approx_publish_lag(spark, data_dir).collect()
    assert len(result) == 3 * len(lags_by_day)
    for row in result:
        lags = lags_by_day[row.publish_date]
        min_rank = bisect_left(lags, row.lag_us) + 1
        max_rank = bisect_right(lags, row.lag_us)
        target_rank = row.percentile * len(lags) / 100
        tolerance = 0.001 * len(lags) + 1
        assert row.messages == len(lags)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


@pytest.mark.parametrize(
    ("order_id", "most_words"),
    [("id - 99", 500), ("id * 40", 20_000), ("xxhash64(id)", 20_000)],
)
def test_id_bitmap_is_exact_for_any_id_distribution(spark, order_id, most_words):
    orders_df = spark.range(30_000).selectExpr(
        f"{order_id} AS order_id", "id % 3 > 0 AS has_landed"
    )
    bitmap = IdBitmap.of(orders_df.where("has_landed"))
    assert bitmap.words.count() <= most_words
    assert bitmap.absent(orders_df).groupBy("has_landed").count().collect() == [
        (False, 10_000)
    ]
