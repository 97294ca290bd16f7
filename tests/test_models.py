"""Evaluate models on held-out orders."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderflow.functions.times import utc
from orderflow.models.anomalies import score_anomalies
from orderflow.models.cancellation import CancellationModel
from orderflow.models.delivery_time import (
    DEFAULT_MINUTES,
    DeliveryTimeModel,
    deliveries,
)
from orderflow.models.demand import count_daily_orders, forecast_week
from orderflow.models.segments import FEATURES, segment_customers
from orderflow.plans import predictions
from orderflow.plans.predictions import HELD_OUT_FROM
from orderflow.sources.tables import change_log, source_orders
from tests.support import (
    noon_plus,
    to_multiset,
    create_df,
    order,
    collect_records,
    run_sql,
)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_cancellation_model_auc_and_calibration(spark, medium_tables):
    scored = table(predictions.cancellation_model(spark, medium_tables))
    assert scored.cancel_probability.between(0, 1).all()
    labeled = scored.dropna()
    positives = labeled.label.sum()
    rank_sum = labeled.cancel_probability.rank()[labeled.label == 1].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labeled) - positives)
    )
    assert auc >= 0.62
    assert labeled.cancel_probability.mean() == pytest.approx(
        labeled.label.mean(), abs=0.03
    )


def test_cancellation_model_ignores_status_and_handles_unseen_values(spark):
    model = CancellationModel.fit(
        create_df(spark, [order(1, order_status="CANCELLED")] * 50)
    )
    new_orders = [
        order(2, "-1", noon_plus(hours=3), restaurant_name="New", order_status=s)
        for s in ("", "X")
    ]
    [probability] = {
        row.cancel_probability
        for row in model.predict(create_df(spark, new_orders)).collect()
    }
    assert 0.5 < probability < 1


def test_delivery_time_model_beats_median_baseline(spark, medium_tables):
    train_df = change_log(spark, medium_tables).where(
        col("committed_at") < utc("2025-04-19")
    )
    median = table(deliveries(train_df)).actual_minutes.median()
    scored = table(predictions.delivery_time_model(spark, medium_tables)).dropna()
    mae = (scored.actual_minutes - scored.predicted_minutes).abs().mean()
    assert mae <= 0.85 * (scored.actual_minutes - median).abs().mean()


def test_held_out_orders_have_actual_and_predicted_delivery_times(
    spark, awkward_tables
):
    scored_df = predictions.delivery_time_model(spark, awkward_tables)
    sql = """
        SELECT order_id, (
            SELECT (epoch_us(min(committed_at)) - epoch_us(opening.committed_at)) / 60e6
            FROM order_changes WHERE order_id = opening.order_id
                AND change_type = 'update' AND order_status = 'DELIVERED') AS actual_minutes
        FROM (SELECT DISTINCT ON (order_id) * FROM order_changes WHERE change_type = 'insert'
              ORDER BY order_id, log_position) AS opening
        WHERE order_status IS DISTINCT FROM 'DELIVERED' AND committed_at >= '2025-04-19'"""
    assert to_multiset(scored_df.drop("predicted_minutes")) == to_multiset(
        run_sql(awkward_tables, sql)
    )
    assert all(0 < row.predicted_minutes < math.inf for row in scored_df.collect())


def test_delivery_time_model_uses_default_without_training_data(spark, awkward_tables):
    changes_df = change_log(spark, awkward_tables)
    scored_df = DeliveryTimeModel.fit(changes_df.limit(0)).predict(
        deliveries(changes_df)
    )
    assert np.allclose(table(scored_df).predicted_minutes, DEFAULT_MINUTES)


def test_save_and_load_preserve_predictions(spark, small_tables, tmp_path):
    orders_df = source_orders(spark, small_tables)
    changes_df = change_log(spark, small_tables)
    for model_cls, train_df, input_df in [
        (CancellationModel, orders_df, orders_df),
        (DeliveryTimeModel, changes_df, deliveries(changes_df)),
    ]:
        model = model_cls.fit(train_df)
        path = tmp_path / model_cls.__name__
        model.save(spark, path)
        assert to_multiset(
            model_cls.load(spark, path).predict(input_df)
        ) == to_multiset(model.predict(input_df))


def test_forecast_beats_seasonal_naive_baseline(spark, medium_tables):
    forecast = table(predictions.demand_forecast(spark, medium_tables))
    total_abs_error = (forecast.forecast_orders - forecast.actual_orders).abs().sum()
    assert (
        total_abs_error
        <= 0.92 * (forecast.naive_orders - forecast.actual_orders).abs().sum()
    )


def test_forecast_includes_all_known_restaurants_with_actual_counts(
    spark, awkward_tables
):
    orders = [
        row
        for row in collect_records(source_orders(spark, awkward_tables))
        if row["created_at"]
    ]
    counts = Counter(
        (row["restaurant_name"], row["created_at"].toordinal()) for row in orders
    )
    first_day = HELD_OUT_FROM.toordinal()
    expected = [
        (name, date.fromordinal(day), counts[name, day], counts[name, day - 7])
        for name in {name for name, day in counts if day < first_day}
        for day in range(first_day, first_day + 7)
    ]
    forecast = predictions.demand_forecast(spark, awkward_tables).collect()
    assert sorted(row[:4] for row in forecast) == sorted(expected)
    assert all(0 <= row.forecast_orders < math.inf for row in forecast)


def test_forecast_does_not_leak_future_data(spark, small_tables):
    daily_df = count_daily_orders(source_orders(spark, small_tables))
    first_day = HELD_OUT_FROM.date()
    expected_df = forecast_week(daily_df.where(col("date") < first_day), first_day)
    assert to_multiset(forecast_week(daily_df, first_day)) == to_multiset(expected_df)


def test_forecast_falls_back_to_older_history(spark):
    daily_df = count_daily_orders(
        create_df(spark, [order(order_id) for order_id in range(9)])
    )
    assert {
        row.forecast_orders
        for row in forecast_week(daily_df, date(2026, 1, 5)).collect()
    } == {9}


def test_segments_have_low_inertia_and_match_nearest_centroids(spark, medium_tables):
    customers = table(predictions.customer_segments(spark, medium_tables))
    features = customers[list(FEATURES)].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(scaled)), customers.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.55 * (scaled**2).sum()


@pytest.mark.parametrize(
    "amounts", [[], [7, 7], [1, 2, 2], ["1.00", "1.01", "1.02", 9, 9, 900000]]
)
def test_small_inputs_get_one_segment_per_distinct_feature_vector(spark, amounts):
    orders = [
        order(i, amount, customer_name=str(i)) for i, amount in enumerate(amounts)
    ]
    customers = (
        segment_customers(create_df(spark, orders)).orderBy("customer_name").collect()
    )
    assert len({row.segment for row in customers}) == len(set(amounts))
    for row, amount in zip(customers, amounts, strict=True):
        assert row[1:4] == pytest.approx((0, math.log(float(amount)), 1))


def collect_validated_recommendations(spark, data_dir):
    """Return each customer's validated recommendations and their training and holdout restaurants."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for row in collect_records(source_orders(spark, data_dir).dropna()):
        split = train if row["created_at"] < HELD_OUT_FROM else holdout
        split[row["customer_name"]].add(row["restaurant_name"])
    known_restaurants = set().union(*train.values())
    result_df = predictions.restaurant_recommendations(spark, data_dir)
    for row in result_df.orderBy("position").collect():
        recommendations[row.customer_name].append(row)
    assert recommendations.keys() <= train.keys()
    for customer, seen in train.items():
        rows = recommendations[customer]
        assert [row.position for row in rows] == [
            *range(1, min(5, len(known_restaurants - seen)) + 1)
        ]
        assert len(
            {row.restaurant_name for row in rows} & (known_restaurants - seen)
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    recommended_names = {
        customer: {row.restaurant_name for row in rows}
        for customer, rows in recommendations.items()
    }
    return recommended_names, train, holdout


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    recommendations, train, holdout = collect_validated_recommendations(
        spark, medium_tables
    )
    customer_counts = Counter(name for seen in train.values() for name in seen)
    popular = sorted(customer_counts, key=lambda name: (-customer_counts[name], name))
    hits = baseline_hits = 0
    for customer, seen in train.items():
        hits += bool(holdout[customer] & recommendations[customer])
        baseline_hits += bool(
            holdout[customer] & {*[n for n in popular if n not in seen][:5]}
        )
    assert hits > baseline_hits


def test_recommendations_are_limited_to_unseen_restaurants(spark, awkward_tables):
    recommendations, _, _ = collect_validated_recommendations(spark, awkward_tables)
    assert not recommendations["Guest"] and any(recommendations.values())


def test_injected_anomalies_are_flagged_for_review(spark, medium_tables):
    orders_df = source_orders(spark, medium_tables)
    top_item = (
        orders_df.groupBy("restaurant_name", "item", "amount")
        .count()
        .orderBy("count")
        .tail(1)[0]
    )
    normal_order = order(
        0, top_item.amount, restaurant_name=top_item.restaurant_name, item=top_item.item
    )
    normal_order |= {"customer_name": "Ana Example", "order_status": "DELIVERED"}
    # Each synthetic anomaly is a copy of a normal order with one corrupted field.
    injected_orders = [
        normal_order,
        normal_order | {"order_id": -1, "amount": top_item.amount * 100},
        normal_order | {"order_id": -2, "order_status": "DELIVRED"},
        normal_order | {"order_id": -3, "customer_name": "x" * 2000},
    ]
    scored = table(
        score_anomalies(orders_df.union(create_df(spark, injected_orders)))
    ).set_index("order_id")
    assert len(scored) == orders_df.count() + 4
    assert scored.for_review.mean() <= 0.01
    assert scored.for_review[[0, -1, -2, -3]].tolist() == [False, True, True, True]
    assert scored.odd_trait[[-2, -3]].tolist() == ["status", "name_length"]


def test_edge_case_orders_have_finite_anomaly_scores(spark, awkward_tables):
    scored = table(predictions.order_anomaly_scores(spark, awkward_tables))
    assert len(scored) == source_orders(spark, awkward_tables).count()
    assert np.isfinite(scored.anomaly_score).all() and (scored.anomaly_score >= 0).all()
