"""Tests for models, using exact solutions where they exist and holdout accuracy otherwise."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.duck import run_sql
from tests.support.tables import (
    collect_multiset,
    date,
    create_df,
    collect_rows,
    get_sample_dir,
    time,
    write_dataset,
)
from tillwise.models import (
    cancellation,
    churn,
    demand,
    duration,
    queries,
    ratings,
    segments,
)
from tillwise.models.recommendations import recommend_products
from tillwise.plans.delivery.runs import get_valid_trips
from tillwise.sources.dataset import read_table
from tillwise.sources.schemas import ORDER_LINES, MENU, RATINGS, RUNS, SALES

CUTOFF = queries.CUTOFF


@pytest.fixture(scope="module")
def sample():
    return get_sample_dir("sf0.01")


@pytest.mark.parametrize(
    "model",
    [
        queries.adjusted_runner_ratings,
        queries.customer_segments,
        queries.product_recommendations,
        queries.pizza_demand_forecast,
        queries.delivery_duration_model,
        queries.cancellation_risk_model,
        queries.customer_churn_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert collect_rows(model(spark, empty_dir)) == []


def test_adjusted_ratings_match_closed_form_solution(spark, awkward, awkward_dir):
    customer_by_order = {}
    for order_id, customer_id, *_ in awkward[ORDER_LINES]:
        if None not in (order_id, customer_id):
            customer_by_order[order_id] = min(
                customer_id, customer_by_order.get(order_id, customer_id)
            )
    observations = np.array(
        [
            (runner_id, customer_by_order[order_id], rating)
            for order_id, runner_id, rating in awkward[RATINGS]
            if order_id in customer_by_order
            and runner_id is not None
            and rating in range(1, 6)
        ]
    )
    runner_ids = np.unique(observations[:, 0])
    scores = observations[:, 2]
    design_matrix = np.hstack(
        [observations[:, [n]] == np.unique(observations[:, n]) for n in (0, 1)]
    ).astype(float)
    ridge_matrix = design_matrix.T @ design_matrix + ratings.PENALTY * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(ridge_matrix, design_matrix.T @ (scores - scores.mean()))
    scores_by_runner = [
        scores[observations[:, 0] == runner_id] for runner_id in runner_ids
    ]
    expected = [
        (runner_id, len(runner_scores), runner_scores.mean(), scores.mean() + effect)
        for runner_id, runner_scores, effect in zip(
            runner_ids, scores_by_runner, effects
        )
    ]
    result = sorted(collect_rows(queries.adjusted_runner_ratings(spark, awkward_dir)))
    np.testing.assert_allclose(result, expected, rtol=0, atol=ratings.TOLERANCE)


def test_segments_converge_to_compact_clusters(spark, sample):
    result = queries.customer_segments(spark, sample).toArrow().to_pandas()
    features = np.log1p(result[list(segments.FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), result.segment].sum()
        <= 0.3 * (features**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_segmentation_handles_fewer_points_than_clusters(spark):
    first_date = date("2021-01-01")
    last_date = date("2021-01-04")
    sales = [
        ("a", first_date, 1),
        ("A", first_date, None),
        ("b", last_date, 1),
        ("b", last_date, 1),
        ("c", None, 1),
    ]
    sales.append((None, date("2022-01-01"), 1))
    result_df = segments.segment_customers(create_df(spark, SALES, sales))
    assert collect_multiset(result_df) == collect_multiset(
        [("a", 1, 1, 3, 0), ("A", 1, 1, 3, 0), ("b", 2, 1, 0, 1)]
    )


def test_duration_predictions_beat_median_baseline_and_match_saved_model(
    spark, sample, output
):
    result_df = queries.delivery_duration_model(spark, sample, output.folder)
    trips_df = get_valid_trips(read_table(spark, sample, RUNS))
    train_df = trips_df.where(f"pickup_at < '{CUTOFF}' AND minutes > 0")
    (median,) = train_df.agg(F.median("minutes")).first()
    holdout = result_df.where("actual_min > 0").toArrow().to_pandas()
    mae = (holdout.actual_min - holdout.predicted_min).abs().mean()
    assert mae <= 0.4 * (holdout.actual_min - median).abs().mean()

    saved_model = duration.load(output.table(queries.DURATION_MODEL))
    rescored_df = duration.predict(
        saved_model, trips_df.where(f"pickup_at >= '{CUTOFF}'").drop("minutes")
    )
    assert collect_multiset(rescored_df.select("predicted_min")) == collect_multiset(
        result_df.select("predicted_min")
    )
    with pytest.raises(ValueError, match="other features"):
        cancellation.load(output.table(queries.DURATION_MODEL))


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, sample):
    result = queries.cancellation_risk_model(spark, sample).toArrow().to_pandas()
    positives = result.cancelled.sum()
    negatives = (~result.cancelled).sum()
    concordant_pairs = (
        result.risk.rank()[result.cancelled].sum() - positives * (positives + 1) / 2
    )
    assert concordant_pairs / (positives * negatives) >= 0.65
    assert abs(result.risk.mean() - result.cancelled.mean()) <= 0.02


@pytest.mark.parametrize("past_orders", [0, 1, 30])
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, past_orders):
    train_time = "2021-09-30 23:59:59"
    holdout_time = "2021-10-01 00:00:00"
    lines = [(n, n % 3, 1, "", "", time(train_time)) for n in range(past_orders)]
    lines += [
        (100, 1, 1, "", "", time(holdout_time)),
        (101, None, 1, "", "", time(holdout_time)),
    ]
    train_runs = [
        (n, n % 2, train_time, f"{n + 1}km", str(3 * n + 5), None)
        for n in range(past_orders)
    ]

    def get_predictions(minutes, pickup):
        holdout_runs = [
            *[(100, 1, holdout_time, "4km", minutes, None)] * 2,
            (None, None, holdout_time, "9999999999", minutes, None),
            (101, 9, pickup, "0km", minutes, None),
        ]
        input_dir = write_dataset(
            tmp_path / minutes, {ORDER_LINES: lines, RUNS: train_runs + holdout_runs}
        )
        durations_df = queries.delivery_duration_model(spark, input_dir).orderBy(
            "distance_km"
        )
        risks_df = queries.cancellation_risk_model(spark, input_dir).orderBy("order_id")
        assert [row[:3] for row in collect_rows(risks_df)] == [
            (100, 1, False),
            (101, 9, pickup == "null"),
        ]
        return [row[-1] for row in collect_rows(durations_df) + collect_rows(risks_df)]

    predictions = get_predictions("7", holdout_time)
    assert predictions == pytest.approx(get_predictions("900", "null"))
    assert len(predictions) == 5
    assert (
        all(0 < value < math.inf for value in predictions) and max(predictions[3:]) < 1
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    sales = run_sql(
        f"""
        SELECT customer_id, product_id, order_date < '{CUTOFF}' AS past
        FROM restaurant_sales SEMI JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        """,
        sample,
    ).to_pandas()
    train = sales[sales.past]
    holdout = sales[~sales.past]
    best_sellers = train.product_id.value_counts().index
    baseline = {
        (customer, product)
        for customer, purchased in train.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [
            candidate for candidate in best_sellers if candidate not in purchased
        ][:5]
    }
    recommendations = set(
        collect_rows(queries.product_recommendations(spark, sample).drop("place"))
    )
    holdout_purchases = set(zip(holdout.customer_id, holdout.product_id))
    assert len(recommendations) == len(baseline)
    assert not recommendations & set(zip(train.customer_id, train.product_id))
    assert len(recommendations & holdout_purchases) >= 1.5 * len(
        baseline & holdout_purchases
    )


@pytest.mark.parametrize(
    "tried", [{"a": [1], "b": [1, 2, 3, 4], "c": range(1, 8)}, {"a": [1]}]
)
def test_recommends_up_to_five_unpurchased_products_per_customer(spark, tried):
    menu = [(product, None, None) for product in [*range(1, 8), 7, None]]
    sales = [
        (customer, None, product) for customer in tried for product in tried[customer]
    ]
    invalid_sales = [(None, None, 1), ("off menu", None, 99), ("a", None, 99)]
    result = collect_rows(
        recommend_products(
            create_df(spark, SALES, sales + invalid_sales), create_df(spark, MENU, menu)
        )
    )
    assert {customer for customer, _, _ in result} <= set(tried)
    for customer, purchased in tried.items():
        rank_by_product = {
            product: rank
            for customer_id, rank, product in result
            if customer_id == customer
        }
        assert sorted(rank_by_product.values()) == list(
            range(1, min(5, 7 - len(purchased)) + 1)
        )
        assert set(rank_by_product) <= set(range(1, 8)) - set(purchased)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    last_week = run_sql(
        f"""
        SELECT pizza_id, isodow(order_time) AS weekday, count(*) AS items FROM customer_orders
        WHERE DATE '{CUTOFF}' - CAST(order_time AS DATE) BETWEEN 1 AND 7 GROUP BY ALL
        """,
        sample,
    )
    baseline = {
        (row["pizza_id"], row["weekday"]): row["items"] for row in last_week.to_pylist()
    }
    result = collect_rows(queries.pizza_demand_forecast(spark, sample))
    baseline_error = sum(
        abs(actual - baseline.get((pizza, day.isoweekday()), 0))
        for pizza, day, actual, _ in result
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in result)
        < 0.9 * baseline_error
    )


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    cutoff_time = time(str(CUTOFF))

    def make_order_lines(pizza, day_offset, count):
        return [
            (1, 1, pizza, "", "", cutoff_time + datetime.timedelta(days=day_offset))
        ] * count

    seasonality = [random.Random(day).randint(1, 9) for day in range(7)]
    train_lines = [
        line
        for day in range(-140, 0)
        for pizza in (1, 3)
        for line in make_order_lines(pizza, day, pizza * seasonality[day % 7])
    ]
    edge_case_lines = [
        *make_order_lines(1, -40_000, 1),
        *make_order_lines(None, -1, 50),
        (1, 1, 1, "", "", None),
    ]
    holdout_lines = [
        *make_order_lines(1, 0, 500),
        *make_order_lines(7, 3, 5),
        *make_order_lines(1, 28, 5),
    ]
    lines_df = create_df(
        spark, ORDER_LINES, train_lines + edge_case_lines + holdout_lines
    )
    result = sorted(collect_rows(demand.forecast_demand(lines_df, CUTOFF)))

    forecast_keys = [(pizza, day) for pizza in (1, 3) for day in range(28)]
    assert [row[:3] for row in result] == [
        (
            pizza,
            CUTOFF + datetime.timedelta(days=day),
            500 if (pizza, day) == (1, 0) else 0,
        )
        for pizza, day in forecast_keys
    ]
    expected = [pizza * seasonality[day % 7] for pizza, day in forecast_keys]
    assert [row[3] for row in result] == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize("days_before", [1, 100, 900, 5000])
def test_forecast_from_single_order_line_is_finite(spark, days_before):
    line = (1, 1, 1, "", "", time(str(CUTOFF)) - datetime.timedelta(days=days_before))
    result = collect_rows(
        demand.forecast_demand(create_df(spark, ORDER_LINES, [line]), CUTOFF)
    )
    assert len(result) == 28
    assert all(0 <= forecast <= 2 for *_, forecast in result)


def test_forecast_uses_full_history(spark):
    def compute_mean_forecast(*periods):
        order_times = [
            time(str(CUTOFF)) + datetime.timedelta(days=day)
            for day_offsets, lines_per_day in periods
            for day in [*day_offsets] * lines_per_day
        ]
        lines_df = create_df(
            spark,
            ORDER_LINES,
            [(1, 1, 1, "", "", order_time) for order_time in order_times],
        )
        return np.mean(
            [row[3] for row in collect_rows(demand.forecast_demand(lines_df, CUTOFF))]
        )

    old_period = (range(-1500, -1200), 8)
    recent_period = (range(-30, 0), 2)
    assert compute_mean_forecast(old_period) > 1
    assert compute_mean_forecast(recent_period) == pytest.approx(2, rel=1e-3)
    assert compute_mean_forecast(old_period, recent_period) > 2.02


def test_churn_risk_meets_auc_and_brier_thresholds_and_matches_saved_model(
    spark, sample, output
):
    scored_df = queries.customer_churn_model(spark, sample, output.folder)
    result = scored_df.toArrow().to_pandas()
    positives = result.churned.sum()
    negatives = (~result.churned).sum()
    concordant_pairs = (
        result.risk.rank()[result.churned].sum() - positives * (positives + 1) / 2
    )
    assert concordant_pairs / (positives * negatives) >= 0.83
    assert ((result.risk - result.churned) ** 2).mean() <= 0.7 * result.churned.var(
        ddof=0
    )

    snapshots_df = churn.build_snapshots(
        churn.get_visit_days(read_table(spark, sample, SALES)), [CUTOFF]
    )
    rescored_df = churn.predict(
        churn.load(output.table(queries.CHURN_MODEL)), snapshots_df
    )
    assert collect_multiset(rescored_df.select(*scored_df.columns)) == collect_multiset(
        scored_df
    )


@pytest.mark.parametrize("first_visit", ["2021-01-05", "2021-09-30"])
def test_churn_uses_90_day_label_window_without_leakage(spark, tmp_path, first_visit):
    train_sales = [
        (customer_id, date(first_visit), None)
        for customer_id in ("a", "a", "b", "c", None)
    ]
    next_visits = {
        "a": "2021-10-01",
        "b": "2021-12-29",
        "c": "2021-12-30",
        "new": "2021-10-01",
    }
    holdout_sales = [
        (customer_id, date(day), 1) for customer_id, day in next_visits.items()
    ]

    def score_customers(dir_name, sales):
        input_dir = write_dataset(tmp_path / dir_name, {SALES: sales})
        return sorted(collect_rows(queries.customer_churn_model(spark, input_dir)))

    result = score_customers("all", train_sales + holdout_sales)
    assert [row[:3] for row in result] == [
        (customer_id, date(first_visit), customer_id == "c") for customer_id in "abc"
    ]
    assert [row[3] for row in result] == pytest.approx(
        [row[3] for row in score_customers("past", train_sales)]
    )
