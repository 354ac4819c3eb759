"""Tests for sketch-based estimates and frequent itemsets, validated against exact counts."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from tests.support.tables import collect_multiset, date, create_df, collect_rows
from tillwise.plans.delivery import estimates
from tillwise.plans.restaurant.baskets import find_frequent_itemsets
from tillwise.sources.schemas import ORDER_LINES, RUNS, SALES


def test_monthly_counts_are_exact_at_low_cardinality(spark, awkward):
    lines_by_period = defaultdict(list, all=awkward[ORDER_LINES])
    for line in awkward[ORDER_LINES]:
        if line[5] is not None:
            lines_by_period[f"{line[5]:%Y-%m}"].append(line)
    expected = [
        (
            period,
            len(lines),
            *(len({line[index] for line in lines} - {None}) for index in (1, 0)),
        )
        for period, lines in lines_by_period.items()
    ]
    assert collect_multiset(
        estimates.estimate_monthly_customers(
            create_df(spark, ORDER_LINES, awkward[ORDER_LINES])
        )
    ) == collect_multiset(expected)


def test_monthly_counts_are_within_tolerance_at_high_cardinality(spark):
    lines_df = spark.range(600_000).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 200_001).alias("customer_id"),
        F.expr("make_timestamp_ntz(2021, int(id % 2 + 1), 1, 0, 0, 0)").alias(
            "order_time"
        ),
    )
    result = collect_rows(estimates.estimate_monthly_customers(lines_df))
    assert len(result) == 3
    for _, item_count, customer_count, order_count in result:
        assert abs(order_count / item_count - 1) < 0.025
        assert abs(customer_count / 200_001 - 1) < 0.025


def test_monthly_counts_always_include_grand_total_row(spark):
    for lines in ([], [(None,) * 6]):
        result_df = estimates.estimate_monthly_customers(
            create_df(spark, ORDER_LINES, lines)
        )
        assert collect_rows(result_df) == [("all", len(lines), 0, 0)]


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    minutes_by_runner = {
        1: [rng.randrange(10**6) for _ in range(60_000)],
        2: [0, 0, 5, 2**63 - 1],
        None: [12],
    }
    runs = [
        (1, runner_id, "", None, f"{n} min", None)
        for runner_id in minutes_by_runner
        for n in minutes_by_runner[runner_id]
    ]
    runs += [(1, 2, "null", None, "999", None), (1, 3, "", None, "unknown", None)]
    result = collect_rows(
        estimates.estimate_delivery_percentiles(create_df(spark, RUNS, runs))
    )

    assert {row[:2] for row in result} == {
        (runner_id, len(minutes)) for runner_id, minutes in minutes_by_runner.items()
    }
    for runner_id, count, *percentiles in result:
        values = sorted(minutes_by_runner[runner_id])
        rank_tolerance = 0.005 * count + 1
        assert percentiles == sorted(percentiles)
        for value, quantile in zip(
            percentiles, estimates.QUANTILES.values(), strict=True
        ):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_empty_runs_return_no_percentiles(spark):
    assert (
        collect_rows(
            estimates.estimate_delivery_percentiles(create_df(spark, RUNS, []))
        )
        == []
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(-2, 12), rng.randint(1, 7)) for _ in range(92)]
    # Baskets this large would produce billions of frequent itemsets without an itemset size limit.
    baskets += [list(range(32))] * 8
    order_date = date("2021-01-01")
    sales = [
        (str(customer_id), order_date, product_id)
        for customer_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, ids)), len(ids), n, n / 100)
        for ids, n in itemset_counts.items()
        if n >= 7
    ]
    sales_df = create_df(
        spark, SALES, [*sales, *sales[:50], (None, order_date, 1), ("1", None, 1)]
    )
    assert collect_multiset(
        find_frequent_itemsets(sales_df, min_support=Fraction(7, 100))
    ) == collect_multiset(expected)
