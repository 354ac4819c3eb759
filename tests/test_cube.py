"""Tests for the sales cube with orders and customers that span multiple cells."""

from __future__ import annotations

import random

from tests.support.duck import assert_matches_sql
from tests.support.plans import written_plans
from tests.support.tables import time, write_dataset
from tillwise.jobs.deliveries import delivery_sales_cube
from tillwise.sources.schemas import ORDER_LINES, RUNS
from tillwise.sql_specs import build_sql_spec


def test_subtotals_count_distinct_ids_without_expand_operator(spark, tmp_path):
    choice = random.Random(1).choice
    order_ids = [None, *range(40)]
    dimension_ids = [None, 1, 2, 3]
    order_times = [None, *(time(f"2021-0{month}-15") for month in (1, 2, 3))]
    lines = [
        (
            choice(order_ids),
            choice(dimension_ids),
            choice(dimension_ids),
            "",
            "",
            choice(order_times),
        )
        for _ in range(200)
    ]
    pickup_times = [None, "null", "", "2021-01-15 12:00:00"]
    runs = [
        (
            choice(order_ids),
            choice(dimension_ids),
            choice(pickup_times),
            "1km",
            "5",
            None,
        )
        for _ in range(150)
    ]
    data_dir = write_dataset(tmp_path, {ORDER_LINES: lines, RUNS: runs})
    with written_plans() as plans:
        cube_df = delivery_sales_cube(spark, data_dir)
    assert_matches_sql(cube_df, build_sql_spec(delivery_sales_cube), data_dir)
    assert not any("Expand" in plan for plan in plans)
