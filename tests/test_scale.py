"""Tests for the query plan properties needed to scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support.plans import (
    run_and_get_plan,
    largest_task_share,
    get_physical_plan,
    find_table_scans,
    written_plans,
)
from tests.support.tables import (
    date,
    create_df,
    collect_rows,
    get_sample_dir,
    time,
    write_dataset,
)
from tillwise import catalog
from tillwise.jobs import corrections, kitchen, reports
from tillwise.operators.joins import lookup
from tillwise.operators.numbering import with_global_row_number, with_group_row_number
from tillwise.operators.skew import HOT_TASK_ROWS_SETTING
from tillwise.operators.temporal import Side, Total, compute_running_aggregates
from tillwise.plans.delivery import pricing, waits
from tillwise.plans.restaurant.purchases import add_menu_prices
from tillwise.sources.schemas import (
    ORDER_LINES,
    MEMBERS,
    MENU,
    PIZZA_NAMES,
    RUN_CHANGES,
    RUNS,
)
from tillwise.streaming import totals

QUERY_ENTRY_POINTS = {
    name: entry_point
    for name, entry_point in catalog.get_entry_points().items()
    if entry_point.__module__.startswith("tillwise.plans")
}
NUM_ROWS = 60_000

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}
# Spark's skewed partition thresholds, scaled down for test-sized data.
SMALL_PARTITION_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "48",
    HOT_TASK_ROWS_SETTING: "100",
}


@pytest.fixture(scope="module")
def plan(session_with):
    session = session_with(NO_BROADCAST_CONF)
    return lambda name: get_physical_plan(
        QUERY_ENTRY_POINTS[name](session, get_sample_dir("sf0.001"))
    )


@pytest.fixture(scope="module")
def skewed(session_with):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return (
        session_with(SMALL_PARTITION_CONF)
        .range(NUM_ROWS, numPartitions=16)
        .withColumn("key", key)
    )


@pytest.mark.parametrize("name", QUERY_ENTRY_POINTS)
def test_plan_avoids_unscalable_operators(plan, name):
    physical_plan = plan(name)
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoopJoin|CollectLimit", physical_plan
    )
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", physical_plan
    )
    # Only the best seller may be broadcast unconditionally, because it is a single row.
    assert ("BroadcastExchange" in physical_plan) == (
        name in ("top_product", "top_product_buyers")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("customer_spend", "ReadSchema: struct<customer_id:string,product_id:bigint>"),
        ("top_extra", "ReadSchema: struct<extras:string>"),
        ("base_revenue", "ReadSchema: struct<order_id:bigint,pizza_id:bigint>"),
        ("largest_delivery", "Not(EqualTo(pickup_time,null))"),
        ("member_statement", "LessThanOrEqual(order_date,2021-01-31)"),
    ],
)
def test_filters_and_projections_are_pushed_down(plan, name, expected):
    assert any(
        expected in line for line in plan(name).splitlines() if "FileScan" in line
    )


@pytest.mark.parametrize("name", ["favourite_products", "first_pizza_per_customer"])
def test_rank_filters_run_before_shuffle(plan, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan(name))


def test_line_descriptions_do_not_shuffle_order_lines(spark):
    physical_plan = get_physical_plan(
        QUERY_ENTRY_POINTS["line_descriptions"](spark, get_sample_dir("sf0.001"))
    )
    assert "Exchange hash" not in physical_plan.partition("BroadcastExchange")[0]


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_triggers_skew_join_where_builtin_join_does_not(skewed, match_nulls):
    key_counts_df = skewed.groupBy("key").agg(F.count("*").alias("size"))

    def uses_skew_join(joined_df):
        sums_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("size")))
        return "skew=true" in run_and_get_plan(sums_df)

    assert not uses_skew_join(skewed.join(key_counts_df, "key"))
    assert uses_skew_join(lookup(skewed, key_counts_df, "key", match_nulls=match_nulls))


def test_group_row_number_distributes_hot_key_across_tasks(skewed):
    numbered_df = with_group_row_number(skewed, ["key"], [F.asc("id")], "number")
    assert largest_task_share(numbered_df) < 0.1
    assert collect_rows(numbered_df.agg(F.max("number"))) == [(NUM_ROWS // 3,)]


def test_global_row_number_distributes_duplicates_across_tasks(skewed):
    assert (
        largest_task_share(
            with_global_row_number(skewed.drop("id"), [F.asc("key")], "number")
        )
        < 0.1
    )


def test_running_totals_distribute_hot_key_across_tasks(skewed):
    event_time = F.timestamp_seconds(F.col("id") * 600).cast("timestamp_ntz")
    events_df = skewed.withColumn("time", event_time)
    totals_df = compute_running_aggregates(
        events_df, ["key"], "time", {"sum": Total("id", Side.UP_TO)}
    )
    assert largest_task_share(totals_df) < 0.1


def test_running_totals_scale_parallelism_with_input_size(session_with):
    df = session_with({"spark.sql.shuffle.partitions": "2"}).range(1_200_000)
    event_time = F.timestamp_seconds("id").cast("timestamp_ntz")
    events_df = df.withColumns({"key": F.col("id") % 1000, "time": event_time})
    totals_df = compute_running_aggregates(
        events_df, ["key"], "time", {"sum": Total("id", Side.UP_TO)}
    )
    assert largest_task_share(totals_df) < 0.3


def make_skewed_runs(skewed_df):
    pickup_time = F.timestamp_seconds("id").cast("string").alias("pickup_time")
    empty_columns = (F.lit("").alias(name) for name in ("distance", "duration"))
    return skewed_df.select(F.col("key").alias("order_id"), pickup_time, *empty_columns)


def test_pricing_distributes_order_key_skewed_only_in_runs(skewed):
    session = skewed.sparkSession
    lines_df = create_df(
        session, ORDER_LINES, [(order_id, 1, 1, "", "", None) for order_id in range(90)]
    )
    priced_df = pricing.price_delivered_lines(
        lines_df, make_skewed_runs(skewed), create_df(session, PIZZA_NAMES, [])
    )
    assert largest_task_share(priced_df) < 0.2


def test_prep_time_avoids_python_udf_for_single_line_order(skewed):
    line_df = create_df(
        skewed.sparkSession, ORDER_LINES, [(0, 1, 1, "", "", time("1970-01-01"))]
    )
    assert "Python" not in get_physical_plan(
        waits.prep_time_by_size(line_df, make_skewed_runs(skewed))
    )


def test_hot_customer_key_is_aggregated_by_day_before_member_join(skewed, monkeypatch):
    session = skewed.sparkSession
    day = date("2021-01-02")
    joined_dfs = []
    monkeypatch.setattr(
        totals,
        "lookup",
        lambda *args: joined_dfs.append(lookup(*args)) or joined_dfs[0],
    )
    sales_df = skewed.select(F.col("key").cast("string"), F.lit(day), F.col("id") % 1)
    sales_df = sales_df.toDF("customer_id", "order_date", "product_id")
    purchases_df = add_menu_prices(sales_df, create_df(session, MENU, [(0, "tea", 1)]))
    join_dates_df = totals.join_dates(create_df(session, MEMBERS, [("0", day)]))
    balances_df = totals.points_balances(purchases_df, join_dates_df)
    assert collect_rows(balances_df.where("customer_id = '0'")) == [
        ("0", NUM_ROWS // 3 * 20, day)
    ]
    assert joined_dfs[0].where("customer_id = '0'").count() == 1
    assert largest_task_share(joined_dfs[0]) < 0.1


def test_delivery_summary_scans_order_lines_once(session_with):
    summary_df = QUERY_ENTRY_POINTS["delivery_details"](
        session_with(NO_BROADCAST_CONF), get_sample_dir("sf0.001")
    )
    assert len(find_table_scans(ORDER_LINES, run_and_get_plan(summary_df))) == 1


def test_runner_report_scans_and_parses_inputs_once(session_with):
    with written_plans() as plans:
        reports.runner_experience_report(
            session_with(NO_BROADCAST_CONF), get_sample_dir("sf0.001")
        )
    assert [len(find_table_scans(table, *plans)) for table in (ORDER_LINES, RUNS)] == [
        1,
        1,
    ]
    assert sum("regexp_replace(duration" in plan for plan in plans) == 1


def test_ingredient_job_parses_each_list_column_in_one_write(spark):
    with written_plans() as plans:
        kitchen.ingredient_usage(spark, get_sample_dir("sf0.001"))
    for column in ("exclusions", "extras"):
        assert sum(f"regexp_replace({column}" in plan for plan in plans) == 1


def test_refresh_reads_only_affected_dates_and_their_runs(session_with, tmp_path):
    lines = [(day, 1, 1, "", "", time(f"2021-01-0{day} 12:00")) for day in (1, 2, 3)]
    change = (1, time("2021-02-01"), "delete", 2, *[None] * 5)
    input_dir = write_dataset(tmp_path, {ORDER_LINES: lines, RUN_CHANGES: [change]})
    with written_plans() as plans:
        corrections.refresh_daily_revenue(session_with(NO_BROADCAST_CONF), input_dir)
    refresh_plan = [plan for plan in plans if find_table_scans(RUNS, plan)][-1]
    for scan in find_table_scans(ORDER_LINES, refresh_plan):
        assert "GreaterThanOrEqual(order_time,2021-01-02T00:00)" in scan
        assert "LessThan(order_time,2021-01-03T00:00)" in scan
    assert re.search(rf"partial_count.*LeftSemi.*{RUNS}", refresh_plan, re.DOTALL)
