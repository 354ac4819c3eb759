"""Test on-time rates, runner load, repeat orders and points expiry against hand-computed results."""

from __future__ import annotations

from tests.support.tables import (
    collect_multiset,
    date,
    create_df,
    collect_rows,
    time,
    write_dataset,
)
from tillwise.plans.adhoc.measures import hourly_pickups
from tillwise.plans.delivery import service
from tillwise.plans.restaurant.queries import points_after_lapses
from tillwise.sources.schemas import ORDER_LINES, MENU, RUNS, SALES


def line(order_id, time_of_day, customer_id=1):
    return (order_id, customer_id, 1, "", "", time(f"2021-01-04 {time_of_day}"))


def run(order_id, pickup_time, duration):
    return (order_id, 7, f"2021-01-{pickup_time}", "1km", duration, None)


def test_on_time_rates_count_one_second_over_as_late_and_deduplicate_runs(spark):
    lines = [line(1, "12:00:00"), line(2, "12:00:00")]
    runs = [*[run(1, "04 12:15:00", "30")] * 2, run(2, "04 12:15:01", "30")]
    rates = service.compute_on_time_rates(
        create_df(spark, ORDER_LINES, lines), create_df(spark, RUNS, runs)
    )
    assert collect_rows(rates) == [("monday   ", 12, 2, 1, 50.0)]


def test_peak_load_includes_long_and_unknown_duration_trips(spark):
    runs = [
        *[run(1, "04 10:00:00", "1800")] * 2,
        run(2, "05 15:59:59", "0"),
        run(3, "05 16:00:00", "unknown"),
        run(4, "06 09:00:00", str(2**63 - 1)),
        run(5, "31 09:00:00", "10"),
        run(6, "31 09:10:00", "10"),
    ]
    expected = {"04": (1, 1, 0), "05": (2, 2, 2), "06": (1, 1, 0), "31": (2, 2, 0)}
    assert collect_multiset(
        service.compute_runner_peak_load(create_df(spark, RUNS, runs))
    ) == collect_multiset(
        [(7, date(f"2021-01-{day}"), *metrics) for day, metrics in expected.items()]
    )


def test_repeat_orders_flag_higher_order_id_on_timestamp_tie(spark):
    lines = [line(5, "12:00"), line(4, "12:00"), line(3, "12:10"), line(2, "12:20:01")]
    unrelated_lines = [
        line(8, "12:00", customer_id=2),
        line(9, "12:01"),
        line(9, "12:01"),
    ]
    repeat_orders = service.find_quick_repeat_orders(
        create_df(spark, ORDER_LINES, lines + unrelated_lines)
    )
    assert collect_multiset(
        repeat_orders.select("order_id", "previous_order_id")
    ) == collect_multiset([(5, 4), (3, 5)])


def test_hourly_pickups_deduplicates_runs(spark, tmp_path):
    runs = [*[run(1, "04 12:15:00", "30")] * 2, run(2, "04 12:59:59", "30")]
    counts = hourly_pickups(spark, write_dataset(tmp_path, {RUNS: runs}))
    assert collect_rows(counts) == [(time("2021-01-04 12:00"), 2)]


def test_points_expiry_uses_latest_sale_date_unless_as_of_is_given(spark, tmp_path):
    visits = {"gone": ["01-01"], "back": ["01-01", "04-02", "07-01"], "new": ["09-29"]}
    sales = [
        (customer_id, date(f"2021-{day}"), 1)
        for customer_id in visits
        for day in visits[customer_id]
    ]
    data_dir = write_dataset(tmp_path, {SALES: sales, MENU: [(1, "tea", 1)]})
    expected = [("gone", 10, 0), ("back", 10, 20), ("new", 0, 10)]
    assert collect_multiset(points_after_lapses(spark, data_dir)) == collect_multiset(
        expected
    )
    earlier_points = points_after_lapses(spark, data_dir, as_of=date("2021-04-01"))
    assert collect_multiset(earlier_points) == collect_multiset(
        [("gone", 0, 10), ("back", 0, 10)]
    )
