"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.duck import assert_matches_sql
from tests.support.failures import stop_at_write
from tests.support.tables import (
    collect_multiset,
    date,
    create_df,
    collect_rows,
    get_sample_dir,
    time,
    write_dataset,
)
from tillwise.catalog import get_entry_points
from tillwise.jobs import (
    cards,
    corrections,
    deliveries,
    exports,
    history,
    kitchen,
    loading,
    maintenance,
    menu_changes,
    reports,
    retention,
)
from tillwise.plans.delivery.pricing import PriceList
from tillwise.sources import schemas
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import (
    ORDER_LINES,
    RAW_ROWS,
    RUN_CHANGES,
    RUNS,
    SALES,
    SCHEMAS,
)
from tillwise.sql_specs import build_sql_spec

PICKUP = "2021-01-01 12:30:00"


def snapshot_parquet_files(directory):
    return {
        path: path.read_bytes()
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def run_of(order_id, pickup=PICKUP):
    return (order_id, 7, pickup, "10km", "20", None)


def change(change_id, day, operation, order_id, pickup=PICKUP):
    return (change_id, time(f"2021-02-{day:02d}"), operation, *run_of(order_id, pickup))


def test_load_writes_typed_tables_and_quarantines_invalid_rows(spark, tmp_path, output):
    # The invalid values are synthetic.
    invalid_rows = [
        (3, 1, SALES, ["A", "2021-02-30", "1"]),
        (4, 2, SALES, ["A"]),
        (5, 2, "menu", None),
    ]
    valid_rows = [
        (row_id, 1, SALES, ["null", " 2021-01-05 ", None]) for row_id in (1, 2)
    ]
    input_dir = write_dataset(
        tmp_path / "in", {RAW_ROWS: [*valid_rows, *invalid_rows, (6, 1, "Menu", [])]}
    )
    loading.load_loyalty_dataset(spark, input_dir, output.folder)

    assert collect_rows(output.read(SALES)) == [("null", date("2021-01-05"), None)] * 2
    for name in loading.RESTAURANT_TABLES:
        assert output.table(name).read().schema == SCHEMAS[name]
    reasons = ["bad_value", "bad_shape", "bad_shape"]
    rejected_rows = [(*row, reason) for row, reason in zip(invalid_rows, reasons)]
    assert (
        sorted(collect_rows(output.read("restaurant_rejected_rows"))) == rejected_rows
    )


def test_reload_after_failure_matches_single_load(spark, tmp_path, awkward_dir, output):
    baseline = Dataset(spark, str(tmp_path / "once"))
    loading.load_delivery_dataset(spark, awkward_dir, baseline.folder)
    loading.load_delivery_dataset(spark, get_sample_dir("sf0.001"), output.folder)
    with stop_at_write(RUNS):
        loading.load_delivery_dataset(spark, awkward_dir, output.folder)
    loading.load_delivery_dataset(spark, awkward_dir, output.folder)
    for name in loading.DELIVERY_TABLES:
        assert output.table(name).read().schema == SCHEMAS[name]
        assert collect_multiset(output.read(name)) == collect_multiset(
            baseline.read(name)
        )


def test_uploads_are_appended_exactly_once_despite_replays_and_failures(
    spark, awkward_dir, output
):
    source = Dataset(spark, awkward_dir)
    output.working_copy(source, SALES)
    initial_uploads_df = source.read(RAW_ROWS).filter(
        F.isnull("batch_no") | (F.col("batch_no") == 2)
    )
    loading.append_sales_uploads(initial_uploads_df, output)
    initial_files = snapshot_parquet_files(output.folder)
    for fail_after_write in (False, True):
        with stop_at_write(SALES, after=fail_after_write):
            loading.append_sales_batches(spark, awkward_dir, output.folder)
    result_df = loading.append_sales_batches(spark, awkward_dir, output.folder)

    assert_matches_sql(
        result_df, build_sql_spec(loading.append_sales_batches), awkward_dir
    )
    assert initial_files.items() <= snapshot_parquet_files(output.folder).items()
    assert set(
        collect_multiset(
            output.read(loading.REJECTED_UPLOADS).select("row_id")
        ).values()
    ) == {1}


@pytest.mark.parametrize(
    ("job", "table", "write"),
    [
        (kitchen.ingredient_usage, kitchen.LINE_INGREDIENTS, 1),
        (maintenance.delete_cancelled_runs, RUNS, 2),
        (maintenance.update_and_retype_slots, maintenance.LINE_SLOTS, 3),
        (corrections.merge_runner_order_changes, RUNS, 2),
        (corrections.refresh_daily_revenue, corrections.DAILY_REVENUE, 2),
        (deliveries.ratings_table, schemas.RATINGS, 1),
        (deliveries.delivery_summary, deliveries.DELIVERY, 1),
        (reports.revenue_and_profit_report, "order_profit", 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_job_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, output, job, table, write
):
    input_files = snapshot_parquet_files(awkward_dir)
    with stop_at_write(table, write):
        job(spark, awkward_dir, output.folder)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, output.folder), build_sql_spec(job), awkward_dir
        )
    assert snapshot_parquet_files(awkward_dir) == input_files


def test_failed_slot_type_change_preserves_rows_and_string_type(
    spark, awkward, awkward_dir, output
):
    with stop_at_write(maintenance.LINE_SLOTS, 3):
        maintenance.update_and_retype_slots(spark, awkward_dir, output.folder)
    slots_df = output.read(maintenance.LINE_SLOTS)
    assert (slots_df.count(), dict(slots_df.dtypes)["exc1"]) == (
        len(awkward[ORDER_LINES]),
        "string",
    )


def test_merge_ignores_stale_changes(spark, output):
    output.table(RUNS).replace(
        create_df(spark, RUNS, [run_of(1), run_of(2), run_of(2), run_of(None)])
    )
    newer = [
        change(3, 9, "delete", 1),
        change(4, 9, "upsert", 2, "new"),
        change(5, 9, "hold", 2),
    ]
    older = [
        change(8, 1, "upsert", 1),
        change(2, 9, "delete", 2),
        change(6, 1, "upsert", 3),
    ]
    for batch in (newer, older, newer):
        merged_df = corrections.merge_changes(
            create_df(spark, RUN_CHANGES, batch), output
        )
    assert collect_multiset(merged_df) == collect_multiset(
        [run_of(2, "new"), run_of(3), run_of(None)]
    )
    assert collect_rows(output.read(corrections.REJECTED_CHANGES)) == [newer[2]]


def test_merge_result_is_independent_of_batching(spark, awkward, awkward_dir, output):
    output.working_copy(Dataset(spark, awkward_dir), RUNS)
    for offset in range(3):
        batch_df = create_df(spark, RUN_CHANGES, awkward[RUN_CHANGES][offset::3])
        merged_df = corrections.merge_changes(batch_df, output)
    assert_matches_sql(
        merged_df, build_sql_spec(corrections.merge_runner_order_changes), awkward_dir
    )


def test_refresh_writes_only_affected_dates(spark, tmp_path, output):
    order_times = {
        1: time("2021-01-01"),
        2: time("2021-01-02"),
        3: None,
        4: time("2021-01-01"),
    }
    lines = [
        (order_id, 5, 1, "", "", order_time)
        for order_id, order_time in order_times.items()
    ]
    tables = {ORDER_LINES: lines, RUNS: [run_of(order_id) for order_id in order_times]}
    batches = [
        [change(1, 1, "delete", 4)],
        [change(2, 1, "upsert", 1, "null"), change(3, 1, "delete", 3)],
    ]
    for index, batch in enumerate(batches):
        input_dir = write_dataset(
            tmp_path / f"in{index}", {**tables, RUN_CHANGES: batch}
        )
        result_df = corrections.refresh_daily_revenue(spark, input_dir, output.folder)

    refreshed_rows = [(date("2021-01-01"), 2, 0, 0), (None, 1, 0, 0)]
    last_write_dir = output.table(corrections.DAILY_REVENUE).current_folders()[-1]
    assert collect_multiset(spark.read.parquet(last_write_dir)) == collect_multiset(
        refreshed_rows
    )
    assert collect_multiset(result_df) == collect_multiset(
        [*refreshed_rows, (date("2021-01-02"), 1, 1, 12)]
    )


def test_export_rows_are_sorted_across_files_in_filename_order(spark, output):
    row_count = exports.sorted_sales_export(
        spark, get_sample_dir("sf0.001"), output.folder
    ).count()
    (export_dir,) = output.table(exports.SORTED_SALES).current_folders()
    files = sorted(snapshot_parquet_files(export_dir))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, row_count + 1))


def test_added_menu_items_persist_across_jobs(spark, tmp_path, output):
    toppings = [(10, "a"), (2, "b"), (2, "c"), (None, "d")]
    input_dir = write_dataset(tmp_path / "in", {schemas.TOPPINGS: toppings})
    menu_changes.add_menu_item(
        spark, input_dir, output.folder, name=(8, "Plain"), recipe=(8, "2")
    )
    result_df = menu_changes.add_pizza_with_every_topping(
        spark, input_dir, output.folder, name=(9, "All")
    )
    assert collect_multiset(result_df) == collect_multiset(
        [(8, "Plain", "2"), (9, "All", "2, 10")]
    )


def test_rerun_overwrites_report(spark, awkward_dir, empty_dir, output):
    for input_dir in (awkward_dir, empty_dir):
        reports.order_metrics_report(spark, input_dir, output.folder)
    assert collect_rows(output.read("order_headlines")) == [(0, 0, 0, 0, 0, None)]
    assert collect_rows(output.read("hourly_volume")) == []


@pytest.mark.parametrize(
    ("report", "broken"),
    [
        (reports.loyalty_report, schemas.MEMBERS),
        (reports.order_metrics_report, RUNS),
        (reports.runner_experience_report, schemas.RATINGS),
        (reports.revenue_and_profit_report, schemas.PIZZA_NAMES),
    ],
)
def test_report_writes_nothing_on_input_schema_mismatch(
    spark, tmp_path, output, report, broken
):
    input_dir = write_dataset(tmp_path / "in", {})
    Dataset(spark, input_dir).table(broken).replace(spark.range(1))
    with pytest.raises(schemas.SchemaError, match=broken):
        report(spark, input_dir, output.folder)
    assert not Path(output.folder).exists()


def test_prices_fees_and_pay_are_configurable(spark, tmp_path):
    tables = {
        ORDER_LINES: [
            (1, 5, 2, "", "6, 6, 9", None),
            (1, 5, 3, "", "", None),
            (1, 5, 3, "", "", None),
        ],
        RUNS: [run_of(1)],
        schemas.PIZZA_NAMES: [(3, "Deluxe")],
    }
    prices = PriceList(
        premium_pizza_id=2,
        premium_pizza_name="Deluxe",
        premium_price=20,
        standard_price=5,
        extra_fee=2,
        surcharged_topping_id=6,
        surcharge=100,
        pay_per_km=Decimal("1.25"),
    )
    input_dir = write_dataset(tmp_path / "in", tables)
    assert collect_rows(
        reports.revenue_and_profit_report(spark, input_dir, prices=prices)
    ) == [(30, 51, 151, 32.5)]


@pytest.mark.parametrize("upkeep", ["compact", "update"])
def test_uploads_are_deduplicated_after_table_maintenance(spark, output, upkeep):
    uploads_df = create_df(
        spark, RAW_ROWS, [(1, 1, SALES, ["uploaded", "2021-01-05", "1"])]
    )
    table = output.table(SALES)
    loading.append_sales_uploads(uploads_df, output)
    table.append(create_df(spark, SALES, [("appended", None, 1)]))
    {
        "compact": table.compact,
        "update": lambda: table.update({"product_id": F.lit(2)}),
    }[upkeep]()
    loading.append_sales_uploads(uploads_df, output)
    assert collect_multiset(
        output.read(SALES).select("customer_id")
    ) == collect_multiset([("uploaded",), ("appended",)])


def test_later_batch_completes_interrupted_refresh(spark, tmp_path, output):
    lines = [(day, 5, 1, "", "", time(f"2021-01-0{day}")) for day in (1, 2, 3)]

    def delete_and_refresh(order_id):
        batch = [change(order_id, 1, "delete", order_id)]
        tables = {
            ORDER_LINES: lines,
            RUNS: list(map(run_of, (1, 2, 3))),
            RUN_CHANGES: batch,
        }
        input_dir = write_dataset(tmp_path / str(order_id), tables)
        return corrections.refresh_daily_revenue(spark, input_dir, output.folder)

    with stop_at_write(corrections.DAILY_REVENUE, 2):
        delete_and_refresh(1)
    assert [row[-1] for row in sorted(collect_rows(delete_and_refresh(2)))] == [
        0,
        0,
        12,
    ]


def test_history_orders_late_arriving_change_by_event_time(spark, tmp_path, output):
    def update_history(dir_name, *changes):
        input_dir = write_dataset(
            tmp_path / dir_name, {RUNS: [run_of(1)], RUN_CHANGES: changes}
        )
        return history.run_history(spark, input_dir, output.folder)

    first_change = change(1, 1, "upsert", 1, "first")
    last_change = change(2, 9, "delete", 1)
    initial_history = collect_multiset(
        update_history("early", last_change, first_change)
    )
    with stop_at_write(history.RUN_HISTORY):
        update_history("stopped", change(3, 5, "upsert", 1, "late"))
    assert collect_multiset(output.read(history.RUN_HISTORY)) == initial_history

    history_df = update_history(
        "late", change(3, 5, "upsert", 1, "late"), last_change, change(4, 2, "hold", 1)
    )
    assert sorted(
        collect_rows(
            history_df.select("version", "pickup_time", "valid_to", "is_current")
        )
    ) == [
        (0, PICKUP, time("2021-02-01"), False),
        (1, "first", time("2021-02-05"), False),
        (2, "late", time("2021-02-09"), False),
        (3, None, None, False),
    ]
    assert collect_rows(
        output.read(corrections.REJECTED_CHANGES).select("change_id")
    ) == [(4,)]


def test_card_merge_preserves_rows_and_is_idempotent(spark, tmp_path, output):
    day = date("2021-01-05")
    sales = [(customer_id, day, 1) for customer_id in ("ab", "ab", " AB", "ab\t", None)]
    input_dir = write_dataset(
        tmp_path / "in", {SALES: sales, schemas.MEMBERS: [("Ab ", day)]}
    )
    for source_dir in (input_dir, output.folder):
        cards.merge_duplicate_cards(spark, source_dir, output.folder)
        expected = [
            (customer_id, day, 1) for customer_id in ("ab", "ab", "ab", "ab\t", None)
        ]
        assert collect_multiset(output.read(SALES)) == collect_multiset(expected)
        assert collect_rows(output.read(schemas.MEMBERS)) == [("ab", day)]


@pytest.mark.filterwarnings("ignore:Deleted rows")
@pytest.mark.parametrize("stopped", [RUNS, ORDER_LINES])
def test_purge_recovers_from_failure_without_writing_deleted_rows(
    spark, tmp_path, output, stopped
):
    expired = time("2020-12-31 23:59:59")
    recent = time("2021-01-01")
    orders = [(1, 5, expired), (2, 5, None), (2, 6, expired), (3, 6, recent)]
    lines = [
        (order_id, customer_id, 1, "", "", order_time)
        for order_id, customer_id, order_time in orders
    ]
    input_dir = write_dataset(
        tmp_path / "in", {ORDER_LINES: lines, RUNS: list(map(run_of, (1, 2, 9)))}
    )
    with stop_at_write(stopped):
        retention.purge_inactive_customers(spark, input_dir, output.folder)
    for _ in range(2):
        remaining_df = retention.purge_inactive_customers(
            spark, input_dir, output.folder
        )
        assert collect_multiset(remaining_df) == collect_multiset(
            [(2, 1, 1, 0, 0), (3, 1, 0, 0, 0), (9, 0, 1, 0, 0)]
        )
    committed_files = [
        file
        for file in snapshot_parquet_files(output.folder)
        if "_temporary" not in file.parts
    ]
    assert not any(
        1 in pq.read_table(file)["order_id"].to_pylist() for file in committed_files
    )


def test_purge_of_existing_table_warns_about_stale_writes(spark, empty_dir, output):
    output.table(ORDER_LINES).replace(
        create_df(spark, ORDER_LINES, [(1, 5, 1, "", "", time("2020-01-01"))])
    )
    with pytest.warns(UserWarning, match=f"{ORDER_LINES}/00000001-replace"):
        assert (
            collect_rows(
                retention.purge_inactive_customers(spark, empty_dir, output.folder)
            )
            == []
        )
