"""Test that streaming results match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.duck import assert_matches_sql
from tests.support.failures import stop_at_write
from tests.support.tables import (
    collect_multiset,
    create_df,
    collect_rows,
    time,
    write_parquet,
)
from tillwise.jobs.corrections import DAILY_REVENUE
from tillwise.sources import schemas, stored_table
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import ORDER_LINES, RUN_CHANGES, RUNS, SALES
from tillwise.sql_specs import build_sql_spec
from tillwise.streaming import catch_up, jobs, sinks
from tillwise.streaming.sources import stream_table

STREAMING_TABLES = (ORDER_LINES, RUNS, SALES)
STATIC_TABLES = (schemas.MENU, schemas.MEMBERS, schemas.RECIPES, schemas.TOPPINGS)


@pytest.fixture
def landing(session_with, tmp_path):
    return Dataset(
        session_with({"spark.sql.shuffle.partitions": "2"}), str(tmp_path / "landing")
    )


@pytest.fixture
def output(landing, tmp_path):
    return Dataset(landing.spark, str(tmp_path / "output"))


def write_landing_file(landing, table_name, rows):
    table_dir = Path(landing.plain_path(table_name))
    write_parquet(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (catch_up.stream_hourly_volume, jobs.HOURLY_TOTALS),
        (catch_up.stream_points_balances, jobs.POINTS_BALANCES),
        (catch_up.stream_order_pickups, jobs.ORDER_STATUSES),
        (catch_up.stream_ingredient_demand, jobs.TOPPING_DEMAND),
        (catch_up.stream_runner_success, jobs.RUNNER_SUCCESS),
    ],
    ids=["volume", "points", "pickups", "demand", "success"],
)
def test_rows_are_counted_exactly_once_across_restarts(
    awkward, awkward_dir, landing, output, job, table
):
    def process_chunk(index):
        for name in STREAMING_TABLES:
            write_landing_file(landing, name, awkward[name][index::3])
        return job(landing.spark, landing.folder, output.folder)

    for name in STATIC_TABLES:
        write_landing_file(landing, name, awkward[name])
    # The first batch is written but not checkpointed, so Spark replays it. The second fails midway.
    with stop_at_write(table, after=True):
        process_chunk(0)
    with stop_at_write(table, 2):
        process_chunk(1)
    assert_matches_sql(process_chunk(2), build_sql_spec(job), awkward_dir)
    assert_matches_sql(
        output.read(table).drop("batch_id"), build_sql_spec(job), awkward_dir
    )


def test_lines_with_null_order_time_are_quarantined_exactly_once(landing, output):
    null_time_line = (1, 1, 1, "", "", None)
    for rows in (
        [null_time_line, (2, 1, 1, "", "", time("2021-01-01 10:59"))],
        [null_time_line],
        [],
    ):
        write_landing_file(landing, ORDER_LINES, rows)
        totals = catch_up.stream_hourly_volume(
            landing.spark, landing.folder, output.folder
        )
    assert collect_rows(totals) == [(time("2021-01-01 10:00"), 1, 1, 12)]
    assert collect_rows(output.read(jobs.UNTIMED_LINES)) == [
        null_time_line,
        null_time_line,
    ]


def test_running_job_updates_order_status_and_writes_only_changed_rows(landing, output):
    order_time = time("2021-01-01 10:00:00")
    pickup_time = time("2021-01-01 10:20:59")
    write_landing_file(landing, ORDER_LINES, [(2, 1, 1, "", "", order_time)])
    write_landing_file(landing, RUNS, [(1, 7, "null", None, None, None)])
    streams = stream_table(landing, ORDER_LINES), stream_table(landing, RUNS)
    job = jobs.start_order_pickups(*streams, output, interval="100 milliseconds")
    try:
        job.queries[0].processAllAvailable()
        waiting_row = (2, 1, order_time, "waiting", None, None)
        assert collect_multiset(job.result()) == collect_multiset(
            [(1, 0, None, "cancelled", None, None), waiting_row]
        )

        write_landing_file(landing, RUNS, [(1, 8, str(pickup_time), None, None, None)])
        write_landing_file(landing, ORDER_LINES, [(1, 1, 1, "", "", order_time)] * 2)
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    delivered_row = (1, 2, order_time, "delivered", pickup_time, 20)
    assert collect_multiset(job.result()) == collect_multiset(
        [delivered_row, waiting_row]
    )
    assert collect_rows(
        landing.spark.read.parquet(job.table.current_folders()[-1])
    ) == [delivered_row]


def test_sink_table_is_compacted_after_write_threshold(landing, output, monkeypatch):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER_WRITES", 2)
    for order_id, pickup_time in [
        (1, "null"),
        (1, "noon"),
        (1, "noon"),
        (2, None),
        (3, None),
    ]:
        write_landing_file(
            landing, RUNS, [(order_id, 7, pickup_time, None, None, None)]
        )
    job = jobs.start_runner_success(
        stream_table(landing, RUNS, files_per_batch=1), output
    )
    assert collect_rows(job.wait()) == [(7, 3, 1, 33.33)]
    assert len(job.table.current_folders()) <= 2 < len(job.table.superseded_folders())


def test_empty_source_returns_no_rows_and_leaves_session_config_unchanged(
    landing, output
):
    Path(landing.plain_path(RUNS)).mkdir(parents=True)
    result = catch_up.stream_runner_success(
        landing.spark, landing.folder, output.folder
    )
    assert collect_rows(result) == []
    assert [
        landing.spark.conf.get(key, None) for key in sinks.STATE_STORE_SETTINGS
    ] == [None, None]


def test_stream_table_rejects_missing_source_schema_mismatch_and_stored_table(landing):
    with pytest.raises(FileNotFoundError, match="nothing to stream"):
        stream_table(landing, RUNS)
    landing.spark.range(1).write.parquet(landing.plain_path(RUNS))
    with pytest.raises(schemas.SchemaError, match="order_id is missing"):
        stream_table(landing, RUNS)
    landing.table(ORDER_LINES).replace(create_df(landing.spark, ORDER_LINES, []))
    with pytest.raises(ValueError, match="stored table"):
        stream_table(landing, ORDER_LINES)
