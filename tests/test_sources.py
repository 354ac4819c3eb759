"""Test stored tables, datasets, CSV I/O, session settings and the shared directory."""

from __future__ import annotations

from itertools import chain, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.failures import stop_at_write
from tests.support.tables import collect_multiset, create_df, collect_rows, time
from tillwise import scratch
from tillwise.jobs.loading import load_orders_from_csv
from tillwise.plans.restaurant.queries import customer_spend
from tillwise.session import DEFAULT_SQL_SETTINGS, apply_default_settings
from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import (
    ORDER_LINES,
    MEMBERS,
    MENU,
    SALES,
    SCHEMAS,
    SchemaError,
)

CSV_HEADER = ",".join(SCHEMAS[ORDER_LINES].names)


@pytest.fixture
def table(output):
    return output.table("things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, "key int, value string", rows)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_writes_are_applied_in_order(table, things):
    table.replace(things((9, "gone")))
    table.replace(things((1, "a"), (None, "b"), (2, "c")))
    table.append(things((2, "c")))
    table.upsert(things((1, "d"), (None, "e")), ["key"])
    table.upsert(things((1, None), (3, "f")), ["key"])
    table.append(things((3, "g")))
    expected = collect_multiset(
        [(2, "c"), (2, "c"), (None, "e"), (1, None), (3, "f"), (3, "g")]
    )
    assert collect_multiset(table.read()) == expected
    assert collect_multiset(table.compact()) == expected
    assert (len(table.current_folders()), len(table.superseded_folders())) == (1, 6)


@pytest.mark.parametrize(
    "change",
    [
        lambda table, df: table.replace(df),
        lambda table, df: table.append(df),
        lambda table, df: table.upsert(df, ["key"]),
        lambda table, df: table.delete_where(F.col("key") == 2),
        lambda table, df: table.update({"value": F.lit("new")}),
        lambda table, df: table.retype({"key": "string"}),
    ],
    ids=["replace", "append", "upsert", "delete", "update", "retype"],
)
def test_interrupted_write_leaves_table_unchanged(table, things, change):
    original_rows = [(1, "old"), (2, "old")]
    table.replace(things(*original_rows))
    with stop_at_write("things"):
        change(table, things((1, "new")))
    assert collect_multiset(table.read()) == collect_multiset(original_rows)
    change(table, things((1, "new")))
    assert collect_multiset(table.read()) != collect_multiset(original_rows)


def test_reader_keeps_snapshot_when_table_is_replaced(table, things):
    table.replace(things((1, "old")))
    snapshot = table.read()
    table.replace(things((1, "new")))
    assert collect_rows(snapshot) == [(1, "old")]


def test_append_once_skips_existing_batches(table, things):
    table.append_once(things((1, "a"), (1, "a")), "key")
    table.append_once(things((1, "a"), (1, "a"), (2, "b")), "key")
    assert collect_multiset(table.read()) == collect_multiset(
        [(1, "a"), (1, "a"), (2, "b")]
    )


def test_stored_table_takes_precedence_over_plain_parquet(spark, output):
    create_df(spark, MEMBERS, [("plain", None)]).write.parquet(
        output.plain_path(MEMBERS)
    )
    assert collect_rows(output.read(MEMBERS)) == [("plain", None)]
    output.table(MEMBERS).replace(create_df(spark, MEMBERS, [("stored", None)]))
    assert collect_rows(output.read(MEMBERS)) == [("stored", None)]


def test_read_checked_reports_all_schema_mismatches(spark, output):
    create_df(spark, "product_id string, price int", []).write.parquet(
        output.plain_path(MENU)
    )
    expected_message = (
        "menu.product_id is string, not bigint; menu.product_name is missing"
    )
    with pytest.raises(SchemaError, match=expected_message):
        output.read_checked(MENU)


def test_query_raises_on_missing_column(spark, output):
    output.table(SALES).replace(create_df(spark, SALES, [("a", None, 1)]))
    menu = create_df(spark, MENU, [(1, "tea", 2)])
    output.table(MENU).replace(menu.withColumnRenamed("price", "cost"))
    with pytest.raises(SchemaError, match="menu.price is missing"):
        customer_spend(spark, output.folder)


def test_read_checked_accepts_narrower_types_and_extra_columns(spark, output):
    schema = "note string, product_id int, product_name string, price int"
    create_df(spark, schema, [("x", 1, "tea", 2)]).write.parquet(
        output.plain_path(MENU)
    )
    (menu,) = output.read_checked(MENU)
    assert (menu.schema, collect_rows(menu)) == (SCHEMAS[MENU], [(1, "tea", 2)])


def test_csv_round_trip_preserves_values(session_with):
    # Synthetic edge cases: every short combination of characters that can break CSV parsing.
    combinations = (
        product('a ,"\\\n\r\t\0\ufeff', repeat=length) for length in range(4)
    )
    values = ["".join(chars) for chars in chain(*combinations)] + [
        None,
        "null",
        "\\N",
        "#é🌶",
        "x" * 100_000,
    ]
    session = session_with({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = time("2021-03-14 02:30:00.000001")
    rows = [(2**63 - 1, -(2**63), None, text, text, timestamp) for text in values]
    rows += [(None,) * 6, (1, 1, 1, "", None, time("0001-01-01"))]
    csv_dir = scratch.generate_scratch_path(session, "test")
    write_csv(create_df(session, ORDER_LINES, rows), csv_dir)
    assert collect_multiset(
        read_csv(session, csv_dir, SCHEMAS[ORDER_LINES])
    ) == collect_multiset(rows)


# Synthetic files, each deliberately malformed.
@pytest.mark.parametrize(
    "content",
    [
        "customer_id,order_id,pizza_id,exclusions,extras,order_time\n1,2,3,,,\n",
        f"{CSV_HEADER}\n12x,2,3,,,\n",
        f"{CSV_HEADER}\n1,2,3,,,2021-02-30 10:00:00\n",
        f"{CSV_HEADER}\n1,2,3\n",
        f"{CSV_HEADER}\n1,2,3,,,,\n",
    ],
    ids=["header", "number", "time", "short", "long"],
)
def test_malformed_csv_fails_without_creating_table(spark, tmp_path, output, content):
    (tmp_path / "orders.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_orders_from_csv(spark, str(tmp_path / "orders.csv"), output.folder)
    assert not output.table(ORDER_LINES).exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_csv(spark, tmp_path, line_end):
    content = line_end.join(
        [CSV_HEADER, '1,,3,"","4, 5",2021-01-01 10:00:00', "2,2,2,null,,", ""]
    )
    (tmp_path / "orders.csv").write_bytes(content.encode())
    assert collect_rows(
        read_csv(spark, str(tmp_path), SCHEMAS[ORDER_LINES], line_end)
    ) == [
        (1, None, 3, "", "4, 5", time("2021-01-01 10:00")),
        (2, 2, 2, "null", None, None),
    ]


def test_default_settings_do_not_override_session_config(session_with):
    explicit_key, unset_key = list(DEFAULT_SQL_SETTINGS)[:2]
    session = session_with({explicit_key: "false"})
    assert unset_key in apply_default_settings(session, DEFAULT_SQL_SETTINGS)
    assert session.conf.get(explicit_key) == "false"


def make_stub_session(master, shared_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SHARED_DIR_SETTING: shared_dir}
    )


def test_output_uses_configured_shared_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert Dataset.for_output(session).folder.startswith(
        "hdfs:///shared/tillwise-output-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=scratch.SHARED_DIR_SETTING):
        scratch.get_shared_dir(make_stub_session(master))


def test_local_session_creates_and_reuses_temp_dir():
    session = make_stub_session("local[2]")
    assert Path(scratch.get_shared_dir(session)).is_dir()
    assert scratch.get_shared_dir(session) == session.sparkContext.folder
