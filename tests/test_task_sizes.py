"""Test that rows sorted or aggregated per task in the loyalty queries stay bounded as data grows."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from tests.support.plans import run_and_get_plan, largest_task_share
from tests.support.tables import collect_multiset, date, write_dataset
from tillwise.operators.joins import partitioned_lookup, force_sort_merge_join
from tillwise.operators.skew import TASK_ROWS_SETTING
from tillwise.plans.restaurant import queries
from tillwise.plans.restaurant.membership import get_enrolment_date_ranges
from tillwise.sources.schemas import MEMBERS, MENU, SALES

NUM_ROWS = 6000
ROWS_PER_TASK = 200


@pytest.fixture(scope="module")
def session(session_with):
    return session_with(
        {"spark.sql.shuffle.partitions": "2", TASK_ROWS_SETTING: str(ROWS_PER_TASK)}
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a skewed dataset in which one customer accounts for a third of the sales."""
    order_dates = [
        date("2020-01-01") + datetime.timedelta(n % 365) for n in range(NUM_ROWS)
    ]
    sales = [
        (f"card {n if n % 3 else 0}", order_date, 1)
        for n, order_date in enumerate(order_dates)
    ]
    tables = {
        SALES: sales,
        MENU: [(1, "tea", 2)],
        MEMBERS: [sale[:2] for sale in sales[:1000]],
    }
    return write_dataset(tmp_path_factory.mktemp("loyalty"), tables)


def get_shuffle_partition_counts(plan, key_pattern):
    """Return the partition counts of the hash shuffles whose keys match `key_pattern`."""
    return {
        int(count)
        for count in re.findall(
            rf"hashpartitioning\(.*{key_pattern}.*, (\d+)\), ", plan
        )
    }


def test_legacy_promo_points_partitions_scale_with_input_size(session, data):
    plan = run_and_get_plan(queries.legacy_promo_points(session, data))
    assert (
        min(get_shuffle_partition_counts(plan, "order_date"))
        >= NUM_ROWS / ROWS_PER_TASK
    )
    assert not re.search(
        r"Exchange .*\n.*HashAggregate\(keys=\[customer_id[^\]]*, .*partial", plan
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_partitioned_lookup_matches_plain_join(session, how, key_type):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    facts = session.range(NUM_ROWS).select(
        join_key.alias("key"), (F.col("id") % 500).alias("fact")
    )
    lookup = session.range(200).select(
        F.nullif(F.col("id") % 90, F.lit(5)).cast(key_type), "id"
    )
    lookup = lookup.toDF("key", "value")
    joined = partitioned_lookup(facts, force_sort_merge_join(lookup), ["key"], how)
    assert collect_multiset(joined) == collect_multiset(facts.join(lookup, "key", how))


def test_promo_week_flagging_scales_partitions_and_splits_hot_key(session, data):
    plan = run_and_get_plan(queries.flag_promo_week_sales(session, data))
    assert (
        min(get_shuffle_partition_counts(plan, "customer_id")) >= 1000 / ROWS_PER_TASK
    )
    assert (
        min(get_shuffle_partition_counts(plan, r"greatest\(customer_id"))
        >= NUM_ROWS / ROWS_PER_TASK
    )
    sales, members = (
        session.read.parquet(f"{data}/{name}.parquet") for name in (SALES, MEMBERS)
    )
    joined = partitioned_lookup(
        sales, get_enrolment_date_ranges(members), ["customer_id"], "left"
    )
    assert largest_task_share(joined) < 0.15


def test_member_statement_partitions_scale_with_input_size(session, data):
    plan = run_and_get_plan(queries.member_statement(session, data))
    assert (
        min(get_shuffle_partition_counts(plan, "order_date"))
        >= NUM_ROWS / ROWS_PER_TASK
    )
    assert 1000 / ROWS_PER_TASK in get_shuffle_partition_counts(plan, "customer_id")
    assert not re.search(
        r"Exchange .*\n.*HashAggregate\(keys=\[customer_id.*functions=\[\]", plan
    )
