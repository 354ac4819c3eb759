"""Tests that tables that scale with customer count are not broadcast, regardless of file size."""

from __future__ import annotations

import re

from tests.support.plans import run_and_get_plan, written_plans
from tillwise.catalog import get_entry_points
from tillwise.jobs import reports


def get_customer_join_types(*plans):
    """Return the join strategies used where `customer_id` is a join key."""
    return set(re.findall(r"(\w+Join)\S* \[[^\]]*customer_id", "\n".join(plans)))


def get_executed_join_types(entry_point_name, spark, data_dir):
    return get_customer_join_types(
        run_and_get_plan(get_entry_points()[entry_point_name](spark, data_dir))
    )


def test_loyalty_report_does_not_broadcast_sales_or_members(spark, awkward_dir):
    with written_plans() as plans:
        reports.loyalty_report(spark, awkward_dir)
    assert get_customer_join_types(*plans) == {"SortMergeJoin"}


def test_interval_join_does_not_broadcast_covered_days(spark, awkward_dir):
    assert get_executed_join_types("first_week_sales", spark, awkward_dir) == {
        "SortMergeJoin"
    }


def test_legacy_promo_points_does_not_broadcast_promo_days(spark, awkward_dir):
    assert get_executed_join_types("legacy_promo_points", spark, awkward_dir) == {
        "SortMergeJoin"
    }


def test_flag_promo_week_sales_does_not_broadcast_enrolments_or_promo_days(
    spark, awkward_dir
):
    assert get_executed_join_types("flag_promo_week_sales", spark, awkward_dir) == {
        "SortMergeJoin"
    }


def test_member_statement_does_not_broadcast_members_or_member_days(spark, awkward_dir):
    assert get_executed_join_types("member_statement", spark, awkward_dir) == {
        "SortMergeJoin"
    }
