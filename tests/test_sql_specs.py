"""Verify that every entry point with an exact result matches its SQL specification."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support.duck import assert_same_table, run_sql
from tests.support.tables import get_sample_dir
from tillwise.catalog import get_entry_points
from tillwise.operators.list_lookup import INLINE_ENTRIES_SETTING
from tillwise.operators.skew import HOT_TASK_ROWS_SETTING
from tillwise.plans.delivery.waits import SKEWED_ORDER_RUNS_SETTING
from tillwise.sql_specs import build_sql_spec

ENTRY_POINTS = get_entry_points()
QUERIES_WITH_SQL_SPEC = [
    name for name, entry_point in ENTRY_POINTS.items() if build_sql_spec(entry_point)
]
ORDERED_QUERIES = {
    "ingredient_usage",
    "rating_tallies",
    "customers_by_dish_price",
    "top_spenders",
}

# Force the plans normally reserved for very large tables, with a DST time zone and ANSI mode off.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_TASK_ROWS_SETTING: "1",
    INLINE_ENTRIES_SETTING: "3",
    SKEWED_ORDER_RUNS_SETTING: "2",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def scenarios(spark, session_with, awkward_dir, empty_dir):
    return {
        "sample": (spark, get_sample_dir("sf0.001")),
        "awkward": (spark, awkward_dir),
        "strained": (session_with(STRESS_CONF), awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, scenarios):
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(name, scenario):
        return ENTRY_POINTS[name](*scenarios[scenario]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["scenario"])
        for item in request.session.items
        if item.function is test_result_equals_its_sql
    ]
    executor = ThreadPoolExecutor(6)
    yield {case: executor.submit(run_query, *case) for case in cases}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", ["sample", "awkward", "strained", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_result_equals_its_sql(results, scenarios, name, scenario):
    expected = run_sql(build_sql_spec(ENTRY_POINTS[name]), scenarios[scenario][1])
    assert_same_table(
        results[name, scenario].result(), expected, in_order=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_sql_spec_returns_rows(awkward_dir, name):
    assert run_sql(build_sql_spec(ENTRY_POINTS[name]), awkward_dir).num_rows > 0


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("n", [1, 2, 2]),
        ("n", [1, 2]),
        ("n", [1, 1, None]),
        ("m", [1, 1, 2]),
        ("n", [1, 1, 2.0]),
    ],
)
def test_assert_same_table_detects_mismatches(name, values):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"n": [1, 1, 2]}), pa.table({name: values}))
