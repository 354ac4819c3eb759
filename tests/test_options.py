"""Tests that every keyword option of every entry point affects its result or output tables."""

from __future__ import annotations

import dataclasses
import datetime
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.tables import collect_rows, get_sample_dir
from tillwise import catalog
from tillwise.sources.dataset import Dataset

ENTRY_POINTS = catalog.get_entry_points()
DEFAULTS = {
    (name, parameter.name): parameter.default
    for name, entry_point in ENTRY_POINTS.items()
    for parameter in inspect.signature(entry_point).parameters.values()
    if parameter.kind is parameter.KEYWORD_ONLY
}
# These options only have an effect when their values match the sample data.
OPTION_TEST_VALUES = {"excluded_customer": "HOUSE-CARD", "within_minutes": 10_000}
# Extra output tables to compare when an option does not affect the returned DataFrame.
REPORT_COMPONENTS = {"loyalty_report": ["member_statement", "legacy_promo_points"]}


def other_than(value):
    if dataclasses.is_dataclass(value):
        return type(value)(*other_than(dataclasses.astuple(value)))
    if isinstance(value, tuple):
        return tuple(map(other_than, value))
    if value is None or isinstance(value, datetime.date):
        return datetime.date(2021, 7, 1)
    return value + ("7" if isinstance(value, str) else 3)


@pytest.fixture(scope="module")
def outcomes(spark):
    def run_entry_point(name, options):
        entry_point = ENTRY_POINTS[name]
        output = Dataset.for_output(spark)
        dir_args = [get_sample_dir("sf0.001"), output.folder][
            : 1 + catalog.writes_tables(entry_point)
        ]
        result_df = entry_point(spark, *dir_args, **options)
        output_dfs = [result_df, *map(output.read, REPORT_COMPONENTS.get(name, []))]
        return sorted(
            str(
                [
                    round(value, 3) if isinstance(value, float) else value
                    for value in row
                ]
            )
            for df in output_dfs
            for row in collect_rows(df)
        )

    pool = ThreadPoolExecutor(6)
    cases = {(name, None): {} for name, _ in DEFAULTS}
    for (name, option), default in DEFAULTS.items():
        cases[name, option] = {
            option: OPTION_TEST_VALUES.get(option) or other_than(default)
        }
    yield {
        case: pool.submit(run_entry_point, case[0], options)
        for case, options in cases.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "option"), DEFAULTS)
def test_option_changes_output(outcomes, name, option):
    assert outcomes[name, option].result() != outcomes[name, None].result()
