"""Tests for column functions, using edge cases and Python references. Malformed text is synthetic."""

from __future__ import annotations

import datetime
import math
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.tables import date, create_df, collect_rows, time
from tillwise.functions import times
from tillwise.functions.id_lists import has_id, id_list, item_id, get_list_item
from tillwise.functions.numbers import (
    to_hundredths,
    rounded_mean,
    rounded_ratio,
    regression_slope,
)
from tillwise.functions.parsing import (
    parse_date,
    parse_integer,
    parse_km,
    parse_minutes,
    parse_timestamp,
)

MAX_LONG = 2**63 - 1


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn("value")))]


def text_list_strategy(alphabet):
    return st.lists(st.text(alphabet, max_size=9), min_size=150, max_size=200)


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            parse_km,
            {
                "5.5km": Decimal("5.5"),
                "7 KM": 7,
                "km 8": 8,
                ".5": Decimal("0.5"),
                "1e3": 13,
            },
            [
                "3,5 km",
                "4.2.1",
                "~6km",
                "n/a",
                ".",
                "1 2",
                "\t5",
                "5\n",
                "9999999999.995",
            ],
        ),
        (
            parse_minutes,
            {
                "24 mins": 24,
                "8.5 mins": 85,
                "1h 05m": 105,
                "-7": 7,
                str(MAX_LONG): MAX_LONG,
            },
            ["unknown", "٣", str(MAX_LONG + 1)],
        ),
        (
            parse_integer,
            {"+3": 3, "-04": -4},
            ["1.5", "12x", " 1", "1\n", "1e2", str(MAX_LONG + 1)],
        ),
        (
            parse_date,
            {"2020-02-29": date("2020-02-29"), "0001-01-01": date("0001-01-01")},
            ["2021-02-29", "2021-1-5", "2021", "0000-01-01", "2021-01-05 10:00:00"],
        ),
        (
            parse_timestamp,
            {"2021-03-14 02:30:00": time("2021-03-14 02:30")},
            [
                "2021-02-30 10:00:00",
                "2021-03-14 24:00:00",
                "2021-03-14T02:30:00",
                "2021-03-14",
            ],
        ),
        (
            item_id,
            {" 7": 7, "#7": 7, "1 2": 12, "007": 7},
            ["0.5", "7.", str(MAX_LONG + 1)],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, function, readable, unreadable
):
    cases = readable | dict.fromkeys([*unreadable, "", "null", None])
    assert apply(spark, function, cases) == list(cases.values())


@given(values=text_list_strategy("0159.. +-kM,"))
def test_parse_km_matches_python_reference(spark, values):
    def parse_in_python(text):
        stripped = re.sub("[a-zA-Z]", "", text).strip(" ")
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", stripped):
            return Decimal(stripped).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    assert apply(spark, parse_km, values) == [parse_in_python(text) for text in values]


@given(values=text_list_strategy("01299,,, .#x-\n"))
def test_id_lists_match_python_reference(spark, values):
    def parse_in_python(text):
        digit_strings = [
            re.sub("[^0-9]", "", item) for item in text.split(",") if "." not in item
        ]
        return [int(digits) for digits in digit_strings if digits]

    assert apply(spark, id_list, values) == [parse_in_python(text) for text in values]
    assert apply(spark, has_id, values) == [
        bool(parse_in_python(text)) for text in values
    ]


def test_id_lists_skip_overflows_and_have_no_length_limit(spark):
    long_list = list(range(50_000))
    well_formed_text = ", ".join(map(str, long_list))
    values = [
        None,
        f"1, {MAX_LONG + 1}, {MAX_LONG}",
        well_formed_text,
        f"#{well_formed_text}",
    ]
    assert apply(spark, id_list, values) == [[], [1, MAX_LONG], long_list, long_list]


@pytest.mark.parametrize("slot", [1, 2, 3])
def test_get_list_item_matches_split_part(spark, slot):
    values = [None, "", ",", "1", "1, 2", ", 5", "1,2,3,4"]
    expected = apply(
        spark, lambda column: F.split_part(column, F.lit(","), F.lit(slot)), values
    )
    assert apply(spark, lambda column: get_list_item(column, slot), values) == expected


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (Decimal(cents) / 100, n)
        for cents in range(-2400, 2400, 13)
        for n in range(1, 41)
    ]
    pairs += [
        (Decimal("11.7"), 20),
        (Decimal("9999999999.99"), 2),
        (Decimal(1), MAX_LONG),
    ]
    df = create_df(spark, "amount decimal(12,2), n bigint", pairs)
    for amount, n, result in collect_rows(df.select("*", rounded_ratio("amount", "n"))):
        hundredths = math.floor(abs(Fraction(amount)) / n * 100 + Fraction(1, 2))
        assert result == math.copysign(hundredths, amount) / 100


def test_ratios_and_means_handle_zero_divisors_and_large_values(spark):
    df = create_df(spark, "minutes bigint", [(MAX_LONG,), (MAX_LONG,)])
    total = F.sum(to_hundredths("minutes"))
    zero = F.lit(0)
    means_df = df.agg(rounded_mean(total, F.count("*")), rounded_mean(total, zero))
    ratios_df = df.select(
        rounded_ratio("minutes", F.lit(1)), rounded_ratio("minutes", zero)
    )
    assert (
        set(collect_rows(means_df))
        == set(collect_rows(ratios_df))
        == {(float(MAX_LONG), None)}
    )


@pytest.mark.parametrize(
    ("values", "slope"),
    [
        ([1.5], None),
        ([3.0, 2.5, 2.0], -0.5),
        ([0.1, 1e12, 0.3], pytest.approx(0.1, rel=1e-12)),
    ],
)
def test_regression_slope_preserves_precision_with_large_values(spark, values, slope):
    df = create_df(spark, "step bigint, value double", list(enumerate(values, 1)))
    assert collect_rows(df.agg(regression_slope(F.col("value"), "step"))) == [(slope,)]


def test_calendar_functions_over_several_years(spark):
    days = [date("2019-12-20") + datetime.timedelta(days=n) for n in range(800)]
    fridays = [day - datetime.timedelta(days=(day.weekday() - 4) % 7) for day in days]
    weeks = [f"{(day.timetuple().tm_yday - 1) // 7 + 1:02d}" for day in days]
    assert apply(spark, times.week_from_jan1, days, "date") == weeks
    assert (
        apply(
            spark,
            lambda column: times.truncate_to_week(column, fridays[400]),
            days,
            "date",
        )
        == fridays
    )
    assert apply(spark, times.weekday_name, [days[0], days[5], None], "date") == [
        "friday   ",
        "wednesday",
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_ntz_functions_ignore_session_time_zone(session_with, zone):
    intervals = [
        (time("2021-03-14 02:30:00"), time("2021-03-14 03:45:00")),
        (time("2021-03-14 03:45:59"), time("2021-03-14 02:30:00")),
        (time("1969-12-31 23:59:00.000001"), time("1970-01-01 00:00:00")),
    ]
    session = session_with({"spark.sql.session.timeZone": zone})
    df = create_df(session, "start timestamp_ntz, end timestamp_ntz", intervals)
    elapsed = times.elapsed_minutes("start", "end")
    result_df = df.select(
        times.truncate_to_hour("start"), elapsed, times.minute_component(elapsed)
    )
    assert collect_rows(result_df) == [
        (time("2021-03-14 02:00"), 75, 15),
        (time("2021-03-14 03:00"), -75, -15),
        (time("1969-12-31 23:00"), 0, 0),
    ]
