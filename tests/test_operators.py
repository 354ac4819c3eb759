"""Relational operators, against brute force in plain Python."""

from __future__ import annotations

import datetime
import operator
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.plans import get_physical_plan
from tests.support.tables import collect_multiset, date, create_df, collect_rows, time
from tillwise.functions.columns import nulls_last
from tillwise.operators import mutations
from tillwise.operators.evaluation import prevent_filter_pushdown
from tillwise.operators.joins import (
    flag_matches,
    lookup,
    lookup_columns,
    merge_summaries,
    with_group_aggregates,
)
from tillwise.operators.list_lookup import INLINE_ENTRIES_SETTING, lookup_arrays
from tillwise.operators.numbering import with_global_row_number, with_group_row_number
from tillwise.operators.ranking import (
    first_per_group,
    filter_group_max,
    last_per_group,
    top_k,
)
from tillwise.operators.skew import HOT_TASK_ROWS_SETTING
from tillwise.operators.temporal import (
    Nearest,
    Side,
    Total,
    asof_join,
    inequality_join,
    interval_join,
)

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">=": operator.ge, ">": operator.gt}
DATES = [
    None,
    *(date("2021-01-01") + datetime.timedelta(days=n) for n in range(0, 40, 2)),
]
TIMES = [
    None,
    *(time("2021-01-01") + datetime.timedelta(hours=7 * n) for n in range(30)),
]


def generate_skewed_rows(seed, count, *choices):
    """Rows that start with a key, of which 1 is hot, followed by one pick from each choice."""
    dice = random.Random(seed)
    keys = [1] * 8 + [None, 2, 3, 4, 5]
    return [tuple(dice.choice(each) for each in (keys, *choices)) for _ in range(count)]


def last_if_null(row):
    return [(value is None, value or 0) for value in row]


def filter_events_by_direction(events, key, moment, side):
    known = [event for event in events if None not in (key, moment, event[1])]
    return [
        each
        for each in known
        if each[0] == key and COMPARISONS[side.value](each[1], moment)
    ]


def get_nearest_events(events, side):
    moment = (max if side.looks_back else min)(
        (event[1] for event in events), default=None
    )
    return [event for event in events if event[1] == moment]


@pytest.fixture(scope="module", params=["usual", "hot"])
def route(request):
    return request.param


@pytest.fixture(scope="module")
def routed(session_with, route):
    return session_with({HOT_TASK_ROWS_SETTING: "1" if route == "hot" else "1000000"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_equals_a_plain_join(spark, how):
    facts = create_df(
        spark,
        "key int, sub string, fact int",
        generate_skewed_rows(1, 40, ["a", "", None], range(3)),
    )
    table = create_df(
        spark,
        "key int, sub string, value int",
        generate_skewed_rows(2, 6, ["a", None], range(3)),
    )
    keys = ["key", "sub"]
    assert collect_multiset(lookup(facts, table, keys, how)) == collect_multiset(
        facts.join(table, keys, how)
    )


def test_lookup_matches_nulls_only_on_request(spark):
    facts = create_df(spark, "key int", [(None,), (0,)])
    table = create_df(spark, "key int, value string", [(None, "none")])
    assert collect_rows(lookup(facts, table, "key")) == []
    assert collect_rows(lookup(facts, table, "key", match_nulls=True)) == [
        (None, "none")
    ]


def test_one_table_is_looked_up_in_several_roles(spark):
    facts = create_df(spark, "a int, b int", [(1, 2), (2, 9), (None, 1)])
    table = create_df(
        spark, "id int, name string", [(1, "one"), (2, "two"), (None, "none")]
    )
    named = lookup_columns(facts, table, {"a": "a_name", "b": "b_name"}).drop("a", "b")
    assert collect_multiset(named) == collect_multiset(
        [("one", "two"), ("two", None), (None, "one")]
    )


def test_flags_and_group_aggregates_keep_each_row_once(spark):
    facts = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    others = create_df(spark, "key int", [(1,), (1,), (None,)])
    flagged = flag_matches(facts, others, ["key"], "found")
    assert collect_multiset(flagged) == collect_multiset(
        [(1, True), (1, True), (2, False), (None, False)]
    )
    assert collect_multiset(
        with_group_aggregates(facts, ["key"], F.count("*"))
    ) == collect_multiset([(1, 2), (1, 2), (2, 1)])


def test_merged_summaries_keep_every_key(spark):
    left = create_df(spark, "key int, a int", [(1, 10), (None, 11)])
    right = create_df(spark, "key int, b string", [(2, "x"), (None, "y")])
    merged = merge_summaries(["key"], left, right)
    assert collect_multiset(merged) == collect_multiset(
        [(1, 10, None), (2, None, "x"), (None, 11, "y")]
    )


def test_ranking_places_nulls_and_ties(spark):
    rows = [
        (1, None, "a"),
        (1, 2, None),
        (1, 2, "b"),
        (1, 5, "c"),
        (1, 5, "d"),
        (None, None, "e"),
    ]
    table = create_df(spark, "key int, n int, tag string", rows)
    assert collect_multiset(
        first_per_group(table, ["key"], ["n", "tag"])
    ) == collect_multiset([rows[2], rows[5]])
    assert collect_multiset(
        last_per_group(table, ["key"], ["n", "tag"])
    ) == collect_multiset(rows[4:])
    assert collect_multiset(filter_group_max(table, ["key"], "n")) == collect_multiset(
        rows[3:]
    )
    assert collect_rows(top_k(table, "n", ["tag"], 3)) == [rows[3], rows[4], rows[2]]


def test_rows_are_numbered_within_their_group(routed, route):
    rows = generate_skewed_rows(3, 400, [None, 1, 2, 3], [None, 7])
    table = create_df(routed, "key int, a int, b int", rows)
    numbered = with_group_row_number(table, ["key"], nulls_last("a", "b"), "number")
    seen, expected = Counter(), []
    for row in sorted(rows, key=last_if_null):
        seen[row[0]] += 1
        expected.append((*row, seen[row[0]]))
    assert ("Union" in get_physical_plan(numbered)) == (route == "hot")
    assert collect_multiset(numbered) == collect_multiset(expected)


@pytest.mark.parametrize("count", [0, 1, 500])
def test_all_rows_are_numbered_and_stay_in_order(spark, count):
    rows = generate_skewed_rows(4, count, [None, 1, 2])
    numbered = with_global_row_number(
        create_df(spark, "a int, b int", rows), nulls_last("a", "b"), "number"
    )
    in_order = sorted(rows, key=last_if_null)
    assert collect_rows(numbered) == [
        (*row, place) for place, row in enumerate(in_order, 1)
    ]


@pytest.mark.parametrize(
    ("kind", "moments"), [("date", DATES), ("timestamp_ntz", TIMES)]
)
def test_inequality_join_equals_comparing_all_pairs(routed, kind, moments):
    asked = generate_skewed_rows(5, 60, moments)
    events = generate_skewed_rows(6, 90, moments, [None, 1, 2, 3])
    left = create_df(routed, f"key int, asked {kind}", asked)
    right = create_df(routed, f"key int, seen {kind}, n int", events)
    measures = {
        f"{measure.__name__}_{side.name}": measure("n", side)
        for side in Side
        for measure in (Total, Nearest)
    }
    valued = [event for event in events if event[2] is not None]

    def measured(key, moment):
        for side in Side:
            found = filter_events_by_direction(valued, key, moment, side)
            yield sum(n for _, _, n in found) or None
            yield min((n for _, _, n in get_nearest_events(found, side)), default=None)

    joined = inequality_join(left, right, ["key"], "asked", "seen", measures)
    assert collect_multiset(joined) == collect_multiset(
        [(*row, *measured(*row)) for row in asked]
    )


@pytest.mark.parametrize("side", list(Side))
def test_asof_join_keeps_ties_and_unmatched_rows(spark, side):
    asked = generate_skewed_rows(7, 40, DATES)
    events = generate_skewed_rows(8, 40, DATES, range(3))
    left = create_df(spark, "key int, asked date", asked)
    right = create_df(spark, "key int, seen date, n int", events)
    expected = [
        (*row, *match[1:])
        for row in asked
        for match in get_nearest_events(
            filter_events_by_direction(events, *row, side), side
        )
        or [(None, None, None)]
    ]
    assert collect_multiset(
        asof_join(left, right, ["key"], "asked", "seen", side, "left")
    ) == collect_multiset(expected)


def test_interval_join_includes_both_ends_and_never_multiplies(spark):
    happened = generate_skewed_rows(9, 80, DATES)
    starts = generate_skewed_rows(10, 12, DATES)
    events = create_df(spark, "key int, day date", happened)
    anchors = create_df(spark, "key int, start date", starts)
    expected = []
    for key, day in happened:
        offsets = [
            (day - start).days
            for _, start in filter_events_by_direction(starts, key, day, Side.UP_TO)
        ]
        if inside := [offset for offset in offsets if offset <= 6]:
            expected.append((key, day, len(inside), min(inside)))
    assert collect_multiset(
        interval_join(events, anchors, ["key"], "day", "start", days=7)
    ) == collect_multiset(expected)


@pytest.mark.parametrize(("limit", "joins"), [("100", False), ("1", True)])
def test_list_lookup_is_the_same_inline_and_joined(session_with, limit, joins):
    session = session_with({INLINE_ENTRIES_SETTING: limit})
    entries = [(1, 'a"\\'), (2, ""), (3, None), (None, "x")]
    catalogue = create_df(session, "id bigint, name string", entries)
    table = create_df(
        session, "ids array<bigint>", [([2, 1, 9, 3, 1],), ([],), ([9],), ([9],)]
    )
    named = lookup_arrays(table, catalogue, {"names": F.col("ids")})
    assert ("Join" in get_physical_plan(named)) == joins
    assert sorted(names for _, names in collect_rows(named)) == [
        [],
        [],
        [],
        ["", 'a"\\', 'a"\\'],
    ]


def test_update_reads_the_old_row_and_keeps_types(spark):
    table = create_df(spark, "a int, b string", [(1, "2")])
    swapped = mutations.update_columns(table, {"a": F.col("b"), "b": F.col("a")})
    assert collect_rows(swapped) == [(2, "1")]
    with pytest.raises(ValueError, match="No such columns: c"):
        mutations.update_columns(table, {"c": F.lit(1)})


def test_delete_keeps_rows_whose_condition_is_unknown(spark):
    table = create_df(spark, "n int", [(1,), (2,), (None,)])
    assert collect_multiset(
        mutations.delete_where(table, F.col("n") == 1)
    ) == collect_multiset([(2,), (None,)])


def test_a_filter_does_not_repeat_a_column_computed_once(spark):
    table = spark.range(20).select(
        F.reverse(F.col("id").cast("string")).alias("text"), "id"
    )
    kept = prevent_filter_pushdown(table, "text").filter(F.col("text") > "8")
    assert get_physical_plan(kept).count("reverse(") == 1
    assert collect_multiset(kept) == collect_multiset(table.filter(F.col("text") > "8"))
