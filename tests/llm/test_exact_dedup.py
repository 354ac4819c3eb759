"""Tests for exact deduplication."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_query_matches_sql,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan, written_plans
from tests.support.tables import collect_multiset, collect_rows
from tillwise.llm import queries
from tillwise.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)

LONG_TEXT = "word " * 400_000
# Input ID and text, followed by the expected retained ID, group size and `kept` flag.
CASES = [
    (1, "ab", 2, 4, False),
    (2, "a\tb", 2, 4, True),
    (3, "a b", 2, 4, False),
    (None, "ab\x0b", 2, 4, False),
    (4, "a\xa0b", 4, 1, True),
    (4, "AB", 4, 1, True),
    (5, None, 7, 3, False),
    (6, "", 7, 3, False),
    (7, "\r\n\x0c", 7, 3, True),
    (8, "twice", 8, 2, True),
    (8, "twice", 8, 2, False),
    (9, LONG_TEXT + "a", 9, 2, True),
    (10, LONG_TEXT + "b", 10, 1, True),
    (11, LONG_TEXT + "a", 9, 2, False),
    (None, "alone", None, 1, True),
]


@pytest.fixture(scope="module")
def odd(spark):
    return create_documents_df(spark, [case[:2] for case in CASES])


def test_query_matches_sql_on_sample(spark, sample):
    assert_query_matches_sql(spark, queries.exact_copies, sample)


@pytest.mark.parametrize("digest", [md5_bytes, lambda content: F.length(content) % 2])
def test_groups_are_exact_despite_hash_collisions(odd, digest):
    marked_df = mark_exact_duplicates(odd, digest=digest).drop("text", "lang", "source")
    assert collect_multiset(marked_df) == collect_multiset(
        [(case[0], *case[2:]) for case in CASES]
    )


def test_extra_columns_pass_through_unless_they_conflict_with_output(odd):
    wide_df = with_conflicting_columns(odd)
    deduped_df = drop_exact_duplicates(wide_df)
    assert deduped_df.columns == wide_df.columns
    assert collect_multiset(deduped_df.select("kept", "packed", "`a.b`")) == {
        ("mine",) * 3: 8
    }
    assert collect_multiset(mark_exact_duplicates(wide_df).select("kept")) == {
        (True,): 8,
        (False,): 7,
    }


def test_supports_custom_normalisation_and_ranking(spark):
    df = create_documents_df(spark, [(2, "Ab  "), (1, "aB"), (3, "a b")])
    deduped_df = drop_exact_duplicates(
        df, normalise=lambda t: F.lower(F.trim(t)), merit=lambda _: F.lit(0)
    )
    assert collect_multiset(deduped_df.select("doc_id")) == collect_multiset(
        [(1,), (3,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mark_exact_duplicates(create_documents_df(spark, []))) == []


def test_plans_have_no_python_udfs(spark, sample):
    with written_plans() as plans:
        plans.append(get_physical_plan(queries.exact_copies(spark, sample)))
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(plans))
