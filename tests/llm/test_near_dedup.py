"""Tests for near-duplicate document detection and the underlying connected components search."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_query_matches_sql,
    collect_by_doc_id,
    components_by_brute_force,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_multiset, create_df, collect_rows
from tillwise.llm import queries
from tillwise.llm.linking import Similarity, find_connected_components
from tillwise.llm.near_dedup import (
    BitMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall("[^ \t-\r]+", (text or "").translate(TO_LOWER))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def make_numbered_words(count):
    return " ".join(f"w{number}" for number in range(count))


def link_single_bucket(spark, sets, prefilter=None):
    """Build the inputs for `find_connected_components` with all sets in a single bucket."""
    rows = [(item, sorted(values)) for item, values in sets.items()]
    contents_df = create_df(spark, "item long, content array<long>", rows)
    members_df = contents_df.select("item", F.lit(0).alias("bucket"))
    return members_df, Similarity(
        contents_df, lambda content: content, Fraction("0.8"), prefilter
    )


def test_query_matches_sql_on_sample(spark, sample):
    assert_query_matches_sql(spark, queries.near_copies, sample)


def test_components_match_brute_force(spark):
    texts = [
        apply_random_edits(generate_text(seed % 3, 150), seed, seed % 5)
        for seed in range(150)
    ]
    # A Jaccard similarity of 17/20 exactly meets the threshold, while 14/17 falls below it.
    texts += [make_numbered_words(24), make_numbered_words(21), make_numbered_words(18)]
    texts += [make_numbered_words(count) for count in range(100, 400, 12)]
    texts += [
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        None,
        "",
        " \n",
        "",
    ]
    texts += ["la " * 9, "la " * 5, "la " * 4]
    texts_by_id = dict(zip(random.Random(1).sample(range(-99, 999), len(texts)), texts))
    sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    roots = components_by_brute_force(sets, "0.85")
    result_df = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, list(texts_by_id.items())))
    )
    assert collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == {
        doc_id: (len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts_by_id
    }


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    long_text = make_numbered_words(200_000)
    rows = [
        (1, long_text),
        (2, long_text + " end"),
        (2, "other"),
        (3, f"{long_text} {generate_text(1, 60_000)}"),
    ]
    rows += [
        (4, "same"),
        (4, "same"),
        (5, "same"),
        (None, "same"),
        (None, "alone"),
        (6, None),
    ]
    wide_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(wide_df)
    assert deduped_df.columns == wide_df.columns
    assert collect_multiset(deduped_df.select("doc_id", "text")) == collect_multiset(
        [rows[n] for n in (0, 2, 3, 4, 5, 8, 9)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("few_outsiders", [0, 1000])
def test_components_within_bucket_match_brute_force(spark, few_outsiders):
    rng = random.Random(2)
    sets = {item: set(rng.sample(range(20), rng.randint(8, 16))) for item in range(150)}
    expected = components_by_brute_force(sets, "0.8")
    assert 20 < len(set(expected.values())) < 130
    roots_df = find_connected_components(
        *link_single_bucket(spark, sets), few_outsiders
    )
    assert dict(collect_rows(roots_df)) == {
        item: root for item, root in expected.items() if item != root
    }


def test_large_bucket_needs_about_one_comparison_per_member(spark):
    rng, pair_counts = random.Random(3), []
    unique_values = {
        item: range(item * 100, item * 100 + item % 20) for item in range(1, 2001)
    }
    sets = {
        item: {
            *rng.sample(range(100), 100 - len(unique_values[item])),
            *unique_values[item],
        }
        for item in unique_values
    }

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    assert (
        find_connected_components(
            *link_single_bucket(spark, sets, record_pair_count)
        ).count()
        == 12 * 100 - 1
    )
    assert sum(pair_counts) < 2 * len(sets)


def test_peripheral_sets_are_not_compared_with_every_cluster_member(spark):
    core = {item: {*range(10, 100), *range(100, 110), -item} for item in range(1, 201)}
    peripheral = {
        item: {*range(15, 100), *range(100, 115), -item} for item in range(201, 401)
    }
    sets = {**core, **peripheral, 401: set(range(100))}
    pair_counts = []

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    roots_df = find_connected_components(
        *link_single_bucket(spark, sets, record_pair_count)
    )
    assert dict(collect_rows(roots_df)) == dict.fromkeys(range(2, 402), 1)
    assert sum(pair_counts) < 3 * len(sets)


def test_similar_sets_below_threshold_avoid_all_pairs_comparison(spark):
    rng, pair_counts = random.Random(4), []
    sets = {item: set(rng.sample(range(300), 240)) for item in range(150)}
    sets[150] = set(sorted(sets[7])[:192])

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    roots_df = find_connected_components(
        *link_single_bucket(spark, sets, record_pair_count)
    )
    assert collect_rows(roots_df) == [(150, 7)]
    assert pair_counts[-1] < len(sets)


def test_outliers_are_not_compared_with_every_cluster_member(spark):
    cluster = {item: {*range(100), -item} for item in range(100, 300)}
    outliers = {
        item: {*range(60), *range(item * 100, item * 100 + 40)} for item in range(3, 8)
    }
    sets = {**cluster, **outliers, 1: set(range(72)), 2: set(range(90))}
    pair_counts = []

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    roots_df = find_connected_components(
        *link_single_bucket(spark, sets, record_pair_count)
    )
    assert dict(collect_rows(roots_df)) == dict.fromkeys([2, *cluster], 1)
    assert pair_counts[-1] == 1


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_packed_signatures_estimate_jaccard_similarity(spark, bits):
    minhash = BitMinHash(bits=bits, minima=1024)
    values = np.random.default_rng(1).integers(2**63, size=2000).astype(np.uint64)
    shifts = [0, 100, 500, 1000]
    _, signatures = minhash.sign([values[shift : shift + 1000] for shift in shifts])
    pairs = [(signatures[0].tolist(), signature.tolist()) for signature in signatures]
    pairs_df = create_df(spark, "one array<long>, other array<long>", pairs)
    estimates = collect_rows(
        pairs_df.select(minhash.estimate(F.col("one"), F.col("other")))
    )
    expected = [(1000 - shift) / (1000 + shift) for shift in shifts]
    assert [value for (value,) in estimates] == pytest.approx(expected, abs=0.08)


@pytest.mark.parametrize("options", [{"bits": 3}, {"minima": 100}, {"bands": 50}])
def test_rejects_invalid_minhash_config(options):
    with pytest.raises(ValueError):
        BitMinHash(**options)
