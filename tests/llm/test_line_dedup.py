"""Tests for removing duplicate and near-duplicate lines."""

from __future__ import annotations

import random
import re

from tests.llm.support import (
    collect_by_doc_id,
    components_by_brute_force,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan, find_table_scans, written_plans
from tests.support.tables import collect_multiset, create_df, collect_rows
from tillwise.llm import queries
from tillwise.llm.line_dedup import (
    LineMinHash,
    drop_duplicate_lines,
    find_duplicate_lines,
)

MINHASH_CONFIG = LineMinHash()


def shingles(line):
    line, width = line.strip(" "), MINHASH_CONFIG.shingle_chars
    return {
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    }


def test_dropped_lines_match_brute_force(spark):
    rng = random.Random(1)
    lines = [
        apply_random_edits(generate_text(n % 6, 40, "ba dé 語 lo 🍕 ri so"), n, n % 5)
        for n in range(240)
    ]
    lines += [
        "short",
        " short ",
        "Short",
        "short!",
        "",
        "",
        " \t",
        " \t",
        "ab" * 30,
        "ab" * 6,
    ]
    rng.shuffle(lines)
    docs = {doc_id: lines[5 * doc_id : 5 * doc_id + 5] for doc_id in range(50)}
    lines_by_position = {
        (doc_id, n): line
        for doc_id in docs
        for n, line in enumerate(docs[doc_id])
        if line.strip()
    }
    roots = components_by_brute_force(
        {key: shingles(lines_by_position[key]) for key in lines_by_position}, "0.8"
    )
    expected = {}
    for doc_id, doc_lines in docs.items():
        dropped = [
            n for n in range(5) if roots.get((doc_id, n), (doc_id, n)) != (doc_id, n)
        ]
        expected[doc_id] = (
            "\n".join(doc_lines[n] for n in range(5) if n not in dropped),
            5,
            dropped,
        )

    df = create_documents_df(
        spark, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in docs.items()]
    )
    assert (
        collect_by_doc_id(drop_duplicate_lines(df), "text", "n_lines", "dropped_lines")
        == expected
    )
    assert (
        len(set(roots.values()))
        < len({line.strip() for line in lines_by_position.values()}) - 30
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    long_text = generate_text(1, 60_000)
    cases = [
        (1, None, None, 0),
        (2, "", "", 1),
        (3, "a\n\na\nb\n", "a\n\nb\n", 5),
        (3, "a\n\na\nb\n", "a\n\nb\n", 5),
        (3, "c\na", "c", 2),
        (None, "b\nd", "d", 2),
        (4, "a", "", 1),
        (5, long_text, long_text, 1),
        (6, f"{long_text} end\ne", "e", 2),
    ]
    result_df = drop_duplicate_lines(
        with_conflicting_columns(
            create_documents_df(spark, [case[:2] for case in cases])
        )
    )
    assert collect_multiset(
        result_df.select("doc_id", "text", "n_lines", "lines", "`a.b`")
    ) == collect_multiset([(case[0], *case[2:], "mine", "mine") for case in cases])


def test_duplicate_rows_report_each_duplicate_line_once(spark):
    duplicates_df = find_duplicate_lines(
        create_documents_df(spark, [(1, "a\nb\na")] * 2)
    )
    assert collect_rows(duplicates_df.drop("version")) == [(1, 2, 1, 0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_duplicate_lines(create_documents_df(spark, []))) == []


def test_lsh_bands_have_high_recall_at_threshold(spark):
    rng = random.Random(2)
    full_lines = ["".join(rng.choices("abcdefgh", k=109)) for _ in range(1000)]
    rows = [
        (n, length, line[:length])
        for n, line in enumerate(full_lines)
        for length in (89, 109)
    ]
    signatures_df = MINHASH_CONFIG.sign(
        create_df(spark, "pair int, cut int, line string", rows)
    )
    buckets = {
        (pair_id, length): set(keys)
        for pair_id, length, keys in collect_rows(signatures_df)
    }
    assert sum(bool(buckets[n, 89] & buckets[n, 109]) for n in range(1000)) >= 990
    assert not any(buckets[n, 109] & buckets[n + 1, 109] for n in range(999))


def test_same_shingles_produce_same_bands_regardless_of_line_length(spark):
    prefixes = ("a", "la la ", "語 🍕 ", generate_text(3, 12))
    lines = [
        (f"{prefix}{suffix}", prefix, suffix)
        for prefix in prefixes
        for suffix in ("", "and that is all")
    ]
    rows = [
        (name, n, prefix * (n or 900) + suffix)
        for name, prefix, suffix in lines
        for n in (12, 90, None)
    ]
    signatures = collect_rows(
        MINHASH_CONFIG.sign(create_df(spark, "name string, n int, line string", rows))
    )
    assert collect_multiset([row[:2] for row in signatures]) == collect_multiset(
        [row[:2] for row in rows]
    )
    assert len({(name, *keys) for name, _, keys in signatures}) == len(lines)


def test_identical_lines_are_counted_and_share_one_signature(spark):
    line_counts = {"a": 3, "b" * 41: 1, "c" * 42: 2, generate_text(4, 500): 5}
    rows = [(line, line) for line, count in line_counts.items() for _ in range(count)]
    signatures_df = MINHASH_CONFIG.sign(
        create_df(spark, "name string, line string", rows), count="copies"
    )
    assert collect_multiset(signatures_df.select("name", "copies")) == collect_multiset(
        list(line_counts.items())
    )


def test_duplicate_detection_scans_documents_twice(spark, sample):
    with written_plans() as plans:
        queries.deduplicated_lines(spark, sample)
    assert len(find_table_scans("documents", *plans)) == 2


def test_deduplicates_sample_lines_without_python_udfs(spark, sample, sample_table):
    with written_plans() as plans:
        result_df = queries.deduplicated_lines(spark, sample)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian",
        "".join([*plans, get_physical_plan(result_df)]),
    )
    before = collect_by_doc_id(sample_table("documents"), "text")
    after = collect_by_doc_id(result_df, "text")
    output_lines = [
        line for text in after.values() for line in text.split("\n") if line
    ]
    distinct = {line for text in before.values() for line in text.split("\n")}
    assert before.keys() == after.keys()
    assert (
        0.95 * len(distinct)
        < len(output_lines)
        == len(distinct & set(output_lines))
        < len(distinct)
    )
