"""Tests for mixing sources according to target weights."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support.plans import largest_task_share
from tests.support.tables import collect_multiset, collect_rows
from tillwise.llm import queries
from tillwise.llm.mixing import MixConfig, plan_mix, with_running_total

# Sorted by name, the sources get weights 3, 1, 2 and 3. Of the 4,500-word budget, "B" is capped at
# 200. After redistribution, "b" is capped at 1,400, and the other two split the remaining 2,900.
SOURCE_SIZES = {"B": 100, "a": 1000, "b": 700, None: 1200}
SOURCE_TARGETS = {"B": 200, "a": 725, "b": 1400, None: 2175}


@pytest.fixture(scope="module")
def corpus(spark):
    doc_sizes = [
        (source, n)
        for source in SOURCE_SIZES
        for n in [1, 2, 3, 4] * (SOURCE_SIZES[source] // 10)
    ]
    rows = [
        (doc_id, "w\xa0w\t" * n, None, source)
        for doc_id, (source, n) in enumerate(doc_sizes)
    ]
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus)


def test_each_source_is_within_one_document_of_target(mix):
    allocation_df = mix.tally()
    totals = collect_rows(
        allocation_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert {source: size for source, size, _, _ in totals} == SOURCE_SIZES
    assert {source: target for source, _, target, _ in totals} == pytest.approx(
        SOURCE_TARGETS
    )
    assert all(
        abs(sampled_words - target) <= 4 for _, _, target, sampled_words in totals
    )
    assert set(collect_multiset(allocation_df.select("copies"))) == {(0,), (1,), (2,)}


def test_stream_follows_weighted_fair_queuing(mix):
    stream = mix.stream.orderBy("end_offset").collect()
    word_counts = Counter()
    for entry in stream:
        word_counts[entry.source] += entry.words
        assert entry.end_offset == word_counts.total()
        assert entry.finish_time == pytest.approx(
            word_counts[entry.source] / SOURCE_TARGETS[entry.source]
        )
        assert all(
            abs(word_counts[s] - entry.finish_time * SOURCE_TARGETS[s]) <= 4.001
            for s in SOURCE_TARGETS
        )
    assert 4500 - 4 < word_counts.total() <= 4500


def test_document_counts_match_stream_regardless_of_partitioning(corpus, mix):
    wide_df = with_conflicting_columns(corpus.repartition(3))
    mixed_df = plan_mix(wide_df).apply(wide_df)
    assert mixed_df.columns == wide_df.columns
    assert collect_multiset(mixed_df.select("doc_id")) == collect_multiset(
        mix.stream.select("doc_id")
    )


def test_handles_edge_cases_and_weights_by_source_name(spark):
    rows = [
        (1, None, None, "a"),
        (2, " ", None, "blank"),
        (3, "left out", None, "unnamed"),
    ]
    rows += [*[(4, "said twice", None, "a")] * 2, (None, "w " * 300_000, None, None)]
    config = MixConfig(
        {"a": 1, "blank": 5, None: 1, "absent": 9}, share=10, max_epochs=3
    )
    assert collect_multiset(
        plan_mix(create_documents_df(spark, rows), config)
        .tally()
        .drop("source", "copies")
    ) == collect_multiset(
        [
            (1, 0, 4, 12.0, 0),
            (2, 0, 0, 0.0, 0),
            (3, 2, 2, 0.0, 0),
            *[(4, 2, 4, 12.0, 6)] * 2,
            (None, 300_000, 300_000, 900_000.0, 900_000),
        ]
    )


def test_empty_input_returns_empty_mix(spark):
    empty_mix = plan_mix(create_documents_df(spark, []))
    assert collect_rows(empty_mix.tally()) == collect_rows(empty_mix.stream) == []


def test_sample_mix_fills_budget(spark, sample):
    allocation_pdf = queries.source_mix(spark, sample).toArrow().to_pandas()
    assert (
        0
        <= 1.5 * allocation_pdf["size"].sum() - allocation_pdf.taken.sum()
        < allocation_pdf["size"].max()
    )
    for _, group in allocation_pdf.groupby("source"):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max()


def test_running_total_is_distributed_across_tasks(spark):
    totals_df = with_running_total(spark.range(8000), ["id"], "id", "total")
    assert totals_df.where("total != id * (id + 1) / 2").isEmpty()
    assert largest_task_share(totals_df) < 0.2


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": {"a": -1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
