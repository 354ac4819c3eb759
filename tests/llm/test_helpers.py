"""Tests for tokenization, ragged arrays, sampling, bitmap filters and union-find."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import collect_by_doc_id, create_documents_df
from tests.support.tables import collect_multiset, create_df, collect_rows
from tillwise.llm import ragged, tasks
from tillwise.llm.corpus import (
    sample_by_hash,
    is_held_out,
    sample_labelled_documents,
    read_corpus_table,
)
from tillwise.llm.sieve import BitmapFilter
from tillwise.llm.union_find import union_find
from tillwise.llm.words import tokenize_on_non_letters, tokenize_on_whitespace
from tillwise.sources.schemas import SchemaError


@settings(max_examples=200)
@given(st.lists(st.text("aÉß語1.\x1c\xa0 \t\n\x0b\x0c\r"), min_size=1))
def test_tokenizers_match_reference_regex(texts):
    whitespace_tokens = tokenize_on_whitespace(pa.array(texts))
    letter_tokens = tokenize_on_non_letters(pa.array(texts))
    assert whitespace_tokens.as_lists().to_pylist() == [
        re.findall("[^ \t-\r]+", text) for text in texts
    ]
    expected = [re.findall(r"[^\W\d]+", text.lower()) for text in texts]
    assert letter_tokens.as_lists().to_pylist() == expected
    distinct = letter_tokens.distinct().as_lists().to_pylist()
    assert list(map(sorted, distinct)) == [sorted(set(words)) for words in expected]


def test_time_major_order_puts_longest_sequences_first():
    offsets = ragged.lengths_to_offsets([1, 0, 3, 2])
    order, steps = ragged.get_time_major_order(offsets)
    assert [order[step].tolist() for step in steps] == [[1, 4, 0], [2, 5], [3]]
    order, steps = ragged.get_time_major_order(offsets, backwards=True)
    assert [order[step].tolist() for step in steps] == [[3, 5, 0], [2, 4], [1]]
    assert ragged.sum_segments(np.arange(1, 7), offsets).tolist() == [1, 0, 9, 11]


def test_chunking_preserves_row_alignment(spark, monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 1000)
    lengths = dict(enumerate(random.Random(1).choices(range(3000), k=50)))
    df = create_documents_df(
        spark, [(doc_id, "x" * length or None) for doc_id, length in lengths.items()]
    )
    length_columns = tasks.compute_text_columns(
        lambda texts: [pc.utf8_length(texts)], "length int"
    )
    assert (
        collect_by_doc_id(df.coalesce(1).withColumns(length_columns), "length")
        == lengths
    )


def test_invalid_utf8_reaches_python_as_replacement_character(spark):
    df = spark.range(1).select(F.unhex(F.lit("61ff")).cast("string").alias("text"))
    passthrough_columns = tasks.compute_text_columns(
        lambda texts: [texts.to_pylist()], "text string"
    )
    assert collect_rows(df.withColumns(passthrough_columns)) == [
        ("a\N{REPLACEMENT CHARACTER}",)
    ]


def test_one_fifth_of_ids_are_held_out(spark):
    df = create_documents_df(
        spark, [(doc_id, "") for doc_id in [None, *range(-20, 20)]]
    )
    expected = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(-20, 20)
    }
    assert collect_by_doc_id(df.withColumn("held", is_held_out()), "held") == {
        None: True,
        **expected,
    }


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(100).withColumn("kind", F.col("id") < 3)
    assert collect_multiset(sample_by_hash(df, "id", 10)) == collect_multiset(
        sample_by_hash(df.repartition(3), "id", 10)
    )
    assert collect_multiset(
        sample_by_hash(df, "id", 10, per="kind").select("kind")
    ) == {(True,): 3, (False,): 10}


def test_labelled_sample_has_one_row_per_id(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    )
    labels_df = create_df(
        spark, "doc_id long, good int", [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)]
    )
    assert collect_rows(
        sample_labelled_documents(docs_df, "text", labels_df, "good", 5)
    ) == [(1, 1, "b")]


@pytest.mark.parametrize("words", [1, 1000])
def test_bitmap_filter_splits_rows_without_false_negatives(spark, words):
    df = create_df(spark, "id long", [(key,) for key in [None, *range(300)]])
    keys_df = df.filter("id IS NULL OR id % 10 = 0")
    bitmap_filter = BitmapFilter(keys_df, "id", words)
    accepted = collect_multiset(bitmap_filter.passing(df, "id"))
    rejected = collect_multiset(bitmap_filter.stopped(df, "id"))
    assert collect_multiset(keys_df) <= accepted and rejected
    assert accepted + rejected == collect_multiset(df)


def test_bitmap_filter_flags_exactly_the_passing_rows(spark):
    df = create_df(spark, "id long", [(key,) for key in [None, 10, *range(300)]])
    bitmap_filter = BitmapFilter(df.filter("id IS NULL OR id % 10 = 0"), "id", 2)
    marked_df = bitmap_filter.marking(df, "id", "passes")
    assert collect_multiset(
        marked_df.filter("passes").drop("passes")
    ) == collect_multiset(bitmap_filter.passing(df, "id"))
    assert collect_multiset(
        marked_df.filter("NOT passes").drop("passes")
    ) == collect_multiset(bitmap_filter.stopped(df, "id"))


def test_union_find_handles_long_chains_and_incremental_edges(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), (7, 9), (9, 7), (8, 9), (5, 5), (None, 3)]
    roots_df = union_find(create_df(spark, "a long, b long", edges))
    assert dict(collect_rows(roots_df)) == {
        8: 7,
        9: 7,
        **dict.fromkeys(range(101, 160), 100),
    }
    merged_df = union_find(create_df(spark, "a long, b long", [(9, 159)]), roots_df)
    assert dict(collect_rows(merged_df)) == dict.fromkeys([8, 9, *range(100, 160)], 7)


def test_rejects_table_with_missing_columns(spark, output):
    output.table("documents").replace(spark.range(1).toDF("doc_id"))
    with pytest.raises(SchemaError, match="documents lacks text"):
        read_corpus_table(spark, output.folder, "documents")
