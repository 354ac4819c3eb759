"""Tests for word- and document-level language ID. The three toy languages are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_multiset, collect_rows
from tillwise.llm import queries, ragged
from tillwise.llm.corpus import is_held_out
from tillwise.llm.crf import forward_backward
from tillwise.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)

SYLLABLES = {
    "north": "sk ur th ing ol a",
    "south": "ci ón ll ez ma a",
    "east": "да ни ло ве a",
}


def text(language, n_words, seed=999):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    languages = ["north"] * 40 + ["south"] * 20 + ["east"] * 3
    rows = [
        (doc_id, text(language, 60, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [
        (90, None, "north"),
        (91, "123", "digits"),
        (92, "word", None),
        (None, "a", "south"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, *edge_cases, rows[0]])
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = ragged.lengths_to_offsets([3, 0, 1, 5, 2])
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        path_scores = scores[positions, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, offsets)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_spans_track_language_switches_and_resolve_ambiguous_words_from_context(
    spark, model
):
    mixed_text = "Skur thing a a olsk, ción a llez maci! Дани a лове 12 urth skol thol"
    result = collect_by_doc_id(
        identify_languages(create_documents_df(spark, [(1, mixed_text)]), model),
        "lang_pred",
        "spans",
    )
    spans = [("north", 0, 5), ("south", 5, 4), ("east", 9, 3), ("north", 12, 3)]
    assert result == {1: ("north", spans)}


def test_handles_edge_cases_and_preserves_extra_columns(spark, model):
    long_text = f"{text('north', 10_000)} {text('south', 30_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ \N{COMBINING ACUTE ACCENT}!"),
        (None, long_text),
    ]
    rows += [(4, text("east", 9), "north")] * 2
    result_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    actual_df = result_df.select("doc_id", "lang_pred", F.round("score", 2), "`a.b`")
    expected = [
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        (None, "south", 0.75),
        (4, "east", 1),
    ]
    assert collect_multiset(actual_df) == collect_multiset(
        [(*row, "mine") for row in [*expected, expected[-1]]]
    )


def test_filter_keeps_only_texts_mostly_in_one_allowed_language(spark, model):
    mixed_text = " ".join(text(language, 20) for language in SYLLABLES)
    rows = [
        (1, text("north", 20)),
        (2, text("south", 20)),
        (3, mixed_text),
        (4, None),
        (5, "?"),
    ]
    wide_df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = filter_by_language(wide_df, model)
    assert filtered_df.columns == wide_df.columns
    assert set(collect_by_doc_id(filtered_df)) == {1, 2}
    assert set(
        collect_by_doc_id(filter_by_language(wide_df, model, languages=["south"]))
    ) == {2}


@pytest.mark.parametrize("examples", [[], [(1, "word", "only")]])
def test_handles_empty_or_single_language_training_set(spark, examples):
    model = fit_language_model(create_documents_df(spark, examples))
    assert collect_rows(identify_languages(create_documents_df(spark, []), model)) == []
    result_df = identify_languages(
        create_documents_df(spark, [(1, "other words")]), model
    )
    assert collect_by_doc_id(result_df, "lang_pred") == {
        1: "only" if examples else "und"
    }


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, sample_table, output
):
    corpus_df = sample_table("documents")
    result_df = queries.document_languages(spark, sample)
    match_counts = collect_multiset(
        result_df.filter("held_out")
        .join(corpus_df, "doc_id")
        .select(F.expr("lang = lang_pred"))
    )
    assert match_counts[(True,)] >= 0.98 * match_counts.total()

    masked_df = corpus_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    output.table("documents").replace(masked_df.drop("source").repartition(3))
    assert collect_multiset(
        queries.document_languages(spark, output.folder)
    ) == collect_multiset(result_df)
