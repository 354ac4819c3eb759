"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_multiset, create_df, collect_rows
from tillwise.llm import deobfuscation, queries
from tillwise.llm.corpus import is_held_out
from tillwise.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
CLEAN_TEXT = "you all look well, it is a good book from 2021. see e-mail (page 13)!"


@pytest.fixture(scope="module")
def model(spark):
    suffixes = [f" {insult} {insult}" for insult in INSULTS] + [""] * 8
    rows = [
        (doc_id, f"{CLEAN_TEXT} {generate_text(doc_id, 30)}{suffixes[doc_id % 12]}")
        for doc_id in range(360)
    ]
    labels = [(doc_id, int(doc_id % 12 < 4)) for doc_id in range(360)]
    edge_case_rows = [(None, "no id"), (400, None), (401, ""), rows[0]]
    edge_case_labels = [(None, 1), (400, 0), (401, None), (999, 1), labels[0]]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, rows + edge_case_rows)
    )
    return fit_toxicity(
        corpus_df,
        with_conflicting_columns(
            create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
        ),
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("$tup!d", "stupid"),
        ("L0$3R!", "loser!"),
        ("worth1e55", "worthless"),
        ("id*ot", "idiot"),
        ("you i d i o t, see", "you idiot, see"),
        ("s.t.u.p.i.d.", "stupid."),
        ("l-o-s-e-r", "loser"),
        ("idi\N{ZERO WIDTH SPACE}ot", "idiot"),
        ("stuuuuupiiiid", "stupid"),
        ("worthlesssss", "worthless"),
        ("goooood\niddiot", "good\nidiot"),
        ("5 t u u u p 1 d", "stupid"),
        (CLEAN_TEXT, CLEAN_TEXT),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, plain):
    assert model.deobfuscator.restore(disguised) == plain


@pytest.mark.parametrize("token", ["1d1*t", "g00d!!", "b-a-d3", "l||oo.k"])
def test_viterbi_finds_minimum_cost_path(model, token):
    def compute_path_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(
            deobfuscation._encode_character, "".join(candidate for candidate, _ in path)
        ):
            ngram = context * deobfuscation.ALPHABET_SIZE + symbol
            total += model.deobfuscator._costs[ngram]
            context = ngram % deobfuscation.ALPHABET_SIZE**3 if symbol else 0
        return total

    best_path = min(
        product(*deobfuscation._build_lattice(token)), key=compute_path_cost
    )
    assert model.deobfuscator.restore(token) == "".join(
        candidate for candidate, _ in best_path[:-1]
    )


def test_scores_obfuscated_and_edge_case_rows(spark, model):
    plain_text = generate_text(999, 30)
    toxic_docs = {
        1: f"{plain_text} 1d10t l o s e r",
        2: f"{plain_text} " * 5000 + "stuuupid " * 2000,
    }
    clean_docs = {
        3: plain_text,
        4: None,
        5: "",
        6: "$" * 50_000,
        None: f"{plain_text} " * 5000,
    }
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark, [*toxic_docs.items(), *clean_docs.items(), (3, plain_text)]
        )
    )
    scored_df = score_toxicity(documents_df, model)
    predictions_df = scored_df.select("doc_id", F.col("score") >= 0.5, "restored")
    assert collect_multiset(predictions_df) == collect_multiset(
        [
            (doc_id, doc_id in toxic_docs, "mine")
            for doc_id in [*toxic_docs, *clean_docs, 3]
        ]
    )
    assert {"idiot", "loser"} <= set(collect_by_doc_id(scored_df, "cues")[1])


def test_empty_training_set_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_rows(score_toxicity(create_documents_df(spark, []), untrained_model))
        == []
    )
    assert (
        collect_by_doc_id(
            score_toxicity(create_documents_df(spark, [(1, "idiot")]), untrained_model),
            "score",
        )[1]
        < 0.5
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, sample_table, output):
    labels_df = sample_table("labels")
    scored_df = queries.toxicity_scores(spark, sample)
    confusion_matrix = collect_multiset(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]

    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    text_only_df = sample_table("documents").select("doc_id", "text").repartition(3)
    output.publish(
        {
            "documents": text_only_df,
            "labels": labels_df.withColumn("toxic", flipped_label),
        }
    )
    assert collect_by_doc_id(
        queries.toxicity_scores(spark, output.folder), "score"
    ) == collect_by_doc_id(scored_df, "score")
