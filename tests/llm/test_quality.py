"""Tests for document quality scoring based on text and site priors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_multiset, create_df, collect_rows
from tillwise.llm import queries
from tillwise.llm.quality import (
    fit_quality,
    apply_site_priors,
    score_quality,
    extract_host_and_path,
)

SCORED_SCHEMA = "doc_id long, host string, path string, text_score double"
LABELS_SCHEMA = "doc_id long, quality int"


def make_site_rows(host, path, good_count, bad_count):
    return [
        (None, host, path, score) for score in [0.99] * good_count + [0.01] * bad_count
    ]


def test_site_priors_shift_uncertain_scores_according_to_sample_size(spark):
    site_rows = [
        *make_site_rows("good", "a", 90, 10),
        *make_site_rows("bad", "a", 10, 90),
        *make_site_rows("sparse", "a", 0, 1),
        *make_site_rows("split", "news", 48, 2),
        *make_site_rows("split", None, 2, 48),
    ]
    host_paths = [
        ("good", "a"),
        ("new", "a"),
        ("sparse", "a"),
        ("bad", "a"),
        ("bad", "unseen"),
    ]
    host_paths += [("split", "news"), ("split", None)]
    uncertain_rows = [
        (doc_id, *host_path, 0.5) for doc_id, host_path in enumerate(host_paths)
    ]
    adjusted_df = apply_site_priors(
        create_df(
            spark, SCORED_SCHEMA, [*site_rows, *uncertain_rows, (9, "bad", "a", 0.999)]
        )
    )
    scores = collect_by_doc_id(adjusted_df, "score")
    assert scores[0] > 0.85 and scores[1] == pytest.approx(0.5)
    assert 0.45 > scores[2] > scores[3] and max(scores[3], scores[4]) < 0.15
    assert scores[5] > 0.85 and scores[6] < 0.15
    assert scores[9] > 0.9


def test_site_priors_ignore_differences_within_sampling_noise(spark):
    rows = [
        row
        for host in range(6)
        for row in make_site_rows(str(host), None, 20 + host % 3, 20)
    ]
    adjusted_df = apply_site_priors(
        create_df(spark, SCORED_SCHEMA, [*rows, (1, "2", None, 0.3)])
    )
    assert collect_by_doc_id(adjusted_df, "score")[1] == pytest.approx(0.3, abs=1e-6)


def test_extracts_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=/y/",
        "http://m.example.org/top.html",
        "no url",
        None,
    ]
    sites_df = create_df(spark, "url string", [(url,) for url in urls]).select(
        *extract_host_and_path("url")
    )
    assert collect_rows(sites_df) == [
        ("example.org", "news"),
        ("m.example.org", ""),
        *[(None, None)] * 2,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    def make_text(seed, is_good, word_count=40):
        return (
            generate_text(seed, word_count)
            if is_good
            else generate_text(seed, word_count).replace(" ", "$$$ ").upper()
        )

    training_df = create_documents_df(
        spark,
        [
            *((doc_id, make_text(doc_id, doc_id % 2)) for doc_id in range(60)),
            (60, None),
        ],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in range(61)), (None, 1), (1, None)],
    )
    model = fit_quality(with_conflicting_columns(training_df), labels_df)
    good_rows = [
        *[(1, make_text(70, True))] * 2,
        (None, make_text(71, True, 200_000), "en", "web"),
    ]
    bad_rows = [(2, None), (3, " "), (4, make_text(72, False), None, "web")]
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, good_rows + bad_rows)),
        model,
        "source",
        "lang",
    )
    expected = [(row[0], row in good_rows) for row in good_rows + bad_rows]
    assert collect_multiset(
        scored_df.select("doc_id", F.col("score") >= 0.5)
    ) == collect_multiset(expected)


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_rows(
            score_quality(create_documents_df(spark, []), model, "source", "lang")
        )
        == []
    )
    scored_df = score_quality(
        create_documents_df(spark, [(1, "some words")]), model, "source", "lang"
    )
    assert collect_by_doc_id(scored_df, "score") == {1: pytest.approx(0.5)}


def test_predicts_held_out_labels(spark, sample, sample_table):
    scored_df = queries.quality_scores(spark, sample).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(sample_table("labels"), "doc_id").select("quality", "predicted")
    )
    assert confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
