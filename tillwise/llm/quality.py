"""Score document quality from text features and site-level priors.

A logistic regression model scores each text on its style features. The scores are then pooled by
host, and by path within a host, as beta-binomial posteriors: a path shrinks towards its host and a
host towards the corpus, by an amount estimated from the between-site variance. The final score
combines a document's text score with its path's posterior instead of the corpus base rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.llm import ragged
from tillwise.llm.corpus import sample_labelled_documents
from tillwise.llm.tasks import compute_text_columns
from tillwise.llm.words import tokenize_on_whitespace
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize

# Each pattern defines one feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "no letter": r"^\PL+$",
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalised": r"^\p{Lu}",
    "with digit": r"\pN",
    "with symbol": r"[^\pL\pM\pN.,]",
    "ends sentence": r"[.!?]$",
    "ends clause": r"[,;:]$",
    "short": r"^.{1,3}$",
    "very long": r"^.{20}",
}
KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
RIDGE_PENALTY = 0.05
NEWTON_ITERATIONS = 25
# Prior strength ranges from one document up to this cap, where the site has virtually no effect.
MAX_PRIOR_STRENGTH = 1e9
_MAX_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of good quality, as a sum of piecewise-linear functions of the style features.

    See `extract_style_features` for the model inputs.
    """

    knots: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of good quality for each row of `features`."""
        return (_build_piecewise_linear_basis(features, self.knots) * self.weights).sum(
            axis=1
        )


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return one row of style features per text.

    The features are the log word count, followed by the fractions of words that repeat the previous
    word, are distinct, and match each of `WORD_PATTERNS`.
    """
    tokens = tokenize_on_whitespace(texts)
    counts = np.diff(tokens.offsets)
    is_repeat = np.diff(tokens.codes, prepend=-1) == 0
    is_repeat[tokens.offsets[:-1][counts > 0]] = False
    totals = [ragged.sum_segments(is_repeat.astype(np.int64), tokens.offsets)]
    totals.append(np.diff(tokens.distinct().offsets))
    for pattern in WORD_PATTERNS.values():
        matches = (
            pc.match_substring_regex(tokens.vocabulary, pattern)
            .cast(pa.int32())
            .to_numpy()
        )
        totals.append(ragged.sum_segments(matches[tokens.codes], tokens.offsets))
    return np.column_stack(
        [np.log1p(counts), *(total / np.maximum(counts, 1) for total in totals)]
    )


def fit_quality(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> QualityModel:
    """Fit the text model on at most `max_examples` documents with a `quality` in `labels`.

    With no training examples, the model predicts a probability of 0.5 for every text.
    """
    sample_df = sample_labelled_documents(
        documents, "text", labels, "quality", max_examples
    )
    feature_cols = compute_text_columns(
        lambda texts: [list(extract_style_features(texts))], "measures array<double>"
    )
    examples = (
        sample_df.withColumns(feature_cols).drop("text").toArrow().sort_by("doc_id")
    )
    empty_features = extract_style_features(pa.array([""]))
    features = (
        pc.list_flatten(examples["measures"])
        .to_numpy()
        .reshape(-1, empty_features.shape[1])
    )
    knots = np.quantile(np.vstack([features, empty_features]), KNOT_QUANTILES, axis=0)

    design = _build_piecewise_linear_basis(features, knots)
    targets = examples["label"].to_numpy()
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max() / 4)
    return QualityModel(knots, weights)


def score_quality(
    documents: DataFrame, model: QualityModel, host: ColumnOrName, path: ColumnOrName
) -> DataFrame:
    """Score the probability that each row (`doc_id`, `text`) is of good quality.

    See `apply_site_priors` for the output columns.

    - A text that is null or has no words scores 0. Other texts are scored without truncation.
    - A null host or path is treated as a separate site, and null ids are passed through.
    - Duplicate rows each count towards their site and get the same score.
    - Other columns are ignored. Empty input produces empty output.
    """

    def score_texts(texts: pa.Array) -> list[np.ndarray]:
        features = extract_style_features(texts)
        return [(features[:, 0] > 0) * (1 + np.tanh(model.log_odds(features) / 2)) / 2]

    scored_df = documents.select(
        "doc_id",
        as_column(host).alias("host"),
        as_column(path).alias("path"),
        compute_text_columns(score_texts, "text_score double")["text_score"].alias(
            "text_score"
        ),
    )
    return apply_site_priors(materialize(scored_df, "text-scores"))


def apply_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add `host_prior`, `path_prior` and `score` to rows with `host`, `path` and `text_score`.

    The priors are the posterior rates of good documents for the row's host and path. They are
    leave-one-out estimates, so a row's own score is not counted twice and a single-page site gets
    the corpus base rate.
    """
    text_score = F.col("text_score")
    # Sum as decimals so the result does not depend on row order.
    score_sum = F.sum(text_score.cast("decimal(20,12)")).alias("path_good")
    paths_df = scored_df.groupBy("host", "path").agg(
        F.count("*").alias("path_rows"), score_sum
    )
    paths_df = materialize(paths_df, "path-totals")
    hosts_df = paths_df.groupBy("host").agg(
        F.sum("path_rows").alias("host_rows"), F.sum("path_good").alias("host_good")
    )
    total_score, total_rows = paths_df.agg(
        F.sum("path_good"), F.sum("path_rows")
    ).first()
    base_rate = (float(total_score or 0) + 0.5) / ((total_rows or 0) + 1)
    sites_df = materialize(
        lookup(paths_df, hosts_df, "host", match_nulls=True), "site-totals"
    )

    host_strength = _estimate_prior_strength(
        hosts_df, "host", F.lit(base_rate), F.lit(total_rows or 1), base_rate
    )
    host_rate = _level_total("host", "good") / _level_total("host", "rows")
    path_strength = _estimate_prior_strength(
        sites_df, "path", host_rate, _level_total("host", "rows"), base_rate
    )

    def compute_posterior(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = F.greatest(
            _level_total(level, "good") - text_score, F.lit(0.0)
        )
        return (leave_one_out_sum + strength * prior) / (
            _level_total(level, "rows") - 1 + strength
        )

    prior = F.least(
        F.greatest("path_prior", F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    good_weight = text_score * prior / base_rate
    bad_weight = (1 - text_score) * (1 - prior) / (1 - base_rate)
    return (
        lookup(scored_df, sites_df, ["host", "path"], match_nulls=True)
        .withColumn(
            "host_prior", compute_posterior("host", F.lit(base_rate), host_strength)
        )
        .withColumn(
            "path_prior", compute_posterior("path", F.col("host_prior"), path_strength)
        )
        .withColumn("score", good_weight / (good_weight + bad_weight))
        .select(*scored_df.columns, "host_prior", "path_prior", "score")
    )


def extract_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Return a URL's host (lowercased, without 'www.') and the first directory in its path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _level_total(level: str, metric: str) -> Column:
    return F.col(f"{level}_{metric}").cast("double")


def _estimate_prior_strength(
    sites_df: DataFrame,
    level: str,
    parent_rate: Column,
    parent_rows: Column,
    base_rate: float,
) -> float:
    """Estimate the parent rate's weight, as a document pseudo-count, by the method of moments.

    Sampling noise makes sites vary around their parent even if their true rates are equal. Only the
    excess variance is attributed to real differences, and the larger it is, the weaker the prior.
    """
    row_count = _level_total(level, "rows")
    degrees_of_freedom = 1 - row_count / parent_rows
    chi_squared = (
        row_count
        * (_level_total(level, "good") / row_count - parent_rate) ** 2
        / (base_rate * (1 - base_rate))
    )
    excess, scale = sites_df.agg(
        F.sum(chi_squared - degrees_of_freedom),
        F.sum((row_count - 1) * degrees_of_freedom),
    ).first()
    if not scale or excess <= 0:
        return MAX_PRIOR_STRENGTH
    return float(min(max(math.ceil(scale / excess - 1), 1), MAX_PRIOR_STRENGTH))


def _build_piecewise_linear_basis(
    features: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    """Build the design matrix: an intercept plus a 0-to-1 ramp per feature and knot interval."""
    widths = np.maximum(np.diff(knots, axis=0), 1e-3)
    ramps = np.clip((features[:, None, :] - knots[:-1]) / widths, 0, 1)
    return np.column_stack(
        [np.ones(len(features)), ramps.reshape(len(features), widths.size)]
    )
