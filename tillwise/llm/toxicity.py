"""Toxicity scoring on deobfuscated text.

The classifier is a sparse logistic regression on length-normalised counts of cues: words, prefixes
and suffixes. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import ragged
from tillwise.llm.corpus import sample_labelled_documents
from tillwise.llm.deobfuscation import Deobfuscator, deobfuscate_texts
from tillwise.llm.tasks import compute_text_columns
from tillwise.llm.words import TokenizedTexts, tokenize_on_non_letters
from tillwise.scratch import materialize

PREFIX_LENGTHS = (3, 4, 5, 7)
SUFFIX_LENGTHS = (5,)
# A cue occurrence counts as 1 at this word count. Its value decays sublinearly with text length.
REFERENCE_WORD_COUNT = 50
LENGTH_NORMALISATION = 0.75
# Maximum number of candidate cues per training example. The highest-ranked ones are kept.
MAX_FEATURES_PER_EXAMPLE = 64
# L1 regularisation strength, in nats per unit of weight.
L1_PENALTY = 0.2
TRAINING_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier whose log-odds are `bias` plus the length-normalised `weights` of all cue matches."""

    deobfuscator: Deobfuscator
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's toxicity probability and matched cues."""
        matches, length_norms = _match_features(
            self.deobfuscator.restore_all(texts), self.cues
        )
        weighted_sums = (
            ragged.sum_segments(self.weights[matches.codes], matches.offsets)
            * length_norms
        )
        return _chance(self.bias + weighted_sums), matches.distinct().as_lists()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_cues: int = 2000,
) -> ToxicityModel:
    """Fit the deobfuscator on all `documents` and the classifier on the `toxic` column of `labels`.

    The classifier trains on at most `max_examples` untruncated labelled documents and selects from
    the `max_cues` terms most associated with toxicity. With no toxic examples, it learns no cues
    and classifies every text as non-toxic.
    """
    deobfuscator = Deobfuscator.fit(documents)
    sample = sample_labelled_documents(documents, "text", labels, "toxic", max_examples)
    sample = materialize(
        deobfuscate_texts(sample, deobfuscator).drop("text"), "toxicity-examples"
    )
    candidates = _select_toxic_terms(sample, max_cues)
    schema = "cues array<long>, densities array<double>"
    feature_cols = compute_text_columns(
        lambda texts: _featurise_texts(texts, candidates), schema, "restored"
    )
    examples = (
        sample.withColumns(feature_cols).drop("restored").toArrow().sort_by("doc_id")
    )
    weights, bias = _fit_weights(examples, len(candidates))
    return ToxicityModel(
        deobfuscator, candidates.filter(weights > 0), weights[weights > 0], bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the matched `cues`, computed over the full `text`.

    Null or empty text gets no cues and the model's minimum score. Duplicate rows get equal scores.
    Other columns are preserved unless they share an output name. Empty input gives empty output.
    """
    return documents.withColumns(
        compute_text_columns(model.score, "score double, cues array<string>")
    )


def _expand_with_affixes(vocabulary: pa.Array) -> TokenizedTexts:
    """Expand each word into itself and the affixes that fit its length, such as 'worth-'."""
    join = pc.binary_join_element_wise
    forms = [
        vocabulary,
        *(
            join(pc.utf8_slice_codeunits(vocabulary, 0, size), "", "-")
            for size in PREFIX_LENGTHS
        ),
        *(
            join("", pc.utf8_slice_codeunits(vocabulary, -size), "-")
            for size in SUFFIX_LENGTHS
        ),
    ]
    form_ids = np.arange(len(forms) * len(vocabulary)).reshape(len(forms), -1).T
    is_valid = pc.utf8_length(vocabulary).to_numpy()[:, None] >= [
        0,
        *PREFIX_LENGTHS,
        *SUFFIX_LENGTHS,
    ]
    return TokenizedTexts(
        pa.concat_arrays(forms),
        form_ids[is_valid],
        ragged.lengths_to_offsets(is_valid.sum(axis=1)),
    )


def _extract_distinct_terms(texts: pa.Array) -> list[pa.Array]:
    words = tokenize_on_non_letters(texts).distinct()
    terms = _expand_with_affixes(words.vocabulary)
    encoded = terms.vocabulary.dictionary_encode()
    terms_by_word = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[terms.codes], terms.offsets
    )
    return [words.expand(terms_by_word).distinct().as_lists()]


def _select_toxic_terms(sample: DataFrame, limit: int) -> pa.Array:
    """Return up to `limit` terms over-represented in toxic texts, strongest association first."""
    toxic_count, total_count = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    expected = F.col("texts") * base_rate
    z_score = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    terms = compute_text_columns(
        _extract_distinct_terms, "terms array<string>", "restored"
    )["terms"]
    top_terms = (
        sample.select("label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .filter(z_score > 0)
        .orderBy(z_score.desc(), "term")
        .limit(limit)
    )
    return top_terms.toArrow()["term"].combine_chunks()


def _match_features(
    texts: pa.Array, cues: pa.Array
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each text's cue occurrences and length normalisation factor."""
    words = tokenize_on_non_letters(texts)
    terms = _expand_with_affixes(words.vocabulary)
    cue_ids = pc.index_in(terms.vocabulary, cues).fill_null(-1).to_numpy()[terms.codes]
    cues_by_word = TokenizedTexts(
        cues,
        cue_ids[cue_ids >= 0],
        ragged.lengths_to_offsets(cue_ids >= 0)[terms.offsets],
    )
    length_norms = (
        2 * REFERENCE_WORD_COUNT / (np.diff(words.offsets) + REFERENCE_WORD_COUNT)
    ) ** LENGTH_NORMALISATION
    return words.expand(cues_by_word), length_norms


def _featurise_texts(texts: pa.Array, candidates: pa.Array) -> tuple[list, list]:
    matches, length_norms = _match_features(texts, candidates)
    histograms = [
        np.unique_counts(cue_ids)
        for cue_ids in np.split(matches.codes, matches.offsets[1:-1])
    ]
    densities = [
        hist.counts[:MAX_FEATURES_PER_EXAMPLE] * norm
        for hist, norm in zip(histograms, length_norms)
    ]
    return [
        hist.values[:MAX_FEATURES_PER_EXAMPLE].astype(np.int64) for hist in histograms
    ], densities


def _fit_weights(examples: pa.Table, cue_count: int) -> tuple[np.ndarray, float]:
    """Fit by projected gradient descent with momentum, scaling each step by a curvature bound."""
    cue_ids, densities = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "densities")
    )
    offsets = ragged.lengths_to_offsets(
        pc.list_value_length(examples["cues"]).to_numpy()
    )
    example_ids = ragged.offsets_to_segment_ids(offsets)
    labels = examples["label"].to_numpy()
    row_sums = 1 + ragged.sum_segments(densities, offsets)

    def sum_by_feature(per_example: np.ndarray) -> np.ndarray:
        by_cue = np.bincount(cue_ids, densities * per_example[example_ids], cue_count)
        return np.append(by_cue, per_example.sum())

    # The last parameter is the bias. Its penalty makes a model with no examples predict non-toxic.
    lower_bounds = np.append(np.zeros(cue_count), -np.log(len(labels) + 10))
    params = prev_params = np.zeros(cue_count + 1)
    for _ in range(TRAINING_ITERATIONS):
        lookahead = params + 0.9 * (params - prev_params)
        probs = _chance(
            lookahead[-1] + ragged.sum_segments(lookahead[cue_ids] * densities, offsets)
        )
        curvature = sum_by_feature(probs * (1 - probs) * row_sums) + 1
        step = np.clip((sum_by_feature(probs - labels) + L1_PENALTY) / curvature, -1, 1)
        params, prev_params = np.maximum(lookahead - step, lower_bounds), params
    return params[:-1], float(params[-1])


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
