"""Word-level and document-level language identification for text that may be code-switched.

A conditional random field (CRF) scores each word by its affixes, character n-grams and lexicon
entry, and accounts for neighbouring words through learned transitions. Labels exist only at the
document level, so it is trained on document passages spliced into synthetic code-switched sequences.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import ragged
from tillwise.llm.corpus import sample_by_hash
from tillwise.llm.crf import fit_crf, forward_backward
from tillwise.llm.tasks import Batches, map_text_batches, compute_text_columns
from tillwise.llm.words import TokenizedTexts, to_code_points, tokenize_on_non_letters
from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.scratch import materialize

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
# A lexicon entry encodes a word's most likely language and its purity, binned at these thresholds.
LEXICON_PURITY_THRESHOLDS = (0.6, 0.9)
LEXICON_MIN_COUNT = 5

PASSAGE_WORDS = 48
SEQUENCE_WORDS = 16
SWITCH_PROBABILITY = 0.1
TRAINING_SEQUENCES = 12_000

_SPAN_SCHEMA = "struct<lang: string, first_word: long, n_words: long>"


@dataclass(frozen=True)
class Lexicon:
    """Frequent `words` and their 1-based entry ids."""

    words: pa.Array
    entries: np.ndarray

    def features(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature ids) for the vocabulary, one feature type at a time."""
        lexicon_indices = pc.index_in(vocabulary, self.words).fill_null(-1).to_numpy()
        yield np.arange(len(vocabulary)), np.append(self.entries, 0)[
            lexicon_indices
        ] % 2**FEATURE_BITS

        padded_words = pc.binary_join_element_wise("<", vocabulary, ">", "")
        offsets = ragged.lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
        word_indices = ragged.offsets_to_segment_ids(offsets)
        code_points = to_code_points(padded_words).astype(np.uint64)
        remaining_chars = offsets[word_indices + 1] - np.arange(len(code_points))
        hashes = np.zeros_like(code_points)
        for length in range(1, MAX_AFFIX_LENGTH + 2):
            hashes = (hashes + np.roll(code_points, 1 - length)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            mask = remaining_chars >= length
            if length > MAX_NGRAM_LENGTH:
                mask &= (code_points == ord("<")) | (remaining_chars == length)
            yield word_indices[mask], (hashes[mask] >> (64 - FEATURE_BITS)).astype(
                np.int64
            )


@dataclass(frozen=True)
class LanguageModel:
    """CRF language identifier. `weights` has one row per language and one column per feature id."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each language for each word."""
        scores = np.zeros((len(words.vocabulary), len(self.languages)), np.float32)
        for word_indices, feature_ids in self.lexicon.features(words.vocabulary):
            for language_id, weights in enumerate(self.weights):
                scores[:, language_id] += np.bincount(
                    word_indices, weights[feature_ids], len(scores)
                )
        return forward_backward(scores[words.codes], self.transitions, words.offsets)[0]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's dominant language, the expected fraction of words in it, and its spans."""
        words = tokenize_on_non_letters(texts)
        marginals = self.marginals(words)
        word_counts = np.diff(words.offsets)
        expected_counts = ragged.sum_segments(
            marginals.astype(np.float64), words.offsets
        )
        labels = np.array(self.languages, object)
        predictions = np.where(
            word_counts > 0, labels[expected_counts.argmax(axis=1)], UNDETERMINED
        )
        scores = np.round(expected_counts.max(axis=1) / np.maximum(word_counts, 1), 4)

        word_language_ids = marginals.argmax(axis=1)
        is_span_start = np.diff(word_language_ids, prepend=-1) != 0
        is_span_start[words.offsets[:-1][word_counts > 0]] = True
        span_starts = np.flatnonzero(is_span_start)
        per_text_offsets = np.searchsorted(span_starts, words.offsets)
        spans = pa.StructArray.from_arrays(
            [
                pa.array(labels[word_language_ids[span_starts]], pa.string()),
                span_starts
                - words.offsets[ragged.offsets_to_segment_ids(per_text_offsets)],
                np.diff(span_starts, append=len(word_language_ids)),
            ],
            ["lang", "first_word", "n_words"],
        )
        return predictions, scores, pa.ListArray.from_arrays(per_text_offsets, spans)


def fit_language_model(
    examples: DataFrame,
    *,
    documents_per_language: int = 1000,
    max_documents: int = 50_000,
    lexicon_words: int = 50_000,
) -> LanguageModel:
    """Fit a model on the (`doc_id`, `text`, `lang`) rows with no nulls and at least one letter.

    The lexicon is built from all such rows and keeps the `lexicon_words` most frequent words. The
    CRF is fitted on one passage per sampled document, using at most `documents_per_language`
    documents per language and `max_documents` in total. With no usable rows, the model labels
    every text as undetermined.
    """
    labelled_df = drop_null_rows(
        examples.select("doc_id", "text", "lang"), "doc_id", "text", "lang"
    )
    lexicon = _build_lexicon(labelled_df, lexicon_words)
    sampled_keys = sample_by_hash(
        labelled_df.select("doc_id", "lang"),
        "doc_id",
        documents_per_language,
        per="lang",
    )
    sampled_keys = sample_by_hash(sampled_keys, "doc_id", max_documents)
    sampled_df = labelled_df.join(
        F.broadcast(sampled_keys), ["doc_id", "lang"], "left_semi"
    )
    passages = (
        sampled_df.withColumns(
            compute_text_columns(_extract_middle_passages, "passage array<string>")
        )
        .groupBy("lang", "doc_id")
        .agg(F.max("passage").alias("passage"))
        .filter(F.size("passage") > 0)
        .toArrow()
        .sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    )
    if not passages.num_rows:
        zero_weights = np.zeros((1, 2**FEATURE_BITS), np.float32)
        return LanguageModel([UNDETERMINED], lexicon, zero_weights, np.zeros((1, 1)))
    return _fit_language_crf(
        *(passages[name].combine_chunks() for name in ("passage", "lang")), lexicon
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` to every row, based only on its full `text`.

    `lang_pred` is the language with the highest expected word count, with ties broken
    alphabetically, and `score` is its expected fraction of the words. `spans` are runs of
    consecutive words in the same language, where a word is a run of letters. Text that is null or
    has no letters gets 'und', a score of 0 and no spans. Duplicate rows get the same result. Other
    columns pass through unless an output column has the same name. Empty input gives empty output.
    """
    schema = f"lang_pred string, score double, spans array<{_SPAN_SCHEMA}>"
    return documents.withColumns(compute_text_columns(model.identify, schema))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose dominant language scores at least `min_score` and is in `languages`, if given.

    Rows whose text is null or has no letters are dropped. Duplicate rows are kept or dropped
    together, and the output has the same columns as `documents`.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )

    def is_accepted(texts: pa.Array) -> list[np.ndarray]:
        predictions, scores, _ = model.identify(texts)
        return [np.isin(predictions, allowed_languages) & (scores >= min_score)]

    return documents.filter(
        compute_text_columns(is_accepted, "accepted boolean")["accepted"]
    )


def _count_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        for language in pc.unique(chunk["lang"]):
            words = tokenize_on_non_letters(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            languages = pa.repeat(language, len(counts))
            yield pa.record_batch(
                {"word": words.vocabulary, "lang": languages, "uses": counts}
            )


def _build_lexicon(labelled_df: DataFrame, max_words: int) -> Lexicon:
    schema = "word string, lang string, uses long"
    counts = map_text_batches(labelled_df.select("text", "lang"), _count_words, schema)
    counts = counts.groupBy("word", "lang").agg(F.sum("uses").alias("uses"))
    counts = materialize(
        counts.filter(F.col("uses") >= LEXICON_MIN_COUNT), "word-counts"
    )
    totals = materialize(
        counts.groupBy("lang").agg(F.sum("uses").alias("total")), "word-totals"
    )
    relative_frequency = F.col("uses") / F.col("total")
    top_words = (
        lookup(counts, totals, "lang")
        .groupBy("word")
        .agg(
            F.sum("uses").alias("uses"),
            F.max_by("lang", F.struct(relative_frequency, "lang")).alias("lang"),
            (F.max(relative_frequency) / F.sum(relative_frequency)).alias("purity"),
        )
        .orderBy(F.desc("uses"), "word")
        .limit(max_words)
        .toArrow()
    )
    language_ids = (
        top_words["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    purity_bins = np.digitize(top_words["purity"].to_numpy(), LEXICON_PURITY_THRESHOLDS)
    entries = 1 + language_ids * (len(LEXICON_PURITY_THRESHOLDS) + 1) + purity_bins
    return Lexicon(top_words["word"].combine_chunks(), entries)


def _extract_middle_passages(texts: pa.Array) -> list[pa.Array]:
    """Extract up to `PASSAGE_WORDS` words from the middle of each text.

    This avoids headers and footers, the parts most likely to differ from the document's language.
    """
    words = tokenize_on_non_letters(texts)
    word_counts = np.diff(words.offsets)
    lengths = np.minimum(word_counts, PASSAGE_WORDS)
    codes = words.codes[
        ragged.concat_ranges(words.offsets[:-1] + (word_counts - lengths) // 2, lengths)
    ]
    return [
        TokenizedTexts(
            words.vocabulary, codes, ragged.lengths_to_offsets(lengths)
        ).as_lists()
    ]


def _fit_language_crf(
    passages: pa.Array, languages: pa.Array, lexicon: Lexicon
) -> LanguageModel:
    words = passages.flatten().dictionary_encode()
    languages = languages.dictionary_encode()
    language_ids = languages.indices.to_numpy()
    positions, passage_ids = _build_training_sequences(
        pc.list_value_length(passages).to_numpy(), language_ids
    )

    word_indices, feature_ids = map(
        np.concatenate, zip(*lexicon.features(words.dictionary), strict=True)
    )
    used_feature_ids, features = np.unique(
        feature_ids[np.argsort(word_indices, kind="stable")], return_inverse=True
    )
    fitted_weights, transitions = fit_crf(
        words.indices.to_numpy()[positions],
        language_ids[passage_ids],
        features,
        ragged.lengths_to_offsets(np.bincount(word_indices)),
        len(languages.dictionary),
    )
    weights = np.zeros((len(transitions), 2**FEATURE_BITS), np.float32)
    weights[:, used_feature_ids] = fitted_weights.T
    return LanguageModel(
        languages.dictionary.to_pylist(), lexicon, weights, transitions
    )


def _build_training_sequences(
    lengths: np.ndarray, language_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build code-switched training sequences and return each word's position and passage id.

    Passages must be sorted by language. Each run of words samples a language before a passage, so
    that rare languages are as well represented as common ones.
    """
    rng = np.random.default_rng(0)
    shape = (TRAINING_SEQUENCES, SEQUENCE_WORDS)
    run_starts = np.flatnonzero(
        np.append(True, rng.random(np.prod(shape) - 1) < SWITCH_PROBABILITY)
    )
    run_lengths = np.diff(run_starts, append=np.prod(shape))
    language_offsets = ragged.lengths_to_offsets(np.bincount(language_ids))
    run_languages = rng.integers(len(language_offsets) - 1, size=len(run_lengths))
    run_passages = rng.integers(
        language_offsets[run_languages], language_offsets[run_languages + 1]
    )
    passage_ids = np.repeat(run_passages, run_lengths)
    word_offsets = (
        ragged.concat_ranges(rng.integers(lengths[run_passages]), run_lengths)
        % lengths[passage_ids]
    )
    return (ragged.lengths_to_offsets(lengths)[passage_ids] + word_offsets).reshape(
        shape
    ), passage_ids.reshape(shape)
