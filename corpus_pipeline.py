"""Convert raw documents to token IDs: filter by language, deduplicate, mix and encode.

Each stage reads the previous stage's output, which is materialized as Parquet in the cluster's
shared directory. All stages handle empty input, nulls in any column, texts of any length and
duplicate rows, and pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.bpe import encode_texts
from tillwise.llm.corpus import is_held_out, read_corpus_table
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.language import fit_language_model, filter_by_language
from tillwise.llm.mixing import plan_mix
from tillwise.llm.near_dedup import BitMinHash, drop_near_duplicates
from tillwise.llm.queries import load_codec
from tillwise.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = 0.8


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages of the corpus in `sf_dir`.

    Null texts and texts without letters are dropped. The input `lang` column is ignored and may be
    null, but if the corpus has no language labels, no text is recognised. Duplicate rows are either
    all kept or all dropped.
    """
    train_df = read_corpus_table(spark, sf_dir, "documents").filter(~is_held_out())
    return filter_by_language(docs, fit_language_model(train_df))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace. Fully identical rows are also deduplicated.

    Keeps the longest text, breaking ties by smallest ID (nulls last). Null and blank texts are all
    treated as equal.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Texts without words never match and are always kept. Duplicate rows are either all kept or all
    dropped.
    """
    return drop_near_duplicates(docs, BitMinHash(threshold=NEAR_DUPLICATE_THRESHOLD))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, returning each zero, one or two times.

    Texts without words are never sampled. A null source is treated as a separate source, and
    duplicate rows are all sampled the same number of times.
    """
    return plan_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. A null text produces no tokens."""
    return encode_texts(docs, load_codec()).drop("text")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training tokens."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
