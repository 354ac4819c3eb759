"""Queries that apply each corpus operator to a full table in a dataset directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bpe import BytePairCodec, encode_texts
from tillwise.llm.corpus import is_held_out, read_corpus_table
from tillwise.llm.exact_dedup import mark_exact_duplicates, without_white_space
from tillwise.llm.extraction import extract_main_text, fit_block_labeller
from tillwise.llm.language import fit_language_model, identify_languages
from tillwise.llm.line_dedup import LineMinHash, drop_duplicate_lines
from tillwise.llm.mixing import MixConfig, plan_mix
from tillwise.llm.near_dedup import BitMinHash, find_near_duplicates
from tillwise.llm.neighbours import SearchConfig, nearest_neighbours
from tillwise.llm.quality import fit_quality, score_quality
from tillwise.llm.toxicity import fit_toxicity, score_toxicity

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_codec(tokenizer: str = DEFAULT_TOKENIZER) -> BytePairCodec:
    """Load a BPE codec from a file. Relative paths are resolved against TOKENIZER_DIR."""
    return BytePairCodec.from_file(
        os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    )


def _prediction_columns() -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        *_prediction_columns(), "cues"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, host: str = "source", path: str = "lang"
) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels.

    Documents have no URL, so `host` defaults to the source column and `path` to the language column.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_quality(documents, fit_quality(documents, labels), host, path)
    return scored.select(
        *_prediction_columns(), "text_score", "host", "host_prior", "path", "path_prior"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the held-out documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    span_count = F.size("spans").alias("n_spans")
    return predictions.select("doc_id", held_out, "lang_pred", "score", span_count)


def source_mix(
    spark: SparkSession, data_dir: str, *, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Count the words sampled from each document when mixing sources to their target weights."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), recipe).tally()


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_texts(documents, load_codec(tokenizer), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, scheme: LineMinHash = LineMinHash()
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated = drop_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), scheme
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", F.size("dropped_lines").alias("n_dropped")
    )


def near_copies(
    spark: SparkSession, data_dir: str, *, scheme: BitMinHash = BitMinHash()
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"), scheme)


def embedding_nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    plan: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k, plan
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    marked = mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)
