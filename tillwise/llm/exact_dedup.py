"""Exact deduplication: group by a 128-bit hash, then verify with a byte-for-byte comparison."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import nulls_last_key
from tillwise.llm.packing import pack_rows, unpack_rows
from tillwise.llm.sieve import BitmapFilter
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

TextTransform = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace. Null becomes an empty string."""
    # Six literal replacements operate on bytes and are much cheaper than one regular expression.
    return reduce(F.replace, map(F.lit, WHITE_SPACE), F.coalesce(text, F.lit("")))


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions are harmless, as matches are verified by content."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: TextTransform = without_white_space,
    merit: TextTransform = F.length,
    digest: TextTransform = md5_bytes,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row of `documents` (`doc_id`, `text`).

    Rows are duplicates if their texts are equal after `normalise`. The row whose text has the
    highest `merit` score is kept, with ties broken by the smallest id.

    - Null text is treated as empty, and all empty texts form one group. Texts are compared in full.
    - Null ids sort last.
    - Identical rows each count towards `group_size`, and exactly one row per group is `kept`.
    - Other columns pass through unless named as an output column. Empty input gives empty output.
    """
    marked = _mark_duplicates(documents, normalise, merit, digest)
    return unpack_rows(
        marked, {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    normalise: TextTransform = without_white_space,
    merit: TextTransform = F.length,
) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with only the original columns."""
    return unpack_rows(
        _mark_duplicates(documents, normalise, merit, md5_bytes).filter("kept")
    )


def _mark_duplicates(
    documents: DataFrame,
    normalise: TextTransform,
    merit: TextTransform,
    digest: TextTransform,
) -> DataFrame:
    """Mark duplicates, shuffling hashes for all rows but text only for candidate duplicates."""
    text = F.coalesce("text", F.lit(""))
    hashes = documents.select("doc_id", digest(normalise(text)).alias("hash"))
    hashes = materialize(hashes, "content-hashes")
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    candidate_filter = BitmapFilter(
        lookup(hashes, duplicate_hashes, "hash", "left_semi"), "doc_id"
    )

    unique_docs = pack_rows(
        candidate_filter.stopped(documents, "doc_id"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
    )
    candidates = pack_rows(
        candidate_filter.passing(documents, "doc_id"),
        "doc_id",
        (-merit(text)).alias("demerit"),
        F.xxhash64(text).alias("spelling"),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialize so that `serial`, which distinguishes identical rows, is stable across reads.
    candidates = materialize(candidates, "suspected-copies")
    content = normalise(F.coalesce("packed.text", F.lit("")))
    candidates = candidates.withColumn("content", content).withColumn(
        "hash", digest(F.col("content"))
    )
    return unique_docs.unionByName(_resolve_hash_collisions(candidates))


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Split hash groups by content. Each task shuffles a group's content once, even under skew."""
    sort_key = nulls_last_key("demerit", "doc_id", "spelling", "serial")
    groups = candidates.groupBy("hash", "content").agg(
        F.min_by(F.struct("doc_id", "serial"), sort_key).alias("winner"),
        F.count("*").alias("group_size"),
    )
    return lookup(candidates, groups, ["hash", "content"], "left").select(
        "packed",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.serial") == F.col("serial")).alias("kept"),
    )
