"""Find and remove exact and near-duplicate lines across a corpus, using only Spark built-ins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import nulls_last_key
from tillwise.llm.linking import (
    Similarity,
    to_exact_threshold,
    find_connected_components,
    find_shared_buckets,
)
from tillwise.llm.packing import pack_rows, unpack_rows
from tillwise.llm.sieve import BitmapFilter
from tillwise.llm.union_find import with_component_root
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize
from tillwise.session import HASH_JOIN_SETTINGS, filled_in

# Shingles are batched per row so that they share one aggregation buffer update.
_SHINGLES_PER_ROW = 32
# The 32-bit golden ratio constant, whose multiples are spread as evenly as possible.
_GOLDEN_RATIO_INCREMENT = 0x9E3779B9
_DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH for lines. With the default bands, recall is 99.7% at similarity 0.8 and 99.997% at 0.9."""

    threshold: float = 0.8
    shingle_chars: int = 10
    bands: int = 8
    band_rows: int = 3

    def shingles(self, line: Column) -> Column:
        """Return 64-bit hashes of all `shingle_chars`-character shingles, or of the whole line if shorter.

        UTF-32 uses four bytes per character, so a shingle can be sliced without scanning the line.
        """
        width = 4 * self.shingle_chars

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(F.lit(1), _last_shingle_start(encoded, width), F.lit(4))
            return F.transform(
                starts, lambda start: F.xxhash64(F.substring(encoded, start, width))
            )

        # Bind the bytes to a lambda argument so they are encoded once and not copied per shingle.
        return F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]

    def sign(self, lines: DataFrame, count: str | None = None) -> DataFrame:
        """Return the distinct rows of `lines`, with `line` replaced by its LSH band keys, `buckets`.

        Each shingle is hashed once, and each MinHash value applies a different XOR mask to the
        hashes. Shingles are sliced from UTF-16 here, which halves the bytes to hash; the occasional
        surrogate pair only shortens the shingles that contain it.

        If given, `count` names an extra column holding the row's occurrence count. The result is
        materialized.
        """
        keys = [name for name in lines.columns if name != "line"]
        width = 2 * self.shingle_chars
        last_start = F.col("last")
        starts = F.sequence(F.lit(1), last_start, F.lit(2 * _SHINGLES_PER_ROW))

        def hash_shingle(index: int) -> Column:
            start = F.least(F.col("start") + 2 * index, last_start)
            return F.shiftright(F.xxhash64(F.substring("wide", start, width)), 32).cast(
                "int"
            )

        def compute_minhash(index: int) -> Column:
            xor_mask = index * _GOLDEN_RATIO_INCREMENT % 2**32 - 2**31
            masked_hashes = ", ".join(f"{name} ^ {xor_mask}" for name in hashes)
            return F.expr(f"min(least({masked_hashes}))")

        def hash_band(band: int) -> Column:
            first_index = band * self.band_rows
            return F.xxhash64(
                *map(compute_minhash, range(first_index, first_index + self.band_rows))
            )

        hashes = {
            f"hash_{index}": hash_shingle(index) for index in range(_SHINGLES_PER_ROW)
        }
        buckets = {f"bucket_{band}": hash_band(band) for band in range(self.bands)}
        counts = {} if count is None else {count: F.count_if(F.col("start") == 1)}
        signatures = (
            lines.select(*keys, F.encode("line", "UTF-16BE").alias("wide"))
            .withColumn("last", _last_shingle_start(F.col("wide"), width))
            .select("*", F.explode(starts).alias("start"))
            .withColumns(hashes)
            .groupBy(*keys)
            .agg(*(column.alias(name) for name, column in (buckets | counts).items()))
        )
        # Parquet writes and reads flat columns faster than an array column.
        signatures = materialize(signatures, "line-signatures")
        return signatures.select(*keys, F.array(*buckets).alias("buckets"), *counts)


def drop_duplicate_lines(
    documents: DataFrame, minhash: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return every (`doc_id`, `text`) row with duplicate lines removed from its `text`.

    Adds `n_lines`, the original line count, and `dropped_lines`, the 0-based indices of the removed
    lines. Lines are split on line feeds and compared with leading and trailing spaces trimmed. Two
    lines match if the Jaccard similarity of their character shingles meets the threshold. In each
    connected component, the first line from the document with the smallest id is kept.

    - Blank lines are always kept. Null text stays null and has no lines; empty text has one.
    - Null ids sort last. Texts and lines are never truncated.
    - Rows with the same id and text count as one document, and all get the same result.
    - Other columns pass through unless an output column has the same name.
    - Empty input gives empty output.
    """
    with filled_in(documents.sparkSession, HASH_JOIN_SETTINGS):
        duplicates_by_document = find_duplicate_lines(documents, minhash).groupBy(
            *_DOCUMENT_KEY
        )
        lines_to_drop = duplicates_by_document.agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )
        lines_to_drop = materialize(lines_to_drop, "line-drops")
    packed_df = pack_rows(documents, "doc_id", _text_version_hash())
    joined_df = lookup(
        packed_df, lines_to_drop, _DOCUMENT_KEY, "left", match_nulls=True
    )
    split_df = joined_df.select(
        "packed",
        F.split("packed.text", "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    output_columns = {
        "text": F.array_join(
            F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
        ),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
        "dropped_lines": F.col("dropped"),
    }
    return unpack_rows(split_df, output_columns)


def find_duplicate_lines(
    documents: DataFrame, minhash: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return each duplicate line (`doc_id`, `version`, `line_no`) with the line kept in its place.

    `version` is a hash of the document's text, which distinguishes rows that share an id. The
    retained line is identified by `keep_doc_id` and `keep_line_no`.
    """
    lines = _explode_lines(documents)
    signatures = minhash.sign(lines.select("item", "proof", "line"), count="copies")
    members = find_shared_buckets(signatures)
    candidates = _filter_candidate_lines(
        lines, signatures.filter("copies > 1"), members
    )

    candidates_by_item = candidates.filter("line IS NOT NULL").groupBy("item")
    texts = candidates_by_item.agg(
        F.min(F.struct("proof", F.col("line").alias("content"))).alias("own")
    )
    texts = materialize(texts.select("item", "own.*"), "candidate-lines")
    threshold = to_exact_threshold(minhash.threshold)
    roots = find_connected_components(
        members, Similarity(texts.drop("proof"), minhash.shingles, threshold)
    )

    item_roots = with_component_root(texts.drop("content"), "item", roots, "root")
    cluster_key = {
        "item": F.coalesce("root", "item"),
        "proof": F.nvl2("root", F.lit(0), "proof"),
    }
    clustered_df = lookup(
        candidates.drop("line"), item_roots, list(cluster_key), "left"
    ).withColumns(cluster_key)
    clustered_df = clustered_df.withColumn(
        "place", nulls_last_key("doc_id", "line_no", "version")
    )
    first_lines = clustered_df.groupBy(*cluster_key).agg(
        F.min("place").alias("first"), F.count("*").alias("lines")
    )
    duplicates = lookup(
        clustered_df, first_lines.filter("lines > 1"), list(cluster_key)
    ).filter("place != first")
    return duplicates.select(
        *_DOCUMENT_KEY,
        "line_no",
        F.col("first.doc_id").alias("keep_doc_id"),
        F.col("first.line_no").alias("keep_line_no"),
    ).distinct()


def _last_shingle_start(encoded: Column, width: int) -> Column:
    return F.greatest(F.length(encoded) - width + 1, F.lit(1))


def _filter_candidate_lines(
    lines: DataFrame, exact_duplicates: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep lines that may have an exact duplicate or share a bucket. Only the latter need their text."""
    candidate_filter = BitmapFilter(
        exact_duplicates.select("item").union(members.select("item")), "item"
    )
    flagged_df = BitmapFilter(members, "item").marking(
        candidate_filter.passing(lines, "item"), "item", "compared"
    )
    candidates = flagged_df.withColumn("line", F.when(F.col("compared"), F.col("line")))
    return materialize(candidates.drop("compared"), "recurring-lines")


def _text_version_hash() -> Column:
    return F.xxhash64("text").alias("version")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line. `item` and `proof` together form its 128-bit hash."""
    texts = documents.select(
        "doc_id", _text_version_hash(), F.make_valid_utf8("text").alias("text")
    )
    lines = texts.select(
        *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # The first-character check short-circuits for nearly every line, which avoids decoding it.
    has_content = (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    trimmed_df = lines.filter(has_content).withColumn("line", F.trim("line"))
    return trimmed_df.withColumns(
        {"item": F.xxhash64("line"), "proof": F.xxhash64(F.lit(1), "line")}
    )
