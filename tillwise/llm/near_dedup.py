"""Near-duplicate document detection using b-bit MinHash (Li and Koenig, 2010).

LSH bands generate candidate pairs, packed b-bit signatures (64 bytes per document) prune unlikely
candidates, and the full shingle sets verify the rest. Documents with identical shingle sets are
treated as a single item throughout.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import ragged
from tillwise.llm.linking import (
    Similarity,
    to_exact_threshold,
    find_connected_components,
    find_shared_buckets,
)
from tillwise.llm.packing import pack_rows, unpack_rows
from tillwise.llm.sieve import BitmapFilter
from tillwise.llm.tasks import compute_text_columns
from tillwise.llm.union_find import with_component_root
from tillwise.llm.words import mix_hash64, tokenize_on_whitespace
from tillwise.operators.joins import lookup, lookup_columns
from tillwise.scratch import materialize

# A pair is discarded only if its estimate is this many standard errors below the threshold.
SCREEN_STANDARD_ERRORS = 6
# Number of shingles permuted per batch, sized to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class BitMinHash:
    """A b-bit MinHash scheme. The default bands miss 3 in 10 million pairs at similarity 0.85."""

    threshold: float = 0.85
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError("minima of 1, 2, 4 or 8 bits must fill whole 64-bit words")
        if self.bands * self.band_rows > self.minima:
            raise ValueError("the bands need more minima than there are")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        tokens = tokenize_on_whitespace(pc.ascii_lower(texts))
        vocabulary = tokens.vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            tokens.codes
        ]
        # Zero-pad each text so that one shorter than the shingle size still yields one shingle.
        padding = self.shingle_words - 1
        padded = np.insert(hashes, np.repeat(tokens.offsets[1:], padding), 0)
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            shingles = mix_hash64(shingles + padded[offset : offset + len(shingles)])
        starts = tokens.offsets[:-1] + padding * np.arange(len(texts))
        for start, count in zip(
            starts.tolist(), np.diff(tokens.offsets).tolist(), strict=True
        ):
            doc_shingles = np.sort(
                shingles[start : start + max(count - padding, min(count, 1))]
            )
            yield np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )

    def sign(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and packed b-bit signature of each shingle set."""
        seeds = mix_hash64(np.arange(1, self.minima + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        minhashes = np.full(
            (len(shingle_sets), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        for doc_minhashes, shingles in zip(minhashes, shingle_sets, strict=True):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
        # MinHash values are small and odd. Rehash so unequal values share low bits only by chance.
        rehashed = mix_hash64(minhashes + seeds)
        banded = rehashed[:, : self.bands * self.band_rows].reshape(
            len(shingle_sets), self.bands, -1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (rehashed & (2**self.bits - 1)).reshape(
            len(shingle_sets), -1, len(shifts)
        )
        return banded.sum(axis=2).view(np.int64), (low_bits << shifts).sum(axis=2).view(
            np.int64
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two packed signatures, correcting for chance matches."""

        def count_mismatches(word_index: int) -> Column:
            difference = left[word_index].bitwiseXOR(right[word_index])
            shifted = (
                F.shiftrightunsigned(difference, bit) for bit in range(self.bits)
            )
            return F.bit_count(
                reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask)
            )

        low_bit_mask = (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )
        word_indices = range(self.minima * self.bits // 64)
        match_rate = (
            1 - reduce(operator.add, map(count_mismatches, word_indices)) / self.minima
        )
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(self) -> float:
        """Return the estimate below which a pair cannot plausibly reach the threshold."""
        collision_prob = 0.5**self.bits
        match_rate = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.minima) / (
            1 - collision_prob
        )
        return self.threshold - SCREEN_STANDARD_ERRORS * std_error


def find_near_duplicates(
    documents: DataFrame, scheme: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row (`doc_id`, `text`).

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    word 5-grams, or a single shingle if it has fewer than five words. Sets whose Jaccard similarity
    reaches the threshold are linked. The smallest id in each connected component becomes the
    component id and is the one kept.

    - A text that is null or has no words has an empty set, is never linked, and is kept.
    - A row with a null id is linked as usual, and kept only if all ids in its component are null.
    - Duplicate rows each get the same result. Texts are never truncated.
    - Other columns are ignored. Empty input produces empty output.
    """
    return _assign_components(documents, scheme).drop("version")


def drop_near_duplicates(
    documents: DataFrame, scheme: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with the same columns as `documents`."""
    join_keys = ["doc_id", "version"]
    duplicates_df = (
        _assign_components(documents, scheme)
        .filter(~F.col("kept"))
        .select(*join_keys)
        .distinct()
    )
    duplicates_df = materialize(duplicates_df, "near-copies")
    bitmap_filter = BitmapFilter(duplicates_df, "doc_id")
    candidates_df = pack_rows(
        bitmap_filter.passing(documents, "doc_id"), "doc_id", _text_version_hash()
    )
    retained_df = unpack_rows(
        lookup(candidates_df, duplicates_df, join_keys, "left_anti", match_nulls=True)
    )
    return bitmap_filter.stopped(documents, "doc_id").union(retained_df)


def _text_version_hash() -> Column:
    return F.xxhash64("text").alias("version")


def _assign_components(documents: DataFrame, scheme: BitMinHash) -> DataFrame:
    texts = documents.select("doc_id", "text")
    schema = "n_shingles long, item long, proof long, buckets array<long>, signature array<long>"
    signatures_df = texts.withColumns(
        compute_text_columns(partial(_compute_signatures, scheme), schema)
    )
    signatures_df = materialize(
        signatures_df.select("*", _text_version_hash()).drop("text"), "signatures"
    )
    non_empty_df = signatures_df.filter("n_shingles > 0")
    bucket_members_df = find_shared_buckets(non_empty_df)

    representatives = lookup(
        non_empty_df, bucket_members_df.select("item").distinct(), "item"
    ).groupBy("item")
    representatives = representatives.agg(
        *(F.min(name).alias(name) for name in ("doc_id", "signature"))
    )
    representatives = materialize(representatives, "candidate-signatures")
    shingle_sets_df = _fetch_shingle_sets(
        BitmapFilter(representatives, "doc_id").passing(texts, "doc_id"), scheme
    )
    similarity = Similarity(
        contents=shingle_sets_df.select("item", "content"),
        shingles=lambda content: content,
        threshold=to_exact_threshold(scheme.threshold),
        screen=partial(
            _filter_by_estimated_similarity,
            scheme,
            representatives.select("item", "signature"),
        ),
    )
    roots = find_connected_components(bucket_members_df, similarity)

    item_roots_df = with_component_root(
        shingle_sets_df.select("item", "proof"), "item", roots, "root"
    )
    root_key = F.array("root")
    fingerprint_key = F.array("item", "proof")
    cluster_key = F.when(
        F.col("n_shingles") > 0, F.nvl2("root", root_key, fingerprint_key)
    )
    clustered_df = lookup(
        signatures_df, item_roots_df, ["item", "proof"], "left"
    ).withColumn("family", cluster_key)
    min_ids_df = clustered_df.groupBy("family").agg(F.min("doc_id").alias("first_id"))
    component_id = F.coalesce("first_id", "doc_id")
    return lookup(clustered_df, min_ids_df, "family", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "version",
    )


def _compute_fingerprints(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Split each set's 128-bit hash into `item` (graph node id) and `proof` (collision check)."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _compute_signatures(scheme: BitMinHash, texts: pa.Array) -> tuple:
    shingle_sets = list(scheme.shingle_sets(texts))
    return (
        list(map(len, shingle_sets)),
        *_compute_fingerprints(shingle_sets),
        *map(list, scheme.sign(shingle_sets)),
    )


def _fetch_shingle_sets(texts: DataFrame, scheme: BitMinHash) -> DataFrame:
    """Return one full shingle set for each distinct item in `texts`."""

    def compute_shingle_sets(batch: pa.Array) -> tuple:
        shingle_sets = list(scheme.shingle_sets(batch))
        offsets = ragged.lengths_to_offsets(list(map(len, shingle_sets)))
        content = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        return *_compute_fingerprints(shingle_sets), content

    shingle_sets_df = texts.withColumns(
        compute_text_columns(
            compute_shingle_sets, "item long, proof long, content array<long>"
        )
    )
    representative = F.min_by(F.struct("proof", "content"), "proof").alias("own")
    return materialize(
        shingle_sets_df.groupBy("item").agg(representative).select("item", "own.*"),
        "shingle-sets",
    )


def _filter_by_estimated_similarity(
    scheme: BitMinHash, signatures: DataFrame, pairs: DataFrame
) -> DataFrame:
    pair_signatures_df = lookup_columns(pairs, signatures, {"a": "left", "b": "right"})
    estimate = scheme.estimate(F.col("left"), F.col("right"))
    return pair_signatures_df.filter(estimate >= scheme.least_estimate()).select(
        "a", "b"
    )
