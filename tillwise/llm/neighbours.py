"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are partitioned into shards and queries into blocks by a hash of their ids, so duplicate
vectors do not cause skew. Each block probes each shard's index, retrieves all codes within a
Hamming radius, and reranks those candidates by exact score. The radius is calibrated on a sample of
the queries to reach the target recall against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.binary_codes import MultiIndex, Quantiser
from tillwise.llm.corpus import sample_wide_rows_by_hash
from tillwise.operators.skew import get_shuffle_partitions
from tillwise.scratch import materialize

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    The quantiser is trained on at most `training_rows` rows and the radius is calibrated on at most
    `calibration_queries` queries. A task holds about `shard_rows` rows and `block_queries` queries.
    Probing is cheapest when a hash table has about as many keys as a shard has rows.
    """

    recall: float = 0.97
    substrings: int = 9
    substring_bits: int = 14
    shard_rows: int = 16_384
    block_queries: int = 1024
    training_rows: int = 5000
    calibration_queries: int = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    plan: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product, or all if there are fewer.

    Both inputs have `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id`
    and the exact `score` in double precision. Rows with the same id as the query are excluded.

    - Rows with a null id, or a vector that is null, zero, or has a null or non-finite component,
      are dropped. Shorter vectors are zero-padded to the length of the longest.
    - Rows are deduplicated by id, keeping the greatest vector. Score ties go to the smaller id.
    - Other columns are ignored. The result is empty if either input is empty.
    """
    vectors = materialize(_clean_vectors(vectors), "vectors")
    queries = materialize(_clean_vectors(queries), "query-vectors")
    (num_vectors, vector_dim), (num_queries, query_dim) = map(
        _get_count_and_dimension, (vectors, queries)
    )
    if not num_vectors or not num_queries:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA), k)
    dim = max(vector_dim, query_dim)

    training_sample = _to_embedding_matrix(
        sample_wide_rows_by_hash(vectors, "vec_id", plan.training_rows).toArrow(), dim
    )
    quantiser = Quantiser.fit(training_sample, plan.substrings * plan.substring_bits)
    query_sample = sample_wide_rows_by_hash(
        queries, "vec_id", plan.calibration_queries
    ).toArrow()
    radius = _calibrate_radius(vectors, query_sample, quantiser, k, plan.recall)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, quantiser, plan.substrings, radius, k)

    num_shards = math.ceil(num_vectors / plan.shard_rows)
    num_blocks = math.ceil(num_queries / plan.block_queries)
    query_blocks = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    vector_shards = vectors.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    # Each block/shard pair is small but CPU-intensive, so AQE must not coalesce the partitions.
    query_blocks, vector_shards = (
        df.repartition(get_shuffle_partitions(df), "block", "shard").groupBy(
            "block", "shard"
        )
        for df in (query_blocks, vector_shards)
    )
    return _rank_top_k(
        query_blocks.cogroup(vector_shards).applyInArrow(search, _MATCHES_SCHEMA), k
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = rows.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _get_count_and_dimension(rows: DataFrame) -> tuple[int, int]:
    return rows.agg(F.count("*"), F.max(F.size("embedding"))).first()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = matches_df.select(
        "query_id", rank.alias("rank"), *matches_df.columns[1:]
    )
    return ranked_df.filter(F.col("rank") <= k)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the indices of the `k` highest scores, excluding the query's own id."""
    candidates = np.flatnonzero(ids != query_id)
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _calibrate_radius(
    vectors: DataFrame,
    query_sample: pa.Table,
    quantiser: Quantiser,
    k: int,
    recall: float,
) -> int:
    """Return the Hamming radius that achieves the target `recall` on the sampled queries."""
    query_matrix = _to_embedding_matrix(query_sample, len(quantiser.centre))
    queries = list(
        zip(
            query_sample["vec_id"].to_pylist(),
            query_matrix,
            quantiser.bits(query_matrix),
            strict=True,
        )
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            matrix = _to_embedding_matrix(batch, len(quantiser.centre))
            codes, matches = quantiser.bits(matrix), []
            for query_id, query_vector, query_code in queries:
                scores = matrix @ query_vector
                top_k = _top_k_indices(scores, ids, query_id, k)
                distances = (codes[top_k] != query_code).sum(axis=1)
                matches.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[top_k],
                        scores[top_k],
                        distances,
                    )
                )
            columns = list(map(np.concatenate, zip(*matches, strict=True)))
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "distance"])

    neighbours_df = _rank_top_k(
        vectors.mapInArrow(search_brute_force, f"{_MATCHES_SCHEMA}, distance long"), k
    )
    distances = neighbours_df.select("distance").toArrow()["distance"].to_numpy()
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    quantiser: Quantiser,
    num_substrings: int,
    radius: int,
    k: int,
) -> pa.Table:
    """Return each query's top `k` rows in one shard, widening the radius if too few are found."""
    ids = shard["vec_id"].to_numpy()
    matrix = _to_embedding_matrix(shard, len(quantiser.centre))
    index = MultiIndex(quantiser.bits(matrix), num_substrings)
    query_matrix = _to_embedding_matrix(block, len(quantiser.centre))
    queries = zip(
        block["vec_id"].to_pylist(),
        query_matrix,
        quantiser.bits(query_matrix),
        strict=True,
    )
    matches = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query_vector, query_code in queries:
        search_radius = radius
        while len(candidates := index.within(query_code, search_radius)) < min(
            k + 1, len(ids)
        ):
            search_radius += num_substrings
        # Unlike a matrix product, this gives bit-identical scores for identical vectors.
        scores = (matrix[candidates] * query_vector).sum(axis=1)
        top_k = _top_k_indices(scores, ids[candidates], query_id, k)
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    columns = list(map(np.concatenate, zip(*matches, strict=True)))
    return pa.table(columns, ["query_id", "vec_id", "score"])
