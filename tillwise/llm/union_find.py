"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_columns
from tillwise.scratch import materialize


def union_find(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return (`node`, `root`) for every node connected to a smaller one by `edges` (`a`, `b`).

    The root is the smallest node in its component and has no row of its own. Pass a previous
    result as `roots` to add edges incrementally. Edges with a null endpoint are ignored.

    Each iteration attaches every root to its smallest neighbour, compresses paths, and contracts
    the edges to those between different trees. Two iterations at least halve the number of trees
    that still have an edge. Neighbours are only aggregated with `min`, so any node degree is safe.
    """
    while True:
        if roots is not None:
            with_roots = lookup_columns(edges, roots, {"a": "root_a", "b": "root_b"})
            edges = with_roots.select(
                *(F.coalesce(f"root_{end}", end).alias(end) for end in "ab")
            )
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = materialize(oriented_edges.filter("a > b").distinct(), "links")
        parents = edges.groupBy("a").agg(F.min("b")).toDF("node", "root")
        if edges.isEmpty():
            return parents if roots is None else roots
        roots = _compress_paths(
            parents if roots is None else roots.unionByName(parents)
        )


def with_component_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the component root of `node_col`, which may be the node itself."""
    return lookup_columns(df, roots, {node_col: output_col}).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each pointer-jumping pass divides tree depth by three."""
    while True:
        ancestors = lookup_columns(parents, parents, {"root": "second"})
        ancestors = ancestors.withColumn("second", F.coalesce("second", "root"))
        ancestors = lookup_columns(ancestors, parents, {"second": "third"})
        compressed = ancestors.select(
            "node",
            F.coalesce("third", "second").alias("root"),
            F.isnotnull("third").alias("deep"),
        )
        compressed = materialize(compressed, "roots")
        parents = compressed.drop("deep")
        if compressed.filter("deep").isEmpty():
            return parents
