"""Build connected components from MinHash buckets, verifying each edge by exact Jaccard similarity.

Comparing all pairs in a bucket is quadratic, while comparing members with a single representative
misses matches. The work is therefore split into stages that together cover every pair that could
merge two components:

1. Compare every member with its bucket's representative (`hub`). This connects most of a duplicate
   cluster.
2. If only a few members remain outside the hub's component, compare those with all the others.
3. Apply an exact prefix filter to the remaining buckets. It pairs two sets only if they share a
   shingle early enough, in rarest-first order, to meet the threshold. Each set is first compared
   only with the best candidate for each such shingle. This connects the outliers of a duplicate
   cluster, which then need not be paired with the rest of the cluster.

In the last two stages each set has many candidates and few matches. A per-set sketch, which gives
a lower bound on the symmetric difference, prunes most of those pairs before the exact comparison.

All stages use aggregations and joins that adaptive query execution can split; no bucket is ever
collected.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.sieve import BitmapFilter
from tillwise.llm.union_find import union_find, with_component_root
from tillwise.operators.evaluation import prevent_filter_pushdown
from tillwise.operators.joins import lookup, lookup_columns, with_group_aggregates
from tillwise.scratch import materialize

# Up to this many comparisons per member are cheaper than sorting its shingles by frequency.
MAX_PAIRWISE_UNMATCHED = 8
_EDGE_COLUMNS = ["low", "high"]
# Number of 64-bit words in a sketch; must be a power of two.
_SKETCH_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """The Jaccard similarity criterion that decides whether two items match.

    `contents` has one (`item`, `content`) row per item, and `shingles` maps a content value to an
    array, which may contain duplicates. `screen` is an optional prefilter that drops (`a`, `b`)
    pairs that cannot match before their contents are joined.
    """

    contents: DataFrame
    shingles: Callable[[Column], Column]
    threshold: Fraction
    screen: Callable[[DataFrame], DataFrame] | None = None

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic.

        `b` should be the side that repeats across pairs: its set is computed once, before the join.
        """
        pairs = pairs.select("a", "b")
        pairs = materialize(
            pairs if self.screen is None else self.screen(pairs), "pairs"
        )
        right_contents = lookup(
            self.contents, pairs.select(F.col("b").alias("item")).distinct(), "item"
        )
        right_sets = right_contents.withColumn("content", self.set_of(F.col("content")))
        sets = lookup_columns(pairs, self.contents, {"a": "left"})
        sets = lookup_columns(sets, right_sets, {"b": "right"})
        sets = sets.withColumn("left", self.shingles(F.col("left")))
        sets = sets.withColumn(
            "extra", F.size(F.array_except("left", "right")).cast("bigint")
        )
        numerator, denominator = self.threshold.as_integer_ratio()

        def meets_threshold(left: Column) -> Column:
            left_only_count = F.col("extra")
            return (F.size(left) - left_only_count) * denominator >= (
                F.size("right") + left_only_count
            ) * numerator

        # Duplicate shingles only inflate the left size, so most pairs fail before deduplication runs.
        is_match = meets_threshold(F.col("left")) & meets_threshold(
            F.array_distinct("left")
        )
        evaluated_pairs = prevent_filter_pushdown(
            sets.select("a", "b", is_match.alias("linked")), "linked"
        )
        return evaluated_pairs.filter("linked").drop("linked")

    def set_of(self, content: Column) -> Column:
        """Return the distinct shingles of `content`."""
        return F.array_distinct(self.shingles(content))

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches one of `size` with `overlap` shared shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            F.call_function(
                "div",
                overlap.cast("bigint") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )

    def sketches(self, items: DataFrame) -> DataFrame:
        """Return (`item`, `sketch`) for distinct `items`: the set size and an XOR bitmap of its shingles."""
        sets = lookup(items, self.contents, "item")
        # Compute the sets in a separate projection, or their lambdas would slow down the explode.
        sets = sets.select("item", self.set_of(F.col("content")).alias("shingles"))
        item_shingles = sets.select(
            "item", F.explode_outer("shingles").alias("shingle")
        )
        shingle_bits = item_shingles.withColumn(
            "hash", F.xxhash64("shingle")
        ).selectExpr(
            "item",
            "shingle",
            f"shiftright(hash, 6) & {_SKETCH_WORDS - 1} AS word",
            "shiftleft(nvl2(shingle, 1L, 0L), int(hash & 63)) AS bit",
        )
        words = (
            F.expr(f"bit_xor(if(word = {n}, bit, 0))") for n in range(_SKETCH_WORDS)
        )
        sketch = F.struct(
            F.count("shingle").alias("size"), F.array(*words).alias("words")
        )
        return materialize(
            shingle_bits.groupBy("item").agg(sketch.alias("sketch")), "sketches"
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Check from their sketches whether two sets could match. There are no false negatives.

        A shared shingle flips the same bit in both sketches, so their Hamming distance is a lower
        bound on the size of the symmetric difference.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        xor_words = (
            left["words"][n].bitwiseXOR(right["words"][n]) for n in range(_SKETCH_WORDS)
        )
        distance = reduce(operator.add, map(F.bit_count, xor_words))
        return distance * (denominator + numerator) <= (
            left["size"] + right["size"]
        ) * (denominator - numerator)


def to_exact_threshold(similarity: float) -> Fraction:
    """Convert a decimal similarity to an exact fraction, so that 0.85 becomes 17/20."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"a similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Explode (`item`, `buckets`) into distinct (`item`, `bucket`) rows for buckets with multiple items."""
    entries = signatures.select("item", F.explode("buckets").alias("bucket"))
    bucket_flags = entries.groupBy("bucket").agg(
        (F.min("item") < F.max("item")).alias("mixed")
    )
    shared_buckets = materialize(
        bucket_flags.filter("mixed").select("bucket"), "shared-buckets"
    )
    candidates = (
        BitmapFilter(shared_buckets, "bucket").passing(entries, "bucket").distinct()
    )
    return materialize(
        lookup(candidates, shared_buckets, "bucket", "left_semi"), "bucket-members"
    )


def find_connected_components(
    members: DataFrame,
    similarity: Similarity,
    max_pairwise_unmatched: int = MAX_PAIRWISE_UNMATCHED,
) -> DataFrame:
    """Return the items' `union_find` roots after merging all similar items that share a bucket."""
    members = materialize(_with_hubs(members).filter("item != hub"), "spokes")
    hub_pairs = _deduplicate_pairs(
        members.select(F.col("item").alias("a"), F.col("hub").alias("b"))
    )
    roots = union_find(similarity.confirm(hub_pairs))

    members = with_component_root(
        with_component_root(members, "item", roots, "root"), "hub", roots, "hub_root"
    )
    members = members.withColumn("outside", F.col("root") != F.col("hub_root"))
    members = with_group_aggregates(
        members,
        ["bucket"],
        F.count_if("outside").alias("outsiders"),
        F.count("*").alias("spokes"),
    )
    unresolved_df = materialize(
        members.filter("outsiders > 0 AND spokes > 1"), "open-buckets"
    )
    # Every later stage shuffles the contents, so keep only those needed by unresolved buckets.
    contents = lookup(
        similarity.contents,
        unresolved_df.select("item").distinct(),
        "item",
        "left_semi",
    )
    similarity = replace(similarity, contents=materialize(contents, "open-contents"))
    needs_prefix_filter = F.col("outsiders") > max_pairwise_unmatched
    prefix_items = (
        unresolved_df.filter(needs_prefix_filter).select("item", "root").distinct()
    )
    prefixes = _build_prefix_index(prefix_items, similarity)
    pairwise_members = unresolved_df.filter(~needs_prefix_filter)
    sketches = similarity.sketches(
        pairwise_members.select("item").union(prefixes.select("item")).distinct()
    )
    pairs = _generate_unmatched_pairs(pairwise_members)
    if not prefixes.isEmpty():
        roots = union_find(
            similarity.confirm(_select_best_candidate_pairs(prefixes)), roots
        )
        prefixes = with_component_root(prefixes.drop("root"), "item", roots, "root")
        pairs = pairs.union(
            _generate_prefix_pairs(
                materialize(prefixes, "prefixes"), sketches, similarity
            )
        )
    pairs = lookup(
        _deduplicate_pairs(pairs),
        hub_pairs.select(*_EDGE_COLUMNS),
        _EDGE_COLUMNS,
        "left_anti",
    )
    pairs = lookup_columns(pairs, sketches, {"a": "left", "b": "right"})
    pairs = pairs.filter(similarity.may_link(F.col("left"), F.col("right")))
    return union_find(similarity.confirm(pairs), roots)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate undirected pairs, keeping one input direction and adding the sorted endpoints."""
    endpoints = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    unique_pairs = pairs.groupBy(*endpoints).agg(F.min("b").alias("b"))
    return unique_pairs.withColumn("a", F.expr("if(b = low, high, low)"))


def _with_hubs(members: DataFrame) -> DataFrame:
    """Add each bucket's `hub`: the member with the most collisions across all of its buckets.

    In a near-duplicate cluster, this is the item closest to the original, and so to all the others.
    """
    counted_df = with_group_aggregates(
        members, ["bucket"], F.count("*").alias("company")
    )
    # An item has at most one row per band, so the window partitions are small.
    scored_df = counted_df.withColumn(
        "company", F.sum("company").over(Window.partitionBy("item"))
    )
    hubs = scored_df.groupBy("bucket").agg(
        F.max_by("item", F.struct("company", "item")).alias("hub")
    )
    return lookup(members, hubs, "bucket")


def _generate_unmatched_pairs(members: DataFrame) -> DataFrame:
    unmatched_df = members.filter("outside").select("bucket", "item", "root")
    pairs = lookup(members, unmatched_df.toDF("bucket", "b", "other_root"), "bucket")
    return pairs.filter("root != other_root").select(F.col("item").alias("a"), "b")


def _build_prefix_index(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (`item`, `root`, `size`, `shingle`, `reach`) for the shingles that could yield a match.

    With shingles ordered rarest first, the overlap of two sets is bounded by the length of either
    set's suffix starting at their first shared shingle. This gives each shingle in a set a `reach`:
    the maximum size of a matching set for which it is the rarest shared shingle.
    """
    sets = lookup(items, similarity.contents, "item")
    sets = sets.select(
        "item", "root", similarity.set_of(F.col("content")).alias("shingles")
    )
    sets = sets.withColumn("size", F.size("shingles"))
    # With a plain explode, Spark would infer a filter, push it below the join and shingle every item.
    item_shingles = sets.select(
        "item", "root", "size", F.explode_outer("shingles").alias("shingle")
    )
    item_set_hash = F.bit_xor(F.xxhash64("item")).alias("holders")
    counts = (
        item_shingles.groupBy("shingle")
        .agg(F.count("*").alias("count"), item_set_hash)
        .filter("count > 1")
    )
    # Group shingles that occur in exactly the same sets, since they would generate the same pairs.
    group_aggs = F.min("shingle").alias("shingle"), F.count("*").alias("length")
    groups = materialize(
        counts.groupBy("count", "holders").agg(*group_aggs), "stretches"
    )
    item_groups = lookup(
        BitmapFilter(groups, "shingle").passing(item_shingles, "shingle"),
        groups,
        "shingle",
    )
    item_groups = item_groups.drop("shingle").withColumnRenamed("holders", "shingle")
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"), "shingle")
    max_overlap = F.sum("length").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return materialize(
        item_groups.withColumn("reach", similarity.reach(F.col("size"), max_overlap))
        .filter(
            F.col("reach") * denominator >= F.col("size").cast("bigint") * numerator
        )
        .drop("count", "length"),
        "prefixes",
    )


def _select_best_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Select at most one candidate per row: the item with that shingle and the largest `reach - size`."""
    slack = F.col("reach") - F.col("size")
    ranking_key = F.struct(slack, -F.col("size"), "item", "root", "size", "reach")
    best_candidates = (
        prefixes.filter(slack >= 0)
        .groupBy("shingle")
        .agg(F.max(ranking_key).alias("best"))
    )
    pairs = lookup(prefixes, best_candidates, "shingle").filter(
        "root != best.root AND best.size <= reach AND size <= best.reach"
    )
    return _deduplicate_pairs(
        pairs.select(F.col("item").alias("a"), F.col("best.item").alias("b"))
    )


def _generate_prefix_pairs(
    prefixes: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Generate candidate pairs covering every match between items with different roots.

    The larger set of each pair is the probe side. It is first joined to the smaller sets grouped by
    size and root, so that a large component can be pruned without enumerating its members.
    """
    group_keys = ["shingle", "other_size", "other_root"]
    smaller_sets = prefixes.filter("reach >= size").select(
        "shingle", "size", "root", "reach", "item"
    )
    smaller_sets = smaller_sets.toDF(*group_keys, "other_reach", "b")
    group_bounds = smaller_sets.groupBy(*group_keys).agg(
        F.max("other_reach").alias("shelf_reach")
    )
    probes = lookup(prefixes, group_bounds, "shingle").filter(
        "root != other_root AND other_size <= least(size, reach) AND size <= shelf_reach"
    )
    probes = lookup_columns(probes, sketches, {"item": "left"})
    smaller_sets = lookup_columns(smaller_sets, sketches, {"b": "right"})
    pairs = lookup(probes, smaller_sets, group_keys).filter("size <= other_reach")
    pairs = pairs.filter(similarity.may_link(F.col("left"), F.col("right")))
    return pairs.select(F.col("item").alias("a"), "b")
