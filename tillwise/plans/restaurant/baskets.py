"""Market basket analysis using level-wise frequent itemset mining.

Spark's FP-growth cannot limit itemset size. A card shared by many guests produces baskets that
contain most of the menu, and every subset of those would be frequent. A level-wise search stops
at the requested size and counts a candidate only if two of its subsets are frequent.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.evaluation import prevent_filter_pushdown
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.operators.skew import get_shuffle_partitions
from tillwise.scratch import materialize

_BASKET_KEY = ("customer_id", "order_date")


def find_frequent_itemsets(
    sales: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets that meet the support thresholds, using one basket per customer and day.

    Each intermediate row holds a frequent `prefix` and the `tail` of a basket containing it: the
    products that could still extend the prefix. These rows are never materialized or shuffled for
    counting; each level streams them from the baskets into a partial aggregate.
    """
    valid_sales = drop_null_rows(sales, *_BASKET_KEY, "product_id")
    total_baskets = valid_sales.select(*_BASKET_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    # Baskets are compute-heavy for their size in bytes, so Spark must not coalesce these partitions.
    tails = materialize(
        _build_baskets(valid_sales, min_count).repartition(
            get_shuffle_partitions(sales)
        ),
        "baskets",
    )
    levels: list[DataFrame] = []
    for size in range(1, max_size + 1):
        if levels:
            tails = _extend_prefixes(_prune_infrequent_products(tails, levels[-1]))
        frequent_itemsets = _count_candidate_itemsets(tails).filter(
            F.col("baskets") >= min_count
        )
        levels.append(
            materialize(
                frequent_itemsets.withColumn("set_size", F.lit(size)), "frequent-sets"
            )
        )
    support = (F.col("baskets") / total_baskets).alias("support")
    return union_by_name(*levels).select(
        _extended_prefix().alias("product_ids"), "set_size", "baskets", support
    )


def _extended_prefix() -> Column:
    return F.concat_ws(",", "prefix", "product_id")


def _build_baskets(sales: DataFrame, min_count: int) -> DataFrame:
    """Return each distinct basket as a sorted `tail` with a null prefix and its count in `baskets`.

    Products with fewer than `min_count` sales are dropped first to bound the basket size.
    """
    frequent_products = (
        sales.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_count)
        .drop("count")
    )
    return (
        lookup(sales, materialize(frequent_products, "popular-products"), "product_id")
        .groupBy(*_BASKET_KEY)
        .agg(F.sort_array(F.collect_set("product_id")).alias("tail"))
        .groupBy("tail")
        .agg(F.count("*").alias("baskets"), F.lit(None).cast("string").alias("prefix"))
    )


def _count_candidate_itemsets(tails: DataFrame) -> DataFrame:
    return (
        tails.select("prefix", F.explode("tail").alias("product_id"), "baskets")
        .groupBy("prefix", "product_id")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _prune_infrequent_products(
    tails: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Prune each tail to the products that form a frequent itemset with its prefix."""
    is_extendable = F.size("tail") > 1
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("product_id").alias("frequent")
    )
    pruned = lookup(
        tails.filter(is_extendable), extensions, "prefix", match_nulls=True
    ).select(
        "prefix",
        F.sort_array(F.array_intersect("frequent", "tail")).alias("tail"),
        "baskets",
    )
    return prevent_filter_pushdown(pruned, "tail").filter(is_extendable)


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend the prefix by each tail product except the last; later products form the new tail."""
    extension = F.posexplode(F.slice("tail", 1, F.size("tail") - 1)).alias(
        "index", "product_id"
    )
    remaining_tail = F.slice("tail", F.col("index") + 2, F.size("tail"))
    return tails.select("*", extension).select(
        _extended_prefix().alias("prefix"), remaining_tail.alias("tail"), "baskets"
    )
