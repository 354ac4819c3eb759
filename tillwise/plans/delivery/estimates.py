"""Single-pass aggregations for queries that tolerate approximate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.id_lists import id_list, join_ids
from tillwise.functions.parsing import blank_to_null, is_blank
from tillwise.functions.times import truncate_to_month
from tillwise.operators.evaluation import prevent_filter_pushdown
from tillwise.operators.joins import union_by_name, drop_null_rows
from tillwise.plans.delivery.runs import get_delivered_runs

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch is exact up to this many values; beyond that, its rank error is about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_monthly_customers(lines: DataFrame) -> DataFrame:
    """Count pizzas and estimate distinct customers and orders per 'yyyy-MM' and overall ('all')."""
    id_cols = {"customers": "customer_id", "orders": "order_id"}
    monthly_sketches = lines.groupBy(
        truncate_to_month("order_time").alias("month")
    ).agg(
        F.count("*").alias("items"),
        *(
            F.hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in id_cols.items()
        ),
    )
    # A zero-count row keeps 'all' in the result when the input is empty.
    zero_row = lines.sparkSession.range(0, 1, 1, 1).select(F.col("id").alias("items"))
    label = F.substring_index(F.col("month").cast("string"), "-", 2)
    periods = F.explode(F.array_compact(F.array(label, F.lit("all"))))
    return (
        union_by_name(monthly_sketches, zero_row)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("items").alias("items"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def estimate_delivery_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate each runner's p50, p90 and p99 delivery minutes; each is an observed value."""
    sketches = (
        get_delivered_runs(runs)
        .groupBy("runner_id")
        .agg(
            F.count("minutes").alias("deliveries"),
            F.kll_sketch_agg_bigint("minutes", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return sketches.filter(F.col("deliveries") > 0).select(
        "runner_id", "deliveries", *quantiles
    )


def find_frequent_customisations(lines: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the variants that account for at least 1 / `one_in` of all customised pizzas.

    A variant is a pizza with a set of exclusions and a multiset of extras, regardless of formatting.
    Lines are pre-aggregated by raw text, so each distinct combination is parsed once. That is
    cheaper than adding every line to a sketch, and the counts are exact.
    """

    def normalise_ids(ids: Column) -> Column:
        return join_ids(F.sort_array(ids))

    raw_counts = (
        drop_null_rows(lines, "pizza_id")
        .filter(~is_blank("exclusions") | ~is_blank("extras"))
        .withColumns({name: blank_to_null(name) for name in ("exclusions", "extras")})
        .groupBy("pizza_id", "exclusions", "extras")
        .count()
    )
    normalised_cols = {
        "excluded_ids": normalise_ids(F.array_distinct(id_list("exclusions"))),
        "extra_ids": normalise_ids(id_list("extras")),
    }
    variants = (
        prevent_filter_pushdown(
            raw_counts.withColumns(normalised_cols), *normalised_cols
        )
        .filter((F.col("excluded_ids") != "") | (F.col("extra_ids") != ""))
        .groupBy("pizza_id", *normalised_cols)
        .agg(F.sum("count").alias("items"))
    )
    return variants.filter(
        F.col("items") * one_in >= variants.agg(F.sum("items")).scalar()
    )
