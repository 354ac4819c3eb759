"""Deduplicate loyalty cards whose IDs were entered with inconsistent formatting."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.operators.joins import (
    lookup,
    merge_summaries,
    union_by_name,
    with_group_aggregates,
    drop_null_rows,
)
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import MEMBERS, SALES

CANONICAL_CARDS = "main_cards"


def main_cards(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Return each card with its `sales` count and canonical customer ID (`main_id`).

    Cards belong to the same customer if their IDs match after trimming spaces and ignoring ASCII
    case. The canonical card has the most sales, with ties broken by the lowest ID.
    """
    card_records = union_by_name(
        sales.select("customer_id", F.lit(1).alias("sale")),
        members.select("customer_id"),
    )
    by_card = drop_null_rows(card_records, "customer_id").groupBy("customer_id")
    normalised_id = F.translate(
        F.trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    cards = by_card.agg(F.count("sale").alias("sales")).withColumn(
        "customer", normalised_id
    )
    canonical_id = F.min_by(
        "customer_id", F.struct(-F.col("sales"), "customer_id")
    ).alias("main_id")
    card_mapping = with_group_aggregates(cards, ["customer"], canonical_id)
    return card_mapping.select("customer_id", "main_id", "sales")


def with_canonical_ids(rows: DataFrame, card_mapping: DataFrame) -> DataFrame:
    """Replace each `customer_id` with its canonical ID. Only IDs that change are joined."""
    remapped_ids = card_mapping.filter("customer_id != main_id").select(
        "customer_id", "main_id"
    )
    joined = lookup(rows, remapped_ids, "customer_id", "left")
    return joined.withColumn("customer_id", F.coalesce("main_id", "customer_id")).drop(
        "main_id"
    )


def merge_duplicate_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales and members with canonical IDs; return the card mapping with merged metrics."""
    sales, members = Dataset(spark, data_dir).read_checked(SALES, MEMBERS)
    output = Dataset.for_output(spark, output_dir)
    card_mapping = output.table(CANONICAL_CARDS).replace(main_cards(sales, members))
    published = output.publish(
        {
            SALES: with_canonical_ids(sales, card_mapping),
            MEMBERS: with_canonical_ids(members, card_mapping),
        }
    )
    canonical_id = F.col("customer_id").alias("main_id")
    sales_aggs = F.count("*").alias("merged_sales"), F.count_distinct(
        "order_date"
    ).alias("visit_days")
    customer_metrics = merge_summaries(
        ["main_id"],
        published[SALES].groupBy(canonical_id).agg(*sales_aggs),
        published[MEMBERS]
        .groupBy(canonical_id)
        .agg(F.min("join_date").alias("join_date")),
    )
    counts = {name: zero_if_null(name) for name in ("merged_sales", "visit_days")}
    return lookup(card_mapping, customer_metrics, "main_id").withColumns(counts)
