"""Enforce data retention by purging the records of inactive delivery customers."""

from __future__ import annotations

import datetime
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import date_literal, truncate_to_day
from tillwise.operators.joins import lookup, union_by_name, drop_null_rows
from tillwise.scratch import materialize
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import ORDER_LINES, RATINGS, RUN_CHANGES, RUNS

RETAIN_FROM = datetime.date(2021, 1, 1)

# Maps each purged table to the output column for its remaining row count.
PURGED_TABLES = {
    ORDER_LINES: "items",
    RUNS: "runs",
    RATINGS: "ratings",
    RUN_CHANGES: "changes",
}


def inactive_customers(lines: DataFrame, retain_from: datetime.date) -> DataFrame:
    """Return the non-null customer IDs whose latest non-null order time precedes `retain_from`."""
    by_customer = drop_null_rows(lines, "customer_id").groupBy("customer_id")
    latest_orders = by_customer.agg(F.max("order_time").alias("order_time"))
    return latest_orders.filter(
        truncate_to_day("order_time") < date_literal(retain_from)
    ).select("customer_id")


def emptied_orders(lines: DataFrame, inactive_ids: DataFrame) -> DataFrame:
    """Return the IDs of orders whose lines all belong to inactive customers."""
    flagged_lines = lookup(
        lines, inactive_ids.withColumn("goes", F.lit(True)), "customer_id", "left"
    )
    by_order = drop_null_rows(flagged_lines, "order_id").groupBy("order_id")
    return (
        by_order.agg(F.every(F.isnotnull("goes")).alias("goes"))
        .filter("goes")
        .select("order_id")
    )


def purge_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    retain_from: datetime.date = RETAIN_FROM,
) -> DataFrame:
    """Purge inactive customers' lines and related records; return remaining row counts per order.

    Tables not yet in the output are filtered on copy, so purged rows are never written there.
    Existing tables are rewritten, and a warning lists superseded versions to remove manually.
    Order lines are purged last, so a rerun after an interruption finds the same orders to delete.
    """
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    inputs = {
        name: (output if output.table(name).exists() else source).read(name)
        for name in PURGED_TABLES
    }
    lines = inputs.pop(ORDER_LINES)
    inactive_ids = materialize(
        inactive_customers(lines, retain_from), "inactive-customers"
    )
    orders_to_purge = materialize(emptied_orders(lines, inactive_ids), "emptied-orders")
    published = output.publish(
        {
            name: lookup(df, orders_to_purge, "order_id", "left_anti")
            for name, df in inputs.items()
        }
    )
    published[ORDER_LINES] = output.table(ORDER_LINES).replace(
        lookup(lines, inactive_ids, "customer_id", "left_anti")
    )

    superseded_folders = [
        folder
        for name in published
        for folder in output.table(name).superseded_folders()
    ]
    if superseded_folders:
        warnings.warn(
            f"Deleted rows may remain until you remove {', '.join(superseded_folders)}",
            stacklevel=2,
        )
    remaining_rows = union_by_name(
        *(
            published[name].select("order_id", F.lit(name).alias("table"))
            for name in published
        )
    )
    counts = (F.count_if(F.col("table") == name) for name in PURGED_TABLES)
    return (
        remaining_rows.groupBy("order_id")
        .agg(*counts)
        .toDF("order_id", *PURGED_TABLES.values())
    )
