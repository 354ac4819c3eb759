"""Ad hoc queries that parse free-text columns and format labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.id_lists import id_list, join_ids, split_list_items
from tillwise.functions.parsing import (
    DISTANCE_UNITS,
    DURATION_UNITS,
    NULL_TEXT,
    blank_to_null,
)
from tillwise.plans.delivery.tickets import CHANGE_SLOTS, with_change_slots
from tillwise.sources.dataset import read_table
from tillwise.sources.raw_rows import parse_fields
from tillwise.sources.schemas import ORDER_LINES, RAW_ROWS, RUNS, SALES

_LISTS = ("exclusions", "extras")


def raw_change_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two exclusions and extras of each order line as raw strings."""
    return with_change_slots(read_table(spark, data_dir, ORDER_LINES)).select(
        "order_id", *CHANGE_SLOTS
    )


def measures_without_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the units from each run's distance and duration to help debug parse failures."""
    return read_table(spark, data_dir, RUNS).select(
        "order_id",
        F.regexp_replace("distance", DISTANCE_UNITS, "").alias("distance_text"),
        F.regexp_replace("duration", DURATION_UNITS, "").alias("duration_digits"),
        F.regexp_replace("duration", "[^0-9.]", "").alias("duration_number"),
    )


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label for each run, such as 'Order 7 by runner 2'; null IDs are left blank."""
    label = F.concat_ws(
        "", F.lit("Order "), "order_id", F.lit(" by runner "), "runner_id"
    )
    return read_table(spark, data_dir, RUNS).select(label.alias("label"))


def run_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's non-blank distance, duration and cancellation; '' if all are blank."""
    notes = map(blank_to_null, ("distance", "duration", "cancellation"))
    runs = read_table(spark, data_dir, RUNS)
    return runs.select("order_id", F.concat_ws(", ", *notes).alias("notes"))


def lists_with_normalised_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise '' and 'null' to null in each order line's exclusions and extras."""
    normalised_cols = (
        F.nullif(F.nullif(F.col(name), F.lit("")), F.lit(NULL_TEXT)).alias(name)
        for name in _LISTS
    )
    return read_table(spark, data_dir, ORDER_LINES).select("order_id", *normalised_cols)


def branch_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each field of the raw feed's sales independently; invalid values become null."""
    sales = read_table(spark, data_dir, RAW_ROWS).filter(F.col("target") == SALES)
    parsed_cols = parse_fields(SALES)
    return sales.withColumns(parsed_cols).select("row_id", *parsed_cols)


def extras_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct raw item in `extras`."""
    items = read_table(spark, data_dir, ORDER_LINES).select(
        F.explode(split_list_items("extras")).alias("item")
    )
    return items.groupBy("item").agg(F.count("*").alias("times"))


def extras_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by the number of comma-separated items in `extras`."""
    length = F.array_size(split_list_items("extras")).alias("list_length")
    return (
        read_table(spark, data_dir, ORDER_LINES)
        .groupBy(length)
        .agg(F.count("*").alias("items"))
    )


def cleaned_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the IDs in each line's exclusions and extras, preserving order and duplicates."""
    cleaned_cols = (join_ids(id_list(name)).alias(name) for name in _LISTS)
    return read_table(spark, data_dir, ORDER_LINES).select("order_id", *cleaned_cols)
