"""Load typed tables from the raw text feed and from CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources import schemas
from tillwise.sources.csv_files import read_csv
from tillwise.sources.dataset import Dataset, read_table
from tillwise.sources.raw_rows import (
    LOADED,
    validate_rows,
    get_valid_rows,
    get_rejected_rows,
)
from tillwise.sources.schemas import ORDER_LINES, RAW_ROWS, RUNS, SALES, SCHEMAS

RESTAURANT_TABLES = (SALES, schemas.MENU, schemas.MEMBERS)
DELIVERY_TABLES = (
    schemas.RUNNERS,
    ORDER_LINES,
    RUNS,
    schemas.PIZZA_NAMES,
    schemas.RECIPES,
    schemas.TOPPINGS,
)

REJECTED_UPLOADS = "rejected_sales_uploads"
NULL_MARKER = "<NULL>"


def load_tables(
    feed: DataFrame, output: Dataset, name: str, tables: Sequence[str]
) -> DataFrame:
    """Overwrite `tables` with their rows from the feed and return the load log.

    The feed is parsed once, into the table `<name>_load_log`. Each typed table is one column of
    that log. Invalid rows are quarantined in `<name>_rejected_rows`.
    """
    raw_if_rejected = F.when(F.col("status") != LOADED, F.col("fields"))
    validated = validate_rows(feed, tables).withColumn("fields", raw_if_rejected)
    load_log = output.table(f"{name}_load_log").replace(validated)
    typed_tables = {table: get_valid_rows(load_log, table) for table in tables}
    output.publish(
        {**typed_tables, f"{name}_rejected_rows": get_rejected_rows(load_log)}
    )
    return load_log


def load_loyalty_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales, menu and members from the raw feed and return each row's status and values."""
    (feed,) = Dataset(spark, data_dir).read_checked(RAW_ROWS)
    load_log = load_tables(
        feed, Dataset.for_output(spark, output_dir), "restaurant", RESTAURANT_TABLES
    )

    def coalesce_across_tables(column: str) -> Column:
        tables_with_column = [
            table for table in RESTAURANT_TABLES if column in SCHEMAS[table].names
        ]
        return F.coalesce(*(f"{table}.{column}" for table in tables_with_column)).alias(
            column
        )

    columns = [
        "customer_id",
        "order_date",
        "join_date",
        "product_id",
        "product_name",
        "price",
    ]
    return load_log.select(
        "row_id", "target", "status", *map(coalesce_across_tables, columns)
    )


def load_delivery_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six delivery tables from the raw feed and return each row's status and values."""
    (feed,) = Dataset(spark, data_dir).read_checked(RAW_ROWS)
    load_log = load_tables(
        feed, Dataset.for_output(spark, output_dir), "delivery", DELIVERY_TABLES
    )

    def format_row(table: str) -> Column:
        values = (
            F.col(f"{table}.{name}").cast("string") for name in SCHEMAS[table].names
        )
        filled_values = (F.coalesce(value, F.lit(NULL_MARKER)) for value in values)
        return F.when(F.isnotnull(table), F.concat_ws("|", *filled_values))

    stored_values = F.coalesce(*map(format_row, DELIVERY_TABLES)).alias("stored_values")
    return load_log.select("row_id", "target", "status", stored_values)


def load_orders_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite order lines from a CSV directory. Nothing is loaded if any input is malformed."""
    lines = read_csv(spark, data_dir, SCHEMAS[ORDER_LINES])
    return Dataset.for_output(spark, output_dir).table(ORDER_LINES).replace(lines)


def append_sales_uploads(feed: DataFrame, output: Dataset) -> None:
    """Append the feed's sales to the sales table, skipping uploads that are already loaded.

    Identical rows are separate purchases, so replays can only be detected by upload ID. Each row
    therefore has an `upload` column in addition to the declared schema. All new uploads are loaded
    in a single pass over the feed, and their invalid rows are quarantined in the same way.
    """
    upload_id = F.coalesce(F.col("batch_no").cast("string"), F.lit("unnumbered"))
    validated = validate_rows(feed, [SALES]).withColumn("upload", upload_id)
    output.table(REJECTED_UPLOADS).append_once(
        get_rejected_rows(validated, "upload"), "upload"
    )
    output.table(SALES).append_once(
        get_valid_rows(validated, SALES, "upload"), "upload"
    )


def append_sales_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each raw sales upload to the sales table exactly once and return all sales."""
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    output.working_copy(source, SALES)
    append_sales_uploads(source.read(RAW_ROWS), output)
    return output.read(SALES)


def append_branch_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source runs and the raw feed's valid runs to one table, without deduplicating."""
    table = Dataset.for_output(spark, output_dir).table("all_branch_runs")
    table.replace(read_table(spark, data_dir, RUNS))
    table.append(
        get_valid_rows(
            validate_rows(read_table(spark, data_dir, RAW_ROWS), [RUNS]), RUNS
        )
    )
    return table.read(SCHEMAS[RUNS])
