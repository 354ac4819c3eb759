"""File exports for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.numbering import with_global_row_number
from tillwise.operators.skew import get_shuffle_partitions
from tillwise.sources.dataset import Dataset, read_table
from tillwise.sources.schemas import SALES

SORTED_SALES = "sorted_sales"

# Spark pads part-file numbers to five digits, so more files would break lexicographic ordering.
MAX_SORTED_FILES = 100_000


def sorted_sales_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all sales with global row numbers, sorted by customer, date descending and product.

    Null dates sort first within each customer; other nulls sort last. Reading the output files
    in filename order preserves the sort order.
    """
    sales = read_table(spark, data_dir, SALES)
    sort_order = [
        F.asc_nulls_last("customer_id"),
        F.desc_nulls_first("order_date"),
        F.asc_nulls_last("product_id"),
    ]
    num_files = min(get_shuffle_partitions(sales), MAX_SORTED_FILES)
    numbered_sales = with_global_row_number(sales, sort_order, "row_no", num_files)
    table = Dataset.for_output(spark, output_dir).table(SORTED_SALES)
    return table.replace(numbered_sales.select("row_no", *sales.columns))
