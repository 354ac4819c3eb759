"""Customer purchase and spend metrics.

Most restaurant queries start from *purchases*: the output of `add_menu_prices`, or the same columns
rolled up per customer and day by `aggregate_visits`. A function that takes `purchases` accepts
either grain. Customer ids are matched exactly, and sales with a null id form a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.operators.ranking import first_per_group, filter_group_max, top_k
from tillwise.operators.skew import repartition_and_group

BONUS_DISH = "ember roll"

_MEASURE_COLUMNS = ("sales", "items", "spent", "bonus_spent", "unnamed_spent")


def add_menu_prices(
    sales: DataFrame, menu: DataFrame, bonus_dish: str = BONUS_DISH
) -> DataFrame:
    """Enrich each sale with its menu price.

    A sale is charged once per matching menu row: `items` counts those rows and `spent` sums
    their prices. `bonus_spent` and `unnamed_spent` are the subtotals for the bonus dish and for
    dishes with a null name. `dish_id` is the product id. All of these are null for products that
    are not on the menu.
    """
    price = F.col("price")
    name = F.col("product_name")
    product_prices = menu.groupBy("product_id").agg(
        F.col("product_id").alias("dish_id"),
        F.count("*").alias("items"),
        F.sum(price).alias("spent"),
        F.sum(F.when(name == bonus_dish, price).otherwise(0)).alias("bonus_spent"),
        F.sum(F.when(name.isNull(), price).otherwise(0)).alias("unnamed_spent"),
    )
    priced_sales = lookup(sales, product_prices, "product_id", "left").withColumn(
        "sales", F.lit(1)
    )
    return priced_sales.select(
        "customer_id", "order_date", "dish_id", *_MEASURE_COLUMNS
    )


def aggregate_visits(purchases: DataFrame) -> DataFrame:
    """Sum purchases per customer and day, keeping the lowest `dish_id`.

    This leaves one row per date even for a hot key, such as a card shared by all walk-in guests.
    """
    return repartition_and_group(purchases, "customer_id", "order_date").agg(
        F.min("dish_id").alias("dish_id"),
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
    )


def filter_on_menu(purchases: DataFrame) -> DataFrame:
    """Keep purchases that include a dish from the menu."""
    return drop_null_rows(purchases, "dish_id")


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Sum each customer's spend on menu dishes; null if none of the dishes has a price."""
    return (
        filter_on_menu(purchases)
        .groupBy("customer_id")
        .agg(F.sum("spent").alias("total_spent"))
    )


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Count distinct non-null order dates per customer."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days")
    )


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's first dish. Null dates sort last, and the lowest id breaks ties."""
    dishes = filter_on_menu(purchases).select("customer_id", "order_date", "dish_id")
    first_purchases = first_per_group(
        dishes, ["customer_id"], ["order_date", "dish_id"]
    )
    product_names = menu.groupBy(F.col("product_id").alias("dish_id")).agg(
        F.min("product_name").alias("product_name")
    )
    return lookup(first_purchases, product_names, "dish_id").select(
        "customer_id", "product_name"
    )


def get_best_seller(sales: DataFrame) -> DataFrame:
    """Return at most one row with the best-selling product, whether or not it is on the menu."""
    by_product = drop_null_rows(sales, "product_id").groupBy("product_id")
    return top_k(
        by_product.agg(F.count("*").alias("purchases")), "purchases", ["product_id"]
    )


def top_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the best seller's menu names and sales count."""
    best_seller = F.broadcast(get_best_seller(sales))
    return menu.join(best_seller, "product_id").select("product_name", "purchases")


def top_product_buyers(sales: DataFrame) -> DataFrame:
    """Count purchases of the best seller for each customer who bought it."""
    best_seller_sales = sales.join(
        F.broadcast(get_best_seller(sales)), "product_id", "left_semi"
    )
    return best_seller_sales.groupBy("customer_id").agg(F.count("*").alias("purchases"))


def favourite_products(sales: DataFrame) -> DataFrame:
    """Return each non-null customer's most purchased products, including ties.

    A null product is returned only if the customer has no other products.
    """
    counts = (
        drop_null_rows(sales, "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count("product_id").alias("purchases"))
    )
    return filter_group_max(counts, ["customer_id"], "purchases").drop("purchases")
