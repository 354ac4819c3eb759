"""Transformations for standard recipes and customers' topping extras and exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.id_lists import id_list, get_list_item, split_list_items
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.ranking import top_k


def max_recipe_length(recipes: DataFrame) -> DataFrame:
    """Return one row with the maximum number of comma-separated items in any recipe."""
    return recipes.agg(
        F.max(F.array_size(split_list_items("toppings"))).alias("max_toppings")
    )


def explode_recipe_slots(recipes: DataFrame) -> DataFrame:
    """Pad each recipe to the maximum length and return one row per slot with its raw text."""
    with_max_length = recipes.withColumn(
        "max_toppings", max_recipe_length(recipes).scalar()
    )
    slots = with_max_length.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), "max_toppings"))
    )
    return slots.select(
        "pizza_id",
        F.concat(F.lit("col"), "slot").alias("col_name"),
        get_list_item("toppings", F.col("slot")).alias("item"),
        "max_toppings",
    )


def explode_topping_ids(
    df: DataFrame, list_column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode a list column into one row per `topping_id`, preserving duplicates."""
    return df.select(
        *passthrough_columns, F.explode(id_list(list_column)).alias("topping_id")
    )


def get_recipe_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return one row per recipe topping and matching name, dropping unknown toppings."""
    return lookup(
        explode_topping_ids(recipes, "toppings", "pizza_id"), toppings, "topping_id"
    )


def _count_topping_occurrences(
    df: DataFrame, list_column: str, toppings: DataFrame
) -> DataFrame:
    by_topping = explode_topping_ids(df, list_column).groupBy("topping_id")
    return lookup(toppings, by_topping.agg(F.count("*").alias("times")), "topping_id")


def count_recipe_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Count the occurrences of each known topping across recipes."""
    return (
        _count_topping_occurrences(recipes, "toppings", toppings)
        .groupBy("topping_id", "topping_name")
        .agg(F.sum("times").alias("recipes"))
    )


def get_most_frequent_topping(
    lines: DataFrame, toppings: DataFrame, list_column: str
) -> DataFrame:
    """Return the most frequent topping name in `list_column`, breaking ties by ascending name."""
    by_name = _count_topping_occurrences(lines, list_column, toppings).groupBy(
        "topping_name"
    )
    return top_k(by_name.agg(F.sum("times").alias("times")), "times", ["topping_name"])


def compute_topping_change_rates(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compute the share of lines that exclude and that add each topping, per ordered pizza."""

    def explode_distinct_toppings(df: DataFrame, list_column: str) -> DataFrame:
        topping_id = F.explode(F.array_distinct(id_list(list_column))).alias(
            "topping_id"
        )
        return df.select("pizza_id", topping_id, F.lit(True).alias(list_column))

    changes = [
        explode_distinct_toppings(lines, name) for name in ("exclusions", "extras")
    ]
    topping_counts = (
        union_by_name(explode_distinct_toppings(recipes, "toppings"), *changes)
        .groupBy("pizza_id", "topping_id")
        .agg(
            (F.count("toppings") > 0).alias("in_recipe"),
            F.count("exclusions").alias("excluded"),
            F.count("extras").alias("added"),
        )
    )
    pizza_counts = lines.groupBy("pizza_id").agg(F.count("*").alias("items"))
    return lookup(topping_counts, pizza_counts, "pizza_id").select(
        "pizza_id",
        "topping_id",
        "in_recipe",
        "items",
        "excluded",
        "added",
        (F.col("excluded") / F.col("items")).alias("excluded_share"),
        (F.col("added") / F.col("items")).alias("added_share"),
    )


def join_names_to_recipes(pizza_names: DataFrame, recipes: DataFrame) -> DataFrame:
    """Left join pizza names to recipes on `pizza_id`."""
    return lookup(pizza_names, recipes, "pizza_id", "left")
