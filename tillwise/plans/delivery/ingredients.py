"""Ingredient counts and lists for each order line.

A line's ingredients are the toppings from all recipes for its pizza plus its extras, including
duplicates, minus every occurrence of an excluded topping. Unknown toppings are dropped. Ingredients
are computed with per-row array operations to avoid shuffling one row per line and topping.

Spark evaluates higher-order functions in interpreted mode, which makes them many times slower than
other array functions. Each one here is therefore guarded by a condition so that most lines skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.id_lists import id_list
from tillwise.functions.times import truncate_to_day
from tillwise.operators.evaluation import prevent_filter_pushdown
from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.operators.list_lookup import lookup_arrays
from tillwise.plans.delivery.recipes import explode_topping_ids
from tillwise.plans.delivery.tickets import build_topping_catalogue, with_id_lists
from tillwise.scratch import materialize

# Formatting of ingredient lists.
TITLE_SEPARATOR = ": "
INGREDIENT_SEPARATOR = " , "
QUANTITY_SUFFIX = "x"

# Toppings named '' are not ingredients, so '' is a safe sentinel for a null name inside arrays.
_PLACEHOLDER_NAME = ""


def explode_recipe_portions(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Return one row per occurrence of a known topping in a recipe, with the topping name."""
    recipe_toppings = explode_topping_ids(recipes, "toppings", "pizza_id")
    return lookup(recipe_toppings, build_topping_catalogue(toppings), "topping_id")


def _ingredient_name() -> Column:
    """Return the topping name, mapping null to the placeholder and '' to null (no ingredient)."""
    name = F.col("topping_name")
    return F.when(name.isNull(), _PLACEHOLDER_NAME).when(name != "", name)


def _alphabetical_sort_key(name: Column, payload: Column) -> Column:
    return F.struct(
        F.lower(name).alias("key"), name.alias("name"), payload.alias("payload")
    )


def _count_ingredient_occurrences(name: Column) -> Column:
    return F.size("ingredients") - F.size(F.array_remove("ingredients", name))


def _remove_excluded(values_column: str, ids_column: str) -> Column:
    """Remove elements of `values_column` whose id at the same index of `ids_column` is excluded."""

    def is_included(_value: Column, index: Column) -> Column:
        return ~F.array_contains("excluded_ids", F.get(ids_column, index))

    has_exclusions = F.arrays_overlap(ids_column, "excluded_ids")
    return F.when(has_exclusions, F.filter(values_column, is_included)).otherwise(
        F.col(values_column)
    )


def _with_ingredients(
    lines: DataFrame, portions: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Add `ingredients` (one name per portion) and `in_order` (known to be sorted and distinct).

    If the pizza has no recipe with a known topping, a single placeholder ingredient is used so
    that the line is not dropped.
    """
    name = _ingredient_name()
    sort_entry = F.when(
        name.isNotNull(), _alphabetical_sort_key(name, F.col("topping_id"))
    )
    recipe = F.sort_array(F.collect_list(sort_entry))
    recipes = portions.groupBy("pizza_id").agg(
        recipe["name"].alias("recipe"),
        recipe["payload"].alias("recipe_ids"),
        (F.size(F.collect_set(name)) == F.count(name)).alias("in_order"),
    )
    parsed_lines = with_id_lists(
        lookup(lines, materialize(recipes, "recipes"), "pizza_id", "left")
    )
    catalogue = build_topping_catalogue(toppings).select("topping_id", name)
    enriched = lookup_arrays(
        parsed_lines, catalogue, {"added": _remove_excluded("extra_ids", "extra_ids")}
    )
    base_ingredients = F.coalesce(
        _remove_excluded("recipe", "recipe_ids"), F.array(F.lit(_PLACEHOLDER_NAME))
    )
    in_order = F.col("in_order") & (F.size("added") == 0)
    return enriched.withColumns(
        {"ingredients": F.concat(base_ingredients, "added"), "in_order": in_order}
    )


def count_line_ingredients(
    lines: DataFrame,
    portions: DataFrame,
    toppings: DataFrame,
    *passthrough_columns: str,
) -> DataFrame:
    """Count each ingredient per line. Requires `rnum`, `pizza_name` and any passthrough columns."""
    name = F.col("name")
    return (
        _with_ingredients(lines, portions, toppings)
        .withColumn("name", F.explode(F.array_distinct("ingredients")))
        .select(
            "order_id",
            "customer_id",
            "rnum",
            "pizza_name",
            F.nullif(name, F.lit(_PLACEHOLDER_NAME)).alias("mod_topping"),
            _count_ingredient_occurrences(name).cast("bigint").alias("quantity"),
            *passthrough_columns,
        )
    )


def format_line_ingredients(
    lines: DataFrame, portions: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Format each line as 'Forge Feast: 2xBasil , Olives', dropping lines with no ingredients.

    `lines` must include `pizza_name`. Ingredient names are sorted case-insensitively.
    """

    def build_sort_entry(name: Column) -> Column:
        quantity_if_multiple = F.get(
            F.array_remove(F.array(_count_ingredient_occurrences(name)), 1), 0
        )
        return _alphabetical_sort_key(
            name, F.concat_ws(QUANTITY_SUFFIX, quantity_if_multiple, name)
        )

    names = F.array_remove("ingredients", _PLACEHOLDER_NAME)
    sorted_labels = F.sort_array(
        F.transform(F.array_distinct(names), build_sort_entry)
    )["payload"]
    labels = F.when(F.col("in_order"), names).otherwise(sorted_labels)
    text = F.concat_ws(
        "",
        "pizza_name",
        F.lit(TITLE_SEPARATOR),
        F.concat_ws(INGREDIENT_SEPARATOR, labels),
    )
    formatted = _with_ingredients(lines, portions, toppings).select(
        "order_id",
        "customer_id",
        F.when(F.size("ingredients") > 0, text).alias("ingredient_list"),
    )
    return drop_null_rows(
        prevent_filter_pushdown(formatted, "ingredient_list"), "ingredient_list"
    )


def ingredient_usage(counts: DataFrame) -> DataFrame:
    """Sum `count_line_ingredients` output weighted by `deliveries`, skipping undelivered orders."""
    return (
        drop_null_rows(counts, "deliveries")
        .groupBy("mod_topping")
        .agg(F.sum(F.col("quantity") * F.col("deliveries")).alias("quantity"))
    )


def sort_by_usage(usage: DataFrame) -> DataFrame:
    """Sort `ingredient_usage` output by descending quantity, then by name."""
    return usage.orderBy(F.desc("quantity"), F.asc_nulls_last("mod_topping"))


def compute_daily_topping_demand(
    lines: DataFrame, portions: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count the portions ordered per day and known topping id. Supports streaming `lines`."""
    recipes = portions.groupBy("pizza_id").agg(
        F.collect_list("topping_id").alias("recipe_ids")
    )
    topping_ids = F.concat(F.coalesce("recipe_ids", F.array()), id_list("extras"))
    line_toppings = (
        lookup(lines, materialize(recipes, "recipes"), "pizza_id", "left")
        .withColumns(
            {
                "order_date": truncate_to_day("order_time"),
                "excluded_ids": id_list("exclusions"),
            }
        )
        .select(
            "order_date", "excluded_ids", F.explode(topping_ids).alias("topping_id")
        )
        .filter(~F.array_contains("excluded_ids", F.col("topping_id")))
    )
    return (
        lookup(line_toppings, toppings.select("topping_id"), "topping_id", "left_semi")
        .groupBy("order_date", "topping_id")
        .agg(F.count("*").alias("quantity"))
    )
