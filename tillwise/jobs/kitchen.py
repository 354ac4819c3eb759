"""Ingredient pipeline. Each stage writes a table for the kitchen and for downstream stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.delivery import ingredients, tickets
from tillwise.plans.delivery.runs import with_delivery_weight
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import ORDER_LINES, PIZZA_NAMES, RECIPES, RUNS, TOPPINGS

RECIPE_PORTIONS = "recipe_portions"
ENRICHED_LINES = "enriched_lines"
LINE_INGREDIENTS = "line_ingredients"
INGREDIENT_USAGE = "ingredient_usage"


def enriched_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order line with its number and the names of its pizza, exclusions and extras."""
    inputs = Dataset(spark, data_dir).read_checked(ORDER_LINES, PIZZA_NAMES, TOPPINGS)
    table = Dataset.for_output(spark, output_dir).table(ENRICHED_LINES)
    return table.replace(tickets.enrich_lines(*inputs)).drop(*tickets.ID_LIST_COLUMNS)


def ingredient_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages and return the delivered quantity per ingredient, in descending order."""
    input_tables = ORDER_LINES, RUNS, PIZZA_NAMES, RECIPES, TOPPINGS
    lines, runs, pizza_names, recipes, toppings = Dataset(spark, data_dir).read_checked(
        *input_tables
    )
    output = Dataset.for_output(spark, output_dir)
    staged = output.publish(
        {
            RECIPE_PORTIONS: ingredients.explode_recipe_portions(recipes, toppings),
            ENRICHED_LINES: tickets.enrich_lines(lines, pizza_names, toppings),
        }
    )
    # Join the runs at pizza grain, before the rows fan out to one per ingredient.
    weighted_lines = with_delivery_weight(staged[ENRICHED_LINES], runs, "left")
    ingredient_counts = output.table(LINE_INGREDIENTS).replace(
        ingredients.count_line_ingredients(
            weighted_lines, staged[RECIPE_PORTIONS], toppings, "deliveries"
        )
    )
    usage = output.table(INGREDIENT_USAGE).replace(
        ingredients.ingredient_usage(ingredient_counts)
    )
    return ingredients.sort_by_usage(usage)
