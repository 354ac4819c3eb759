"""Add pizzas and recipes to the menu."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.id_lists import join_ids
from tillwise.plans.delivery.recipes import join_names_to_recipes
from tillwise.sources.dataset import Dataset, read_table
from tillwise.sources.literals import create_literal_df
from tillwise.sources.schemas import PIZZA_NAMES, RECIPES, SCHEMAS, TOPPINGS

# The planned additions: a new pizza, and one more recipe for pizza 1.
NEW_NAME = (3, "Supreme")
NEW_RECIPE = (1, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")


def append_pizzas(
    source: Dataset, output: Dataset, names: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Append pizza names and recipes without validation and return the updated menu."""
    output.working_copy(source, RECIPES).append(recipes)
    output.working_copy(source, PIZZA_NAMES).append(names)
    return join_names_to_recipes(output.read(PIZZA_NAMES), output.read(RECIPES))


def add_menu_item(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: tuple[int, str] = NEW_NAME,
    recipe: tuple[int, str] = NEW_RECIPE,
) -> DataFrame:
    """Append a name and a recipe, each with its own pizza ID, and return the updated menu."""
    names = create_literal_df(spark, [name], SCHEMAS[PIZZA_NAMES])
    recipes = create_literal_df(spark, [recipe], SCHEMAS[RECIPES])
    output = Dataset.for_output(spark, output_dir)
    return append_pizzas(Dataset(spark, data_dir), output, names, recipes)


def add_pizza_with_every_topping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: tuple[int, str] = NEW_NAME,
) -> DataFrame:
    """Append a pizza whose recipe lists all known toppings and return the updated menu."""
    names = create_literal_df(spark, [name], SCHEMAS[PIZZA_NAMES])
    recipes = read_table(spark, data_dir, TOPPINGS).agg(
        F.lit(name[0]).cast("bigint").alias("pizza_id"),
        join_ids(F.sort_array(F.collect_set("topping_id")), ", ").alias("toppings"),
    )
    output = Dataset.for_output(spark, output_dir)
    return append_pizzas(Dataset(spark, data_dir), output, names, recipes)
