"""Kitchen tickets: order lines enriched with line numbers, pizza names and topping names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import nulls_last
from tillwise.functions.id_lists import (
    id_list,
    item_id,
    get_list_item,
    split_list_items,
)
from tillwise.functions.parsing import blank_to_null
from tillwise.operators.evaluation import prevent_filter_pushdown, with_missing_columns
from tillwise.operators.joins import lookup, drop_null_rows
from tillwise.operators.list_lookup import lookup_arrays
from tillwise.operators.numbering import with_group_row_number

LINE_SORT_COLUMNS = ("pizza_id", "exclusions", "extras", "customer_id", "order_time")

# Maps each parsed id array column to its source text column.
ID_LIST_COLUMNS = {"excluded_ids": "exclusions", "extra_ids": "extras"}

# Separator and labels used in ticket text.
NAME_SEPARATOR = ", "
EXCLUDE_LABEL = " - Exclude "
EXTRA_LABEL = " - Extra "

# Fixed columns for the first two items of each list, for consumers that cannot read lists.
CHANGE_SLOTS = {
    "exc1": ("exclusions", 1),
    "exc2": ("exclusions", 2),
    "ext1": ("extras", 1),
    "ext2": ("extras", 2),
}


def build_pizza_catalogue(pizza_names: DataFrame) -> DataFrame:
    """Deduplicate pizzas by id, keeping the lexicographically smallest name."""
    return pizza_names.groupBy("pizza_id").agg(F.min("pizza_name").alias("pizza_name"))


def build_topping_catalogue(toppings: DataFrame) -> DataFrame:
    """Deduplicate toppings by id, keeping the lexicographically smallest name."""
    return toppings.groupBy("topping_id").agg(
        F.min("topping_name").alias("topping_name")
    )


def with_line_number(lines: DataFrame) -> DataFrame:
    """Add `rnum`, the row number within each order, to distinguish identical pizzas.

    Numbering depends only on column values, so it is deterministic across job runs.
    """
    numbered = with_group_row_number(
        lines, ["order_id"], nulls_last(*LINE_SORT_COLUMNS), "rnum"
    )
    return numbered.withColumn("rnum", F.col("rnum").cast("int"))


def with_change_slots(lines: DataFrame) -> DataFrame:
    """Add the `CHANGE_SLOTS` columns, each holding the raw text of one list item."""
    return lines.withColumns(
        {name: get_list_item(*slot) for name, slot in CHANGE_SLOTS.items()}
    )


def with_pizza_name(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Add `pizza_name`; null if the pizza has no name."""
    return lookup(lines, build_pizza_catalogue(pizza_names), "pizza_id", "left")


def with_id_lists(lines: DataFrame) -> DataFrame:
    """Add the `ID_LIST_COLUMNS` unless they are already present."""
    return with_missing_columns(
        lines, {name: id_list(source) for name, source in ID_LIST_COLUMNS.items()}
    )


def with_pizza_and_topping_names(
    lines: DataFrame, pizza_names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Add the pizza name, the `ID_LIST_COLUMNS` and their topping names in list order."""
    id_arrays = {
        "exclusion_name": F.col("excluded_ids"),
        "extras_name": F.col("extra_ids"),
    }
    parsed = with_id_lists(with_pizza_name(lines, pizza_names))
    enriched = lookup_arrays(parsed, build_topping_catalogue(toppings), id_arrays)
    return enriched.withColumns(
        {name: F.concat_ws(NAME_SEPARATOR, name) for name in id_arrays}
    )


def enrich_lines(
    lines: DataFrame, pizza_names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Add line numbers, then pizza and topping names. Names come last to avoid shuffling them."""
    return with_pizza_and_topping_names(with_line_number(lines), pizza_names, toppings)


def line_descriptions(enriched_lines: DataFrame) -> DataFrame:
    """Format the output of `with_pizza_and_topping_names` as ticket text.

    Example: 'Forge Feast - Exclude Basil - Extra Olives'.
    """

    def format_toppings(label: str, names_col: str) -> Column:
        return F.when(F.col(names_col) != "", F.concat(F.lit(label), names_col))

    description = F.concat_ws(
        "",
        "pizza_name",
        format_toppings(EXCLUDE_LABEL, "exclusion_name"),
        format_toppings(EXTRA_LABEL, "extras_name"),
    )
    return enriched_lines.select("order_id", description.alias("pizza_description"))


def explode_line_changes(numbered_lines: DataFrame) -> DataFrame:
    """Explode numbered lines into one row per excluded or extra topping, with its list position."""
    list_cols = [
        blank_to_null("exclusions").alias("exclusion"),
        blank_to_null("extras").alias("extra"),
    ]
    items = numbered_lines.unpivot(
        ["order_id", "rnum", "pizza_id"], list_cols, "kind", "text"
    ).select("*", F.posexplode(split_list_items("text")).alias("index", "item"))
    changes = items.select(
        "order_id",
        "rnum",
        "kind",
        (F.col("index") + 1).alias("slot"),
        "pizza_id",
        item_id("item").alias("topping_id"),
    )
    return drop_null_rows(prevent_filter_pushdown(changes, "topping_id"), "topping_id")
