"""Sales cube of delivered pizzas by month, pizza and runner, with all subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.times import truncate_to_month
from tillwise.operators.joins import (
    lookup,
    force_sort_merge_join,
    union_by_name,
    drop_null_rows,
)
from tillwise.plans.delivery.pricing import DEFAULT_PRICES, PriceList
from tillwise.plans.delivery.runs import is_delivered
from tillwise.scratch import materialize

DIMENSIONS = {"month": "order_month", "pizza": "pizza_id", "runner": "runner_id"}
MEASURES = ("items", "orders", "customers", "revenue")
GRAND_TOTAL = "all"

_CELL_KEYS = ("order_month", "pizza_id")
_GROUPING_SETS = {
    "cell": _CELL_KEYS,
    "month": ("order_month",),
    "pizza": ("pizza_id",),
    "total": (),
}
_DISTINCT_COUNT_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def build_sales_cube(
    lines: DataFrame, runs: DataFrame, prices: PriceList = DEFAULT_PRICES
) -> DataFrame:
    """Aggregate pizzas, exact distinct orders and customers, and list-price revenue per grouping set.

    A line counts once per delivered run of its order. `grouped_by` names the row's dimensions, so
    that a null value is not mistaken for a subtotal. The grand total is returned even without sales.
    """
    month = truncate_to_month("order_time").alias("order_month")
    line_counts = lines.groupBy("order_id", "customer_id", month, "pizza_id").count()
    delivered = runs.filter(is_delivered()).groupBy("order_id", "runner_id")
    facts = lookup(
        line_counts,
        force_sort_merge_join(delivered.agg(F.count("*").alias("runs"))),
        "order_id",
    )
    facts = facts.withColumn("items", F.col("count") * F.col("runs")).drop(
        "count", "runs"
    )
    facts = materialize(facts, "delivered-cells")

    # Distinct counts over a plain cube would shuffle every fact row eight times per ID column.
    totals = []
    for group_keys in (["runner_id"], []):
        cells = materialize(_cells(facts, group_keys), "cube-cells")
        cells = cells.withColumn("revenue", F.col("items") * prices.list_price())
        totals += [
            _compute_subtotals(cells, group_keys, level) for level in _GROUPING_SETS
        ]
    measures = (zero_if_null(name).alias(name) for name in MEASURES)
    return union_by_name(*totals).select("grouped_by", *DIMENSIONS.values(), *measures)


def _cells(facts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate by `group_keys`, month and pizza, with additive counts for each grouping level."""
    keys = [*group_keys, *_CELL_KEYS]
    partials = union_by_name(
        facts.select(*keys, "items"),
        *(
            _flag_first_occurrences(facts, group_keys, name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return partials.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in partials.columns if c not in keys)
    )


def _flag_first_occurrences(
    facts: DataFrame, group_keys: Sequence[str], measure: str
) -> DataFrame:
    """Return each ID's cells per `group_keys`, with a 0/1 first-occurrence flag for each level.

    Within a subtotal, an ID is counted only in its first cell. Each ID is shuffled once with its
    set of cells, whose size is bounded by months times pizzas even for a shared account.
    """
    id_col = _DISTINCT_COUNT_COLUMNS[measure]
    # Wrap each key in a struct so that array_position can match nulls.
    cell = F.struct(*(F.struct(name).alias(name) for name in _CELL_KEYS))
    by_id = drop_null_rows(facts, id_col).groupBy(id_col, *group_keys)
    cell_sets = by_id.agg(F.sort_array(F.collect_set(cell)).alias("cells"))
    with_key_arrays = cell_sets.withColumns(
        {name: F.col("cells")[name] for name in _CELL_KEYS}
    )
    exploded = with_key_arrays.select(
        *group_keys, *_CELL_KEYS, F.posexplode("cells").alias("place", "cell")
    )

    def is_first_occurrence(name: str) -> Column:
        return F.array_position(name, F.col("cell")[name]) == F.col("place") + 1

    flags_by_level = {
        "cell": F.lit(True),
        "month": is_first_occurrence("order_month"),
        "pizza": is_first_occurrence("pizza_id"),
        "total": F.col("place") == 0,
    }
    return exploded.select(
        *group_keys,
        *(f"cell.{name}.{name}" for name in _CELL_KEYS),
        *(
            flag.cast("int").alias(f"{measure}_{level}")
            for level, flag in flags_by_level.items()
        ),
    )


def _compute_subtotals(
    cells: DataFrame, group_keys: Sequence[str], level: str
) -> DataFrame:
    keys = [*_GROUPING_SETS[level], *group_keys]
    counts = (F.col(f"{name}_{level}").alias(name) for name in _DISTINCT_COUNT_COLUMNS)
    subtotals = cells.select(*keys, "items", "revenue", *counts)
    if level != "cell":
        subtotals = subtotals.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
    labels = ",".join(label for label, column in DIMENSIONS.items() if column in keys)
    return subtotals.withColumn("grouped_by", F.lit(labels or GRAND_TOTAL))
