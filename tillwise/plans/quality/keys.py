"""Audit of the unique and foreign key constraints that joins assume but nothing enforces."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.operators.joins import union_by_name
from tillwise.sources import schemas


@dataclass(frozen=True)
class KeyCheck:
    """A uniqueness check on a column, or a foreign key check against `parent` if it is set."""

    table: str
    column: str
    parent: str | None = None

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.parent) if self.parent else (self.table,)


KEY_CHECKS = (
    KeyCheck(schemas.MENU, "product_id"),
    KeyCheck(schemas.MEMBERS, "customer_id"),
    KeyCheck(schemas.RUNNERS, "runner_id"),
    KeyCheck(schemas.RUNS, "order_id"),
    KeyCheck(schemas.PIZZA_NAMES, "pizza_id"),
    KeyCheck(schemas.RECIPES, "pizza_id"),
    KeyCheck(schemas.TOPPINGS, "topping_id"),
    KeyCheck(schemas.SALES, "product_id", parent=schemas.MENU),
    KeyCheck(schemas.ORDER_LINES, "pizza_id", parent=schemas.PIZZA_NAMES),
    KeyCheck(schemas.ORDER_LINES, "order_id", parent=schemas.RUNS),
    KeyCheck(schemas.RUNS, "order_id", parent=schemas.ORDER_LINES),
    KeyCheck(schemas.RUNS, "runner_id", parent=schemas.RUNNERS),
    KeyCheck(schemas.RATINGS, "order_id", parent=schemas.RUNS),
)


def audit_keys(
    tables: Mapping[str, DataFrame], checks: Sequence[KeyCheck] = KEY_CHECKS
) -> DataFrame:
    """Return one row per check with its total, null-key and violating row counts.

    Checks on the same column name share a single aggregation, and no joins are needed.
    """
    by_column = defaultdict(list)
    for check in checks:
        by_column[check.column].append(check)
    return union_by_name(
        *(_audit_column(tables, column, group) for column, group in by_column.items())
    )


def _audit_column(
    tables: Mapping[str, DataFrame], column: str, checks: Sequence[KeyCheck]
) -> DataFrame:
    table_names = sorted({name for check in checks for name in check.tables})
    key_dfs = (
        tables[name].select(F.col(column).alias("value"), F.lit(1).alias(name))
        for name in table_names
    )
    key_counts = (
        union_by_name(*key_dfs)
        .groupBy("value")
        .agg(*(F.count(n).alias(n) for n in table_names))
    )
    results = key_counts.agg(
        F.array(*map(_build_check_result, checks)).alias("findings")
    )
    return results.select(F.inline("findings"))


def _build_check_result(check: KeyCheck) -> Column:
    row_count = F.col(check.table)
    fails_check = (
        (row_count > 0) & (F.col(check.parent) == 0) if check.parent else row_count > 1
    )
    is_violation = F.isnotnull("value") & fails_check
    return F.struct(
        F.lit("reference" if check.parent else "unique").alias("kind"),
        F.lit(f"{check.table}.{check.column}").alias("subject"),
        zero_if_null(F.sum(row_count)).alias("total_rows"),
        zero_if_null(F.sum(F.when(F.isnull("value"), row_count))).alias("null_rows"),
        zero_if_null(F.sum(F.when(is_violation, row_count))).alias("bad_rows"),
        F.count_if(is_violation).alias("bad_values"),
    )
