"""Apply late-arriving corrections to runs and the daily revenue derived from them.

Changes may arrive out of order, in arbitrary batches and more than once. A state table keeps the
latest change per order, including tombstones, so an older change never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import truncate_to_day
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.mutations import delete_where
from tillwise.operators.ranking import last_per_group
from tillwise.plans.delivery.pricing import (
    DEFAULT_PRICES,
    PriceList,
    compute_daily_revenue,
)
from tillwise.scratch import materialize
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import ORDER_LINES, RUN_CHANGES, RUNS, SCHEMAS

UPSERT = "upsert"
DELETE_OPERATION = "delete"

LATEST_RUN_CHANGES = "latest_run_changes"
REJECTED_CHANGES = "rejected_run_changes"
DAILY_REVENUE = "daily_revenue"
APPLIED_REVENUE_CHANGES = "changes_in_daily_revenue"


def _is_valid_change() -> Column:
    is_known_operation = F.col("change_kind").isin(UPSERT, DELETE_OPERATION)
    return F.isnotnull("order_id") & F.isnotnull("changed_at") & is_known_operation


def validate_changes(changes: DataFrame, output: Dataset) -> DataFrame:
    """Return the valid changes and quarantine each invalid change once."""
    rejected = delete_where(changes, _is_valid_change()).distinct()
    output.table(REJECTED_CHANGES).append_once(rejected, "change_id")
    return changes.filter(_is_valid_change())


def upsert_latest_changes(changes: DataFrame, output: Dataset) -> DataFrame:
    """Upsert valid changes into the state table and return the latest change per order."""
    state_table = output.table(LATEST_RUN_CHANGES)
    valid_changes = validate_changes(changes, output)
    if state_table.exists():
        valid_changes = valid_changes.unionByName(
            state_table.read(SCHEMAS[RUN_CHANGES])
        )
    return state_table.replace(
        last_per_group(valid_changes, ["order_id"], ["changed_at", "change_id"])
    )


def apply_changes_to_runs(runs: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Replace or delete all runs of each changed order according to its latest change."""
    unchanged_runs = lookup(
        runs, latest_changes.select("order_id"), "order_id", "left_anti"
    )
    return unchanged_runs.unionByName(
        latest_changes.filter(F.col("change_kind") == UPSERT).select(*runs.columns)
    )


def merge_changes(changes: DataFrame, output: Dataset) -> DataFrame:
    """Merge a batch of changes into the runs table and return the updated runs.

    The entire state table is applied, which also recovers any previously interrupted merge.
    """
    latest_changes = upsert_latest_changes(changes, output)
    return output.table(RUNS).replace(
        apply_changes_to_runs(output.read(RUNS), latest_changes)
    )


def ensure_daily_revenue(
    lines: DataFrame,
    runs: DataFrame,
    output: Dataset,
    prices: PriceList = DEFAULT_PRICES,
) -> None:
    """Build the full daily revenue table if it does not exist."""
    if not output.table(DAILY_REVENUE).exists():
        output.table(DAILY_REVENUE).replace(compute_daily_revenue(lines, runs, prices))


def refresh_stale_revenue(
    lines: DataFrame,
    runs: DataFrame,
    output: Dataset,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Recompute revenue for dates affected by pending changes and return the full table.

    `runs` may or may not be corrected already. Changes are marked as applied only after their
    revenue is written, so any later refresh completes an interrupted one.
    """
    latest_changes = output.table(LATEST_RUN_CHANGES).read(SCHEMAS[RUN_CHANGES])
    revenue_table = output.table(DAILY_REVENUE)
    applied_table = output.table(APPLIED_REVENUE_CHANGES)
    pending = latest_changes.select("change_id", "order_id")
    if applied_table.exists():
        applied_ids = applied_table.read(pending.schema).select("change_id")
        pending = materialize(
            lookup(pending, applied_ids, "change_id", "left_anti"), "pending-changes"
        )

    affected_lines = lines.filter(
        _build_order_date_filter(lookup(lines, pending, "order_id", "left_semi"))
    )
    affected_runs = lookup(
        runs, affected_lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    revenue = compute_daily_revenue(
        affected_lines, apply_changes_to_runs(affected_runs, latest_changes), prices
    )
    revenue_table.upsert(revenue, ["order_date"])
    applied_table.append(pending)
    return revenue_table.read(revenue.schema)


def union_runs_and_revenue(output: Dataset) -> DataFrame:
    """Union the runs and daily revenue tables, with `kind` as the discriminator column."""
    tables = {"run": RUNS, "day": DAILY_REVENUE}
    tagged_dfs = (
        output.read(tables[kind]).select(F.lit(kind).alias("kind"), "*")
        for kind in tables
    )
    return union_by_name(*tagged_dfs)


def _build_order_date_filter(lines: DataFrame) -> Column:
    """Build an `order_time` filter for the dates in `lines`, with bounds for predicate pushdown.

    At most one value per calendar date is collected to the driver, regardless of table size.
    """
    epoch_day = F.unix_date(truncate_to_day("order_time"))
    days = {value for (value,) in lines.select(epoch_day).distinct().collect()}
    matches_null = F.isnull("order_time") & F.lit(None in days)
    sorted_days = sorted(days - {None})
    if not sorted_days:
        return matches_null
    bounds = F.lit(sorted_days[0]), F.lit(sorted_days[-1] + 1)
    start, end = (
        F.date_from_unix_date(bound).cast("timestamp_ntz") for bound in bounds
    )
    in_range = (F.col("order_time") >= start) & (F.col("order_time") < end)
    return (in_range | matches_null) & (epoch_day.isin(sorted_days) | matches_null)


def merge_runner_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert or delete each order's run according to its latest change."""
    source = Dataset(spark, data_dir)
    output = Dataset.for_output(spark, output_dir)
    (changes,) = source.read_checked(RUN_CHANGES)
    output.working_copy(source, RUNS)
    return merge_changes(changes, output)


def refresh_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: PriceList = DEFAULT_PRICES,
) -> DataFrame:
    """Incrementally refresh the daily revenue table, building it in full on the first run."""
    lines, runs, changes = Dataset(spark, data_dir).read_checked(
        ORDER_LINES, RUNS, RUN_CHANGES
    )
    output = Dataset.for_output(spark, output_dir)
    ensure_daily_revenue(lines, runs, output, prices)
    upsert_latest_changes(changes, output)
    return refresh_stale_revenue(lines, runs, output, prices)
