"""SCD Type 2 history of each order's runs, with a validity interval for each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs.corrections import DELETE_OPERATION, UPSERT, validate_changes
from tillwise.operators.joins import lookup, union_by_name
from tillwise.operators.numbering import with_group_row_number
from tillwise.scratch import materialize
from tillwise.sources.dataset import Dataset
from tillwise.sources.schemas import RUN_CHANGES, RUNS, SCHEMAS

RUN_HISTORY = "run_history"
ORIGINAL = "original"


def build_initial_history(runs: DataFrame) -> DataFrame:
    """Build the initial history, with each run as version 0 and an unbounded validity interval."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return runs.withColumns(
        {
            "version": F.lit(0).cast("bigint"),
            "kind": F.lit(ORIGINAL),
            "change_id": F.lit(None).cast("bigint"),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "is_current": F.lit(True),
        }
    )


def extend_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate validated changes and merge them into the history in timestamp order.

    Only changed orders have their versions renumbered. A delete is recorded as a tombstone
    version with null attributes, and is never current.
    """
    changed_orders = materialize(
        changes.select("order_id").distinct(), "changed-orders"
    )
    affected_history = materialize(
        lookup(history, changed_orders, "order_id", "left_semi"), "changed-history"
    )
    is_upsert = F.col("change_kind") == UPSERT
    incoming = changes.select(
        "order_id",
        *(
            F.when(is_upsert, F.col(name)).alias(name)
            for name in SCHEMAS[RUNS].names[1:]
        ),
        F.col("change_kind").alias("kind"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
    )
    existing = affected_history.filter(F.col("kind") != ORIGINAL).select(
        *incoming.columns
    )
    sort_order = [F.asc("valid_from"), F.asc("change_id")]
    versioned_changes = with_group_row_number(
        union_by_name(existing, incoming).distinct(),
        ["order_id"],
        sort_order,
        "version",
    )
    versioned_changes = materialize(versioned_changes, "versions")

    versions = union_by_name(
        affected_history.filter(F.col("kind") == ORIGINAL).drop("valid_to"),
        versioned_changes,
    )
    end_times = versioned_changes.select("order_id", F.col("version") - 1, "valid_from")
    join_keys = ["order_id", "version"]
    updated_history = lookup(
        versions, end_times.toDF(*join_keys, "valid_to"), join_keys, "left"
    )
    is_current = F.isnull("valid_to") & (F.col("kind") != DELETE_OPERATION)
    unchanged_history = lookup(history, changed_orders, "order_id", "left_anti")
    return union_by_name(
        unchanged_history, updated_history.withColumn("is_current", is_current)
    )


def run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge changes into the run history table, seeding it from the source runs if missing."""
    runs, changes = Dataset(spark, data_dir).read_checked(RUNS, RUN_CHANGES)
    output = Dataset.for_output(spark, output_dir)
    table = output.table(RUN_HISTORY)
    initial_history = build_initial_history(runs)
    history = table.read(initial_history.schema) if table.exists() else initial_history
    return table.replace(extend_history(history, validate_changes(changes, output)))
