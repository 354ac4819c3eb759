"""Table maintenance: row deletes, column updates and type changes.

Each change is a separate atomic write, so an interruption never leaves a partially written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.id_lists import item_id
from tillwise.functions.parsing import (
    NULL_TEXT,
    blank_to_null,
    parse_km,
    parse_minutes,
    parse_timestamp,
)
from tillwise.plans.delivery.runners import is_valid_rating
from tillwise.plans.delivery.tickets import CHANGE_SLOTS, with_change_slots
from tillwise.plans.restaurant.membership import get_enrolment_date_ranges
from tillwise.sources.dataset import Dataset, read_table
from tillwise.sources.schemas import ORDER_LINES, MEMBERS, RATINGS, RUNS
from tillwise.sources.stored_table import StoredTable

LINE_SLOTS = "line_slots"
TYPED_RUNS = "typed_runs"
UNKNOWN_REASON = "Reason not given"


def _get_working_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> StoredTable:
    return Dataset.for_output(spark, output_dir).working_copy(
        Dataset(spark, data_dir), name
    )


def delete_cancelled_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete runs whose `pickup_time` is the string 'null'. Rows with a SQL NULL are kept."""
    runs_table = _get_working_table(spark, data_dir, output_dir, RUNS)
    return runs_table.delete_where(F.col("pickup_time") == NULL_TEXT)


def delete_invalid_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete out-of-range ratings. Null ratings are kept."""
    return _get_working_table(spark, data_dir, output_dir, RATINGS).delete_where(
        ~is_valid_rating()
    )


def keep_first_enrolments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the members table, keeping the earliest non-null join date per customer."""
    members_table = _get_working_table(spark, data_dir, output_dir, MEMBERS)
    return members_table.replace(
        get_enrolment_date_ranges(members_table.read()).drop("last_join_date")
    )


def normalise_cancelled_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert 'null' strings in the runs table to nulls and fill missing cancellation reasons."""
    null_updates = {
        name: F.nullif(F.col(name), F.lit(NULL_TEXT))
        for name in ("pickup_time", "distance", "duration")
    }
    default_reason = F.when(F.col("pickup_time") == NULL_TEXT, UNKNOWN_REASON)
    reason = F.coalesce(blank_to_null("cancellation"), default_reason)
    return _get_working_table(spark, data_dir, output_dir, RUNS).update(
        {**null_updates, "cancellation": reason}
    )


def retype_run_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the runs, then parse the pickup, distance and duration strings into typed columns."""
    table = Dataset.for_output(spark, output_dir).table(TYPED_RUNS)
    table.replace(read_table(spark, data_dir, RUNS))
    return table.retype(
        {"pickup_time": "timestamp_ntz", "distance": "double", "duration": "bigint"},
        using={
            "pickup_time": parse_timestamp("pickup_time"),
            "distance": parse_km("distance"),
            "duration": parse_minutes("duration"),
        },
    )


def update_and_retype_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order lines with one column per list slot, then clean and cast the slots to bigint."""
    table = Dataset.for_output(spark, output_dir).table(LINE_SLOTS)
    table.replace(with_change_slots(read_table(spark, data_dir, ORDER_LINES)))
    table.update({name: item_id(name) for name in CHANGE_SLOTS})
    return table.retype(dict.fromkeys(CHANGE_SLOTS, "bigint"))
