"""Profiling of missing-value representations in free-text columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.parsing import NULL_TEXT
from tillwise.operators.joins import union_by_name
from tillwise.sources.schemas import ORDER_LINES, RUNS

FREE_TEXT_COLUMNS = {
    ORDER_LINES: ("exclusions", "extras"),
    RUNS: ("pickup_time", "distance", "duration", "cancellation"),
}

# Matches '' or 'null', ignoring leading and trailing spaces and ASCII case.
_NULL_LIKE_PATTERN = rf"(?i)\A *+(?:{NULL_TEXT})? *\z"
_VALUE_CATEGORIES = ("null", "empty", "null_text", "near_miss", "other")


def profile_missing_values(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Return one row per column, counting each missing-value representation and other values."""
    return union_by_name(
        *(
            _profile_column(tables[table], name).select(
                F.lit(f"{table}.{name}").alias("subject"), "*"
            )
            for table, column_names in columns.items()
            for name in column_names
        )
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value = F.col(column)
    category = (
        F.when(value.isNull(), "null")
        .when(value == "", "empty")
        .when(value == NULL_TEXT, "null_text")
        .when(value.rlike(_NULL_LIKE_PATTERN), "near_miss")
        .otherwise("other")
    )

    def count_category_rows(name: str) -> Column:
        return zero_if_null(F.sum(F.when(F.col("spelling") == name, F.col("count"))))

    return (
        df.groupBy(column)
        .count()
        .withColumn("spelling", category)
        .agg(
            *(
                count_category_rows(name).alias(f"{name}_rows")
                for name in _VALUE_CATEGORIES
            ),
            F.count_if(F.col("spelling") == "other").alias("distinct_other"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
