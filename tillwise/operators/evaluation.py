"""Helpers that avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, but make later filters on `columns` use their computed values.

    Spark otherwise pushes a filter below the projection by inlining the column's expression once
    per condition. For a column parsed from text, that saves no I/O and triples the parsing.
    Filters cannot be pushed through a generator, so the columns pass through a single-row one.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def with_missing_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add the given columns, skipping any that an earlier stage has already stored in `df`."""
    return df.withColumns(
        {name: columns[name] for name in columns if name not in df.columns}
    )
