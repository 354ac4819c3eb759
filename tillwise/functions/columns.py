"""Small helpers for writing column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark built-in functions accept."""
    return F.col(col) if isinstance(col, str) else col


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def array_literal(items: list, element_type: str) -> Column:
    """Build a constant array, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(items)), f"array<{element_type}>")


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort keys with nulls last; Spark sorts nulls first by default."""
    return [F.asc_nulls_last(name) for name in col_names]


def nulls_last_key(*col_names: str) -> Column:
    """Build a struct with the same ordering as `nulls_last(*col_names)`, for use in aggregates."""
    return F.struct(*(field for name in col_names for field in (F.isnull(name), name)))
