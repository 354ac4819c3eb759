"""SQL-style UPDATE, DELETE, ALTER COLUMN and MERGE as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup


def _require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"No such columns: {', '.join(missing)}")


def update_columns(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Update columns, evaluating each assignment against the original row and preserving types."""
    _require_columns(df, assignments)
    return df.withColumns(
        {
            name: value.cast(df.schema[name].dataType)
            for name, value in assignments.items()
        }
    )


def retype_columns(
    df: DataFrame, types: Mapping[str, str], using: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cast columns to new types, taking values from the expressions in `using` where given."""
    _require_columns(df, types)
    using = using or {}
    return df.withColumns(
        {
            name: using.get(name, F.col(name)).cast(data_type)
            for name, data_type in types.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where `condition` is true. Rows where it is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df`, replacing all target rows with the same keys. Matching is null-safe."""
    unmatched_df = lookup(
        target_df, updates_df.select(*keys), keys, "left_anti", match_nulls=True
    )
    return unmatched_df.unionByName(updates_df)
