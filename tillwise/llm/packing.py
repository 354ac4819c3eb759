"""Pack a caller's columns into a struct to avoid column name collisions in joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName


def pack_rows(df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Pack all columns into a struct named `packed` and select it alongside `extra_cols`."""
    return df.select(F.struct("*").alias("packed"), *extra_cols)


def unpack_rows(
    df: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `packed` struct and append `extra_cols`, replacing columns of the same name."""
    extra_cols = extra_cols or {}
    field_names = [
        name
        for name in df.schema["packed"].dataType.names
        if name.lower() not in extra_cols
    ]
    # Compute these before unpacking, or a name inside a lambda could resolve to an unpacked column.
    extended_df = df.select(
        "packed", *(column.alias(name) for name, column in extra_cols.items())
    )
    return extended_df.select(
        *(F.col("packed")[name].alias(name) for name in field_names), *extra_cols
    )
