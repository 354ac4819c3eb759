"""Parsing and validation of raw feed rows, each with a `target` table and string `fields`.

String columns pass through unchanged, including '' and 'null'. Other fields must match the exact
format of their type after surrounding spaces are trimmed. Null is valid for every column.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import parse_date, parse_integer, parse_timestamp
from tillwise.sources.schemas import SCHEMAS

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

_PARSERS = {
    "bigint": parse_integer,
    "int": partial(parse_integer, data_type="int"),
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}


def parse_fields(table: str) -> dict[str, Column]:
    """Return expressions that parse each table column from `fields`; invalid values become null."""
    columns = {}
    for index, field in enumerate(SCHEMAS[table]):
        raw_value = F.get("fields", index)
        data_type = field.dataType.simpleString()
        columns[field.name] = (
            raw_value
            if data_type == "string"
            else _PARSERS[data_type](F.trim(raw_value))
        )
    return columns


def validate_rows(raw_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the feed rows targeting `tables`, with a validation `status` and parsed values.

    A valid row holds its values in a struct column named after its target table. That column is
    null in all other rows.
    """
    struct_columns, status_exprs = {}, []
    for table in tables:
        columns = [column.alias(name) for name, column in parse_fields(table).items()]
        has_valid_shape = (F.col("target") == table) & (
            F.array_size("fields") == len(columns)
        )
        struct_columns[table] = F.when(has_valid_shape, F.struct(*columns))
        status_exprs.append(
            F.when(has_valid_shape & _all_fields_parsed(table), LOADED).when(
                has_valid_shape, BAD_VALUE
            )
        )
    return (
        raw_df.filter(F.col("target").isin(*tables))
        .withColumns(struct_columns)
        .withColumn("status", F.coalesce(*status_exprs, F.lit(BAD_SHAPE)))
        .withColumns(
            {table: F.when(F.col("status") == LOADED, F.col(table)) for table in tables}
        )
    )


def _all_fields_parsed(table: str) -> Column:
    checks = (
        F.isnull(F.get("fields", index)) | F.isnotnull(f"{table}.{name}")
        for index, name in enumerate(SCHEMAS[table].names)
    )
    return reduce(operator.and_, checks)


def get_valid_rows(
    validated_df: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    """Return the table's valid rows from `validate_rows`, in its schema plus `extra_columns`."""
    is_valid = (F.col("target") == table) & (F.col("status") == LOADED)
    return validated_df.filter(is_valid).select(f"{table}.*", *extra_columns)


def get_rejected_rows(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows rejected by `validate_rows` in raw form, with the reason in `status`."""
    columns = ["row_id", "batch_no", "target", "fields", "status", *extra_columns]
    return validated_df.filter(F.col("status") != LOADED).select(*columns)
