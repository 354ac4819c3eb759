"""Helpers for building small test tables and datasets."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.literals import create_literal_df
from tillwise.sources.schemas import SCHEMAS

date = datetime.date.fromisoformat
time = datetime.datetime.fromisoformat


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample dataset {scale_factor}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a declared table name or a DDL string."""
    return create_literal_df(
        spark, rows, SCHEMAS.get(schema) or StructType.fromDDL(schema)
    )


def write_parquet(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using a declared table's schema."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all declared tables and return the dataset path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return arrow_to_tuples(df.toArrow())


def collect_multiset(result: DataFrame | Sequence[tuple]) -> Counter:
    """Return rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(collect_rows(result) if isinstance(result, DataFrame) else result)
