"""Entry points that run the data quality checks on the dataset in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.quality.keys import KEY_CHECKS, audit_keys
from tillwise.plans.quality.missing import FREE_TEXT_COLUMNS, profile_missing_values
from tillwise.sources.dataset import read_table


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dataset for duplicate keys and orphaned foreign keys."""
    table_names = {name for check in KEY_CHECKS for name in check.tables}
    return audit_keys({name: read_table(spark, data_dir, name) for name in table_names})


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each free-text column, by representation."""
    tables = {name: read_table(spark, data_dir, name) for name in FREE_TEXT_COLUMNS}
    return profile_missing_values(tables)
