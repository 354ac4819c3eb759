"""Equi-joins that tolerate hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.skew import estimate_salt_buckets, estimate_partition_count


def _as_derived_column(name: str) -> Column:
    return F.greatest(name, name)


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    For inner and left joins, this is equivalent to `fact_df.join(lookup_df, on, how)` with the
    fact columns first. Null keys match each other only if `match_nulls` is set.

    No broadcast hint is applied: Spark broadcasts `lookup_df` if it is small enough. Otherwise
    adaptive query execution (AQE) splits skewed partitions, but only if both inputs come directly
    from a shuffle and nothing downstream depends on the join's partitioning. A plain join next
    to an aggregation on the same key meets neither condition. Joining on a derived copy of the
    key always meets both.

    If `lookup_df` is small but built from joins or large inputs, `materialize` it first.
    Otherwise Spark only learns its size after shuffling `fact_df`.

    `tasks` fixes the partition count, which disables skew splitting; see `partitioned_lookup`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if match_nulls:
        conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    else:
        conditions = [
            _as_derived_column(key) == _as_derived_column(alias)
            for key, alias in key_aliases.items()
        ]
        lookup_df = drop_null_rows(lookup_df, *keys)
        if how in ("inner", "left_semi"):
            fact_df = drop_null_rows(fact_df, *keys)
    if tasks:
        fact_df, lookup_df = (
            df.repartition(tasks, *map(_as_derived_column, keys))
            for df in (fact_df, lookup_df)
        )
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), conditions, how
    ).drop(*key_aliases.values())


def partitioned_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Run a salted `lookup` against a large table, bounding the fact rows sorted per task.

    AQE sizes and splits partitions by compressed bytes, which can leave millions of narrow rows
    in one. This sizes them by row count instead. Fact rows with a hot key are salted by a hash of
    all their columns, and the key's rows in `lookup_df` are replicated to each salt bucket.
    If `fact_df` is expensive to compute, pass its source table as `sized_by` to count instead.
    """
    sizing_df = fact_df if sized_by is None else sized_by
    num_partitions = estimate_partition_count(sizing_df)
    salt_buckets = estimate_salt_buckets(sizing_df, keys, num_partitions)
    # Salting needs matching key types, so that both sides hash a key to the same bucket count.
    if len({tuple(df.select(*keys).dtypes) for df in (fact_df, lookup_df)}) > 1:
        salt_buckets = F.lit(1)
    fact_df = fact_df.withColumn(
        "_share", F.pmod(F.xxhash64(F.struct("*")), salt_buckets)
    )
    lookup_df = lookup_df.withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("bigint"), salt_buckets - 1))
    )
    return lookup(
        fact_df, lookup_df, [*keys, "_share"], how, tasks=num_partitions
    ).drop("_share")


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join on `df` should be a sort-merge join, which can spill to disk.

    Spark estimates a table's size from its compressed files and ignores rows added by `explode`.
    A few megabytes of narrow rows can therefore qualify for broadcast, then take a hundred times
    as much memory as a hash table on the driver and on every executor.
    """
    return df.hint("merge")


def lookup_columns(
    fact_df: DataFrame, lookup_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Resolve several id columns against one (unique id, value) table; unmatched ids give null.

    `column_mapping` maps each id column to the name of its output column.
    """
    for id_column, value_column in column_mapping.items():
        fact_df = lookup(
            fact_df, lookup_df.toDF(id_column, value_column), id_column, "left"
        )
    return fact_df


def flag_matches(
    fact_df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the keys exist in `other_df`, without duplicating or dropping rows."""
    flagged_keys = other_df.select(*keys, F.lit(True).alias(flag_col)).distinct()
    return lookup(fact_df, flagged_keys, keys, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, dropping rows with null keys.

    Unlike a window partitioned by the keys, this does not force a whole group into one task.
    """
    return lookup(df, df.groupBy(*keys).agg(*aggregates), keys)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to Parquet."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Combine the columns of summaries with one row per key, keeping all keys including null.

    This is a null-safe full outer join of any number of inputs in one shuffle. Non-key column
    names must be unique across summaries. With no keys, it merges one-row DataFrames into one row.
    """
    combined_df = union_by_name(*summaries)
    aggregates = [
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*aggregates)
