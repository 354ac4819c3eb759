"""Lookups on arrays of ids, with one output row per input row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal
from tillwise.operators.joins import lookup, drop_null_rows

# A lookup table within both limits is inlined into the plan as a map literal. Spark scans map
# literals linearly, so a join is faster beyond a few hundred entries.
INLINE_ENTRIES_SETTING = "spark.tillwise.inlineLookupEntries"
DEFAULT_INLINE_ENTRIES = 500
INLINE_CHARACTERS = 1_000_000


def lookup_arrays(
    df: DataFrame, lookup_df: DataFrame, id_arrays: Mapping[str, Column]
) -> DataFrame:
    """Add an array of names for each array in `id_arrays`, which is keyed by output column.

    `lookup_df` has two columns: a unique id and its name. Order and duplicates are preserved, and
    ids without a name are skipped. A small lookup table needs no shuffle. A larger one is joined
    to the distinct arrays, and the result is joined back to `df`.
    """
    entries = drop_null_rows(lookup_df.toDF("id", "name"), "id", "name")
    name_by_id = _build_literal_map(entries)
    df = df.withColumns(dict(id_arrays))
    if name_by_id is not None:
        return df.withColumns(
            {column: _map_ids(column, name_by_id) for column in id_arrays}
        )
    for column in id_arrays:
        df = _join_ids(df, column, entries)
    return df


def _build_literal_map(entries: DataFrame) -> Column | None:
    max_entries = int(
        entries.sparkSession.conf.get(
            INLINE_ENTRIES_SETTING, str(DEFAULT_INLINE_ENTRIES)
        )
    )
    name_by_id = dict(entries.take(max_entries + 1))
    if (
        len(name_by_id) > max_entries
        or sum(map(len, name_by_id.values())) > INLINE_CHARACTERS
    ):
        return None
    ids = array_literal(list(name_by_id), "bigint")
    names = array_literal(list(name_by_id.values()), "string")
    return F.map_from_arrays(ids, names)


def _map_ids(column: str, name_by_id: Column) -> Column:
    names = F.array_compact(
        F.transform(column, lambda x: F.try_element_at(name_by_id, x))
    )
    # Skip the transform for empty arrays: they are the common case, and lambdas are interpreted.
    return F.when(F.size(column) > 0, names).otherwise(F.array())


def _join_ids(df: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    exploded_df = (
        df.select(column)
        .distinct()
        .select(column, F.posexplode(column).alias("slot", "id"))
    )
    names = F.sort_array(F.collect_list(F.struct("slot", "name")))["name"]
    resolved_df = (
        lookup(exploded_df, entries, "id").groupBy(column).agg(names.alias("_names"))
    )
    joined_df = lookup(df, resolved_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("_names", F.array())).drop("_names")
