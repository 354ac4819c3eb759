"""Column expressions for comma-separated lists of topping ids, such as '7, 31'.

Each item's id is parsed from its digits, so ' 7' and '#7' both parse to 7. An item is invalid if
it contains a dot, has no digits or overflows a bigint. Lists may have any length.

Higher-order functions are avoided because they disable whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column
from tillwise.functions.parsing import is_blank

SEPARATOR = ","

# Fast path: nearly all lists are short comma-separated integers and need no cleaning.
_WELL_FORMED_LIST_PATTERN = r"\A[0-9]{1,18}(?:, ?[0-9]{1,18})*+\z"
_NOISE_PATTERN = "[^0-9.,]+"
_NUMERIC_ITEM_PATTERN = "(?<![^,])[0-9]+(?![^,])"


def split_list_items(text: ColumnOrName) -> Column:
    """Split a list into raw, untrimmed items. '' yields one item, and null yields null."""
    return F.split(text, SEPARATOR)


def get_list_item(text: ColumnOrName, position: Column | int) -> Column:
    """Return the raw item at a 1-based position, or '' past the end of the list.

    Equivalent to `split_part`, which is slower because it compiles a regex for every row.
    """
    return F.when(
        F.isnotnull(text),
        F.coalesce(F.get(split_list_items(text), position - 1), F.lit("")),
    )


def join_ids(ids: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Join an array of ids into a delimited string, skipping nulls."""
    return F.concat_ws(separator, as_column(ids).cast("array<string>"))


def _normalise_id_list(text: ColumnOrName) -> Column:
    """Return the list string with only its valid ids, or '' if there are none."""
    text = as_column(text)
    items = F.regexp_extract_all(
        F.regexp_replace(text, _NOISE_PATTERN, ""), F.lit(_NUMERIC_ITEM_PATTERN), 0
    )
    cleaned = join_ids(items.try_cast("array<bigint>"))
    return (
        F.when(is_blank(text), "")
        .when(text.rlike(_WELL_FORMED_LIST_PATTERN), text)
        .otherwise(cleaned)
    )


def id_list(text: ColumnOrName) -> Column:
    """Parse a list into a non-null array of non-null ids, preserving order and duplicates."""
    return F.array_remove(split_list_items(_normalise_id_list(text)), "").cast(
        "array<bigint>"
    )


def has_id(text: ColumnOrName) -> Column:
    """Return whether a list contains at least one valid id. The result is never null."""
    return _normalise_id_list(text) != ""


def item_id(item: ColumnOrName) -> Column:
    """Parse the id from one raw item, returning null if it is invalid."""
    return F.nullif(_normalise_id_list(item), F.lit("")).try_cast("bigint")
