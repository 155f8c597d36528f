"""Column expressions for lists and pairs of ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)

ITEM_SEPARATOR = ","

# The columns of an unordered pair of users, with the smaller id first.
PAIR_COLUMNS = ["user_a", "user_b"]


def canonical_pair(left: Column | str, right: Column | str) -> list[Column]:
    """Return two non-null ids as ``user_a`` and ``user_b``, in byte order ('10' before '9')."""
    return [least(left, right).alias("user_a"), greatest(left, right).alias("user_b")]


def explode_both_directions(left: str, right: str) -> Column:
    """Explode a pair of columns into two rows: the original and one with the values swapped."""
    swapped = struct(col(right).alias(left), col(left).alias(right))
    return inline(array(struct(left, right), swapped))


def split_items(text: Column | str) -> Column:
    """Split a comma-separated list into its non-empty ids, without trimming them."""
    return array_remove(split(text, ITEM_SEPARATOR), "")


def join_items(items: Column | str) -> Column:
    """Join the non-null ids with commas. Return '' for an empty or null list."""
    return concat_ws(ITEM_SEPARATOR, items)


def list_size(items: Column | str) -> Column:
    """Return the length of a list, or 0 if it is null."""
    return coalesce(array_size(items), lit(0)).cast("long")


def intersect_items(left: Column | str, right: Column | str) -> Column:
    """Intersect two lists, preserving the order of the longer one (``left`` on a tie)."""
    return when(size(left) >= size(right), array_intersect(left, right)).otherwise(
        array_intersect(right, left)
    )


def collect_ordered_list(item_col: str, order_col: str | None = None) -> Column:
    """Collect a group's non-null items, sorted ascending by ``order_col`` or, by default, by value.

    The whole list must fit in one row. Use this only as the final step when the output format
    requires a list, and only on deduplicated rows.
    """
    if order_col is None:
        return sort_array(collect_list(item_col))
    keyed_item = when(isnotnull(item_col), struct(order_col, item_col))
    return sort_array(collect_list(keyed_item))[item_col]
