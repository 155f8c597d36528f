"""Transformations between friend lists and edge rows.

``friend_lists`` holds raw stored ``(user_id, friends)`` rows, where user and friend ids may be null
or duplicated. ``records`` holds ``(user_id, list_text)`` rows parsed from adjacency text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    collect_list,
    collect_set,
    count,
    explode_outer,
    expr,
    flatten,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
)

from kithstars.functions.lists import (
    PAIR_COLUMNS,
    canonical_pair,
    join_items,
    list_size,
    collect_ordered_list,
    split_items,
)
from kithstars.operators.packed_lists import PackedLists


def to_friend_lists(records: DataFrame) -> DataFrame:
    """Convert adjacency records to the stored ``(user_id, friends)`` schema."""
    return records.select("user_id", split_items("list_text").alias("friends"))


def format_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Format ``friends`` as a comma-separated string and add its item count as ``n_friends``."""
    return friend_lists.select(
        "user_id",
        join_items("friends").alias("friends"),
        list_size("friends").alias("n_friends"),
        *friend_lists.drop("user_id", "friends").columns,
    )


def get_list_owners(friend_lists: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return friend_lists.select("user_id").filter("user_id IS NOT NULL").distinct()


def explode_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Explode lists into ``(user_id, friend_id)`` rows. An empty list yields one null friend."""
    valid_lists = friend_lists.filter("user_id IS NOT NULL")
    return valid_lists.select("user_id", explode_outer("friends").alias("friend_id"))


def get_all_links(friend_lists: DataFrame) -> DataFrame:
    """Return all non-null ``(user_id, friend_id)`` links, including duplicates and self-loops."""
    return explode_friend_lists(friend_lists).filter("friend_id IS NOT NULL")


def distinct_links(friend_lists: DataFrame) -> DataFrame:
    """Return the deduplicated result of ``get_all_links``."""
    return get_all_links(friend_lists).distinct()


def positioned_entries(records: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, friend_id)`` rows with a ``position`` increasing in list order.

    Multiple lists for a user are concatenated in byte order of their text, and a duplicate id
    keeps its first position. An empty list yields a null friend. Positions come from a
    range-partitioned sort rather than a window, so one user's lines can span many tasks.
    """
    sorted_records = records.distinct().orderBy("user_id", "list_text")
    entries = explode_friend_lists(to_friend_lists(sorted_records)).withColumn(
        "position", monotonically_increasing_id()
    )
    return entries.groupBy("user_id", "friend_id").agg(
        F.min("position").alias("position")
    )


def build_ordered_lists(records: DataFrame) -> PackedLists:
    """Build one deduplicated list per user, in the order defined by ``positioned_entries``."""

    def to_arrays(short_records: DataFrame) -> DataFrame:
        ids = split_items(join_items(sort_array(collect_set("list_text"))))
        return short_records.groupBy("user_id").agg(
            array_distinct(ids).alias("friends")
        )

    n_ids = expr("octet_length(list_text) - octet_length(replace(list_text, ',')) + 1")
    lengths = records.groupBy("user_id").agg(F.sum(n_ids))
    return PackedLists(records, lengths, positioned_entries, to_arrays)


def build_sorted_lists(friend_lists: DataFrame) -> PackedLists:
    """Merge each user's rows into one list of distinct non-null ids, sorted ascending."""

    def to_arrays(short_lists: DataFrame) -> DataFrame:
        ids = array_distinct(array_compact(flatten(collect_list("friends"))))
        return short_lists.groupBy("user_id").agg(sort_array(ids).alias("friends"))

    non_empty_lists = friend_lists.filter("user_id IS NOT NULL AND size(friends) > 0")
    lengths = non_empty_lists.groupBy("user_id").agg(F.sum(size("friends")))
    return PackedLists(non_empty_lists, lengths, distinct_links, to_arrays)


def merge_friend_lists(records: DataFrame) -> DataFrame:
    """Return ``(user_id, friends, n_lines)``: ``build_ordered_lists`` with source line counts."""
    line_counts = records.groupBy("user_id").agg(count("*").alias("n_lines"))
    return build_ordered_lists(records).gathered().join(line_counts, "user_id")


def build_undirected_edges(entries: DataFrame) -> DataFrame:
    """Return one row per pair of different ids linked in at least one direction.

    The columns are ``user_a``, ``user_b``, ``a_lists_b``, ``b_lists_a`` and ``reciprocal``. The
    shuffle key is the pair, which avoids skew from high-degree users.
    """
    return (
        entries.filter("user_id != friend_id")
        .groupBy(*canonical_pair("user_id", "friend_id"))
        .agg(
            expr("bool_or(user_id < friend_id) AS a_lists_b"),
            expr("bool_or(user_id > friend_id) AS b_lists_a"),
        )
        .withColumn("reciprocal", expr("a_lists_b AND b_lists_a"))
    )


def find_reciprocal_pairs(entries: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b)`` for each pair of different users who list each other."""
    return build_undirected_edges(entries).filter("reciprocal").select(*PAIR_COLUMNS)


def symmetrize_lists(friend_lists: DataFrame) -> DataFrame:
    """Add missing reverse links and drop self-loops, returning ``(user_id, friends, n_added)``.

    Ids that appear only as friends also get a row. Lists are sorted ascending.
    """
    entries = explode_friend_lists(friend_lists).withColumn(
        "friend_id", nullif("friend_id", "user_id")
    )
    bidirectional = entries.selectExpr(
        "stack(2, user_id, friend_id, true, friend_id, user_id, false) AS (user_id, friend_id, own)"
    )
    return (
        bidirectional.filter("user_id IS NOT NULL")
        .groupBy("user_id", "friend_id")
        .agg(bool_or("own").alias("own"))
        .groupBy("user_id")
        .agg(
            collect_ordered_list("friend_id").alias("friends"),
            expr("count_if(NOT own) AS n_added"),
        )
    )
