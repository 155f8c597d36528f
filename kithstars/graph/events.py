"""Friend-list change events, which are directed and may be late, out of order or duplicated.

The *link state* has one row per ``(user_id, friend_id)`` ever stored or changed, with its current
``listed`` flag and the event that set it. A user without links has a row with a null ``friend_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.graph.lists import explode_friend_lists
from kithstars.operators.joins import semi_join, tiled_join
from kithstars.operators.packed_lists import gather_lists
from kithstars.operators.relational import get_newer_events, union_all
from kithstars.sources.scratch import materialize

LINK_COLUMNS = ["user_id", "friend_id"]


def build_initial_link_state(friend_lists: DataFrame) -> DataFrame:
    """Build the link state from stored friend lists, before any events are applied."""
    entries = explode_friend_lists(friend_lists).distinct()
    return entries.selectExpr(
        "*",
        "friend_id IS NOT NULL AS listed",
        "CAST(NULL AS TIMESTAMP) AS event_at",
        "CAST(NULL AS BIGINT) AS event_id",
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Convert ``add`` and ``remove`` events with non-null keys and times to link state rows."""
    complete_events = events.dropna(subset=[*LINK_COLUMNS, "event_at"])
    return complete_events.filter("event_kind IN ('add', 'remove')").selectExpr(
        *LINK_COLUMNS, "event_kind = 'add' AS listed", "event_at", "event_id"
    )


def compute_link_updates(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the state rows to upsert for ``events``, with each link's ``previous_listed``."""
    return get_newer_events(
        filter_valid_events(events), state, LINK_COLUMNS, ["listed"]
    )


def get_current_links(state: DataFrame) -> DataFrame:
    """Return the currently listed ``(user_id, friend_id)`` links."""
    return state.filter("listed").select(*LINK_COLUMNS)


def get_current_lists(state: DataFrame) -> DataFrame:
    """Return ``(user_id, friends)`` for every user in the state, including those with no links."""
    # Collapse removed links into one null row per user before collecting the lists.
    placeholders = state.filter("NOT listed").select("user_id").distinct()
    return gather_lists(union_all(get_current_links(state), placeholders))


def compute_mutual_count_deltas(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``(user_a, user_b, change)``: non-zero deltas in the number of lists containing both.

    Only added or removed links are paired, and only with other entries in the same list.
    """
    transitions = updates.selectExpr(
        *LINK_COLUMNS, "previous_listed IS TRUE AS was", "listed AS now"
    )
    changed = transitions.filter("was != now")
    unchanged = semi_join(get_current_links(state), changed, "user_id").join(
        changed, LINK_COLUMNS, "left_anti"
    )
    entries = materialize(
        union_all(changed, unchanged.selectExpr("*", "true AS was", "true AS now"))
    )
    pairs = tiled_join(
        changed, entries.toDF("user_id", "other", "other_was", "other_now"), "user_id"
    )
    return (
        # Two changed links in the same list match in both orders, so count the pair only once.
        pairs.filter("other_was = other_now OR friend_id < other")
        .groupBy(*canonical_pair("friend_id", "other"))
        .agg(
            expr("count_if(now AND other_now) - count_if(was AND other_was) AS change")
        )
        .filter("change != 0")
    )


def compute_pair_status(events: DataFrame) -> DataFrame:
    """Compute whether each pair is a ``confirmed`` friendship, from batch or streaming events.

    Uses the latest event in each direction. As a max aggregation, this is unaffected by arrival
    order or redelivery, and streaming state holds two events per pair. ``confirmed_at`` is the
    timestamp of the later one.
    """
    event_struct = "struct(event_at, event_id, listed)"
    latest_events = (
        filter_valid_events(events)
        .filter("user_id != friend_id")
        .groupBy(*canonical_pair(*LINK_COLUMNS))
        .agg(
            expr(f"max(IF(user_id < friend_id, {event_struct}, NULL)) AS of_a"),
            expr(f"max(IF(user_id > friend_id, {event_struct}, NULL)) AS of_b"),
        )
    )
    return latest_events.selectExpr(
        *PAIR_COLUMNS,
        "(of_a.listed AND of_b.listed) IS TRUE AS confirmed",
        "greatest(of_a.event_at, of_b.event_at) AS confirmed_at",
    )
