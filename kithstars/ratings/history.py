"""Review version history with validity intervals (SCD Type 2).

The *timeline* has one row per stored version and per valid change event, keyed by ``review_id``
and ``entry``. Deletes are kept as tombstones, since a late event may fall just before one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.joins import semi_join
from kithstars.operators.ranking import number_rows, number_rows_per_group
from kithstars.operators.relational import union_all
from kithstars.ratings.events import (
    REVIEW_VALUE_COLUMNS,
    event_versions,
    initial_review_state,
)
from kithstars.sources.scratch import materialize

ENTRY_KEY = ["review_id", "entry"]
EVENT_ORDER = ["event_at", "event_id"]
FACT_COLUMNS = [*ENTRY_KEY, *REVIEW_VALUE_COLUMNS, "removed", *EVENT_ORDER]


def initial_timeline(reviews: DataFrame) -> DataFrame:
    """Build the timeline from stored reviews, before any events are applied."""
    return initial_review_state(reviews).selectExpr(
        "*",
        "'stored' AS entry",
        "1L AS version_no",
        "CAST(NULL AS TIMESTAMP) AS valid_to",
    )


def timeline_updates(timeline: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute the timeline rows of every review that has new events.

    For hot review ids, both version numbers and validity intervals are computed across many tasks.
    """
    incoming = event_versions(events).withColumn(
        "entry", col("event_id").cast("string")
    )
    # Only events can be redelivered or cause skew, so both checks skip the stored versions.
    applied = timeline.filter("entry != 'stored'")
    new_entries = materialize(
        incoming.select(*FACT_COLUMNS).distinct().join(applied, ENTRY_KEY, "left_anti")
    )
    hot_ids = hot_keys(union_all(applied, new_entries), "review_id")
    entries = semi_join(
        timeline.select(*FACT_COLUMNS), new_entries, "review_id", hot=hot_ids
    ).union(new_entries)
    # Sort deletes last so they leave no gaps in the version numbers.
    ranked = number_rows_per_group(
        entries, "review_id", ["removed", *EVENT_ORDER], hot=hot_ids
    )
    versioned = ranked.selectExpr(
        *FACT_COLUMNS, "IF(removed, NULL, place) AS version_no"
    )
    ordered = number_rows(versioned, ["review_id", *EVENT_ORDER])
    next_entries = ordered.selectExpr(
        "review_id", "place - 1 AS place", "event_at AS valid_to"
    )
    return ordered.join(next_entries, ["review_id", "place"], "left").drop("place")


def review_versions(timeline: DataFrame) -> DataFrame:
    """Return each version with ``valid_from`` and ``valid_to``. A null bound is open-ended."""
    return timeline.filter("NOT removed").selectExpr(
        "review_id",
        "version_no",
        *REVIEW_VALUE_COLUMNS,
        "event_at AS valid_from",
        "valid_to"
    )


def reviews_as_of(versions: DataFrame, timestamp: Column) -> DataFrame:
    """Return the ``review_versions`` rows valid at ``timestamp``, at most one per review."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    return versions.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > timestamp))
    )
