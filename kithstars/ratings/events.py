"""Review change events (post, edit, delete), which may be late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
)

from kithstars.functions.numbers import finite_or_null, is_finite
from kithstars.operators.relational import get_newer_events, deduplicate_by_key

REVIEW_VALUE_COLUMNS = ["user_id", "business_id", "stars"]
RATING_COLUMNS = ["business_id", "stars"]

SECONDS_PER_DAY = 86_400
LATE_AFTER_MICROS = SECONDS_PER_DAY * 1_000_000


def initial_review_state(reviews: DataFrame) -> DataFrame:
    """Build the initial state from the maximum row per review id, with null event columns."""
    reviews_with_id = reviews.filter("review_id IS NOT NULL").select(
        "review_id", *REVIEW_VALUE_COLUMNS
    )
    cleaned = reviews_with_id.withColumn("stars", finite_or_null(col("stars")))
    return deduplicate_by_key(cleaned, ["review_id"]).selectExpr(
        "*",
        "false AS removed",
        "CAST(NULL AS TIMESTAMP) AS event_at",
        "CAST(NULL AS BIGINT) AS event_id",
    )


def event_versions(events: DataFrame) -> DataFrame:
    """Return change events that have a review id and timestamp, flagging deletes as ``removed``."""
    change_events = events.filter("event_kind IN ('post', 'edit', 'delete')")
    return change_events.dropna(subset=["review_id", "event_at"]).withColumns(
        {
            "stars": finite_or_null(col("stars")),
            "removed": col("event_kind") == "delete",
        }
    )


def review_updates(state: DataFrame, events: DataFrame) -> DataFrame:
    """Return the state rows to upsert for ``events``, along with their ``previous_*`` values.

    A deleted review is kept as a ``removed`` tombstone, so a late, older edit cannot restore it.
    """
    versions = event_versions(events)
    return get_newer_events(
        versions.select(*state.columns),
        state,
        ["review_id"],
        [*RATING_COLUMNS, "removed"],
    )


def rating_changes(updates: DataFrame) -> DataFrame:
    """Return the net rating count deltas from ``review_updates`` as ``(business_id, stars, n)``."""
    deltas = updates.selectExpr("""stack(2,
        business_id, stars, removed, 1L, previous_business_id, previous_stars, previous_removed, -1L
    ) AS (business_id, stars, removed, n)""")
    return (
        deltas.filter("NOT removed")
        .dropna()
        .groupBy(*RATING_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )


def current_reviews(state: DataFrame) -> DataFrame:
    """Return non-deleted reviews with the id of the last event applied to each."""
    active_reviews = state.filter("NOT removed")
    return active_reviews.selectExpr(
        "review_id", *REVIEW_VALUE_COLUMNS, "event_id AS last_event_id"
    )


def get_new_reviews(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the maximum incoming row for each non-empty review id not in ``existing``."""
    deduplicated = deduplicate_by_key(incoming.filter("review_id != ''"), ["review_id"])
    return deduplicated.join(
        existing.select("review_id").distinct(), "review_id", "left_anti"
    )


def daily_ratings(events: DataFrame) -> DataFrame:
    """Aggregate post events by business and UTC day, from a batch or streaming DataFrame.

    Posts are deduplicated and grouped by event time, however late they arrive; ``n_late`` counts
    those over 24 hours late. This rules out a watermark, so streaming state retains every counted
    event id.
    """
    posts = events.filter(
        "event_kind = 'post' AND business_id IS NOT NULL AND event_at IS NOT NULL"
    )
    event_date = date_from_unix_date(
        floor(unix_seconds("event_at") / SECONDS_PER_DAY).cast("int")
    )
    is_late = unix_micros("received_at") - unix_micros("event_at") > LATE_AFTER_MICROS
    return (
        posts.filter(is_finite(col("stars")))
        .select(
            "event_id",
            "business_id",
            event_date.alias("review_day"),
            "stars",
            is_late.alias("late"),
        )
        .dropDuplicates(["event_id"])
        .groupBy("business_id", "review_day")
        .agg(
            count("*").alias("n_reviews"),
            avg("stars").alias("avg_stars"),
            count_if("late").alias("n_late"),
        )
    )
