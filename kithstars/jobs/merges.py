"""Jobs that merge incremental batches and change events into stored tables.

A ``store_*`` job creates its table if it does not exist. Merge jobs require an existing table,
are idempotent, and can be safely rerun after a failure at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.graph import events as links
from kithstars.graph.mutual_counts import compute_pair_counts
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.relational import prefilter_by_keys
from kithstars.ratings import events as reviews
from kithstars.ratings import history
from kithstars.ratings.businesses import DETAIL_COLUMNS, business_details
from kithstars.sources import text
from kithstars.sources.paths import validate_output_path
from kithstars.sources.scratch import materialize, tidy
from kithstars.sources.tables import REVIEW_SCHEMA, SCHEMAS, read_table
from kithstars.sources.text import OnError
from kithstars.sources.versioned import VersionedTable

LATEST_EVENT_SCHEMA = "event_at TIMESTAMP, event_id BIGINT"


def business_store(spark: SparkSession, store: str) -> VersionedTable:
    """Return the business details table, with one row per business."""
    return VersionedTable(spark, store, SCHEMAS["businesses"], ["business_id"])


def review_store(
    spark: SparkSession, store: str, bucketed: bool = False
) -> VersionedTable:
    """Return the table holding the latest version of each review, including soft deletes."""
    schema = f"{REVIEW_SCHEMA}, removed BOOLEAN, {LATEST_EVENT_SCHEMA}"
    return VersionedTable(spark, store, schema, ["review_id"], bucketed)


def history_store(spark: SparkSession, store: str) -> VersionedTable:
    """Return the history table, which records every version and deletion of each review."""
    validity_schema = f"{LATEST_EVENT_SCHEMA}, version_no BIGINT, valid_to TIMESTAMP"
    schema = f"{REVIEW_SCHEMA}, entry STRING, removed BOOLEAN, {validity_schema}"
    return VersionedTable(spark, store, schema, history.ENTRY_KEY)


def link_store(spark: SparkSession, store: str) -> VersionedTable:
    """Return the link state table, with one row per link so events never rewrite a long list."""
    schema = f"user_id STRING, friend_id STRING, listed BOOLEAN, {LATEST_EVENT_SCHEMA}"
    return VersionedTable(spark, store, schema, links.LINK_COLUMNS)


def pair_count_store(spark: SparkSession, store: str) -> VersionedTable:
    """Return the table of positive mutual-friend counts, stored alongside its source links."""
    schema = "user_a STRING, user_b STRING, mutual_count BIGINT"
    return VersionedTable(spark, f"{store}/counts", schema, PAIR_COLUMNS)


def store_businesses(spark: SparkSession, business_table: str, store: str) -> None:
    """Create a business store from a table that may contain duplicate or conflicting rows."""
    validate_output_path(spark, store, [business_table])
    source_df = read_table(spark, business_table, "businesses")
    business_store(spark, store).create(business_details(source_df))


def merge_business_export(
    spark: SparkSession, export: str, store: str, *, on_error: OnError = "fail"
) -> DataFrame:
    """Upsert a text export of businesses into a business store.

    Returns the merged table, with each row's ``merge_result``. Only changed rows are written.
    """
    validate_output_path(spark, store, [export])
    table = business_store(spark, store).existing()
    existing_df = table.read().select(
        "business_id", struct(*DETAIL_COLUMNS).alias("old")
    )
    export_df = business_details(text.read_businesses(spark, export, on_error))
    incoming_df = export_df.select("business_id", struct(*DETAIL_COLUMNS).alias("new"))
    diff_df = existing_df.join(incoming_df, "business_id", "full").selectExpr(
        "business_id",
        "coalesce(new, old) AS details",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS merge_result""",
    )
    merged_df = materialize(diff_df.select("business_id", "details.*", "merge_result"))
    table.upsert(merged_df.filter("merge_result IN ('inserted', 'updated')"))
    return merged_df


def append_new_reviews(
    spark: SparkSession, delivery: str, review_table: str, *, on_error: OnError = "fail"
) -> DataFrame:
    """Append and return the reviews in a text batch that are not yet in the Parquet table.

    Reruns skip any rows that an interrupted run already appended.
    """
    validate_output_path(spark, review_table, [delivery])
    existing_df = read_table(spark, review_table, "reviews")
    new_df = materialize(
        reviews.get_new_reviews(
            text.read_reviews(spark, delivery, on_error), existing_df
        )
    )
    new_df.write.mode("append").parquet(review_table)
    return new_df


def store_reviews(spark: SparkSession, review_table: str, store: str) -> None:
    """Create a review store from a table that may contain duplicate or conflicting rows."""
    validate_output_path(spark, store, [review_table])
    source_df = read_table(spark, review_table, "reviews")
    review_store(spark, store).create(reviews.initial_review_state(source_df))


def apply_review_events(spark: SparkSession, event_table: str, store: str) -> DataFrame:
    """Merge posts, edits and deletes into a review store, and return the current reviews."""
    validate_output_path(spark, store, [event_table])
    table = review_store(spark, store).existing()
    events_df = read_table(spark, event_table, "review_events")
    table.upsert(reviews.review_updates(table.read(), events_df))
    return reviews.current_reviews(table.read())


def store_review_history(spark: SparkSession, review_table: str, store: str) -> None:
    """Create a history store with an initial version of each review."""
    validate_output_path(spark, store, [review_table])
    source_df = read_table(spark, review_table, "reviews")
    history_store(spark, store).create(history.initial_timeline(source_df))


@tidy
def extend_review_history(
    spark: SparkSession, event_table: str, store: str
) -> DataFrame:
    """Merge events into a history store, and return all versions of all reviews.

    A late-arriving event splits the validity period that contains it. Only reviews with new
    events are rewritten.
    """
    validate_output_path(spark, store, [event_table])
    table = history_store(spark, store).existing()
    events_df = read_table(spark, event_table, "review_events")
    table.upsert(history.timeline_updates(table.read(), events_df))
    return history.review_versions(table.read())


def store_friend_lists(spark: SparkSession, list_table: str, store: str) -> None:
    """Create a link store from a table of friend lists."""
    validate_output_path(spark, store, [list_table])
    source_df = read_table(spark, list_table, "friend_lists")
    link_store(spark, store).create(links.build_initial_link_state(source_df))


def apply_friend_events(spark: SparkSession, event_table: str, store: str) -> DataFrame:
    """Merge friend additions and removals into a link store, and return the current lists."""
    validate_output_path(spark, store, [event_table])
    table = link_store(spark, store).existing()
    table.upsert(
        links.compute_link_updates(
            table.read(), read_table(spark, event_table, "friend_events")
        )
    )
    return links.get_current_lists(table.read())


def store_pair_counts(spark: SparkSession, list_table: str, store: str) -> None:
    """Create a store of mutual-friend counts from a table of friend lists."""
    validate_output_path(spark, store, [list_table])
    link_table = link_store(spark, f"{store}/links")
    count_table = pair_count_store(spark, store)
    link_table.create(
        links.build_initial_link_state(read_table(spark, list_table, "friend_lists"))
    )
    if count_table.version < 0:
        lists = PackedLists.of_rows(
            links.get_current_links(link_table.read()), *links.LINK_COLUMNS
        )
        count_table.create(compute_pair_counts(lists, with_linked=False))


@tidy
def refresh_pair_counts(spark: SparkSession, event_table: str, store: str) -> DataFrame:
    """Incrementally update mutual-friend counts, and return the pairs whose count changed.

    Counts are committed before links and read as of the link table's version, so a run that fails
    between the two commits is retried from the same snapshot of the counts.
    """
    validate_output_path(spark, store, [event_table])
    link_table = link_store(spark, f"{store}/links")
    count_table = pair_count_store(spark, store)
    version = link_table.existing().version
    if count_table.version < version:
        raise ValueError(
            f"{store} was left without counts; create it again to finish it"
        )
    events_df = read_table(spark, event_table, "friend_events")
    updates_df = materialize(links.compute_link_updates(link_table.read(), events_df))
    deltas_df = materialize(
        links.compute_mutual_count_deltas(link_table.read(), updates_df)
    )
    old_counts_df = prefilter_by_keys(
        count_table.read(as_of=version), deltas_df.select(*PAIR_COLUMNS)
    )
    changed_df = materialize(
        deltas_df.join(old_counts_df, PAIR_COLUMNS, "left").selectExpr(
            *PAIR_COLUMNS,
            "zeroifnull(mutual_count) AS old_count",
            "old_count + change AS new_count",
        )
    )
    new_counts_df = changed_df.selectExpr(
        *PAIR_COLUMNS, "new_count AS mutual_count", "new_count = 0 AS deleted"
    )
    count_table.upsert(new_counts_df, version + 1)
    link_table.upsert(updates_df, version + 1)
    return changed_df
