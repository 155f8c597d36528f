"""Merges into stored tables. Each run works on a new copy in the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.graph import lists
from kithstars.jobs import merges
from kithstars.plans import common_sql as sql
from kithstars.sources.scratch import scratch_path, tidy
from kithstars.sources.tables import export_text_files, load, table_path


@tidy
def merge_business_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the business table and return every row with its merge result."""
    store_path = scratch_path(spark, "store")
    merges.store_businesses(spark, table_path(data_dir, "businesses"), store_path)
    with export_text_files(spark, data_dir, "business_lines") as export_path:
        return merges.merge_business_export(
            spark, export_path, store_path, on_error="drop"
        )


MERGE_BUSINESS_EXPORT_SQL = f"""WITH {sql.BUSINESS_RECORDS},
stored AS {sql.deduplicate_businesses_sql("businesses")},
exported AS {sql.deduplicate_businesses_sql("business_records")}
SELECT e.*, CASE WHEN s.business_id IS NULL THEN 'inserted'
                 WHEN s.full_address IS NOT DISTINCT FROM e.full_address
                  AND s.categories IS NOT DISTINCT FROM e.categories THEN 'unchanged'
                 ELSE 'updated' END AS merge_result
FROM exported e LEFT JOIN stored s ON s.business_id = e.business_id
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN exported USING (business_id)"""


@tidy
def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the reviews in the text export whose IDs are not already stored."""
    target_path = scratch_path(spark, "store")
    load(spark, data_dir, "reviews").write.parquet(target_path)
    with export_text_files(spark, data_dir, "review_lines") as export_path:
        return merges.append_new_reviews(
            spark, export_path, target_path, on_error="drop"
        )


APPEND_NEW_REVIEWS_SQL = f"""WITH {sql.REVIEW_RECORDS}
SELECT * FROM (SELECT * FROM review_records ANTI JOIN reviews USING (review_id))
WHERE review_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY user_id DESC, business_id DESC, stars DESC) = 1"""


@tidy
def apply_review_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all post, edit and delete events and return the current version of each review."""
    store_path = scratch_path(spark, "store")
    merges.store_reviews(spark, table_path(data_dir, "reviews"), store_path)
    return merges.apply_review_events(
        spark, table_path(data_dir, "review_events"), store_path
    )


STORED_REVIEWS = """stored AS (
    SELECT * FROM (SELECT * REPLACE (if(isfinite(stars), stars, NULL) AS stars) FROM reviews)
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST) = 1
)"""

APPLY_REVIEW_EVENTS_SQL = f"""WITH {sql.LAST_REVIEW_EVENTS}, {STORED_REVIEWS}
SELECT review_id, user_id, business_id, stars, event_id AS last_event_id
FROM last_review_events WHERE event_kind <> 'delete'
UNION ALL SELECT *, NULL FROM stored ANTI JOIN last_review_events USING (review_id)"""


@tidy
def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review with its validity period (SCD Type 2)."""
    store_path = scratch_path(spark, "store")
    merges.store_review_history(spark, table_path(data_dir, "reviews"), store_path)
    return merges.extend_review_history(
        spark, table_path(data_dir, "review_events"), store_path
    )


REVIEW_HISTORY_SQL = f"""WITH {STORED_REVIEWS},
entries AS (
    SELECT DISTINCT * REPLACE (if(isfinite(stars), stars, NULL) AS stars) FROM review_events
    WHERE review_id IS NOT NULL AND event_at IS NOT NULL
      AND event_kind IN ('post', 'edit', 'delete')
    UNION ALL BY NAME SELECT *, 'stored' AS event_kind FROM stored)
SELECT review_id, count(*) FILTER (event_kind <> 'delete') OVER in_time AS version_no,
       user_id, business_id, stars, event_at AS valid_from, lead(event_at) OVER in_time AS valid_to
FROM entries WINDOW in_time AS (PARTITION BY review_id ORDER BY event_at NULLS FIRST, event_id)
QUALIFY event_kind <> 'delete'"""


@tidy
def apply_friend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all add and remove events and return each user's updated friend list."""
    store_path = scratch_path(spark, "store")
    merges.store_friend_lists(spark, table_path(data_dir, "friend_lists"), store_path)
    updated_lists = merges.apply_friend_events(
        spark, table_path(data_dir, "friend_events"), store_path
    )
    return lists.format_friend_lists(updated_lists)


NEW_LINKS = f"""{sql.LINKS}, {sql.LAST_FRIEND_EVENTS},
new_links AS (
    SELECT * FROM links ANTI JOIN last_friend_events USING (user_id, friend_id)
    UNION ALL SELECT user_id, friend_id FROM last_friend_events WHERE event_kind = 'add')"""

APPLY_FRIEND_EVENTS_SQL = f"""WITH {NEW_LINKS}
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends,
       count(friend_id) AS n_friends
FROM (SELECT user_id FROM users UNION SELECT user_id FROM last_friend_events)
LEFT JOIN new_links USING (user_id) GROUP BY ALL"""


@tidy
def refresh_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh mutual friend counts from events and return changed pairs with old and new counts."""
    store_path = scratch_path(spark, "store")
    merges.store_pair_counts(spark, table_path(data_dir, "friend_lists"), store_path)
    return merges.refresh_pair_counts(
        spark, table_path(data_dir, "friend_events"), store_path
    )


REFRESH_PAIR_COUNTS_SQL = f"""WITH {NEW_LINKS}
SELECT user_a, user_b, coalesce(o.mutual_count, 0) AS old_count,
       coalesce(n.mutual_count, 0) AS new_count
FROM {sql.shared_list_counts_sql("links")} o
FULL JOIN {sql.shared_list_counts_sql("new_links")} n USING (user_a, user_b)
WHERE old_count <> new_count"""
