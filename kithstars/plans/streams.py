"""Plans that replay a stored table through a streaming job and return its output."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.plans import common_sql as sql
from kithstars.sources.scratch import tidy
from kithstars.sources.tables import REVIEW_SCHEMA, table_path
from kithstars.streaming import friends, ratings
from kithstars.streaming.batches import read_appended
from kithstars.streaming.replay import replay


@tidy
def stream_ratings_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reviews of Palo Alto businesses to the output as review files arrive."""
    businesses_path = table_path(data_dir, "businesses")
    output_path = replay(
        spark, data_dir, "review_lines", ratings.stream_ratings_in_area, businesses_path
    )
    return read_appended(spark, output_path, REVIEW_SCHEMA)


STREAM_RATINGS_IN_AREA_SQL = f"""WITH {sql.REVIEW_RECORDS}
SELECT * FROM review_records WHERE business_id IN (
    SELECT business_id FROM businesses WHERE contains(full_address, 'Palo Alto'))"""


@tidy
def stream_top_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten top-rated businesses and their details as review files arrive."""
    businesses_path = table_path(data_dir, "businesses")
    output_path = replay(
        spark, data_dir, "review_lines", ratings.stream_top_rated, businesses_path
    )
    return ratings.top_rated_table(spark, output_path).read()


STREAM_TOP_RATED_BUSINESSES_SQL = f"""WITH {sql.REVIEW_RECORDS}
SELECT business_id, full_address, categories, n_reviews, avg_stars
FROM (SELECT business_id, count(*) AS n_reviews, sum(stars) / count(*) AS avg_stars
      FROM review_records GROUP BY ALL ORDER BY avg_stars DESC, business_id LIMIT 10)
LEFT JOIN {sql.deduplicate_businesses_sql("businesses")} USING (business_id)"""


@tidy
def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's daily post count and average, handling late and redelivered events."""
    output_path = replay(spark, data_dir, "review_events", ratings.stream_daily_ratings)
    return ratings.daily_table(spark, output_path).read()


STREAM_DAILY_RATINGS_SQL = """
SELECT business_id, make_timestamp(epoch_us(event_at))::DATE AS review_day,
       count(*) AS n_reviews, avg(stars) AS avg_stars,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM review_events)
WHERE event_kind = 'post' AND business_id IS NOT NULL AND event_at IS NOT NULL AND isfinite(stars)
GROUP BY ALL"""


@tidy
def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each business's average rating as reviews are posted, edited and deleted."""
    output_path = replay(
        spark, data_dir, "review_events", ratings.stream_current_ratings
    )
    return ratings.current_table(spark, output_path).read()


STREAM_CURRENT_RATINGS_SQL = f"""WITH {sql.LAST_REVIEW_EVENTS}
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM last_review_events
WHERE event_kind <> 'delete' AND business_id IS NOT NULL AND stars IS NOT NULL GROUP BY ALL"""


@tidy
def stream_top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten pairs with the most mutual friends as adjacency files arrive."""
    output_path = replay(spark, data_dir, "adjacency_lines", friends.stream_top_pairs)
    return friends.top_pairs_table(spark, output_path).read()


STREAM_TOP_MUTUAL_PAIRS_SQL = f"""WITH {sql.TEXT_LINKS}
SELECT *, 2 * mutual_count AS pair_score FROM {sql.shared_list_counts_sql("text_links")}
ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""


@tidy
def stream_mutual_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mutual-friend requests against the stored graph as they arrive."""
    friend_lists_path = table_path(data_dir, "friend_lists")
    output_path = replay(
        spark, data_dir, "pair_requests", friends.stream_requests, friend_lists_path
    )
    return read_appended(spark, output_path, friends.ANSWER)


STREAM_MUTUAL_FRIEND_REQUESTS_SQL = f"""WITH {sql.FRIENDS}
SELECT request_id, least(user_1, user_2) AS user_a, greatest(user_1, user_2) AS user_b,
       coalesce(string_agg(y.friend_id, ',' ORDER BY y.friend_id), '') AS mutual_friends,
       count(y.friend_id) AS mutual_count
FROM pair_requests JOIN friends f ON f.user_id = user_1 AND f.friend_id = user_2
JOIN links x ON x.user_id = user_1
LEFT JOIN links y ON y.user_id = user_2 AND y.friend_id = x.friend_id
GROUP BY ALL"""


@tidy
def stream_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive reciprocal friendships from a change feed of directed friend links."""
    output_path = replay(spark, data_dir, "friend_events", friends.stream_friendships)
    return friends.friendship_table(spark, output_path).read()


STREAM_FRIENDSHIPS_SQL = f"""WITH {sql.LAST_FRIEND_EVENTS}
SELECT x.user_id AS user_a, y.user_id AS user_b, greatest(x.event_at, y.event_at) AS confirmed_at
FROM last_friend_events x
JOIN last_friend_events y ON x.user_id = y.friend_id AND x.friend_id = y.user_id
WHERE x.user_id < y.user_id AND x.event_kind = 'add' AND y.event_kind = 'add'"""
