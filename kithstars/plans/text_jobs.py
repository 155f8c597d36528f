"""Jobs that read or write text files. Each run writes to a new path in shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from kithstars.functions.lists import ITEM_SEPARATOR
from kithstars.graph import lists, shared_friends
from kithstars.jobs import loads, reports
from kithstars.plans import common_sql as sql
from kithstars.sources.scratch import scratch_path, tidy
from kithstars.sources.tables import export_text_files, load, table_path
from kithstars.sources.text import parse_adjacency_records


@tidy
def mutual_friends(
    spark: SparkSession, data_dir: str, user_1: str = "0", user_2: str = "4"
) -> DataFrame:
    """Return the mutual friends of a given pair of friends."""
    with export_text_files(spark, data_dir, "adjacency_lines") as adjacency_path:
        return reports.mutual_friends(
            spark, adjacency_path, _new_output_path(spark), user_1, user_2
        )


MUTUAL_FRIENDS_SQL = f"""WITH {sql.TEXT_ANSWERS}
SELECT user_a, user_b, mutual_friends FROM text_answers WHERE user_a = '0' AND user_b = '4'"""


@tidy
def mutual_friends_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of every pair of users who list each other."""
    with export_text_files(spark, data_dir, "adjacency_lines") as adjacency_path:
        return reports.mutual_friends_all_pairs(
            spark, adjacency_path, _new_output_path(spark)
        )


MUTUAL_FRIENDS_ALL_PAIRS_SQL = f"WITH {sql.TEXT_ANSWERS} SELECT * FROM text_answers"


@tidy
def mutual_friends_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends for each request, or a status explaining why it has no result."""
    records = parse_adjacency_records(load(spark, data_dir, "adjacency_lines"))
    responses = shared_friends.explain_requests(
        load(spark, data_dir, "pair_requests"), records
    )
    return responses.withColumn(
        "mutual_friends", array_join("mutual_friends", ITEM_SEPARATOR)
    )


MUTUAL_FRIENDS_REQUESTED_SQL = f"""WITH {sql.TEXT_ANSWERS}
SELECT request_id,
       CASE WHEN user_1 IS NULL OR user_2 IS NULL OR user_1 = user_2 THEN 'invalid'
            WHEN user_1 NOT IN (SELECT user_id FROM adjacency_records)
              OR user_2 NOT IN (SELECT user_id FROM adjacency_records) THEN 'unknown_user'
            WHEN user_a IS NULL THEN 'not_friends' ELSE 'friends' END AS status,
       mutual_friends
FROM pair_requests
LEFT JOIN text_answers ON user_a = least(user_1, user_2) AND user_b = greatest(user_1, user_2)"""


@tidy
def top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten user pairs, friends or not, that co-occur in the most friend lists."""
    with export_text_files(spark, data_dir, "adjacency_lines") as adjacency_path:
        return reports.top_mutual_pairs(spark, adjacency_path, _new_output_path(spark))


TOP_MUTUAL_PAIRS_SQL = f"""WITH {sql.TEXT_LINKS}
SELECT * FROM {sql.candidate_pair_counts_sql("text_links")}
ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""


@tidy
def top_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by average rating, with address and categories."""
    with (
        export_text_files(spark, data_dir, "review_lines") as reviews_path,
        export_text_files(spark, data_dir, "business_lines") as businesses_path,
    ):
        output_path = _new_output_path(spark)
        return reports.top_rated_businesses(
            spark, reviews_path, businesses_path, output_path, on_error="drop"
        )


TOP_RATED_BUSINESSES_SQL = f"""WITH {sql.REVIEW_RECORDS}, {sql.BUSINESS_RECORDS}
SELECT business_id, full_address, categories, avg_stars
FROM (SELECT business_id, sum(stars) / count(*) AS avg_stars FROM review_records
      GROUP BY ALL ORDER BY avg_stars DESC, business_id LIMIT 10)
LEFT JOIN {sql.deduplicate_businesses_sql("business_records")} USING (business_id)"""


@tidy
def ratings_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id and stars of every review of a business in Palo Alto."""
    with (
        export_text_files(spark, data_dir, "business_lines") as businesses_path,
        export_text_files(spark, data_dir, "review_lines") as reviews_path,
    ):
        return reports.ratings_in_area(
            spark,
            businesses_path,
            reviews_path,
            _new_output_path(spark),
            on_error="drop",
        )


RATINGS_IN_AREA_SQL = f"""WITH {sql.REVIEW_RECORDS}, {sql.BUSINESS_RECORDS}
SELECT user_id, stars FROM review_records WHERE business_id IN (
    SELECT business_id FROM business_records WHERE contains(full_address, 'Palo Alto'))"""


@tidy
def enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich an existing score file with each business's address and categories."""
    with (
        export_text_files(spark, data_dir, "score_lines") as scores_path,
        export_text_files(spark, data_dir, "business_lines") as businesses_path,
    ):
        return reports.enrich_scores(
            spark,
            scores_path,
            businesses_path,
            _new_output_path(spark),
            on_error="drop",
        )


ENRICH_SCORES_SQL = f"""WITH {sql.SCORE_RECORDS}, {sql.BUSINESS_RECORDS}
SELECT business_id, full_address, categories, score
FROM scores LEFT JOIN {sql.deduplicate_businesses_sql("business_records")} USING (business_id)"""


@tidy
def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adjacency text into one cleaned friend list per user."""
    with export_text_files(spark, data_dir, "adjacency_lines") as adjacency_path:
        return lists.format_friend_lists(
            loads.load_adjacency(spark, adjacency_path, _new_output_path(spark))
        )


READ_ADJACENCY_SQL = f"""WITH {sql.TEXT_LINKS}
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY nth), '') AS friends,
       count(friend_id) AS n_friends, n_lines
FROM (SELECT user_id, count(*) AS n_lines FROM adjacency_records GROUP BY ALL)
LEFT JOIN text_links USING (user_id) GROUP BY ALL"""


@tidy
def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review text into a typed table, quarantining malformed lines."""
    quarantine_path = scratch_path(spark, "quarantine")
    with export_text_files(spark, data_dir, "review_lines") as reviews_path:
        return loads.load_reviews(
            spark,
            reviews_path,
            _new_output_path(spark),
            quarantine_path,
            on_error="drop",
        )


READ_REVIEWS_SQL = f"WITH {sql.REVIEW_RECORDS} SELECT * FROM review_records"


@tidy
def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load business text into a typed table, quarantining malformed lines."""
    quarantine_path = scratch_path(spark, "quarantine")
    with export_text_files(spark, data_dir, "business_lines") as businesses_path:
        return loads.load_businesses(
            spark,
            businesses_path,
            _new_output_path(spark),
            quarantine_path,
            on_error="drop",
        )


READ_BUSINESSES_SQL = f"WITH {sql.BUSINESS_RECORDS} SELECT * FROM business_records"


@tidy
def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each malformed line in the four text inputs with its rejection reason."""
    inputs = {name: load(spark, data_dir, name) for name in loads.PARSERS}
    return loads.find_malformed(inputs).drop("line_text")


MALFORMED_LINES_SQL = f"""SELECT * FROM (
    SELECT 'adjacency_lines' AS source_table, line_id,
           CASE WHEN starts_with(line_text, chr(9)) THEN 'no_user' END AS reason
    FROM adjacency_lines
    UNION ALL
    SELECT 'review_lines', line_id,
           CASE WHEN line_text = '' THEN 'empty_line' WHEN len(f) < 4 THEN 'too_few_fields'
                WHEN {sql.parse_number_sql("f[4]")} IS NULL THEN 'bad_number' END
    FROM (SELECT *, string_split(line_text, '::') AS f FROM review_lines)
    UNION ALL
    SELECT 'business_lines', line_id,
           CASE WHEN line_text = '' THEN 'empty_line'
                WHEN NOT contains(line_text, '::') THEN 'too_few_fields' END
    FROM business_lines
    UNION ALL
    SELECT 'score_lines', line_id,
           CASE WHEN len(f) < 2 THEN 'too_few_fields'
                WHEN {sql.parse_number_sql("f[2]")} IS NULL THEN 'bad_number' END
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM score_lines WHERE line_text <> '')
) WHERE reason IS NOT NULL"""


@tidy
def write_symmetric_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize the graph by adding missing reverse edges and write it as adjacency text."""
    with export_text_files(spark, data_dir, "adjacency_lines") as adjacency_path:
        return reports.symmetric_adjacency(
            spark, adjacency_path, _new_output_path(spark)
        )


WRITE_SYMMETRIC_ADJACENCY_SQL = f"""WITH {sql.TEXT_LINKS},
linked AS (
    SELECT user_id, friend_id FROM text_links WHERE user_id <> friend_id
    UNION SELECT friend_id, user_id FROM text_links WHERE user_id <> friend_id)
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends,
       count(friend_id) AS n_friends, count(friend_id) - count(nth) AS n_added
FROM (SELECT user_id FROM adjacency_records UNION SELECT friend_id FROM text_links)
LEFT JOIN linked USING (user_id) LEFT JOIN text_links USING (user_id, friend_id) GROUP BY ALL"""


@tidy
def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating sum, count and average, and write averages to a score file."""
    return reports.average_rating(
        spark, table_path(data_dir, "reviews"), _new_output_path(spark)
    )


AVERAGE_RATING_SQL = f"WITH {sql.RATINGS} SELECT * FROM averages"


@tidy
def business_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all businesses by average rating and write them in rank order."""
    return reports.business_ranking(
        spark, table_path(data_dir, "reviews"), _new_output_path(spark)
    )


BUSINESS_RANKING_SQL = f"""WITH {sql.RATINGS}
SELECT business_id, avg_stars, row_number() OVER (ORDER BY avg_stars DESC, business_id) AS place,
       rank() OVER (ORDER BY avg_stars DESC) AS shared_place
FROM averages"""


@tidy
def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ratings to at most 16 key-sorted files and summarize the output per business."""
    return reports.export_ratings(
        spark, table_path(data_dir, "reviews"), _new_output_path(spark)
    )


def _new_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "output")
