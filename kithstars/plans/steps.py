"""Individual steps of the text jobs, each run in isolation over full tables.

They expose a job's intermediate results, which helps trace unexpected output back to its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, substring_index

from kithstars.functions import lists as list_functions
from kithstars.functions import text as text_functions
from kithstars.functions.numbers import finite_or_null, parse_number
from kithstars.graph import lists, mutual_counts, shared_friends
from kithstars.graph.requests import filter_requested_users, filter_valid_requests
from kithstars.jobs import reports
from kithstars.operators import ranking, relational
from kithstars.plans import common_sql as sql
from kithstars.plans.inputs import load_links
from kithstars.ratings import areas, scores
from kithstars.ratings.businesses import business_details, with_details
from kithstars.sources import text
from kithstars.sources.scratch import materialize, scratch_path, staged, tidy
from kithstars.sources.sinks import OutputSink
from kithstars.sources.tables import export_text_files, load, table_path


@tidy
def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the review text files, including empty and malformed lines."""
    return text.read_lines(
        spark, export_text_files(spark, data_dir, "review_lines").path
    )


READ_LINES_SQL = "SELECT line_text FROM review_lines"


@tidy
def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the score files into trimmed keys and numeric scores, dropping malformed lines."""
    return text.read_scores(
        spark, export_text_files(spark, data_dir, "score_lines").path, "drop"
    )


READ_SCORES_SQL = f"WITH {sql.SCORE_RECORDS} SELECT * FROM score_records"


@tidy
def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned TSV file with one score per business and read it back."""
    path = scratch_path(spark, "output")
    OutputSink(spark, path, [table_path(data_dir, "score_lines")]).write_tsv(
        _scores(spark, data_dir)
    )
    return text.read_scores(spark, path)


WRITE_TSV_SQL = f"WITH {sql.SCORE_RECORDS} SELECT * FROM scores"


@tidy
def overwrite_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous period's scores with current average ratings and read them back."""
    output_path = export_text_files(spark, data_dir, "score_lines").path
    reports.average_rating(spark, table_path(data_dir, "reviews"), output_path)
    return text.read_scores(spark, output_path, "drop")


OVERWRITE_OUTPUT_SQL = rf"""WITH {sql.RATINGS},
score_lines AS (
    SELECT unnest(regexp_split_to_array(business_id || chr(9) || avg_stars, '[\r\n]')) AS line_text
    FROM averages),
{sql.SCORE_RECORDS}
SELECT * FROM score_records"""


@tidy
def stage_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the average ratings in a temporary table, then join them with business details."""
    with staged(_means(spark, data_dir)) as avg_ratings:
        return materialize(
            with_details(avg_ratings, load(spark, data_dir, "businesses"))
        )


STAGE_RESULT_SQL = f"""WITH {sql.RATINGS}
SELECT business_id, full_address, categories, avg_stars
FROM averages LEFT JOIN {sql.deduplicate_businesses_sql("businesses")} USING (business_id)"""


@tidy
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the business id and stars of each valid rating, pruning all other columns."""
    return scores.get_valid_ratings(load(spark, data_dir, "reviews")).select(
        "business_id", "stars"
    )


PROJECT_COLUMNS_SQL = f"WITH {sql.RATINGS} SELECT business_id, stars FROM ratings"


@tidy
def filter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the adjacency records to users referenced by a request."""
    return filter_requested_users(
        _load_adjacency_records(spark, data_dir), load(spark, data_dir, "pair_requests")
    )


FILTER_USERS_SQL = f"""WITH {sql.ADJACENCY_RECORDS}
SELECT * FROM adjacency_records
WHERE user_id IN (SELECT user_1 FROM pair_requests UNION SELECT user_2 FROM pair_requests)"""


@tidy
def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business rows whose address contains "Palo Alto" (literal, case-sensitive match)."""
    return areas.filter_by_area(load(spark, data_dir, "businesses"), areas.DEFAULT_AREA)


FILTER_CONTAINS_SQL = (
    "SELECT * FROM businesses WHERE contains(full_address, 'Palo Alto')"
)


@tidy
def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of the businesses in Palo Alto."""
    return areas.business_ids_in_area(
        load(spark, data_dir, "businesses"), areas.DEFAULT_AREA
    )


DISTINCT_KEYS_SQL = f"""
SELECT DISTINCT business_id FROM ({FILTER_CONTAINS_SQL}) WHERE business_id IS NOT NULL"""


@tidy
def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove empty friend ids from the adjacency records and drop records with no friends."""
    non_empty_lists = lists.to_friend_lists(
        _load_adjacency_records(spark, data_dir)
    ).filter(F.size("friends") > 0)
    return lists.format_friend_lists(non_empty_lists)


DROP_EMPTY_SQL = f"""WITH {sql.ADJACENCY_RECORDS}
SELECT user_id, array_to_string(ids, ',') AS friends, len(ids) AS n_friends
FROM (SELECT user_id, regexp_extract_all(list_text, '[^,]+') AS ids FROM adjacency_records)
WHERE len(ids) > 0"""


@tidy
def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who list each other as friends."""
    return lists.find_reciprocal_pairs(
        lists.explode_friend_lists(load(spark, data_dir, "friend_lists"))
    )


RECIPROCAL_PAIRS_SQL = f"""WITH {sql.FRIENDS}
SELECT user_id AS user_a, friend_id AS user_b FROM friends WHERE user_id < friend_id"""


@tidy
def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode friend lists into distinct edges keyed by canonical pair, excluding self-loops."""
    return mutual_counts.get_linked_pairs(
        lists.distinct_links(load(spark, data_dir, "friend_lists"))
    )


EXPLODE_EDGES_SQL = f"""WITH {sql.LINKS}
SELECT user_id, least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
FROM links WHERE user_id <> friend_id"""


@tidy
def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of distinct ids within each friend list, along with the list's owner."""
    return mutual_counts.generate_cooccurring_pairs(load_links(spark, data_dir))


NEIGHBOR_PAIRS_SQL = f"""WITH {sql.LINKS}
SELECT user_id AS via_user, x.friend_id AS user_a, y.friend_id AS user_b
FROM links x JOIN links y USING (user_id) WHERE x.friend_id < y.friend_id"""


@tidy
def weighted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to mutual-friend counts: weight 1 per co-occurrence, 0 per direct link."""
    return mutual_counts.generate_weighted_pairs(load_links(spark, data_dir))


WEIGHTED_PAIRS_SQL = f"""
SELECT user_a, user_b, 1::BIGINT AS weight FROM ({NEIGHBOR_PAIRS_SQL})
UNION ALL SELECT user_a, user_b, 0 FROM ({EXPLODE_EDGES_SQL})"""


@tidy
def pair_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both friend lists for each pair of friends, splitting long ones into numbered chunks."""
    pairs = shared_friends.lists_side_by_side(
        materialize(_load_adjacency_records(spark, data_dir))
    )
    return pairs.withColumns(
        {c: list_functions.join_items(c) for c in ("friends_a", "friends_b")}
    )


PAIR_LISTS_SQL = f"""WITH {sql.TEXT_PAIRS}
SELECT user_a, user_b, piece::INT AS piece,
       coalesce(string_agg(friend_id, ',' ORDER BY nth) FILTER (user_id = user_a), '') AS friends_a,
       coalesce(string_agg(friend_id, ',' ORDER BY nth) FILTER (user_id = user_b), '') AS friends_b
FROM (SELECT user_a, user_b, unnest([user_a, user_b]) AS user_id FROM text_pairs)
JOIN (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY nth) - 1)
                // {shared_friends.IDS_PER_CHUNK} AS piece
      FROM text_links) USING (user_id)
GROUP BY ALL"""


@tidy
def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join scores with stored business details, returning one row per scored business."""
    return with_details(_scores(spark, data_dir), load(spark, data_dir, "businesses"))


ENRICH_LEFT_SQL = f"""WITH {sql.SCORE_RECORDS}
SELECT business_id, full_address, categories, score
FROM scores LEFT JOIN {sql.deduplicate_businesses_sql("businesses")} USING (business_id)"""


@tidy
def broadcast_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join ratings with Palo Alto business ids, avoiding a shuffle if they can be broadcast."""
    ratings = scores.get_valid_ratings(load(spark, data_dir, "reviews"))
    return areas.reviews_in_area(ratings, load(spark, data_dir, "businesses"))


BROADCAST_SEMI_JOIN_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, business_id, stars FROM ratings WHERE business_id IN ({DISTINCT_KEYS_SQL})"""


@tidy
def one_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the exported business records by business id."""
    return business_details(
        text.parse_business_records(load(spark, data_dir, "business_lines"), "drop")
    )


ONE_ROW_PER_KEY_SQL = f"""WITH {sql.BUSINESS_RECORDS}
SELECT * FROM {sql.deduplicate_businesses_sql("business_records")}"""


@tidy
def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union review and business rows, keyed by business id and tagged with their source table."""
    reviews = load(spark, data_dir, "reviews").select(
        "business_id", "user_id", finite_or_null(col("stars")).alias("stars")
    )
    businesses = load(spark, data_dir, "businesses")
    return relational.union_tagged({"reviews": reviews, "businesses": businesses})


UNION_TAGGED_SQL = """
SELECT 'reviews' AS source_table, business_id, user_id, if(isfinite(stars), stars, NULL) AS stars,
       NULL::VARCHAR AS full_address, NULL::VARCHAR AS categories
FROM reviews
UNION ALL SELECT 'businesses', business_id, NULL, NULL, full_address, categories FROM businesses"""


@tidy
def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest average ratings without a full sort."""
    return scores.best_rated(_means(spark, data_dir))


TOP_K_SQL = f"""WITH {sql.RATINGS}
SELECT business_id, avg_stars FROM averages ORDER BY avg_stars DESC, business_id LIMIT 10"""


@tidy
def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all average ratings in descending order, breaking ties by business id."""
    return ranking.sort_by_score(_means(spark, data_dir), "avg_stars", ["business_id"])


SORT_BY_SCORE_SQL = f"""WITH {sql.RATINGS}
SELECT business_id, avg_stars FROM averages ORDER BY avg_stars DESC, business_id"""


@tidy
def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id and stars of all ratings, sorted by both columns and keeping duplicates."""
    ratings = scores.get_valid_ratings(load(spark, data_dir, "reviews"))
    return ranking.sort_by_key(ratings.select("user_id", "stars"), ["user_id", "stars"])


SORT_BY_KEY_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, stars FROM ratings ORDER BY user_id NULLS FIRST, stars"""


@tidy
def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each business line on ``::`` into one row per field, with a zero-based index."""
    fields = text_functions.split_fields(col("line_text"), text.DOUBLE_COLON)
    lines = load(spark, data_dir, "business_lines")
    return lines.select(
        "line_id", posexplode(fields).alias("field_index", "field_text")
    )


SPLIT_FIELDS_SQL = """
SELECT line_id, (generate_subscripts(f, 1) - 1)::INT AS field_index, unnest(f) AS field_text
FROM (SELECT line_id, string_split(line_text, '::') AS f FROM business_lines)"""


@tidy
def canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user pair of each valid request in canonical order (smaller id first)."""
    return filter_valid_requests(load(spark, data_dir, "pair_requests"))


CANONICAL_PAIR_SQL = """
SELECT request_id, least(user_1, user_2) AS user_a, greatest(user_1, user_2) AS user_b
FROM pair_requests WHERE user_1 <> user_2"""


@tidy
def common_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect the stored and exported categories of each business."""
    exported_businesses = text.parse_business_records(
        load(spark, data_dir, "business_lines"), "drop"
    )
    categories = text_functions.category_names(col("categories"))
    stored_categories = business_details(load(spark, data_dir, "businesses")).select(
        "business_id", categories
    )
    exported_categories = business_details(exported_businesses).select(
        "business_id", categories
    )
    joined = stored_categories.toDF("business_id", "old").join(
        exported_categories.toDF("business_id", "new"), "business_id"
    )
    common_categories = list_functions.join_items(
        list_functions.intersect_items("old", "new")
    )
    return joined.select("business_id", common_categories.alias("common_categories"))


COMMON_ITEMS_SQL = f"""WITH {sql.BUSINESS_RECORDS},
sides AS (
    SELECT business_id, {sql.parse_categories_sql("o.categories")} AS old,
           {sql.parse_categories_sql("n.categories")} AS new,
           if(list_unique(old) >= list_unique(new), old, new) AS longer
    FROM {sql.deduplicate_businesses_sql("businesses")} o
    JOIN {sql.deduplicate_businesses_sql("business_records")} n USING (business_id))
SELECT business_id, coalesce(array_to_string(list_filter(longer,
           lambda x, i: x IN old AND x IN new AND list_position(longer, x) = i), ','), '')
       AS common_categories
FROM sides"""


@tidy
def join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored friend list as a comma-separated string."""
    friends_csv = list_functions.join_items("friends")
    return load(spark, data_dir, "friend_lists").withColumn("friends", friends_csv)


JOIN_ITEMS_SQL = """
SELECT user_id, coalesce(array_to_string(friends, ','), '') AS friends FROM friend_lists"""


@tidy
def list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each stored friend list, including duplicates and nulls."""
    size = list_functions.list_size("friends").alias("n_entries")
    return load(spark, data_dir, "friend_lists").select("user_id", size)


LIST_SIZE_SQL = (
    "SELECT user_id, coalesce(len(friends), 0) AS n_entries FROM friend_lists"
)


@tidy
def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored business as a tab-separated line, with empty fields for nulls."""
    businesses = load(spark, data_dir, "businesses")
    line = text_functions.format_record(text.TAB, *businesses.columns)
    return businesses.select(line.alias("line_text"))


FORMAT_RECORD_SQL = """
SELECT concat(business_id, chr(9), full_address, chr(9), categories) AS line_text FROM businesses"""


@tidy
def parse_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review line's raw stars field and its numeric value (null if invalid)."""
    raw_stars = get(text_functions.split_fields(col("line_text"), text.DOUBLE_COLON), 3)
    lines = load(spark, data_dir, "review_lines").select(
        "line_id", raw_stars.alias("stars_text")
    )
    return lines.withColumn("stars", parse_number(col("stars_text")))


PARSE_RATING_SQL = f"""
SELECT line_id, string_split(line_text, '::')[4] AS stars_text,
       {sql.parse_number_sql("stars_text")} AS stars
FROM review_lines"""


@tidy
def trim_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and trimmed key of each score line."""
    raw_key = substring_index("line_text", text.TAB, 1).alias("raw_key")
    lines = load(spark, data_dir, "score_lines").select("line_id", raw_key)
    return lines.withColumn("business_id", text_functions.trim_key(col("raw_key")))


TRIM_KEY_SQL = r"""
SELECT line_id, split_part(line_text, chr(9), 1) AS raw_key,
       regexp_replace(raw_key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS business_id
FROM score_lines"""


def _load_adjacency_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_adjacency_records(load(spark, data_dir, "adjacency_lines"))


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.highest_scores(
        text.parse_score_records(load(spark, data_dir, "score_lines"), "drop")
    )


def _means(spark: SparkSession, data_dir: str) -> DataFrame:
    avg_ratings = scores.average_ratings(load(spark, data_dir, "reviews"))
    return avg_ratings.select("business_id", "avg_stars")
