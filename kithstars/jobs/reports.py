"""Jobs that write tab-separated text files.

Each job rejects an output path that overlaps an input path. Jobs that read text materialize their
full result before overwriting, so a malformed line leaves any existing output intact. Each job
returns the rows it wrote.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr

from kithstars.functions.lists import ITEM_SEPARATOR, PAIR_COLUMNS, join_items
from kithstars.functions.text import format_record, split_fields
from kithstars.graph import lists, mutual_counts, shared_friends
from kithstars.operators.ranking import sort_by_key, top_k
from kithstars.ratings import scores
from kithstars.ratings.areas import DEFAULT_AREA, reviews_in_area
from kithstars.ratings.businesses import with_details
from kithstars.sources import text
from kithstars.sources.scratch import materialize, staged, tidy
from kithstars.sources.sinks import OutputSink
from kithstars.sources.tables import read_table
from kithstars.sources.text import OnError


def mutual_friends(
    spark: SparkSession, adjacency: str, output: str, user_1: str, user_2: str
) -> DataFrame:
    """Find the mutual friends of two given users.

    Writes ``a,b<TAB>friends`` if the two users list each other, and no rows otherwise.
    """
    sink = OutputSink(spark, output, [adjacency])
    mutual_df = shared_friends.find_mutual_friends_for_pair(
        text.read_adjacency(spark, adjacency), user_1, user_2
    )
    result_df = materialize(
        mutual_df.withColumn("mutual_friends", join_items("mutual_friends"))
    )
    sink.write_tsv(result_df, _pair_key(), "mutual_friends")
    return result_df


@tidy
def mutual_friends_all_pairs(
    spark: SparkSession, adjacency: str, output: str
) -> DataFrame:
    """List the mutual friends of every pair of users who list each other.

    Writes ``a,b<TAB>friends``, sorted by pair within each file.
    """
    sink = OutputSink(spark, output, [adjacency])
    mutual_df = shared_friends.shared_by_all_pairs(
        materialize(text.read_adjacency(spark, adjacency))
    )
    result_df = materialize(shared_friends.format_mutual_friends(mutual_df))
    sink.write_tsv(
        result_df.sortWithinPartitions(*PAIR_COLUMNS), _pair_key(), "mutual_friends"
    )
    return result_df


@tidy
def top_mutual_pairs(
    spark: SparkSession, adjacency: str, output: str, *, k: int = 10
) -> DataFrame:
    """Find the user pairs, friends or not, that co-occur in the most friend lists.

    Writes ``a,b<TAB>pair_score``, sorted by descending score.
    """
    sink = OutputSink(spark, output, [adjacency])
    friend_lists_df = materialize(
        lists.to_friend_lists(text.read_adjacency(spark, adjacency))
    )
    candidates_df = mutual_counts.find_top_candidate_pairs(
        lists.get_all_links(friend_lists_df), k
    )
    result_df = top_k(
        mutual_counts.with_pair_score(candidates_df), "pair_score", PAIR_COLUMNS, k
    )
    sink.write_tsv(result_df, _pair_key(), "pair_score")
    return result_df


def symmetric_adjacency(spark: SparkSession, adjacency: str, output: str) -> DataFrame:
    """Add the reverse of every one-way link and write the graph as adjacency text."""
    sink = OutputSink(spark, output, [adjacency])
    symmetric_df = lists.symmetrize_lists(
        lists.to_friend_lists(text.read_adjacency(spark, adjacency))
    )
    result_df = materialize(lists.format_friend_lists(symmetric_df))
    sink.write_tsv(result_df, "user_id", "friends")
    return result_df


def top_rated_businesses(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    output: str,
    *,
    k: int = 10,
    on_error: OnError = "fail",
) -> DataFrame:
    """List the businesses with the highest mean rating, with their details.

    Writes ``id<TAB>address<TAB>categories<TAB>mean``, sorted by id. The scores are staged before
    the join with the details, so the planner sees how small they actually are.
    """
    sink = OutputSink(spark, output, [reviews, businesses])
    details_df = text.read_businesses(spark, businesses, on_error)
    top_df = scores.best_rated(
        scores.average_ratings(text.read_reviews(spark, reviews, on_error)), k
    )
    with staged(top_df.select("business_id", "avg_stars")) as staged_df:
        enriched_df = _materialize_and_validate(
            with_details(staged_df, details_df), on_error, details_df
        )
    result_df = enriched_df.orderBy("business_id").limit(k)
    sink.write_tsv(result_df)
    return result_df


def enrich_scores(
    spark: SparkSession,
    score_file: str,
    businesses: str,
    output: str,
    *,
    on_error: OnError = "fail",
) -> DataFrame:
    """Enrich each business's highest score in a score file with its address and categories.

    Writes ``id<TAB>address<TAB>categories<TAB>score``, sorted by id.
    """
    sink = OutputSink(spark, output, [score_file, businesses])
    max_scores_df = scores.highest_scores(text.read_scores(spark, score_file, on_error))
    details_df = text.read_businesses(spark, businesses, on_error)
    result_df = _materialize_and_validate(
        with_details(max_scores_df, details_df), on_error, details_df
    )
    sink.write_tsv(result_df.orderBy("business_id"))
    return result_df


@tidy
def ratings_in_area(
    spark: SparkSession,
    businesses: str,
    reviews: str,
    output: str,
    *,
    area: str = DEFAULT_AREA,
    on_error: OnError = "fail",
) -> DataFrame:
    """List the user and stars of every review of a business in an area.

    Writes ``user<TAB>stars``, sorted by both columns.
    """
    sink = OutputSink(spark, output, [businesses, reviews])
    businesses_df = text.read_businesses(spark, businesses, on_error)
    reviews_df = text.read_reviews(spark, reviews, on_error).drop("review_id")
    result_df = _materialize_and_validate(
        reviews_in_area(reviews_df, businesses_df, area).select("user_id", "stars"),
        on_error,
        reviews_df,
    )
    sink.write_tsv(sort_by_key(result_df, result_df.columns))
    return result_df


def average_rating(spark: SparkSession, review_table: str, output: str) -> DataFrame:
    """Save every business's mean rating as a score file.

    Writes ``id<TAB>mean``.
    """
    sink = OutputSink(spark, output, [review_table])
    result_df = materialize(
        scores.average_ratings(read_table(spark, review_table, "reviews"))
    )
    sink.write_tsv(result_df, "business_id", "avg_stars")
    return result_df


def business_ranking(spark: SparkSession, review_table: str, output: str) -> DataFrame:
    """Rank all businesses by mean rating.

    Writes ``id<TAB>mean``. Reading the files in name order yields the rows in rank order.
    """
    sink = OutputSink(spark, output, [review_table])
    result_df = scores.rank_businesses(read_table(spark, review_table, "reviews"))
    sink.write_tsv(result_df.orderBy("place"), "business_id", "avg_stars")
    return result_df


def export_ratings(
    spark: SparkSession, review_table: str, output: str, *, max_files: int = 16
) -> DataFrame:
    """Export ratings as key-sorted text files, with each business in exactly one file.

    Writes ``business<TAB>user<TAB>stars``, skipping rows whose ids contain tabs or line breaks.
    Returns a summary of the written files: ``(business_id, file_name, n_lines, sum_stars)``.
    """
    sink = OutputSink(spark, output, [review_table])
    ratings_df = scores.get_valid_ratings(read_table(spark, review_table, "reviews"))
    writable_df = ratings_df.filter(
        ~concat_ws("", "business_id", "user_id").rlike(r"[\t\r\n]")
    )
    sink.write_partitioned(
        writable_df.select("business_id", "user_id", "stars"),
        ["business_id"],
        max_files,
    )
    written_df = text.read_lines(spark, output).select(
        split_fields(col("line_text"), text.TAB).alias("fields"), "_metadata.file_name"
    )
    return written_df.groupBy(expr("fields[0] AS business_id"), "file_name").agg(
        count("*").alias("n_lines"), expr("sum(CAST(fields[2] AS DOUBLE)) AS sum_stars")
    )


def _materialize_and_validate(
    joined_df: DataFrame, on_error: OnError, probe_df: DataFrame
) -> DataFrame:
    """Materialize a join result, ensuring that the records in ``probe_df`` are validated.

    Spark skips scanning one side of a join when the other is empty, which would bypass validation.
    """
    result_df = materialize(joined_df)
    if on_error == "fail" and result_df.isEmpty():
        probe_df.count()
    return result_df


def _pair_key() -> Column:
    return format_record(ITEM_SEPARATOR, *PAIR_COLUMNS)
