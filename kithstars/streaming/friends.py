"""Streaming jobs for friend lists, friend events and mutual-friend requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.graph import mutual_counts, shared_friends
from kithstars.graph.events import LINK_COLUMNS, compute_pair_status
from kithstars.graph.lists import to_friend_lists, distinct_links
from kithstars.operators.joins import semi_join
from kithstars.operators.ranking import top_k
from kithstars.operators.relational import union_all
from kithstars.sources.buckets import bucketed_writer, find_buckets_for_keys
from kithstars.sources.paths import validate_output_path
from kithstars.sources.scratch import materialize, scratch_path
from kithstars.sources.tables import SCHEMAS, read_folders, read_table
from kithstars.sources.text import parse_adjacency_records
from kithstars.sources.versioned import VersionedTable
from kithstars.streaming.batches import (
    StreamOptions,
    append_batch,
    read_text_stream,
    read_parquet_stream,
    for_each_batch,
)

USERS = "user_a STRING, user_b STRING"

# State schema of stream_top_pairs.
SEEN = "user_id STRING, friend_id STRING"

# Output schema of stream_requests.
ANSWER = f"request_id BIGINT, {USERS}, mutual_friends STRING, mutual_count BIGINT"


def top_pairs_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``stream_top_pairs``."""
    schema = f"{USERS}, mutual_count BIGINT, pair_score BIGINT"
    return VersionedTable(spark, f"{output}/ranking", schema, PAIR_COLUMNS)


def friendship_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``stream_friendships``."""
    return VersionedTable(
        spark, output, f"{USERS}, confirmed_at TIMESTAMP", PAIR_COLUMNS
    )


def stream_top_pairs(
    spark: SparkSession, inbox: str, output: str, options: StreamOptions, *, k: int = 10
) -> StreamingQuery:
    """Maintain the top ``k`` pairs by mutual friend count as adjacency text files arrive.

    The state stores the links seen so far rather than the counts, which are quadratic in list size.
    Counts only increase, and only for IDs in a list that the batch extended, so the new ranking
    merges the previous one with the top pairs among those IDs. Links are stored twice, bucketed by
    each endpoint, so a batch reads only the buckets of the IDs it affects.
    """
    validate_output_path(spark, output, [inbox])
    ranking = top_pairs_table(spark, output)

    def read_links(key: str, filter_df: DataFrame, n_batches: int) -> DataFrame:
        paths = [f"{output}/links-by-{key}/{batch_id}" for batch_id in range(n_batches)]
        buckets = find_buckets_for_keys(spark, paths, filter_df.select(key))
        return semi_join(read_folders(spark, buckets, SEEN), filter_df, key)

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        existing_links = materialize(read_links("user_id", batch_df, batch_id))
        new_links = materialize(
            distinct_links(to_friend_lists(batch_df)).join(
                existing_links, LINK_COLUMNS, "left_anti"
            )
        )
        for key in LINK_COLUMNS:
            bucketed_writer(new_links, key).mode("overwrite").parquet(
                f"{output}/links-by-{key}/{batch_id}"
            )
        affected_links = read_links(
            "friend_id", existing_links.union(new_links), batch_id + 1
        )
        updated_pairs = mutual_counts.find_top_pairs(materialize(affected_links), k)
        candidates = union_all(updated_pairs, ranking.read(as_of=batch_id - 1)).groupBy(
            *PAIR_COLUMNS
        )
        top_pairs = top_k(
            candidates.agg(F.max("mutual_count").alias("n")), "n", PAIR_COLUMNS, k
        )
        ranking.replace(
            mutual_counts.with_pair_score(
                top_pairs.toDF(*PAIR_COLUMNS, "mutual_count")
            ),
            batch_id,
        )

    adjacency_stream = parse_adjacency_records(read_text_stream(spark, inbox, options))
    return for_each_batch(adjacency_stream, update_ranking, options)


def stream_requests(
    spark: SparkSession,
    inbox: str,
    list_table: str,
    output: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Answer mutual-friend requests against a static graph, appending to a Parquet directory.

    The graph is bucketed once at startup, and each batch reads only the buckets of its users.
    """
    validate_output_path(spark, output, [inbox, list_table])
    graph_path = scratch_path(spark, "graph")
    bucketed_writer(read_table(spark, list_table, "friend_lists"), "user_id").parquet(
        graph_path
    )

    def process_requests(requests: DataFrame, batch_id: int) -> None:
        requested_users = requests.selectExpr(
            "explode(array(user_1, user_2)) AS user_id"
        )
        buckets = find_buckets_for_keys(spark, [graph_path], requested_users)
        friend_lists = read_folders(spark, buckets, SCHEMAS["friend_lists"])
        responses = shared_friends.answer_requests(requests, friend_lists)
        append_batch(shared_friends.format_mutual_friends(responses), output, batch_id)

    return for_each_batch(
        read_parquet_stream(spark, inbox, "pair_requests", options),
        process_requests,
        options,
    )


def stream_friendships(
    spark: SparkSession, inbox: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a table of mutually confirmed friendships, deleting those that end."""
    validate_output_path(spark, output, [inbox])
    status = compute_pair_status(
        read_parquet_stream(spark, inbox, "friend_events", options)
    )
    changes = status.withColumn("deleted", ~col("confirmed"))
    return for_each_batch(
        changes, friendship_table(spark, output).upsert, options, "update"
    )
