"""Streaming jobs for reviews and review events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from kithstars.jobs.merges import review_store
from kithstars.operators.joins import lookup
from kithstars.ratings import events
from kithstars.ratings.areas import DEFAULT_AREA, business_ids_in_area
from kithstars.ratings.businesses import with_details
from kithstars.ratings.scores import average_ratings, best_rated
from kithstars.sources.paths import validate_output_path
from kithstars.sources.scratch import materialize
from kithstars.sources.tables import SCHEMAS, read_table
from kithstars.sources.text import parse_review_records
from kithstars.sources.versioned import VersionedTable
from kithstars.streaming.batches import (
    StreamOptions,
    append_batch,
    read_text_stream,
    read_parquet_stream,
    for_each_batch,
)

MEAN = "n_reviews BIGINT, avg_stars DOUBLE"


def top_rated_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``stream_top_rated``."""
    return VersionedTable(
        spark, output, f"{SCHEMAS['businesses']}, {MEAN}", ["business_id"]
    )


def daily_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``stream_daily_ratings``."""
    schema = f"business_id STRING, review_day DATE, {MEAN}, n_late BIGINT"
    return VersionedTable(spark, output, schema, ["business_id", "review_day"])


def current_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of ``stream_current_ratings``."""
    return VersionedTable(
        spark, f"{output}/means", f"business_id STRING, {MEAN}", ["business_id"]
    )


def stream_ratings_in_area(
    spark: SparkSession,
    inbox: str,
    business_table: str,
    output: str,
    options: StreamOptions,
    *,
    area: str = DEFAULT_AREA,
) -> StreamingQuery:
    """Append reviews of businesses in ``area`` to a Parquet directory as text files arrive."""
    validate_output_path(spark, output, [inbox, business_table])
    area_business_ids = materialize(
        business_ids_in_area(read_table(spark, business_table, "businesses"), area)
    )

    def append_area_reviews(reviews: DataFrame, batch_id: int) -> None:
        append_batch(
            lookup(reviews, area_business_ids, "business_id", "left_semi"),
            output,
            batch_id,
        )

    return for_each_batch(
        _read_review_stream(spark, inbox, options), append_area_reviews, options
    )


def stream_top_rated(
    spark: SparkSession,
    inbox: str,
    business_table: str,
    output: str,
    options: StreamOptions,
    *,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the ``k`` top-rated businesses and their details as review text files arrive.

    The state is a sum and a count per business. A top business's average can drop below any other,
    so each batch ranks all businesses within the streaming query and stages only the top ``k``.
    """
    validate_output_path(spark, output, [inbox, business_table])
    businesses = read_table(spark, business_table, "businesses")
    output_table = top_rated_table(spark, output)

    def update_ranking(top_businesses: DataFrame, batch_id: int) -> None:
        output_table.replace(with_details(top_businesses, businesses), batch_id)

    averages = average_ratings(_read_review_stream(spark, inbox, options))
    return for_each_batch(best_rated(averages, k), update_ranking, options, "complete")


def stream_daily_ratings(
    spark: SparkSession, inbox: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain daily post counts and average ratings, updating a day when late events arrive."""
    validate_output_path(spark, output, [inbox])
    daily_ratings = events.daily_ratings(
        read_parquet_stream(spark, inbox, "review_events", options)
    )
    return for_each_batch(
        daily_ratings, daily_table(spark, output).upsert, options, "update"
    )


def stream_current_ratings(
    spark: SparkSession, inbox: str, output: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain each business's average rating as reviews are posted, edited and deleted.

    The state is a review store and a histogram of star ratings per business. Each batch reads only
    the buckets of its own reviews and businesses and applies its deltas to the integer counts.
    This avoids accumulating rounding errors or re-aggregating all of a business's reviews.
    """
    validate_output_path(spark, output, [inbox])
    reviews_table = review_store(spark, f"{output}/reviews", bucketed=True)
    schema = "business_id STRING, stars DOUBLE, n BIGINT"
    counts_table = VersionedTable(
        spark, f"{output}/tallies", schema, events.RATING_COLUMNS, bucketed=True
    )
    averages_table = current_table(spark, output)

    def update_ratings(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            events.review_updates(
                reviews_table.read(batch_id - 1, only=batch_df), batch_df
            )
        )
        count_deltas = materialize(events.rating_changes(updates))
        partial_counts = counts_table.read(batch_id - 1, only=count_deltas).union(
            count_deltas
        )
        counts = materialize(
            partial_counts.groupBy(*events.RATING_COLUMNS).agg(F.sum("n").alias("n"))
        )
        averages = counts.groupBy("business_id").agg(
            expr("sum(n) AS n_reviews"),
            expr("try_divide(sum(n * stars), sum(n)) AS avg_stars"),
            expr("sum(n) = 0 AS deleted"),
        )
        reviews_table.upsert(updates, batch_id)
        counts_table.upsert(counts.withColumn("deleted", col("n") == 0), batch_id)
        averages_table.upsert(averages, batch_id)

    return for_each_batch(
        read_parquet_stream(spark, inbox, "review_events", options),
        update_ratings,
        options,
    )


def _read_review_stream(
    spark: SparkSession, inbox: str, options: StreamOptions
) -> DataFrame:
    """Stream reviews, dropping malformed lines because they would fail the query on every restart."""
    return parse_review_records(
        read_text_stream(spark, inbox, options), on_error="drop"
    )
