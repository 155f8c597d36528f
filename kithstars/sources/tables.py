"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kithstars.sources.scratch import ScratchFolder

LINES_SCHEMA = "line_id BIGINT, line_text STRING"
REVIEW_SCHEMA = "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE"
EVENT_SCHEMA_TEMPLATE = (
    "event_id BIGINT, event_kind STRING, {}, event_at TIMESTAMP, received_at TIMESTAMP"
)

SCHEMAS = {
    "adjacency_lines": LINES_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
    "score_lines": LINES_SCHEMA,
    "friend_lists": "user_id STRING, friends ARRAY<STRING>",
    "reviews": REVIEW_SCHEMA,
    "businesses": "business_id STRING, full_address STRING, categories STRING",
    "pair_requests": "request_id BIGINT, user_1 STRING, user_2 STRING",
    "areas": "area_id BIGINT, area_text STRING",
    "account_links": "member_id STRING, reviewer_id STRING",
    "held_reviews": "held_id BIGINT, user_id STRING, business_id STRING, stars DOUBLE",
    "review_events": EVENT_SCHEMA_TEMPLATE.format(REVIEW_SCHEMA),
    "friend_events": EVENT_SCHEMA_TEMPLATE.format("user_id STRING, friend_id STRING"),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema of ``table_name``, skipping schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


def read_folders(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def load_all(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read several tables from the data directory."""
    return [load(spark, data_dir, table_name) for table_name in table_names]


def export_text_files(
    spark: SparkSession, data_dir: str, table_name: str
) -> ScratchFolder:
    """Export a table of raw lines, unchanged, to text files in a new scratch directory."""
    scratch_dir = ScratchFolder(spark, table_name)
    load(spark, data_dir, table_name).select("line_text").write.text(scratch_dir.path)
    return scratch_dir
