"""Corpus table schemas and loading, and scratch storage for corpus-sized intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.session import configured
from kithstars.sources.scratch import ScratchTable
from kithstars.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

DISK_SAVING_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class CompressedScratchTable(ScratchTable):
    """A zstd-compressed scratch table whose shuffle files are cleaned up after the write."""

    def _store(self, df: DataFrame) -> None:
        with configured(df.sparkSession, DISK_SAVING_SETTINGS):
            super()._store(df)
