"""A five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema, with ``n_chars`` recomputed from the updated text;
other columns are dropped. Nulls in ``doc_id``, ``lang`` and ``source`` pass through. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from kithstars.llm.packing import pack_documents
from kithstars.llm.quality_rules import apply_quality_rules
from kithstars.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from kithstars.llm.repeated_passages import remove_repeated_passages
from kithstars.llm.secret_scan import bootstrap_findings, fit_secret_model, scan_secrets
from kithstars.llm.simhash import drop_near_duplicates
from kithstars.llm.tables import CompressedScratchTable, load
from kithstars.llm.tokenizing import get_tokenizer_path
from kithstars.sources.scratch import tidy


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are null, empty or fail the quality rules."""
    return _to_documents(apply_quality_rules(docs).filter("kept"), "clean_text")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (SimHash distance <= 3), keeping the smallest id."""
    return drop_near_duplicates(
        _to_documents(docs, "text"), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200 bytes or more, and drop documents left blank as a result."""
    is_emptied = (size("removed_spans") > 0) & ~col("kept_text").rlike(r"\S")
    return _to_documents(
        remove_repeated_passages(docs).filter(~is_emptied), "kept_text"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped; null text becomes ''."""
    model = fit_secret_model(bootstrap_findings(docs))
    return _to_documents(scan_secrets(docs, model), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids, packed into sequences of 4,096 tokens."""
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is written as Parquet to shared storage and read back by the next stage.
    """
    docs = load(spark, sf_dir, "documents")
    stage_table = None
    for _, stage in STAGES:
        write_table = (
            CompressedScratchTable if stage_table is None else stage_table.replace
        )
        stage_table = write_table(stage(spark, docs, sf_dir))
        docs = stage_table.rows
    return docs


def _to_documents(df: DataFrame, text_col: str) -> DataFrame:
    n_chars = length(text_col).cast("long").alias("n_chars")
    return df.select("doc_id", col(text_col).alias("text"), "lang", "source", n_chars)
