"""Report queries that run each corpus operator on its full input table in a data directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    to_json,
)

from kithstars.llm.documents import format_spans, text_or_empty
from kithstars.llm.embedding_dedup import group_similar_vectors
from kithstars.llm.html_extraction import extract_main_text
from kithstars.llm.packing import pack_documents
from kithstars.llm.personal_data import find_personal_data
from kithstars.llm.personal_labelers import RULE_KINDS
from kithstars.llm.quality_rules import apply_quality_rules
from kithstars.llm.repeated_passages import remove_repeated_passages
from kithstars.llm.secret_candidates import RULES
from kithstars.llm.secret_scan import bootstrap_findings, fit_secret_model, scan_secrets
from kithstars.llm.sentence_pieces import encode_pieces
from kithstars.llm.simhash import group_near_duplicates
from kithstars.llm.tables import load
from kithstars.llm.tokenizing import get_tokenizer_path
from kithstars.llm.toxicity import fit_toxicity, score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"
TOXIC_SCORE = 0.7


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted_df = extract_main_text(load(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors within each label, using a cosine similarity threshold of 0.98."""
    return group_similar_vectors(load(spark, data_dir, "embeddings"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    is_holdout = crc32(col("doc_id").cast("string")) % 3 == 1
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_holdout))).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        to_json("offending").alias("offending"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    docs = load(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and filter results for each document."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = apply_quality_rules(load(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "n_removed_lines", "depleted"
    )


QUALITY_RULES_SQL = r"""WITH
docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents),
lines AS (
    SELECT *, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
           regexp_replace(trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' '),
                          '[0-9]+', '0', 'g') AS form
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(split(body, chr(10))) AS line
          FROM docs) WHERE chars > 0),
line_totals AS (
    SELECT doc_id, sum(chars) AS chars, count(*) - count(DISTINCT line) AS n_dup,
           count(*) FILTER (removed) AS n_removed, sum(if(removed, 0, chars)) AS kept_chars
    FROM (SELECT *, count(DISTINCT content) OVER (PARTITION BY source, form)
              > greatest(5, 0.002 * count(DISTINCT content) OVER (PARTITION BY source)) AS removed
          FROM lines) GROUP BY ALL),
windows AS (
    SELECT doc_id, nth, list(word) OVER (
        PARTITION BY doc_id ORDER BY nth ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM docs)),
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(nth, nth + 8))))) AS n_repeat
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(n_dup, 0) AS n_dup_lines, coalesce(n_repeat, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND kept_chars >= 0.3 * chars AS kept,
       coalesce(n_removed, 0) AS n_removed_lines, (kept_chars < 0.3 * chars) IS TRUE AS depleted
FROM docs LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    scanned_df = find_personal_data(load(spark, data_dir, "documents"))
    rule_spans = F.filter("personal_data", lambda span: span["by_rule"])
    return scanned_df.select(
        "doc_id", *_span_report_columns(col("personal_data"), rule_spans, RULE_KINDS)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""
    docs = load(spark, data_dir, "documents")
    scanned_df = scan_secrets(docs, fit_secret_model(bootstrap_findings(docs)))
    rule_spans = F.filter("secrets", lambda span: span["kind"].isin(*RULES))
    return scanned_df.select(
        "doc_id", *_span_report_columns(col("secrets"), rule_spans, RULES)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    encoded_df = encode_pieces(
        load(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    n_pieces = size("piece_ids").cast("long").alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "piece_ids", "lossless")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes and return per-document counts and a digest of the result."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _span_report_columns(
    spans: Column, rule_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
