"""Document join keys, which let findings be shuffled without the text and joined back later."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

# Documents are keyed by id and content hash, since ids may be null or duplicated.
KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id BIGINT, key_hash BIGINT"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty(column))


def document_key(*extra_cols: str) -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions from ``doc_id``, ``text`` and ``extra_cols``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(-1)).alias("key_id"),
        xxhash64("doc_id", text_or_empty(), *extra_cols).alias("key_hash"),
    ]


def with_findings(
    docs_df: DataFrame,
    findings_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    *extra_cols: str,
) -> DataFrame:
    """Left-join findings to documents and add the columns returned by ``derive_columns``.

    ``findings_df`` must have at most one row per ``document_key(*extra_cols)``. ``derive_columns``
    receives that row as a struct (null if unmatched) and may also reference the document's columns.
    Findings are never broadcast: they grow with the corpus, and their compressed size is a poor
    estimate of their size in memory.
    """
    left_keys = [unique_column_name(docs_df, f"own_{name}") for name in KEY_COLUMNS]
    right_keys = [unique_column_name(docs_df, f"found_{name}") for name in KEY_COLUMNS]
    struct_col = unique_column_name(docs_df, "found")
    packed_df = findings_df.select(
        *KEY_COLUMNS, struct(*findings_df.drop(*KEY_COLUMNS).columns)
    ).toDF(*right_keys, struct_col)
    keyed_df = docs_df.withColumns(dict(zip(left_keys, document_key(*extra_cols))))
    join_condition = [col(a) == col(b) for a, b in zip(left_keys, right_keys)]
    joined_df = keyed_df.join(packed_df.hint("merge"), join_condition, "left")
    return joined_df.withColumns(dict(derive_columns(col(struct_col)))).drop(
        *left_keys, *right_keys, struct_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
