"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithstars.llm.tables import SCHEMAS

SYLLABLES = "ba ke li mo nu pra ste tion ver un da é ñi zü ro fa gi ho ju wa".split()

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key_id key_hash own_key_id found_key_hash found row data start end score kept
fingerprint group ids host lines content spans secrets n_words kind value vector node""".split()


def prose(seed, n_words=60):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def table(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def make_documents(spark, texts):
    """Build a documents DataFrame with a single source and sequential IDs starting at 0."""
    return table(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)], "documents"
    )


def make_edge_case_rows():
    """Return rows covering nulls in each column, empty/blank/long texts and duplicate rows/IDs."""
    return [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \t\n\r", "en", "web", 4),
        (None, prose(4), "en", "web", None),
        (5, prose(5), "en", None, None),
        (6, prose(6), "de", "news", None),
        (6, prose(6), "de", "news", None),
        (6, prose(7), "de", "news", None),
        (8, prose(8, 40_000), "fr", "books", None),
        (9, "日本語 😀 \x00 naïve café " * 30, "ja", "web", None),
        (10, "x" * 30_000, "en", "web", None),
        (-1, "one", "en", "web", 3),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(table(spark, make_edge_case_rows(), "documents"))


def read_stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def reference_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
