"""Helpers for building small test inputs and reading job outputs."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithstars.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def timestamp_at_hour(hours):
    """Return the timestamp ``hours`` hours after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_arrow_table(rows, schema):
    fields = [
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    arrow_schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_parquet_file(path, table_name, rows):
    """Write rows to one Parquet file with the schema of ``table_name`` and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[table_name]), path)
    return str(path)


def write_data_folder(data_dir, **tables):
    """Write every table to ``data_dir``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_parquet_file(table_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)


def write_text_file(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_lines_by_file(output_dir):
    """Return the lines of each part file in ``output_dir``, ordered by file name."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [path.read_text(encoding="utf-8").split("\n")[:-1] for path in part_files]


def read_output_lines(output_dir):
    return [line for lines in read_lines_by_file(output_dir) for line in lines]


def make_symmetric_friend_lists(pairs):
    """Build friend-list rows in which the two users of each pair list each other."""
    return [(str(u), [str(v)]) for a, b in pairs for u, v in ((a, b), (b, a))]
