"""Test helpers for counting rows written to intermediate tables."""

from contextlib import contextmanager

import pytest

from kithstars.sources import scratch


@contextmanager
def recorded_writes():
    """Yield a list recording (column names, row count) for each table written in the block."""
    writes, original_write = [], scratch._write

    def write_and_count(df, path):
        original_write(df, path)
        written_df = df.sparkSession.read.schema(df.schema).parquet(path)
        writes.append((set(df.columns), written_df.count()))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write", write_and_count)
        yield writes


def get_written_rows(writes, *columns):
    """Return the total row count of recorded writes that include all the given columns."""
    return sum(
        row_count
        for written_columns, row_count in writes
        if written_columns >= set(columns)
    )
