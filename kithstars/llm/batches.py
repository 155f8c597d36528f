"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithstars.llm.arrays import find_run_starts, slice_by_budget

# Bytes of text per Python batch. Intermediate arrays are tens of times larger.
BATCH_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column sequences in ``schema`` order."""
    _add_library_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to non-null strings or lists.

    Only ``input_col`` is serialized to Python, so the other columns can still be pruned.
    """
    _add_library_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_budget(_value_sizes(values), BATCH_BYTES):
                yield _to_record_batch(
                    func(values[chunk]), arrow_schema
                ).to_struct_array()

    result = compute_columns(input_col)
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``budget`` bytes, or a single value."""
    for batch in batches:
        for chunk in slice_by_budget(_value_sizes(batch[column]), budget):
            yield batch[chunk]


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric ``key_cols`` so that no group spans two batches.

    Yields each batch with its group offsets. Unlike ``applyInArrow``, this handles thousands of
    small groups in one call. The caller must ensure that group sizes are bounded.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = _group_offsets(batch, key_cols)[-2]
        if (
            last_start
            or pending
            and pending[-1].select(key_cols)[:1] != batch.select(key_cols)[:1]
        ):
            aligned_batch = pa.concat_batches([*pending, batch[:last_start]])
            yield aligned_batch, _group_offsets(aligned_batch, key_cols)
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending), np.array([0, sum(map(len, pending))])


def _group_offsets(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    return np.append(
        find_run_starts(*[batch[name].to_numpy() for name in key_cols]), len(batch)
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Allow local-mode workers to import the library from a source checkout."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
