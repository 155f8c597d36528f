"""Global running totals computed without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kithstars.llm.arrays import lengths_to_offsets
from kithstars.llm.batches import Columns, map_batches
from kithstars.llm.tables import CompressedScratchTable


def with_exclusive_running_total(
    df: DataFrame, value_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the sum of ``value_column`` over all preceding rows as ``output_column``.

    ``order_by`` must have no ties. Each range partition computes a local running total, which is
    then offset by the sum of the preceding partitions. Only one sum per partition is collected.
    """

    def add_local_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_total = 0
        for batch in batches:
            totals = running_total + lengths_to_offsets(batch[value_column].to_numpy())
            running_total = totals[-1]
            yield *batch.columns, totals[:-1], np.full(
                len(batch), TaskContext.get().partitionId()
            )

    schema = ", ".join(
        [*map(" ".join, df.dtypes), f"{output_column} BIGINT", "sort_range INT"]
    )
    local_totals_df = CompressedScratchTable(
        map_batches(df.orderBy(*order_by), add_local_totals, schema)
    ).rows
    partition_sums = dict(
        local_totals_df.groupBy("sort_range").sum(value_column).collect()
    )
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{total}L' for total in offsets)})[sort_range]")
    return local_totals_df.withColumn(output_column, col(output_column) + offset).drop(
        "sort_range"
    )
