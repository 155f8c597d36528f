"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives Spark accurate size
statistics for join planning. Each scratch folder gets a unique random name under
``spark.checkpoint.dir``, and only those folders are ever deleted.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kithstars.sources.paths import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

_current_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "open_scope", default=None
)
_folders_created_in_call: ContextVar[list[ScratchFolder]] = ContextVar("made_in_call")


class ScratchFolder:
    """A temporary folder under the active scope, or the checkpoint directory if there is none.

    As a context manager, it returns its path on entry and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        scope = _current_scope.get()
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{scope.path if scope else get_checkpoint_dir(spark)}/{self.name}"
        self.discarded = False

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the folder and its contents."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        self.discarded = True


class ScratchTable:
    """A DataFrame materialized in a scratch folder, with metrics observed during the write.

    ``rows`` reads the written table. ``metrics`` holds the value of each aggregate passed as a
    keyword argument.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._folder = ScratchFolder(rows.sparkSession, "table")
        _folders_created_in_call.get([]).append(self._folder)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *[c.alias(name) for name, c in metrics.items()]
            )
        self.path = self._folder.path
        self._store(rows)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self.path)
        self.metrics = observation.get if metrics else {}

    def replace(self, rows: DataFrame, **metrics: Column) -> ScratchTable:
        """Write the next iteration's state to a new table, then delete this one."""
        new_table = type(self)(rows, **metrics)
        self.discard()
        return new_table

    def discard(self) -> None:
        """Delete the table, invalidating any DataFrames that read it."""
        self._folder.discard()

    def _store(self, rows: DataFrame) -> None:
        _write(rows, self.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, avoiding downstream recomputation."""
    return ScratchTable(rows).rows


def tidy(analysis: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate an analysis to clean up its scratch tables, except those that its result reads.

    On failure, all of them are deleted. Retained tables pass to the calling analysis, if any.
    """

    @wraps(analysis)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        created_folders: list[ScratchFolder] = []
        referenced_names: set[str] = set()
        token = _folders_created_in_call.set(created_folders)
        try:
            result = analysis(*args, **kwargs)
            if created_folders:
                referenced_names = {
                    part for file in result.inputFiles() for part in file.split("/")
                }
            return result
        finally:
            _folders_created_in_call.reset(token)
            for folder in created_folders:
                if folder.name in referenced_names:
                    _folders_created_in_call.get([]).append(folder)
                elif not folder.discarded:
                    folder.discard()

    return wrapper


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return ScratchFolder(spark, label).path


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` in a scratch folder, deleting it on exit even if the write or block fails.

    The staged data is read with the ``reader`` session, which defaults to ``rows.sparkSession``.
    """
    spark = reader or rows.sparkSession
    with ScratchFolder(spark, "stage") as path:
        _write(rows, path)
        yield spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables created inside the block on exit.

    Results may read those tables, so write or collect them before leaving the block.
    """
    folder = ScratchFolder(spark, "run")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.discard()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


def _write(rows: DataFrame, path: str) -> None:
    # These tables are mostly ids and read only a few times, so dictionary encoding is not worth it.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="kithstars-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir
