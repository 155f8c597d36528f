"""Keyed Parquet tables with atomic, versioned commits.

A job cannot read and overwrite the same plain Parquet directory, and an interrupted overwrite
loses the table. Each change is therefore written to a new directory, which is committed once Spark
writes its ``_SUCCESS`` marker::

    0000000000-full/    full snapshot
    0000000001-delta/   upserted and deleted keys only

Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kithstars.operators.joins import semi_join
from kithstars.operators.relational import deduplicate_by_key, union_all
from kithstars.sources.buckets import bucketed_writer, read_buckets
from kithstars.sources.paths import resolve_hadoop_path, glob_paths
from kithstars.sources.tables import read_folders

# After this many deltas, the next commit compacts them into a full snapshot to keep reads cheap.
MAX_DELTAS = 16

COMMITTED_FOLDER = re.compile(r"(.*/([0-9]{10})-(full|delta))/_SUCCESS")


class Version(NamedTuple):
    """A committed snapshot or delta of a table."""

    number: int
    is_full: bool
    path: str


class VersionedTable:
    """A versioned table at ``path`` with the given DDL ``schema`` and one row per key.

    If ``bucketed``, each version is bucketed by the first key column so ``read`` can prune buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucketed: bool = False,
    ):
        self._bucketed = bucketed
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = list(keys)
        self._written: list[Version] = []

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there is none."""
        return max((version.number for version in self._committed()), default=-1)

    def existing(self) -> "VersionedTable":
        """Return this table, raising if it has no commits so a wrong path is not read as empty."""
        if self.version < 0:
            raise FileNotFoundError(f"{self._path} holds no committed table")
        return self

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default: latest). A new table reads as empty.

        If ``only`` is given, the result is semi-joined to it on the first key column.
        """
        return self._resolve(self._chain(as_of), only)

    def create(self, df: DataFrame) -> None:
        """Commit ``df`` as version 0 unless the table already exists."""
        if self.version < 0:
            self.replace(df, 0)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as a full snapshot. See ``upsert`` for ``version``."""
        version_number = self._number(version)
        previous_chain = self._chain(version_number - 1)
        self._write(df.select(*self._columns), version_number, is_full=True)
        if previous_chain:
            self._remove_own_versions(before=previous_chain[0].number)

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys where ``deleted`` is true.

        ``version`` defaults to the next version number. Passing the latest number overwrites that
        version, which makes micro-batch replays idempotent.
        """
        version_number = self._number(version)
        chain = self._chain(version_number - 1)
        deleted_expr = "deleted" if "deleted" in changes.columns else "false AS deleted"
        delta = changes.selectExpr(
            *self._columns, deleted_expr, f"{version_number}L AS version"
        )
        if not chain:
            self.replace(delta.filter("NOT deleted"), version_number)
        elif len(chain) > MAX_DELTAS:
            self.replace(self._apply(self._resolve(chain), delta), version_number)
        else:
            self._write(delta, version_number, is_full=False)

    def _number(self, requested: int | None) -> int:
        latest = self.version
        if requested is not None and requested < latest:
            raise ValueError(
                f"{self._path} is at version {latest} and cannot take version {requested};"
                " a stream must keep its table and its checkpoint together"
            )
        return latest + 1 if requested is None else requested

    def _committed(self) -> list[Version]:
        matches = map(
            COMMITTED_FOLDER.fullmatch,
            glob_paths(self._spark, f"{self._path}/*/_SUCCESS"),
        )
        return sorted(Version(int(m[2]), m[3] == "full", m[1]) for m in matches if m)

    def _chain(self, as_of: int | None) -> list[Version]:
        """Return the latest full snapshot and its subsequent deltas, up to version ``as_of``."""
        visible = [v for v in self._committed() if as_of is None or v.number <= as_of]
        start = max(
            (index for index, v in enumerate(visible) if v.is_full),
            default=len(visible),
        )
        return visible[start:]

    def _resolve(
        self, chain: list[Version], only: DataFrame | None = None
    ) -> DataFrame:
        key = self._keys[0]
        filter_keys = None if only is None else only.select(key)

        def read_versions(versions: list[Version], schema: str) -> DataFrame:
            paths = [version.path for version in versions]
            if self._bucketed and paths:
                df = union_all(
                    *[read_buckets(self._spark, p, schema, filter_keys) for p in paths]
                )
            else:
                df = read_folders(self._spark, paths, schema)
            return df if only is None or not paths else semi_join(df, only, key)

        snapshot = read_versions(chain[:1], self._schema)
        deltas = chain[1:]
        if not deltas:
            return snapshot
        changes = read_versions(
            deltas, f"{self._schema}, deleted BOOLEAN, version BIGINT"
        )
        if len(deltas) > 1:
            changes = deduplicate_by_key(changes, self._keys, by=["version"])
        return self._apply(snapshot, changes)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = snapshot.join(changes, self._keys, "left_anti").select(
            *self._columns
        )
        return unchanged_df.union(changes.filter("NOT deleted").select(*self._columns))

    def _write(self, df: DataFrame, version_number: int, is_full: bool) -> None:
        path = f"{self._path}/{version_number:010d}-{'full' if is_full else 'delta'}"
        writer = bucketed_writer(df, self._keys[0]) if self._bucketed else df.write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        for key in self._keys:
            writer = writer.option(f"parquet.enable.dictionary#{key}", "false")
        writer.mode("overwrite").parquet(path)
        self._written.append(Version(version_number, is_full, path))

    def _remove_own_versions(self, before: int) -> None:
        """Delete superseded versions, but only those written by this instance."""
        while self._written and self._written[0].number < before:
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self._written.pop(0).path
            )
            file_system.delete(hadoop_path, True)
