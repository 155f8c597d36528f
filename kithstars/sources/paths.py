"""Path checks that work on every file system Spark can read."""

import os
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class OutputOverlapsInput(ValueError):
    """Raised when an output would overwrite or write into a path that the job depends on."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of existing paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def validate_output_path(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise if the output path equals, contains or is inside an input path. Inputs may be globs."""
    target = _canonicalize_path(spark, output_path)
    for input_path in input_paths:
        for path in glob_paths(spark, input_path) or [input_path]:
            source = _canonicalize_path(spark, path)
            if source.startswith(target) or target.startswith(source):
                raise OutputOverlapsInput(
                    f"the output {output_path} overlaps {input_path}"
                )


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return a canonical URI with a trailing slash, so prefix checks match whole path segments."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    scheme, uri_path = uri.getScheme(), uri.getPath()
    if scheme == "file":
        uri_path = os.path.realpath(uri_path)
    return f"{scheme}://{uri.getAuthority() or ''}{uri_path.rstrip('/')}/"
