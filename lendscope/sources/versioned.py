"""A Parquet table whose every rewrite becomes visible at once.

Each write becomes a new ``version=NNNNNNNN`` folder below the table folder,
by renaming a finished folder. Readers take the highest version that has
Spark's ``_SUCCESS`` marker, so a reader sees either the old table or the new
one, never a mix, and a failed write leaves the old version current. Of two
writers of the same version one fails, on file systems that rename atomically. Earlier versions stay
as history; removing them is left to the table's owner.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table: str, committed_only: bool) -> list[int]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        match = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and match:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done or not committed_only:
                out.append(int(match.group(1)))
    return sorted(out)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers whose write completed, ascending."""
    return _versions(spark, table, committed_only=True)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return f"{table.rstrip('/')}/version={versions[-1]:08d}" if versions else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of the table, or None if none was committed yet."""
    path = latest_version_path(spark, table)
    return spark.read.parquet(path) if path else None


def next_version(spark: SparkSession, table: str) -> int:
    """The number after every version, including one that a failed write left."""
    versions = _versions(spark, table, committed_only=False)
    return versions[-1] + 1 if versions else 1


def write_new_version(spark: SparkSession, df: DataFrame, table: str, version: int | None = None) -> str:
    """Write ``df`` as ``version`` (default: the next one) and return its folder.

    The files are written aside and the finished folder is renamed, which fails
    if the version has come to exist meanwhile. ``FileExistsError`` then tells a
    writer that took its number before reading the table that it read an old state.
    """
    version = next_version(spark, table) if version is None else version
    path = f"{table.rstrip('/')}/version={version:08d}"
    staged = f"{table.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    fs, source, jvm = _fs(spark, staged)
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(source), fs.makeQualified(target), options)
    except Py4JJavaError as error:
        if not fs.exists(target):
            raise
        fs.delete(source, True)
        raise FileExistsError(path) from error
    return path
