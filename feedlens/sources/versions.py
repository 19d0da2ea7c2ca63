"""Numbered, write-once versions of a table under one root folder.

Layout: ``<root>/<part>/v=00000042/`` holding Parquet files and a ``_SUCCESS`` marker.
A version counts as complete only once its marker exists, so a reader never picks up a
half-written version, and rewriting a version number replaces it whole.  The listing
goes through the Hadoop FileSystem of the path, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def version_path(root: str, part: str, version: int) -> str:
    return f"{root.rstrip('/')}/{part}/v={version:08d}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def complete_versions(spark: SparkSession, root: str, part: str) -> list[int]:
    """Version numbers under ``root/part`` whose write finished, ascending."""
    fs, base, jvm = _fs_and_path(spark, f"{root.rstrip('/')}/{part}")
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, part: str,
                   below: int | None = None) -> int | None:
    """Newest complete version, optionally the newest strictly below ``below``."""
    versions = [v for v in complete_versions(spark, root, part)
                if below is None or v < below]
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str, part: str, version: int) -> str:
    """Write ``df`` as version ``version`` (replacing a previous attempt) and return it."""
    path = version_path(root, part, version)
    df.write.mode("overwrite").parquet(path)
    return path


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) so a file stream can watch it before data lands."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return fs.exists(hpath)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.delete(hpath, True)
