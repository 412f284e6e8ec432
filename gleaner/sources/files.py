"""Paths and finished versions in whatever file system holds the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if it doesn't exist or is a file."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return [f.getPath().getName() for f in fs.listStatus(p)]


def finished_versions(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the versions under ``path`` whose writing has ended, oldest first."""
    names = sorted(n for n in names_in(spark, path) if n.startswith(prefix))
    return [n for n in names if path_exists(spark, f"{path}/{n}/_SUCCESS")]


def next_version(spark: SparkSession, path: str, prefix: str) -> int:
    """A number above that of every version under ``path``, finished or not."""
    numbers = [n.removeprefix(prefix).split("-")[0] for n in names_in(spark, path) if n.startswith(prefix)]
    return max(map(int, numbers), default=0) + 1
