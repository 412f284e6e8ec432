"""A folder of stored tables on shared storage, with all-or-nothing writes.

Layout: one directory per table, ``<root>/<table>.parquet``, which
:func:`~gleaner.tables.load_tables` reads. Parquet has no transactions, so each kind of write
has one step that makes it count:

* A table is created or replaced by writing a new version in full, ``_version-<number>-<id>``
  inside the table's directory. Spark ends a write with an empty file ``_SUCCESS``; readers
  take the latest version that has one. A job that stops at any moment before leaves the old
  version in use. Superseded versions stay until someone clears them, so a mistaken
  replacement costs nothing.
* An append is written into a hidden staging folder inside the version (``_staging-<id>``),
  then renamed to ``batch-<id>``. Readers scan the version recursively. The rename is atomic on
  HDFS and other file systems with atomic directory rename; on object stores without one, use a
  table format with its own commit protocol instead.

One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import TableSpec
from ..tables import VERSION, current_path, read_stored, table_path
from .files import finished_versions, hadoop_path, names_in, next_version


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself and no longer needs."""
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


def write_counted(df: DataFrame, path: str, mode: str, folders: str | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written, in the same pass.

    With ``folders`` each value of that column gets a folder of its own.

    Observed metrics are matched by name, so each write gets its own name and
    concurrent writes from several threads cannot swap counts.
    """
    obs = Observation(f"written-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path, partitionBy=folders)
    return int(obs.get["rows"])


RESULT = "version-"


class VersionedResult:
    """A small result that is published again and again under ``path``.

    Each publication is a folder of its own with the next number, so readers always find a
    finished one. Of those that this object wrote, it keeps the last :data:`KEPT`.
    """

    KEPT = 3

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: list[str] = []

    def publish(self, df: DataFrame) -> None:
        number = next_version(self.spark, self.path, RESULT)
        folder = f"{self.path}/{RESULT}{number:012d}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        self._written.append(folder)
        while len(self._written) > self.KEPT:
            remove_written(self.spark, self._written.pop(0))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The latest finished version of a :class:`VersionedResult`."""
    versions = finished_versions(spark, path, RESULT)
    if not versions:
        raise FileNotFoundError(f"nothing has been published under {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")


@dataclass(frozen=True)
class StagedBatch:
    table: str
    path: str
    rows: int


class TableStore:
    """Stored tables under ``root``; every method runs Spark jobs, never driver loops."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return table_path(self.root, table)

    def exists(self, table: str) -> bool:
        """Whether the table's folder holds more than the remains of an unfinished job."""
        path = self.path(table)
        rows = any(not n.startswith(("_", ".")) for n in names_in(self.spark, path))
        return rows or bool(finished_versions(self.spark, path, VERSION))

    def read(self, table: str) -> DataFrame:
        return read_stored(self.spark, self.root, table)

    def create(self, spec: TableSpec) -> bool:
        """Create ``spec``'s table empty, with its declared schema, unless it exists."""
        if self.exists(spec.name):
            return False
        self.replace(spec.name, self.spark.createDataFrame([], spec.schema))
        return True

    def replace(self, table: str, df: DataFrame, folders: str | None = None) -> int:
        """Replace the table's rows and schema with ``df``; returns the rows written.

        Until the last row is written the table stays as it was, also for good if that fails.
        ``folders`` names a column that only deals the rows into folders and isn't stored.
        """
        path = self.path(table)
        number = next_version(self.spark, path, VERSION)
        return write_counted(df, f"{path}/{VERSION}{number:012d}-{uuid.uuid4().hex}", "errorifexists", folders)

    def stage(self, table: str, df: DataFrame) -> StagedBatch:
        """Write ``df`` into a hidden staging folder of the table, invisible to readers.

        If the write fails, what it left in that folder is removed.
        """
        path = f"{current_path(self.spark, self.root, table)}/_staging-{uuid.uuid4().hex}"
        try:
            rows = write_counted(df, path, "errorifexists")
        except Exception:
            remove_written(self.spark, path)
            raise
        return StagedBatch(table, path, rows)

    def read_staged(self, staged: StagedBatch) -> DataFrame:
        return self.spark.read.parquet(staged.path)

    def commit(self, staged: StagedBatch) -> int:
        """Make a staged batch part of the table in one rename; returns its rows."""
        fs, src = hadoop_path(self.spark, staged.path)
        _, dst = hadoop_path(self.spark, f"{staged.path.rpartition('/')[0]}/batch-{uuid.uuid4().hex}")
        if not fs.rename(src, dst):
            raise OSError(f"could not commit staged batch {staged.path}")
        return staged.rows

    def discard(self, staged: StagedBatch) -> None:
        """Remove a staging folder that this process wrote and did not commit."""
        fs, p = hadoop_path(self.spark, staged.path)
        fs.delete(p, True)

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df`` whole or not at all; returns the rows appended."""
        return self.commit(self.stage(table, df))
