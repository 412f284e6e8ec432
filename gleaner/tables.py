"""The four stored tables as lazy DataFrames.

A folder of stored tables holds one Parquet file or directory per table, named
``<table>.parquet``. A directory may hold versions of the table, of which the latest finished
one counts (see :mod:`gleaner.sources.store`). Analyses accept either such a folder or a :class:`Tables` value,
so callers can pass frames that come from anywhere (a catalog, JDBC, a test).

Tables opened from a folder are read on first use only, so a query that needs one table
does not list files or read footers of the other three.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .schemas import MANIFEST
from .sources.files import finished_versions

TABLE_NAMES: tuple[str, ...] = tuple(s.name for s in MANIFEST)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Spark's readers skip such a folder unless they are given its path.
VERSION = "_version-"


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table's rows are: its latest finished version, or the folder itself."""
    path = table_path(root, name)
    versions = finished_versions(spark, path, VERSION)
    return f"{path}/{versions[-1]}" if versions else path


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; nested batch folders written by appends are included."""
    return spark.read.option("recursiveFileLookup", "true").parquet(current_path(spark, root, name))


class Tables:
    """Providers, receivers, food listings and claims as DataFrames."""

    def __init__(
        self,
        providers: DataFrame | None = None,
        receivers: DataFrame | None = None,
        food_listings: DataFrame | None = None,
        claims: DataFrame | None = None,
        *,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        self._frames = {
            "providers": providers,
            "receivers": receivers,
            "food_listings": food_listings,
            "claims": claims,
        }
        self._loader = loader
        self._summaries: dict[str, DataFrame] = {}
        missing = [k for k, v in self._frames.items() if v is None]
        if missing and loader is None:
            raise ValueError(f"no frame and no loader for: {', '.join(missing)}")

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            raise KeyError(name)
        if self._frames[name] is None:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def providers(self) -> DataFrame:
        return self.get("providers")

    @property
    def receivers(self) -> DataFrame:
        return self.get("receivers")

    @property
    def food_listings(self) -> DataFrame:
        return self.get("food_listings")

    @property
    def claims(self) -> DataFrame:
        return self.get("claims")

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other frames (summaries are dropped)."""
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise KeyError(", ".join(sorted(unknown)))
        values = {k: frames.get(k, v) for k, v in self._frames.items()}
        return Tables(**values, loader=self._loader)

    def has_summary(self, name: str) -> bool:
        return name in self._summaries

    def summary(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived frame shared by several analyses: the precomputed one, else built."""
        if name in self._summaries:
            return self._summaries[name]
        return build()

    def with_summaries(self, **frames: DataFrame) -> "Tables":
        """A copy carrying precomputed summaries, e.g. checkpointed aggregates that a
        batch of analyses reuses instead of scanning the claims again."""
        out = Tables(**self._frames, loader=self._loader)
        out._summaries = {**self._summaries, **frames}
        return out


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Open the four stored tables under ``root``; each is read when first used."""
    return Tables(loader=lambda name: read_stored(spark, root, name))


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    if isinstance(source, Tables):
        return source
    return load_tables(spark, source)
