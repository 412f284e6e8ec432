"""Ranking order shared by the "most first" analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranked(df: DataFrame, measure: str, label: str) -> DataFrame:
    """Sort by ``measure`` descending (NULLs last), ties by ``label`` ascending (NULL first).

    Strings compare in binary (code point) order, which is Spark's default.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_first())
