"""The catalog of the thirteen numbered analyses and a by-name runner.

Each entry carries its position, a title, the DataFrame function, and a chart hint:
``"bar"`` means the first column is a category and the others are bar heights. The
hint travels with the result as metadata on the first column, so a front end can
decide how to draw it without knowing the analysis.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import analyses as A
from ..tables import Tables


@dataclass(frozen=True)
class Analysis:
    position: int
    name: str
    title: str
    function: Callable[..., DataFrame]
    chart: str | None = None
    defaults: dict = field(default_factory=dict)
    ordered: bool = False


ANALYSES: tuple[Analysis, ...] = (
    Analysis(1, "providers_per_city", "Providers per city", A.providers_per_city),
    Analysis(2, "quantity_by_provider_type", "Quantity listed by provider type",
             A.quantity_by_provider_type, "bar", ordered=True),
    Analysis(3, "provider_contacts", "Provider contacts in a city", A.provider_contacts,
             defaults={"city": A.DEFAULT_CONTACT_CITY}),
    Analysis(4, "claims_per_receiver", "Receivers with the most claims", A.claims_per_receiver,
             "bar", ordered=True),
    Analysis(5, "available_quantity", "Total quantity still available", A.available_quantity),
    Analysis(6, "listings_per_location", "Listings per location", A.listings_per_location,
             "bar", ordered=True),
    Analysis(7, "listings_per_food_type", "Listings per food type", A.listings_per_food_type,
             "bar", ordered=True),
    Analysis(8, "claims_per_food_name", "Claims per food name", A.claims_per_food_name,
             ordered=True),
    Analysis(9, "completed_claims_per_provider", "Providers with the most completed claims",
             A.completed_claims_per_provider, "bar", ordered=True),
    Analysis(10, "claim_status_share", "Share of claims per status", A.claim_status_share),
    Analysis(11, "avg_quantity_per_receiver", "Average quantity claimed per receiver",
             A.avg_quantity_per_receiver),
    Analysis(12, "claims_per_meal_type", "Claims per meal type", A.claims_per_meal_type,
             "bar", ordered=True),
    Analysis(13, "quantity_per_provider", "Quantity listed per provider",
             A.quantity_per_provider, "bar", ordered=True),
)

BY_NAME: dict[str, Analysis] = {a.name: a for a in ANALYSES}

FLAGSHIP = "completed_claims_per_provider"


def get_analysis(name: str) -> Analysis:
    try:
        return BY_NAME[name]
    except KeyError:
        known = ", ".join(a.name for a in ANALYSES)
        raise KeyError(f"unknown analysis {name!r}; known: {known}") from None


def with_chart_hint(df: DataFrame, chart: str | None) -> DataFrame:
    """Attach ``{"chart": chart}`` as metadata of the first column."""
    first = df.columns[0]
    meta = {"chart": chart} if chart else {}
    return df.withMetadata(first, meta)


def chart_hint(df: DataFrame) -> str | None:
    """The chart hint carried by a result of :func:`run_analysis`."""
    return df.schema.fields[0].metadata.get("chart")


def run_analysis(
    spark: SparkSession, source: "str | Tables", name: str = FLAGSHIP, **params
) -> DataFrame:
    """Run one numbered analysis by name with its parameters (defaults otherwise).

    Returns the analysis result with its chart hint as first-column metadata.
    """
    a = get_analysis(name)
    kwargs = {**a.defaults, **params}
    return with_chart_hint(a.function(spark, source, **kwargs), a.chart)


CATALOG_SCHEMA = T.StructType([
    T.StructField("Position", T.IntegerType(), False),
    T.StructField("Analysis", T.StringType(), False),
    T.StructField("Title", T.StringType(), False),
    T.StructField("Chart", T.StringType(), True),
])


def analysis_catalog(spark: SparkSession) -> DataFrame:
    """The catalog itself as a small DataFrame: position, name, title and chart hint."""
    rows = [(a.position, a.name, a.title, a.chart) for a in ANALYSES]
    return spark.createDataFrame(rows, CATALOG_SCHEMA).orderBy(F.col("Position"))
