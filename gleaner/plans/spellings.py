"""One spelling for each city, type, food name and status across the stored tables.

Values that are equal in lower case and without white space at both ends are spellings of one
value. The one that most rows have becomes the standard; among equally frequent ones it is the
last in binary order. Accents and white space between words matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import stored
from ..session import work_dir
from ..sources.store import TableStore
from ..tables import TABLE_NAMES, Tables, as_tables

# Columns with common values share a domain.
DOMAINS: dict[str, list[tuple[str, str]]] = {
    "city": [("providers", "city"), ("receivers", "city"), ("food_listings", "location")],
    "donor type": [("providers", "type"), ("food_listings", "provider_type")],
    "receiver type": [("receivers", "type")],
    "food name": [("food_listings", "food_name")],
    "food type": [("food_listings", "food_type")],
    "meal type": [("food_listings", "meal_type")],
    "status": [("claims", "status")],
}
WHITE_SPACE = " \t\r\n"


def _spellings(tables: Tables) -> DataFrame:
    """``Table, Column, domain, Spelling, Rows`` of all values in use, each table read once."""
    found = None
    for name in TABLE_NAMES:
        columns = [(c, d) for d, places in DOMAINS.items() for t, c in places if t == name]
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("Column"), F.lit(d).alias("domain"), F.col(c).alias("Spelling")) for c, d in columns]))
        counts = tables.get(name).select(values.alias("v")).select(F.lit(name).alias("Table"), "v.*").where("Spelling is not null")
        counts = counts.groupBy("Table", "Column", "domain", "Spelling").agg(F.count("*").alias("Rows"))
        found = counts if found is None else found.unionByName(counts)
    return found


def respellings(tables: Tables) -> DataFrame:
    """``Table, Column, Spelling, Standard, Rows``: the values to be replaced, and by what."""
    trimmed = F.trim("Spelling", F.lit(WHITE_SPACE))
    used = stored(_spellings(tables).withColumns({"trimmed": trimmed, "value": F.lower(trimmed)}), "spellings")
    forms = used.groupBy("domain", "value", "trimmed").agg(F.sum("Rows").alias("n"))
    standard = forms.groupBy("domain", "value").agg(F.max(F.struct("n", "trimmed")).alias("best"))
    named = used.join(standard, ["domain", "value"]).withColumn("Standard", F.col("best.trimmed"))
    return named.where("Spelling != Standard").select("Table", "Column", "Spelling", "Standard", "Rows")


def standardize_spellings(spark: SparkSession, source: "str | Tables", target: str | None = None) -> DataFrame:
    """Write the tables of ``source`` to ``target`` with standard spellings, every row kept;
    returns the values replaced, as :func:`respellings` does.

    Without ``target`` the tables go to the shared work folder. A second run changes nothing.
    """
    tables = as_tables(spark, source)
    store = TableStore(spark, target or work_dir(spark, "standardized"))
    changes = stored(respellings(tables), "respellings")
    for name in TABLE_NAMES:
        rows = tables.get(name)
        columns = rows.columns
        for column in [c for places in DOMAINS.values() for t, c in places if t == name]:
            new = changes.where((F.col("Table") == name) & (F.col("Column") == column))
            new = new.select(F.col("Spelling").alias("_old"), F.col("Standard").alias("_new"))
            rows = rows.join(new, F.col(column) == F.col("_old"), "left")
            rows = rows.withColumn(column, F.coalesce("_new", column)).select(*columns)
        store.replace(name, rows)
    return changes
