"""Keep the stored tables sound: clean what was loaded unchecked, and merge new uploads.

Both jobs go through the tables parents first, so that a reference is checked against the
parent as it will be. Rows that break a rule are not lost: they go to a quarantine table
``<table>_refused`` with the list of their ``errors``. Results are written to a table store,
which puts each table in place at once; a job that stops half-way can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import too_long
from ..operators.conform import conform
from ..schemas import CLAIMS, MANIFEST, TableSpec
from ..session import work_dir
from ..sources.store import TableStore
from ..tables import Tables, as_tables

REFUSED = "_refused"
CLEANING_REPORT = "Table string, RowsRead bigint, RowsKept bigint, RowsQuarantined bigint, RowsSuperseded bigint"


def _with_reference_errors(rows: DataFrame, spec: TableSpec, parents: TableStore) -> DataFrame:
    """``rows`` with an error added for each reference that its parent table lacks.

    The distinct parent keys are written first: joined as a plain table, they let adaptive
    execution split a parent that many rows refer to.
    """
    spark = rows.sparkSession
    for ref in spec.references:
        path = work_dir(spark, f"{ref.parent}-keys")
        keys = parents.read(ref.parent).select(F.col(ref.parent_column).alias("_known"))
        keys.where(F.col("_known").isNotNull()).distinct().write.parquet(path)
        missing = F.col(ref.column).isNotNull() & F.col("_known").isNull()
        error = F.when(missing, F.lit(f"{ref.column}: not in {ref.parent}"))
        rows = rows.join(spark.read.parquet(path), F.col(ref.column) == F.col("_known"), "left").withColumn(
            "errors", F.array_compact(F.array_append("errors", error))
        ).drop("_known")
    return rows


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the work folder, so that its two halves are not computed twice."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _rule_errors(spec: TableSpec) -> Column:
    errors = [F.when(F.col(spec.key).isNull(), F.lit(f"{spec.key}: missing"))]
    errors += [F.when(too_long(F.col(c.name), c.limit), F.lit(f"{c.name}: too long")) for c in spec.columns if c.limit]
    return F.array_compact(F.array(*errors))


def _one_per_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row of each key; of a claim the latest."""
    others = [c for c in spec.column_names if c != spec.key]
    if spec is CLAIMS:
        others.sort(key=lambda c: c != "timestamp")
    best = rows.groupBy(spec.key).agg(F.max(F.struct(*others)).alias("row"))
    return best.select(*[F.col(c) if c == spec.key else F.col(f"row.{c}") for c in spec.column_names])


def clean_stored_tables(
    spark: SparkSession, source: "str | Tables", target: str | None = None
) -> DataFrame:
    """Write the tables of ``source`` to ``target`` so that keys are present and unique,
    references resolve and texts keep their length; returns what became of the rows.

    A removed parent takes its children with it. Without ``target`` the cleaned tables go to
    the shared work folder.
    """
    tables = as_tables(spark, source)
    store = TableStore(spark, target or work_dir(spark, "cleaned"))
    report = []
    for spec in MANIFEST:
        rows = tables.get(spec.name).select(*spec.column_names).withColumn("errors", _rule_errors(spec))
        rows = _written(_with_reference_errors(rows, spec, store), f"checked-{spec.name}")
        read = rows.count()
        refused = store.replace(f"{spec.name}{REFUSED}", rows.where(F.size("errors") > 0))
        kept = store.replace(spec.name, _one_per_key(rows.where(F.size("errors") == 0), spec))
        report.append((spec.name, read, kept, refused, read - kept - refused))
    return spark.createDataFrame(report, CLEANING_REPORT)


def merge_batches(store: TableStore, batches: dict[str, DataFrame]) -> None:
    """Merge upload batches of text columns into the tables of ``store``.

    A sound row replaces all stored rows of its key or is added. A row is refused if a value
    does not convert, its key is missing or on another row of the batch, or a reference is
    unknown. Merging the same batches again changes nothing.
    """
    for spec in MANIFEST:
        if spec.name not in batches:
            continue
        key = F.col(spec.key)
        typed = _written(conform(batches[spec.name], spec), f"typed-{spec.name}")
        repeated = typed.where(key.isNotNull()).groupBy(key.alias("_repeated")).count().where("count > 1").drop("count")
        repeated = _written(repeated, f"repeated-{spec.name}")
        problem = F.when(key.isNull(), F.lit(f"{spec.key}: missing")).when(
            F.col("_repeated").isNotNull(), F.lit(f"{spec.key}: repeated")
        )
        rows = typed.join(repeated, key == F.col("_repeated"), "left").withColumn(
            "errors", F.array_compact(F.array_append("errors", problem))
        ).drop("_repeated")
        rows = _written(_with_reference_errors(rows, spec, store), f"merging-{spec.name}")
        sound = rows.where(F.size("errors") == 0).drop("errors")
        stored = store.read(spec.name).select(*spec.column_names)
        unchanged = stored.join(sound.select(spec.key), spec.key, "left_anti").select(*spec.column_names)
        store.replace(f"{spec.name}{REFUSED}", rows.where(F.size("errors") > 0))
        store.replace(spec.name, unchanged.unionByName(sound))


def merge_upload_batches(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """The claims after merging the ``_csv`` batches of ``source`` into copies of its tables.

    The merged tables are written to ``target``, or else to the shared work folder.
    """
    tables = as_tables(spark, source)
    store = TableStore(spark, target or work_dir(spark, "merged"))
    for spec in MANIFEST:
        store.replace(spec.name, tables.get(spec.name))
    merge_batches(store, {s.name: spark.read.parquet(f"{source.rstrip('/')}/{s.name}_csv.parquet") for s in MANIFEST})
    return store.read(CLAIMS.name)
