"""Loading upload batches into the stored tables.

Two loaders, as a data team runs them:

* :func:`load_declared_dataset` - the checked path. Tables are created if absent
  (existing rows are kept). Each batch, parents first, is converted to the declared
  types; its keys are checked within the batch and against stored rows, and its non-NULL
  references against the stored parents as they stand after the earlier batches. A
  batch with any violation is rejected whole; a clean batch is appended whole. With
  ``on_error="continue"`` a missing or rejected file is reported and loading goes on;
  with ``"stop"`` the first one ends the run with :class:`LoadStopped`.
* :func:`load_inferred_dataset` - the quick path. Each table is replaced, rows and
  schema, by its file as read with types inferred, without checks.

A batch is staged by one Spark job that also counts its rows and conversion errors
(observed metrics, no second pass); the key and reference checks then read the staged
files, and the commit is a single rename (see :mod:`gleaner.sources.store`). A run
stopped at any point leaves every table with its batch either whole or absent, and a
rerun rejects a batch already stored because its keys are, so reruns are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import too_long
from ..operators.conform import conform
from ..operators.integrity import hashed, keys_found_in, orphan_count
from ..schemas import MANIFEST, SPECS, TEXT, UPLOAD_FILES, TableSpec
from ..sources.csv import infer_types, null_missing, read_csv
from ..sources.files import path_exists
from ..sources.store import TableStore

LOADED, REJECTED, MISSING = "loaded", "rejected", "missing"

REPORT_SCHEMA = T.StructType([
    T.StructField("Table", T.StringType(), False),
    T.StructField("Status", T.StringType(), False),
    T.StructField("Rows", T.LongType(), False),
    T.StructField("Error", T.StringType(), True),
])

INFERRED_REPORT_SCHEMA = T.StructType([
    T.StructField("Table", T.StringType(), False),
    T.StructField("Rows", T.LongType(), False),
])

# A batch source: a DataFrame of text columns, a CSV path, or None when there is no file.
BatchSource = "DataFrame | str | None"
Progress = Callable[[str, str], None]


class BatchRejected(ValueError):
    """A batch broke a type, key or reference rule; nothing of it was written."""


class LoadStopped(RuntimeError):
    """A load with the stop policy met a missing or rejected file; ``report`` has the files so far."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Outcome:
    table: str
    status: str
    rows: int
    error: str | None = None


def _reason(error: Exception) -> str:
    """The first line of an error's message, or its kind if it has none."""
    return next(iter(str(error).splitlines()), "") or type(error).__name__


def _report(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    rows = [(o.table, o.status, o.rows, o.error) for o in outcomes]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _text_batch(
    spark: SparkSession, source, spec: TableSpec, multiline: bool
) -> DataFrame | None:
    if source is None:
        return None
    if isinstance(source, str):
        if not path_exists(spark, source):
            return None
        return read_csv(spark, source, spec, multiline)
    return source


def key_and_reference_problems(
    store: TableStore, spec: TableSpec, batch: DataFrame
) -> list[str]:
    """Violations of a typed batch: NULL, repeated or stored keys, and orphan references.

    All counts come back from one Spark action: the key counts and one orphan count per
    reference are unioned into a handful of ``(check, n)`` rows. The sizes of the batch and the
    stored tables, which Parquet files state, are asked for before.
    """
    key = spec.key
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    table, rows = store.read(spec.name), batch.count()
    stored = keys_found_in(per_key, key, table, key, table.count(), rows).withColumn("_stored", F.lit(True))

    def check(name: str, count) -> "F.Column":
        return F.struct(F.lit(name).alias("check"), count.cast("bigint").alias("n"))

    counts = per_key.join(hashed(stored, rows), key, "left").agg(F.array(
        check("null", F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0))),
        check("repeated", F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2))),
        check("stored", F.count_if(F.col("_stored").isNotNull())),
    ).alias("c")).select(F.inline("c"))
    for ref in spec.references:
        parent = store.read(ref.parent)
        bad = orphan_count(
            batch, ref.column, parent, ref.parent_column, small_child=True, parent_rows=parent.count(), child_rows=rows
        )
        counts = counts.unionByName(bad.select(F.inline(F.array(check(ref.column, F.col("n"))))))
    n = {r["check"]: r["n"] for r in counts.collect()}

    problems = []
    if n["null"]:
        problems.append(f"{n['null']} rows with a NULL {key}")
    if n["repeated"]:
        problems.append(f"{n['repeated']} {key} values repeated in the batch")
    if n["stored"]:
        problems.append(f"{n['stored']} {key} values already stored")
    for ref in spec.references:
        if n[ref.column]:
            problems.append(f"{n[ref.column]} rows whose {ref.column} has no {ref.parent} row")
    return problems


def _long_values(spec: TableSpec, batch: DataFrame) -> list[str]:
    """The text columns of a typed batch with values beyond their declared length."""
    limits = {c.name: c.limit for c in spec.columns if c.kind == TEXT and c.limit is not None}
    if not limits:
        return []
    found = batch.agg(*[F.count_if(too_long(F.col(c), n)).alias(c) for c, n in limits.items()]).first()
    return [f"{found[c]} rows whose {c} is over {n} characters" for c, n in limits.items() if found[c]]


def append_checked(store: TableStore, spec: TableSpec, batch: DataFrame) -> int:
    """Append a typed batch to ``spec``'s table after its key and reference checks.

    Columns bind by name. Raises :class:`BatchRejected`, writing nothing visible, when
    any key is NULL, repeated or already stored, or any non-NULL reference is an orphan.
    Appending the same batch twice therefore rejects the second call.
    """
    typed = batch.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns])
    staged = store.stage(spec.name, typed)
    try:
        rows = store.read_staged(staged)
        problems = _long_values(spec, rows) + key_and_reference_problems(store, spec, rows)
    except Exception:
        store.discard(staged)
        raise
    if problems:
        store.discard(staged)
        raise BatchRejected(f"{spec.name}: " + "; ".join(problems))
    return store.commit(staged)


def _stage_conformed(store: TableStore, spec: TableSpec, text: DataFrame):
    conformed = conform(text, spec)
    obs = Observation(f"conform-{spec.name}-{uuid.uuid4().hex}")
    observed = conformed.observe(
        obs,
        F.count_if(F.size("errors") > 0).alias("bad_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors")))).alias("messages"),
    )
    staged = store.stage(spec.name, observed.drop("errors"))
    metrics = obs.get
    return staged, int(metrics["bad_rows"]), list(metrics["messages"] or [])


def load_batch(
    store: TableStore, spec: TableSpec, text: DataFrame, progress: Progress | None = None
) -> Outcome:
    """Convert, check and append one upload batch whole, or reject it whole.

    A step that fails rejects the batch; its table stays as it was.
    """
    notify = progress or (lambda table, step: None)
    try:
        staged, bad_rows, messages = _stage_conformed(store, spec, text)
    except Exception as e:  # an unreadable file is found only when its rows are read
        return Outcome(spec.name, REJECTED, 0, _reason(e))
    notify(spec.name, "staged")
    if bad_rows:
        store.discard(staged)
        return Outcome(spec.name, REJECTED, 0,
                       f"{bad_rows} rows with conversion errors: " + ", ".join(messages))
    try:
        problems = key_and_reference_problems(store, spec, store.read_staged(staged))
    except Exception as e:
        store.discard(staged)
        return Outcome(spec.name, REJECTED, 0, _reason(e))
    notify(spec.name, "checked")
    if problems:
        store.discard(staged)
        return Outcome(spec.name, REJECTED, 0, "; ".join(problems))
    rows = store.commit(staged)
    notify(spec.name, "committed")
    return Outcome(spec.name, LOADED, rows)


def upload_paths(folder: str, files: Mapping[str, str] = UPLOAD_FILES) -> dict[str, str]:
    """The upload file path of each table in ``folder`` (``providers_data.csv`` and so on)."""
    return {table: f"{folder.rstrip('/')}/{name}" for table, name in files.items()}


def create_tables(store: TableStore, specs=MANIFEST) -> list[str]:
    """Create each declared table that does not exist yet; existing data stays."""
    return [s.name for s in specs if store.create(s)]


def load_declared_dataset(
    spark: SparkSession,
    store: TableStore,
    batches: Mapping[str, BatchSource],
    on_error: str = "continue",
    progress: Progress | None = None,
    specs=MANIFEST,
    multiline: bool = True,
) -> DataFrame:
    """Load upload batches in manifest order with every check; returns a report per file.

    ``multiline=False`` lets many tasks share a large file that has no quoted line breaks.

    Report columns: Table, Status (``loaded``, ``rejected`` or ``missing``), Rows appended
    (0 unless loaded) and Error (NULL when loaded). ``progress(table, step)`` is called
    after each step (``staged``, ``checked``, ``committed``); an exception it raises
    aborts the run at that point.
    """
    if on_error not in ("continue", "stop"):
        raise ValueError("on_error must be 'continue' or 'stop'")
    create_tables(store, specs)
    outcomes: list[Outcome] = []
    for spec in specs:
        try:
            text = _text_batch(spark, batches.get(spec.name), spec, multiline)
        except Exception as e:
            outcome = Outcome(spec.name, REJECTED, 0, _reason(e))
        else:
            outcome = (
                Outcome(spec.name, MISSING, 0, f"no upload file for {spec.name}")
                if text is None
                else load_batch(store, spec, text, progress)
            )
        outcomes.append(outcome)
        if outcome.status != LOADED and on_error == "stop":
            raise LoadStopped(f"{spec.name} {outcome.status}: {outcome.error}",
                              _report(spark, outcomes))
    return _report(spark, outcomes)


def load_inferred_dataset(
    spark: SparkSession,
    store: TableStore,
    batches: Mapping[str, BatchSource],
    specs=MANIFEST,
    multiline: bool = True,
) -> DataFrame:
    """Replace each table by its upload file as read, types inferred, with no checks.

    Tables are replaced in manifest order; the first failure stops the run (raising
    :class:`LoadStopped` with the tables replaced so far) and leaves later tables
    untouched. Returns ``(Table, Rows)`` per table replaced.
    """
    done: list[tuple[str, int]] = []
    for spec in specs:
        try:
            source = batches.get(spec.name)
            if isinstance(source, str):
                text = read_csv(spark, source, multiline=multiline)
            elif source is None:
                raise FileNotFoundError(f"no upload file for {spec.name}")
            else:
                text = null_missing(source)
            rows = store.replace(spec.name, infer_types(text))
        except Exception as e:
            report = spark.createDataFrame(done, INFERRED_REPORT_SCHEMA)
            raise LoadStopped(f"{spec.name}: {e}", report) from e
        done.append((spec.name, rows))
    return spark.createDataFrame(done, INFERRED_REPORT_SCHEMA)


def append_table(store: TableStore, table: str, batch: DataFrame) -> int:
    """Append a typed batch to a stored table by column name, checked, whole or nothing."""
    return append_checked(store, SPECS[table], batch)


def replace_table(store: TableStore, table: str, df: DataFrame) -> int:
    """Replace a stored table's rows and schema with ``df`` without checks; repeatable."""
    return store.replace(table, df)


def read_table(spark: SparkSession, root: str, name: str = "claims") -> DataFrame:
    """Scan a stored table by name: every row and column, unchanged."""
    return TableStore(spark, root).read(name)
