"""Upload CSV files: read as text bound by header name, or with inferred column types.

Files have a header row. Fields holding commas, quotes or line breaks are quoted with
inner quotes doubled, so files are read with ``multiLine`` (a quoted line break does not
split a row). Such files cannot be split inside one file, but a load of many files still
reads them in parallel, one task per file; pass ``multiline=False`` for large files known
to hold no quoted line breaks.

Every field is read as text first, so nothing is lost to type guessing (a contact
``0123`` stays ``0123``). Empty fields and the missing tokens of
:data:`~gleaner.functions.parsing.MISSING_TOKENS` become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.parsing import null_if_missing
from ..schemas import TableSpec

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


RAW = "_raw_row"
END = "\u0001end\u0001"


def surplus_fields(width: int) -> Column:
    """Whether the unparsed row in :data:`RAW` has more than ``width`` fields, empty ones
    included: one more field added at its end is then not among the first ``width + 1``."""
    fields = [f"c{i}" for i in range(width + 1)]
    row = F.concat(F.col(RAW), F.lit(f",{END}"))
    parsed = F.from_csv(row, ", ".join(f"{f} string" for f in fields), {"quote": '"', "escape": '"'})
    found = F.exists(F.array(*[parsed[f] for f in fields]), lambda x: x.eqNullSafe(F.lit(END)))
    return F.col(RAW).isNotNull() & ~found


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Every column of the CSV file(s) at ``path`` as text, named by the header.

    Reading fails if a row has more fields than the header, since its values would be
    shifted, if a quote is never closed, or if a file of a folder has other columns than the first. A row cut short
    has NULL in its last columns.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true" if multiline else "false")
    names = reader.csv(path).columns
    fields = [StructField(c, StringType()) for c in names]
    reader = reader.option("enforceSchema", "false").option("columnNameOfCorruptRecord", RAW)
    rows = reader.schema(StructType([*fields, StructField(RAW, StringType())])).csv(path)
    # Spark refuses to read nothing but the unparsed row, as a count would
    first = [F.coalesce(F.col(f"`{c}`"), F.lit("NULL")) for c in names[:1]]
    message = F.concat(F.lit("a row has more fields than the header or an open quote, row "), *first, F.lit(": "), F.substring(RAW, 1, 200))
    sound = F.when(surplus_fields(len(names)), F.raise_error(message).cast("boolean")).otherwise(True)
    return rows.where(sound).select(*[F.col(f"`{c}`") for c in names])


def null_missing(df: DataFrame) -> DataFrame:
    """Replace empty fields and missing tokens by NULL in every column; nothing else changes."""
    return df.select(*[null_if_missing(F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read an upload file as text columns with missing values NULL.

    With ``spec``, columns bind by header name (in any file order) and come out in the
    declared order; a declared column absent from the file is NULL, and a file column
    the table does not declare raises :class:`~gleaner.operators.conform.UnknownColumns`.
    """
    df = null_missing(read_csv_text(spark, path, multiline))
    if spec is None:
        return df
    from ..operators.conform import bind_by_name

    return bind_by_name(df, spec)


def infer_types(df: DataFrame) -> DataFrame:
    """Give each text column the narrowest type all its non-NULL values fit.

    64-bit integer if every value is an optionally signed run of digits that fits, else
    double if every value is a decimal number, else text. Dates and times stay text, and
    an integer column with NULLs stays integer. One aggregate pass decides all columns.
    """
    def all_values(i: int, kind: str, test) -> "F.Column":
        # bool_and skips NULLs; a column with no values at all counts as fitting
        return F.coalesce(F.bool_and(test), F.lit(True)).alias(f"{kind}{i}")

    checks = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        is_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        is_num = v.rlike(DECIMAL_TEXT) & v.try_cast("double").isNotNull()
        checks.append(all_values(i, "integer", F.when(v.isNotNull(), is_int)))
        checks.append(all_values(i, "number", F.when(v.isNotNull(), is_num)))
    verdict = df.agg(*checks).first()
    out = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        if verdict[2 * i]:
            out.append(v.try_cast("bigint").alias(c))
        elif verdict[2 * i + 1]:
            out.append(v.try_cast("double").alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read an upload file with column types inferred from its values, as replace-loads do."""
    return infer_types(read_csv(spark, path, multiline=multiline))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header that :func:`read_csv` reads back losslessly.

    Every field is quoted, inner quotes doubled, and white space kept, so commas, quotes,
    line breaks and padding survive; NULL is an empty unquoted field.
    """
    (
        df.write.mode(mode)
        .options(
            header="true", quote='"', escape='"', quoteAll="true", encoding="UTF-8",
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
