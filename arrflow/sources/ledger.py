"""The ledger as uploaded from billing files, and its schema check.

The ledger is long-format: one ``value`` per customer, revenue type, product,
month and ``metric``. No key is enforced and lines that share a key add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrflow.session import table_path

LEDGER_SCHEMA = T.StructType([
    T.StructField("customer", T.LongType()),
    T.StructField("revenue_type", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

BUSINESS_COLUMNS = ["customer", "revenue_type", "product", "date", "metric",
                    "value"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Required columns and the types each may be stored as.
_REQUIRED = [
    ("customer", lambda t: isinstance(t, _INTEGRAL)
     or (isinstance(t, T.DecimalType) and t.scale == 0)),
    ("revenue_type", lambda t: isinstance(t, T.StringType)),
    ("product", lambda t: isinstance(t, T.StringType)),
    ("date", lambda t: isinstance(t, (T.StringType, T.DateType))),
    ("metric", lambda t: isinstance(t, T.StringType)),
    ("value", lambda t: isinstance(t, T.NumericType)),
]


class LedgerSchemaError(ValueError):
    """The ledger lacks a required column or stores one with an unusable type."""


def schema_report(schema: T.StructType) -> list[tuple[str, str | None, bool]]:
    """``(column_name, found_type, ok)`` for each required column."""
    by_name = {f.name: f.dataType for f in schema.fields}
    report = []
    for name, allowed in _REQUIRED:
        found = by_name.get(name)
        report.append((name, found.simpleString() if found else None,
                       bool(found is not None and allowed(found))))
    return report


def check_ledger_schema(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """Six rows, one per required column, saying whether it is usable.

    Only the schema is inspected; no ledger rows are read.
    """
    return spark.createDataFrame(
        schema_report(ledger.schema),
        "column_name string, found_type string, ok boolean")


def validate_ledger(ledger: DataFrame) -> DataFrame:
    """Raise :class:`LedgerSchemaError` before any plan runs if a required
    column is missing or mistyped; otherwise return the ledger unchanged."""
    bad = [(n, t) for n, t, ok in schema_report(ledger.schema) if not ok]
    if bad:
        raise LedgerSchemaError(
            "unusable ledger columns: "
            + ", ".join(f"{n} ({t or 'missing'})" for n, t in bad))
    return ledger


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet ledger and check its schema before any row is read."""
    return validate_ledger(spark.read.parquet(path))


def read_ledger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``ledger`` table of a folder of Parquet tables."""
    return read_ledger(spark, table_path(tables_dir, "ledger"))


def read_ledger_csv(spark: SparkSession, path: str,
                    multi_line: bool = False) -> DataFrame:
    """Read uploaded ledger CSV files by header name.

    The files may start with a byte-order mark, end lines with CRLF and carry
    unnamed empty trailing fields; quoted fields escape quotes by doubling.
    Every field is read as text, so ``NA`` stays text, and the six named
    columns are selected by name and typed. Empty text and NaN become NULL.
    Set ``multi_line`` when quoted fields may hold line breaks; they are kept as
    they are, and the carriage return of a CRLF line end is taken off.
    """
    reader = spark.read.option("lineSep", "\n") if multi_line else spark.read
    raw = (reader
           .option("header", True)
           .option("inferSchema", False)
           .option("quote", '"')
           .option("escape", '"')
           .option("mode", "PERMISSIVE")
           .option("multiLine", multi_line)
           .csv(path))
    # A byte-order mark is not part of the first column's name.
    raw = raw.toDF(*[c.lstrip("\ufeff").rstrip("\r") for c in raw.columns])
    if multi_line:
        last = raw.columns[-1]
        raw = raw.withColumn(last, F.regexp_replace(F.col(f"`{last}`"), r"\r\z", ""))
    missing = [c for c in BUSINESS_COLUMNS if c not in raw.columns]
    if missing:
        raise LedgerSchemaError(f"CSV files lack columns: {missing}")

    def text(name: str):
        return F.nullif(F.col(name), F.lit(""))

    value = text("value").cast("double")
    return raw.select(
        text("customer").cast("bigint").alias("customer"),
        text("revenue_type").alias("revenue_type"),
        text("product").alias("product"),
        text("date").alias("date"),
        text("metric").alias("metric"),
        F.when(~F.isnan(value), value).alias("value"),
    )
