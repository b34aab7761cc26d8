"""Shared steps of the ledger jobs and the SQL they are checked against.

Each job reads a folder of Parquet tables (``ledger``, ``month_calendar``,
``product_catalog``, ``waterfall_input``) and returns a DataFrame. Jobs that
produce a table write it under the session's shared work folder
(``spark.checkpoint.dir``) and return what was written, read back.

The ``*_SQL`` constants are DuckDB statements over views named after the
tables. They restate what each job returns in plain SQL, with a different
algorithm where one exists (union + group instead of windows, joins
instead of window sums), and are used by the test-suite as an independent
check of the Spark plans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrflow.functions.periods import Grain
from arrflow.operators.arr import with_arr_inline
from arrflow.operators.cleaning import clean_rows
from arrflow.operators.totals import period_totals
from arrflow.session import fresh_dir
from arrflow.sources.ledger import read_ledger_table

START_YEAR = 2018
END_YEAR = 2023


def ledger_lines(spark: SparkSession, tables_dir: str) -> int:
    """How many lines the ledger has; Parquet files say so without being read."""
    return read_ledger_table(spark, tables_dir).count()


def clean_ledger_rows(spark: SparkSession, tables_dir: str,
                      start_year: int = START_YEAR, end_year: int = END_YEAR,
                      ledger: DataFrame | None = None) -> DataFrame:
    """Validated, cleaned ledger rows of the review years."""
    ledger = ledger if ledger is not None else read_ledger_table(spark, tables_dir)
    return clean_rows(ledger, start_year, end_year)


def ledger_arr_rows(spark: SparkSession, tables_dir: str,
                    start_year: int = START_YEAR, end_year: int = END_YEAR,
                    ledger: DataFrame | None = None) -> DataFrame:
    """Clean rows plus derived ARR rows, in one scan of the ledger."""
    return with_arr_inline(clean_ledger_rows(spark, tables_dir, start_year,
                                             end_year, ledger))


def totals_of(spark: SparkSession, tables_dir: str, grain: Grain = Grain.YEAR,
              arr_basis: str = "sum", ledger: DataFrame | None = None,
              start_year: int = START_YEAR, end_year: int = END_YEAR
              ) -> DataFrame:
    """Totals per metric, customer, product and period of ``grain``."""
    return period_totals(ledger_arr_rows(spark, tables_dir, start_year,
                                         end_year, ledger), grain, arr_basis)


def period_column(grain: Grain) -> str:
    return "year" if grain is Grain.YEAR else "period_index"


def by_customer_table(totals: DataFrame, period_col: str, metrics: Column
                      ) -> tuple[DataFrame, int | None]:
    """Write the totals of some ``metrics`` to the shared work folder, in
    buckets by customer, and return them with the latest period of all totals,
    whatever their metric, which is noted while they are written.

    Every later window and aggregation keys on a superset of the customer, so
    the buckets serve them all and the table is read without another shuffle.
    There are as many buckets as the session has shuffle partitions. The catalog
    needs the table's entry only until its columns and buckets are read.
    """
    spark, latest = totals.sparkSession, Observation()
    path = fresh_dir(spark, "totals")
    name = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (totals.observe(latest, F.max(period_col).alias("period")).filter(metrics)
     .repartition(buckets, "customer")
     .write.format("parquet").bucketBy(buckets, "customer").option("path", path).saveAsTable(name))
    saved = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return saved, latest.get["period"]


# ---------------------------------------------------------------------------
# DuckDB SQL fragments the job statements are built from. ``{start}``/``{end}`` are review years.

CLEAN_CTES = """
parsed AS (
  SELECT customer, revenue_type, product,
         CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date,
         metric, value, source_file, loaded_at
  FROM ledger),
parts AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year,
         CAST(quarter(date) AS INTEGER) AS quarter,
         CAST(month(date) AS INTEGER) AS month
  FROM parsed),
in_range AS (
  SELECT * FROM parts
  WHERE date BETWEEN make_date({start}, 1, 1) AND make_date({end}, 12, 31)),
clean AS (
  SELECT customer, revenue_type, product, date, metric,
         CAST(CASE WHEN isnan(value) OR isinf(value) THEN NULL
                   ELSE TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(18,2)) END
              AS DECIMAL(18,2)) AS value,
         source_file, loaded_at, year, quarter, month
  FROM in_range
  WHERE customer IS NOT NULL AND product IS NOT NULL AND metric IS NOT NULL
    AND COALESCE(isnan(value) OR abs(value) < 1e16, TRUE)),
recurring AS (
  SELECT * FROM clean
  WHERE metric = 'Revenue' AND lower(revenue_type) = 'recurring'),
with_arr AS (
  SELECT customer, revenue_type, product, date, metric,
         CAST(value AS DECIMAL(20,2)) AS value, source_file, loaded_at,
         year, quarter, month FROM clean
  UNION ALL
  SELECT customer, revenue_type, product, date, 'ARR' AS metric,
         CAST(value * 12 AS DECIMAL(20,2)) AS value, source_file, loaded_at,
         year, quarter, month FROM recurring),
annual AS (
  SELECT metric, customer, product, year,
         CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS value
  FROM with_arr GROUP BY metric, customer, product, year)"""


def clean_ctes(start: int = START_YEAR, end: int = END_YEAR) -> str:
    return CLEAN_CTES.format(start=start, end=end)


def observed_label_sql(v: str, p: str, product: str | None = None) -> str:
    """Observed-mode movement rules as a SQL CASE."""
    head = (f"WHEN lower({product}) = 'credit notes' THEN 'Credit Notes' "
            if product else "")
    return (f"CASE {head}"
            f"WHEN {v} >= 0 AND {p} >= 0 AND {v} = {p} THEN 'Recurring' "
            f"WHEN {v} > {p} THEN 'Upsell' "
            f"WHEN {v} < {p} THEN 'Downsell' "
            f"WHEN {v} = 0 AND {p} > 0 THEN 'Lost' "
            f"WHEN {v} > 0 AND {p} IS NULL THEN 'New' "
            f"WHEN {v} < 0 OR {p} < 0 THEN 'Credit Notes' "
            f"ELSE 'N/A' END")


def final_label_sql(c: str, k: str, credit_note_customers: bool = False) -> str:
    """The final-label rules as a SQL CASE."""
    existing = f"lower({c}) IN ('recurring', 'upsell', 'downsell')"
    extra = ""
    if credit_note_customers:
        extra = (f"WHEN lower({c}) = 'credit notes' AND lower({k}) = 'new' "
                 f"THEN 'xSell' "
                 f"WHEN lower({c}) = 'credit notes' AND lower({k}) = 'lost' "
                 f"THEN 'xLoss' ")
    return (f"CASE WHEN lower({k}) = 'credit notes' THEN 'Credit Notes' "
            f"WHEN lower({c}) = 'new' THEN 'New' "
            f"WHEN lower({c}) = 'reactivated' THEN 'Reactivated' "
            f"WHEN lower({c}) = 'deactivated' THEN 'Deactivated' "
            f"WHEN lower({c}) = 'lost' THEN 'Lost' "
            f"WHEN {existing} AND lower({k}) = 'new' THEN 'xSell' "
            f"WHEN {existing} AND lower({k}) = 'lost' THEN 'xLoss' "
            f"WHEN lower({k}) = 'upsell' THEN 'Upsell' "
            f"WHEN lower({k}) = 'downsell' THEN 'Downsell' "
            f"WHEN lower({k}) = 'recurring' THEN 'Recurring' "
            f"{extra}ELSE 'N/A' END")


def calendar_customer_label_sql(v: str, p: str, first: str, last: str,
                                period: str) -> str:
    return (f"CASE WHEN {v} < 0 OR {p} < 0 THEN 'Credit Notes' "
            f"WHEN {v} > 0 AND {p} = 0 THEN "
            f"CASE WHEN {first} < {period} THEN 'Reactivated' ELSE 'New' END "
            f"WHEN {v} = 0 AND {p} > 0 THEN "
            f"CASE WHEN {last} > {period} THEN 'Deactivated' ELSE 'Lost' END "
            f"WHEN {v} = 0 AND {p} = 0 THEN 'N/A' "
            f"WHEN {v} = {p} THEN 'Recurring' "
            f"WHEN {v} > {p} THEN 'Upsell' ELSE 'Downsell' END")


def calendar_product_label_sql(v: str, p: str, product: str) -> str:
    return (f"CASE WHEN lower({product}) = 'credit notes' THEN 'Credit Notes' "
            f"WHEN {v} < 0 OR {p} < 0 THEN 'Credit Notes' "
            f"WHEN {v} > 0 AND {p} = 0 THEN 'New' "
            f"WHEN {v} = 0 AND {p} > 0 THEN 'Lost' "
            f"WHEN {v} = 0 AND {p} = 0 THEN 'N/A' "
            f"WHEN {v} = {p} THEN 'Recurring' "
            f"WHEN {v} > {p} THEN 'Upsell' ELSE 'Downsell' END")
