"""Ledger preparation jobs: schema check, date parsing, cleaning, quarantine,
duplicates, the month-end calendar and the derived ARR rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrflow.operators import arr as arr_ops
from arrflow.operators import cleaning
from arrflow.plans.common import (END_YEAR, START_YEAR, clean_ctes,
                                  clean_ledger_rows)
from arrflow.session import fresh_dir, table_path
from arrflow.sources.dimensions import read_month_calendar
from arrflow.sources.ledger import check_ledger_schema, read_ledger_table
from arrflow.sources.sinks import read_partitioned, write_partitioned


def ledger_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per required ledger column: its stored type and whether it is
    usable. Reading the ledger raises before any row is read if not."""
    ledger = spark.read.parquet(table_path(tables_dir, "ledger"))
    report = check_ledger_schema(spark, ledger)
    read_ledger_table(spark, tables_dir)
    return report


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with its day-first date text parsed (NULL if bad)."""
    return cleaning.parse_dates(read_ledger_table(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ledger rows plus calendar year, quarter and month."""
    return cleaning.add_calendar_parts(parse_dates(spark, tables_dir))


def year_range_filter(spark: SparkSession, tables_dir: str,
                      start_year: int = START_YEAR, end_year: int = END_YEAR
                      ) -> DataFrame:
    """Parsed rows dated within the review years."""
    return cleaning.filter_year_range(calendar_parts(spark, tables_dir),
                                      start_year, end_year)


def ledger_quarantine(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write the rows that can never reach a result, with their reason, as a
    quarantine table and return it."""
    out = out_dir or fresh_dir(spark, "quarantine")
    rejected = cleaning.quarantine(read_ledger_table(spark, tables_dir))
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)


def upload_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each uploaded file, how many lines came in, were rejected, lie outside
    the review years or were used, and the revenue that reached the results."""
    return cleaning.control_totals(read_ledger_table(spark, tables_dir), START_YEAR, END_YEAR)


def unusable_ledger_values(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the lines whose value counts as nothing or is too large for exact
    totals, with the reason, and return them."""
    out = out_dir or fresh_dir(spark, "unusable_values")
    unusable = cleaning.unusable_values(read_ledger_table(spark, tables_dir))
    unusable.write.mode("overwrite").parquet(out)
    return spark.read.schema(unusable.schema).parquet(out)


def clean_ledger(spark: SparkSession, tables_dir: str,
                 start_year: int = START_YEAR, end_year: int = END_YEAR,
                 out_dir: str | None = None) -> DataFrame:
    """Clean the ledger and write it partitioned by year, next to the
    quarantine table of the rows it rejects; return the cleaned rows as
    read back."""
    out = out_dir or fresh_dir(spark, "clean_ledger")
    ledger = read_ledger_table(spark, tables_dir)
    cleaning.quarantine(ledger).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    clean = clean_ledger_rows(spark, tables_dir, start_year, end_year, ledger)
    write_partitioned(clean, f"{out}/clean", "year")
    return read_partitioned(spark, f"{out}/clean", like=clean)


def drop_zero_values(spark: SparkSession, tables_dir: str,
                     drop_zero: bool = True) -> DataFrame:
    """Clean rows without exact zeros (rounded values; NULLs kept)."""
    return cleaning.drop_zero_values(clean_ledger_rows(spark, tables_dir),
                                     drop_zero)


def duplicate_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines stored more than once, with their number of copies."""
    return cleaning.duplicate_lines(read_ledger_table(spark, tables_dir))


def calendar_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped month-end calendar, parsed, without its blank rows."""
    return read_month_calendar(spark, table_path(tables_dir, "month_calendar"))


def recurring_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows that are monthly recurring revenue."""
    return arr_ops.recurring_revenue(clean_ledger_rows(spark, tables_dir))


def arr_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARR rows derived from monthly recurring revenue."""
    return arr_ops.arr_rows(recurring_revenue(spark, tables_dir))


def ledger_with_arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows and their derived ARR rows, from one scan."""
    return arr_ops.with_arr_inline(clean_ledger_rows(spark, tables_dir))


_DATE_PARSED = ("CASE WHEN regexp_full_match(date, "
                "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
                "THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END")

PARSE_DATES_SQL = f"""
SELECT customer, revenue_type, product, {_DATE_PARSED} AS date, metric, value,
       source_file, loaded_at
FROM ledger"""

CALENDAR_PARTS_SQL = f"""
WITH parsed AS ({PARSE_DATES_SQL})
SELECT *, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month
FROM parsed"""

YEAR_RANGE_FILTER_SQL = f"""
WITH parts AS ({CALENDAR_PARTS_SQL})
SELECT * FROM parts
WHERE date BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'"""

CLEAN_LEDGER_SQL = f"WITH {clean_ctes()} SELECT * FROM clean"

RECURRING_REVENUE_SQL = f"WITH {clean_ctes()} SELECT * FROM recurring"

ARR_ROWS_SQL = f"""WITH {clean_ctes()}
SELECT customer, revenue_type, product, date, 'ARR' AS metric,
       CAST(value * 12 AS DECIMAL(20,2)) AS value, source_file, loaded_at,
       year, quarter, month
FROM recurring"""

LEDGER_WITH_ARR_SQL = f"WITH {clean_ctes()} SELECT * FROM with_arr"

DROP_ZERO_VALUES_SQL = f"""WITH {clean_ctes()}
SELECT * FROM clean WHERE value IS NULL OR value <> 0"""

LEDGER_QUARANTINE_SQL = f"""
WITH tagged AS (
  SELECT *, CASE WHEN date IS NULL OR date = '' THEN 'missing_date'
                 WHEN ({_DATE_PARSED}) IS NULL THEN 'bad_date'
                 WHEN customer IS NULL OR product IS NULL OR metric IS NULL
                 THEN 'missing_key' END AS reason
  FROM ledger)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

UNUSABLE_LEDGER_VALUES_SQL = """
WITH tagged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'missing_value'
                 WHEN isnan(value) THEN 'not_a_number'
                 WHEN isinf(value) OR abs(value) >= 1e16 THEN 'out_of_range' END AS reason
  FROM ledger)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

DUPLICATE_LEDGER_LINES_SQL = """
SELECT customer, revenue_type, product, date, metric, value, source_file,
       loaded_at, COUNT(*) AS copies
FROM ledger
GROUP BY ALL
HAVING COUNT(*) > 1"""

CALENDAR_SCAN_SQL = """
SELECT CAST(strptime(date, '%d/%m/%Y') AS DATE) AS date,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month
FROM month_calendar
WHERE NOT (date IS NULL AND year IS NULL AND month IS NULL)"""

UPLOAD_CONTROL_TOTALS_SQL = f"""WITH {clean_ctes()},
every AS (SELECT source_file, COUNT(*) AS lines FROM ledger GROUP BY ALL),
usable AS (
  SELECT source_file, COUNT(*) AS dated,
         COUNT(*) FILTER (WHERE date NOT BETWEEN DATE '2018-01-01' AND DATE '2023-12-31') AS outside_lines
  FROM parsed WHERE date IS NOT NULL AND customer IS NOT NULL AND product IS NOT NULL AND metric IS NOT NULL
  GROUP BY ALL),
kept AS (
  SELECT source_file, COUNT(*) AS clean_lines, SUM(value) FILTER (WHERE metric = 'Revenue') AS revenue
  FROM clean GROUP BY ALL)
SELECT source_file, lines, lines - COALESCE(dated, 0) AS rejected_lines, COALESCE(outside_lines, 0) AS outside_lines,
       COALESCE(dated, 0) - COALESCE(outside_lines, 0) - COALESCE(clean_lines, 0) AS oversized_lines,
       COALESCE(clean_lines, 0) AS clean_lines, COALESCE(revenue, 0) AS clean_revenue
FROM every LEFT JOIN usable USING (source_file) LEFT JOIN kept USING (source_file)"""
