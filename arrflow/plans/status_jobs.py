"""Observed-mode tagging jobs, with the flagship ``revenue_status``.

``revenue_status`` reads the ledger once: it validates the schema, writes the
quarantine table, cleans the review years, adds derived ARR rows in the same
pass, totals per metric, customer, product and year (partial aggregation
before the shuffle, so a very large account is combined map-side), then
labels the totals with windows over a single customer partitioning and
writes the tagged table partitioned by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrflow.functions.periods import Grain
from arrflow.operators import cleaning, status, uploads
from arrflow.operators import totals as tot
from arrflow.plans.common import (END_YEAR, START_YEAR, clean_ctes,
                                  final_label_sql, ledger_arr_rows,
                                  ledger_lines, observed_label_sql, totals_of)
from arrflow.session import fresh_dir
from arrflow.sources.ledger import read_ledger_table
from arrflow.sources.sinks import read_partitioned, write_partitioned

TAGGED_COLUMNS = ["metric", "customer", "product", "year", "value",
                  status.CUSTOMER_LABEL, status.FINAL_LABEL]


def _prior(series: DataFrame, keys: list[str]) -> DataFrame:
    return status.with_previous_row(series, keys, "year")


def customer_prior_arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ARR per year with the previous ARR row's value."""
    totals = totals_of(spark, tables_dir)
    return _prior(tot.customer_arr(totals), ["customer"])


def product_prior_arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-product ARR per year with the previous ARR row's value."""
    totals = totals_of(spark, tables_dir)
    return _prior(tot.product_arr(totals), ["customer", "product"])


def customer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed movement label per customer-year of ARR."""
    return status.customer_status(customer_prior_arr(spark, tables_dir))


def product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed movement label per customer-product-year of ARR."""
    return status.product_status(product_prior_arr(spark, tables_dir))


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.with_observed_labels(status.by_customer(totals_of(spark, tables_dir), ledger_lines(spark, tables_dir)))


def attach_customer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual totals with the customer label of their customer and year."""
    return _attached(spark, tables_dir).drop(status.PRODUCT_LABEL_TEMP)


def attach_product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual totals with both the customer and customer-product labels."""
    return _attached(spark, tables_dir)


def final_status_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label pair met, its final label and number of rows."""
    return status.final_status_pairs(_attached(spark, tables_dir))


def tag_totals(totals: DataFrame, grain: Grain = Grain.YEAR, lines: int = 0) -> DataFrame:
    """Observed-mode labels on totals of any grain (join-free plan)."""
    if grain is Grain.YEAR:
        return status.tag_observed(totals, ["year"], "year", lines)
    return status.tag_observed(totals, grain.part_columns, "period_index", lines)


def tagged_rows(spark: SparkSession, tables_dir: str,
                ledger: DataFrame | None = None,
                start_year: int = START_YEAR, end_year: int = END_YEAR,
                lines: int = 0) -> DataFrame:
    """The tagged annual totals as a lazy plan (nothing written). ``lines`` is the
    size of a given ``ledger``, if known."""
    if ledger is None:
        lines = ledger_lines(spark, tables_dir)
    return tag_totals(totals_of(spark, tables_dir, Grain.YEAR, ledger=ledger,
                                start_year=start_year, end_year=end_year), lines=lines)


def revenue_status(spark: SparkSession, tables_dir: str,
                   start_year: int = START_YEAR, end_year: int = END_YEAR,
                   out_dir: str | None = None) -> DataFrame:
    """The flagship job: write the quarantine table and the tagged annual
    totals (partitioned by year) and return the tagged table read back."""
    return tag_ledger(spark, read_ledger_table(spark, tables_dir),
                      out_dir or fresh_dir(spark, "revenue_status"), start_year, end_year)


def tag_ledger(spark: SparkSession, ledger: DataFrame, out: str,
               start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """Write the quarantine table and the tagged annual totals of any ledger,
    from Parquet or CSV uploads, under ``out``; return the tagged table. Lines are
    counted on the way to the quarantine table."""
    counted = Observation()
    cleaning.quarantine(ledger.observe(counted, F.count(F.lit(1)).alias("lines"))).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    tagged = tagged_rows(spark, "", ledger, start_year, end_year, counted.get["lines"])
    write_partitioned(tagged, f"{out}/tagged", "year")
    return read_partitioned(spark, f"{out}/tagged", like=tagged)


def _periodic_status(spark: SparkSession, tables_dir: str, grain: Grain
                     ) -> DataFrame:
    return tag_totals(totals_of(spark, tables_dir, grain), grain, ledger_lines(spark, tables_dir))


def quarterly_revenue_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly totals tagged against the previous quarter present."""
    return _periodic_status(spark, tables_dir, Grain.QUARTER)


def monthly_revenue_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals tagged against the previous month present."""
    return _periodic_status(spark, tables_dir, Grain.MONTH)


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and value per year, metric and final label of the tagged table."""
    return status.status_summary(tagged_rows(spark, tables_dir))


def tagged_roundtrip(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Write the tagged rows to a fresh folder partitioned by year
    (overwriting) and read the whole folder back."""
    out = out_dir or fresh_dir(spark, "tagged_roundtrip")
    tagged = tagged_rows(spark, tables_dir)
    write_partitioned(tagged, out, "year", mode="overwrite")
    return read_partitioned(spark, out, like=tagged)


def late_data_restatements(spark: SparkSession, tables_dir: str,
                           cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Tagged rows that change once lines loaded at or after ``cutoff``
    (late lines and later loads) arrive. Both states of the totals come from one
    pass over the ledger."""
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return status.restated(tot.annual_totals_around(ledger_arr_rows(spark, tables_dir), early),
                           lines=ledger_lines(spark, tables_dir))


def duplicate_line_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged rows that are wrong because ledger lines were loaded more than once.
    Copies are counted while the ledger is read, so both states come from one pass."""
    lines = uploads.with_copies(read_ledger_table(spark, tables_dir))
    totals = uploads.annual_totals_once(ledger_arr_rows(spark, tables_dir, ledger=lines))
    return status.restated(totals, ("all", "once"), ledger_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL: the direct form with LAG and left joins.

def _observed_sql(totals_cte: str, keys: str, period: str,
                  period_key_cols: str, select_cols: str) -> str:
    cust_label = observed_label_sql("value", "prior_yr_value")
    prod_label = observed_label_sql("value", "prior_yr_value", "product")
    final = final_label_sql("c.cust_status_annual", "k.label")
    return f"""WITH {clean_ctes()},
totals AS ({totals_cte}),
cust AS (
  SELECT customer, {period_key_cols}, {period} AS period, SUM(value) AS value
  FROM totals WHERE lower(metric) = 'arr'
  GROUP BY customer, {period_key_cols}, {period}),
cust_prior AS (
  SELECT *, LAG(value) OVER (PARTITION BY customer ORDER BY period)
         AS prior_yr_value FROM cust),
cust_status AS (SELECT *, {cust_label} AS cust_status_annual FROM cust_prior),
prod AS (
  SELECT customer, product, {period_key_cols}, {period} AS period,
         SUM(value) AS value
  FROM totals WHERE lower(metric) = 'arr'
  GROUP BY customer, product, {period_key_cols}, {period}),
prod_prior AS (
  SELECT *, LAG(value) OVER (PARTITION BY customer, product ORDER BY period)
         AS prior_yr_value FROM prod),
prod_status AS (SELECT *, {prod_label} AS label FROM prod_prior)
SELECT {select_cols}, c.cust_status_annual, {final} AS custprod_status_annual
FROM totals t
LEFT JOIN cust_status c USING (customer, {period_key_cols})
LEFT JOIN prod_status k USING (customer, product, {period_key_cols})"""


REVENUE_STATUS_SQL = _observed_sql(
    "SELECT * FROM annual", "", "year", "year",
    "t.metric, t.customer, t.product, t.year, t.value")

QUARTERLY_REVENUE_STATUS_SQL = _observed_sql(
    """SELECT metric, customer, product, year, quarter,
              CAST(year * 4 + quarter - 1 AS INTEGER) AS period_index,
              CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS value
       FROM with_arr GROUP BY metric, customer, product, year, quarter""",
    "", "year * 4 + quarter - 1", "year, quarter",
    "t.metric, t.customer, t.product, t.year, t.quarter, t.period_index, "
    "t.value")

MONTHLY_REVENUE_STATUS_SQL = _observed_sql(
    """SELECT metric, customer, product, year, month,
              CAST(year * 12 + month - 1 AS INTEGER) AS period_index,
              CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS value
       FROM with_arr GROUP BY metric, customer, product, year, month""",
    "", "year * 12 + month - 1", "year, month",
    "t.metric, t.customer, t.product, t.year, t.month, t.period_index, "
    "t.value")

_CUST_PRIOR = f"""WITH {clean_ctes()},
cust AS (
  SELECT customer, year, CAST(SUM(value) AS DECIMAL(38,2)) AS value
  FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, year),
cust_prior AS (
  SELECT *, LAG(value) OVER (PARTITION BY customer ORDER BY year)
         AS prior_yr_value FROM cust)"""

_PROD_PRIOR = f"""WITH {clean_ctes()},
prod AS (
  SELECT customer, product, year, CAST(SUM(value) AS DECIMAL(38,2)) AS value
  FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, product, year),
prod_prior AS (
  SELECT *, LAG(value) OVER (PARTITION BY customer, product ORDER BY year)
         AS prior_yr_value FROM prod)"""

CUSTOMER_PRIOR_ARR_SQL = f"{_CUST_PRIOR} SELECT * FROM cust_prior"

PRODUCT_PRIOR_ARR_SQL = f"{_PROD_PRIOR} SELECT * FROM prod_prior"

CUSTOMER_STATUS_SQL = f"""{_CUST_PRIOR}
SELECT *, {observed_label_sql('value', 'prior_yr_value')} AS cust_status_annual
FROM cust_prior"""

PRODUCT_STATUS_SQL = f"""{_PROD_PRIOR}
SELECT *, {observed_label_sql('value', 'prior_yr_value', 'product')}
       AS custprod_status_annual_temp
FROM prod_prior"""

_ATTACHED = f"""WITH {clean_ctes()},
cust AS (
  SELECT customer, year, SUM(value) AS value
  FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, year),
cust_status AS (
  SELECT customer, year, {observed_label_sql(
      'value', 'LAG(value) OVER (PARTITION BY customer ORDER BY year)')}
         AS cust_status_annual FROM cust),
prod AS (
  SELECT customer, product, year, SUM(value) AS value
  FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, product, year),
prod_status AS (
  SELECT customer, product, year, {observed_label_sql(
      'value', 'LAG(value) OVER (PARTITION BY customer, product ORDER BY year)',
      'product')} AS custprod_status_annual_temp FROM prod),
attached AS (
  SELECT a.*, c.cust_status_annual, k.custprod_status_annual_temp
  FROM annual a
  LEFT JOIN cust_status c USING (customer, year)
  LEFT JOIN prod_status k USING (customer, product, year))"""

ATTACH_CUSTOMER_STATUS_SQL = f"""{_ATTACHED}
SELECT metric, customer, product, year, value, cust_status_annual
FROM attached"""

ATTACH_PRODUCT_STATUS_SQL = f"{_ATTACHED} SELECT * FROM attached"

FINAL_STATUS_RULES_SQL = f"""{_ATTACHED}
SELECT cust_status_annual, custprod_status_annual_temp,
       {final_label_sql('cust_status_annual', 'custprod_status_annual_temp')}
       AS final_status, COUNT(*) AS rows
FROM attached GROUP BY cust_status_annual, custprod_status_annual_temp"""

STATUS_SUMMARY_SQL = f"""WITH tagged AS ({REVENUE_STATUS_SQL})
SELECT year, metric, custprod_status_annual, COUNT(*) AS rows,
       CAST(SUM(value) AS DECIMAL(38,2)) AS value
FROM tagged GROUP BY year, metric, custprod_status_annual"""

# The restatement check: the tagged table of the early lines against that of
# all lines, full outer joined on the key, keeping keys that differ.
_EARLY_LEDGER = ("(SELECT * FROM ledger "
                 "WHERE loaded_at < TIMESTAMP '2024-01-01 00:00:00')")
LATE_DATA_RESTATEMENTS_SQL = f"""
WITH before_t AS ({REVENUE_STATUS_SQL.replace("FROM ledger", "FROM " + _EARLY_LEDGER, 1)}),
     after_t AS ({REVENUE_STATUS_SQL})
SELECT COALESCE(b.metric, a.metric) AS metric,
       COALESCE(b.customer, a.customer) AS customer,
       COALESCE(b.product, a.product) AS product,
       COALESCE(b.year, a.year) AS year,
       b.value AS value_before, a.value AS value_after,
       b.cust_status_annual AS cust_status_before,
       a.cust_status_annual AS cust_status_after,
       b.custprod_status_annual AS custprod_status_before,
       a.custprod_status_annual AS custprod_status_after
FROM before_t b FULL OUTER JOIN after_t a
  ON b.metric = a.metric AND b.customer = a.customer
 AND b.product = a.product AND b.year = a.year
WHERE b.value IS DISTINCT FROM a.value
   OR b.cust_status_annual IS DISTINCT FROM a.cust_status_annual
   OR b.custprod_status_annual IS DISTINCT FROM a.custprod_status_annual"""

# The tagged table of all lines against that of the distinct ones; both have the same keys.
DUPLICATE_LINE_EFFECTS_SQL = f"""
WITH every AS ({REVENUE_STATUS_SQL}),
     once AS ({REVENUE_STATUS_SQL.replace("FROM ledger", "FROM (SELECT DISTINCT * FROM ledger)", 1)})
SELECT metric, customer, product, year, e.value AS value_all, o.value AS value_once,
       e.cust_status_annual AS cust_status_all, o.cust_status_annual AS cust_status_once,
       e.custprod_status_annual AS custprod_status_all, o.custprod_status_annual AS custprod_status_once
FROM every e JOIN once o USING (metric, customer, product, year)
WHERE e.value IS DISTINCT FROM o.value
   OR e.cust_status_annual IS DISTINCT FROM o.cust_status_annual
   OR e.custprod_status_annual IS DISTINCT FROM o.custprod_status_annual"""
