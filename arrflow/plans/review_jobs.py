"""Jobs that review what the figures rest on: how complete a month is, how names
are spelled, and what customers pay beside the list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrflow.operators import pricing, uploads
from arrflow.plans.common import clean_ctes, clean_ledger_rows
from arrflow.session import table_path


def revenue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each billing month's revenue had been loaded by every later
    month, which tells when a month can be closed."""
    return uploads.loaded_by_delay(clean_ledger_rows(spark, tables_dir))


def near_miss_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger texts that miss a known name only by case or outer white space, and
    the revenue that is left out or split off because of it."""
    catalog = spark.read.parquet(table_path(tables_dir, "product_catalog"))
    return uploads.near_miss_spellings(clean_ledger_rows(spark, tables_dir), catalog)


def price_realisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer pays for a product in a year, after discounts, as a share
    of the list price."""
    catalog = spark.read.parquet(table_path(tables_dir, "product_catalog"))
    return pricing.realised_prices(clean_ledger_rows(spark, tables_dir), catalog)


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL. Completeness counts the lines of every pair of a billing month
# and a delay anew; spellings compare every distinct text with every known name.

REVENUE_COMPLETENESS_SQL = f"""WITH {clean_ctes()},
loads AS (
  SELECT year, month, value, year(loaded_at) * 12 + month(loaded_at) AS loaded, year * 12 + month AS billed
  FROM clean WHERE metric = 'Revenue'),
months AS (
  SELECT year, month, billed, COUNT(*) AS n, COALESCE(SUM(value), 0) AS total,
         unnest(range(0, greatest((SELECT MAX(loaded) FROM loads) - billed, 0) + 1)) AS delay
  FROM loads GROUP BY year, month, billed),
counted AS (
  SELECT m.year, m.month, m.delay, m.n, m.total, COUNT(l.billed) AS lines, COALESCE(SUM(l.value), 0) AS revenue
  FROM months m LEFT JOIN loads l ON l.billed = m.billed AND greatest(l.loaded - l.billed, 0) <= m.delay
  GROUP BY ALL)
SELECT year, month, CAST(delay AS INTEGER) AS delay_months, lines, revenue, lines / n AS line_share,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share
FROM counted"""

_FOLD = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))"

NEAR_MISS_SPELLINGS_SQL = f"""WITH {clean_ctes()},
texts AS (
  SELECT 'metric' AS column_name, metric AS found, metric, value FROM clean
  UNION ALL SELECT 'revenue_type', revenue_type, metric, value FROM clean
  UNION ALL SELECT 'product', product, metric, value FROM clean),
summed AS (
  SELECT column_name, found, COUNT(*) AS lines,
         COALESCE(SUM(value) FILTER (WHERE {_FOLD.format("metric")} = 'revenue'), 0) AS revenue
  FROM texts GROUP BY ALL),
known AS (
  SELECT * FROM (VALUES ('metric', 'Revenue'), ('metric', 'Volume'), ('revenue_type', 'Recurring')) t(column_name, known_name)
  UNION SELECT 'product', product FROM product_catalog)
SELECT s.column_name, found, known_name, lines, revenue
FROM summed s JOIN known k ON s.column_name = k.column_name AND {_FOLD.format("found")} = {_FOLD.format("known_name")}
WHERE CASE WHEN s.column_name = 'revenue_type' THEN lower(found) <> 'recurring'
           ELSE NOT EXISTS (FROM known x WHERE x.column_name = s.column_name AND x.known_name = s.found) END"""

PRICE_REALISATION_SQL = f"""WITH {clean_ctes()},
sums AS (
  SELECT customer, product, year, COALESCE(SUM(value) FILTER (WHERE metric = 'Revenue'), 0) AS revenue,
         COALESCE(SUM(value) FILTER (WHERE metric = 'Discount'), 0) AS discount,
         COALESCE(SUM(value) FILTER (WHERE metric = 'Volume'), 0) AS volume
  FROM annual WHERE metric IN ('Revenue', 'Discount', 'Volume') GROUP BY ALL),
listed AS (
  SELECT s.*, revenue + discount AS net_revenue, c.list_price, CAST(volume AS DOUBLE) * c.list_price AS list_revenue
  FROM sums s LEFT JOIN product_catalog c
    ON c.product = s.product AND c.list_price > 0 AND isfinite(c.list_price))
SELECT *, CASE WHEN list_revenue > 0 THEN CAST(net_revenue AS DOUBLE) / list_revenue END AS realised_share
FROM listed"""
