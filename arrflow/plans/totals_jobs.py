"""Totals jobs: annual, quarterly, monthly and run-rate totals, the ARR
series per customer and per customer-product, and unit prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrflow.functions.periods import Grain
from arrflow.operators import totals as tot
from arrflow.plans.common import clean_ctes, totals_of


def annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per metric, customer, product and year."""
    return totals_of(spark, tables_dir, Grain.YEAR)


def quarterly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per metric, customer, product and calendar quarter."""
    return totals_of(spark, tables_dir, Grain.QUARTER)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per metric, customer, product and calendar month."""
    return totals_of(spark, tables_dir, Grain.MONTH)


def closing_arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual totals with ARR taken as the December run rate."""
    return totals_of(spark, tables_dir, Grain.YEAR, arr_basis="closing")


def customer_arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARR per customer and year."""
    return tot.customer_arr(annual_totals(spark, tables_dir))


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each year's ARR depends on its largest customers."""
    return tot.concentration(customer_arr(spark, tables_dir))


def product_arr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARR per customer, product and year."""
    return tot.product_arr(annual_totals(spark, tables_dir))


def unit_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, volume and revenue per unit per customer, product and year."""
    return tot.unit_price(annual_totals(spark, tables_dir))


_CLEAN = clean_ctes()

ANNUAL_TOTALS_SQL = f"WITH {_CLEAN} SELECT * FROM annual"

QUARTERLY_TOTALS_SQL = f"""WITH {_CLEAN}
SELECT metric, customer, product, year, quarter,
       CAST(year * 4 + quarter - 1 AS INTEGER) AS period_index,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS value
FROM with_arr GROUP BY metric, customer, product, year, quarter"""

MONTHLY_TOTALS_SQL = f"""WITH {_CLEAN}
SELECT metric, customer, product, year, month,
       CAST(year * 12 + month - 1 AS INTEGER) AS period_index,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(38,2)) AS value
FROM with_arr GROUP BY metric, customer, product, year, month"""

CLOSING_ARR_SQL = f"""WITH {_CLEAN}
SELECT metric, customer, product, year,
       CAST(CASE WHEN metric IN ('ARR', 'arr')
                 THEN COALESCE(SUM(value) FILTER (WHERE month = 12), 0)
                 ELSE COALESCE(SUM(value), 0) END AS DECIMAL(38,2)) AS value
FROM with_arr GROUP BY metric, customer, product, year"""

CUSTOMER_ARR_SQL = f"""WITH {_CLEAN}
SELECT customer, year, CAST(SUM(value) AS DECIMAL(38,2)) AS value
FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, year"""

CUSTOMER_CONCENTRATION_SQL = f"""WITH {_CLEAN},
arr AS (
  SELECT customer, year, CAST(SUM(value) AS DECIMAL(38,2)) AS value
  FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, year
  HAVING SUM(value) > 0)
SELECT year, customer, value,
       rank() OVER (PARTITION BY year ORDER BY value DESC) AS customer_rank,
       CAST(value AS DOUBLE) / CAST(SUM(value) OVER (PARTITION BY year) AS DOUBLE) AS share,
       CAST(SUM(value) OVER (PARTITION BY year ORDER BY value DESC) AS DOUBLE)
         / CAST(SUM(value) OVER (PARTITION BY year) AS DOUBLE) AS cumulative_share
FROM arr"""

PRODUCT_ARR_SQL = f"""WITH {_CLEAN}
SELECT customer, product, year, CAST(SUM(value) AS DECIMAL(38,2)) AS value
FROM annual WHERE lower(metric) = 'arr' GROUP BY customer, product, year"""

UNIT_PRICE_SQL = f"""WITH {_CLEAN},
pairs AS (
  SELECT customer, product, year,
         CAST(COALESCE(SUM(value) FILTER (WHERE metric = 'Revenue'), 0)
              AS DECIMAL(38,2)) AS revenue,
         CAST(COALESCE(SUM(value) FILTER (WHERE metric = 'Volume'), 0)
              AS DECIMAL(38,2)) AS volume
  FROM annual WHERE metric IN ('Revenue', 'Volume')
  GROUP BY customer, product, year)
SELECT *, CASE WHEN volume <> 0
               THEN CAST(revenue AS DOUBLE) / CAST(volume AS DOUBLE) END
          AS unit_price
FROM pairs"""
