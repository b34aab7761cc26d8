"""Jobs on billed months: gaps in billing, and cohorts of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.functions.labels import is_credit_note_product
from arrflow.functions.periods import Grain
from arrflow.operators import history
from arrflow.operators import totals as tot
from arrflow.operators.status import by_customer
from arrflow.plans.calendar_jobs import CalendarBasis
from arrflow.plans.common import clean_ctes, ledger_lines, totals_of


def billing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without recurring billing between billed months of a customer's
    product: a missing upload or a pause, either of which distorts the movement
    labels. Credit notes are no billing; a month billed at 0 is billed."""
    totals = totals_of(spark, tables_dir, Grain.MONTH).where(~is_credit_note_product(F.col("product")))
    return history.missing_months(tot.product_arr(by_customer(totals, ledger_lines(spark, tables_dir)), ["period_index"]),
                                  ["customer", "product"])


def arr_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the ARR and how many of the customers that started in a month
    are left in each later month."""
    basis = CalendarBasis(spark, tables_dir, Grain.MONTH)
    rows = history.cohorts(basis.arr_series(["customer"]), basis.as_of)
    start, now = Grain.MONTH.parts("cohort"), Grain.MONTH.parts("period_index")
    return rows.select(start["year"].alias("cohort_year"), start["month"].alias("cohort_month"),
                       now["year"].alias("year"), now["month"].alias("month"),
                       "customers", "active_customers", "start_arr", "arr", "arr_share")


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL. Gaps come from the whole calendar of months, cohorts from
# every pair of a cohort and a month.

_MONTHS = f"""{clean_ctes()},
months AS (
  SELECT customer, product, CAST(year * 12 + month - 1 AS INTEGER) AS p, SUM(value) AS value
  FROM with_arr WHERE lower(metric) = 'arr' GROUP BY ALL)"""

BILLING_GAPS_SQL = f"""WITH {_MONTHS},
billed AS (SELECT customer, product, p, COALESCE(value, 0) AS value FROM months
           WHERE lower(product) <> 'credit notes'),
spans AS (SELECT customer, product, MIN(p) AS a, MAX(p) AS b FROM billed GROUP BY ALL),
missing AS (
  SELECT customer, product, unnest(range(a, b)) AS p FROM spans
  EXCEPT SELECT customer, product, p FROM billed),
numbered AS (
  SELECT *, p - row_number() OVER (PARTITION BY customer, product ORDER BY p) AS island FROM missing),
gaps AS (SELECT customer, product, MIN(p) AS a, MAX(p) AS b FROM numbered GROUP BY customer, product, island)
SELECT g.customer, g.product, last_day(make_date(a // 12, a % 12 + 1, 1)) AS first_missing,
       last_day(make_date(b // 12, b % 12 + 1, 1)) AS last_missing, b - a + 1 AS months_missing,
       x.value AS arr_before, y.value AS arr_after
FROM gaps g JOIN billed x ON x.customer = g.customer AND x.product = g.product AND x.p = a - 1
            JOIN billed y ON y.customer = g.customer AND y.product = g.product AND y.p = b + 1"""

ARR_COHORTS_SQL = f"""WITH {_MONTHS},
sums AS (SELECT customer, p, SUM(value) AS value FROM months GROUP BY ALL),
starts AS (SELECT customer, MIN(p) AS c FROM sums WHERE value > 0 GROUP BY customer),
sizes AS (SELECT c, COUNT(*) AS customers, SUM(value) AS start_arr
          FROM starts JOIN sums USING (customer) WHERE p = c GROUP BY c),
grid AS (SELECT c, customers, start_arr, unnest(range(c, m + 1)) AS p
         FROM sizes, (SELECT MAX(year * 12 + month - 1) AS m FROM clean)),
later AS (SELECT c, p, COUNT(*) FILTER (WHERE value > 0) AS active, SUM(value) AS arr
          FROM starts JOIN sums USING (customer) WHERE p >= c GROUP BY ALL)
SELECT c // 12 AS cohort_year, c % 12 + 1 AS cohort_month, p // 12 AS year, p % 12 + 1 AS month, customers,
       COALESCE(active, 0) AS active_customers, start_arr, COALESCE(arr, 0) AS arr,
       CAST(COALESCE(arr, 0) AS DOUBLE) / CAST(start_arr AS DOUBLE) AS arr_share
FROM grid LEFT JOIN later USING (c, p)"""
