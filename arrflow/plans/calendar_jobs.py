"""Calendar-mode jobs: alignment, lifecycles, calendar tagging, ARR bridges,
waterfall bars and the comparison of the two labelling modes.

ARR totals are computed once and written to the shared work folder in buckets
by customer; the latest period (``as_of``) is noted on the way. Every later step
(ARR series, alignment, labels) runs on windows whose keys include the customer,
so no further shuffle is needed until the bridge aggregation, which shuffles one
row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.functions.labels import BRIDGE_MOVEMENTS
from arrflow.functions.money import TOTAL
from arrflow.functions.periods import Grain
from arrflow.operators import bridge, lifecycle
from arrflow.operators import totals as tot
from arrflow.operators.status import with_final_label, with_observed_labels
from arrflow.plans.common import (by_customer_table, calendar_customer_label_sql,
                                  calendar_product_label_sql, clean_ctes,
                                  final_label_sql, period_column,
                                  totals_of)
from arrflow.plans.status_jobs import REVENUE_STATUS_SQL
from arrflow.session import fresh_dir, table_path
from arrflow.sources.ledger import read_ledger_table
from arrflow.sources.sinks import read_partitioned, write_partitioned
from arrflow.operators import cleaning


class CalendarBasis:
    """Stored ARR totals of one grain and ARR basis, with ``as_of``."""

    def __init__(self, spark: SparkSession, tables_dir: str,
                 grain: Grain = Grain.YEAR, arr_basis: str = "sum",
                 ledger: DataFrame | None = None):
        self.grain = grain
        self.period = period_column(grain)
        totals = totals_of(spark, tables_dir, grain, arr_basis, ledger=ledger)
        self.totals, self.as_of = by_customer_table(totals, self.period, tot.is_arr_metric())

    def arr_series(self, keys: list[str]) -> DataFrame:
        return tot.arr_series(self.totals, keys, [self.period])

    def aligned(self, keys: list[str]) -> DataFrame:
        return lifecycle.align_periods(self.arr_series(keys), keys, self.as_of,
                                       self.period)

    def with_parts(self, rows: DataFrame, first: list[str],
                   rest: list[str]) -> DataFrame:
        """Replace ``period_index`` by the grain's calendar columns."""
        if self.grain is Grain.YEAR:
            return rows.select(*first, "year", *rest)
        parts = self.grain.parts("period_index")
        return rows.select(*first, *[v.alias(k) for k, v in parts.items()],
                           *rest)

    def calendar_rows(self) -> DataFrame:
        """Final calendar-mode labels per customer, product and period."""
        rows = lifecycle.tag_calendar(self.aligned(["customer", "product"]),
                                      self.period)
        return self.with_parts(rows, ["customer", "product"],
                               ["prior_value", "value", "delta",
                                "customer_status", "status"])


def period_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-product ARR paired with the calendar year before."""
    basis = CalendarBasis(spark, tables_dir)
    return basis.aligned(["customer", "product"]).select(
        "customer", "product", "year", "prior_value", "value")


def customer_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-mode customer labels with first and last active year."""
    basis = CalendarBasis(spark, tables_dir)
    return lifecycle.customer_lifecycle(basis.aligned(["customer"])).select(
        "customer", "year", "prior_value", "value", "delta", "first_active",
        "last_active", "customer_status")


def arr_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and gross ARR retention per year of the customers billing in the
    year before, from calendar-mode customer ARR."""
    basis = CalendarBasis(spark, tables_dir)
    return lifecycle.arr_retention(basis.aligned(["customer"]))


def product_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-mode customer-product labels."""
    basis = CalendarBasis(spark, tables_dir)
    return lifecycle.product_lifecycle(
        basis.aligned(["customer", "product"])).select(
        "customer", "product", "year", "prior_value", "value", "delta",
        "status")


def calendar_rows(spark: SparkSession, tables_dir: str,
                  grain: Grain = Grain.YEAR, arr_basis: str = "sum"
                  ) -> DataFrame:
    """Calendar-mode final labels at any grain and ARR basis (lazy after the
    totals are written)."""
    return CalendarBasis(spark, tables_dir, grain, arr_basis).calendar_rows()


def revenue_status_calendar(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and the calendar-mode table (partitioned by
    year); return the calendar-mode table read back."""
    out = out_dir or fresh_dir(spark, "revenue_status_calendar")
    ledger = read_ledger_table(spark, tables_dir)
    cleaning.quarantine(ledger).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    rows = CalendarBasis(spark, tables_dir, ledger=ledger).calendar_rows()
    write_partitioned(rows, f"{out}/calendar", "year")
    return read_partitioned(spark, f"{out}/calendar", like=rows)


def quarterly_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-mode final labels per customer, product and quarter."""
    return calendar_rows(spark, tables_dir, Grain.QUARTER)


def arr_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly ARR bridge: Opening, ten movements, Closing."""
    return bridge.movement_bridge(calendar_rows(spark, tables_dir), ["year"])


def monthly_arr_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ARR bridge from monthly calendar-mode rows."""
    return bridge.movement_bridge(calendar_rows(spark, tables_dir, Grain.MONTH),
                                  ["year", "month"])


def closing_arr_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly ARR bridge on the December run-rate basis."""
    return bridge.movement_bridge(
        calendar_rows(spark, tables_dir, Grain.YEAR, "closing"), ["year"])


def arr_bridge_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly ARR bridge per product family of the catalog. The catalog is
    a small fixed dimension; Spark broadcasts it by its measured size."""
    catalog = spark.read.parquet(table_path(tables_dir, "product_catalog"))
    families = catalog.select("product", "family")
    rows = calendar_rows(spark, tables_dir).join(families, "product", "left")
    return bridge.movement_bridge(rows, ["year", "family"])


def customer_family_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-mode labels per customer and product family: a sale into another
    family is told from a swap of products inside one. Products that the catalog
    lacks form one family without a name."""
    basis = CalendarBasis(spark, tables_dir)
    catalog = spark.read.parquet(table_path(tables_dir, "product_catalog"))
    families = basis.totals.join(catalog.select("product", "family"), "product", "left")
    keys = ["customer", "family"]
    return lifecycle.tag_families(lifecycle.align_periods(
        tot.arr_series(families, keys, ["year"]), keys, basis.as_of))


def quarterly_arr_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly bridge in chart-axis form (initial, quarters, totals)."""
    basis = CalendarBasis(spark, tables_dir, Grain.QUARTER)
    rows = lifecycle.tag_calendar(basis.aligned(["customer", "product"]),
                                  "period_index")
    return bridge.quarterly_chart_steps(rows, basis.as_of)


def bridge_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waterfall bars of the yearly ARR bridge. Every year opens with an
    absolute step, so each year is its own segment and years run apart."""
    steps = arr_bridge(spark, tables_dir)
    return bridge.waterfall(steps, ["year"], ["step_no"],
                            base=F.lit(0).cast(TOTAL), money=TOTAL)


def arr_bridge_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's quarterly ARR bridge chart with bar positions. The
    series has one step per quarter, so one ordered window suffices."""
    steps = quarterly_arr_bridge(spark, tables_dir)
    return bridge.waterfall(steps, [], ["step_no"],
                            base=F.lit(0).cast(TOTAL), money=TOTAL)


def waterfall_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar start and end for every step of every stored chart."""
    steps = spark.read.parquet(table_path(tables_dir, "waterfall_input"))
    return bridge.waterfall(steps, ["chart_id"], ["step_no"])


def mode_differences(observed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Customer-product-years whose observed and calendar final labels
    differ, a missing side counting as NULL."""
    keys = ["customer", "product", "year"]
    obs = (observed.filter(tot.is_arr_metric())
           .select(*keys, F.col("custprod_status_annual")
                   .alias("observed_status")).distinct())
    cal = calendar.select(*keys, F.col("status").alias("calendar_status"))
    both = obs.join(cal, keys, "full_outer")
    return both.filter(~F.col("observed_status")
                       .eqNullSafe(F.col("calendar_status")))


def label_mode_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where observed-mode and calendar-mode final labels disagree. Labels rest
    on ARR alone, so both come from the same stored ARR totals."""
    basis = CalendarBasis(spark, tables_dir)
    return mode_differences(with_final_label(with_observed_labels(basis.totals)), basis.calendar_rows())


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL: alignment as a union of each row and its shifted copy,
# grouped; customer labels from a separately aligned customer series.

_PERIOD = {Grain.YEAR: "year", Grain.QUARTER: "year * 4 + quarter - 1",
           Grain.MONTH: "year * 12 + month - 1"}


def _arr_source(grain: Grain, basis: str) -> str:
    if basis == "closing":
        return """
  SELECT customer, product, year AS period,
         COALESCE(SUM(value) FILTER (WHERE month = 12), 0) AS value
  FROM with_arr WHERE metric IN ('ARR', 'arr')
  GROUP BY metric, customer, product, year
  UNION ALL
  SELECT customer, product, year AS period, COALESCE(SUM(value), 0)
  FROM with_arr WHERE lower(metric) = 'arr' AND metric NOT IN ('ARR', 'arr')
  GROUP BY metric, customer, product, year"""
    return f"""
  SELECT customer, product, {_PERIOD[grain]} AS period,
         COALESCE(SUM(value), 0) AS value
  FROM with_arr WHERE lower(metric) = 'arr'
  GROUP BY metric, customer, product, {_PERIOD[grain]}"""


def calendar_ctes(grain: Grain = Grain.YEAR, basis: str = "sum") -> str:
    """CTEs ending in ``cal``: customer, product, period, prior_value,
    value, delta, customer_status, status; and ``as_of``."""
    plabel = calendar_product_label_sql("value", "prior_value", "product")
    clabel = calendar_customer_label_sql("value", "prior_value",
                                         "first_active", "last_active",
                                         "period")
    final = final_label_sql("c.customer_status", "p.status", True)
    return f"""{clean_ctes()},
as_of AS (SELECT MAX({_PERIOD[grain]}) AS y FROM clean),
arr_totals AS ({_arr_source(grain, basis)}),
prod AS (
  SELECT customer, product, period, SUM(value) AS value
  FROM arr_totals GROUP BY customer, product, period),
aligned AS (
  SELECT customer, product, period,
         CAST(SUM(prior_value) AS DECIMAL(38,2)) AS prior_value,
         CAST(SUM(value) AS DECIMAL(38,2)) AS value
  FROM (SELECT customer, product, period, 0 AS prior_value, value FROM prod
        UNION ALL
        SELECT customer, product, period + 1, value, 0 FROM prod) u
  WHERE period <= (SELECT y FROM as_of)
  GROUP BY customer, product, period),
plife AS (
  SELECT *, CAST(value - prior_value AS DECIMAL(38,2)) AS delta,
         {plabel} AS status
  FROM aligned),
cust AS (
  SELECT customer, period, SUM(value) AS value
  FROM arr_totals GROUP BY customer, period),
caligned AS (
  SELECT customer, period,
         CAST(SUM(prior_value) AS DECIMAL(38,2)) AS prior_value,
         CAST(SUM(value) AS DECIMAL(38,2)) AS value
  FROM (SELECT customer, period, 0 AS prior_value, value FROM cust
        UNION ALL
        SELECT customer, period + 1, value, 0 FROM cust) u
  WHERE period <= (SELECT y FROM as_of)
  GROUP BY customer, period),
cactive AS (
  SELECT *, CAST(value - prior_value AS DECIMAL(38,2)) AS delta,
         CAST(MIN(period) FILTER (WHERE value > 0)
              OVER (PARTITION BY customer) AS INTEGER) AS first_active,
         CAST(MAX(period) FILTER (WHERE value > 0)
              OVER (PARTITION BY customer) AS INTEGER) AS last_active
  FROM caligned),
clife AS (SELECT *, {clabel} AS customer_status FROM cactive),
cal AS (
  SELECT p.customer, p.product, p.period, p.prior_value, p.value, p.delta,
         c.customer_status, {final} AS status
  FROM plife p JOIN clife c USING (customer, period))"""


def _bridge_selects(source: str, keys: str) -> str:
    steps = [("Opening", "absolute", "SUM(prior_value)")]
    steps += [(m, "relative",
               f"COALESCE(SUM(delta) FILTER (WHERE status = '{m}'), 0)")
              for m in BRIDGE_MOVEMENTS]
    steps.append(("Closing", "total", "SUM(value)"))
    return "\nUNION ALL\n".join(
        f"SELECT {keys}, {i} AS step_no, '{name}' AS step, "
        f"'{measure}' AS measure, CAST({amount} AS DECIMAL(38,2)) AS amount "
        f"FROM {source} GROUP BY {keys}"
        for i, (name, measure, amount) in enumerate(steps, start=1))


PERIOD_ALIGNMENT_SQL = f"""WITH {calendar_ctes()}
SELECT customer, product, period AS year, prior_value, value FROM aligned"""

PRODUCT_LIFECYCLE_SQL = f"""WITH {calendar_ctes()}
SELECT customer, product, period AS year, prior_value, value, delta, status
FROM plife"""

CUSTOMER_LIFECYCLE_SQL = f"""WITH {calendar_ctes()}
SELECT customer, period AS year, prior_value, value, delta, first_active,
       last_active, customer_status
FROM clife"""

REVENUE_STATUS_CALENDAR_SQL = f"""WITH {calendar_ctes()}
SELECT customer, product, period AS year, prior_value, value, delta,
       customer_status, status
FROM cal"""

QUARTERLY_LIFECYCLE_SQL = f"""WITH {calendar_ctes(Grain.QUARTER)}
SELECT customer, product, CAST(floor(period / 4) AS INTEGER) AS year,
       CAST(period % 4 + 1 AS INTEGER) AS quarter, prior_value, value, delta,
       customer_status, status
FROM cal"""

ARR_BRIDGE_SQL = f"""WITH {calendar_ctes()},
yr AS (SELECT period AS year, * FROM cal)
{_bridge_selects('yr', 'year')}"""

CLOSING_ARR_BRIDGE_SQL = f"""WITH {calendar_ctes(Grain.YEAR, 'closing')},
yr AS (SELECT period AS year, * FROM cal)
{_bridge_selects('yr', 'year')}"""

MONTHLY_ARR_BRIDGE_SQL = f"""WITH {calendar_ctes(Grain.MONTH)},
mo AS (SELECT CAST(floor(period / 12) AS INTEGER) AS year,
              CAST(period % 12 + 1 AS INTEGER) AS month, * FROM cal)
{_bridge_selects('mo', 'year, month')}"""

ARR_BRIDGE_BY_FAMILY_SQL = f"""WITH {calendar_ctes()},
fam AS (SELECT c.period AS year, pc.family, c.*
        FROM cal c LEFT JOIN product_catalog pc USING (product))
{_bridge_selects('fam', 'year, family')}"""

QUARTERLY_ARR_BRIDGE_SQL = f"""WITH {calendar_ctes(Grain.QUARTER)},
q AS (SELECT period, SUM(delta) AS net, SUM(prior_value) AS opening
      FROM cal GROUP BY period),
b AS (SELECT MIN(period) AS f, (SELECT y FROM as_of) AS l FROM q),
seq AS (SELECT unnest(range(f, l + 1)) AS period, f, l FROM b),
steps AS (
  SELECT 2 * s.f - 1 AS k, CAST(s.f // 4 - 1 AS VARCHAR) AS period_label,
         'initial' AS step_label, 'absolute' AS measure,
         CAST(q.opening AS DECIMAL(38,2)) AS amount
  FROM b s JOIN q ON q.period = s.f
  UNION ALL
  SELECT 2 * s.period, CAST(s.period // 4 AS VARCHAR),
         'q' || CAST(s.period % 4 + 1 AS VARCHAR), 'relative',
         CAST(COALESCE(q.net, 0) AS DECIMAL(38,2))
  FROM seq s LEFT JOIN q USING (period)
  UNION ALL
  SELECT 2 * s.period + 1, CAST(s.period // 4 AS VARCHAR), 'total',
         'total', CAST(NULL AS DECIMAL(38,2))
  FROM seq s WHERE s.period % 4 = 3 OR s.period = s.l)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS step_no,
       period_label, step_label, measure, amount
FROM steps"""


def _waterfall_sql(source: str, chart: str, order: str, base: str,
                   money: bool) -> str:
    part = f"PARTITION BY {chart} " if chart else ""
    part_seg = f"PARTITION BY {chart + ', ' if chart else ''}seg "
    cast = ("CAST(", " AS DECIMAL(38,2))") if money else ("", "")
    return f"""seg AS (
  SELECT *, SUM(CASE WHEN measure = 'absolute' THEN 1 ELSE 0 END)
         OVER ({part}ORDER BY {order}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM {source}),
ends AS (
  SELECT *, {base} + SUM(CASE WHEN measure = 'total' OR amount IS NULL
                              THEN 0 ELSE amount END)
         OVER ({part_seg}ORDER BY {order}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bar_end
  FROM seg)
SELECT * EXCLUDE (seg, bar_end),
       {cast[0]}CASE WHEN measure = 'relative'
            THEN bar_end - COALESCE(amount, 0) ELSE {base} END{cast[1]}
       AS bar_start,
       {cast[0]}bar_end{cast[1]} AS bar_end
FROM ends"""


WATERFALL_STEPS_SQL = "WITH " + _waterfall_sql(
    "waterfall_input", "chart_id", "step_no", "base", False)

BRIDGE_WATERFALL_SQL = (
    f"WITH bridge AS ({ARR_BRIDGE_SQL}),\n"
    + _waterfall_sql("bridge", "", "year, step_no", "0", True))

ARR_BRIDGE_CHART_SQL = (
    f"WITH bridge AS ({QUARTERLY_ARR_BRIDGE_SQL}),\n"
    + _waterfall_sql("bridge", "", "step_no", "0", True))

LABEL_MODE_DIFFERENCES_SQL = f"""
WITH obs AS (
  SELECT DISTINCT customer, product, year,
         custprod_status_annual AS observed_status
  FROM ({REVENUE_STATUS_SQL}) t WHERE lower(metric) = 'arr'),
cal AS (
  SELECT customer, product, year, status AS calendar_status
  FROM ({REVENUE_STATUS_CALENDAR_SQL}) t)
SELECT customer, product, year, observed_status, calendar_status
FROM obs FULL OUTER JOIN cal USING (customer, product, year)
WHERE observed_status IS DISTINCT FROM calendar_status"""

ARR_RETENTION_SQL = f"""WITH {calendar_ctes()}
SELECT period AS year, COUNT(*) AS customers_opening,
       COUNT(*) FILTER (WHERE value > 0) AS customers_kept,
       CAST(SUM(prior_value) AS DECIMAL(38,2)) AS opening_arr,
       CAST(SUM(value) AS DECIMAL(38,2)) AS retained_arr,
       CAST(SUM(LEAST(GREATEST(value, 0), prior_value)) AS DECIMAL(38,2)) AS kept_arr,
       ROUND(CAST(SUM(value) AS DOUBLE) / CAST(SUM(prior_value) AS DOUBLE), 6)
         AS net_retention,
       ROUND(CAST(SUM(LEAST(GREATEST(value, 0), prior_value)) AS DOUBLE)
             / CAST(SUM(prior_value) AS DOUBLE), 6) AS gross_retention
FROM clife WHERE prior_value > 0 GROUP BY period"""

CUSTOMER_FAMILY_STATUS_SQL = f"""WITH {calendar_ctes()},
families AS (
  SELECT a.customer, c.family, a.period, SUM(a.value) AS value
  FROM arr_totals a LEFT JOIN product_catalog c USING (product) GROUP BY ALL),
steps AS (
  SELECT customer, family, period, CAST(SUM(prior_value) AS DECIMAL(38,2)) AS prior_value,
         CAST(SUM(value) AS DECIMAL(38,2)) AS value
  FROM (SELECT customer, family, period, 0 AS prior_value, value FROM families
        UNION ALL SELECT customer, family, period + 1, value, 0 FROM families)
  WHERE period <= (SELECT y FROM as_of) GROUP BY ALL),
labelled AS (SELECT *, {calendar_product_label_sql("value", "prior_value", "NULL")} AS family_status FROM steps)
SELECT customer, family, period AS year, l.prior_value, l.value, CAST(l.value - l.prior_value AS DECIMAL(38,2)) AS delta,
       customer_status, family_status, {final_label_sql("customer_status", "family_status", True)} AS status
FROM labelled l JOIN clife USING (customer, period)"""
