"""Price, volume and mix jobs at yearly, quarterly and monthly grain, the
revenue effects bridge and the per-customer roll-up.

Revenue and Volume totals are written once, in buckets by customer, so the
alignment (per customer-product) and the mix-group totals (per customer
and period) are windows over one partitioning. A customer's rows after
aggregation are bounded by products x periods, so a very large account
does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.functions.periods import Grain
from arrflow.operators import bridge, effects
from arrflow.plans.common import (by_customer_table, clean_ctes,
                                  period_column, totals_of)
from arrflow.session import fresh_dir, table_path
from arrflow.sources.ledger import read_ledger_table
from arrflow.sources.sinks import read_partitioned, write_partitioned
from arrflow.operators import cleaning

EFFECT_COLUMNS = ["rev0", "qty0", "rev1", "qty1", "price", "volume", "mix",
                  "new", "lost", "other"]


def effect_rows(spark: SparkSession, tables_dir: str,
                grain: Grain = Grain.YEAR, by_unit: bool = False,
                ledger: DataFrame | None = None) -> DataFrame:
    """The six effects per customer, product and period of ``grain``.

    With ``by_unit`` the mix group is the customer, period and catalog
    volume unit instead of the customer and period.
    """
    period = period_column(grain)
    totals, as_of = by_customer_table(totals_of(spark, tables_dir, grain, ledger=ledger), period,
                                      F.col("metric").isin("Revenue", "Volume"))
    series = effects.revenue_volume_series(totals, period)
    mix_keys = ["customer", period]
    if by_unit:
        catalog = spark.read.parquet(table_path(tables_dir, "product_catalog"))
        series = effects.unit_groups(series, catalog)
        mix_keys.append("unit")
    aligned = effects.align_revenue_volume(series, as_of, period)
    out = effects.split_effects(aligned, mix_keys)
    if grain is Grain.YEAR:
        return out.select("customer", "product", "year", *EFFECT_COLUMNS)
    parts = grain.parts(period)
    part = "quarter" if grain is Grain.QUARTER else "month"
    return out.select("customer", "product", parts["year"].alias("year"),
                      *EFFECT_COLUMNS, parts[part].alias(part))


def unit_price_effects_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and volume per customer, product and period beside the period
    before, by year, quarter and month, from one pass over the ledger."""
    totals, as_of = by_customer_table(totals_of(spark, tables_dir, Grain.MONTH), "period_index",
                                      F.col("metric").isin("Revenue", "Volume"))
    series = effects.by_grain(effects.revenue_volume_series(totals, "period_index"), as_of)
    aligned = effects.align_revenue_volume(series, F.col("as_of"), "period_index", ("customer", "product", "grain"))
    return aligned.select("grain", "customer", "product", "period_index", "rev0", "qty0", "rev1", "qty1")


def price_volume_mix(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and the yearly effects table (partitioned
    by year); return the effects read back."""
    out = out_dir or fresh_dir(spark, "price_volume_mix")
    ledger = read_ledger_table(spark, tables_dir)
    cleaning.quarantine(ledger).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    rows = effect_rows(spark, tables_dir, ledger=ledger)
    write_partitioned(rows, f"{out}/effects", "year")
    return read_partitioned(spark, f"{out}/effects", like=rows)


def price_volume_mix_by_unit(spark: SparkSession, tables_dir: str
                             ) -> DataFrame:
    """Yearly effects with mix compared only within one volume unit."""
    return effect_rows(spark, tables_dir, by_unit=True)


def quarterly_price_volume_mix(spark: SparkSession, tables_dir: str
                               ) -> DataFrame:
    """Effects of each quarter's change from the quarter before."""
    return effect_rows(spark, tables_dir, Grain.QUARTER)


def monthly_price_volume_mix(spark: SparkSession, tables_dir: str
                             ) -> DataFrame:
    """Effects of each month's change from the month before."""
    return effect_rows(spark, tables_dir, Grain.MONTH)


def revenue_effects_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly bridge: Opening revenue, the six effects, Closing revenue."""
    return bridge.effects_bridge(effect_rows(spark, tables_dir), ["year"])


def customer_revenue_effects(spark: SparkSession, tables_dir: str
                             ) -> DataFrame:
    """Each customer's yearly effects summed over its products."""
    return effects.roll_up_effects(effect_rows(spark, tables_dir),
                                   ["customer", "year"])


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL: alignment by union and group; mix totals by join; rounding
# half away from zero on exact decimals.

_PERIOD = {Grain.YEAR: "year", Grain.QUARTER: "year * 4 + quarter - 1",
           Grain.MONTH: "year * 12 + month - 1"}


def _round_ratio(a: str, n: str, d: str) -> str:
    """``a * n / d`` rounded half away from zero to cents, on whole cents
    in 128-bit integers (DuckDB divides decimals as doubles)."""
    prod = f"(CAST({a} * 100 AS HUGEINT) * CAST({n} * 100 AS HUGEINT))"
    den = f"CAST({d} * 100 AS HUGEINT)"
    cents = (f"({prod} // {den} + CASE WHEN 2 * abs({prod} % {den}) >= {den} "
             f"THEN sign({prod}) ELSE 0 END)")
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"


def effects_ctes(grain: Grain = Grain.YEAR, by_unit: bool = False) -> str:
    period = _PERIOD[grain]
    unit_join = ("LEFT JOIN (SELECT product, volume_unit AS unit "
                 "FROM product_catalog) pc USING (product)" if by_unit else "")
    unit_col = "pc.unit" if by_unit else "NULL"
    group = "customer, period" + (", unit" if by_unit else "")
    on = " AND ".join(f"u.{c} IS NOT DISTINCT FROM t.{c}"
                      for c in group.split(", "))
    return f"""{clean_ctes()},
as_of AS (SELECT MAX({period}) AS y FROM clean),
rv AS (
  SELECT customer, product, {period} AS period,
         COALESCE(SUM(value) FILTER (WHERE metric = 'Revenue'), 0) AS rev,
         COALESCE(SUM(value) FILTER (WHERE metric = 'Volume'), 0) AS qty
  FROM with_arr WHERE metric IN ('Revenue', 'Volume')
  GROUP BY customer, product, {period}),
aligned AS (
  SELECT customer, product, period,
         CAST(SUM(rev0) AS DECIMAL(38,2)) AS rev0,
         CAST(SUM(qty0) AS DECIMAL(38,2)) AS qty0,
         CAST(SUM(rev1) AS DECIMAL(38,2)) AS rev1,
         CAST(SUM(qty1) AS DECIMAL(38,2)) AS qty1
  FROM (SELECT customer, product, period, 0 AS rev0, 0 AS qty0,
               rev AS rev1, qty AS qty1 FROM rv
        UNION ALL
        SELECT customer, product, period + 1, rev, qty, 0, 0 FROM rv) u
  WHERE period <= (SELECT y FROM as_of)
  GROUP BY customer, product, period),
united AS (SELECT a.*, {unit_col} AS unit FROM aligned a {unit_join}),
tots AS (
  SELECT {group}, SUM(qty0) AS tot0, SUM(qty1) AS tot1
  FROM united WHERE qty0 > 0 AND qty1 > 0 GROUP BY {group}),
staged AS (
  SELECT u.*, t.tot0, t.tot1, (u.qty0 > 0 AND u.qty1 > 0) AS cmp
  FROM united u LEFT JOIN tots t ON {on}),
rounded AS (
  SELECT *,
         CASE WHEN cmp THEN {_round_ratio('rev0', 'qty1', 'qty0')} END AS aop,
         CASE WHEN cmp THEN {_round_ratio('rev0', 'tot1', 'tot0')} END AS aom
  FROM staged),
eff AS (
  SELECT customer, product, period, rev0, qty0, rev1, qty1,
    CAST(CASE WHEN cmp THEN rev1 - aop ELSE 0 END AS DECIMAL(38,2)) AS price,
    CAST(CASE WHEN cmp THEN aom - rev0 ELSE 0 END AS DECIMAL(38,2)) AS volume,
    CAST(CASE WHEN cmp THEN aop - aom ELSE 0 END AS DECIMAL(38,2)) AS mix,
    CAST(CASE WHEN NOT cmp AND rev0 = 0 AND qty0 = 0 THEN rev1 ELSE 0 END
         AS DECIMAL(38,2)) AS new,
    CAST(CASE WHEN NOT cmp AND NOT (rev0 = 0 AND qty0 = 0)
              AND rev1 = 0 AND qty1 = 0 THEN -rev0 ELSE 0 END
         AS DECIMAL(38,2)) AS lost,
    CAST(CASE WHEN NOT cmp AND NOT (rev0 = 0 AND qty0 = 0)
              AND NOT (rev1 = 0 AND qty1 = 0) THEN rev1 - rev0 ELSE 0 END
         AS DECIMAL(38,2)) AS other
  FROM rounded)"""


_COLS = ", ".join(EFFECT_COLUMNS)

PRICE_VOLUME_MIX_SQL = f"""WITH {effects_ctes()}
SELECT customer, product, period AS year, {_COLS} FROM eff"""

PRICE_VOLUME_MIX_BY_UNIT_SQL = f"""WITH {effects_ctes(by_unit=True)}
SELECT customer, product, period AS year, {_COLS} FROM eff"""

QUARTERLY_PRICE_VOLUME_MIX_SQL = f"""WITH {effects_ctes(Grain.QUARTER)}
SELECT customer, product, CAST(floor(period / 4) AS INTEGER) AS year, {_COLS},
       CAST(period % 4 + 1 AS INTEGER) AS quarter FROM eff"""

MONTHLY_PRICE_VOLUME_MIX_SQL = f"""WITH {effects_ctes(Grain.MONTH)}
SELECT customer, product, CAST(floor(period / 12) AS INTEGER) AS year, {_COLS},
       CAST(period % 12 + 1 AS INTEGER) AS month FROM eff"""

CUSTOMER_REVENUE_EFFECTS_SQL = f"""WITH {effects_ctes()}
SELECT customer, period AS year,
       {", ".join(f"CAST(SUM({c}) AS DECIMAL(38,2)) AS {c}" for c in
                  ["rev0", "rev1", "price", "volume", "mix", "new", "lost",
                   "other"])}
FROM eff GROUP BY customer, period"""

REVENUE_EFFECTS_BRIDGE_SQL = f"""WITH {effects_ctes()}
""" + "\nUNION ALL\n".join(
    f"SELECT period AS year, {i} AS step_no, '{name}' AS step, "
    f"'{measure}' AS measure, CAST(SUM({col}) AS DECIMAL(38,2)) AS amount "
    f"FROM eff GROUP BY period"
    for i, (name, measure, col) in enumerate(
        [("Opening", "absolute", "rev0"), ("Price", "relative", "price"),
         ("Volume", "relative", "volume"), ("Mix", "relative", "mix"),
         ("New", "relative", "new"), ("Lost", "relative", "lost"),
         ("Other", "relative", "other"), ("Closing", "total", "rev1")],
        start=1))

UNIT_PRICE_EFFECTS_BASE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (WITH {effects_ctes(grain)} SELECT '{name}' AS grain, customer, product, "
    f"CAST(period AS INTEGER) AS period_index, rev0, qty0, rev1, qty1 FROM aligned)"
    for name, grain in (("YEARLY", Grain.YEAR), ("QUARTERLY", Grain.QUARTER), ("MONTHLY", Grain.MONTH)))
