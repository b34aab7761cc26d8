"""Totals by metric, customer, product and period, and the ARR series the
movement labels are computed from.

Aggregations run on the ``(metric, customer, product, period)`` key, so the
map side combines repeated lines before the shuffle; one very large account
is spread over its products, metrics and periods rather than landing in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.money import TOTAL
from arrflow.functions.periods import Grain

TOTAL_KEYS = ["metric", "customer", "product"]
ARR_METRICS_EXACT = ("ARR", "arr")


def _zero() -> F.Column:
    return F.lit(0).cast(TOTAL)


def period_totals(rows: DataFrame, grain: Grain = Grain.YEAR,
                  arr_basis: str = "sum") -> DataFrame:
    """Sum ``value`` per metric, customer, product and period.

    Keys compare exactly; NULL values count as nothing and an all-NULL group
    totals 0. Quarterly and monthly totals also carry ``period_index``.

    ``arr_basis="closing"`` makes ARR (``ARR`` or ``arr``) rows count only the
    period's last calendar month, a run rate instead of a sum of twelve
    annualised months; other metrics are always summed.
    """
    if arr_basis not in ("sum", "closing"):
        raise ValueError(f"arr_basis must be 'sum' or 'closing': {arr_basis!r}")
    parts = grain.part_columns
    value = F.col("value").cast(TOTAL)
    if arr_basis == "closing":
        last_month = F.pmod(F.col("month"), F.lit(12 // grain.per_year)) == 0
        value = F.when(F.col("metric").isin(*ARR_METRICS_EXACT) & ~last_month,
                       _zero()).otherwise(value)
    totals = (rows.groupBy(*TOTAL_KEYS, *parts)
              .agg(F.coalesce(F.sum(value), _zero()).cast(TOTAL).alias("value")))
    cols = [*TOTAL_KEYS, *parts]
    if grain is not Grain.YEAR:
        totals = totals.withColumn("period_index", grain.index())
        cols.append("period_index")
    return totals.select(*cols, "value")


def annual_totals_around(rows: DataFrame, early: Column) -> DataFrame:
    """Annual totals of all rows (``value_after``) beside those of the ``early``
    ones alone (``value_before``, NULL for a key without any), in one aggregation."""
    value = F.col("value").cast(TOTAL)
    return rows.groupBy(*TOTAL_KEYS, "year").agg(
        F.when(F.count_if(early) > 0, F.coalesce(F.sum(F.when(early, value)), _zero())).cast(TOTAL).alias("value_before"),
        F.coalesce(F.sum(value), _zero()).cast(TOTAL).alias("value_after"))


def is_arr_metric() -> F.Column:
    """ARR rows: derived ``ARR`` and ledger ``ARR``/``arr`` alike."""
    return F.lower("metric") == "arr"


def arr_series(totals: DataFrame, keys: list[str], period_cols: list[str]
               ) -> DataFrame:
    """ARR per ``keys`` and period, summed over the ARR rows of ``totals``.

    A key-period with only zero ARR gives 0; one without ARR gives no row.
    """
    return (totals.filter(is_arr_metric())
            .groupBy(*keys, *period_cols)
            .agg(F.sum("value").cast(TOTAL).alias("value")))


def customer_arr(totals: DataFrame, period_cols: list[str] | None = None) -> DataFrame:
    """ARR per customer and period, credit-note products included."""
    return arr_series(totals, ["customer"], period_cols or ["year"])


def product_arr(totals: DataFrame, period_cols: list[str] | None = None) -> DataFrame:
    """ARR per customer, product and period; products compare exactly."""
    return arr_series(totals, ["customer", "product"], period_cols or ["year"])


def unit_price(totals: DataFrame, period_cols: list[str] | None = None) -> DataFrame:
    """Revenue, volume and revenue per unit per customer, product and period.

    Uses the totals of metric exactly ``Revenue`` and exactly ``Volume``; a
    missing metric is 0 and the price is NULL when volume is 0.
    """
    period_cols = period_cols or ["year"]
    metric = F.col("metric")
    picked = totals.filter(metric.isin("Revenue", "Volume"))
    out = (picked.groupBy("customer", "product", *period_cols)
           .agg(F.coalesce(F.sum(F.when(metric == "Revenue", F.col("value"))),
                           _zero()).cast(TOTAL).alias("revenue"),
                F.coalesce(F.sum(F.when(metric == "Volume", F.col("value"))),
                           _zero()).cast(TOTAL).alias("volume")))
    price = F.try_divide(F.col("revenue").cast("double"),
                         F.col("volume").cast("double"))
    return out.withColumn(
        "unit_price", F.when(F.col("volume") != 0, price).cast("double"))


def concentration(customer_totals: DataFrame) -> DataFrame:
    """Each customer's rank and share of a year's ARR, and the share of all
    customers that are as large or larger. Values of 0 or less do not count.

    Equal values are summed first, so the running sum over a year's values reads
    one row for each distinct value, not one for each customer.
    """
    rows = customer_totals.filter(F.col("value") > 0)
    values = rows.groupBy("year", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("amount"))
    year = Window.partitionBy("year")
    larger = year.orderBy(F.desc("value"))
    total = F.sum("amount").over(year).cast("double")
    ranked = values.select(
        "year", "value", (F.sum("n").over(larger) - F.col("n") + 1).alias("customer_rank"),
        (F.col("value").cast("double") / total).alias("share"),
        (F.sum("amount").over(larger).cast("double") / total).alias("cumulative_share"))
    return rows.join(ranked, ["year", "value"]).select(
        "year", "customer", "value", "customer_rank", "share", "cumulative_share")
