"""Calendar-mode movement labels.

Each key's ARR is compared with the *calendar* period before, a missing
period counting as zero. A key that stops billing therefore gets one zero
row in the period after its last one, which is what lets churn (Lost,
xLoss), pauses (Deactivated) and returns (Reactivated) be reported.

Alignment is a window over each key's own periods, not a join with a
calendar: every observed period emits its own row and, when the next period
is missing, one zero row after it. The output is at most twice the input and
no key x calendar product is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.labels import (calendar_customer_movement,
                                      calendar_product_movement, final_label)
from arrflow.functions.money import TOTAL


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def align_periods(series: DataFrame, keys: list[str], as_of: int,
                  period_col: str = "year") -> DataFrame:
    """Pair each key's value with the calendar period before.

    ``series`` has one row per key and period (``period_col`` an integer
    where the period before is ``period - 1``). Output: ``keys, period_col,
    prior_value, value`` for every observed period up to ``as_of`` and every
    period right after one, missing sides 0.
    """
    p = F.col(period_col)
    w = Window.partitionBy(*keys).orderBy(period_col)
    windowed = (series.filter(p <= F.lit(as_of))
                .withColumns({"_prev_p": F.lag(period_col).over(w),
                              "_prev_v": F.lag("value").over(w),
                              "_next_p": F.lead(period_col).over(w)}))
    prev_p, prev_v, next_p = F.col("_prev_p"), F.col("_prev_v"), F.col("_next_p")
    value = F.col("value").cast(TOTAL)
    own = F.struct(p.alias(period_col),
                   F.when(prev_p == p - 1, prev_v.cast(TOTAL))
                   .otherwise(_zero()).alias("prior_value"),
                   value.alias("value"))
    after = F.struct((p + 1).cast("int").alias(period_col),
                     value.alias("prior_value"), _zero().alias("value"))
    gap_after = (next_p.isNull() | (next_p != p + 1)) & (p + 1 <= F.lit(as_of))
    steps = F.when(gap_after, F.array(own, after)).otherwise(F.array(own))
    return windowed.select(*keys, F.inline(steps))


def with_delta(aligned: DataFrame) -> DataFrame:
    return aligned.withColumn(
        "delta", (F.col("value") - F.col("prior_value")).cast(TOTAL))


def customer_lifecycle(aligned: DataFrame, period_col: str = "year"
                       ) -> DataFrame:
    """Aligned customer ARR plus delta, first and last active period and the
    calendar-mode customer label."""
    whole = Window.partitionBy("customer")
    active = F.when(F.col("value") > 0, F.col(period_col))
    out = (with_delta(aligned)
           .withColumn("first_active", F.min(active).over(whole).cast("int"))
           .withColumn("last_active", F.max(active).over(whole).cast("int")))
    return out.withColumn("customer_status", calendar_customer_movement(
        F.col("value"), F.col("prior_value"), F.col("first_active"),
        F.col("last_active"), F.col(period_col)))


def product_lifecycle(aligned: DataFrame) -> DataFrame:
    """Aligned customer-product ARR plus delta and its calendar label."""
    return with_delta(aligned).withColumn("status", calendar_product_movement(
        F.col("value"), F.col("prior_value"), F.col("product")))


def tag_calendar(product_aligned: DataFrame, period_col: str = "year"
                 ) -> DataFrame:
    """Final calendar-mode labels for aligned customer-product ARR.

    The customer's own aligned series equals the per-period sums of its
    products' aligned rows (every product active in a period or the one
    before has a row in that period), so the customer label is computed
    with windows over the same rows instead of a second alignment and a
    join. Partition the input by ``customer`` (before aligning) and no
    window here shuffles. Output: ``customer, product, period, prior_value,
    value, delta, customer_status, status``.
    """
    rows = with_customer_status(product_lifecycle(product_aligned), period_col)
    return rows.select(
        "customer", "product", period_col, "prior_value", "value", "delta",
        "customer_status",
        final_label(F.col("customer_status"), F.col("status"),
                    credit_note_customers=True).alias("status"))


def with_customer_status(rows: DataFrame, period_col: str = "year") -> DataFrame:
    """Add the customer's calendar-mode label to aligned rows of its parts
    (products or families), from their sums per period."""
    per_period = Window.partitionBy("customer", period_col)
    whole = Window.partitionBy("customer")
    cust_v = F.sum("value").over(per_period)
    cust_p = F.sum("prior_value").over(per_period)
    summed = rows.withColumns({"_cv": cust_v, "_cp": cust_p})
    active = F.when(F.col("_cv") > 0, F.col(period_col))
    summed = summed.withColumns({"_first": F.min(active).over(whole),
                                 "_last": F.max(active).over(whole)})
    return summed.withColumn("customer_status", calendar_customer_movement(
        F.col("_cv"), F.col("_cp"), F.col("_first"), F.col("_last"),
        F.col(period_col))).select(*rows.columns, "customer_status")


def tag_families(family_aligned: DataFrame, period_col: str = "year") -> DataFrame:
    """Calendar-mode labels for aligned ARR per customer and product family. A
    family counts as a whole, so products swapped inside it are no cross-sell."""
    rows = with_delta(family_aligned).withColumn(
        "family_status", calendar_product_movement(F.col("value"), F.col("prior_value")))
    return with_customer_status(rows, period_col).select(
        "customer", "family", period_col, "prior_value", "value", "delta", "customer_status", "family_status",
        final_label(F.col("customer_status"), F.col("family_status"), credit_note_customers=True).alias("status"))


def arr_retention(customer_rows: DataFrame, period_col: str = "year"
                  ) -> DataFrame:
    """Net and gross ARR retention per period from aligned customer ARR.

    The cohort of a period is every customer with positive ARR in the
    period before (``prior_value > 0``). Opening ARR is the cohort's prior
    ARR; retained ARR is its ARR now (churned customers count 0, expansion
    counts); kept ARR caps each customer at its prior ARR and floors it at
    0, so it counts only churn and contraction. Net retention is retained
    over opening, gross retention kept over opening. One aggregation over
    rows that are already one per customer and period.
    """
    prior, value = F.col("prior_value"), F.col("value")
    cohort = customer_rows.filter(prior > 0)
    kept = F.least(F.greatest(value, _zero()), prior)
    sums = cohort.groupBy(period_col).agg(
        F.count(F.lit(1)).alias("customers_opening"),
        F.count(F.when(value > 0, True)).alias("customers_kept"),
        F.sum(prior).cast(TOTAL).alias("opening_arr"),
        F.sum(value).cast(TOTAL).alias("retained_arr"),
        F.sum(kept).cast(TOTAL).alias("kept_arr"))
    def ratio(c: str) -> Column:
        return F.round(F.col(c).cast("double")
                       / F.col("opening_arr").cast("double"), 6)

    return sums.select(period_col, "customers_opening", "customers_kept",
                       "opening_arr", "retained_arr", "kept_arr",
                       ratio("retained_arr").alias("net_retention"),
                       ratio("kept_arr").alias("gross_retention"))
