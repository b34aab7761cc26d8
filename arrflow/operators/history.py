"""What a customer's billed months tell: gaps between them, and how much of the
customers who started together is left later on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.money import TOTAL


def month_end(month_index: Column) -> Column:
    """The last day of the month numbered ``year * 12 + month - 1``."""
    return F.last_day(F.make_date(F.floor(month_index / 12).cast("int"),
                                  (F.pmod(month_index, F.lit(12)) + 1).cast("int"), F.lit(1)))


def missing_months(billed: DataFrame, keys: list[str]) -> DataFrame:
    """Each unbroken run of months without a row between two months with one.

    ``billed`` has a row per key and month: ``keys``, ``period_index`` and
    ``value``. Each billed month looks at the one before it, so a gap of any
    length costs one row.
    """
    months = Window.partitionBy(*keys).orderBy("period_index")
    before = billed.select(*keys, "period_index", F.col("value").alias("arr_after"),
                           F.lag("period_index").over(months).alias("last_billed"),
                           F.lag("value").over(months).alias("arr_before"))
    here, last = F.col("period_index"), F.col("last_billed")
    return before.where(here - last > 1).select(
        *keys, month_end(last + 1).alias("first_missing"), month_end(here - 1).alias("last_missing"),
        (here - last - 1).cast("int").alias("months_missing"), "arr_before", "arr_after")


def cohorts(customer_months: DataFrame, as_of: int | None) -> DataFrame:
    """What is left of the customers who started in a month, for every month from
    then to ``as_of``.

    ``customer_months`` has a row per customer and month: ``customer``,
    ``period_index`` and ``value``. A customer starts in the first month with a
    value above 0; one without any is left out. Only months with rows are summed;
    a cohort's months, which the calendar bounds, are then laid out in a row, so no
    customer is ever paired with months that it has no rows in.
    """
    value, month, last = F.col("value"), F.col("period_index"), F.lit(as_of).cast("int")
    start = F.min(F.when(value > 0, month)).over(Window.partitionBy("customer"))
    sums = (customer_months.where(month <= last).withColumn("cohort", start).where(month >= F.col("cohort"))
            .groupBy("cohort", "period_index")
            .agg(F.count_if(value > 0).alias("active_customers"), F.sum("value").cast(TOTAL).alias("arr")))
    rows = F.map_from_entries(F.collect_list(F.struct("period_index", F.struct("active_customers", "arr"))))
    laid_out = (sums.groupBy("cohort").agg(rows.alias("months"))
                .withColumn("first", F.element_at("months", F.col("cohort")))
                .select("cohort", "months", "first", F.explode(F.sequence("cohort", last)).alias("period_index"))
                .withColumn("now", F.try_element_at("months", F.col("period_index"))))
    arr = F.coalesce("now.arr", F.lit(0).cast(TOTAL))
    return laid_out.select(
        "cohort", "period_index", F.col("first.active_customers").alias("customers"),
        F.coalesce("now.active_customers", F.lit(0)).alias("active_customers"),
        F.col("first.arr").alias("start_arr"), arr.alias("arr"),
        (arr.cast("double") / F.col("first.arr").cast("double")).alias("arr_share"))
