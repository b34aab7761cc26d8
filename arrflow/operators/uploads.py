"""What uploads do to the figures: lines that arrive late, lines loaded twice and
names that are spelled in a way no rule recognises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.money import TOTAL
from arrflow.operators.totals import TOTAL_KEYS

#: Spaces, tabs, line breaks and no-break spaces.
OUTER_SPACE = " \t\r\n\u00a0"


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def loaded_by_delay(clean: DataFrame) -> DataFrame:
    """How much of each billing month's revenue was there 0, 1, 2 ... months later,
    up to the latest month in which anything was loaded.

    ``clean`` are clean ledger rows. A line loaded before its month, or without a
    load time, counts from the start. Lines are summed by month and delay first,
    so what follows reads a row for each pair of months, whatever the ledger's size.
    """
    delay = F.greatest(_month("loaded_at") - _month("date"), F.lit(0))
    arrived = (clean.where(F.col("metric") == "Revenue")
               .groupBy("year", "month", delay.alias("delay"))
               .agg(F.count("*").alias("n"), F.coalesce(F.sum("value"), F.lit(0)).cast(TOTAL).alias("amount"),
                    F.max(_month("loaded_at")).alias("loaded")))
    month = Window.partitionBy("year", "month")
    so_far = month.orderBy("delay")
    latest = F.max("loaded").over(Window.partitionBy())
    last = F.greatest(latest - F.col("year") * 12 - F.col("month"), F.lit(0))
    steps = arrived.withColumn("last", last).select(
        "year", "month", "delay", F.sum("n").over(so_far).alias("n"), F.sum("n").over(month).alias("all_n"),
        F.sum("amount").over(so_far).alias("amount"), F.sum("amount").over(month).alias("all_amount"),
        F.when(F.lag("delay").over(so_far).isNull(), 0).otherwise(F.col("delay")).alias("first"),
        F.coalesce(F.lead("delay").over(so_far) - 1, "last").alias("last"))
    # The first arrival also stands for the months before it, in which nothing was there.
    here = F.col("delay_months") >= F.col("delay")
    return (steps.withColumn("delay_months", F.explode(F.sequence("first", "last")))
            .select("year", "month", F.col("delay_months").cast("int").alias("delay_months"),
                    F.when(here, F.col("n")).otherwise(0).alias("lines"), "all_n",
                    F.when(here, F.col("amount")).otherwise(0).cast(TOTAL).alias("revenue"), "all_amount")
            .select("year", "month", "delay_months", "lines", "revenue",
                    (F.col("lines") / F.col("all_n")).alias("line_share"),
                    F.try_divide(F.col("revenue").cast("double"), F.col("all_amount").cast("double"))
                    .alias("revenue_share")))


def with_copies(ledger: DataFrame) -> DataFrame:
    """Each different ledger line once, with how often it is there (``copies``)."""
    return ledger.groupBy(*ledger.columns).agg(F.count("*").alias("copies"))


def annual_totals_once(rows: DataFrame) -> DataFrame:
    """Annual totals that count every copy of a line (``value_all``) beside those
    that count it once (``value_once``), from rows with ``copies``."""
    value = F.col("value").cast(TOTAL)

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)

    return rows.groupBy(*TOTAL_KEYS, "year").agg(
        total((value * F.col("copies")).cast(TOTAL)).alias("value_all"), total(value).alias("value_once"))


def folded(text: Column | str) -> Column:
    """Lower case, without white space at either end."""
    return F.lower(F.btrim(text, F.lit(OUTER_SPACE)))


def near_miss_spellings(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Texts that miss a known metric, revenue type or product only by case or
    outer white space, with the lines and the revenue that carry them.

    ``clean`` are clean ledger rows, ``catalog`` has a ``product`` column. Lines are
    summed by their three texts first. A revenue type works in any case, so only
    white space can spoil it.
    """
    columns = ["metric", "revenue_type", "product"]
    revenue = F.when(folded("metric") == "revenue", F.col("value"))
    texts = clean.groupBy(*columns).agg(F.count("*").alias("lines"), F.sum(revenue).alias("revenue"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("found")) for c in columns]))
    found = (texts.select(each.alias("text"), "lines", "revenue").groupBy("text.column_name", "text.found")
             .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue")))
    fixed = [("metric", "Revenue"), ("metric", "Volume"), ("revenue_type", "Recurring")]
    known = (clean.sparkSession.createDataFrame(fixed, "column_name string, known_name string")
             .union(catalog.select(F.lit("product"), "product").distinct()))
    works = (F.col("column_name") == "revenue_type") & (F.lower("found") == "recurring")
    return (found.where(~works)
            .join(known.withColumnRenamed("known_name", "found"), ["column_name", "found"], "left_anti")
            .withColumn("folded", folded("found"))
            .join(known.withColumn("folded", folded("known_name")), ["column_name", "folded"])
            .select("column_name", "found", "known_name", "lines", "revenue"))
