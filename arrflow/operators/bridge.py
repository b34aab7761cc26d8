"""ARR bridges: from an opening balance through movement categories to the
closing balance, and waterfall bar positions for drawing them.

A bridge aggregates calendar-mode rows per period (and optional grouping
columns) in one pass with conditional sums, then unpivots the sums into
ordered steps. The aggregation combines map-side, so only one small row
per period and group is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.labels import BRIDGE_MOVEMENTS
from arrflow.functions.money import TOTAL

ABSOLUTE, RELATIVE, TOTAL_STEP = "absolute", "relative", "total"


def _money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def _unpivot(sums: DataFrame, keys: list[str],
             steps: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one column per step into one row per step: ``(step, measure,
    column)`` in order gives ``step_no`` 1, 2, ..."""
    rows = F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"),
                 F.lit(measure).alias("measure"),
                 F.col(col).cast(TOTAL).alias("amount"))
        for i, (name, measure, col) in enumerate(steps, start=1)])
    return sums.select(*keys, F.inline(rows))


def movement_bridge(calendar_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Twelve steps per ``keys`` group: Opening (sum of prior values), one
    relative step per movement label (sum of delta, 0 when none) and
    Closing (sum of values). Recurring has no step: its delta is 0."""
    status = F.col("status")
    aggs = [_money(F.col("prior_value")).alias("_opening")]
    aggs += [_money(F.when(status == label, F.col("delta"))).alias(f"_m{i}")
             for i, label in enumerate(BRIDGE_MOVEMENTS)]
    aggs.append(_money(F.col("value")).alias("_closing"))
    sums = calendar_rows.groupBy(*keys).agg(*aggs)
    steps = [("Opening", ABSOLUTE, "_opening")]
    steps += [(label, RELATIVE, f"_m{i}")
              for i, label in enumerate(BRIDGE_MOVEMENTS)]
    steps.append(("Closing", TOTAL_STEP, "_closing"))
    return _unpivot(sums, keys, steps)


EFFECTS = ["price", "volume", "mix", "new", "lost", "other"]


def effects_bridge(effects: DataFrame, keys: list[str]) -> DataFrame:
    """Eight steps per ``keys`` group: Opening (sum of prior revenue), the
    six revenue effects and Closing (sum of current revenue)."""
    aggs = [_money(F.col("rev0")).alias("_opening")]
    aggs += [_money(F.col(e)).alias(f"_{e}") for e in EFFECTS]
    aggs.append(_money(F.col("rev1")).alias("_closing"))
    sums = effects.groupBy(*keys).agg(*aggs)
    steps = [("Opening", ABSOLUTE, "_opening")]
    steps += [(e.capitalize(), RELATIVE, f"_{e}") for e in EFFECTS]
    steps.append(("Closing", TOTAL_STEP, "_closing"))
    return _unpivot(sums, keys, steps)


def quarterly_chart_steps(quarterly_rows: DataFrame, as_of: int) -> DataFrame:
    """The chart-axis form of a quarterly bridge.

    ``quarterly_rows`` are calendar-mode rows with ``period_index``
    (year*4 + quarter - 1). With F the first quarter with rows and L =
    ``as_of``: one ``initial`` absolute step (the prior values of F, labelled
    with the year before F's), then one relative step per quarter F..L (net
    delta, 0 when none) and a ``total`` step after every fourth quarter and
    after L. Step numbers are computed from the quarter index, so no global
    ordering is needed; the quarters come from a generated sequence whose
    length is bounded by the calendar, not by the data.
    """
    per_quarter = (quarterly_rows.groupBy("period_index")
                   .agg(F.sum("delta").cast(TOTAL).alias("net"),
                        F.sum("prior_value").cast(TOTAL).alias("opening")))
    first = per_quarter.agg(F.min("period_index").alias("first_q"))
    bounds = first.select("first_q",
                          F.explode(F.sequence(F.col("first_q"), F.lit(as_of)))
                          .alias("period_index"))
    quarters = bounds.join(per_quarter, "period_index", "left")
    p = F.col("period_index")
    first_q = F.col("first_q")
    year = F.floor(p / 4).cast("int")
    quarter = (F.pmod(p, F.lit(4)) + 1).cast("int")
    # Totals placed before quarter p: one per year end in [first_q, p - 1].
    totals_before = F.floor((p - 4) / 4) - F.floor((first_q - 4) / 4)
    step_no = (p - first_q + 2 + totals_before).cast("int")
    relative = F.struct(step_no.alias("step_no"),
                        year.cast("string").alias("period_label"),
                        F.concat(F.lit("q"), quarter.cast("string"))
                        .alias("step_label"),
                        F.lit(RELATIVE).alias("measure"),
                        F.coalesce(F.col("net"), F.lit(0).cast(TOTAL))
                        .cast(TOTAL).alias("amount"))
    total = F.struct((step_no + 1).alias("step_no"),
                     year.cast("string").alias("period_label"),
                     F.lit("total").alias("step_label"),
                     F.lit(TOTAL_STEP).alias("measure"),
                     F.lit(None).cast(TOTAL).alias("amount"))
    initial = F.struct(F.lit(1).alias("step_no"),
                       (year - 1).cast("string").alias("period_label"),
                       F.lit("initial").alias("step_label"),
                       F.lit(ABSOLUTE).alias("measure"),
                       F.coalesce(F.col("opening"), F.lit(0).cast(TOTAL))
                       .cast(TOTAL).alias("amount"))
    ends_year = (quarter == 4) | (p == F.lit(as_of))
    steps = F.concat(
        F.when(p == first_q, F.array(initial)).otherwise(F.array()),
        F.array(relative),
        F.when(ends_year, F.array(total)).otherwise(F.array()))
    return quarters.select(F.inline(steps))


def waterfall(steps: DataFrame, chart_keys: list[str], order_cols: list[str],
              base: Column | None = None, money: str | None = None
              ) -> DataFrame:
    """Start and end of each waterfall bar.

    Within each chart (``chart_keys``; an empty list means one chart),
    ordered by ``order_cols``, each absolute step starts a new segment and
    steps before the first absolute step form a first segment. ``bar_end``
    is ``base`` plus the running sum of amounts in the segment (total steps
    and NULL amounts count 0); ``bar_start`` is ``bar_end - amount`` for a
    relative step and ``base`` otherwise. ``base`` defaults to the ``base``
    column; ``money`` casts the bar columns (e.g. to a decimal type).
    """
    base = F.col("base") if base is None else base
    measure, amount = F.col("measure"), F.col("amount")
    running = Window.partitionBy(*chart_keys).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when((measure == TOTAL_STEP) | amount.isNull(), F.lit(0)) \
        .otherwise(amount)
    staged = steps.withColumn(
        "_segment", F.sum(F.when(measure == ABSOLUTE, 1).otherwise(0))
        .over(running))
    segment = Window.partitionBy(*chart_keys, "_segment").orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bar_end = base + F.sum(counted).over(segment)
    staged = staged.withColumn("bar_end", bar_end)
    bar_start = F.when(measure == RELATIVE,
                       F.col("bar_end") - F.coalesce(amount, F.lit(0))) \
        .otherwise(base)
    out = staged.withColumn("bar_start", bar_start)
    if money:
        out = out.withColumns({"bar_start": F.col("bar_start").cast(money),
                               "bar_end": F.col("bar_end").cast(money)})
    return out.select(*steps.columns, "bar_start", "bar_end")
