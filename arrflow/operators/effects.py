"""Price, volume and mix effects of revenue change.

For each customer-product, Revenue and Volume of a period are paired with
those of the calendar period before (missing sides 0). A row is
*comparable* when both volumes are positive. Within a mix group (by default
the customer and period) the comparable volumes are totalled, and:

* ``at_old_price = rev0 * qty1 / qty0`` (this period's volume at last
  period's unit price),
* ``at_old_mix = rev0 * tot1 / tot0`` (last period's revenue grown with the
  group's total volume),

each computed exactly and rounded half away from zero to cents once. Then
``volume = at_old_mix - rev0``, ``mix = at_old_price - at_old_mix`` and
``price = rev1 - at_old_price``. Non-comparable rows are ``new`` (nothing
before), ``lost`` (nothing now) or ``other``. The six effects always add up
to ``rev1 - rev0`` exactly.

Mix is meaningful only when the products of a group count volume in the
same unit; :func:`unit_groups` attaches a catalog unit to group by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrflow.functions.money import TOTAL, round_ratio_to_cents
from arrflow.operators.bridge import EFFECTS


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def revenue_volume_series(totals: DataFrame, period_col: str = "year"
                          ) -> DataFrame:
    """One row per customer, product and period with Revenue or Volume
    (metrics compared exactly): ``rev`` and ``qty``, 0 when absent."""
    metric = F.col("metric")
    picked = totals.filter(metric.isin("Revenue", "Volume"))
    return (picked.groupBy("customer", "product", period_col)
            .agg(F.coalesce(F.sum(F.when(metric == "Revenue", F.col("value"))),
                            _zero()).cast(TOTAL).alias("rev"),
                 F.coalesce(F.sum(F.when(metric == "Volume", F.col("value"))),
                            _zero()).cast(TOTAL).alias("qty")))


def by_grain(monthly: DataFrame, as_of: int | None) -> DataFrame:
    """Monthly, quarterly and yearly series from the monthly one.

    ``monthly`` has ``customer, product, period_index, rev, qty``. Each month adds
    to its own, its quarter's and its year's row; ``grain`` names which, and
    ``as_of`` becomes the latest period of that grain.
    """
    month, last = F.col("period_index"), F.lit(as_of).cast("int")
    sets = F.array(*[F.struct(F.lit(name).alias("grain"), F.floor(month / months).cast("int").alias("period_index"),
                              F.floor(last / months).cast("int").alias("as_of"))
                     for name, months in (("MONTHLY", 1), ("QUARTERLY", 3), ("YEARLY", 12))])
    return (monthly.select("customer", "product", "rev", "qty", F.inline(sets))
            .groupBy("customer", "product", "grain", "as_of", "period_index")
            .agg(F.sum("rev").cast(TOTAL).alias("rev"), F.sum("qty").cast(TOTAL).alias("qty")))


def align_revenue_volume(series: DataFrame, as_of: int | Column,
                         period_col: str = "year",
                         keys: tuple[str, ...] = ("customer", "product")) -> DataFrame:
    """Pair each period's ``rev``/``qty`` with the calendar period before.

    Emits every observed period up to ``as_of`` and the period right after
    each one when that period is missing, with ``rev0, qty0, rev1, qty1``.
    Like ARR alignment, it is a window over each key's own periods.
    """
    p = F.col(period_col)
    w = Window.partitionBy(*keys).orderBy(period_col)
    extra = [c for c in series.columns
             if c not in (*keys, period_col, "rev", "qty")]
    windowed = (series.filter(p <= F.lit(as_of))
                .withColumns({"_prev_p": F.lag(period_col).over(w),
                              "_prev_rev": F.lag("rev").over(w),
                              "_prev_qty": F.lag("qty").over(w),
                              "_next_p": F.lead(period_col).over(w)}))
    adjacent = F.col("_prev_p") == p - 1
    prev_rev = F.when(adjacent, F.col("_prev_rev")).otherwise(_zero())
    prev_qty = F.when(adjacent, F.col("_prev_qty")).otherwise(_zero())
    next_p = F.col("_next_p")
    own = F.struct(p.alias(period_col), prev_rev.cast(TOTAL).alias("rev0"),
                   prev_qty.cast(TOTAL).alias("qty0"),
                   F.col("rev").alias("rev1"), F.col("qty").alias("qty1"))
    after = F.struct((p + 1).cast("int").alias(period_col),
                     F.col("rev").alias("rev0"), F.col("qty").alias("qty0"),
                     _zero().alias("rev1"), _zero().alias("qty1"))
    gap_after = (next_p.isNull() | (next_p != p + 1)) & (p + 1 <= F.lit(as_of))
    steps = F.when(gap_after, F.array(own, after)).otherwise(F.array(own))
    return windowed.select(*keys, *extra, F.inline(steps))


def split_effects(aligned: DataFrame, mix_keys: list[str]) -> DataFrame:
    """Add the six effects to aligned rows; ``mix_keys`` name the mix group
    (e.g. ``["customer", "year"]``). Group totals are window sums over the
    group, which is one customer's products in one period."""
    rev0, qty0, rev1, qty1 = (F.col(c) for c in ("rev0", "qty0", "rev1", "qty1"))
    comparable = (qty0 > 0) & (qty1 > 0)
    group = Window.partitionBy(*mix_keys)
    staged = aligned.withColumns({
        "_cmp": comparable,
        "_tot0": F.sum(F.when(comparable, qty0)).over(group),
        "_tot1": F.sum(F.when(comparable, qty1)).over(group),
    })
    cmp_ = F.col("_cmp")
    at_old_price = F.when(cmp_, round_ratio_to_cents(rev0, qty1, qty0))
    at_old_mix = F.when(cmp_, round_ratio_to_cents(rev0, F.col("_tot1"),
                                                   F.col("_tot0")))
    staged = staged.withColumns({"_aop": at_old_price, "_aom": at_old_mix})
    aop, aom = F.col("_aop"), F.col("_aom")
    is_new = ~cmp_ & (rev0 == 0) & (qty0 == 0)
    is_lost = ~cmp_ & ~is_new & (rev1 == 0) & (qty1 == 0)
    is_other = ~cmp_ & ~is_new & ~is_lost

    def eff(cond: Column, amount: Column) -> Column:
        return F.when(cond, amount).otherwise(_zero()).cast(TOTAL)

    out = staged.withColumns({
        "price": eff(cmp_, rev1 - aop),
        "volume": eff(cmp_, aom - rev0),
        "mix": eff(cmp_, aop - aom),
        "new": eff(is_new, rev1),
        "lost": eff(is_lost, -rev0),
        "other": eff(is_other, rev1 - rev0),
    })
    return out.drop("_cmp", "_tot0", "_tot1", "_aop", "_aom")


def unit_groups(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog ``volume_unit`` of the exactly-named product
    (NULL when absent) as ``unit``. The catalog is a small dimension; Spark
    broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffle join otherwise."""
    units = catalog.select("product", F.col("volume_unit").alias("unit"))
    return series.join(units, "product", "left")


def roll_up_effects(effects: DataFrame, keys: list[str]) -> DataFrame:
    """Exact sums of rev0, rev1 and the six effects per ``keys`` group."""
    cols = ["rev0", "rev1", *EFFECTS]
    return effects.groupBy(*keys).agg(
        *[F.sum(c).cast(TOTAL).alias(c) for c in cols])
