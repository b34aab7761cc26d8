"""Annual recurring revenue rows derived from monthly recurring revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARR_ROW = "decimal(20,2)"
MONTHS_PER_YEAR = 12


def recurring_revenue(clean: DataFrame) -> DataFrame:
    """Clean rows whose metric is exactly ``Revenue`` and whose revenue type
    lower-cased (not trimmed) is ``recurring``."""
    return clean.filter((F.col("metric") == "Revenue")
                        & (F.lower("revenue_type") == "recurring"))


def arr_rows(recurring: DataFrame) -> DataFrame:
    """Twelve times each monthly recurring value, relabelled ``ARR``."""
    return recurring.withColumns({
        "value": (F.col("value") * MONTHS_PER_YEAR).cast(ARR_ROW),
        "metric": F.lit("ARR"),
    })


def ledger_with_arr(clean: DataFrame) -> DataFrame:
    """The clean rows followed by their derived ARR rows (a bag union).

    Ledger rows that already carry ``ARR``/``arr`` stay as they are.
    """
    base = clean.withColumn("value", F.col("value").cast(ARR_ROW))
    return base.unionByName(arr_rows(recurring_revenue(base)))


def with_arr_inline(clean: DataFrame) -> DataFrame:
    """The same rows as :func:`ledger_with_arr` in a single pass.

    Each clean row is emitted once, plus once more as ARR when it is
    recurring revenue, with ``inline`` over a one- or two-element array; the
    ledger is scanned once instead of twice.
    """
    value = F.col("value").cast(ARR_ROW)
    is_mrr = (F.col("metric") == "Revenue") & (F.lower("revenue_type") == "recurring")
    own = F.struct(F.col("metric").alias("metric"), value.alias("value"))
    arr = F.struct(F.lit("ARR").alias("metric"),
                   (value * MONTHS_PER_YEAR).cast(ARR_ROW).alias("value"))
    rows = F.when(is_mrr, F.array(own, arr)).otherwise(F.array(own))
    others = [c for c in clean.columns if c not in ("metric", "value")]
    out = clean.select(*others, F.inline(rows))
    return out.select(*clean.columns)
