"""Laws the results obey on the shipped tables, and the shape of the plans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from arrflow.functions.periods import Grain
from arrflow.plans import calendar_jobs, effects_jobs, status_jobs
from arrflow.plans.common import totals_of
from arrflow.sources.ledger import read_ledger_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tagging_keeps_rows_and_values(spark, small_tables):
    totals = totals_of(spark, small_tables)
    tagged = status_jobs.tagged_rows(spark, small_tables)
    keys = ["metric", "customer", "product", "year", "value"]
    assert _rows(tagged.select(*keys)) == _rows(totals.select(*keys))
    labels = {r[0] for r in tagged.select("custprod_status_annual").distinct().collect()}
    assert not labels & {"Lost", "xLoss", "Reactivated", "Deactivated"}
    assert None not in labels


def test_result_ignores_row_order_and_partitioning(spark, small_tables):
    ledger = read_ledger_table(spark, small_tables)
    shuffled = ledger.repartition(7).orderBy(F.rand(3))
    a = status_jobs.tagged_rows(spark, small_tables, ledger.coalesce(1))
    b = status_jobs.tagged_rows(spark, small_tables, shuffled)
    assert _rows(a) == _rows(b)


def test_months_add_up_to_quarters_and_years(spark, small_tables):
    keys = ["metric", "customer", "product", "year"]
    months = totals_of(spark, small_tables, Grain.MONTH)
    quarters = totals_of(spark, small_tables, Grain.QUARTER)
    years = totals_of(spark, small_tables, Grain.YEAR)
    m_to_q = (months.withColumn("quarter", ((F.col("month") - 1) / 3 + 1).cast("int"))
              .groupBy(*keys, "quarter").agg(F.sum("value").alias("value")))
    assert _rows(m_to_q) == _rows(quarters.select(*keys, "quarter", "value"))
    q_to_y = quarters.groupBy(*keys).agg(F.sum("value").alias("value"))
    assert _rows(q_to_y) == _rows(years.select(*keys, "value"))


def test_bridge_reconciles_every_year(spark, small_tables):
    rows = calendar_jobs.arr_bridge(spark, small_tables).collect()
    years = sorted({r["year"] for r in rows})
    ends = {}
    for y in years:
        steps = sorted((r for r in rows if r["year"] == y), key=lambda r: r["step_no"])
        assert len(steps) == 12
        opening, closing = steps[0]["amount"], steps[-1]["amount"]
        assert opening + sum(s["amount"] for s in steps[1:-1]) == closing
        ends[y] = (opening, closing)
    for a, b in zip(years, years[1:]):
        assert ends[a][1] == ends[b][0]


def test_effects_add_up(spark, small_tables):
    df = effects_jobs.price_volume_mix(spark, small_tables)
    six = sum(F.col(c) for c in ["price", "volume", "mix", "new", "lost", "other"])
    assert df.filter(six != F.col("rev1") - F.col("rev0")).count() == 0


def test_flagship_plan_shape(spark, small_tables):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        status_jobs.tagged_rows(spark, small_tables).explain()
    plan = out.getvalue()
    assert plan.count("FileScan parquet") == 1
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan
    # One shuffle of ledger-sized data (the partial totals) and one by customer.
    assert plan.count("Exchange") == 2
