"""One customer holding most of the ledger: totals stay exact against a
brute-force sum, labels do not depend on how the lines are partitioned, and
the totals are combined map-side before the shuffle."""

from __future__ import annotations

import contextlib
import io
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrflow.plans import status_jobs
from arrflow.plans.common import totals_of
from arrflow.sources.ledger import read_ledger_table
from tests.small_ledger import LOADED, month_end, write_tables

HOT = 7
LINES_PER_MONTH = 150


def _rows() -> list[tuple]:
    # Made-up ledger: customer 7 bills many small lines every month, forty
    # other customers a line or two a year, plus a few odd rows.
    rows = []
    i = 0
    for year in (2020, 2021, 2022):
        for m in range(1, 13):
            for product in ("A", "B"):
                for _ in range(LINES_PER_MONTH):
                    i += 1
                    value = 1 + (i * 37 % 1000) / 100
                    rows.append((HOT, "Recurring", product, month_end(year, m),
                                 "Revenue", value, f"hot-{year}.csv", LOADED))
    for c in range(1, 41):
        for year in (2020, 2021):
            if (c + year) % 3:
                rows.append((c, "Recurring", "A", month_end(year, 6), "Revenue",
                             10.0 * c + 0.25, "small.csv", LOADED))
        rows.append((c, "One-off", "B", month_end(2021, 3), "Revenue", 3.5,
                     "small.csv", LOADED))
    rows.append((None, "Recurring", "A", "31/01/2020", "Revenue", 99.0, "odd.csv",
                 LOADED))
    rows.append((HOT, "Recurring", "A", "31/02/2020", "Revenue", 99.0, "odd.csv",
                 LOADED))
    return rows


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hot")), _rows())


def _brute_force(rows):
    revenue, recurring = defaultdict(Decimal), defaultdict(Decimal)
    for customer, rtype, product, date, metric, value, _, _ in rows:
        if customer is None or date.startswith("31/02"):
            continue
        key = (customer, product, int(date[-4:]))
        cents = Decimal(str(value)).quantize(Decimal("0.01"))
        revenue[key] += cents
        if rtype == "Recurring":
            recurring[key] += cents
    return revenue, {k: 12 * v for k, v in recurring.items()}


def test_hot_customer_totals_are_exact(spark, hot_tables):
    rows = _rows()
    assert sum(r[0] == HOT for r in rows) * 3 > len(rows)
    revenue, arr = _brute_force(rows)
    got = {(r["metric"], r["customer"], r["product"], r["year"]): r["value"]
           for r in totals_of(spark, hot_tables).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == "Revenue"} == revenue
    assert {k[1:]: v for k, v in got.items()
            if k[0] == "ARR" and v != 0} == {k: v for k, v in arr.items() if v}


def test_hot_customer_labels_ignore_partitioning(spark, hot_tables):
    ledger = read_ledger_table(spark, hot_tables)
    one = status_jobs.tagged_rows(spark, hot_tables, ledger.coalesce(1))
    many = status_jobs.tagged_rows(spark, hot_tables,
                                   ledger.repartition(16).orderBy(F.rand(5)))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    hot = many.filter(F.col("customer") == HOT).count()
    assert hot == 3 * 2 * 2


def test_totals_combine_before_the_shuffle(spark, hot_tables):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        totals_of(spark, hot_tables).explain()
    text = plan.getvalue()
    first_exchange = text.rfind("Exchange")
    assert first_exchange > 0
    assert "partial_sum" in text[first_exchange:]
