"""Column functions: date text, exact money and the label rule tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from arrflow.functions.dates import date_problem, parse_day_first
from arrflow.functions.labels import (final_label, observed_movement,
                                      calendar_product_movement)
from arrflow.functions.money import exact_money, round_ratio_to_cents


def test_day_first_dates(spark):
    cases = [("1/2/2020", dt.date(2020, 2, 1)), ("01/02/2020", dt.date(2020, 2, 1)),
             ("31/01/2020", dt.date(2020, 1, 31)), ("29/02/2020", dt.date(2020, 2, 29)),
             ("29/02/2021", None), ("32/01/2020", None), ("2020-01-31", None),
             ("", None), (None, None), ("001/02/2020", None), (" 1/2/2020", None),
             ("1/2/20201", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [want for _, want in cases]
    problems = [r[0] for r in df.select(date_problem("t")).collect()]
    assert problems[:5] == [None] * 4 + ["bad_date"]
    assert problems[7:9] == ["missing_date", "missing_date"]


def test_exact_money_rounds_half_away_from_zero(spark):
    values = [1.005, -1.005, 2.675, -2.4449, 0.004, 10000000.125, 1e-05,
              float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(exact_money("v")).collect()]
    want = [None if v is None or v != v or v == float("inf")
            else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for v in values]
    assert got == want


def test_ratio_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        a = Decimal(rng.randint(-10 ** 8, 10 ** 8)) / 100
        n = Decimal(rng.randint(0, 10 ** 6)) / 100
        d = Decimal(rng.randint(1, 10 ** 6)) / 100
        rows.append((a, n, d))
    rows.append((Decimal("0.05"), Decimal("1"), Decimal("2")))
    rows.append((Decimal("-0.05"), Decimal("1"), Decimal("2")))
    df = spark.createDataFrame(rows, "a decimal(18,2), n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(round_ratio_to_cents(
        F.col("a"), F.col("n"), F.col("d"))).collect()]
    for (a, n, d), g in zip(rows, got):
        exact = (a * n) / d
        sign = -1 if exact < 0 else 1
        want = sign * (abs(a * n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert g == want, (a, n, d, g, want)


def _observed(v, p):
    """The observed-mode rules in order; a comparison with None is false."""
    if p is not None and v >= 0 and p >= 0 and v == p:
        return "Recurring"
    if p is not None and v > p:
        return "Upsell"
    if p is not None and v < p:
        return "Downsell"
    if p is not None and v == 0 and p > 0:
        return "Lost"
    if v > 0 and p is None:
        return "New"
    if v < 0 or (p is not None and p < 0):
        return "Credit Notes"
    return "N/A"


def test_observed_rule_table(spark):
    values = [-5, -2, 0, 5, 10]
    pairs = list(itertools.product(values, values + [None]))
    df = spark.createDataFrame(
        [(Decimal(v), None if p is None else Decimal(p)) for v, p in pairs],
        "v decimal(38,2), p decimal(38,2)")
    got = [r[0] for r in df.select(observed_movement(F.col("v"), F.col("p"))).collect()]
    assert got == [_observed(v, p) for v, p in pairs]
    assert "Lost" not in got


LABELS = ["New", "Reactivated", "Deactivated", "Lost", "xSell", "xLoss",
          "Upsell", "Downsell", "Recurring", "Credit Notes", "N/A", "UPSELL", None]


def _final(c, k, credit_note_customers):
    c = c.lower() if c else None
    k = k.lower() if k else None
    existing = c in ("recurring", "upsell", "downsell")
    if k == "credit notes":
        return "Credit Notes"
    for name in ("new", "reactivated", "deactivated", "lost"):
        if c == name:
            return {"new": "New", "reactivated": "Reactivated",
                    "deactivated": "Deactivated", "lost": "Lost"}[name]
    if existing and k == "new":
        return "xSell"
    if existing and k == "lost":
        return "xLoss"
    if k in ("upsell", "downsell", "recurring"):
        return k.capitalize()
    if credit_note_customers and c == "credit notes" and k == "new":
        return "xSell"
    if credit_note_customers and c == "credit notes" and k == "lost":
        return "xLoss"
    return "N/A"


def test_final_label_every_pair(spark):
    pairs = list(itertools.product(LABELS, LABELS))
    df = spark.createDataFrame(pairs, "c string, k string")
    for extra in (False, True):
        got = [r[0] for r in df.select(final_label(
            F.col("c"), F.col("k"), credit_note_customers=extra)).collect()]
        assert got == [_final(c, k, extra) for c, k in pairs]


def test_calendar_product_labels(spark):
    rows = [("A", 5, 0, "New"), ("A", 0, 5, "Lost"), ("A", 0, 0, "N/A"),
            ("A", 5, 5, "Recurring"), ("A", 7, 5, "Upsell"), ("A", 3, 5, "Downsell"),
            ("A", -1, 5, "Credit Notes"), ("credit NOTES", 5, 5, "Credit Notes")]
    df = spark.createDataFrame([(p, Decimal(v), Decimal(q)) for p, v, q, _ in rows],
                               "product string, v decimal(38,2), p decimal(38,2)")
    got = [r[0] for r in df.select(calendar_product_movement(
        F.col("v"), F.col("p"), F.col("product"))).collect()]
    assert got == [want for *_, want in rows]
