"""Every stage over the small invented ledger, against answers worked out
by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from arrflow.plans import (calendar_jobs, effects_jobs, ledger_jobs,
                           status_jobs, totals_jobs)
from tests.small_ledger import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("small")))


def _by_key(df, keys, cols):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in cols)
            for r in df.collect()}


def test_annual_totals(spark, tables):
    got = _by_key(totals_jobs.annual_totals(spark, tables),
                  ["metric", "customer", "product", "year"], ["value"])
    assert got[("Revenue", 1, "A", 2020)] == (Decimal("1312.00"),)
    assert got[("ARR", 1, "A", 2020)] == (Decimal("15600.00"),)
    assert got[("Volume", 1, "A", 2020)] == (Decimal("120.00"),)
    assert got[("ARR", 1, "A", 2021)] == (Decimal("21600.00"),)
    assert got[("ARR", 1, "B", 2021)] == (Decimal("7200.00"),)
    assert got[("ARR", 1, "Credit Notes", 2021)] == (Decimal("-1440.00"),)
    assert got[("ARR", 2, "A", 2022)] == (Decimal("28800.00"),)
    assert not any(k[1] is None or k[3] == 2017 for k in got)


def test_quarantine_reasons(spark, tables):
    reasons = sorted(r["reason"] for r in
                     ledger_jobs.ledger_quarantine(spark, tables).collect())
    assert reasons == ["bad_date", "bad_date", "missing_key"]


def test_observed_labels(spark, tables):
    got = _by_key(status_jobs.revenue_status(spark, tables),
                  ["metric", "customer", "product", "year"],
                  ["cust_status_annual", "custprod_status_annual"])
    assert got[("ARR", 1, "A", 2020)] == ("New", "New")
    assert got[("Revenue", 1, "A", 2021)] == ("Upsell", "Upsell")
    assert got[("ARR", 1, "B", 2021)] == ("Upsell", "xSell")
    assert got[("ARR", 1, "Credit Notes", 2021)] == ("Upsell", "Credit Notes")
    assert got[("ARR", 2, "A", 2022)] == ("Recurring", "Recurring")
    assert got[("Volume", 1, "A", 2020)] == ("New", "New")


def test_calendar_labels(spark, tables):
    got = _by_key(calendar_jobs.revenue_status_calendar(spark, tables),
                  ["customer", "product", "year"],
                  ["prior_value", "value", "customer_status", "status"])
    assert got[(1, "A", 2022)] == (Decimal("21600.00"), Decimal("0.00"), "Lost", "Lost")
    assert got[(2, "A", 2021)][2:] == ("Deactivated", "Deactivated")
    assert got[(2, "A", 2022)][2:] == ("Reactivated", "Reactivated")
    assert got[(1, "B", 2021)][3] == "xSell"
    assert got[(1, "Credit Notes", 2022)][3] == "Credit Notes"


def test_bridge_reconciles(spark, tables):
    rows = calendar_jobs.arr_bridge(spark, tables).collect()
    years = sorted({r["year"] for r in rows})
    closing = {}
    for y in years:
        steps = sorted((r for r in rows if r["year"] == y), key=lambda r: r["step_no"])
        assert [s["step"] for s in steps][0] == "Opening"
        assert steps[-1]["step"] == "Closing"
        assert steps[0]["amount"] + sum(s["amount"] for s in steps[1:-1]) == steps[-1]["amount"]
        closing[y] = (steps[0]["amount"], steps[-1]["amount"])
    for a, b in zip(years, years[1:]):
        assert closing[a][1] == closing[b][0]


def test_price_volume_mix(spark, tables):
    got = {(r["customer"], r["product"], r["year"]): r
           for r in effects_jobs.price_volume_mix(spark, tables).collect()}
    a = got[(1, "A", 2021)]
    # 1312 at 120 units (the spaced and one-off lines are revenue too) to 1800
    # at 144 units; A is the customer's only comparable product.
    assert (a["rev0"], a["qty0"], a["rev1"], a["qty1"]) == (
        Decimal("1312.00"), Decimal("120.00"), Decimal("1800.00"), Decimal("144.00"))
    assert a["volume"] == Decimal("262.40")
    assert a["mix"] == Decimal("0.00")
    assert a["price"] == Decimal("225.60")
    b = got[(1, "B", 2021)]
    assert b["new"] == Decimal("600.00")
    for r in got.values():
        six = r["price"] + r["volume"] + r["mix"] + r["new"] + r["lost"] + r["other"]
        assert six == r["rev1"] - r["rev0"]


def test_arr_retention(spark, tables):
    got = {r["year"]: r for r in calendar_jobs.arr_retention(spark, tables).collect()}
    assert sorted(got) == [2021, 2022]
    y = got[2021]
    assert (y["customers_opening"], y["customers_kept"]) == (2, 1)
    assert (y["opening_arr"], y["retained_arr"], y["kept_arr"]) == (
        Decimal("44400.00"), Decimal("27360.00"), Decimal("15600.00"))
    assert y["net_retention"] == round(27360 / 44400, 6)
    assert got[2022]["retained_arr"] == Decimal("0.00")
    assert got[2022]["gross_retention"] == 0.0
