"""Reviews of uploads and prices, and the dashboard refresh, over the small
invented ledger: answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arrflow.plans import calendar_jobs, dashboard_jobs, review_jobs, status_jobs
from tests.small_ledger import ledger_rows, write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("small")))


def test_a_line_loaded_twice_changes_its_year_only(spark, tables):
    got = {(r["metric"], r["year"]): (r["value_all"], r["value_once"])
           for r in status_jobs.duplicate_line_effects(spark, tables).collect()}
    assert got == {("Revenue", 2020): (Decimal("1312.00"), Decimal("1212.00")),
                   ("ARR", 2020): (Decimal("15600.00"), Decimal("14400.00"))}


def test_a_ledger_without_copies_has_no_effects(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), list(dict.fromkeys(ledger_rows())))
    assert status_jobs.duplicate_line_effects(spark, tables).isEmpty()


def test_families_count_as_a_whole(spark, tables):
    got = {(r["customer"], r["family"], r["year"]): (r["value"], r["family_status"], r["status"])
           for r in calendar_jobs.customer_family_status(spark, tables).collect()}
    # The credit notes of 2021 lower the family that they belong to.
    assert got[1, "Finance", 2021] == (Decimal("20160.00"), "Upsell", "Upsell")
    assert got[1, "Analytics", 2021] == (Decimal("7200.00"), "New", "xSell")
    assert got[1, "Analytics", 2022] == (Decimal("0.00"), "Lost", "Lost")


def test_completeness_by_month_of_loading(spark, tmp_path):
    def line(value, loaded):
        return 1, "Recurring", "A", "31/01/2020", "Revenue", value, "f.csv", loaded

    rows = [line(60.0, dt.datetime(2020, 3, 2)), line(40.0, dt.datetime(2020, 5, 1)),
            (1, "Recurring", "A", "29/02/2020", "Revenue", 0.0, "f.csv", dt.datetime(2019, 12, 1))]
    got = [tuple(r) for r in review_jobs.revenue_completeness(spark, write_tables(spark, str(tmp_path), rows))
           .orderBy("year", "month", "delay_months").collect()]
    amounts = [(0, 0, 0.0), (0, 0, 0.0), (1, 60, 0.6), (1, 60, 0.6), (2, 100, 1.0)]
    assert got[:5] == [(2020, 1, d, n, Decimal(a), n / 2, share) for d, (n, a, share) in enumerate(amounts)]
    # A month loaded in advance is complete from the start; shares of nothing are NULL.
    assert got[5:] == [(2020, 2, d, 1, Decimal(0), 1.0, None) for d in range(4)]


def test_spellings_that_no_rule_recognises(spark, tmp_path):
    def line(kind, product, metric, value):
        return 1, kind, product, "31/01/2020", metric, value, "f.csv", dt.datetime(2020, 2, 1)

    tables = write_tables(spark, str(tmp_path), [
        line("RECURRING", "A", "Revenue", 1.0), line("Recurring ", "A", "Revenue", 2.0),
        line("Recurring", "a ", "revenue", 4.0), line("Recurring", "C", "VOLUME", 8.0),
        line(None, "A", "Revenue", None)])
    got = {tuple(r) for r in review_jobs.near_miss_spellings(spark, tables).collect()}
    assert got == {("revenue_type", "Recurring ", "Recurring", 1, Decimal(2)), ("product", "a ", "A", 1, Decimal(4)),
                   ("metric", "revenue", "Revenue", 1, Decimal(4)), ("metric", "VOLUME", "Volume", 1, Decimal(0))}


def test_realised_prices(spark, tables):
    got = {(r["customer"], r["product"], r["year"]): r for r in review_jobs.price_realisation(spark, tables).collect()}
    a = got[1, "A", 2020]
    assert (a["net_revenue"], a["list_revenue"], a["realised_share"]) == (Decimal("1312.00"), 1200.0, 1312 / 1200)
    assert got[1, "B", 2021]["realised_share"] is None          # no volume
    assert got[1, "Credit Notes", 2021]["list_price"] is None


def test_refresh_reports_tables_that_agree(spark, tables):
    report = dashboard_jobs.dashboard_refresh(spark, tables)
    got = {(r["table_name"], r["year"]): r["amount"] for r in report.collect()}
    assert {name for name, _ in got} == {name for group in dashboard_jobs.AGREEING for name in group}
    assert got["price_volume_mix", 2021] == got["revenue_status", 2021] == Decimal("2280.00")
    assert got["arr_bridge", 2022] == Decimal("28800.00")
    assert dashboard_jobs.disagreements(report).isEmpty()
    wrong = spark.createDataFrame([("arr_bridge", 2022, 1, Decimal(1))], report.schema)
    assert [r["tables"] for r in dashboard_jobs.disagreements(report.union(wrong)).collect()] == [
        ["arr_bridge", "revenue_status_calendar"]]


def test_reviews_of_an_empty_ledger(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), [])
    for job in (status_jobs.duplicate_line_effects, calendar_jobs.customer_family_status, dashboard_jobs.dashboard_refresh,
                review_jobs.revenue_completeness, review_jobs.near_miss_spellings, review_jobs.price_realisation):
        assert job(spark, tables).isEmpty(), job.__name__
