"""Jobs over a few invented lines each, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arrflow.plans import (calendar_jobs, effects_jobs, history_jobs,
                           ledger_jobs, status_jobs, totals_jobs)
from tests.small_ledger import LOADED, month_end, write_tables


@pytest.fixture()
def job_over(spark, tmp_path):
    """Run a job over ledger lines of customer, product, year, month, value and
    optionally revenue type, metric, source file and time of loading."""
    def run(job, *lines, columns=None):
        rows = []
        for customer, product, year, month, value, *more in lines:
            kind, metric, file, loaded = [*more, *("Recurring", "Revenue", "f.csv", LOADED)[len(more):]]
            rows.append((customer, kind, product, month_end(year, month) if month else year, metric, value, file, loaded))
        found = job(spark, write_tables(spark, str(tmp_path), rows))
        return sorted((tuple(r) for r in found.select(*(columns or found.columns)).collect()), key=str)
    return run


def test_billing_gaps(job_over):
    lines = [(1, "A", 2020, 10, 5.0), (1, "A", 2021, 2, 7.0), (1, "A", 2021, 3, 0.0), (1, "A", 2021, 5, 1.0),
             (1, "a", 2020, 12, 9.0), (1, "A", 2020, 12, 3.0, "One-off"),
             (1, "Credit notes", 2020, 1, -1.0), (1, "Credit notes", 2020, 4, -1.0),
             (2, "A", 2020, 1, 2.0), (2, "A", 2020, 1, 2.0), (2, "A", 2020, 2, 2.0)]
    assert job_over(history_jobs.billing_gaps, *lines) == [
        (1, "A", dt.date(2020, 11, 30), dt.date(2021, 1, 31), 3, Decimal(60), Decimal(84)),
        (1, "A", dt.date(2021, 4, 30), dt.date(2021, 4, 30), 1, Decimal(0), Decimal(12))]


def test_arr_cohorts(job_over):
    lines = [(1, "A", 2020, 11, 10.0), (1, "B", 2020, 11, 2.0), (1, "A", 2021, 1, 3.0),
             (2, "A", 2020, 10, 0.0), (2, "A", 2020, 11, 4.0), (2, "A", 2020, 12, -1.0),
             (3, "A", 2020, 11, -5.0), (4, "A", 2021, 2, 1.0, "Usage")]
    start = (2020, 11)
    assert job_over(history_jobs.arr_cohorts, *lines) == [
        (*start, 2020, 11, 2, 2, Decimal(192), Decimal(192), 1.0),
        (*start, 2020, 12, 2, 0, Decimal(192), Decimal(-12), -0.0625),
        (*start, 2021, 1, 2, 1, Decimal(192), Decimal(36), 0.1875),
        (*start, 2021, 2, 2, 0, Decimal(192), Decimal(0), 0.0)]


def test_upload_control_totals(job_over):
    lines = [(1, "A", 2020, 1, 1.005, "One-off"), (1, "A", 2020, 1, None), (1, "A", 2020, 1, 3.0, "Recurring", "Volume"),
             (None, "A", 2020, 1, 1.0), (1, "A", "31/02/2020", 0, 1e20), (1, None, 2016, 1, 1.0),
             (1, "A", 2017, 12, 1e20), (1, "A", 2024, 1, 1.0), (1, "A", 2023, 12, 1e20),
             (1, "A", None, 0, 1.0, "Recurring", "Revenue", "F.csv")]
    assert job_over(ledger_jobs.upload_control_totals, *lines) == [
        ("F.csv", 1, 1, 0, 0, 0, Decimal(0)), ("f.csv", 9, 3, 2, 1, 3, Decimal("1.01"))]


def test_three_grains(job_over):
    lines = [(1, "A", 2020, 12, 10.0), (1, "A", 2020, 12, 2.0, "Recurring", "Volume"), (1, "A", 2021, 1, 12.0),
             (2, "B", 2021, 2, 1.0, "Recurring", "Other")]
    month, none = 2020 * 12 + 11, Decimal(0)
    ten, two, twelve = Decimal(10), Decimal(2), Decimal(12)
    assert job_over(effects_jobs.unit_price_effects_base, *lines) == [
        ("MONTHLY", 1, "A", month, none, none, ten, two), ("MONTHLY", 1, "A", month + 1, ten, two, twelve, none),
        ("MONTHLY", 1, "A", month + 2, twelve, none, none, none),
        ("QUARTERLY", 1, "A", 8083, none, none, ten, two), ("QUARTERLY", 1, "A", 8084, ten, two, twelve, none),
        ("YEARLY", 1, "A", 2020, none, none, ten, two), ("YEARLY", 1, "A", 2021, ten, two, twelve, none)]


def test_late_data_restatements(job_over):
    late = dt.datetime(2024, 1, 1)
    lines = [(1, "A", 2020, 1, 5.0), (1, "A", 2021, 1, 5.0), (1, "A", 2020, 2, 1.0, "Recurring", "Revenue", "g", late),
             (2, "A", 2020, 1, 5.0), (2, "A", 2020, 2, 0.0, "Recurring", "Revenue", "g", late),
             (3, "B", 2022, 1, 2.0, "One-off", "Revenue", "g", late)]
    assert job_over(status_jobs.late_data_restatements, *lines) == [
        ("ARR", 1, "A", 2020, Decimal(60), Decimal(72), "New", "New", "New", "New"),
        ("ARR", 1, "A", 2021, Decimal(60), Decimal(60), "Recurring", "Downsell", "Recurring", "Downsell"),
        ("Revenue", 1, "A", 2020, Decimal(5), Decimal(6), "New", "New", "New", "New"),
        ("Revenue", 1, "A", 2021, Decimal(5), Decimal(5), "Recurring", "Downsell", "Recurring", "Downsell"),
        ("Revenue", 3, "B", 2022, None, Decimal(2), None, None, None, "N/A")]


def test_label_mode_differences(job_over):
    lines = [(1, "A", 2020, 1, 5.0), (1, "A", 2022, 1, 5.0), (2, "A", 2022, 1, 1.0)]
    assert job_over(calendar_jobs.label_mode_differences, *lines) == [
        (1, "A", 2021, None, "Deactivated"), (1, "A", 2022, "Recurring", "Reactivated")]


def test_duplicate_ledger_lines(job_over):
    lines = [(1, "A", 2020, 1, None)] * 3 + [(1, "A", 2020, 1, float("nan"))] * 2 + [(1, "A", 2020, 2, 1.0)]
    got = job_over(ledger_jobs.duplicate_ledger_lines, *lines, columns=["customer", "date", "copies"])
    assert got == [(1, "31/01/2020", 2), (1, "31/01/2020", 3)]


def test_closing_arr(job_over):
    lines = [(1, "A", 2020, 11, 5.0), (1, "A", 2020, 12, 6.0), (2, "A", 2020, 11, 5.0)]
    got = job_over(totals_jobs.closing_arr, *lines, columns=["metric", "customer", "value"])
    assert got == [("ARR", 1, Decimal(72)), ("ARR", 2, Decimal(0)),
                   ("Revenue", 1, Decimal(11)), ("Revenue", 2, Decimal(5))]


def test_effects_by_unit(spark, job_over):
    # A and B count seats; C is in no catalog, so it is compared with itself only.
    lines = []
    for product, before, after in (("A", 10.0, 10.0), ("B", 10.0, 30.0), ("C", 10.0, 50.0)):
        for year, units in ((2020, before), (2021, after)):
            lines += [(1, product, year, 1, units * 2), (1, product, year, 1, units, "Recurring", "Volume")]
    got = job_over(effects_jobs.price_volume_mix_by_unit, *lines, columns=["year", "product", "price", "volume", "mix"])
    assert got[3:] == [(2021, "A", Decimal(0), Decimal(20), Decimal(-20)),
                       (2021, "B", Decimal(0), Decimal(20), Decimal(20)),
                       (2021, "C", Decimal(0), Decimal(80), Decimal(0))]
