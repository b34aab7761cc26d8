"""What the plans of jobs promise: how often the ledger is read and shuffled."""

from __future__ import annotations

import contextlib
import io

import pytest

from arrflow.functions.periods import Grain
from arrflow.operators import status
from arrflow.plans import calendar_jobs, effects_jobs, history_jobs, status_jobs, totals_jobs
from tests.small_ledger import ledger_rows, write_tables


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # The latest month has volume only: it counts as a period for every job.
    late = (1, "Recurring", "A", "31/05/2023", "Volume", 1.0, "f9.csv", ledger_rows()[0][7])
    return write_tables(spark, str(tmp_path_factory.mktemp("plans")), [*ledger_rows(), late])


@pytest.mark.parametrize("grain", list(Grain))
def test_stored_totals_need_no_other_shuffle(spark, tables, grain):
    labels = plan_of(calendar_jobs.calendar_rows(spark, tables, grain))
    effects = plan_of(effects_jobs.effect_rows(spark, tables, grain))
    for plan in (labels, effects):
        assert "Window" in plan and "Bucketed: true" in plan and "Exchange" not in plan
    bridge = plan_of(calendar_jobs.monthly_arr_bridge(spark, tables))
    assert bridge.count("Exchange") == 1 and "keys=[year" in bridge


def test_latest_period_counts_every_metric(spark, tables):
    basis = calendar_jobs.CalendarBasis(spark, tables, Grain.MONTH)
    assert basis.as_of == 2023 * 12 + 4
    assert {r.metric for r in basis.totals.collect()} == {"ARR"}
    lost = calendar_jobs.calendar_rows(spark, tables, Grain.MONTH).where("status = 'Lost'").collect()
    assert (2, 2023, 1) in {(r.customer, r.year, r.month) for r in lost}


@pytest.mark.parametrize("job", [
    status_jobs.attach_customer_status, status_jobs.attach_product_status,
    status_jobs.final_status_rules, status_jobs.late_data_restatements], ids=lambda j: j.__name__)
def test_labels_read_the_ledger_once(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_both_label_modes_share_their_totals(spark, tables):
    plan = plan_of(calendar_jobs.label_mode_differences(spark, tables))
    assert plan.count("FileScan") == plan.count("Bucketed: true") == 2 and "ledger.parquet" not in plan


def test_three_grains_share_one_scan(spark, tables):
    plan = plan_of(effects_jobs.unit_price_effects_base(spark, tables))
    assert plan.count("FileScan") == 1 and "Bucketed: true" in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", [
    status_jobs.quarterly_revenue_status, status_jobs.monthly_revenue_status], ids=lambda j: j.__name__)
def test_labels_sort_once_for_each_key_in_tasks_of_their_own(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert plan.count("Sort [") == 2 and plan.count("REPARTITION_BY_NUM") == 1


def test_both_states_of_the_totals_share_their_sorts(spark, tables):
    plan = plan_of(status_jobs.late_data_restatements(spark, tables))
    assert plan.count("Sort [") == 2 and plan.count("REPARTITION_BY_NUM") == 1


def test_billing_gaps_are_found_in_tasks_of_their_own(spark, tables):
    assert plan_of(history_jobs.billing_gaps(spark, tables)).count("REPARTITION_BY_NUM") == 1


@pytest.mark.parametrize("job", [
    status_jobs.late_data_restatements, status_jobs.monthly_revenue_status], ids=lambda j: j.__name__)
def test_larger_ledgers_are_labelled_in_more_tasks(spark, tables, job, monkeypatch):
    monkeypatch.setattr(status, "TASK_LINES", 1)
    lines = spark.read.parquet(f"{tables}/ledger.parquet").count()
    assert lines > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {lines}), REPARTITION_BY_NUM" in plan_of(job(spark, tables))


def test_uploads_are_counted_on_the_way(spark, tables, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(status, "by_customer", lambda totals, lines=0: seen.append(lines) or totals.repartition(2, "customer"))
    ledger = spark.read.parquet(f"{tables}/ledger.parquet")
    status_jobs.tag_ledger(spark, ledger, f"{scratch}/tagged")
    status_jobs.tag_ledger(spark, ledger.limit(0), f"{scratch}/empty")
    assert seen == [ledger.count(), 0]


def test_date_text_is_parsed_once_for_the_review_years(spark, tables):
    plan = plan_of(totals_jobs.annual_totals(spark, tables))
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert len(filters) == 1 and filters[0].count("gettimestamp(") == 1
