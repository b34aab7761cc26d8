"""Reading uploads: CSV files as spreadsheets export them, the schema check
and the shipped month-end calendar."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arrflow.operators.cleaning import quarantine
from arrflow.plans import ledger_jobs
from arrflow.plans.status_jobs import tagged_rows
from arrflow.sources.ledger import (LEDGER_SCHEMA, LedgerSchemaError,
                                    check_ledger_schema, read_ledger_csv,
                                    validate_ledger)
from tests.small_ledger import ledger_rows


def test_csv_with_mark_crlf_and_trailing_fields(spark, scratch):
    # Invented upload: a byte-order mark, CRLF ends, empty unnamed trailing
    # fields, a quoted comma, a doubled quote, NA as text and empty fields.
    lines = ["\ufeffcustomer,revenue_type,product,date,metric,value,,,",
             '7,Recurring,"Suite, Pro",31/01/2020,Revenue,10.5,,,',
             '7, Recurring,"The ""Core""",29/02/2021,Volume,NaN,,,',
             "8,,NA,,Revenue,,,,",
             ",Usage,データ,31/12/2020,revenue ,-0.01,,,"]
    os.makedirs(os.path.join(scratch, "csv"))
    with open(os.path.join(scratch, "csv", "upload.csv"), "w", encoding="utf-8",
              newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    df = read_ledger_csv(spark, os.path.join(scratch, "csv"))
    assert df.columns == ["customer", "revenue_type", "product", "date",
                          "metric", "value"]
    assert [tuple(r) for r in df.collect()] == [
        (7, "Recurring", "Suite, Pro", "31/01/2020", "Revenue", 10.5),
        (7, " Recurring", 'The "Core"', "29/02/2021", "Volume", None),
        (8, None, "NA", None, "Revenue", None),
        (None, "Usage", "データ", "31/12/2020", "revenue ", -0.01)]


def test_schema_check_names_bad_columns(spark):
    bad = spark.createDataFrame([(1, "x")], "customer string, product string")
    with pytest.raises(LedgerSchemaError, match="customer"):
        validate_ledger(bad)
    report = {r["column_name"]: r["ok"] for r in
              check_ledger_schema(spark, bad).collect()}
    assert report["customer"] is False and report["product"] is True
    assert report["date"] is False


def test_calendar_scan_drops_blank_rows(spark, small_tables):
    df = ledger_jobs.calendar_scan(spark, small_tables)
    rows = df.collect()
    assert len(rows) == 192
    assert all(r["date"] is not None for r in rows)


def test_uploads_become_labels_with_line_breaks_in_text(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    names = ["Suite\nPro", "Suite\r\nPro"]
    for year, amount in ((2020, 100), (2021, 150)):
        lines = ["customer,revenue_type,product,date,metric,value"]
        lines += [f'7,Recurring,"{name}",31/01/{year},Revenue,{amount}' for name in names]
        with open(os.path.join(folder, f"{year}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    ledger = read_ledger_csv(spark, folder, multi_line=True)
    got = {(r["product"], r["year"]): r["custprod_status_annual"]
           for r in tagged_rows(spark, "", ledger).where("metric = 'ARR'").collect()}
    assert got == {(name, year): label for name in names
                   for year, label in ((2020, "New"), (2021, "Upsell"))}


def test_real_dates_give_the_results_of_text_dates(spark):
    text = spark.createDataFrame(ledger_rows(), LEDGER_SCHEMA)
    real = text.withColumn("date", F.when(F.col("date").rlike("^[0-9]+/[0-9]+/[0-9]{4}$"),
                                          F.try_to_date("date", "d/M/yyyy")))
    rows = [sorted(map(tuple, tagged_rows(spark, "", df).collect())) for df in (text, real)]
    assert rows[0] == rows[1] and rows[0]
    rejected = [df.where(F.col("date").isNotNull()) for df in (text.where(F.try_to_date("date", "d/M/yyyy").isNotNull()), real)]
    counts = [quarantine(df).groupBy("reason").count().collect() for df in rejected]
    assert sorted(counts[0]) == sorted(counts[1])
