"""A small invented ledger with known answers, written as a folder of tables.

Customer 1 grows product A from 2020 to 2021, adds product B in 2021 and
gets a recurring credit note in 2021; then stops. Customer 2 bills A in
2020, pauses in 2021 and returns in 2022 at the same amount. Odd rows that
must never count: a NULL customer, an impossible date, an ISO date, a 2017
date, a spaced revenue type (not recurring) and a one-off sale. One line is
repeated exactly and counts twice.
"""

from __future__ import annotations

import calendar
import datetime as dt
import os

from pyspark.sql import SparkSession

from arrflow.sources.ledger import LEDGER_SCHEMA

LOADED = dt.datetime(2023, 1, 5, 9, 0)


def month_end(year: int, month: int) -> str:
    return f"{calendar.monthrange(year, month)[1]:02d}/{month:02d}/{year}"


def ledger_rows() -> list[tuple]:
    rows = []

    def line(customer, rtype, product, date, metric, value, src="f1.csv",
             loaded=LOADED):
        rows.append((customer, rtype, product, date, metric, value, src, loaded))

    for m in range(1, 13):
        line(1, "Recurring", "A", month_end(2020, m), "Revenue", 100.0)
        line(1, "Recurring", "A", month_end(2020, m), "Volume", 10.0)
        line(1, "RECURRING", "A", month_end(2021, m), "Revenue", 150.0, "f2.csv")
        line(1, "Recurring", "A", month_end(2021, m), "Volume", 12.0, "f2.csv")
        line(1, "recurring", "B", month_end(2021, m), "Revenue", 50.0, "f2.csv")
        line(1, "Recurring", "Credit Notes", month_end(2021, m), "Revenue", -10.0,
             "f2.csv")
        line(2, "Recurring", "A", month_end(2020, m), "Revenue", 200.0)
        line(2, "Recurring", "A", month_end(2022, m), "Revenue", 200.0, "f3.csv")
    line(None, "Recurring", "A", "31/01/2020", "Revenue", 999.0)
    line(1, "Recurring", "A", "32/01/2020", "Revenue", 999.0)
    line(1, "Recurring", "A", "2020-01-31", "Revenue", 999.0)
    line(1, "Recurring", "A", "31/12/2017", "Revenue", 999.0)
    line(1, " Recurring", "A", "31/03/2020", "Revenue", 5.0)
    line(1, "One-off", "A", "30/06/2020", "Revenue", 7.0)
    line(1, "Recurring", "A", "31/12/2020", "Revenue", 100.0)
    return rows


def write_tables(spark: SparkSession, folder: str,
                 rows: list[tuple] | None = None) -> str:
    df = spark.createDataFrame(rows if rows is not None else ledger_rows(),
                               LEDGER_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, "ledger.parquet"))
    catalog = spark.createDataFrame(
        [("A", "Finance", "seat", 10.0, dt.date(2015, 1, 1)),
         ("B", "Analytics", "seat", 5.0, dt.date(2016, 1, 1)),
         ("Credit Notes", "Finance", None, None, dt.date(2015, 1, 1))],
        "product string, family string, volume_unit string, list_price double, "
        "launched_on date")
    catalog.coalesce(1).write.parquet(os.path.join(folder, "product_catalog.parquet"))
    return folder
