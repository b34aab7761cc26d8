"""Cleaning the raw ledger: dates, calendar parts, review years, exact money.

The clean rows keep repeated lines (they add up downstream) and drop only
rows that can never reach a result; :func:`quarantine` lists those with the
reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from arrflow.functions.dates import DAY_FIRST, date_problem, parse_day_first
from arrflow.functions.money import (MONEY, TOTAL, exact_money, out_of_range,
                                     value_problem)

KEY_COLUMNS = ["customer", "product", "metric"]


def _is_date(ledger: DataFrame, column: str) -> bool:
    return isinstance(ledger.schema[column].dataType, DateType)


def parse_dates(ledger: DataFrame, columns: list[str] | tuple[str, ...] = ("date",),
                fmt: str = DAY_FIRST) -> DataFrame:
    """Replace each listed text column by its parsed date (NULL if invalid).
    A column of real dates stays as it is, and so does the ledger without any
    listed column."""
    texts = [c for c in columns if not _is_date(ledger, c)]
    if not texts:
        return ledger
    return ledger.withColumns({c: parse_day_first(c, fmt) for c in texts})


def add_calendar_parts(ledger: DataFrame, date_col: str = "date") -> DataFrame:
    """Add calendar ``year``, ``quarter`` and ``month`` of ``date_col``."""
    d = F.col(date_col)
    return ledger.withColumns({
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
    })


def filter_year_range(ledger: DataFrame, start_year: int = 2018,
                      end_year: int = 2023, date_col: str = "date") -> DataFrame:
    """Keep rows dated 1 January ``start_year`` to 31 December ``end_year``.

    The bound is on the date itself (not on ``year(date)``) so that on a
    stored date column it reaches the Parquet scan as a pushed filter.
    """
    return ledger.filter(_in_years(F.col(date_col), start_year, end_year))


def _in_years(date: Column, start_year: int, end_year: int) -> Column:
    return date.between(F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
                        F.make_date(F.lit(end_year), F.lit(12), F.lit(31)))


def clean_rows(ledger: DataFrame, start_year: int = 2018, end_year: int = 2023,
               fmt: str = DAY_FIRST) -> DataFrame:
    """The clean ledger: parsed dates and calendar parts, review years only,
    rows with a NULL customer, product or metric dropped, and ``value`` made
    exact (NaN to NULL, then half-away-from-zero cents). Lines whose value is too
    large for exact totals are left out; :func:`unusable_values` lists them.

    Keys are kept exactly as spelled; repeated rows are kept.
    """
    rows = add_calendar_parts(parse_dates(ledger, ("date",), fmt))
    if _is_date(ledger, "date"):
        rows = filter_year_range(rows, start_year, end_year)
    else:
        # Two bounds on parsed text would parse it twice.
        rows = rows.filter(F.col("year").isin(*range(start_year, end_year + 1)))
    rows = rows.dropna(subset=KEY_COLUMNS).filter(~out_of_range("value"))
    return rows.withColumn("value", exact_money("value", MONEY))


def quarantine(ledger: DataFrame, fmt: str = DAY_FIRST) -> DataFrame:
    """Ledger rows that can never reach a result, with the first reason:
    ``missing_date``, ``bad_date`` or ``missing_key``. Columns are unchanged
    (date is not parsed). Out-of-range years, NULL values and odd spellings are
    not rejected."""
    missing_key = F.col("customer").isNull() | F.col("product").isNull() \
        | F.col("metric").isNull()
    bad_date = (F.when(F.col("date").isNull(), F.lit("missing_date"))
                if _is_date(ledger, "date") else date_problem("date", fmt))
    reason = F.coalesce(bad_date,
                        F.when(missing_key, F.lit("missing_key")))
    return ledger.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def control_totals(ledger: DataFrame, start_year: int = 2018, end_year: int = 2023,
                   fmt: str = DAY_FIRST) -> DataFrame:
    """What became of the lines of each ``source_file``, in one pass.

    Each line counts once, as the first that fits: ``rejected_lines``
    (:func:`quarantine` lists them), ``outside_lines`` (dated outside the review
    years), ``oversized_lines`` (too large for exact totals) or ``clean_lines``
    (:func:`clean_rows` keeps them). ``clean_revenue`` sums the clean values of
    metric exactly ``Revenue``.
    """
    rows = parse_dates(ledger, ("date",), fmt)
    missing = F.col("date").isNull()
    for key in KEY_COLUMNS:
        missing = missing | F.col(key).isNull()
    outcome = (F.when(missing, "rejected").when(~_in_years(F.col("date"), start_year, end_year), "outside")
               .when(out_of_range("value"), "oversized").otherwise("clean"))
    revenue = F.when((F.col("outcome") == "clean") & (F.col("metric") == "Revenue"), exact_money("value", MONEY))
    counts = [F.count_if(F.col("outcome") == name).alias(f"{name}_lines")
              for name in ("rejected", "outside", "oversized", "clean")]
    return rows.withColumn("outcome", outcome).groupBy("source_file").agg(
        F.count("*").alias("lines"), *counts,
        F.coalesce(F.sum(revenue), F.lit(0)).cast(TOTAL).alias("clean_revenue"))


def unusable_values(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose value counts as nothing or is too large for exact
    totals, unchanged, with the ``reason``."""
    return ledger.withColumn("reason", value_problem("value")).filter(F.col("reason").isNotNull())


def drop_zero_values(clean: DataFrame, drop_zero: bool = True) -> DataFrame:
    """Remove clean rows whose (already rounded) value is exactly zero.
    NULL values are kept; ``drop_zero=False`` keeps every row."""
    if not drop_zero:
        return clean
    return clean.filter(~F.col("value").eqNullSafe(F.lit(0)))


def duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Rows that occur more than once across all columns, with ``copies``.

    NULL equals NULL and NaN equals NaN, as in Spark grouping. Nothing is
    removed from the ledger itself.
    """
    cols = ledger.columns
    return (ledger.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))
