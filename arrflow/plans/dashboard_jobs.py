"""The refresh of everything behind the revenue dashboard, as one job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.functions.money import TOTAL
from arrflow.operators import bridge, cleaning, effects, lifecycle, status
from arrflow.operators import totals as tot
from arrflow.plans.calendar_jobs import ARR_BRIDGE_SQL, REVENUE_STATUS_CALENDAR_SQL
from arrflow.plans.common import by_customer_table, totals_of
from arrflow.plans.effects_jobs import (EFFECT_COLUMNS, PRICE_VOLUME_MIX_SQL,
                                        REVENUE_EFFECTS_BRIDGE_SQL)
from arrflow.plans.status_jobs import REVENUE_STATUS_SQL
from arrflow.session import fresh_dir
from arrflow.sources.ledger import read_ledger_table
from arrflow.sources.sinks import read_partitioned, write_partitioned

#: Tables whose control totals must be equal in each year that they share.
AGREEING = [("revenue_status", "price_volume_mix", "revenue_effects_bridge"),
            ("revenue_status_calendar", "arr_bridge")]


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every table behind the dashboard and report rows and control totals
    per table and year."""
    return refresh_tables(read_ledger_table(spark, tables_dir), fresh_dir(spark, "dashboard"))


def refresh_tables(ledger: DataFrame, out: str) -> DataFrame:
    """Write the rejected lines, five tables by year and their control totals
    under ``out``; return the control totals.

    The ledger is totalled once, and all tables start from these totals. Raises
    ``ValueError`` if control totals disagree. Give each refresh a new folder, and
    let readers change over when it has returned: until then they keep a whole set.
    """
    spark = ledger.sparkSession
    cleaning.quarantine(ledger).write.parquet(f"{out}/quarantine")
    totals, as_of = by_customer_table(totals_of(spark, "", ledger=ledger), "year", F.lit(True))

    def written(name: str, rows: DataFrame) -> DataFrame:
        write_partitioned(rows, f"{out}/{name}", "year", mode="error")
        return read_partitioned(spark, f"{out}/{name}", like=rows)

    keys = ["customer", "product"]
    observed = written("revenue_status", status.with_final_label(status.with_observed_labels(totals)))
    calendar = written("revenue_status_calendar", lifecycle.tag_calendar(
        lifecycle.align_periods(tot.product_arr(totals), keys, as_of)))
    changes = written("price_volume_mix", effects.split_effects(
        effects.align_revenue_volume(effects.revenue_volume_series(totals), as_of),
        ["customer", "year"]).select(*keys, "year", *EFFECT_COLUMNS))
    closing = F.when(F.col("step") == "Closing", F.col("amount"))
    report = reduce(DataFrame.union, [
        _control("revenue_status", observed, F.when(F.col("metric") == "Revenue", F.col("value"))),
        _control("revenue_status_calendar", calendar, F.col("value")),
        _control("arr_bridge", written("arr_bridge", bridge.movement_bridge(calendar, ["year"])), closing),
        _control("price_volume_mix", changes, F.col("rev1")),
        _control("revenue_effects_bridge",
                 written("revenue_effects_bridge", bridge.effects_bridge(changes, ["year"])), closing)])
    report.coalesce(1).write.parquet(f"{out}/control_totals")
    report = spark.read.schema(report.schema).parquet(f"{out}/control_totals")
    if wrong := disagreements(report).first():
        raise ValueError(f"control totals of {wrong['year']} disagree: {', '.join(wrong['tables'])}")
    return report


def _control(name: str, table: DataFrame, amount: Column) -> DataFrame:
    return table.groupBy("year").agg(F.count("*").alias("row_count"), F.sum(amount).alias("amount")).select(
        F.lit(name).alias("table_name"), "year", "row_count",
        F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("amount"))


def disagreements(report: DataFrame) -> DataFrame:
    """Years in which tables that must agree have different control totals."""
    group = reduce(lambda rest, i: F.when(F.col("table_name").isin(*AGREEING[i]), i).otherwise(rest),
                   range(len(AGREEING)), F.lit(None))
    return (report.groupBy("year", group.alias("must_agree"))
            .agg(F.min("amount").alias("least"), F.max("amount").alias("most"),
                 F.sort_array(F.collect_set("table_name")).alias("tables"))
            .where(F.col("least") != F.col("most")).select("year", "tables"))


# ---------------------------------------------------------------------------
# The same results as DuckDB SQL: each table in full by its own statement.

def _control_sql(name: str, table: str, amount: str) -> str:
    return (f"SELECT '{name}' AS table_name, year, COUNT(*) AS row_count, COALESCE(SUM({amount}), 0) AS amount "
            f"FROM ({table}) GROUP BY year")


_CLOSING = "CASE WHEN step = 'Closing' THEN amount END"

DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join([
    _control_sql("revenue_status", REVENUE_STATUS_SQL, "CASE WHEN metric = 'Revenue' THEN value END"),
    _control_sql("revenue_status_calendar", REVENUE_STATUS_CALENDAR_SQL, "value"),
    _control_sql("arr_bridge", ARR_BRIDGE_SQL, _CLOSING),
    _control_sql("price_volume_mix", PRICE_VOLUME_MIX_SQL, "rev1"),
    _control_sql("revenue_effects_bridge", REVENUE_EFFECTS_BRIDGE_SQL, _CLOSING)])
