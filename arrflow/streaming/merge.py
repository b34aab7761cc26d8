"""Upserting the annual totals of newly loaded ledger files into a stored
annual totals table.

The table lies in buckets of whole customers (see :mod:`arrflow.streaming.buckets`).
A merge totals the new lines on their own first, and rewrites only the buckets of
the customers in them. The source files that a merge folded in are stored with it
and count once its totals do, so both always move together::

    <table_dir>/files/batch=2/   source files that merge 2 added

A merge folds in only lines of source files that the table does not have yet, so
applying a file a second time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrflow.streaming.buckets import BUCKET_ROWS, TOTAL_COLUMNS, TOTALS_SCHEMA, BucketedTable
from arrflow.streaming.refresh import add_totals, running_totals


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The number of the last merge, 1 for the initial totals, or None."""
    batch = BucketedTable(spark, table_dir).state().batch
    return batch if batch > 0 else None


def _existing(spark: SparkSession, table_dir: str) -> tuple[BucketedTable, int]:
    version = latest_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no totals table under {table_dir}")
    return BucketedTable(spark, table_dir), version


def read_merged_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The annual totals after the last complete merge."""
    table, _ = _existing(spark, table_dir)
    return table.read("totals", TOTALS_SCHEMA, table.state().versions).select(*TOTAL_COLUMNS)


def read_applied_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Source files that are in the table."""
    table, version = _existing(spark, table_dir)
    return (spark.read.schema("source_file string, batch bigint").parquet(f"{table.folder}/files")
            .where(F.col("batch") <= version).select("source_file"))


def _fold(table: BucketedTable, version: int, totals: DataFrame, files: DataFrame) -> int:
    files.write.mode("overwrite").parquet(f"{table.folder}/files/batch={version}")
    table.fold(totals, version, add_totals)
    return version


def initialise_totals(spark: SparkSession, table_dir: str, lines: DataFrame,
                      applied_files: DataFrame | None = None,
                      start_year: int = 2018, end_year: int = 2023,
                      bucket_rows: int = BUCKET_ROWS) -> int:
    """Write version 1 of the table from raw ledger ``lines``: their annual
    totals and the source files counted as applied (by default every file
    the lines came from; pass fewer when some files are only partly in)."""
    if latest_version(spark, table_dir) is not None:
        raise FileExistsError(f"{table_dir} already holds a totals table")
    files = lines if applied_files is None else applied_files
    return _fold(BucketedTable(spark, table_dir, bucket_rows), 1, running_totals(lines, start_year, end_year),
                 files.select("source_file").distinct())


def merge_lines(spark: SparkSession, table_dir: str, lines: DataFrame,
                start_year: int = 2018, end_year: int = 2023, bucket_rows: int = BUCKET_ROWS) -> int:
    """Fold raw ledger ``lines`` of one or more source files into the table
    and return the new version number (the same number when every file was
    already applied, in which case nothing is written)."""
    _, version = _existing(spark, table_dir)
    fresh = lines.join(read_applied_files(spark, table_dir), "source_file", "left_anti")
    files = fresh.select("source_file").distinct().persist()
    try:
        if files.isEmpty():
            return version
        return _fold(BucketedTable(spark, table_dir, bucket_rows), version + 1,
                     running_totals(fresh, start_year, end_year), files)
    finally:
        files.unpersist()
