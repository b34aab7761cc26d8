"""Writing result tables and reading them back with their types intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, by: str | list[str] = "year",
                      mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet with one sub-folder per value of ``by``.

    No shuffle is added: each task sorts its own rows by the partition
    columns and writes one file per value it holds, so a year with most of
    the rows is still written by many tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (df.write.mode(mode)
     .option("partitionOverwriteMode", "static")
     .partitionBy(*cols).parquet(path))
    return path


def read_partitioned(spark: SparkSession, path: str,
                     like: DataFrame | None = None,
                     schema=None) -> DataFrame:
    """Read a partitioned Parquet folder back in the column order and types
    of ``like`` (or of ``schema``), so partition columns come back typed."""
    target = schema if schema is not None else like.schema
    df = spark.read.schema(target).parquet(path)
    return df.select(*[f.name for f in target.fields])
