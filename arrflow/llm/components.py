"""Connected components of a large graph by alternating large-star and small-star.

Both steps keep the components as they are and bring each node nearer to the
smallest node it can reach. A large-star step links every larger neighbour of a
node to the smallest one; a small-star step links the node and its smaller
neighbours to the smallest. They end in stars, with the smallest node of a
component at the centre (Kiveris and others, 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrflow.session import fresh_dir


#: Has Spark remove the shuffle files of a query as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, **options) -> DataFrame:
    """The rows, written to the shared work folder and read from there: a lost
    executor takes nothing with it, and later jobs don't compute them anew. What
    was shuffled to make them is no longer needed and makes room. ``options`` are
    those of the writer."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``node, other`` with the smallest neighbour of its node, itself
    included. The minimum is taken before the shuffle, so a node with very many
    neighbours is no burden to one task."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least.withColumn("least", F.least("node", "least")), "node")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of every node
    that ``links`` (``a``, ``b``) joins to another. Loops and nulls are left out."""
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                  .where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (_smallest(both).where("other > node and other > least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _smallest(large)
        small = (small.select("other", "least").union(small.select("node", "least"))
                 .where("other > least").distinct().toDF("node", "other"))
        after = saved(small, "links")
        shape = [e.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
                 for e in (edges, after)]
        edges = after
        if shape[0] == shape[1]:
            break
    centres = edges.select("other").distinct()
    return (edges.toDF("node", "component")
            .union(centres.select("other", "other")))
