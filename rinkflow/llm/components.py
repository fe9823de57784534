"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node, root.

    `edges` has columns a and b of one orderable type. Nodes equal to their
    root are left out, as are nodes without edges. Each round joins every node's
    larger neighbours, then its smaller ones, to the smallest node next to it,
    until all that is left are stars around the roots. Rounds grow with
    the logarithm of the longest path. No round gathers a node's neighbours.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        larger = (both.join(lowest, "node").where("near > node")
                  .select(F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct())
        lowest = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("near").alias("node"), "low"))).alias("link"))
        links = stored(smaller.select("link.*").toDF("node", "root").where("node <> root").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
