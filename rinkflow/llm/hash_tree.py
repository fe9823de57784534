"""A manifest that proves each document's content: hash trees per source under one root.

Each source's leaves are hashed in runs of FAN_OUT until one digest, its subroot, is left. Subroots are hashed
the same way into the root. A document's proof holds the digests beside its own on every level, so
anyone with the document, its proof and the root can tell whether it has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rinkflow.llm.components import stored

FAN_OUT = 16
RUNS_PER_WINDOW = 256
STEP = "struct<before:string,after:string>"


def record_digest(*fields: Column) -> Column:
    """The hex SHA-256 of a record: each value as its bytes' count, ':' and the value, '-' for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a digest leads to along a path."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all digests of a path, from leaf to root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def build_manifest(leaves: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The proof of every leaf: doc_id, source, leaf, the columns in `carry`, subroot, root and path.

    `leaves` has doc_id, source and leaf, a hex digest. In a source they are ordered by doc_id, null first, and leaf, so
    repeated rows have a defined order too. Sources are ordered by UTF-8 bytes, a null source
    first. path is an array of steps (before, after) from leaf to root: the joined digests left and right of the one
    that is being proved. A source with one leaf has that leaf as its subroot. One row comes back for each row.

    A sort over all tasks gives the leaves their places, and places bound every window, so a source may hold
    most of the rows. The table shrinks by FAN_OUT from level to level.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    named = leaves.select("doc_id", "source", F.col("leaf").alias("digest"), *carry, key.alias("tree"))
    levels = _levels(_placed(named, "doc_id", "digest"))
    sources = _levels(_placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"))
    root = sources[-1].select("tree", "place", F.expr(f"cast(array() as array<{STEP}>)").alias("path"),
                              F.col("digest").alias("root"))
    tops = _proved(sources, root, "root").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("digest").alias("subroot"))
    return _proved(levels, tops, "subroot", "root").select(
        "doc_id", "source", F.col("digest").alias("leaf"), *carry, "subroot", "root", "path")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its tree, from 0, and the tree's number of rows, `held`."""
    ordered = stored(rows.orderBy("tree", *order).withColumn("_at", F.monotonically_increasing_id()), "ordered-digests")
    # the id holds the task in its upper bits and counts the rows of the task in the lower ones
    ordered = ordered.withColumn("_task", F.shiftright("_at", 33))
    parts = ordered.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = W.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task").rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("_rows")
    parts = parts.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("held"))
    placed = ordered.join(parts, ["tree", "_task"]).withColumn("place", F.col("_at") + F.col("_shift"))
    return stored(placed.drop("_at", "_task", "_shift"), "placed-digests")


def _beside(window: WindowSpec) -> tuple[Column, Column]:
    """The digests before and after a node in its run, each joined from left to right.

    Rows at fixed distances supply them. The node's slot and the length of its run tell which of these are siblings.
    """
    slot = F.pmod("place", F.lit(FAN_OUT))
    length = F.least(F.lit(FAN_OUT), F.col("held") - F.col("place") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FAN_OUT)]
    return F.concat_ws("", *left), F.concat_ws("", *right)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels above them; on the last, each tree has one node."""
    levels, most = [leaves], leaves.agg(F.max("held")).first()[0] or 0
    while most > 1:
        window = W.partitionBy("tree", F.expr(f"place div {FAN_OUT * RUNS_PER_WINDOW}")).orderBy("place")
        _, after = _beside(window)
        first = levels[-1].withColumn("after", after).where(F.pmod("place", F.lit(FAN_OUT)) == 0)
        whole = F.when(F.col("held") == 1, F.col("digest")).otherwise(F.sha2(F.concat("digest", "after"), 256))
        levels.append(stored(first.select("tree", F.expr(f"place div {FAN_OUT}").alias("place"), whole.alias("digest"),
                                          F.ceil(F.col("held") / FAN_OUT).alias("held")), "digests"))
        most = -(-most // FAN_OUT)
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame, *known: str) -> DataFrame:
    """The first level with its paths, which grow from the top down; `known` columns come along."""
    above = tops
    for level in reversed(levels[:-1]):
        before, after = _beside(W.partitionBy("tree", "run").orderBy("place"))
        own = (level.withColumn("run", F.expr(f"place div {FAN_OUT}"))
               .withColumn("step", F.struct(before.alias("before"), after.alias("after"))))
        parents = above.select("tree", F.col("place").alias("run"), F.col("path").alias("upper"), *known)
        path = F.when(F.col("held") == 1, F.col("upper")).otherwise(F.concat(F.array("step"), "upper"))
        above = own.join(parents, ["tree", "run"]).withColumn("path", path).drop("run", "step", "upper")
    return above if len(levels) > 1 else levels[0].join(tops.select("tree", "path", *known), "tree")
