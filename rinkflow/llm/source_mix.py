"""Mixing sources to target weights, exact to the word and the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rinkflow.llm.components import stored

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MOST_EPOCHS = 2
SEED = 20_240_501
ORDER = ("key", "doc_id", "size", "tie")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words of each document a mix takes: doc_id, size, source_size, target, taken.

    size is the number of words in the text, 0 for a null one. Sources sorted by name, null last, have
    the `weights` in turn, repeating. They share `total` times all words by weight. A source gives
    at most `most_epochs` times its words; what it can't give is shared among the others by weight.

    Documents of a source are sorted by a hash of doc_id and `seed`. Running sums of
    their sizes tell where its budget ends; a budget larger than the source first takes
    everything once or more. The document at the end is taken in part, so taken words meet
    the target to within one word. Running sums go over about as many ranges of the hash as
    documents in each, so no task sorts a large source. A source without words has target 0.
    One row comes back for each row; rows with one doc_id and size may exchange what is taken.
    Columns other than doc_id, text and source are ignored.
    """
    dealt = _dealt(docs, weights, total, most_epochs, seed)
    taken = F.col("whole") * F.col("size") + F.least("size", F.greatest(F.lit(0), F.col("rest") - F.col("start")))
    return dealt.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_by_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
                  most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """Every row of `docs` as often as the mix takes words from it, with all its columns.

    The last document that a source gives is found first, and each row compares its own place with
    that one's. So doc_id may be null or repeated. The last document is taken whole, as are rows
    equal to it in doc_id and text.
    """
    reached = F.when((F.col("size") > 0) & (F.col("start") < F.col("rest")), F.struct("range", *ORDER))
    ends = (_dealt(docs, weights, total, most_epochs, seed).groupBy("name", "ranges", "whole")
            .agg(F.max(reached).alias("last")).select(
                F.col("name").alias("_name"), F.struct("ranges", "whole", "last").alias("_end")))
    own = _places(seed)
    place = F.struct(_range(own["key"], F.col("_end.ranges")).alias("range"), *(own[x].alias(x) for x in ORDER))
    copies = F.col("_end.whole") + F.coalesce(place <= F.col("_end.last"), F.lit(False)).cast("long")
    return (docs.join(stored(ends, "source-ends"), F.col("source").eqNullSafe(F.col("_name")))
            .withColumn("_copies", F.when(own["size"] > 0, copies).otherwise(0)).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns))


def _places(seed: int) -> dict[str, Column]:
    """What a document's place in its source depends on. Documents without a doc_id are spread by their text."""
    return {"key": F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))),
            "doc_id": F.col("doc_id"),
            "size": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
            "tie": F.xxhash64("text")}


def _range(key: Column, ranges: Column) -> Column:
    return F.floor(F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53)) * ranges)


def _dealt(docs: DataFrame, weights: tuple[float, ...], total: float, most_epochs: int, seed: int) -> DataFrame:
    """Every document's place and its source's budget.

    start is the number of words before it. The source gives everything `whole` times, then its first `rest` words.
    """
    sized = stored(docs.select("source", *(x.alias(name) for name, x in _places(seed).items())), "source-sizes")
    sources = stored(_targets(sized, weights, total, most_epochs), "source-targets")
    dealt = (sized.join(sources, sized["source"].eqNullSafe(sources["name"]))
             .withColumn("range", _range(F.col("key"), F.col("ranges"))))
    ranges = dealt.groupBy("turn", "range").agg(F.sum("size").alias("held"))
    before = F.coalesce(F.sum("held").over(
        W.partitionBy("turn").orderBy("range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("turn", "range", before.alias("before"))
    inside = F.coalesce(F.sum("size").over(
        W.partitionBy("turn", "range").orderBy(*ORDER).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    whole = F.coalesce(F.expr("budget div nullif(source_size, 0)"), F.lit(0))
    return (dealt.withColumn("inside", inside).join(ranges, ["turn", "range"])
            .withColumn("start", F.col("inside") + F.col("before")).withColumn("whole", whole)
            .withColumn("rest", F.col("budget") - F.col("whole") * F.col("source_size")))


def _targets(sized: DataFrame, weights: tuple[float, ...], total: float, most_epochs: int) -> DataFrame:
    """One row per source: name, turn, source_size, target, budget (target in whole words), ranges.

    Sources fill up in the order of what they can give per weight. The level that all
    others reach is the highest that any prefix of full sources leaves.
    """
    sums = sized.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(W.orderBy(F.col("name").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int") + 1)
    most = F.col("source_size") * float(most_epochs)
    order = W.orderBy(most / F.col("weight"), "turn")
    everything = W.partitionBy()
    left = total * F.sum("source_size").over(everything) - (F.sum(most).over(order) - most)
    heavy = F.sum("weight").over(W.orderBy((most / F.col("weight")).desc(), F.desc("turn")))
    level = F.max("level").over(everything)
    return (sums.withColumn("turn", turn).withColumn("weight", weight).withColumn("level", left / heavy)
            .withColumn("target", F.least(most, F.col("weight") * level))
            .select("name", "turn", "source_size", "target", F.round("target").cast("long").alias("budget"),
                    F.ceil(F.sqrt("docs")).alias("ranges")))
