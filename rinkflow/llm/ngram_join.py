"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. It works on classes, one for each distinct set of
shingles, so exact copies meet as one.

1. Every shingle's number of classes is counted. A pair of similar classes
   shares at least one of each one's rarest shingles, so those alone tie classes
   into clusters that no link leaves.
2. Within a cluster, shingles are hashed into a few groups. The group counts of
   a class are a point, and points lie in a tree of boxes. The sum of coordinate minima of
   a point and a box's upper corner bounds the overlap with everything in the box,
   so most of the tree is never visited.
3. Pairs that the bound leaves are compared shingle by shingle, unless they
   are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm import spans
from rinkflow.llm.components import connected_components, stored
from rinkflow.llm.packed import groups, in_company, narrow, packed_batches, packed_table, unpack, widen
from rinkflow.llm.passage_dedup import text_bytes

SHINGLE_WORDS = 5
THRESHOLD = 80
HASH_BYTES = 6
COUNT_GROUPS = 32
LEAF_POINTS = 16
BYTES_PER_PART = 14 << 20
SHARD_SHINGLES = 4_000_000
ROW_BYTES = 16
BROADCAST_BYTES = 10 << 20


@dataclass
class Params:
    """Shingle length in words, and the least Jaccard similarity of a link in per cent."""

    width: int = SHINGLE_WORDS
    threshold: int = THRESHOLD


def similar_groups(docs: DataFrame, params: Params = Params()) -> DataFrame:
    """Each document's number of shingles and group: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id reachable by links. Letters A to Z count
    as a to z. A text with fewer words than a shingle is one shingle. A text
    without words, or a null one, has none and is alone in its group. One row comes
    back for each row of `docs`. A row with a null doc_id takes part like any other,
    but never names a group that has another id. Columns other than doc_id and text are ignored.
    """
    named = _with_groups(docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("row")), params)
    lowest = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("low"))
    alone = named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (named.where("n_shingles > 0").join(lowest, "group")
            .select("doc_id", "n_shingles", F.col("low").alias("component_id")).union(alone))


def one_of_each_group(docs: DataFrame, params: Params = Params()) -> DataFrame:
    """The row with the smallest doc_id of each group, null last, and all different rows without words.

    Rows are told apart by a hash of all their columns, so doc_id may be null or
    repeated. Of equal rows one stays. The list of rows that stay goes to every task if it takes up to
    BROADCAST_BYTES; a longer one is joined by exchanging the documents.
    """
    row = F.xxhash64(*docs.columns, *(F.col(name).isNull() for name in docs.columns))
    named = _with_groups(docs.select(F.col("doc_id").cast("long"), "text", row.alias("row")), params)
    times = named.groupBy("group", "n_shingles", "doc_id", "row").agg(F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "times")).alias("first")
    kept = stored(times.where("n_shingles > 0").groupBy("group").agg(first).select("first.row", "first.times")
                  .union(times.where("n_shingles = 0").select("row", "times")), "kept-rows")
    docs = docs.withColumn("_row", row)
    few = kept.count() * ROW_BYTES <= BROADCAST_BYTES

    def those(condition: str) -> DataFrame:
        rows = kept.where(condition).select(F.col("row").alias("_row"))
        return docs.join(F.broadcast(rows) if few else rows, "_row", "left_semi")

    # only repeated rows are exchanged with their texts
    return those("times = 1").union(those("times > 1").dropDuplicates(["_row"])).drop("_row")


def _with_groups(docs: DataFrame, params: Params) -> DataFrame:
    """For each row of doc_id, text and row: doc_id, row, n_shingles, and the name of its group."""
    parts = max(1, text_bytes(docs) // BYTES_PER_PART)
    sizes = stored(docs.mapInArrow(lambda batches: _sizes(batches, params.width),
                                   "doc_id long, row long, n_shingles long, class long"), "shingle-sets")
    docs = docs.select("doc_id", "text")
    classes = stored(_classes(docs, parts, params), "similar-classes")
    clusters = connected_components(_tied(classes, parts))
    links = _links(classes, clusters, params.threshold)
    roots = connected_components(links)
    return (sizes.join(roots, sizes["class"] == roots["node"], "left")
            .select("doc_id", "row", "n_shingles", F.coalesce("root", "class").alias("group")))


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk: its first row, the offsets of its texts' sets, and their sorted hashes."""
    for chunk in spans.chunks(texts):
        data = chunk.data
        data[(data >= 65) & (data <= 90)] += 32
        starts, ends, firsts = spans.words(chunk)
        own = spans.hash_spans(data, starts, ends)
        at = spans.windows_inside(firsts, width)
        hashes, owner = spans.rolling_hashes(own, width)[at] if len(at) else np.empty(0, np.uint64), \
            spans.owners(firsts)[at]
        counts = np.diff(firsts)
        for length in range(1, width):
            short = np.flatnonzero(counts == length)
            if len(short):
                whole = own[firsts[short]]
                for i in range(1, length):
                    whole = spans.mix(whole) + own[firsts[short] + i]
                hashes = np.r_[hashes, spans.mix(whole + np.uint64(length))]
                owner = np.r_[owner, short]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
        yield chunk.first, np.searchsorted(owner, np.arange(len(chunk) + 1)), hashes


def _class_ids(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set: a sum of its mixed hashes, with its size."""
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(spans.mix(hashes + np.uint64(1)))]
    total = sums[offsets[1:]] - sums[offsets[:-1]]
    return spans.mix(total + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _sizes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, names = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, offsets, hashes in _shingle_sets(batch.column("text"), width):
            counts.append(np.diff(offsets))
            names.append(_class_ids(offsets, hashes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(np.concatenate(counts)),
             pa.array(np.concatenate(names))], names=["doc_id", "row", "n_shingles", "class"])


def _classes(docs: DataFrame, parts: int, params: Params) -> DataFrame:
    """The classes that can have a link: class, n, their shared shingles, and the rarest of these."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed_batches(_distinct_sets(batches, params.width, parts))

    def shared(table: pa.Table) -> pa.Table:
        """Of one part's shingles, those in two or more classes, sent to the classes."""
        part = np.uint64(table.column("part")[0].as_py())
        hashes = widen(table, "hash", HASH_BYTES)
        order = np.argsort(hashes)
        order = order[in_company(hashes[order])]
        hashes, names = hashes[order], unpack(table, "class", "i8")[order]
        starts, runs = groups(hashes)
        several = np.minimum.reduceat(names, starts) != np.maximum.reduceat(names, starts)
        many = np.flatnonzero(np.repeat(several, runs))
        hashes, names, sizes = hashes[many], names[many], unpack(table, "n", "u4")[order[many]]
        tokens = hashes | (part << np.uint64(8 * HASH_BYTES))
        spread = np.repeat(runs[several], runs[several])
        return packed_table(names % parts, {
            "hash": tokens, "class": names, "n": sizes,
            "spread": np.minimum(spread, (1 << 16) - 1).astype(np.uint16)})

    def able(table: pa.Table) -> pa.Table:
        """The classes of one part with enough shared shingles for a link."""
        tokens, names = unpack(table, "hash", "u8"), unpack(table, "class", "i8")
        order = np.lexsort((tokens, unpack(table, "spread", "u2"), names))
        tokens, names, sizes = tokens[order], names[order], unpack(table, "n", "u4")[order]
        # tasks that met the same set each sent it
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (names[1:] != names[:-1])
        tokens, names, sizes = tokens[new], names[new], sizes[new]
        rows = {"class": [], "n": [], "shingles": [], "rarest": []}
        for start, count in zip(*groups(names), strict=True):
            size = int(sizes[start])
            needed = -(-params.threshold * size // 100)
            if count >= needed:
                own = tokens[start:start + count]
                rows["class"].append(int(names[start]))
                rows["n"].append(size)
                rows["shingles"].append(np.sort(own).tobytes())
                rows["rarest"].append(own[:count - needed + 1].tobytes())
        return pa.table(rows, schema=pa.schema([("class", pa.int64()), ("n", pa.int64()),
                                                ("shingles", pa.binary()), ("rarest", pa.binary())]))

    return (docs.mapInArrow(emit, "part int, hash binary, class binary, n binary")
            .groupBy("part").applyInArrow(shared, "part int, hash binary, class binary, n binary, spread binary")
            .groupBy("part").applyInArrow(able, "class long, n long, shingles binary, rarest binary"))


def _distinct_sets(batches: Iterator[pa.RecordBatch], width: int, parts: int):
    """The shingles of each set that this task has not seen before."""
    seen: set[int] = set()
    for batch in batches:
        for _, offsets, hashes in _shingle_sets(batch.column("text"), width):
            names, counts = _class_ids(offsets, hashes), np.diff(offsets)
            fresh = np.zeros(len(names), bool)
            for i, name in enumerate(names.tolist()):
                if name not in seen:
                    seen.add(name)
                    fresh[i] = counts[i] > 0
            keep = np.repeat(fresh, counts)
            hashes = hashes[keep]
            if len(hashes):
                yield ((hashes >> np.uint64(40)) % np.uint64(parts), {
                    "hash": narrow(hashes, HASH_BYTES), "class": np.repeat(names, counts)[keep],
                    "n": np.repeat(counts, counts)[keep].astype(np.uint32)})


def _tied(classes: DataFrame, parts: int) -> DataFrame:
    """Edges from each class to the smallest class with the same rare shingle."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            for batch in batches:
                rare = [np.frombuffer(x.as_buffer(), "u8") for x in batch.column("rarest")]
                if rare:
                    tokens = np.concatenate(rare)
                    yield spans.mix(tokens) % np.uint64(parts), {
                        "hash": tokens, "class": np.repeat(np.asarray(batch.column("class")), list(map(len, rare)))}
        return packed_batches(pieces())

    def tie(table: pa.Table) -> pa.Table:
        tokens, names = unpack(table, "hash", "u8"), unpack(table, "class", "i8")
        order = np.lexsort((names, tokens))
        tokens, names = tokens[order], names[order]
        starts, counts = groups(tokens)
        lowest = np.repeat(names[starts], counts)
        other = np.flatnonzero(names != lowest)
        pairs = np.unique(np.stack([names[other], lowest[other]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (classes.select("class", "rarest").mapInArrow(emit, "part int, hash binary, class binary")
            .groupBy("part").applyInArrow(tie, "a long, b long"))


def _links(classes: DataFrame, clusters: DataFrame, threshold: int) -> DataFrame:
    """Enough of the true links to connect what is connected: columns a and b.

    A cluster too large for one task is dealt into shards. Each pair
    of shards is compared in a task of its own.
    """
    members = clusters.select("node", "root").union(clusters.select("root", "root").distinct())
    inside = classes.select("class", "n", "shingles").join(members, F.col("class") == F.col("node"))
    shards = F.ceil(F.sum("n") / SHARD_SHINGLES).cast("int")
    weights = inside.groupBy("root").agg(shards.alias("shards"))
    dealt = inside.join(weights, "root").withColumn("shard", F.pmod(F.xxhash64("class"), "shards").cast("int"))
    meetings = F.explode(F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda other: F.struct(
        F.least("shard", other).alias("low"), F.greatest("shard", other).alias("high"))))
    return (dealt.select("root", "class", "n", "shingles", meetings.alias("meeting"))
            .select("root", "meeting.low", "meeting.high", "class", "n", "shingles")
            .groupBy("root", "low", "high")
            .applyInArrow(lambda table: _connect(table, threshold), "a long, b long"))


def _connect(table: pa.Table, threshold: int) -> pa.Table:
    names, sizes = np.asarray(table.column("class")), np.asarray(table.column("n"))
    order = np.lexsort((names, sizes))
    sets = [np.frombuffer(x.as_buffer(), "u8") for x in table.column("shingles")]
    finder = CountTree([sets[i] for i in order], sizes[order], threshold)
    pairs = names[order][np.array(finder.spanning_links(), np.int64).reshape(-1, 2)]
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


class CountTree:
    """Shingle sets, by ascending size, under a tree of boxes over their group counts.

    A link needs `threshold` per cent of the union in common, so an overlap of at
    least threshold / (100 + threshold) times the sum of both sizes.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, threshold: int):
        self.sets, self.sizes, self.threshold = sets, sizes, threshold
        self.points = np.zeros((len(sets), COUNT_GROUPS), np.int32)
        for i, own in enumerate(sets):
            self.points[i] = np.bincount((spans.mix(own) % np.uint64(COUNT_GROUPS)).astype(np.int64),
                                         minlength=COUNT_GROUPS)
        self.parent = np.arange(len(sets))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def linked(self, i: int, j: int) -> bool:
        both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        return 100 * both >= self.threshold * (self.sizes[i] + self.sizes[j] - both)

    def possible(self, i: int, corners: np.ndarray, smallest: np.ndarray) -> np.ndarray:
        """Which boxes can hold a set that links with set i."""
        bound = np.minimum(self.points[i], corners).sum(axis=1)
        return (100 + self.threshold) * bound >= self.threshold * (self.sizes[i] + smallest)

    def spanning_links(self) -> list[tuple[int, int]]:
        """Links that connect all that any links connect."""
        found = []

        def join(i: int, j: int) -> bool:
            a, b = self.root(i), self.root(j)
            if a == b or not self.linked(i, j):
                return False
            found.append((i, j))
            self.parent[max(a, b)] = min(a, b)
            return True

        # near copies of one text all link with its first copy, which settles them cheaply
        leaders: list[int] = []
        for i in range(len(self.sets)):
            if leaders:
                near = np.array(leaders[-LEAF_POINTS:])
                near = near[self.possible(i, self.points[near], self.sizes[near])]
                if any(join(i, j) for j in near[::-1]):
                    continue
            leaders.append(i)
        roots = np.array([self.root(i) for i in range(len(self.sets))])
        # tree over the points in the order of their settled groups, so boxes are tight
        order = np.lexsort((np.arange(len(roots)), roots))
        levels = [(self.points[order], self.sizes[order], roots[order], roots[order])]
        while len(levels[-1][0]) > LEAF_POINTS:
            corners, smallest, low, high = levels[-1]
            cuts = np.arange(0, len(corners), LEAF_POINTS)
            levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(smallest, cuts),
                           np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))
        if levels[-1][2].min() == levels[-1][3].max():
            return found
        for i in range(len(self.sets)):
            boxes = np.arange(len(levels[-1][0]))
            for depth in range(len(levels) - 1, -1, -1):
                corners, smallest, low, high = levels[depth]
                # a box wholly in this set's own group has nothing to add
                boxes = boxes[(low[boxes] != roots[i]) | (high[boxes] != roots[i])]
                boxes = boxes[self.possible(i, corners[boxes], smallest[boxes])]
                if depth:
                    boxes = (boxes[:, None] * LEAF_POINTS + np.arange(LEAF_POINTS)).ravel()
                    boxes = boxes[boxes < len(levels[depth - 1][0])]
            for j in order[boxes]:
                if j > i:
                    join(i, int(j))
        return found
