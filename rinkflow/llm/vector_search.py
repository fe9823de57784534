"""Nearest neighbours in an inverted file, with distances abandoned after few dimensions.

Vectors are turned by a random rotation, after which any few coordinates are a fair sample
of the distance. A list is scanned in blocks of columns. After each block, a hypothesis test drops
the candidates whose distance so far is too large for them to be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rinkflow.llm.components import stored

SAMPLE_VECTORS = 20_000
MOST_LISTS = 4_096
RECALL = 0.97
CALIBRATION_QUERIES = 300
SALT_ROWS = 20_000
BLOCK = 16
DOUBT = 2.1


@dataclass
class Index:
    """A rotation and the centres of the lists, in rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        return (rotated ** 2).sum(1)[:, None] - 2 * rotated @ self.centres.T + (self.centres ** 2).sum(1)


def fit_index(sample: np.ndarray, n_lists: int) -> Index:
    """Lists by k-means over a sample; about eight rounds settle it."""
    random = np.random.default_rng(11)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1], sample.shape[1])))[0]
    rotated = sample @ rotation
    index = Index(rotation, rotated[random.permutation(len(rotated))[:n_lists]].copy())
    for _ in range(8):
        nearest = index.distances(rotated).argmin(1)
        sums = np.zeros_like(index.centres)
        np.add.at(sums, nearest, rotated)
        counts = np.bincount(nearest, minlength=len(sums))
        index.centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return index


def probes_needed(index: Index, sample: np.ndarray, k: int) -> int:
    """Lists that a query has to probe so that RECALL of its k nearest in the sample lie in them.

    Neighbours among all rows are closer than those in a sample, so they need no more.
    """
    rotated = sample @ index.rotation
    asked = rotated[:CALIBRATION_QUERIES]
    apart = (asked ** 2).sum(1)[:, None] - 2 * asked @ rotated.T + (rotated ** 2).sum(1)
    apart[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    nearest = np.argsort(apart, axis=1)[:, :k]
    places = index.distances(asked).argsort(1).argsort(1)
    lists = index.distances(rotated).argmin(1)
    used = np.sort(places[np.arange(len(asked))[:, None], lists[nearest]], axis=None)
    return int(used[min(len(used) - 1, int(RECALL * len(used)))]) + 1


def scan(query: np.ndarray, blocks: list[np.ndarray], k: int) -> np.ndarray:
    """Rows that may be among the k nearest to the query; `blocks` holds the rotated columns, some in each."""
    parts = np.split(query, np.cumsum([b.shape[1] for b in blocks])[:-1])
    live, far = np.arange(len(blocks[0])), np.inf
    if len(live) <= k:
        return live
    slack, done = 1e-12 * (query ** 2).sum(), 0
    partial = np.zeros(len(live))
    for place, (block, part) in enumerate(zip(blocks, parts, strict=True)):
        partial += ((block[live] - part) ** 2).sum(1) if place else ((block - part) ** 2).sum(1)
        done += len(part)
        # the rows nearest so far bound the distance of the k-th neighbour from above
        likely = np.argpartition(partial, k - 1)[:k]
        rest = sum(((b[live[likely]] - p) ** 2).sum(1) for b, p in zip(blocks[place + 1:], parts[place + 1:], strict=True))
        far = min(far, (partial[likely] + rest).max() + slack)
        share = done / len(query)
        test = far if share == 1 else far * min(1.0, share * (1 + DOUBT / np.sqrt(done)) ** 2) + slack
        stay = partial <= test
        stay[likely] = True
        live, partial = live[stay], partial[stay]
    return live


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, sample_vectors: int = SAMPLE_VECTORS) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    score is the Euclidean distance between the original vectors, in double precision. Ties go to the smaller
    vec_id. A query's own row is no candidate. Vectors that are null or zero, hold a null, NaN or infinite
    component, or have no id or another length than most, take no part. Both inputs have vec_id and embedding;
    other columns are ignored. A row that repeats counts as another candidate, but as one query.

    The lists are fitted to about `sample_vectors` rows, and every row is in one. The sample also tells how many
    lists a query has to probe. It probes more where these hold under k candidates.
    """
    usable = F.expr("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
                    "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                .where(F.coalesce(usable, F.lit(False))))

    vectors = clean(vectors)
    queries = clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    result = "query_id long, vec_id long, score double"
    lengths = vectors.groupBy(F.size("embedding").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), "dims").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (df.where(F.size("embedding") == common.dims) for df in (vectors, queries))
    step = max(1, -(-common["count"] // sample_vectors))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).orderBy("vec_id").toPandas()
    if not len(sample):
        sample = vectors.limit(1).toPandas()
    n_lists = int(min(MOST_LISTS, max(1, np.sqrt(common["count"]) / 2), len(sample)))
    sample = np.stack(sample["embedding"].to_numpy())
    index = fit_index(sample, n_lists)
    probes = probes_needed(index, np.random.default_rng(5).permutation(sample), k)
    listed = stored(vectors.mapInArrow(lambda batches: _assign(batches, index),
                                       "list int, vec_id long, embedding array<double>"), "vector-lists")
    held = np.zeros(n_lists, np.int64)
    for row in listed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    salts = F.element_at(F.array(*(F.lit(int(n)) for n in np.maximum(1, -(-held // SALT_ROWS)))), F.col("list") + 1)
    asked = (queries.mapInArrow(lambda batches: _probe(batches, index, held, probes, k),
                                "list int, vec_id long, embedding array<double>")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))))
    dealt = listed.withColumn("salt", F.pmod(F.xxhash64("vec_id"), salts).cast("int"))
    found = asked.groupBy("list", "salt").cogroup(dealt.groupBy("list", "salt")).applyInArrow(
        lambda left, right: _search(left, right, index.rotation, k), result)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _assign(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            lists = index.distances(_matrix(batch.column("embedding")) @ index.rotation).argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(lists.astype(np.int32)), *batch.columns],
                                             names=["list", *batch.schema.names])


def _probe(batches: Iterator[pa.RecordBatch], index: Index, held: np.ndarray, probes: int,
           k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            order = index.distances(_matrix(batch.column("embedding")) @ index.rotation).argsort(1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            rows, places = np.nonzero((np.arange(len(held)) < probes) | (before <= k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(order[rows, places].astype(np.int32)), *(c.take(pa.array(rows)) for c in batch.columns)],
                names=["list", *batch.schema.names])


def _search(asked: pa.Table, listed: pa.Table, rotation: np.ndarray, k: int) -> pa.Table:
    found = {"query_id": [], "vec_id": [], "score": []}
    if asked.num_rows and listed.num_rows:
        queries, vectors = _matrix(asked.column("embedding")), _matrix(listed.column("embedding"))
        ids, rotated = np.asarray(listed.column("vec_id")), vectors @ rotation
        blocks = [np.ascontiguousarray(rotated[:, i:i + BLOCK]) for i in range(0, rotated.shape[1], BLOCK)]
        for own, query, turned in zip(asked.column("vec_id").to_pylist(), queries, queries @ rotation, strict=True):
            near = scan(turned, blocks, k + np.count_nonzero(ids == own))
            near = near[ids[near] != own]
            score = np.sqrt(((vectors[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], score))[:k]
            found["query_id"] += [own] * len(best)
            found["vec_id"] += ids[near][best].tolist()
            found["score"] += score[best].tolist()
    return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
