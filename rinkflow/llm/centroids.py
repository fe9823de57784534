"""Lloyd's clustering of integer vectors, sharded by dimension.

A vector is stored as one row per block of columns. Tasks measure how far each block is from the same
columns of every centroid, sums over a vector's blocks give its distances, and each shard of columns moves its own slice of
the centroids. So no task holds whole vectors, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.components import stored

BLOCK = 32
SCALE = 64


def column_blocks(vectors: DataFrame, dims: int, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """Vectors of `dims` finite components as rows (row, vec_id, shard, part) of whole numbers floor(scale * x).

    Other vectors are left out, as are those with components so large that a squared distance exceeds 64 bits.
    `row` tells rows with the same vec_id apart.
    """
    largest = 2 ** ((61 - int(np.ceil(np.log2(dims)))) // 2) / scale
    usable = F.expr(f"size(embedding) = {dims} and forall(embedding, x -> coalesce(abs(x) < {largest}D, false))")
    whole = F.transform("embedding", lambda x: F.floor(x * scale))
    parts = F.array(*(F.slice("whole", i + 1, block) for i in range(0, dims, block)))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(F.coalesce(usable, F.lit(False)))
    return stored(kept.select(F.monotonically_increasing_id().alias("row"), "vec_id", whole.alias("whole"))
                  .select("row", "vec_id", F.posexplode(parts).alias("shard", "part")), "vector-blocks")


def first_centroids(blocks: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of '<seed>:<vec_id>', in that order; all, if there are fewer."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = [r["row"] for r in blocks.where("shard = 0").orderBy(place, "row").limit(clusters).select("row").collect()]
    parts = {(r["row"], r["shard"]): r["part"] for r in blocks.where(F.col("row").isin(chosen)).collect()}
    shards = sorted({shard for _, shard in parts})
    return np.array([[x for shard in shards for x in parts[row, shard]] for row in chosen], np.int64)


def assign(blocks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """Every vector's nearest centroid by squared Euclidean distance: row, vec_id, cluster, distance.

    Ties go to the smaller number.
    """
    names = [f"d{i}" for i in range(len(centroids))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = np.asarray(batch.column("shard"))
            for shard in np.unique(shards):
                own = batch.filter(pa.array(shards == shard))
                parts = np.asarray(own.column("part").flatten()).reshape(own.num_rows, -1)
                own_slice = centroids[:, shard * block:(shard + 1) * block]
                apart = [pa.array(((parts - centre) ** 2).sum(1)) for centre in own_slice]
                yield pa.RecordBatch.from_arrays([own.column("row"), own.column("vec_id"), *apart],
                                                 names=["row", "vec_id", *names])

    kind = blocks.schema["vec_id"].dataType.simpleString()
    partial = blocks.mapInArrow(measure, f"row long, vec_id {kind}, " + ", ".join(f"{n} long" for n in names))
    whole = partial.groupBy("row", "vec_id").agg(F.array(*(F.sum(n) for n in names)).alias("apart"))
    return whole.select("row", "vec_id", (F.array_position("apart", F.array_min("apart")) - 1).cast("int").alias("cluster"),
                        F.array_min("apart").alias("distance"))


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """Centroids after every shard has set its slice to floor(sum / count) of each cluster; empty clusters stay."""
    width = min(block, centroids.shape[1])
    sums = (blocks.join(assigned.select("row", "cluster"), "row").groupBy("shard", "cluster")
            .agg(F.count("*").alias("n"), F.array(*(F.sum(F.get("part", F.lit(i))) for i in range(width))).alias("sums")))
    exact = F.expr("transform(array_compact(sums), x -> (x - pmod(x, n)) div n)")
    centroids = centroids.copy()
    for r in sums.select("shard", "cluster", exact.alias("part")).collect():  # as many numbers as the centroids hold
        centroids[r["cluster"], r["shard"] * block:(r["shard"] + 1) * block] = r["part"]
    return centroids


def cluster_vectors(vectors: DataFrame, dims: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors; returns each one's vec_id, cluster and squared distance, and the final centroids.

    `vectors` has vec_id and embedding. What `column_blocks` leaves out has no row; repeated rows each have one.
    Only the centroids, `clusters` times `dims` numbers, pass through the driver.
    """
    blocks = column_blocks(vectors, dims)
    centroids = first_centroids(blocks, clusters, seed)
    if not len(centroids):
        return blocks.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    for _ in range(rounds):
        centroids = moved(blocks, assign(blocks, centroids), centroids)
    return stored(assign(blocks, centroids).drop("row"), "clustered-vectors"), centroids
