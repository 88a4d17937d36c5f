"""Clusters vectors around centroids, in exact integer arithmetic.

Vectors are stored as codes: a block of dimensions has a dictionary of the distinct subvectors that
occur in it. A round measures each subvector's distance to the centroids once, and a vector's
distance is the sum of those its codes point to. Nothing is rounded, so results depend neither on
how the rows are spread nor on the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_folder

# Up to this magnitude, the squared distance of two vectors fits in 64 bits.
MOST = 1 << 27
STRETCH = "ids array<bigint>, dictionaries array<binary>, codes array<binary>"
SUMS = "cluster int, n long, sums array<bigint>"
NEAREST = "vec_id long, cluster int, distance long"


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down. Leaves out vectors that
    are null, have another length, or hold a component that is null, not finite or, scaled, beyond 2**27."""
    scaled = vectors.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector"))
    sound = scaled.where(F.size("vector") == dimensions).where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False))))
    return sound.select("vec_id", F.transform("vector", lambda x: F.floor(x).cast("long")).alias("vector"))


def subvectors(part: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """A dictionary and codes for each block of the columns of ``part``. Blocks are halved until their
    distinct subvectors are few against the rows."""
    distinct, codes = np.unique(part, axis=0, return_inverse=True)
    if 8 * len(distinct) <= len(part) or part.shape[1] == 1:
        return [(distinct, codes.ravel())]
    half = part.shape[1] // 2
    return subvectors(part[:, :half]) + subvectors(part[:, half:])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            ids, vectors = batch.columns
            blocks = subvectors(vectors.flatten().to_numpy().reshape(len(ids), -1))
            found = [[ids.to_pylist()], [[d.astype("<i4").tobytes() for d, _ in blocks]], [[c.astype("<i4").tobytes() for _, c in blocks]]]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(found, [pa.list_(pa.int64()), *[pa.list_(pa.binary())] * 2])], names=["ids", "dictionaries", "codes"])


def _stretches(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """For each stored stretch of vectors: ids, blocks, nearest centroids (the first of equals), distances."""
    for batch in batches:
        for ids, *blocks in zip(*batch.columns):
            blocks = [[np.frombuffer(x.as_py(), "<i4") for x in b] for b in blocks]
            blocks = [(d.reshape(c.max() + 1, -1).astype(np.int64), c) for d, c in zip(*blocks)]
            total, at = 0, 0
            for dictionary, codes in blocks:
                to = at + dictionary.shape[1]
                apart = dictionary[:, None, :] - centroids[None, :, at:to]
                total, at = total + np.einsum("dkw,dkw->dk", apart, apart)[codes], to
            nearest = total.argmin(1)
            yield ids, blocks, nearest, total[np.arange(len(nearest)), nearest]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for _, blocks, nearest, _ in _stretches(batches, centroids):
        k = len(centroids)
        uses = [np.bincount(nearest * len(d) + codes, minlength=k * len(d)).reshape(k, -1) @ d for d, codes in blocks]
        n = np.bincount(nearest, minlength=k)
        yield pa.record_batch([pa.array(range(k), pa.int32()), pa.array(n), pa.array(list(np.hstack(uses)))], names=["cluster", "n", "sums"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, nearest, distances in _stretches(batches, centroids):
        yield pa.record_batch([ids.values, pa.array(nearest.astype(np.int32)), pa.array(distances)], names=["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of
    every vector that :func:`whole_vectors` keeps.

    The centroids start as the vectors whose hashes of ``seed`` and ``vec_id`` are smallest. Each
    round moves them to their vectors' mean, rounded down; one without vectors stays. A vector
    belongs to the nearest centroid, by squared distance, or the first of equally near ones.

    Rows that repeat an id each count, and equal vectors share their codes. Rows without an id are
    clustered but only start a centroid if there are too few others. Fewer vectors than ``clusters``
    give as many clusters as there are vectors; no vectors give no rows. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "clusters")
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    whole.mapInArrow(_encode, STRETCH).write.parquet(f"{folder}/codes")
    codes = spark.read.schema(STRETCH).parquet(f"{folder}/codes")
    for _ in range(rounds if len(centroids) else 0):
        sums = codes.mapInArrow(partial(_sums, centroids=centroids), SUMS).select("cluster", "n", F.posexplode("sums").alias("dimension", "part"))
        # Decimals, since sums over all rows may not fit in 64 bits; one row a centroid and dimension.
        for r in sums.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("whole")).collect():
            if r.n:
                centroids[r.cluster, r.dimension] = int(r.whole) // r.n
    codes.mapInArrow(partial(_assign, centroids=centroids), NEAREST).write.parquet(f"{folder}/nearest")
    nearest = spark.read.schema(NEAREST).parquet(f"{folder}/nearest")
    inertia = {r.cluster: r.inertia for r in nearest.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = [(i, own, sum(inertia.values()), digests[i]) for i, own in inertia.items()]
    about = spark.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return nearest.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
