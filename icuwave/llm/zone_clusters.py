"""Clusters vectors around centroids, with bounds on whole blocks of neighbouring vectors."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuwave.llm.shared import stored

# Sizes from 2**27 on could take a squared distance over 64 bits.
LARGEST = 1 << 27


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each row of ``cells`` on the Hilbert curve through a grid of 2**bits cells a side.

    Neighbours on the curve are neighbours in the grid. Keys compare as bytes.
    """
    axes = cells.T.astype(np.uint8 if bits <= 8 else np.uint32)
    for bit in range(bits - 1, 0, -1):
        below = axes.dtype.type((1 << bit) - 1)
        for axis in axes:
            # In the upper half the first axis is mirrored, in the lower half both are exchanged.
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, axes.dtype.type((1 << bit) - 1), 0).astype(axes.dtype)
    axes ^= flips
    planes = np.concatenate([axes >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _to_integers(batches: Iterator[pa.RecordBatch], dims: int, scale: int, low: float, high: float,
                 bits: int) -> Iterator[pa.RecordBatch]:
    """Adds each vector's place on the Hilbert curve and turns its components into integers."""
    for batch in batches:
        values = np.floor(_matrix(batch["vector"], dims).astype(float) * scale)
        share = (values - low) / max(high - low, 1)
        cells = np.minimum(share * (1 << bits), (1 << bits) - 1).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(hilbert_keys(cells, bits), pa.binary()),
             pa.array([row.tobytes() for row in values.astype("<i4")], pa.binary())], ["id", "place", "vector"])


def _to_blocks(batches: Iterator[pa.RecordBatch], dims: int, size: int) -> Iterator[pa.RecordBatch]:
    """One row per ``size`` neighbouring vectors, with the smallest box around them."""
    for batch in batches:
        for at in range(0, len(batch), size):
            part = batch.slice(at, size)
            rows = np.frombuffer(b"".join(part["vector"].to_pylist()), "<i4").reshape(-1, dims)
            ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([rows.tobytes()], pa.binary()), pa.array([rows.min(0).tobytes()], pa.binary()),
                 pa.array([rows.max(0).tobytes()], pa.binary())], ["ids", "vectors", "low", "high"])


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some point of the box from low to high.

    A centroid is out if even its nearest point of the box is farther away than the farthest point
    of the box is from another centroid.
    """
    beside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((beside**2).sum(1) <= (across**2).sum(1).min())


def _nearest(rows: np.ndarray, low: np.ndarray, high: np.ndarray,
             centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the smaller number on ties, and its squared distance."""
    chosen = candidate_centroids(low, high, centroids)
    # Doubles multiply faster, and hold whole numbers up to 2**53 exactly.
    largest = int(max(-low.min(), high.max(), np.abs(centroids).max()))
    kind = float if 4 * rows.shape[1] * largest**2 < 1 << 53 else np.int64
    a, b = rows.astype(kind), centroids[chosen].astype(kind)
    distance = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = distance.argmin(1)
    return chosen[best], distance[np.arange(len(rows)), best].astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Ids, vectors, clusters and distances of each block."""
    dims = centroids.shape[1]
    for batch in batches:
        for i in range(len(batch)):
            rows, low, high = (np.frombuffer(batch[c][i].as_py(), "<i4").reshape(-1, dims).astype(np.int64)
                               for c in ("vectors", "low", "high"))
            yield (batch["ids"][i].values, rows, *_nearest(rows, low[0], high[0], centroids))


def _summed(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sum of each component, and in the last place the number of vectors, per cluster."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dims + 1), np.int64)
        for _, rows, cluster, _ in _assigned(batches, centroids):
            member = (cluster == np.arange(k)[:, None]).astype(np.int64)
            totals[:, :-1] += member @ rows
            totals[:, -1] += member.sum(1)
        cluster, place = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.ravel()) for x in (cluster, place, totals)], ["cluster", "place", "total"])

    return (blocks.mapInArrow(add, "cluster long, place long, total long")
            .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))))


def _distances(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _assigned(batches, centroids):
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                         ["id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64,
                    k: int = 40, rounds: int = 5, scale: int = 256, salt: str = "2", block: int = 256,
                    bits: int = 4) -> DataFrame:
    """Assigns vectors to ``k`` centroids after ``rounds`` rounds of moving these to their means.

    Components x become integers floor(``scale`` * x), and all later steps are exact. The first
    centroids are the ``k`` vectors with the smallest SHA-256 of ``<salt>:<key>``. A round assigns each
    vector to the nearest centroid (squared Euclidean distance, smaller number on ties) and moves every
    centroid that has vectors to their mean, rounded down. The result has ``key``, ``cluster`` (int),
    ``distance`` (squared, to the final centroid), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all; long) and ``centroid_sha256``, the digest of the centroid's
    components in decimal, joined by commas.

    Defined results: vectors that are null, have other than ``dims`` components, or hold null or
    non-finite ones have no row; a vector with a component of 2**27 or more in size after scaling has a
    row with nulls, as its distances would not fit 64 bits; equal vectors get equal clusters, and
    repeated rows stay; tables with fewer than ``k`` vectors have as many centroids; an empty table gives
    an empty table. Columns other than ``key`` and ``vector`` are not used.

    Vectors are put in the order of a Hilbert curve once and stored as blocks of neighbours with their
    smallest and largest components. In each round a block's box rules out centroids, and its vectors
    are compared with the rest. Only centroids and their sums, whose size ``k`` and ``dims`` fix, pass
    through the driver. Equal vectors spread over tasks by their keys.
    """
    def all_below(limit: float) -> Column:
        return F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False)))

    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
            .where((F.size("vector") == dims) & all_below(float("inf"))))
    usable = rows.where(all_below(LARGEST / scale))
    name = F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = usable.orderBy(F.sha2(name.cast("binary"), 256), "vector").limit(k).select("vector").collect()
    centroids = np.floor(np.array([r[0] for r in first], float).reshape(-1, dims) * scale).astype(np.int64)

    id_type = rows.schema["id"].dataType.simpleString()
    low, high = usable.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = (math.floor((x or 0) * scale) for x in (low, high))
    placed = usable.mapInArrow(lambda batches: _to_integers(batches, dims, scale, low, high, bits),
                               f"id {id_type}, place binary, vector binary")
    blocks = stored(
        placed.repartitionByRange("place", F.xxhash64("id")).sortWithinPartitions("place").mapInArrow(
            lambda batches: _to_blocks(batches, dims, block),
            f"ids array<{id_type}>, vectors binary, low binary, high binary"), "vector-blocks")
    for _ in range(rounds):
        sums = np.zeros((len(centroids), dims + 1), object)
        for cluster, place, total in _summed(blocks, centroids).collect():
            sums[cluster, place] = int(total)
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]

    assigned = stored(blocks.mapInArrow(lambda batches: _distances(batches, centroids),
                                        f"id {id_type}, cluster int, distance long"), "assigned-vectors")
    inertia = {cluster: int(total) for cluster, total in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    too_large = rows.where(~all_below(LARGEST / scale)).select("id")
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
            .unionByName(too_large, allowMissingColumns=True).withColumnRenamed("id", key))
