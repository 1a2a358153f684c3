"""Near-duplicate embeddings, found with Euclidean hashing in several tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.components import connected_components
from icuwave.llm.shared import stored, with_own_names
from icuwave.llm.vectors import matrix, usable

# Vectors per side of a comparison; larger buckets are compared in pairs of chunks.
CHUNK = 512
# Rows that one task compares at a time, many small buckets together.
TASK_ROWS = 8192
# Unrelated vectors that a vector meets in a bucket, on average, whatever the size of the table.
STRANGERS = 32


def _same_step(distance: float, width: float) -> float:
    """Probability that one projection puts two vectors at ``distance`` into the same step."""
    ratio = width / distance
    return (math.erf(ratio / math.sqrt(2))
            - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2)))


def table_shape(vectors: int, min_cosine: float, recall: float, width: float) -> tuple[int, int]:
    """Number of hash tables, and of projections in each, for a table of so many vectors.

    Projections grow with the logarithm of the table, so that buckets hold about as many unrelated
    (orthogonal) vectors at every size. Tables then grow with a small power of it, 0.22 for a cosine of
    0.93, so that a pair at ``min_cosine`` still shares a bucket with probability ``recall``.
    """
    near = _same_step(math.sqrt(max(2 - 2 * min_cosine, 1e-12)), width)
    projections = max(1, math.ceil(math.log(max(vectors, 1) / STRANGERS) / -math.log(_same_step(math.sqrt(2), width))))
    tables = math.ceil(math.log(1 - recall) / math.log1p(-near ** projections))
    return tables, projections


def bucket_keys(unit: np.ndarray, tables: int, projections: int, width: float) -> np.ndarray:
    """64-bit bucket of each unit vector in each table.

    A bucket is a tuple of Gaussian projections, shifted at random and cut into steps of ``width``.
    """
    rng = np.random.default_rng(23)
    lines = rng.standard_normal((unit.shape[1], tables * projections))
    steps = np.floor((unit @ lines + rng.random(lines.shape[1]) * width) / width).astype(np.int64)
    factors = rng.integers(1, 2**62, projections, dtype=np.int64) | 1
    keys = (steps.reshape(len(unit), tables, projections) * factors).sum(2)
    return keys ^ (np.arange(tables, dtype=np.int64) * 0x9E3779B97F4A7C1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    # Scaling by the largest component first keeps the squares in range.
    unit = vectors.astype(np.float64)
    unit /= np.abs(unit).max(1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def _links(unit: np.ndarray, keys: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray,
           table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each vector of a bucket, and the first vector that its links there lead to.

    ``left`` and ``right`` are the rows of the two chunks to compare, or twice those of one. A pair counts
    in the first table in which it shares a bucket, so no pair counts twice.
    """
    x, y = np.nonzero(unit[left] @ unit[right].T >= least)
    x, y = left[x], right[y]
    if left is right:
        x, y = x[x < y], y[x < y]
    if len(x) and table:
        new = (keys[x, :table] != keys[y, :table]).all(1)
        x, y = x[new], y[new]
    n = len(unit)
    top = np.arange(n)
    if not len(x):
        return np.zeros(n), top
    links = np.bincount(x, copies[y], n) + np.bincount(y, copies[x], n)
    while True:  # the smallest row number spreads along the links
        low = np.minimum(top[x], top[y])
        new = top.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == top).all():
            return links, top
        top = new


def _compare(rows: pd.DataFrame, least: float, kind: type) -> pd.DataFrame:
    """Links within the buckets of one task, summed up by bucket and vector.

    The task's vectors are unpacked together, as most buckets hold few of them.
    """
    found = []
    for _, part in rows.groupby(rows["_vector"].map(len)):
        part = part.sort_values(["_bucket", "_a", "_b"])
        unit = _unit(np.frombuffer(b"".join(part["_vector"]), kind).reshape(len(part), -1))
        keys = np.stack(part["_keys"].to_numpy())
        node, copies, table, chunk, a, b = (
            part[c].to_numpy() for c in ("_node", "_copies", "_table", "_chunk", "_a", "_b"))
        place = part[["_bucket", "_a", "_b"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (place[1:] != place[:-1]).any(1)))
        for i, j in zip(starts, np.append(starts[1:], len(part))):
            left = right = np.flatnonzero(chunk[i:j] == a[i])
            if a[i] != b[i]:
                right = np.flatnonzero(chunk[i:j] == b[i])
            links, top = _links(unit[i:j], keys[i:j], copies[i:j], left, right, table[i], least)
            linked = links > 0
            if linked.any():
                found.append((node[i:j][linked], node[i:j][top[linked]], links[linked]))
    columns = zip(*found) if found else [[np.empty(0)]] * 3
    return pd.DataFrame({name: np.concatenate(list(c)).astype(np.int64)
                         for name, c in zip(("_node", "_to", "_links"), columns)})


@with_own_names
def near_vector_components(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", min_cosine: float = 0.93, recall: float = 0.95,
                           width: float = 2.2) -> DataFrame:
    """Links vectors of equal ``label`` whose cosine is at least ``min_cosine``.

    The result has the columns of ``vectors`` without ``vector``, ``n_links`` (long: other rows linked
    directly), ``component_id`` (smallest ``key`` reachable by links, its own included) and ``kept``
    (true for that row). Candidates share a bucket in one of several hash tables and are then
    compared exactly, in double precision. A pair at ``min_cosine`` is found with probability ``recall``,
    closer ones more surely, and no link is reported below the threshold. :func:`table_shape` fits
    the tables to the number of vectors, so comparisons grow little faster than the table.

    Defined results: rows with a null label, or a vector that is null, zero, or has a null or
    non-finite component, have no links and are kept; equal vectors link with each other; vectors of
    different length never link; an empty table gives an empty table. Existing columns of the added
    names are replaced.

    Equal vectors are compared once and counted by their number. A bucket with many different
    vectors is split into chunks that are compared pair by pair in separate tasks.
    """
    kept = vectors.drop("n_links", "component_id", "kept")
    tables, projections = table_shape(vectors.count(), min_cosine, recall, width)
    # Vectors travel in their own precision, once per table.
    kind = np.float32 if vectors.schema[vector].dataType.simpleString() == "array<float>" else np.float64
    linkable = usable(F.col(vector)) & F.col(label).isNotNull()
    rows = kept.withColumn("_node", F.when(linkable, F.xxhash64(label, vector))).withColumn(
        "_size", F.size(vector))
    distinct = (rows.where(F.col("_node").isNotNull()).groupBy("_node", label, "_size")
                .agg(F.count("*").alias("_copies"), F.first(vector).alias("_vector"))
                .select("_node", "_copies", "_vector", F.xxhash64(label, "_size").alias("_kind")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["_vector"].map(len)):
                found = matrix(part["_vector"])
                keys = bucket_keys(_unit(found), tables, projections, width) + part["_kind"].to_numpy()[:, None]
                yield pd.DataFrame({"_node": part["_node"], "_copies": part["_copies"],
                                    "_vector": [v.tobytes() for v in found.astype(kind)], "_keys": list(keys)})

    nodes = stored(distinct.mapInPandas(hashed, "_node long, _copies long, _vector binary, _keys array<long>"),
                   "vector-buckets")
    sizes = (nodes.select(F.explode("_keys").alias("_bucket")).groupBy("_bucket")
             .agg(F.count("*").alias("_n")).where("_n > 1")
             .withColumn("_chunks", F.ceil(F.col("_n") / CHUNK).cast("int")))
    placed = (nodes.select("*", F.posexplode("_keys").alias("_table", "_bucket")).join(sizes, "_bucket")
              .withColumn("_chunk", F.pmod(F.xxhash64("_node"), F.col("_chunks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
              .withColumn("_a", F.least("_chunk", "_other"))
              .withColumn("_b", F.greatest("_chunk", "_other")))
    members = nodes.count() * tables
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-members // TASK_ROWS))
    placed = placed.withColumn("_task", F.pmod(F.xxhash64("_bucket", "_a", "_b"), F.lit(tasks)))

    links = stored(placed.select("_task", "_bucket", "_table", "_a", "_b", "_chunk", "_node", "_copies",
                                 "_vector", "_keys")
                   .groupBy("_task").applyInPandas(lambda rows: _compare(rows, min_cosine, kind),
                                                    "_node long, _to long, _links long"), "vector-links")
    counts = links.groupBy("_node").agg(F.sum("_links").alias("_links"))
    parts = connected_components(links.select("_node", "_to")).toDF("_node", "_part")

    found = (rows.drop("_size", vector)
             .join(nodes.select("_node", "_copies"), "_node", "left")
             .join(counts, "_node", "left").join(parts, "_node", "left")
             .withColumn("_part", F.coalesce("_part", "_node")))
    least = found.where(F.col("_part").isNotNull()).groupBy("_part").agg(F.min(key).alias("_least"))
    return (found.join(least, "_part", "left")
            .withColumn("n_links", F.coalesce("_links", F.lit(0)) + F.coalesce("_copies", F.lit(1)) - 1)
            .withColumn("component_id", F.coalesce("_least", key))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(True)))
            .drop("_part", "_node", "_least", "_links", "_copies"))
