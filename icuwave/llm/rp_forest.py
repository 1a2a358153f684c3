"""Nearest neighbours by inner product, from a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuwave.llm.shared import stored
from icuwave.llm.vectors import matrix, usable

# Vectors that one task compares with the queries that reach them.
TASK_ROWS = 4096


@dataclass
class ProjectionTree:
    """A complete binary tree; node i has the children 2 i + 1 and 2 i + 2.

    A vector goes right if its projection on the node's direction exceeds the node's threshold.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, rng: np.random.Generator) -> "ProjectionTree":
        """Splits at the median of the projection on the difference of two random sample rows."""
        inner = (1 << depth) - 1
        directions = rng.standard_normal((inner, sample.shape[1]))
        thresholds = np.zeros(inner)
        held = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = held.pop(node, np.empty(0, int))
            if len(rows) > 1:
                a, b = sample[rng.choice(rows, 2, replace=False)]
                if np.linalg.norm(a - b) > 1e-9:
                    directions[node] = a - b
            directions[node] /= np.linalg.norm(directions[node])
            if len(rows):
                at = sample[rows] @ directions[node]
                thresholds[node] = np.median(at)
                right = at > thresholds[node]
                held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
        return cls(directions, thresholds, depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the leaf, from 0, that each vector falls into."""
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            side = np.einsum("nd,nd->n", vectors, self.directions[node]) > self.thresholds[node]
            node = 2 * node + 1 + side
        return node - len(self.thresholds)


def search_leaves(forest: list[ProjectionTree], vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The ``visits`` most promising leaves of all trees, as (tree, leaf).

    One priority queue serves the whole forest. A node's priority is the sum of the squared margins
    by which the vector is on the wrong side of the splits on the way to it.
    """
    margins = [(t.directions @ vector - t.thresholds).tolist() for t in forest]
    queue = [(0.0, tree, 0) for tree in range(len(forest))]
    found = []
    while queue and len(found) < visits:
        wrong, tree, node = heapq.heappop(queue)
        inner = len(margins[tree])
        while node < inner:
            margin = margins[tree][node]
            near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (wrong + margin * margin, tree, far))
            node = near
        found.append((tree, node - inner))
    return found


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled into the unit ball, with one more component that puts them on its surface.

    A query direction (with a zero there) is then closest to the vector of largest inner product.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1, keepdims=True)))
    return np.hstack([scaled, rest])


def nearest_vectors(vectors: DataFrame, queries: Column, key: str = "vec_id",
                    vector: str = "embedding", k: int = 20, trees: int = 4,
                    visited: float = 0.3, sample_rows: int = 16384, leaf_rows: int = 48) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``queries`` holds.

    The result has ``query_id``, ``rank`` (int, from 1), ``key`` and ``score`` (double: the inner
    product of the original vectors), nearest first, ties to the smaller ``key``, without the query's
    own row.

    The trees are fitted on about ``sample_rows`` distinct vectors; every row is put into a leaf of
    each tree. A query looks into the share ``visited`` of all leaves, the most promising first, and
    its candidates there are ranked exactly. That share sets the recall: vectors without any
    clusters need the default for 0.9 or more, real embeddings much less.

    Defined results: vectors that are null, zero, or hold null or non-finite components take no part,
    neither do those whose length differs from the most frequent one; a query with fewer than ``k``
    candidates gets them all; equal vectors are searched once and listed by ``key``; rows that
    repeat a ``key`` count once; an empty table gives an empty table.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(key).alias("_id"), F.col(vector).alias("_vector"),
                           F.coalesce(queries, F.lit(False)).alias("_query"))
            .where(usable(F.col("_vector")) & F.col("_id").isNotNull())
            .withColumn("_node", F.xxhash64("_vector")))
    # Of equal vectors, only the k + 1 smallest keys can be in a result.
    first = Window.partitionBy("_node").orderBy("_id")
    norm = F.sqrt(F.aggregate("_vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    nodes = stored(rows.withColumn("_place", F.rank().over(first)).where(F.col("_place") <= k + 1)
                   .groupBy("_node").agg(F.array_sort(F.collect_set("_id")).alias("_ids"),
                                         F.first("_vector").alias("_vector"))
                   .withColumn("_norm", norm), "distinct-vectors")
    asked = stored(rows.where("_query").select("_id", "_node").distinct(), "vector-queries")
    result = f"query_id long, rank int, {key} long, score double"
    size = nodes.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], result)
    nodes, total = nodes.where(F.size("_vector") == size["n"]), size["count"]
    longest = nodes.agg(F.max("_norm")).first()[0]

    share = F.pmod(F.xxhash64(F.lit(3), "_node"), F.lit(1 << 30)) / (1 << 30)
    sample = nodes.where(share * total < sample_rows).orderBy("_node").select("_node", "_vector").toPandas()
    inside = _lifted(matrix(sample["_vector"]), longest)
    depth = max(0, int(np.log2(max(1, min(total, len(sample) * leaf_rows) / leaf_rows))))
    rng = np.random.default_rng(29)
    forest = [ProjectionTree.fit(inside, depth, rng) for _ in range(trees)]
    visits = max(1, round(visited * trees * 2**depth)) if depth else 1
    tasks = min(trees << depth, max(1, -(-total * trees // TASK_ROWS)))
    per_task = -(-(trees << depth) // tasks)
    shipped = spark.sparkContext.broadcast(
        (forest, sample["_node"].to_numpy(), matrix(sample["_vector"]),
         np.array([(t << depth) + tree.leaves(inside) for t, tree in enumerate(forest)])))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lifted = _lifted(matrix(batch["_vector"]), longest)
            for t, tree in enumerate(shipped.value[0]):
                leaf = (t << depth) + tree.leaves(lifted)
                yield pd.DataFrame({"_task": leaf // per_task, "_leaf": leaf, "_node": batch["_node"],
                                    "_vector": batch["_vector"]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees_, known, seen, seen_leaves = shipped.value
        for batch in batches:
            exact = matrix(batch["_vector"])
            directed = exact / np.linalg.norm(exact, axis=1, keepdims=True)
            scores = exact @ seen.T
            scores[batch["_node"].to_numpy()[:, None] == known] = -np.inf
            for node, vector_, unit, sampled in zip(batch["_node"], batch["_vector"], directed, scores):
                leaves = np.sort([(t << depth) + leaf for t, leaf in
                                  search_leaves(trees_, np.append(unit, 0.0), visits)])
                # No row below the k-th best sample row of these leaves is among their k best.
                visited_ = np.zeros(trees << depth, bool)
                visited_[leaves] = True
                met = sampled[visited_[seen_leaves].any(0)]
                bound = np.partition(met, -k)[-k] if len(met) > k else -np.inf
                task = leaves // per_task
                cuts = np.flatnonzero(np.diff(task, prepend=-1))
                yield pd.DataFrame({"_task": task[cuts], "_asked": node, "_vector": [vector_] * len(cuts),
                                    "_floor": bound - 1e-9, "_leaves": np.split(leaves, cuts[1:])})

    def rank(rows_: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"_asked": np.empty(0, np.int64), "_node": np.empty(0, np.int64),
                             "_score": np.empty(0)})]
        if len(asks) and len(rows_):
            wanted = matrix(asks["_vector"])
            which = np.repeat(np.arange(len(asks)), asks["_leaves"].map(len))
            leaf = np.concatenate(asks["_leaves"].to_numpy())
            floor, asker = asks["_floor"].to_numpy(), asks["_asked"].to_numpy()
            for number, part in rows_.groupby("_leaf"):
                who = which[leaf == number]
                scores = wanted[who] @ matrix(part["_vector"]).T
                if scores.shape[1] > k + 1:
                    limit = np.partition(scores, -k - 1, 1)[:, -k - 1]
                else:
                    limit = np.full(len(who), -np.inf)
                x, y = np.nonzero(scores >= np.maximum(limit, floor[who])[:, None])
                out.append(pd.DataFrame({"_asked": asker[who[x]], "_node": part["_node"].to_numpy()[y],
                                         "_score": scores[x, y]}))
        return pd.concat(out)

    placed = nodes.select("_node", "_vector").mapInPandas(
        place, "_task long, _leaf long, _node long, _vector array<float>")
    wanted = (nodes.select("_node", "_vector").join(asked.select("_node").distinct(), "_node", "left_semi")
              .mapInPandas(search, "_task long, _asked long, _vector array<float>, _floor double, "
                                   "_leaves array<long>"))
    found = (placed.groupBy("_task").cogroup(wanted.groupBy("_task"))
             .applyInPandas(rank, "_asked long, _node long, _score double")
             .groupBy("_asked", "_node").agg(F.max("_score").alias("_score"))
             .join(nodes.select("_node", "_ids"), "_node")
             .select("_asked", (-F.col("_score")).alias("_minus"), F.explode("_ids").alias("_id")))
    best = Window.partitionBy("_asked").orderBy("_minus", "_id")
    lists = (found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1)
             .groupBy("_asked").agg(F.array_sort(F.collect_list(F.struct("_minus", "_id"))).alias("_best")))
    return (asked.join(lists, F.col("_node") == F.col("_asked"))
            .withColumn("_best", F.slice(F.filter("_best", lambda x: x["_id"] != F.col("_id")), 1, k))
            .select(F.col("_id").alias("query_id"), F.posexplode("_best").alias("_at", "_hit"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_hit._id").alias(key),
                    (-F.col("_hit._minus")).alias("score")))
