"""Clustering on small made-up vectors, against a plain computation in whole numbers."""

import hashlib
import itertools
import math

import numpy as np
import pytest

from icuwave.llm.zone_clusters import candidate_centroids, cluster_vectors, hilbert_keys


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_a_box_keeps_every_nearest_centroid():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-50, 50, (30, 4))
    for _ in range(100):
        low = rng.integers(-50, 50, 4)
        high = low + rng.integers(0, 20, 4)
        inside = rng.integers(low, high + 1, (200, 4))
        nearest = ((inside[:, None] - centroids)**2).sum(2).argmin(1)
        assert set(nearest) <= set(candidate_centroids(low, high, centroids).tolist())


def brute_force(vectors, dims, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    for final in [False] * rounds + [True]:
        found = []
        for i, v in kept:
            distances = [sum((a - b)**2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances)))
        for c in range(0 if final else len(centroids)):
            mine = [v for (_, v), f in zip(kept, found) if f[1] == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    total = {c: sum(f[2] for f in found if f[1] == c) for c in range(len(centroids))}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, total[c], sum(total.values()), digests[c]) for i, c, d in found), key=repr)


@pytest.mark.parametrize("spread", [0.3, 300_000.0])
def test_clusters_match_a_plain_computation(spark, spread):
    rng = np.random.default_rng(5)
    made = [(i, rng.normal(0, spread / 4, 6).clip(-spread, spread).tolist()) for i in range(300)]
    made += [(1000 + i, made[0][1]) for i in range(200)] + [made[7], made[7], (None, made[3][1])]
    odd = [(2000, None), (2001, [1.0] * 5), (2002, [1.0] * 5 + [None]), (2003, [math.nan] * 6), (2004, [math.inf] * 6),
           (2005, [0.0] * 6), (2006, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in made + odd],
                                  "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    found = cluster_vectors(table, dims=6, k=12, rounds=3, block=32)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(made + odd, 6, 12, 3)


def test_few_large_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [1.0, 2.0]), (2, [1e30, 0.0]), (3, [0.0, 0.0])]
    found = {r.vec_id: (r.cluster is None, r.distance) for r in cluster_vectors(
        spark.createDataFrame(rows, schema), dims=2).collect()}
    assert found == {1: (False, 0), 2: (True, None), 3: (False, 0)}
    assert cluster_vectors(spark.createDataFrame([], schema), dims=2).isEmpty()
