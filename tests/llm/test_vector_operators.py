"""Embedding operators on small made-up vectors, against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from icuwave.llm.near_vectors import bucket_keys, near_vector_components, table_shape
from icuwave.llm.rp_forest import nearest_vectors


@pytest.fixture(scope="module")
def table(spark):
    """Random vectors of several lengths, near copies, equal ones, and rows that cannot link."""
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16)) * rng.uniform(0.5, 2, (300, 1))
    base[50:120] = base[0] + rng.standard_normal((70, 16)) * 0.05
    base[120:150] = base[1]
    rows = [(i, v.tolist(), i % 2 if i < 50 else 0) for i, v in enumerate(base)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0),
             (404, base[0].tolist(), None), (405, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def _usable(rows):
    rows = [r for r in rows if r.embedding and len(r.embedding) == 16 and None not in r.embedding]
    rows = [r for r in rows if np.isfinite(r.embedding).all() and np.any(r.embedding)]
    return rows, np.array([r.embedding for r in rows], float)


def test_links_match_all_pairs(table):
    rows, m = _usable([r for r in table.collect() if r.label is not None])
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    label = np.array([r.label for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in near_vector_components(table).collect()}
    assert len(got) == table.count()
    for r, row in zip(rows, linked):
        assert got[r.vec_id].n_links == row.sum()
    groups = {r.vec_id for r in got.values() if r.kept}
    assert {r.component_id for r in got.values()} == groups
    assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 406))


@pytest.mark.parametrize("vectors", [100, 10_000, 100_000_000])
def test_hash_tables_find_pairs_and_part_strangers(vectors):
    """Four times the vectors need under eight times the comparisons, at equal recall."""
    tables, projections = table_shape(vectors, 0.93, 0.95, 2.2)
    rng = np.random.default_rng(3)
    unit = np.linalg.qr(rng.standard_normal((2000, 64, 2)))[0]
    a, stranger = unit[..., 0], unit[..., 1]
    close = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * stranger
    keys, near, far = (bucket_keys(x, tables, projections, 2.2) for x in (a, close, stranger))
    assert (keys == near).any(1).mean() > 0.93
    assert (keys == far).mean() * vectors < 60
    assert 4 * table_shape(4 * vectors, 0.93, 0.95, 2.2)[0] < 8 * tables


def test_nearest_vectors_are_found_and_ordered(table):
    rows, m = _usable(table.collect())
    ids = np.array([r.vec_id for r in rows])
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).toPandas().sort_values(["query_id", "rank"])
    found = total = 0
    for i, part in got.groupby("query_id"):
        scores = m @ m[ids == i][0]
        assert np.allclose(part["score"], [scores[ids == j][0] for j in part["vec_id"]])
        assert list(part["rank"]) == [1, 2, 3, 4, 5] and (np.diff(part["score"]) <= 1e-9).all()
        order = [j for j in ids[np.lexsort((ids, -scores.round(9)))] if j != i][:5]
        found, total = found + len(set(order) & set(part["vec_id"])), total + 5
    assert found >= 0.9 * total
    few = nearest_vectors(table.where("vec_id in (0, 2, 4)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_few_visited_leaves_still_give_full_lists(spark):
    rng = np.random.default_rng(8)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 16)))],
                                  "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, visited=0.03)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}
    assert found.select("query_id").distinct().count() == 150
