"""Operators on tables whose columns are named like their own, and on very large counts and sets."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from icuwave.llm import (backoff_model, boilerplate_lines, exchange, jaccard_join, language_id, licenses,
                         near_vectors, source_mix)

OPERATORS = {
    "components": jaccard_join.jaccard_components,
    "one per component": jaccard_join.keep_one_per_component,
    "lines": lambda t: boilerplate_lines.drop_boilerplate_lines(t, host="source"),
    "mix": lambda t: source_mix.mix_sources(t, {"a": 2, "b": 1}),
    "model": lambda t: backoff_model.score_texts(t, "_learn"),
    "licences": lambda t: licenses.scan_licenses(t, t.sparkSession.createDataFrame(
        [("T", "made up text 1")], "license_id string, license_text string")),
    "language": lambda t: language_id.with_language(t, None),
    "vectors": near_vectors.near_vector_components,
}
NAMES = ["_text", "_node", "_set", "_site", "_group", "_row", "_digests", "_language", "_part", "_block", "_key"]


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_of_any_name_stay(spark, name):
    rows = [(i, f"made up text {i // 2}", "ab"[i % 2], [1.0, float(i // 2)], "x", True) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, embedding array<double>, "
                                  "label string, _learn boolean").withColumn("vec_id", F.col("doc_id"))
    table = table.withColumns({c: F.lit(f"{c}!") for c in NAMES})
    found = OPERATORS[name](table)
    rows = found.collect()
    assert all(r[c] == f"{c}!" for r in rows for c in NAMES)
    assert len({r.doc_id for r in rows}) == {"one per component": 4, "licences": 2}.get(name, 8)


def test_totals_are_whole_above_32_bits(spark):
    blocked = spark.createDataFrame([(0,), (1,), (2,)], "_block int")

    def features(rows):
        return np.array([5, 2**63], np.uint64), np.array([2**32 - 1, 7], np.uint32)

    totals = exchange.corpus_totals(blocked, 3, features).toPandas()
    assert exchange.read_totals(totals[totals["_block"] == 1]).tolist() == [3 * (2**32 - 1), 21]


def test_two_hops_give_the_totals_of_one(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, int(v)) for i in range(11) for v in rng.integers(0, 400, 60)]
    blocked = spark.createDataFrame(rows, "_block int, value long")

    def features(rows):
        keys, counts = np.unique(rows["value"].to_numpy().astype(np.uint64) * np.uint64(2**55 + 1), return_counts=True)
        return keys, counts.astype(np.uint32)

    def totals():
        found = exchange.corpus_totals(blocked, 11, features).toPandas()
        return {block: (exchange.read_totals(part).tolist(), part["_odd"].sum(), part["_odd_total"].sum(), len(part))
                for block, part in found.groupby("_block")}

    one = totals()
    monkeypatch.setattr(exchange, "ONE_HOP_BLOCKS", 1)
    two = totals()
    assert {b: t[:3] for b, t in one.items()} == {b: t[:3] for b, t in two.items()}
    assert [t[3] for t in one.values()] == [11] * 11 and [t[3] for t in two.values()] == [4] * 11
    counts = collections.Counter(v for _, v in rows)
    assert all(t[0] == [counts[v] for v in sorted({v for b, v in rows if b == block})] for block, t in two.items())


def test_texts_with_null_keys_spread_over_blocks(spark):
    docs = spark.createDataFrame([(None, f"made up text {i}") for i in range(200)], "doc_id long, text string")
    blocked, blocks = exchange.with_blocks(docs, "text", F.col("doc_id"))
    assert blocked.select("_block").distinct().count() == blocks > 1


def test_large_groups_of_long_near_copies_are_joined_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in range(3000)]
    texts = []
    for i in range(40):
        text = list(base)
        for k in rng.integers(0, 3000, 20):
            text[k] = f"edit{i}"
        texts.append((i, " ".join(text)))
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", 20_000)
    found = jaccard_join.jaccard_components(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_tree_finds_all_links():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 300))).astype(np.uint64) for _ in range(60)]
    sets += [s[rng.random(len(s)) > 0.03] for s in sets if len(s) > 40]
    has, weight = jaccard_join._shared_items(sets)
    size = np.array([len(s) for s in sets])
    every = np.arange(len(sets))
    for percent in (30, 80, 100):
        found = {(int(i), int(j)) for i, others in jaccard_join.PrefixTree(has, weight, size, every).links(every, percent)
                 for j in others if i != j}
        want = {(i, j) for i in every.tolist() for j in every.tolist()
                if i != j and 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))}
        assert found == want


def test_documents_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]
