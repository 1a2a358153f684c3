"""Text operators on small made-up documents, against brute force and reference libraries."""

import collections
import itertools
import math
import os
import re
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from icuwave.llm import (backoff_model, boilerplate_lines, byte_bpe, jaccard_join, language_id,
                         licenses, source_mix, toxicity)
from icuwave.llm.queries import BYTE_BPE_SPLIT

DOCS = "doc_id long, text string, source string, _other string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: random words, edited copies of some, repeated rows, nulls, one long text."""
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}é" for i in range(300)]
    rows = []
    for i in range(60):
        text = [vocabulary[k] for k in rng.integers(0, 300, 80)]
        rows.append((3 * i, " ".join(text), f"s{i % 3}", "x"))
        for j in range(i % 4):
            for k in rng.integers(0, 80, j):
                text[k] = "edited"
            rows.append((3 * i + j + 200, "\t".join(text).upper(), None, "x"))
    long = " ".join(vocabulary[k] for k in rng.integers(0, 300, 30_000))
    rows += [(900, None, "s0", "x"), (901, "", "s0", "x"), (902, " \n", None, None), (903, "one two", "s1", "x"),
             (904, "One  two", "s1", "x"), (905, long, "s1", "x"), (905, long, "s1", "x"), (None, "alone", "s1", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 50)])
def test_jaccard_components_match_all_pairs(docs, size, percent):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = words(r.text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    leader = list(range(len(rows)))

    def find(i):
        return i if leader[i] == i else find(leader[i])

    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            leader[find(j)] = find(i)
    least = collections.defaultdict(lambda: math.inf)
    for i, r in enumerate(rows):
        least[find(i)] = min(least[find(i)], math.inf if r.doc_id is None else r.doc_id)
    want = sorted((str(r.doc_id), len(s), str(None if least[find(i)] == math.inf else least[find(i)]))
                  for i, (r, s) in enumerate(zip(rows, sets)))
    got = jaccard_join.jaccard_components(docs, size=size, percent=percent)
    assert got.columns == ["doc_id", "source", "_other", "n_shingles", "component_id"]
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == want


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    groups = jaccard_join.jaccard_components(docs).where("n_shingles > 0")
    ids = [r.doc_id for r in kept.collect() if words(r.text)]
    assert sorted(map(str, ids)) == sorted(str(r[0]) for r in groups.select("component_id").distinct().collect())
    assert kept.where(F.trim(F.coalesce("text", F.lit("")), F.lit(" \n")) == "").count() == 3


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "Another  text"), (7, "a third"), (7, "a fourth"),
            (8, "a fourth")]
    kept = jaccard_join.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.text.lower().split()) for r in kept.collect())
    assert got == [(0, ["another", "text"]), (0, ["one", "text"]), (7, ["a", "fourth"]), (7, ["a", "third"])]


def test_stored_order_does_not_depend_on_file_sizes(spark, scratch):
    ordered = spark.range(0, 4000, 1, 4).select("id", F.expr("repeat(uuid(), int(1 + id / 1000))").alias("text"))
    ordered.write.parquet(f"{scratch}/docs")
    back = spark.read.parquet(f"{scratch}/docs")
    corpus_pipeline.in_stored_order(back).write.parquet(f"{scratch}/again")
    again = spark.read.parquet(f"{scratch}/again").orderBy("position")
    assert [r.id for r in again.select("id").collect()] == list(range(4000))


def test_language_model_matches_direct_count(docs):
    rows = docs.where("doc_id is not null").collect()
    learn = {r.doc_id: r.doc_id % 2 == 0 for r in rows}
    single, double = collections.Counter(), collections.Counter()
    for r in rows:
        if learn[r.doc_id]:
            tokens = words(r.text) + [None]
            single.update(tokens)
            double.update(zip([0] + tokens, tokens))
    total, distinct = sum(single.values()), len(single)
    got = backoff_model.score_texts(docs.where("doc_id is not null").withColumn(
        "learn", F.col("doc_id") % 2 == 0), "learn")
    by_id = {r.doc_id: r for r in got.collect()}
    for r in rows:
        tokens, base, score = words(r.text) + [None], 0.0, 0.0
        for before, word in zip([0] + tokens, tokens):
            p = (single[word] + 1) / (total + distinct + 1)
            seen = single[None] if before == 0 else single[before]
            base += math.log10(p)
            score += math.log10(0.4 * double[before, word] / seen + 0.6 * p if seen else p)
        assert by_id[r.doc_id].n_tokens == len(tokens)
        assert by_id[r.doc_id].base_score == pytest.approx(base)
        assert by_id[r.doc_id].score == pytest.approx(score)


def test_byte_bpe_equals_reference_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with rank files")
    texts = [None, "", " ", "I'll  go\r\n\n now<|endoftext|>", "é日本" * 90, "ab" * 400, "the" * 43, "x" * 128]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, token_ids int")
    rows = byte_bpe.decode_column(byte_bpe.encode_column(df, path, BYTE_BPE_SPLIT), path).collect()
    with open(path, "rb") as file:
        ranks = byte_bpe.Vocabulary(file.read()).ranks
    other = tiktoken.Encoding("own", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in rows:
        assert r.token_ids == other.encode_ordinary(texts[r.i] or "")
        assert bytes(r.decoded).decode() == (texts[r.i] or "")


def test_boilerplate_lines_go_and_others_stay(spark):
    rows = [(i, "a.example", f"Menu \nstory {i}\n\nMenu") for i in range(40)]
    rows += [(90, "b.example", "Menu\nonly here"), (91, None, "Menu"), (92, "a.example", None), (93, "a.example", "Menu")]
    out = boilerplate_lines.drop_boilerplate_lines(spark.createDataFrame(rows, "id int, host string, text string"))
    got = {r.id: (r.text, r.lines_dropped) for r in out.collect()}
    assert got[7] == ("story 7\n", 2) and got[93] == ("", 1)
    assert got[90] == ("Menu\nonly here", 0) and got[91] == ("Menu", 0) and got[92] == (None, 0)


def test_copies_of_a_page_keep_their_lines(spark):
    rows = [(i, "a.example", f"Menu\nstory {i}") for i in range(20)]
    rows += [(i, "a.example", "Menu\nfirst line\nsecond line") for i in range(20, 40)] + [(40, "a.example", "Menu\n")]
    df = spark.createDataFrame(rows, "id int, host string, text string")
    got = {r.id: r.text for r in boilerplate_lines.drop_boilerplate_lines(df).collect()}
    assert got[7] == "story 7" and got[20] == got[39] == "first line\nsecond line" and got[40] == ""
    kept = {r.id: (r.text, r.lines_dropped)
            for r in boilerplate_lines.drop_boilerplate_lines(df, keep_emptied=True).collect()}
    assert kept[40] == ("Menu\n", 0) and kept[39] == ("first line\nsecond line", 1)


def test_html_text_has_one_line_per_block(spark):
    page = "<html><head><STYLE>p{}</style></head><body><!-- a --><p>One <b>bold</b> &amp; x</p>\n<div>Two<br>3</div></body>"
    row = spark.range(1).select(boilerplate_lines.html_text(F.lit(page)).alias("t"),
                                boilerplate_lines.url_host(F.lit("https://me@Www.A.example:80/x?y")).alias("h")).first()
    assert row.t == "One bold & x\nTwo\n3" and row.h == "www.a.example"


def test_mixed_sources_stay_within_one_block_of_their_share(spark):
    rows = [(i, "a" if i < 600 else "b" if i < 900 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, source string")
    out = source_mix.mix_sources(df, {"a": 5, "b": 3}, other_parts=2, block_rows=4).orderBy("mix_position").collect()
    assert sorted(r.id for r in out) == list(range(1000))
    shares, seen = {"a": 0.5, "b": 0.3, None: 0.2}, collections.Counter()
    for n, r in enumerate(out[:1000 // 2], 1):
        seen[r.source] += 1
        if n % 4 == 0:
            assert all(abs(seen[s] - n * w) < 4 for s, w in shares.items())
    empty = source_mix.mix_sources(df.limit(0), {"a": 1})
    assert empty.count() == 0


def test_small_sources_get_the_square_roots_of_their_sizes(spark):
    sizes = {"hot": 4000, None: 400} | {f"s{i}": 4 for i in range(1000)} | {f"t{i}": 1 for i in range(1000)}
    df = spark.createDataFrame([(s,) for s, n in sizes.items() for _ in range(n)], "source string")
    out = source_mix.mix_sources(df, source_mix.temperature_parts(df)).orderBy("mix_position").collect()
    assert collections.Counter(r.source for r in out) == sizes
    seen = collections.Counter((r.source or "null")[0] for r in out[:1500])
    total = 4000 ** 0.5 + 20 + 2000 + 1000
    for kind, weight in {"h": 4000 ** 0.5, "n": 20, "s": 2000, "t": 1000}.items():
        assert abs(seen[kind] - 1500 * weight / total) <= 20


def test_whole_licenses_and_notices_are_found(spark):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").orderBy(F.length("license_text").desc()).first().license_text
    british = mit.replace("<year> <copyright holders>", "2031 An Invented Name").replace("sublicense", "sub-licence").upper()
    rows = [(1, british), (2, "Text.\nReleased under the MIT licence!"), (3, mit + " and more"), (4, None), (5, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "id int, text string"), known)
    assert sorted((r.id, r.line, r.license_id) for r in got.collect()) == [(1, None, "MIT"), (2, 2, "MIT")]


def test_full_texts_and_usual_notices_of_every_license_are_known(spark):
    known = licenses.known_licenses(spark)
    folder = resources.files("icuwave.llm") / "license_texts"
    texts = {i: (folder / f"{i}.txt").read_text() for i in (
        "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0",
        "Artistic-1.0-Perl")}
    terms = texts["GPL-2.0-only"].split("How to Apply")[0]
    notices = {"Released under the Apache License 2.0": "Apache-2.0", "Distributed under the BSD 3-Clause License.": "BSD-3-Clause",
               "This software is released under GPLv3 or later": "GPL-3.0-or-later", "SPDX-License-Identifier: ISC": "ISC",
               "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only"}
    rows = [*((i, text) for i, text in texts.items()), ("GPL-2.0-only", terms), *((i, text) for text, i in notices.items())]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "id string, text string"), known).where("line is null")
    found = sorted((r[0], r[1]) for r in got.select("id", "license_id").collect())
    assert found == sorted((i, i) for i, _ in rows)


def test_license_scan_of_odd_rows(spark):
    known = licenses.known_licenses(spark).union(spark.createDataFrame([("Blank", "--")], "a string, b string"))
    notice = "Released under the MIT License."
    long = "\n".join(["some words, and more"] * 50_000 + [notice])
    rows = [(1, notice, "x"), (1, notice, "x"), (None, f"(c) 2031 An Invented Name\n\n{notice}\r\n", None),
            (2, long, "x"), (3, "-- !\n", "x")]
    docs = spark.createDataFrame(rows, "id int, text string, line string")
    got = licenses.scan_licenses(docs, known)
    assert got.columns == ["id", "line", "license_id", "digest"]
    assert sorted((r.id or 0, r.line, r.license_id) for r in got.collect()) == [
        (0, None, "MIT"), (1, None, "MIT"), (1, None, "MIT"), (2, 50_001, "MIT")]
    assert licenses.scan_licenses(docs.where("false"), known).isEmpty()


def test_language_is_learnt_and_empty_texts_have_none(spark):
    rng = np.random.default_rng(2)
    parts = {"aa": ["ko", "ra", "mi", "tu"], "bb": ["schl", "ung", "ein", "ber"]}
    rows = [(i, "".join(p[k] + " " * int(k == 0) for k in rng.integers(0, 4, 60)), lang)
            for i in range(80) for lang, p in parts.items()]
    df = spark.createDataFrame(rows, "id int, text string, lang string")
    model = language_id.train_language_model(df.where("id < 60"))
    held = language_id.with_language(df.where("id >= 60"), model)
    assert held.where("lang = lang_pred").count() >= 38
    odd = language_id.with_language(spark.createDataFrame([(None,), ("12 !",), ("",)], "text string"), model)
    assert {r.lang_pred for r in odd.collect()} == {"und"}


def test_sure_predictions_replace_wrong_languages(spark):
    rng = np.random.default_rng(5)
    parts = {"aa": ["ko", "ra", "mi", "tu"], "bb": ["schl", "ung", "ein", "ber"]}
    rows = [(f"{lang}{i}", "".join(p[k] + " " * int(k == 0) for k in rng.integers(0, 4, 60)), lang)
            for i in range(300) for lang, p in parts.items()]
    # Made up for the test: two wrong languages, a missing one, and a text without letters.
    rows[0], rows[1], rows[2] = (*rows[0][:2], "bb"), (*rows[1][:2], "aa"), (*rows[2][:2], None)
    df = spark.createDataFrame(rows + [("none", "12 !", "aa")], "id string, text string, lang string")
    got = corpus_pipeline.identify_language(spark, df, "").collect()
    assert len(got) == 600 and all(r.id.startswith(r.lang) for r in got)


def test_toxic_texts_score_higher(spark):
    rng = np.random.default_rng(3)
    plain = [f"word{k}" for k in range(50)]
    rows = []
    for i in range(600):  # made-up texts; every fifth one holds insults
        text = [plain[k] for k in rng.integers(0, 50, 40)]
        if i % 5 == 0:
            text[7] = text[21] = ["idiot,", "vermin", "zorgling"][i % 3]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df.drop("toxic"), df.where("doc_id < 500").select("doc_id", "toxic"))
    out = toxicity.with_toxicity(df.where("doc_id >= 500"), model)
    assert out.where("(score >= 0.5) = (toxic = 1)").count() >= 97
    assert toxicity.with_toxicity(spark.createDataFrame([(None,)], "text string"), model).first().score < 0.5
