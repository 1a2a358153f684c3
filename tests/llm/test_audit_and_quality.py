"""The filter audit and the quality rules on small made-up documents, against brute force."""

import collections
import itertools
import math
import re

import pytest
from pyspark.sql import functions as F

from icuwave.llm import filter_audit, quality_rules

SCHEMA = "doc_id long, text string, lang string, mask string, row string, found string, id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that fail each combination of rules, copies, repeated rows, nulls, a long text."""
    distinct = " ".join(f"w{i}" for i in range(220))
    texts = [distinct, distinct + " | x", distinct.upper(), "same word " * 120, "Short TEXT $", "short", "", None,
             " \n\t", "same same\nsame same\n\nother line\nsame same", distinct + "\n" + distinct,
             "éé 😀 ### && <a> " * 30, " ".join(f"w{i % 5000}" for i in range(40_000))]
    ids = itertools.count(10)
    made = [(next(ids), text, lang) for lang in ("en", "de", None, "") for text in texts + texts[:3]]
    made += [made[0], made[0], (None, distinct, "en"), (None, "short", "en"), (1, "short", "fr")]
    return [(*r, "x", "y", "z", "v") for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_audit_matches_applying_every_order(spark, rows, docs):
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(10, 60)] + [(12, 1, 1), (13, None, None), (None, 1, 1)]
    first = {}
    for key, text, *_ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    facts = []
    for key, text, lang, *_ in rows:
        text, w = text or "", words(text)
        failed = {name for name, bad in {
            "A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": key is not None and first[text] < key}.items() if bad}
        mine = [m for m in labels if m[0] is not None and m[0] == key]
        facts.append((lang or "", failed, any(m[1] == 1 for m in mine), any(m[2] == 1 for m in mine)))
    want = {}
    for part in {f[0] for f in facts}:
        removed_by = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = [f for f in facts if f[0] == part]
            out = []
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                failing = [f for f in facts if f[0] == part and name in f[1]]
                left = [f for f in left if name not in f[1]]
                removed_by[name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(f[1] == {name} for f in failing),
                    sum(f[2] for f in gone), sum(f[3] for f in gone))
        for (p, order, step), counts in want.items():
            if p == part:
                want[p, order, step] = (*counts, removed_by[order[step - 1]])
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost,
                                              r.toxic_lost, r.shapley) for r in found.collect()}
    assert got == want and len(got) == 600 * 4
    assert filter_audit.audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def test_packed_outcomes_do_not_overflow():
    total = sum(x * (2**62 // 32) for x in filter_audit.packed_outcomes())
    assert filter_audit._unpack(total).max() < 2**62
    assert filter_audit._unpack(total)[:, 1].min() > 0


def repeated(w):
    places = collections.defaultdict(list)
    for i in range(len(w) - 7):
        places[tuple(w[i:i + 8])].append(i)
    return len({i + j for at in places.values() if len(at) > 1 for i in at for j in range(8)})


def test_quality_counts_and_ratios_match_brute_force(spark, rows, docs):
    marked = docs.withColumn("trusted", F.startswith("text", F.lit("w0 ")))
    ratios = quality_rules.log_ratios(marked, buckets=64)
    found = quality_rules.judge_quality(docs, ratios, min_ratio=0).collect()
    assert len(found) == len(rows)
    assert "text" not in found[0] and found[0].found == "z" and found[0].row == "y"

    grams = {r[0]: r[1] for r in spark.createDataFrame(
        [(w,) for w in {x for r in rows for x in words(r[1])}], "w string").select("w", F.xxhash64("w")).collect()}
    pairs = {(a, b) for r in rows for a, b in zip(words(r[1]), [*words(r[1])[1:], None])}
    hashes = {(r.a, r.b): r.h for r in spark.createDataFrame(
        [(a, b, grams[a], grams.get(b)) for a, b in pairs], "a string, b string, x long, y long")
        .select("a", "b", F.xxhash64("x", "y").alias("h")).collect()}

    def buckets(text):
        w = words(text)
        return [grams[x] % 64 for x in w] + [hashes[p] % 64 for p in zip(w, [*w[1:], None])]

    good, raw = collections.Counter(), collections.Counter()
    for r in rows:
        raw.update(buckets(r[1]))
        good.update(buckets(r[1]) if (r[1] or "").startswith("w0 ") else [])
    expected = [math.log((good[b] + 1) / (good.total() + 64)) - math.log((raw[b] + 1) / (raw.total() + 64))
                for b in range(64)]
    assert ratios == pytest.approx(expected)

    want = collections.Counter()
    for r in rows:
        text, w = r[1] or "", words(r[1])
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(w) < 20 or 100 * repeated(w) > 30 * len(w)
        ratio = sum(expected[b] for b in buckets(text)) / (2 * len(w)) if w else None
        want[(r[0], len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
              repeated(w), failed, not failed and ratio >= 0, ratio and round(ratio, 9))] += 1
    got = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                               r.base_failed, r.kept, r.ratio and round(r.ratio, 9)) for r in found)
    assert got == want
    assert {r.kept for r in found if not r.base_failed} == {True, False}


def test_quality_of_an_empty_table(spark, docs):
    none = docs.limit(0).withColumn("trusted", F.lit(True))
    ratios = quality_rules.log_ratios(none, buckets=8)
    assert ratios == [0.0] * 8
    assert quality_rules.judge_quality(none, ratios).isEmpty()
