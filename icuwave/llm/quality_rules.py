"""Keeps documents that read like a trusted collection, by rules and a likelihood ratio."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuwave.llm.text import bound, text_words

_RESULT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
           "kept", "ratio")


def _joined(hashes: Column, step: int) -> Column:
    """Hashes of each element and the one ``step`` places on, null beyond the end."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def repeated_words(pairs: Column) -> Column:
    """Number of words inside runs of eight words that a text holds twice or more, the first
    occurrence included. ``pairs`` has the hash of each word and its successor."""

    def starts(placed: Column) -> Column:
        """Places of runs that have an equal neighbour when runs are in order of their hashes."""
        equal = F.filter(placed, lambda run, i: (run["h"] == F.get(placed, i + 1)["h"])
                         | ((i > 0) & (run["h"] == F.get(placed, F.greatest(i - 1, F.lit(0)))["h"])))
        return F.sort_array(F.transform(equal, lambda run: run["at"]))

    def covered(places: Column) -> Column:
        """Each run covers its words up to the next run's start."""
        steps = F.transform(places, lambda at, i: F.least(
            F.lit(8), F.coalesce(F.get(places, i + 1) - at, F.lit(8))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs),
                      bound(bound(placed, starts), covered)).otherwise(0)

    eights = bound(bound(pairs, lambda h: _joined(h, 2)), lambda h: _joined(h, 4))
    return bound(F.slice(eights, 1, F.greatest(F.size(pairs) - 7, F.lit(0))), count)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def log_ratios(texts: DataFrame, text: str = "text", trusted: str = "trusted",
               buckets: int = 1 << 14) -> list[float]:
    """Per hash bucket, the log of its probability in trusted texts over that in all texts.

    Both are multinomials over the words and word pairs of whole texts (the last word is paired with
    the end), with one added to each bucket. ``trusted`` is a boolean column; null counts as false.
    The result has ``buckets`` values, whatever the table's size; counts are summed in each task
    before they are shuffled.
    """
    grams = bound(_word_hashes(text_words(F.col(text))), lambda h: F.concat(h, _joined(h, 1)))
    counts = {bucket: (good, raw) for bucket, good, raw in
              texts.select(F.col(trusted).alias("good"), F.explode(grams).alias("gram"))
              .groupBy(F.pmod("gram", F.lit(buckets)).cast("int"))
              .agg(F.count_if("good"), F.count("*")).collect()}
    all_good = sum(good for good, _ in counts.values()) + buckets
    all_raw = sum(raw for _, raw in counts.values()) + buckets
    pairs = (counts.get(b, (0, 0)) for b in range(buckets))
    return [math.log((good + 1) / all_good) - math.log((raw + 1) / all_raw) for good, raw in pairs]


def judge_quality(docs: DataFrame, ratios: list[float], text: str = "text", min_ratio: float = -0.05,
                  min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Judges every document by two rules and by its mean log-likelihood ratio.

    ``ratios`` come from :func:`log_ratios`. The result has the columns of ``docs`` without
    ``text``, and

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
      ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
      in runs of eight that the text holds twice or more), all long;
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them
      repeated;
    * ``ratio``: the mean of ``ratios`` over the text's words and word pairs, null without words. At
      -0.05, the default of ``min_ratio``, each is 5 % less likely in trusted texts than in all;
    * ``kept``: the rules hold and ``ratio`` is at least ``min_ratio``.

    Defined results: null and blank texts have no words and are not kept; equal texts get equal
    verdicts; repeated rows stay; an empty table gives an empty table. Columns already called like
    a new one are replaced. No row depends on another one, so nothing is shuffled here.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    # Text of numbers rather than one literal each: the planner folds it into one array.
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def weight(gram: Column) -> Column:
        return F.get(table, F.pmod(gram, F.lit(len(ratios))).cast("int"))

    def judged(words: Column, hashes: Column, pairs: Column) -> Column:
        weights = F.concat(F.transform(hashes, weight), F.transform(pairs, weight))
        total = F.aggregate(weights, F.lit(0.0), lambda sum_, x: sum_ + x)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(pairs).cast("long").alias("n_repeat_words"),
            (total / F.nullif(2 * F.size(words), F.lit(0))).alias("ratio"))

    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    judged_text = F.struct(
        bound(text_words(content), lambda words: bound(_word_hashes(words), lambda hashes: bound(
            _joined(hashes, 1), lambda pairs: judged(words, hashes, pairs)))).alias("words"),
        F.regexp_count(content, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in _RESULT]
    # Two structs, so that no name of the caller's can clash.
    facts = docs.select(F.struct(*others).alias("row"), judged_text.alias("found")).select(
        "row", "found.words.*", "found.n_symbols", "found.n_dup_lines")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    alike = F.coalesce(F.col("ratio") >= min_ratio, F.lit(False))
    return (facts.withColumn("base_failed", failed).withColumn("kept", ~failed & alike)
            .select("row.*", *_RESULT))
