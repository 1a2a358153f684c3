"""Shows how text filters interact: what each one removes in every possible order."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuwave.llm.shared import stored
from icuwave.llm.text import bound, text_words

FILTERS = "ABCDE"
_ORDERS = ["".join(order) for order in permutations(FILTERS)]
_STEPS = [(order, step) for order in _ORDERS for step in range(len(order))]
# What a field counts, in this order for each step of each order.
_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")


def _outcomes(mask: int) -> list[int]:
    """For every step of every order, 0 or 1 per outcome of a document that fails ``mask``'s filters."""
    found = []
    for order, step in _STEPS:
        fails = [mask >> FILTERS.index(name) & 1 for name in order[:step + 1]]
        earlier = any(fails[:-1])
        found += [not any(fails), fails[-1] and not earlier, fails[-1] and earlier,
                  mask == 1 << FILTERS.index(order[step])]
    return [int(x) for x in found]


def packed_outcomes() -> list[int]:
    """For each set of failed filters, all its outcomes as one integer of 64-bit fields.

    A sum of fewer than 2**64 such integers cannot carry from one field into the next.
    """
    return [int.from_bytes(np.array(_outcomes(mask), "<u8").tobytes(), "little")
            for mask in range(1 << len(FILTERS))]


def _unpack(total: int) -> np.ndarray:
    """Counts by step and outcome of a sum of packed integers."""
    fields = len(_STEPS) * len(_OUTCOMES)
    return np.frombuffer(total.to_bytes(8 * fields, "little"), "<i8").reshape(len(_STEPS), -1)


def _report(rows: pd.DataFrame, packed: list[int]) -> pd.DataFrame:
    """The 600 rows of one part, from its documents counted by failed filters and labels."""
    def total(chosen: pd.DataFrame) -> np.ndarray:
        return _unpack(sum(packed[mask] * n for mask, n in zip(chosen["mask"].tolist(), chosen["n"].tolist())))

    counts = pd.DataFrame(total(rows), columns=_OUTCOMES)
    removed = _OUTCOMES.index("removed")
    order, step = zip(*_STEPS)
    letter = pd.Series([o[s] for o, s in _STEPS])
    return counts.assign(
        part=rows["part"].iat[0], filter_order=order, step=np.array(step, np.int32) + 1,
        good_lost=total(rows[rows["good"]])[:, removed], toxic_lost=total(rows[rows["toxic"]])[:, removed],
        shapley=counts["removed"].groupby(letter).transform("sum"))


def failed_rules(text: Column) -> Column:
    """Bits of the rules that a text fails on its own: under 200 words (A), fewer than half of them
    distinct (B), over 3 % capitals A-Z (C), any of ``#$%&*|`` (D)."""
    content = F.coalesce(text, F.lit(""))
    capitals = F.regexp_count(content, F.lit("[A-Z]"))
    by_words = bound(text_words(text), lambda words: F.when(F.size(words) < 200, 1).otherwise(0)
                     + F.when(100 * F.size(F.array_distinct(words)) < 50 * F.size(words), 2).otherwise(0))
    return (by_words + F.when(100 * capitals.cast("long") > 3 * F.length(content), 4).otherwise(0)
            + F.when(content.rlike(r"[#$%&*|]"), 8).otherwise(0))


def audit_filters(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  part: str = "lang") -> DataFrame:
    """What five filters remove from each part of a corpus, for all 120 orders of applying them.

    The filters are those of :func:`failed_rules` and E: the text equals that of a row with a
    smaller ``key``, removed or not. The result has one row per value of ``part`` (null counts as the
    empty string), ``filter_order`` and ``step`` (1 to 5), with these counts of documents, as long:

    * ``kept`` after the step, and ``removed`` by it;
    * ``redundant``: failing its filter, but removed earlier; ``unique_fails``: failing it only;
    * ``good_lost`` and ``toxic_lost``: removed here although ``labels`` has ``quality`` = 1, or with
      ``toxic`` = 1, in any row of the same ``key``;
    * ``shapley``: what the step's filter removes, summed over all orders.

    Defined results: a null text counts as empty; repeated rows count each; of equal rows none has a
    smaller key; a row with a null key is neither smaller nor a copy, and has no label; an empty table
    gives an empty table. Other columns of both tables are not used.

    Each document becomes one of 32 sets of failed filters, and documents are counted by part, set
    and labels before anything is gathered. A part's report then sums one packed integer for each of
    these at most 128 counts, however many documents it has. To find copies, each text's smallest
    key is joined back by text and key together, so a text with very many copies is not one group.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    facts = stored(docs.select(
        F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"),
        F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"), failed_rules(F.col(text)).alias("mask")),
        "filter-facts")
    first = (facts.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null")
             .withColumn("first", F.lit(True)))
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    copied = F.col("first").isNull() & F.col("id").isNotNull()
    counts = (facts.join(first, ["digest", "id"], "left").join(marks, "id", "left")
              .groupBy("part", (F.col("mask") + F.when(copied, 16).otherwise(0)).alias("mask"),
                       F.coalesce("good", F.lit(False)).alias("good"),
                       F.coalesce("toxic", F.lit(False)).alias("toxic"))
              .agg(F.count("*").alias("n")))
    packed = packed_outcomes()
    return counts.groupBy("part").applyInPandas(
        lambda rows: _report(rows, packed),
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")
