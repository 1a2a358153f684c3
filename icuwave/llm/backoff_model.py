"""Scores texts with a weighted backoff automaton over words, counted on the corpus itself."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.exchange import corpus_totals, read_totals, with_blocks
from icuwave.llm.shared import with_own_names
from icuwave.llm.text import mix, word_hashes

# Hashes of the marks before the first and after the last word of a text.
START, END = np.uint64(0x5354415254000001), np.uint64(0x454E440000000001)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and word pairs of all texts, each text closed by ``END``, and the number of
    tokens per text. Hashes of words are odd, those of pairs even."""
    words, sizes = word_hashes([t or "" for t in texts])
    ends = np.cumsum(sizes)
    words = np.insert(words | np.uint64(1), ends, END)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[ends + np.arange(len(ends)) - sizes] = START
    return words, mix(before * _STEP + words) & ~np.uint64(1), sizes + 1


def _features(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and pairs of a block, with their counts in the texts to learn from."""
    words, pairs, sizes = _tokens(rows["_text"])
    learn = np.repeat(rows["_learn"].to_numpy(bool), sizes)
    keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([learn, learn]), len(keys)).astype(np.uint32)


@dataclass
class BackoffAutomaton:
    """States are the words read last, and a root without history.

    A state has an arc for each word seen after it. Any other word takes the failure arc to the
    root first. Weights are log10 probabilities; arcs are indexed by word pair.
    """

    root: list[float]  # by word: weight of the root's arc
    failure: list[float]  # by state: weight of the failure arc
    arcs: list[float]  # by pair: weight, or a positive number where there is no arc

    def score(self, words: list[int], pairs: list[int], state: int) -> float:
        """Reads a text from left to right and adds up the weights of the arcs taken."""
        root, failure, arcs, total = self.root, self.failure, self.arcs, 0.0
        for word, pair in zip(words, pairs):
            weight = arcs[pair]
            total += weight if weight <= 0 else failure[state] + root[word]
            state = word
        return total


def _score_block(docs: pd.DataFrame, totals: pd.DataFrame, trust: float) -> pd.DataFrame:
    words, pairs, sizes = _tokens(docs["_text"])
    keys, place = np.unique(np.concatenate([words, pairs, [END]]), return_inverse=True)
    counts = read_totals(totals).astype(float)
    distinct, tokens = int(totals["_odd"].sum()), int(totals["_odd_total"].sum())
    n = len(words)
    word, pair, end = place[:n], place[n:2 * n], place[-1]
    first = np.cumsum(sizes) - sizes
    # The start of texts is a state too; it was left as often as texts ended.
    state = np.append(word[:-1], 0) if n else word
    state = np.roll(state, 1)
    state[first] = end

    plain = np.log10((counts + 1) / (tokens + distinct + 1))
    failure = np.where(counts > 0, np.log10(1 - trust), 0.0)
    arcs = np.ones(len(keys))
    seen = counts[pair] > 0
    followed = trust * counts[pair[seen]] / counts[state[seen]]
    arcs[pair[seen]] = np.log10(followed + (1 - trust) * 10 ** plain[word[seen]])
    automaton = BackoffAutomaton(plain.tolist(), failure.tolist(), arcs.tolist())

    scores = [automaton.score(word[a:a + m].tolist(), pair[a:a + m].tolist(), end)
              for a, m in zip(first, sizes)]
    out = docs.drop(columns=["_block", "_text", "_learn"])
    out["n_tokens"] = sizes.astype(np.int64)
    out["n_known"] = np.add.reduceat(counts[word] > 0, first, dtype=np.int64)
    out["train_tokens"] = tokens
    out["base_score"] = np.add.reduceat(plain[word], first)
    out["score"] = scores
    return out


@with_own_names
def score_texts(docs: DataFrame, learn: str, text: str = "text", key: str = "doc_id",
                trust: float = 0.4) -> DataFrame:
    """Log10 probability of each whole text under a bigram model of the texts where ``learn`` holds,
    a boolean column in which null counts as false.

    Words are runs without white space, with A-Z in lower case; the end of a text is a token. A
    word w with count c has probability p(w) = (c + 1) / (N + V + 1), with N tokens and V distinct
    ones. After a known word u it has ``trust`` * c(u w) / c(u) + (1 - ``trust``) * p(w), which adds
    up to 1.

    Adds ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens`` (N), ``base_score``
    (the sum of log10 p(w)) and ``score``; existing columns of these names are replaced.

    Defined results: a null or empty text has one token, its end; without texts to learn from, every
    token has probability 1; repeated rows count repeatedly; an empty table gives an empty table.

    The model grows with the corpus and is never held in one place: each block of texts gets the
    counts of just the words and pairs that it contains, and builds its part of the automaton.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = docs.drop(*added)
    blocked, blocks = with_blocks(kept.withColumns({"_text": F.col(text), "_learn": F.coalesce(
        learn, F.lit(False))}).drop(text), "_text", F.col(key))
    totals = corpus_totals(blocked, blocks, _features)
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text)
    schema = (f"{others}, n_tokens long, n_known long, train_tokens long, base_score double, "
              "score double")
    return (blocked.groupBy("_block").cogroup(totals.groupBy("_block"))
            .applyInPandas(lambda rows, sums: _score_block(rows, sums, trust), schema))
