"""Corpus-wide counts of hashed features, returned to the blocks of texts that hold them.

Counting features (words, word pairs, shingles) over a corpus and joining the counts back to the
texts would shuffle one row per feature twice. Here each block of texts sends its sorted feature
hashes, packed, to the shards of the hash range; a shard adds them up and returns only the totals,
in the order in which they came. The hashes cross the network once, at about six bytes each.

Every block sends to every shard, so the messages grow with the square of the corpus. A large corpus
therefore sends them in two hops: groups of blocks first add up their hashes within coarse ranges,
and only these sums go to the shards. With n blocks that takes about n ** 1.5 messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuwave.llm.shared import stored

# Characters of text per block; a block and its counts fit into the memory of one Python worker.
BLOCK_CHARS = 3_000_000
# Up to this number of blocks one hop is cheaper, as hashes then cross the network only once.
ONE_HOP_BLOCKS = 2000


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers as planes of bytes, which the shuffle compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind)[:, 0]


def with_blocks(docs: DataFrame, text: str, key: Column) -> tuple[DataFrame, int]:
    """Adds ``_block`` (int) and returns the number of blocks.

    The block is a hash of ``key`` and the text, so different texts spread even if their keys are
    null or equal."""
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    parallel = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(parallel, -(-chars // BLOCK_CHARS))
    return docs.withColumn("_block", F.pmod(F.xxhash64(F.lit(17), key, F.col(text)), F.lit(blocks)).cast("int")), blocks


def _range_starts(ranges: int) -> np.ndarray:
    """First hash of each of ``ranges`` equal parts of the hash range."""
    return np.array([-(-(i << 64) // ranges) for i in range(ranges)], np.uint64)


def _cut(keys: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> dict[str, list[bytes]]:
    """Sorted hashes and their counts, packed for the ranges that begin at ``starts``."""
    cuts = np.append(np.searchsorted(keys, starts), len(keys))
    heads = cuts[:-1][cuts[:-1] < cuts[1:]]
    gaps = np.diff(keys, prepend=np.uint64(0))
    gaps[heads] = keys[heads]
    pieces = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return {"_keys": [pack(gaps[p]) for p in pieces], "_counts": [pack(counts[p]) for p in pieces]}


def _add(rows: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct hashes of packed rows, their summed counts, and where each row's hashes are in them."""
    keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["_keys"]]
    counts = np.concatenate([unpack(c, kind) for c in rows["_counts"]])
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(found)).astype(np.uint64)
    return found, totals, np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def _answer(rows: pd.DataFrame, kind: type) -> pd.DataFrame:
    """What a shard returns to each sender."""
    found, totals, places = _add(rows, kind)
    odd = totals[(found & np.uint64(1)).astype(bool)]
    return rows.drop(columns=["_keys", "_counts"]).assign(
        _totals=[pack(totals[p]) for p in places], _odd=np.int64((odd > 0).sum()), _odd_total=np.int64(odd.sum()))


def corpus_totals(blocked: DataFrame, blocks: int,
                  features: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Totals of each block's features over all blocks.

    ``features`` gives a block's distinct hashes (uint64, sorted) and their counts (uint32). The
    result has one row per block and hash range: ``_block``, ``_shard`` (the range), ``_totals`` (packed
    uint64 in the order of the block's hashes), and over all hashes of the range that are odd and have
    a positive total, their number ``_odd`` and sum ``_odd_total``. :func:`read_totals` joins the
    rows of a block.
    """
    one_hop = blocks <= ONE_HOP_BLOCKS
    ranges = blocks if one_hop else math.isqrt(blocks - 1) + 1
    starts = _range_starts(ranges)

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"_block": np.int32(rows["_block"].iat[0]), "_shard": np.arange(ranges, dtype=np.int32),
                             **_cut(*features(rows), starts)})

    sent = blocked.groupBy("_block").applyInPandas(
        send, "_block int, _shard int, _keys binary, _counts binary")
    if one_hop:
        return sent.groupBy("_shard").applyInPandas(
            lambda rows: _answer(rows, np.uint32),
            "_block int, _shard int, _totals binary, _odd long, _odd_total long")
    return _two_hop_totals(stored(sent, "block-features"), ranges)


def _two_hop_totals(sent: DataFrame, ranges: int) -> DataFrame:
    """Totals of what blocks ``sent`` for ``ranges`` hash ranges, over as many groups of blocks.

    Each range has ``ranges`` shards. A group of blocks adds up its hashes of one range, asks the shards
    for the totals, and hands them to its blocks. No task holds more hashes than about one block has.
    """
    starts = _range_starts(ranges * ranges)
    grouped = sent.withColumn("_group", F.col("_block") % ranges)

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        found, sums, _ = _add(rows, np.uint32)
        shard = int(rows["_shard"].iat[0])
        return pd.DataFrame({"_group": rows["_group"].iat[0], "_shard": np.int32(shard),
                             "_part": np.arange(ranges, dtype=np.int32),
                             **_cut(found, sums, starts[shard * ranges:(shard + 1) * ranges])})

    def hand_on(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        places = _add(rows, np.uint32)[2]
        totals = np.concatenate([unpack(t, np.uint64) for t in answers.sort_values("_part")["_totals"]])
        return pd.DataFrame({"_block": rows["_block"], "_shard": rows["_shard"],
                             "_totals": [pack(totals[p]) for p in places],
                             "_odd": answers["_odd"].sum(), "_odd_total": answers["_odd_total"].sum()})

    answers = (grouped.groupBy("_group", "_shard")
               .applyInPandas(ask, "_group int, _shard int, _part int, _keys binary, _counts binary")
               .groupBy("_shard", "_part")
               .applyInPandas(lambda rows: _answer(rows, np.uint64),
                              "_group int, _shard int, _part int, _totals binary, _odd long, _odd_total long"))
    return (grouped.groupBy("_group", "_shard").cogroup(answers.groupBy("_group", "_shard"))
            .applyInPandas(hand_on, "_block int, _shard int, _totals binary, _odd long, _odd_total long"))


def read_totals(rows: pd.DataFrame) -> np.ndarray:
    """The totals of one block, in the order of its sorted hashes."""
    return np.concatenate([unpack(t, np.uint64) for t in rows.sort_values("_shard")["_totals"]])
