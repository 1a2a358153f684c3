"""Groups of texts whose sets of word n-grams overlap, found with a prefix-tree join."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.components import connected_components
from icuwave.llm.exchange import corpus_totals, pack, read_totals, unpack, with_blocks
from icuwave.llm.shared import stored, with_own_names
from icuwave.llm.text import mix, ragged_take, word_hashes

_STEP = np.uint64(0xD6E8FEB86659FD93)
# Distinct sets, and their shingles, per side of one join task; larger groups are joined in pairs of
# chunks. The second bounds a task's memory when texts are long.
CHUNK = 256
CHUNK_SHINGLES = 1 << 20
# Items of a path between two checks of the pruning bounds.
_STRIDE = 1024


def shingle_hashes(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``size`` words, repeats included, and their number per text.

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    words, count = word_hashes(texts)
    start = np.cumsum(count) - count
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    ends = np.cumsum(runs)
    at = np.repeat(start - (ends - runs), runs) + np.arange(runs.sum())
    length = np.repeat(np.minimum(count, size), runs)
    h = mix(length.astype(np.uint64))
    for k in range(size):
        more = length > k
        h[more] = mix(h[more] * _STEP + words[at[more] + k])
    return h, runs


def _sets(texts: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle) pairs in order, as two arrays."""
    h, runs = shingle_hashes([t or "" for t in texts], size)
    text = np.repeat(np.arange(len(runs)), runs)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[new], h[new]


def _candidates(docs: pd.DataFrame, totals: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Set size and digest of each text; the set itself and its rare prefix if it can have links.

    Sets are ordered by how many texts hold a shingle. Two sets with the asked-for overlap share a
    shingle within the first n - ceil(n * percent / 100) + 1 of each, so a set is alone if none of
    those occurs in another text.
    """
    text, h = _sets(docs["_text"], size)
    keys, place = np.unique(h, return_inverse=True)
    holders = read_totals(totals)[place]
    n = np.bincount(text, minlength=len(docs))
    start = np.cumsum(n) - n
    order = np.lexsort((h, holders, text))
    rank = np.arange(len(h)) - start[text]
    prefix = n - -(-n * percent // 100) + 1
    rare = (rank < prefix[text]) & (holders[order] > 1)
    linked = np.bincount(text[rare], minlength=len(docs)) > 0
    shared = np.split(h[order][rare].view(np.int64), np.cumsum(np.bincount(text[rare], minlength=len(docs)))[:-1])

    nodes, sets, prefixes, seen = [], [], [], set()
    for i, (a, m) in enumerate(zip(start, n)):
        members = h[a:a + m]
        node = int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little",
                              signed=True) if m else None
        nodes.append(node)
        first = linked[i] and node not in seen  # of equal sets in a block, one goes on
        seen.add(node)
        sets.append(pack(np.diff(members, prepend=np.uint64(0))) if first else None)
        prefixes.append(shared[i] if first else None)
    out = docs.drop(columns=["_block", "_text"])
    return out.assign(n_shingles=n.astype(np.int64), _node=pd.array(nodes, "Int64"), _rare=prefixes,
                      _set=sets)


class PrefixTree:
    """Weighted sets in a common item order, for overlap joins.

    ``has`` tells which member (row) holds which item (column); items come in tree order and count
    ``weight`` each. ``size`` is a member's full size, which may include what no other one holds.

    Members of ``members`` are kept in the order of their items. All that share a path from the root
    then lie side by side, so a branch is a range of members, and a path without forks is one step.
    """

    def __init__(self, has: np.ndarray, weight: np.ndarray, size: np.ndarray, members: np.ndarray):
        bits = np.packbits(has[members], axis=1)
        order = sorted(range(len(members)), key=lambda i: bits[i].tobytes(), reverse=True)
        self.members = members[order]
        self.has, self.weight, self.size = has, weight.astype(float), size
        # What each set still holds from an item on, for the pruning bounds.
        self.marks = np.arange(0, has.shape[1] + _STRIDE, _STRIDE)
        held = np.add.reduceat(has * weight.astype(np.int64), self.marks[:-1], axis=1) if has.shape[1] else has
        self.rest = np.zeros((len(has), len(self.marks)), np.int64)
        self.rest[:, :-1] = np.cumsum(held[:, ::-1], axis=1)[:, ::-1]

    def links(self, probes: np.ndarray, percent: int):
        """Yields ``(member, probes)`` with 100 * intersection >= percent * union.

        Each step extends the overlaps with one branch for all probes at once. A probe leaves the
        branch when even the longest remainder on both sides could not reach the overlap needed.
        """
        n_items = self.has.shape[1]
        todo = [(0, len(self.members), 0, probes, np.zeros(len(probes)))] if len(self.members) else []
        while todo:
            low, high, at, left, overlap = todo.pop()
            first, last = self.has[self.members[low]], self.has[self.members[high - 1]]
            stop = min(n_items, (at // _STRIDE + 1) * _STRIDE)
            fork = np.flatnonzero(first[at:stop] != last[at:stop])
            shared = at + np.flatnonzero(first[at:at + fork[0] if len(fork) else stop])
            overlap = overlap + self.has[np.ix_(left, shared)] @ self.weight[shared]
            at = at + int(fork[0]) if len(fork) else stop
            if at == n_items:
                for i in self.members[low:high]:
                    close = overlap * (100 + percent) >= percent * (self.size[i] + self.size[left])
                    if close.any():
                        yield i, left[close]
                continue
            # The last mark before the item bounds what is left from there on.
            mark, here = at // _STRIDE, self.members[low:high]
            best = overlap + np.minimum(self.rest[here, mark].max(), self.rest[left, mark])
            stay = best * (100 + percent) >= percent * (self.size[here].min() + self.size[left])
            if not stay.any():
                continue
            left, overlap = left[stay], overlap[stay]
            if len(fork):  # members with the next item come first
                middle = low + int(self.has[here, at].sum())
                todo += [(low, middle, at, left, overlap), (middle, high, at, left, overlap)]
            else:
                todo.append((low, high, at, left, overlap))


def _shared_items(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which set (row) holds which shared item (column), and how many shingles an item stands for.

    Shingles with the same holders act as one item; those with a single holder are left out.
    """
    size = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), size)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    start = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
    holders = np.diff(start, append=len(shingles))
    # Sums of random numbers tell groups of holders apart.
    mark = mix(np.arange(1, len(sets) + 1, dtype=np.uint64) * _STEP)
    group = np.add.reduceat(mark[owner], start) if len(start) else shingles
    start, holders, group = (x[holders > 1] for x in (start, holders, group))
    _, first, weight = np.unique(group, return_index=True, return_counts=True)
    # Frequent items first, so that near copies share long paths.
    best = np.lexsort((first, -holders[first]))
    first, weight = first[best], weight[best]
    has = np.zeros((len(sets), len(first)), bool)
    has[ragged_take(owner, start[first], holders[first]), np.repeat(np.arange(len(first)), holders[first])] = True
    return has, weight


def _join_group(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the sets of one task, as many as needed to span each component."""
    rows = rows.drop_duplicates("_node")
    nodes = rows["_node"].to_numpy(np.int64)
    sets = [np.cumsum(unpack(s, np.uint64), dtype=np.uint64) for s in rows["_set"]]
    size = np.array([len(s) for s in sets])
    has, weight = _shared_items(sets)
    a, b = rows["_a"].iat[0], rows["_b"].iat[0]
    chunk = rows["_chunk"].to_numpy()
    tree = PrefixTree(has, weight, size, np.flatnonzero(chunk == a))
    leader = list(range(len(sets)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i, others in tree.links(np.flatnonzero(chunk == b), percent):
        for j in others.tolist():
            x, y = find(i), find(j)
            if x != y:
                leader[max(x, y)] = min(x, y)
    top = np.array([find(i) for i in range(len(sets))])
    tied = top != np.arange(len(sets))
    return pd.DataFrame({"_node": nodes[tied], "_to": nodes[top[tied]]})


def _parts(docs: DataFrame, text: str, key: str, size: int, percent: int) -> DataFrame:
    """``docs`` without ``text``, with ``n_shingles`` and ``_part``: the hash of the row's component,
    null for texts without words. Hashes of ``key`` deal out the texts to tasks."""
    blocked, blocks = with_blocks(docs.withColumn("_text", F.col(text)).drop(text), "_text", F.col(key))

    def features(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(_sets(rows["_text"], size)[1], return_counts=True)
        return keys, counts.astype(np.uint32)

    totals = corpus_totals(blocked, blocks, features)
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    sets = stored(
        blocked.groupBy("_block").cogroup(totals.groupBy("_block")).applyInPandas(
            lambda rows, sums: _candidates(rows, sums, size, percent),
            f"{others}, n_shingles long, _node long, _rare array<long>, _set binary"), "shingle-sets")

    rare = sets.where(F.col("_set").isNotNull()).select("_node", F.explode("_rare").alias("_item"))
    hubs = rare.groupBy("_item").agg(F.min("_node").alias("_hub"), F.max("_node").alias("_last"))
    related = (rare.join(hubs.where("_hub < _last").drop("_last"), "_item")
               .where("_node > _hub").select("_node", "_hub").distinct())
    groups = connected_components(related).toDF("_node", "_group")

    distinct = sets.where(F.col("_set").isNotNull())  # one per block that holds the set
    chunks = (groups.join(distinct.select("_node", "n_shingles").distinct(), "_node").groupBy("_group")
              .agg(F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n_shingles") / CHUNK_SHINGLES))
                   .cast("int").alias("_chunks")))
    members = (distinct.select("_node", "_set").join(groups, "_node").join(chunks, "_group")
               .withColumn("_chunk", F.pmod(F.xxhash64("_node"), F.col("_chunks")).cast("int"))
               .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
               .withColumn("_a", F.least("_chunk", "_other"))
               .withColumn("_b", F.greatest("_chunk", "_other")))
    links = (members.select("_group", "_a", "_b", "_chunk", "_node", "_set")
             .groupBy("_group", "_a", "_b")
             .applyInPandas(lambda rows: _join_group(rows, percent), "_node long, _to long"))
    parts = connected_components(links).toDF("_node", "_part")

    return (sets.drop("_rare", "_set").join(parts, "_node", "left")
            .withColumn("_part", F.coalesce("_part", "_node")).drop("_node"))


@with_own_names
def jaccard_components(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5,
                       percent: int = 80) -> DataFrame:
    """Groups texts whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100.

    Words are runs without white space, with A-Z in lower case; a text's set holds its distinct runs
    of ``size`` words, or all its words as one run if it has fewer. Two texts link when 100 *
    intersection >= ``percent`` * union. The result has the columns of ``docs`` without ``text``,
    ``n_shingles`` (long) and ``component_id``: the smallest ``key`` that links lead to, its own
    included. The join is exact up to collisions of 64-bit hashes.

    Defined results: null and blank texts have an empty set and are linked with nothing; equal texts
    form one component; repeated rows stay; rows with a null key take part, and a component of such
    rows only has a null id; an empty table gives an empty table. Columns already called
    ``n_shingles`` or ``component_id`` are replaced.

    Equal sets are joined once. The other sets are first gathered by the rare shingles in their
    prefixes, which unrelated texts do not share however many common passages they hold. Groups of
    more than ``CHUNK`` distinct sets or ``CHUNK_SHINGLES`` shingles are joined chunk by chunk in separate tasks.
    """
    rows = _parts(docs.drop("n_shingles", "component_id"), text, key, size, percent)
    least = rows.where(F.col("_part").isNotNull()).groupBy("_part").agg(
        F.min(key).alias("component_id"))
    return (rows.join(least, "_part", "left")
            .withColumn("component_id", F.when(F.col("_part").isNull(), F.col(key))
                        .otherwise(F.col("component_id")))
            .drop("_part"))


@with_own_names
def keep_one_per_component(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5,
                           percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component only one row with the smallest
    ``key`` stays.

    Components are those of :func:`jaccard_components`, told apart by their texts: different texts
    all stay if their keys are null or equal. Rows without words are linked with nothing and all
    stay; of rows that are equal in all columns one stays, if they have words.

    Only the hashes of rows to drop, or to keep once, are joined to the texts. They are few next to
    the documents, so the planner can broadcast them, by their size.
    """
    hashed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = stored(_parts(
        hashed.select(F.col(key).alias("_key"), "_row", F.col(text).alias("_words")), "_words", "_row",
        size, percent).where("n_shingles > 0").drop("n_shingles"), "text-groups")
    leaders = groups.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min(F.struct(F.col("_key").isNull(), "_key", "_row"))["_row"].alias("_leader"))
    groups = groups.join(leaders.where("_n > 1"), "_part")
    dropped = stored(groups.where("_row != _leader").select("_row").distinct(), "dropped-rows")
    repeated = stored(groups.where("_row = _leader").groupBy("_row").count().where("count > 1")
                      .select("_row"), "repeated-rows")
    left = hashed.join(dropped, "_row", "left_anti")
    once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(repeated, "_row", "left_anti").union(once).drop("_row")
