"""Byte-level BPE: texts to token ids and back, in padded numpy matrices."""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.text import ragged_take

NO_PAIR = np.int32(2**31 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Longest piece (bytes) that is merged in a matrix; each round costs the width of the row, so the
# few longer pieces use a heap.
WIDEST = 128
# Characters of text that one step works on.
STEP_CHARS = 500_000
# Distinct pieces whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 150_000


class Vocabulary:
    """Ranks of a byte-level vocabulary with a hashed table of mergeable pairs.

    ``rank_file`` holds lines of base64 token and rank; a token's rank is its id.
    """

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(t): int(r) for t, r in lines}
        by_id = sorted(self.ranks.items(), key=lambda x: x[1])
        ids = np.array([r for _, r in by_id])
        sizes = np.zeros(ids[-1] + 1, np.int64)
        sizes[ids] = [len(t) for t, _ in by_id]
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(t for t, _ in by_id), np.uint8)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.forget()
        self.probes = 0  # the pair table is built when the first text is encoded

    def _build_pairs(self) -> None:
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._fill(np.fromiter(pairs, np.uint64, len(pairs)),
                   np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _fill(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing with a load under a quarter; the longest probe is remembered."""
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        at, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[at] == np.uint64(2**64 - 1)
            self.keys[at[free]] = keys[free]  # the last of several keys for one slot stays
            won = self.keys[at] == keys
            self.values[at[won]] = ranks[won]
            keys, ranks, at = keys[~won], ranks[~won], (at[~won] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _FACTOR) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, ``NO_PAIR`` if none; -1 is padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        at = self._slot(keys)
        found = np.where(self.keys[at] == keys, self.values[at], NO_PAIR)
        for _ in range(1, self.probes):
            open_ = np.flatnonzero((found == NO_PAIR) & (self.keys[at] != np.uint64(2**64 - 1)))
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            hit = open_[self.keys[at[open_]] == keys[open_]]
            found[hit] = self.values[at[hit]]
        return found

    def merge_matrix(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges each row's leftmost pair of least rank until no row has a mergeable pair.

        ``parts`` holds one piece per row as ids, padded with -1. Finished rows leave the matrix
        after each round, as row numbers and their padded ids, so later rounds only see rows that
        still change.
        """
        rows, width = np.arange(len(parts)), parts.shape[1]
        ranks = self.pair_ranks(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(-1, width - 1)
        while len(rows):
            best = ranks.argmin(1)
            rank = ranks[np.arange(len(rows)), best]
            ended = rank == NO_PAIR
            if ended.any():
                yield rows[ended], parts[ended]
                more = ~ended
                rows, parts, ranks = rows[more], parts[more], ranks[more]
                best, rank = best[more], rank[more]
            # Every row loses one part and one pair, so the matrix narrows by a column.
            lines = np.arange(len(rows))
            width = parts.shape[1] - 1
            parts[lines, best] = rank
            parts = parts[np.arange(width + 1) != best[:, None] + 1].reshape(len(rows), width)
            ranks = ranks[np.arange(width) != best[:, None]].reshape(len(rows), width - 1)
            if width == 1:
                yield rows, parts
                return
            inner = np.flatnonzero(best < width - 1)
            at = best[inner]
            ranks[inner, at] = self.pair_ranks(rank[inner], parts[inner, at + 1])
            inner = np.flatnonzero(best > 0)
            at = best[inner]
            ranks[inner, at - 1] = self.pair_ranks(parts[inner, at - 1], rank[inner])

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one piece of any length, in n log n steps."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(first[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(first != NO_PAIR)]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < n:
                rank = self.ranks.get(self.token(ids[i]) + self.token(ids[j]))
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([x for x in ids if x >= 0], np.int32)

    def token(self, i: int) -> bytes:
        return self.bytes[self.starts[i]:self.starts[i] + self.sizes[i]].tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of each piece's ids in the third array.

        Pieces of similar length share a matrix.
        """
        start, size = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        flat, filled = [], 0
        by_width: dict[int, list[int]] = {}

        def put(which, sizes: np.ndarray, ids: np.ndarray) -> None:
            nonlocal filled
            start[which], size[which] = filled + np.cumsum(sizes) - sizes, sizes
            flat.append(ids.astype(np.int32))
            filled += len(ids)

        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                by_width.setdefault(0, []).append(i)
            elif len(piece) > WIDEST:
                ids = self.merge_long(piece)
                put([i], np.array([len(ids)]), ids)
            else:
                by_width.setdefault(len(piece) + (-len(piece)) % 4, []).append(i)
        whole = by_width.pop(0, [])
        put(whole, np.ones(len(whole), np.int64), np.array([self.ranks[pieces[i]] for i in whole]))
        for width, members in by_width.items():
            for at in range(0, len(members), 16384):
                some = np.array(members[at:at + 16384])
                raw = b"".join(pieces[i].ljust(width, b"\0") for i in some)
                parts = self.of_byte[np.frombuffer(raw, np.uint8)].reshape(len(some), width)
                sizes = np.array([len(pieces[i]) for i in some])
                parts[np.arange(width) >= sizes[:, None]] = -1
                for rows, ended in self.merge_matrix(parts):
                    real = ended >= 0
                    put(some[rows], real.sum(1), ended[real])
        return start, size, np.concatenate(flat)

    def encode(self, texts: list[str], split: regex.Pattern) -> list[np.ndarray]:
        """Token ids of each text; every match of ``split`` is encoded separately.

        Encoded pieces are remembered, up to ``REMEMBERED`` of them, as most recur.
        """
        if not self.probes:
            self._build_pairs()
        if len(self.number) > REMEMBERED:
            self.forget()
        known = len(self.number)
        matches = map(split.findall, texts)
        used = [np.fromiter(map(self.number.__getitem__, found), np.int64, len(found))
                for found in matches]
        new = [p.encode("utf-8", "replace") for p in islice(self.number, known, None)]
        start, size, flat = self.encode_pieces(new)
        self.start = np.concatenate([self.start, start + len(self.flat)])
        self.size = np.concatenate([self.size, size])
        self.flat = np.concatenate([self.flat, flat])
        return [ragged_take(self.flat, self.start[u], self.size[u]) for u in used]

    def forget(self) -> None:
        """Clears the memory of encoded pieces."""
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.start = self.size = np.empty(0, np.int64)
        self.flat = np.empty(0, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return ragged_take(self.bytes, self.starts[ids], self.sizes[ids]).tobytes()


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encode_column(docs: DataFrame, rank_path: str, pattern: str, text: str = "text",
                  ids: str = "token_ids") -> DataFrame:
    """Adds ``ids`` (array of int): the byte-level BPE encoding of ``text``.

    ``rank_path`` names a file of base64 tokens and ranks, which the driver reads; ``pattern`` is
    the vocabulary's split pattern. Special tokens are ordinary text.

    Defined results: a null or empty text gives an empty array; texts of any length are encoded
    whole; repeated rows stay; an existing column called ``ids`` is replaced.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, split = _vocabulary(ranks.value), regex.compile(pattern)
        for batch in batches:
            out = [encoded for texts in _steps(batch) for encoded in vocabulary.encode(texts, split)]
            ends = np.cumsum([0, *map(len, out)], dtype=np.int32)
            flat = np.concatenate(out) if out else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(flat, pa.int32()))

    return docs.withColumn(ids, encode(F.coalesce(F.col(text), F.lit(""))))


def _steps(batch: pa.Array) -> Iterator[list[str]]:
    texts, size = [], 0
    for value in batch:
        texts.append(value.as_py())
        size += len(texts[-1])
        if size >= STEP_CHARS:
            yield texts
            texts, size = [], 0
    yield texts


def decode_column(docs: DataFrame, rank_path: str, ids: str = "token_ids",
                  out: str = "decoded") -> DataFrame:
    """Adds ``out`` (binary): the bytes that the ids stand for; a null array gives null."""
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            flat, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([None if not ok else vocabulary.decode(flat[a:b]) for ok, a, b in
                            zip(batch.is_valid().to_numpy(zero_copy_only=False), ends, ends[1:])],
                           pa.binary())

    return docs.withColumn(out, decode(F.col(ids)))
