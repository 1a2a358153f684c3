"""Interleaves documents of several sources at target weights, with a fair-share schedule."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave.llm.shared import stored, with_own_names


def _size_class(rows: Column) -> Column:
    """Row count rounded down to four binary digits, so that counts of a class differ by under an eighth."""
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(rows)) - 4, F.lit(0))).cast("long")
    return rows - rows % unit


def temperature_parts(docs: DataFrame, source: str = "source", exponent: float = 0.5,
                      parts: int = 1000) -> dict[str | int | None, int]:
    """Integer target weights proportional to (rows of the source) ** ``exponent``.

    Sources with at least one row in ``parts`` get a weight of their own, so there are at most
    ``parts`` of them, and so do null sources, as one. The smaller sources are gathered by size: an
    integer key stands for all of about that many rows, and has the sum of their weights. Every
    weight is at least 1, so about one part in ``parts`` is the finest share.
    """
    sizes = stored(docs.groupBy(source).agg(F.count("*").alias("_n")), "source-sizes")
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    own = F.col(source).isNull() | (F.col("_n") >= total / parts)
    weights = {r[0]: r[1] ** exponent for r in sizes.where(own).collect()}
    weights |= {r[0]: r[1] for r in sizes.where(~own).groupBy(_size_class(F.col("_n")))
                .agg(F.sum(F.pow("_n", F.lit(exponent)))).collect()}
    scale = sum(weights.values()) or 1.0
    return {name: max(1, round(parts * w / scale)) for name, w in weights.items()}


def fair_cycle(parts: list[int]) -> np.ndarray:
    """Owner of each of ``sum(parts)`` slots, earliest deadline first.

    Block k of a source with share w is released at floor(k / w) and due at ceil((k + 1) / w).
    One block runs per slot and the shares add up to 1, so every deadline is met, and at any slot
    each source is less than one block away from its exact share.
    """
    total = sum(parts)
    waiting = [(0, i, 0) for i in range(len(parts)) if parts[i]]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    owner = np.empty(total, np.int64)
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // parts[i]), i, k))
        _, i, k = heapq.heappop(ready)
        owner[slot] = i
        if k + 1 < parts[i]:
            heapq.heappush(waiting, ((k + 1) * total // parts[i], i, k + 1))
    return owner


def schedule_phases(blocks: list[int], parts: list[int]) -> list[tuple[int, int, int, int, list[int]]]:
    """Schedule of whole sources: ``(source, first block, end block, first slot, slots)`` rows.

    A phase lasts until one source runs out; the remaining ones then start a new phase in which
    their weights again add up to 1. Within a phase the schedule repeats a cycle, so block
    ``first + j`` of a source with p slots per cycle runs in slot
    ``first slot + (j // p) * cycle + slots[j % p]``. The cycle length is the last of ``slots``.
    """
    done = [0] * len(blocks)
    at, rows = 0, []
    while True:
        live = [i for i, n in enumerate(blocks) if done[i] < n]
        if not live:
            return rows
        owner = fair_cycle([parts[i] for i in live])
        cycle = len(owner)
        slots = [np.flatnonzero(owner == k) for k in range(len(live))]
        ends = []
        for i, own in zip(live, slots):
            full, rest = divmod(blocks[i] - done[i] - 1, len(own))
            ends.append(full * cycle + int(own[rest]) + 1)
        length = min(ends)
        full, rest = divmod(length, cycle)
        for i, own in zip(live, slots):
            ran = full * len(own) + int(np.searchsorted(own, rest))
            rows.append((i, done[i], done[i] + ran, at, [*map(int, own), cycle]))
            done[i] += ran
        at += length


_PHASE = T.StructType([
    T.StructField("_group", T.IntegerType()), T.StructField("_first", T.LongType()),
    T.StructField("_end", T.LongType()), T.StructField("_slot0", T.LongType()),
    T.StructField("_slots", T.ArrayType(T.LongType()))])


def _source_groups(docs: DataFrame, names: list[str | int | None], source: str) -> DataFrame:
    """``_name`` and ``_group`` of the sources that ``names`` covers, by name or by size."""
    spark = docs.sparkSession
    named = spark.createDataFrame(
        [(n, i) for i, n in enumerate(names) if not isinstance(n, int)], "_name string, _group int")
    classes = [(n, i) for i, n in enumerate(names) if isinstance(n, int)]
    if not classes:
        return F.broadcast(named)
    others = (docs.where(F.col(source).isNotNull()).groupBy(F.col(source).alias("_name"))
              .agg(F.count("*").alias("_n")).join(F.broadcast(named), "_name", "left_anti")
              .withColumn("_class", _size_class(F.col("_n")))
              .join(F.broadcast(spark.createDataFrame(classes, "_class long, _group int")), "_class"))
    # Stored, so that the planner knows whether the sources are few enough to broadcast.
    return stored(named.union(others.select("_name", "_group")), "source-groups")


@with_own_names
def mix_sources(docs: DataFrame, parts: dict[str | int | None, int], source: str = "source",
                other_parts: int = 1, block_rows: int = 16, seed: int = 0) -> DataFrame:
    """Adds ``mix_position`` (long): the place of each row in the mixed stream.

    Rows of a source are put in a random order that ``seed`` fixes and cut into blocks of
    ``block_rows``; blocks of all sources are interleaved so that at any point each source has
    received its target share ``parts[source]`` of the stream to within one block. When a source
    runs out, the others go on at the same proportions. No row is dropped or repeated. Sort by
    ``mix_position`` to get the stream.

    A key of ``parts`` is a source, None for null sources, or an integer for all other sources of
    about that many rows, as :func:`temperature_parts` gives them. Rows of the latter are drawn at
    random from all these sources, which have nearly equal sizes and so nearly equal shares.

    Defined results: sources without an entry in ``parts`` form one pool with weight
    ``other_parts``, with the null sources if they have none; repeated rows are placed one after the other; positions are distinct
    and increasing but have gaps where a source's last block is short; an empty table gives an
    empty table. A column already called ``mix_position`` is replaced.

    A row's rank within its source is the number of rows in smaller hash buckets plus its rank in
    its own bucket. Buckets follow the number of shuffle partitions, so no task gets more than a
    small share of a source, however large it is. The schedule depends only on the number of
    weights and their values, not on the number of rows.
    """
    spark = docs.sparkSession
    names = sorted(parts, key=lambda n: (type(n).__name__, n))
    weights = [int(parts[n]) for n in names] + [other_parts]
    if min(weights) < 1:
        raise ValueError("target weights must be positive integers")
    docs = docs.drop("mix_position")
    groups = _source_groups(docs, names, source)
    hashed = [f.name for f in docs.schema.fields if not isinstance(f.dataType, T.MapType)]
    buckets = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.join(groups, F.col(source).eqNullSafe(F.col("_name")), "left").drop("_name")
            .withColumn("_group", F.coalesce("_group", F.lit(len(names))))
            .withColumn("_order", F.xxhash64(F.lit(seed), *hashed))
            .withColumn("_bucket", F.pmod("_order", F.lit(buckets))))

    sizes = rows.groupBy("_group", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("_group", "_bucket", "_n",
                                  F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")),
                     "source-offsets")
    totals = dict(offsets.groupBy("_group").agg(F.sum("_n")).collect())
    blocks = [-(-totals.get(i, 0) // block_rows) for i in range(len(weights))]
    phases = spark.createDataFrame(schedule_phases(blocks, weights), _PHASE)

    in_bucket = Window.partitionBy("_group", "_bucket").orderBy("_order")
    ranked = (rows.withColumn("_rank", F.row_number().over(in_bucket) - 1)
              .join(offsets.drop("_n"), ["_group", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_before"))
              .withColumn("_block", F.floor(F.col("_rank") / block_rows)))
    phases = phases.withColumnRenamed("_group", "_of")
    placed = ranked.join(
        F.broadcast(phases), (F.col("_group") == F.col("_of")) & (F.col("_block") >= F.col("_first"))
        & (F.col("_block") < F.col("_end")))
    step, per_cycle = F.col("_block") - F.col("_first"), F.size("_slots") - 1
    slot = (F.col("_slot0") + F.floor(step / per_cycle) * F.element_at("_slots", -1)
            + F.get("_slots", (step % per_cycle).cast("int")))
    return (placed.withColumn("mix_position", slot * block_rows + F.col("_rank") % block_rows)
            .select(*docs.columns, "mix_position"))
