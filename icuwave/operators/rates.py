"""Instantaneous heart rate from beat positions, stored as runs of constant rate.

For the beats ``b0 < b1 < ... < bk`` of a segment sampled at ``fs``, a sample ``s > b1`` has the
rate ``60 fs / (bj - bj-1)`` of the last beat ``bj < s``; samples up to ``b1``, and every sample of
a segment with fewer than two beats, are undefined (NaN).  The per-sample series is stored as
maximal runs ``(pos, n, hr)`` of equal consecutive values, so a 450,000-sample hour becomes a few
thousand rows.  :func:`heart_rate_runs` computes it from a table of beats, with window functions
partitioned by segment; :func:`detect_rate_runs` goes from a segment's bytes to its runs in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuwave.functions.expressions import rate_float
from icuwave.operators.beats import segment_beats
from icuwave.operators.decode import DECODE_INPUT, segment_rows

SEGMENT_KEYS = ("patient_id", "segment")


def heart_rate_runs(beats: DataFrame, segments: DataFrame,
                    keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Runs ``keys, pos, n, hr`` (hr float, NaN where undefined) covering ``0 .. sig_len-1`` of
    every segment once.

    ``beats`` holds ``keys, sample_idx``; ``segments`` holds ``keys, fs, sig_len`` and drives the
    result, so segments without beats still contribute their length.
    """
    k = list(keys)
    seg = segments.select(*k, "fs", "sig_len")
    b = beats.select(*k, "sample_idx").join(seg, k)
    b = b.where((F.col("sample_idx") >= 0) & (F.col("sample_idx") < F.col("sig_len")))
    w = Window.partitionBy(*k).orderBy("sample_idx")
    b = (b.withColumn("prev", F.lag("sample_idx").over(w))
         .withColumn("next", F.lead("sample_idx").over(w))
         .withColumn("rank", F.row_number().over(w)))
    last = F.col("sig_len") - 1
    defined = b.where(F.col("prev").isNotNull()).select(
        *k, (F.col("sample_idx") + 1).alias("start"),
        F.coalesce(F.col("next"), last).alias("end"),
        (F.lit(60.0) * F.col("fs") / (F.col("sample_idx") - F.col("prev"))).cast("float").alias("hr"))
    lead_in = b.where(F.col("rank") == 2).select(
        *k, F.lit(0).cast("long").alias("start"), F.col("sample_idx").alias("end"),
        F.lit(float("nan")).cast("float").alias("hr"))
    counts = beats.groupBy(*k).agg(F.count(F.lit(1)).alias("n_beats"))
    no_rate = (seg.join(counts, k, "left")
               .where(F.coalesce(F.col("n_beats"), F.lit(0)) < 2)
               .where(F.col("sig_len") > 0)
               .select(*k, F.lit(0).cast("long").alias("start"), last.alias("end"),
                       F.lit(float("nan")).cast("float").alias("hr")))
    pieces = (defined.unionByName(lead_in).unionByName(no_rate)
              .where(F.col("end") >= F.col("start")))
    order = Window.partitionBy(*k).orderBy("start")
    change = F.when(F.lag("hr").over(order).isNull() | (F.lag("hr").over(order) != F.col("hr")),
                    F.lit(1)).otherwise(F.lit(0))
    grouped = (pieces.withColumn("chg", change)
               .withColumn("grp", F.sum("chg").over(order.rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow))))
    return (grouped.groupBy(*k, "grp")
            .agg(F.min("start").alias("pos"),
                 F.sum(F.col("end") - F.col("start") + 1).alias("n"),
                 F.first("hr").alias("hr"))
            .drop("grp"))


def fill_missing_rates(rates: DataFrame, column: str = "hr") -> DataFrame:
    """Undefined (NaN or NULL) rates become 0.0 and rates are narrowed to float.

    The zeros stay in the series and count in every statistic.
    """
    return rates.withColumn(column, rate_float(F.col(column)))


def runs_on_timeline(runs: DataFrame, offsets: DataFrame,
                     keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Shift segment runs by their segment's starting offset on the patient timeline.

    ``offsets`` holds ``keys, offset`` (and ``batch``, which is carried along); returns
    ``[batch,] patient_id, segment, pos, n, hr``.
    """
    k = list(keys)
    extra = [c for c in ("batch",) if c in offsets.columns and c not in runs.columns]
    return (runs.join(offsets.select(*k, *extra, "offset"), k)
            .select(*extra, "patient_id", "segment", (F.col("pos") + F.col("offset")).alias("pos"),
                    "n", "hr"))


def rate_runs(beats: np.ndarray, sig_len: int, fs: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and rate of one segment's runs, with undefined rates as 0."""
    start, rate = np.zeros(1, np.int64), np.zeros(1, np.float32)
    if len(beats) > 1:
        start = np.append(start, beats[1:] + 1)
        rate = np.append(rate, (60.0 * fs / np.diff(beats)).astype(np.float32))
    inside = start < sig_len
    start, rate = start[inside], rate[inside]
    new = np.append(np.ones(min(len(rate), 1), bool), rate[1:] != rate[:-1])
    return start[new], np.diff(start[new], append=sig_len), rate[new]


RUNS_SCHEMA = ("batch int, patient_id int, segment string, "
               "runs array<struct<pos:bigint,n:bigint,hr:float>>")


def detect_rate_runs(segments: DataFrame) -> DataFrame:
    """Heart rate of each segment in one row: ``batch, patient_id, segment, runs``.

    ``segments`` carries decode inputs.  ``runs`` covers the segment's samples once, in order, with
    undefined rates as 0; it equals the runs of :func:`heart_rate_runs` over the detected beats.
    """
    run_type = pa.list_(pa.struct([("pos", pa.int64()), ("n", pa.int64()), ("hr", pa.float32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in segment_rows(batches):
            parts = [pa.array(x) for x in rate_runs(segment_beats(r), r["sig_len"], r["fs"])]
            values = pa.StructArray.from_arrays(parts, ["pos", "n", "hr"])
            runs = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["batch"]], pa.int32()), pa.array([r["patient_id"]], pa.int32()),
                 pa.array([r["segment"]]), runs.cast(run_type)], ["batch", "patient_id", "segment", "runs"])

    return segments.select(*DECODE_INPUT).mapInArrow(run, RUNS_SCHEMA)


def timeline_runs(segments: DataFrame, timeline: DataFrame) -> DataFrame:
    """Runs of :func:`detect_rate_runs` on the patients' timelines: ``batch, patient_id, segment, pos,
    n, hr``.  Segments that ``timeline`` lacks are left out."""
    return (segments.join(timeline.select("patient_id", "segment", "offset"), ["patient_id", "segment"])
            .select("batch", "patient_id", "segment", "offset", F.inline("runs"))
            .withColumn("pos", F.col("pos") + F.col("offset")).drop("offset"))
