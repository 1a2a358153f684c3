"""Decoding of segment data files into samples, per channel.

Rows entering these operators carry one segment each: its data bytes (``content``) and the header
fields the decoder needs (``n_sig, sig_len, fmt, channels``).  Bytes are decoded with NumPy in
Arrow batches (``mapInArrow``); nothing leaves the JVM row-by-row.  Format 80 is one byte per
sample (digital = byte - 128), format 16 little-endian int16, format 212 two 12-bit two's-complement
samples in three bytes.  The format's most negative value marks a missing sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_MARKER = {80: -128, 16: -32768, 212: -2048}

DECODE_INPUT = ["batch", "patient_id", "segment", "fs", "n_sig", "sig_len", "fmt", "channels",
                "content"]


def digital_samples(buf: bytes, fmt: int, n_items: int) -> np.ndarray:
    """The first ``n_items`` digital values stored in ``buf`` (interleaved channels), as int32."""
    if fmt == 80:
        return np.frombuffer(buf, dtype=np.uint8, count=n_items).astype(np.int32) - 128
    if fmt == 16:
        return np.frombuffer(buf, dtype="<i2", count=n_items).astype(np.int32)
    if fmt == 212:
        n_pairs = (n_items + 1) // 2
        b = np.frombuffer(buf, dtype=np.uint8, count=3 * n_pairs).astype(np.int32).reshape(-1, 3)
        first = b[:, 0] | ((b[:, 1] & 0x0F) << 8)
        second = b[:, 2] | ((b[:, 1] & 0xF0) << 4)
        out = np.empty(2 * n_pairs, dtype=np.int32)
        out[0::2] = first
        out[1::2] = second
        out = np.where(out >= 2048, out - 4096, out)
        return out[:n_items]
    raise ValueError(f"unsupported format {fmt}")


def channel_matrix(buf: bytes, fmt: int, n_sig: int, sig_len: int) -> np.ndarray:
    """Digital samples as a ``sig_len x n_sig`` matrix."""
    if n_sig == 0 or sig_len == 0:
        return np.zeros((sig_len, n_sig), dtype=np.int32)
    return digital_samples(buf, fmt, sig_len * n_sig).reshape(sig_len, n_sig)


def physical(digital: np.ndarray, fmt: int, gain: float, baseline: int) -> np.ndarray:
    """Physical values ``(digital - baseline) / gain``, NaN where the sample is missing."""
    values = (digital.astype(np.float64) - baseline) / gain
    values[digital == MISSING_MARKER[fmt]] = np.nan
    return values


def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The segments of Arrow batches one at a time, so that only one is decoded at once."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


WAVEFORM_SCHEMA = T.StructType([
    T.StructField("batch", T.IntegerType()), T.StructField("patient_id", T.IntegerType()),
    T.StructField("segment", T.StringType()), T.StructField("channel", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("fs", T.DoubleType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
])


def decode_waveforms(segments: DataFrame, channel: int | None = None) -> DataFrame:
    """One row per segment and channel: ``batch, patient_id, segment, channel, name, fs, samples``.

    ``samples`` has ``sig_len`` physical values, NaN where missing; ``name`` is the signal's name in
    the header.  With ``channel`` only that channel is materialised.  A channel is never split
    across rows, and each one leaves the worker as soon as it is decoded.
    """
    arrow_schema = pa.schema([("batch", pa.int32()), ("patient_id", pa.int32()),
                              ("segment", pa.string()), ("channel", pa.int32()), ("name", pa.string()),
                              ("fs", pa.float64()), ("samples", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in segment_rows(batches):
            m = channel_matrix(r["content"], r["fmt"], r["n_sig"], r["sig_len"])
            for c in range(r["n_sig"]) if channel is None else range(channel, min(channel + 1, r["n_sig"])):
                ch = r["channels"][c]
                samples = physical(m[:, c], r["fmt"], ch["gain"], ch["baseline"])
                yield pa.RecordBatch.from_pydict(
                    {"batch": [r["batch"]], "patient_id": [r["patient_id"]], "segment": [r["segment"]],
                     "channel": [c], "name": [ch["name"]], "fs": [r["fs"]], "samples": [samples]},
                    schema=arrow_schema)

    return segments.select(*DECODE_INPUT).mapInArrow(run, WAVEFORM_SCHEMA)


def fill_missing_samples(waveforms: DataFrame) -> DataFrame:
    """Missing (NaN or NULL) samples become 0.0; lengths and other columns are unchanged."""
    return waveforms.withColumn(
        "samples", F.transform("samples", lambda x: F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))))


def select_lead(waveforms: DataFrame, channel: int = 0) -> DataFrame:
    """The channel the heart-rate work uses (channel 0 by default), whatever signal it carries."""
    return (waveforms.where(F.col("channel") == channel)
            .select("batch", "patient_id", "segment", "name", "fs", "samples"))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("batch", T.IntegerType()), T.StructField("patient_id", T.IntegerType()),
    T.StructField("segment", T.StringType()), T.StructField("channel", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("n_samples", T.LongType()),
    T.StructField("n_missing", T.LongType()), T.StructField("flat", T.BooleanType()),
    T.StructField("min_value", T.DoubleType()), T.StructField("max_value", T.DoubleType()),
    T.StructField("checksum_ok", T.BooleanType()), T.StructField("initial_ok", T.BooleanType()),
])


def channel_summaries(segments: DataFrame) -> DataFrame:
    """Per decoded channel: completeness, range and header checks, without emitting samples.

    ``checksum_ok``: the sum of the digital samples (missing markers included), wrapped to a
    signed 16-bit value, equals the header checksum.  ``initial_ok``: the first digital sample
    equals the header's initial value.
    """
    arrow_schema = pa.schema([(f.name, {T.IntegerType(): pa.int32(), T.StringType(): pa.string(),
                                        T.LongType(): pa.int64(), T.BooleanType(): pa.bool_(),
                                        T.DoubleType(): pa.float64()}[f.dataType])
                              for f in SUMMARY_SCHEMA.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in segment_rows(batches):
            out = {k: [] for k in arrow_schema.names}
            m = channel_matrix(r["content"], r["fmt"], r["n_sig"], r["sig_len"])
            for c in range(r["n_sig"]):
                ch = r["channels"][c]
                d = m[:, c]
                present = d != MISSING_MARKER[r["fmt"]]
                vals = physical(d, r["fmt"], ch["gain"], ch["baseline"])[present]
                total = int(d.astype(np.int64).sum())
                wrapped = ((total + 32768) % 65536) - 32768
                out["batch"].append(r["batch"])
                out["patient_id"].append(r["patient_id"])
                out["segment"].append(r["segment"])
                out["channel"].append(c)
                out["name"].append(ch["name"])
                out["n_samples"].append(int(r["sig_len"]))
                out["n_missing"].append(int((~present).sum()))
                out["flat"].append(bool(vals.size == 0 or vals.min() == vals.max()))
                out["min_value"].append(float(vals.min()) if vals.size else None)
                out["max_value"].append(float(vals.max()) if vals.size else None)
                out["checksum_ok"].append(wrapped == ch["checksum"])
                out["initial_ok"].append(bool(d.size > 0 and int(d[0]) == ch["initial_value"]))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return segments.select(*DECODE_INPUT).mapInArrow(run, SUMMARY_SCHEMA)
