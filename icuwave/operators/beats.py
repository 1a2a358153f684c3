"""QRS (heartbeat) detection on one channel of every decodable segment.

The detector follows the Pan-Tompkins scheme (Pan & Tompkins, 1985): zero-phase band-pass
(short moving average minus a long one), centred derivative, squaring, moving-window
integration, then peaks of the integrated energy that dominate a 200 ms refractory window and
exceed a fraction of the largest energy within +-2 s.  Each peak is snapped to the largest
absolute band-passed value nearby.

The filters work on the stored integer samples with exact 64-bit sums, so a flat stretch has no
energy at all and no rounding depends on where a sum began.  Every step has finite support, so a
beat depends only on samples within ``margin`` of it.  A segment is processed in chunks that overlap by that margin and only beats inside a chunk's core
are emitted: the result is the same for any chunk size.  Segments are processed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from icuwave.operators.decode import DECODE_INPUT, MISSING_MARKER, segment_rows, channel_matrix


@dataclass(frozen=True)
class DetectorSettings:
    """Time constants (seconds) and the relative threshold of the detector."""
    smooth: float = 0.025
    baseline: float = 0.6
    integrate: float = 0.15
    refractory: float = 0.2
    threshold_window: float = 2.0
    threshold: float = 0.3
    snap: float = 0.1

    def widths(self, fs: float) -> dict[str, int]:
        def half(sec):
            return max(1, int(round(sec * fs / 2)))
        return {"smooth": half(self.smooth), "baseline": half(self.baseline),
                "integrate": half(self.integrate),
                "refractory": max(1, int(round(self.refractory * fs))),
                "window": max(1, int(round(self.threshold_window * fs))),
                "snap": max(1, int(round(self.snap * fs)))}

    def margin(self, fs: float) -> int:
        w = self.widths(fs)
        return (w["smooth"] + w["baseline"] + 2 + w["integrate"] + w["refractory"] + w["window"]
                + w["snap"] + 8)


# Bits of a derivative that is squared and summed over a window in 64-bit integers.
DERIVATIVE_BITS = 27


def _moving_sum(x: np.ndarray, half: int) -> np.ndarray:
    """Exact sum over ``[i - half, i + half]``, edges extended by the nearest sample."""
    k = 2 * half + 1
    c = np.concatenate(([0], np.cumsum(np.pad(x, half, mode="edge"), dtype=np.int64)))
    return c[k:] - c[:-k]


def window_max(a: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """``max(a[i+lo : i+hi+1])`` for every ``i``; positions outside ``a`` count as -inf.

    Block-wise prefix/suffix maxima (van Herk / Gil-Werman), linear in ``len(a)``.
    """
    n = len(a)
    k = hi - lo + 1
    if n == 0:
        return a.copy()
    m = n + k - 1
    nb = -(-m // k)
    p = np.full(nb * k, -np.inf)
    start = max(0, -lo)
    src0 = max(0, lo)
    count = min(n - src0, nb * k - start)
    if count > 0:
        p[start:start + count] = a[src0:src0 + count]
    blocks = p.reshape(nb, k)
    fwd = np.maximum.accumulate(blocks, axis=1).ravel()
    bwd = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    j = np.arange(n)
    return np.maximum(bwd[j], fwd[j + k - 1])


def _detect_piece(x: np.ndarray, fs: float, s: DetectorSettings) -> np.ndarray:
    """Beat indices of a contiguous piece (valid away from cut edges)."""
    w = s.widths(fs)
    if len(x) < 3:
        return np.empty(0, dtype=np.int64)
    short, long = 2 * w["smooth"] + 1, 2 * w["baseline"] + 1
    # Difference of the two means, times both window lengths.
    band = long * _moving_sum(x, w["smooth"]) - short * _moving_sum(x, w["baseline"])
    deriv = np.zeros_like(band)
    deriv[1:-1] = band[2:] - band[:-2]
    # Samples have up to 17 bits after the baseline is taken off; high sampling rates need a shift.
    deriv >>= max(0, (short * long).bit_length() + 18 - DERIVATIVE_BITS)
    energy = _moving_sum(deriv * deriv, w["integrate"]).astype(np.float64)
    r = w["refractory"]
    left = window_max(energy, -r, -1)
    right = window_max(energy, 1, r)
    local = window_max(energy, -w["window"], w["window"])
    peak = (energy > left) & (energy >= right) & (energy >= s.threshold * local) & (energy > 0)
    cand = np.flatnonzero(peak)
    if cand.size == 0:
        return cand.astype(np.int64)
    mag = np.abs(band)
    sn = w["snap"]
    snapped = np.empty_like(cand)
    for i, c in enumerate(cand):
        lo, hi = max(0, c - sn), min(len(x), c + sn + 1)
        snapped[i] = lo + int(np.argmax(mag[lo:hi]))
    return np.unique(snapped).astype(np.int64)


def detect_qrs(signal: np.ndarray, fs: float, settings: DetectorSettings = DetectorSettings(),
               chunk: int = 1_000_000) -> np.ndarray:
    """Sample indices of detected beats in ``signal``, in order.

    ``signal`` holds integer samples less their baseline, missing ones as 0.
    """
    signal = np.asarray(signal).astype(np.int64, casting="safe")
    n = len(signal)
    if n == 0 or not fs or fs <= 0:
        return np.empty(0, dtype=np.int64)
    margin = settings.margin(fs)
    chunk = max(int(chunk), 1)
    found = []
    for core_start in range(0, n, chunk):
        core_end = min(n, core_start + chunk)
        lo, hi = max(0, core_start - margin), min(n, core_end + margin)
        beats = _detect_piece(signal[lo:hi], fs, settings) + lo
        found.append(beats[(beats >= core_start) & (beats < core_end)])
    return np.unique(np.concatenate(found)) if found else np.empty(0, dtype=np.int64)


BEATS_SCHEMA = T.StructType([
    T.StructField("batch", T.IntegerType()), T.StructField("patient_id", T.IntegerType()),
    T.StructField("segment", T.StringType()), T.StructField("sample_idx", T.LongType()),
])


def segment_beats(segment: dict, channel: int = 0, settings: DetectorSettings = DetectorSettings(),
                  chunk: int = 1_000_000) -> np.ndarray:
    """Beats of one segment, given as its decode inputs; none if it lacks the channel."""
    if channel >= segment["n_sig"]:
        return np.empty(0, np.int64)
    samples = channel_matrix(segment["content"], segment["fmt"], segment["n_sig"], segment["sig_len"])
    digital = samples[:, channel].astype(np.int64)
    missing = digital == MISSING_MARKER[segment["fmt"]]
    signal = np.where(missing, 0, digital - segment["channels"][channel]["baseline"])
    return detect_qrs(signal, segment["fs"], settings, chunk)


def detect_beats(segments: DataFrame, channel: int = 0,
                 settings: DetectorSettings = DetectorSettings(),
                 chunk: int = 1_000_000) -> DataFrame:
    """One row per detected beat: ``batch, patient_id, segment, sample_idx``.

    ``segments`` carries the decode inputs (bytes plus header fields) of decodable segments.  The
    chosen channel is decoded, missing samples become 0, and beats are found per segment.
    """
    arrow_schema = pa.schema([("batch", pa.int32()), ("patient_id", pa.int32()),
                              ("segment", pa.string()), ("sample_idx", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for r in segment_rows(batches):
            beats = segment_beats(r, channel, settings, chunk)
            yield pa.RecordBatch.from_pydict(
                {"batch": [r["batch"]] * len(beats), "patient_id": [r["patient_id"]] * len(beats),
                 "segment": [r["segment"]] * len(beats), "sample_idx": beats}, schema=arrow_schema)

    return segments.select(*DECODE_INPUT).mapInArrow(run, BEATS_SCHEMA)
