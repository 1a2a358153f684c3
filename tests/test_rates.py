"""Heart rate from beats, and beat detection on planted signals."""

import numpy as np
import pytest

from icuwave.operators.beats import detect_qrs, window_max
from icuwave.operators.rates import fill_missing_rates, heart_rate_runs


def test_rate_runs_example(spark):
    beats = spark.createDataFrame([(1, "s", b) for b in (50, 175, 275, 400)],
                                  "patient_id int, segment string, sample_idx long")
    segs = spark.createDataFrame([(1, "s", 125.0, 500)], "patient_id int, segment string, fs double, sig_len long")
    rows = sorted(tuple(r) for r in heart_rate_runs(beats, segs).select("pos", "n", "hr").collect())
    assert [(p, n) for p, n, _ in rows] == [(0, 176), (176, 100), (276, 125), (401, 99)]
    assert np.isnan(rows[0][2]) and [h for _, _, h in rows[1:]] == [60.0, 75.0, 60.0]


def test_segment_without_beats_is_undefined(spark):
    beats = spark.createDataFrame([(1, "a", 10)], "patient_id int, segment string, sample_idx long")
    segs = spark.createDataFrame([(1, "a", 125.0, 300), (1, "b", 125.0, 250)],
                                 "patient_id int, segment string, fs double, sig_len long")
    rows = fill_missing_rates(heart_rate_runs(beats, segs)).collect()
    assert sorted((r.segment, r.pos, r.n, r.hr) for r in rows) == [("a", 0, 300, 0.0), ("b", 0, 250, 0.0)]


def test_window_max_matches_brute_force():
    rng = np.random.default_rng(3)
    a = rng.normal(size=257)
    for lo, hi in [(-3, 3), (-5, -1), (1, 4), (-40, 40)]:
        got = window_max(a, lo, hi)
        for i in range(len(a)):
            w = a[max(0, i + lo):max(0, min(len(a), i + hi + 1))]
            want = w.max() if w.size else -np.inf
            assert got[i] == want


def _planted(beats, length):
    x = np.zeros(length, np.int64)
    for b in beats:
        for d in range(-3, 4):
            if 0 <= b + d < length:
                x[b + d] = 200 - 50 * abs(d)
    return x


@pytest.mark.parametrize("chunk", [97, 500, 1_000_000])
def test_planted_beats_found_at_any_chunking(chunk):
    rng = np.random.default_rng(11)
    beats = np.cumsum(rng.integers(63, 126, size=80)) + 20
    x = _planted(beats, int(beats[-1]) + 50)
    got = detect_qrs(x, 125.0, chunk=chunk)
    assert got.tolist() == beats.tolist()


@pytest.mark.parametrize("level", [0, 74, -2047])
def test_flat_signal_has_no_beats(level):
    assert detect_qrs(np.full(5000, level), 125.0).size == 0


def test_flat_stretches_do_not_depend_on_chunking():
    # An invented recording: beats, then a lead that has come off and stays at one level.
    rng = np.random.default_rng(5)
    x = np.concatenate([_planted(np.arange(50, 4000, 90), 4050), np.full(9000, 137),
                        _planted(np.arange(50, 4000, 110), 4050) + rng.integers(-3, 4, 4050)])
    whole = detect_qrs(x, 125.0).tolist()
    assert len(whole) > 60
    for chunk in (97, 1000):
        assert detect_qrs(x, 125.0, chunk=chunk).tolist() == whole
