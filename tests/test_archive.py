"""Archive jobs on a small archive built here: pairing, header parsing, decoding and timelines.

All recordings, ids and outcomes below are made up for the test.
"""

import datetime as dt
import os

import numpy as np
import pytest

from icuwave import schemas
from icuwave.operators.decode import digital_samples
from icuwave.plans import archive as A
from icuwave.plans import extraction as ex


def _encode(digital, fmt):
    d = np.asarray(digital, dtype=np.int64)
    if fmt == 80:
        return (d + 128).astype(np.uint8).tobytes()
    if fmt == 16:
        return d.astype("<i2").tobytes()
    if len(d) % 2:
        d = np.append(d, 0)
    u = d & 0xFFF
    a, b = u[0::2], u[1::2]
    out = np.stack([a & 0xFF, ((a >> 8) & 0x0F) | (((b >> 8) & 0x0F) << 4), b & 0xFF], axis=1)
    return out.astype(np.uint8).tobytes()


def _header(seg, fmt, channels, sig_len, digital, crlf=False, comment=False, no_base=False):
    eol = "\r\n" if crlf else "\n"
    lines = [f"{seg} {len(channels)} 125 {sig_len}"]
    if comment:
        lines.append("# made-up recording")
    for c, name in enumerate(channels):
        col = digital[c::len(channels)]
        checksum = int(np.sum(col)) & 0xFFFF
        checksum = checksum - 65536 if checksum >= 32768 else checksum
        spec = "200/mV" if no_base else "200(0)/mV"
        lines.append(f"{seg}.dat {fmt} {spec} 12 0 {int(col[0]) if len(col) else 0} {checksum} 0 {name}")
    return (eol.join(lines) + eol).encode()


def _beat_signal(n, every=100):
    x = np.zeros(n, dtype=np.int64)
    for b in range(30, n, every):
        for d in range(-3, 4):
            if b + d < n:
                x[b + d] = 200 - 50 * abs(d)
    return x


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    t0 = dt.datetime(2026, 1, 1)
    rows = []

    def add(path, body, minutes=0):
        rows.append((path, t0 + dt.timedelta(minutes=minutes), len(body), body))

    def segment(pid, batch, seg, fmt, sig_len, n_sig=2, truncate=False, **kw):
        lead = _beat_signal(sig_len) // (2 if fmt == 80 else 1)
        other = np.arange(sig_len) % 50
        digital = np.stack([lead, other][:n_sig], axis=1).ravel() if n_sig > 1 else lead
        body = _encode(digital, fmt if fmt in (16, 80, 212) else 16)
        if truncate:
            body = body[: len(body) // 2]
        d = f"1.0/p0{batch}/p{pid:06d}/"
        add(d + f"{seg}.dat", body, 1)
        add(d + f"{seg}.hea", _header(seg, fmt, ["II", "V"][:n_sig], sig_len, digital, **kw), 2)

    segment(10, 1, "3000010_0001", 16, 1000)
    segment(10, 1, "3000010_0002", 80, 150)
    segment(10, 1, "3000010_0003", 212, 801, crlf=True, comment=True, no_base=True)
    segment(10, 1, "3000010_0004", 310, 500)
    segment(10, 1, "3000010_0005", 16, 500, truncate=True)
    segment(61, 6, "3000061_0001", 16, 1500)
    segment(61, 6, "3000061_0002", 16, 300)
    segment(61, 6, "3000061_0003", 16, 300)
    add("1.0/p01/p000010/3000010_0006.dat", b"\x00\x00" * 300)
    add("1.0/p01/p000010/3000010_layout.hea", b"3000010_layout 2 125 0\n")
    add("1.0/p01/p000010/3000010.hea", b"3000010/3 2 125 2451\n")
    add("RECORDS", b"p000010\n")
    spark.createDataFrame(rows, schemas.RECORD_FILES).coalesce(1).write.parquet(
        os.path.join(root, "record_files.parquet"))
    people = [(1, 10, "F", t0, None, None, None, 1), (2, 10, "F", t0, None, None, None, 1),
              (3, 61, "M", t0, None, None, None, None), (4, 99, "M", t0, None, None, None, 0)]
    spark.createDataFrame(people, schemas.PATIENTS).coalesce(1).write.parquet(
        os.path.join(root, "patients.parquet"))
    return root


def test_pairs_and_orphans(spark, archive):
    pairs = {r.segment for r in A.pair_segments(spark, archive).collect()}
    assert len(pairs) == 8 and "3000010_0006" not in pairs
    orphans = [tuple(r) for r in A.pair_orphans(spark, archive).collect()]
    assert orphans == [("1.0/p01/p000010/3000010_0006.dat", 10, "3000010_0006", "hea")]


def test_listing_ignores_bad_keys(spark, archive):
    got = sorted(tuple(r) for r in A.list_patients(spark, archive).collect())
    assert got == [(1, 10), (6, 61)]
    keys = {r.path: r for r in A.parse_record_key(spark, archive).collect()}
    assert keys["RECORDS"].patient_id is None and keys["RECORDS"].ext is None


def test_headers_and_errors(spark, archive):
    parsed = {r.segment: r for r in A.parse_segment_headers(spark, archive).collect()}
    assert parsed["3000010_0003"].sig_len == 801 and parsed["3000010_0003"].error is None
    assert parsed["3000010_0003"].channels[0].baseline == 0
    assert parsed["3000010_0001"].channels[1].name == "V"
    errors = {r.segment: r.reason for r in A.decode_errors(spark, archive).collect()}
    assert errors == {"3000010_0004": "format", "3000010_0005": "short_data"}
    short = {r.segment for r in A.drop_short_segments(spark, archive).collect()}
    assert "3000010_0002" not in short and "3000010_0001" in short


def test_decoding_round_trip(spark, archive):
    waves = {(r.segment, r.channel): r for r in A.decode_waveforms(spark, archive).collect()}
    lead = waves[("3000010_0003", 0)].samples
    assert len(lead) == 801 and lead[30] == pytest.approx(1.0)
    other = waves[("3000010_0001", 1)].samples
    assert other[:3] == [0.0, 1 / 200, 2 / 200]
    checks = A.verify_checksums(spark, archive).collect()
    assert checks and all(r.checksum_ok and r.initial_ok for r in checks)


def test_format_16_and_missing_marker():
    got = digital_samples(bytes([0x34, 0x12, 0xFF, 0xFF, 0x00, 0x80]), 16, 3)
    assert got.tolist() == [4660, -1, -32768]


def test_format_212_round_trip():
    values = [-2048, -1, 0, 1, 2047, 5, -300]
    assert digital_samples(_encode(values, 212), 212, 7).tolist() == values


def test_timeline_and_cap(spark, archive):
    offsets = {r.segment: r.offset for r in A.concat_segments(spark, archive).collect()}
    assert offsets["3000010_0001"] == 0 and offsets["3000010_0003"] == 1000
    capped = {r.segment for r in A.cap_observation(spark, archive, period=100).collect()}
    assert capped == {"3000061_0001", "3000061_0002"}


def test_training_features_from_archive(spark, archive, scratch):
    rows = ex.extract_training_features(spark, archive, scratch).collect()
    assert [(r.patient_id, r.label, r.batch) for r in rows] == [(10, 1, 1)]
    r = rows[0]
    assert r["min"] == 0.0 and r["min"] <= r["median"] <= r["max"] and r["mode"] == 75.0


def test_contradictory_outcomes_fail(spark, archive, tmp_path):
    from icuwave.operators.cohorts import outcome_labels
    t0 = dt.datetime(2026, 1, 1)
    bad = spark.createDataFrame([(1, 5, "F", t0, None, None, None, 1),
                                 (2, 5, "F", t0, None, None, None, 0)], schemas.PATIENTS)
    with pytest.raises(Exception):
        outcome_labels(bad).collect()
