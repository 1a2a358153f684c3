"""Evaluation and recording reports: ranks against brute force on made-up scores and beats, jobs
against reference SQL and plain Python on the shared tables."""

import datetime as dt
import os
import random

import duckdb
import pytest

from icuwave import schemas
from icuwave.operators import risk_quality as rq
from icuwave.plans import archive as A
from icuwave.plans import evaluation as ev
from icuwave.plans import recordings as rec
from icuwave.streaming import archive as sa


def test_separation_and_calibration(spark):
    rng = random.Random(4)
    rows = [(h, rng.choice([0.0, 0.25, rng.random(), 1.0]), rng.randint(0, 1))
            for h in (1, 2) for _ in range(60)] + [(3, 0.5, 1)]
    scored = spark.createDataFrame(rows, "hour int, risk double, label int")
    got = {r.hour: r for r in rq.separation(scored, ["hour"]).collect()}
    for hour in (1, 2):
        dead = [r for h, r, y in rows if h == hour and y]
        alive = [r for h, r, y in rows if h == hour and not y]
        wins = sum((d > a) + 0.5 * (d == a) for d in dead for a in alive)
        assert got[hour].auc == pytest.approx(wins / len(dead) / len(alive))
        assert (got[hour].n_patients, got[hour].n_deaths) == (60, len(dead))
    assert got[3].auc is None
    bins = {r.hour: r.calibration for r in rq.calibration(scored, ["hour"]).collect()}
    assert sum(b.n for b in bins[1]) == 60 and bins[1][-1].bin == 9
    assert [tuple(b) for b in bins[3]] == [(5, 1, 0.5, 1.0)]


def test_matched_beats_is_the_largest_matching():
    def best(marks, beats):
        if not marks:
            return 0
        options = [best(marks[1:], beats[:i] + beats[i + 1:]) + 1
                   for i, b in enumerate(beats) if abs(b - marks[0]) <= 3]
        return max([best(marks[1:], beats), *options])

    rng = random.Random(1)
    for _ in range(200):
        marks, beats = (sorted(rng.sample(range(20), rng.randint(0, 5))) for _ in range(2))
        assert ev.matched_beats(marks, beats, 3) == best(marks, beats)


def test_detector_finds_marked_beats(spark, data_dir):
    rows = ev.beat_detection_accuracy(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and all(r.n_matched <= min(r.n_annotated, r.n_detected) for r in rows)
    assert sum(r.n_matched for r in rows) > 0.8 * sum(r.n_annotated for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.1"])
def test_record_completeness_matches_reference_sql(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW record_files AS SELECT * FROM read_parquet('{root}/record_files.parquet')")
    want = con.sql(rec.RECORD_COMPLETENESS_SQL)
    got = rec.record_completeness(spark, root).select(*want.columns).collect()
    assert sorted(map(tuple, got)) == sorted(want.fetchall())


def test_stay_length_by_outcome(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    totals, period = {}, 50_000
    for r in A.concat_segments(spark, root).collect():
        totals[r.patient_id] = totals.get(r.patient_id, 0) + r.sig_len
    labels = {r.patient_id: r.label for r in A.read_patients(spark, root).collect()}
    groups = {}
    for p, n in totals.items():
        groups.setdefault(labels.get(p), []).append(n)
    got = {r.label: r for r in rec.stay_length_by_outcome(spark, root, period).collect()}
    assert got.keys() == groups.keys()
    for label, lengths in groups.items():
        lengths.sort()
        r = got[label]
        assert (r.n_patients, r.min_hours, r.max_hours) == (
            len(lengths), lengths[0] / period, lengths[-1] / period)
        assert r.median_hours == lengths[(len(lengths) + 1) // 2 - 1] / period
        assert r.mean_hours == pytest.approx(sum(lengths) / len(lengths) / period)
        reach = [sum(n > h * period for n in lengths) for h in range(1, 1000)]
        assert r.reaching == [n for n in reach if n]


def test_unpaired_files_and_late_partners(spark, scratch):
    # Made-up uploads: 1 pairs after 29 days, 2 after 31 days, 3 still waits; 1 is sent again.
    t0, d = dt.datetime(2026, 1, 1), "1.0/p01/p000010/3000010_000"
    parts = [[("1.dat", 0), ("2.dat", 0)], [("1.hea", 29), ("1.hea", 29)], [("2.hea", 31)], [("3.dat", 60)]]
    for k, part in enumerate(parts):
        rows = [(d + name, t0 + dt.timedelta(days=day), 1, b"x") for name, day in part]
        spark.createDataFrame(rows, schemas.RECORD_FILES).write.parquet(f"{scratch}/in/part-{k}")
        for start, name in ((sa.track_segment_files, "files"), (sa.pair_archive_files, "pairs")):
            start(spark.readStream.schema(schemas.RECORD_FILES).parquet(f"{scratch}/in/part-*"),
                  f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")
    got = sorted((r.path[-5:], r.missing, r.expired) for r in sa.unpaired_files(spark, f"{scratch}/files").collect())
    assert got == [("2.dat", "hea", True), ("2.hea", "dat", False), ("3.dat", "hea", False)]
    assert [r.segment[-1] for r in sa.archive_pairs(spark, f"{scratch}/pairs").collect()] == ["1"]
