"""Archives as tables, files and packed files, and the jobs that keep features up to date.

Files of the test tables are copied below a scratch folder where a job needs real files.
"""

import os
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from icuwave.operators import rates as rt
from icuwave.operators import segments as sg
from icuwave.operators.decode import decode_waveforms
from icuwave.plans import archive as ar
from icuwave.plans import extraction as ex
from icuwave.plans import upkeep
from icuwave.sources.archive import ArchiveFolder, ArchiveTable, PackedArchive, pack_archive
from icuwave.sources.outcomes_csv import import_outcomes


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def folder(spark, root, tmp_path_factory):
    """The archive table as single files."""
    top = tmp_path_factory.mktemp("archive of 1.0")
    for r in spark.read.parquet(f"{root}/record_files.parquet").select("path", "content").toLocalIterator():
        os.makedirs(os.path.dirname(top / r.path), exist_ok=True)
        (top / r.path).write_bytes(r.content)
    return str(top)


def rows(df):
    return sorted(map(repr, df.collect()))


def numbers(df):
    """Feature rows by cohort, patient and hour."""
    return {(r.cohort, r.patient_id, r.hour): tuple(r[c] for c in (*ex.st.FEATURES, "label")) for r in df.collect()}


@pytest.fixture(scope="module")
def whole(spark, root):
    """Features of one extraction from the whole table."""
    out = ex.new_work_dir(spark, "whole")
    upkeep.write_features(ArchiveTable(spark, root), ex.read_outcomes(spark, root), out)
    return numbers(ex.written_features(spark, out))


def test_one_pass_gives_the_runs_of_the_beats(spark):
    rng = np.random.default_rng(1)
    segments, beats = [], []
    for i, (n, length) in enumerate([(0, 300), (1, 300), (2, 300), (40, 5000), (41, 5000), (6, 0)]):
        found = np.unique(rng.choice(max(length, 1), min(n, max(length, 1)), replace=False) // 7 * 7)
        found = found[found < length]
        segments.append((i, "s", 125.0, length))
        beats += [(i, "s", int(b)) for b in found]
    segments.append((9, "s", 125.0, 100))
    beats += [(9, "s", 20), (9, "s", 99)]
    want = rt.fill_missing_rates(rt.heart_rate_runs(
        spark.createDataFrame(beats, "patient_id int, segment string, sample_idx long"),
        spark.createDataFrame(segments, "patient_id int, segment string, fs double, sig_len long")))
    got = [(i, *map(float, run)) for i, _, fs, length in segments for run in zip(*rt.rate_runs(
        np.array([b for p, _, b in beats if p == i], np.int64), length, fs))]
    assert sorted(got) == sorted((r.patient_id, r.pos, r.n, r.hr) for r in want.collect())


def test_files_give_the_same_segments_as_the_table(spark, root, folder):
    table, files = ArchiveTable(spark, root), ArchiveFolder(spark, folder)
    for batches in (None, (1, 6), (1,)):  # the archive has no batch 1
        assert (rows(table.files(batches).select("path", "length")) == rows(files.files(batches).select("path", "length")))
    fields = ["batch", "patient_id", "segment", "fmt", "reason", "sig_len", "dat_length"]
    assert rows(ar.archive_catalog(files).select(*fields)) == rows(ar.archive_catalog(table).select(*fields))
    opened = {os.path.basename(r.path) for r in files.contents("hea", (6,)).select("path").collect()}
    assert opened and all(len(n) == 16 and n.endswith(".hea") for n in opened)


def test_one_listing_finds_empty_files_too(spark, tmp_path, monkeypatch):
    """Hadoop's input formats list on one thread, which takes minutes for a large archive."""
    monkeypatch.delattr(SparkContext, "newAPIHadoopFile")
    patient = tmp_path / "1.0" / "p00" / "p000020"
    patient.mkdir(parents=True)
    for name, content in (("3000020_0001.hea", b"made up"), ("3000020_0001.dat", b""), ("3000020.hea", b"master")):
        (patient / name).write_bytes(content)
    found = ArchiveFolder(spark, str(tmp_path)).files().collect()
    assert sorted((r.path[-16:], r.length, r.modified is None) for r in found) == [
        ("3000020_0001.dat", 0, True), ("3000020_0001.hea", 7, False)]


def test_features_from_files_equal_those_from_tables(spark, root, folder, whole, scratch):
    names = ["ROW_ID", "SUBJECT_ID", "GENDER", "DOB", "DOD", "DOD_HOSP", "DOD_SSN", "EXPIRE_FLAG"]
    spark.read.parquet(f"{root}/patients.parquet").toDF(*names).coalesce(1).write.csv(f"{scratch}/csv", header=True)
    assert numbers(upkeep.extract_features_from_files(spark, folder, f"{scratch}/csv", f"{scratch}/out")) == whole


def test_packed_archive_keeps_every_byte(spark, root, scratch):
    table, size = ArchiveTable(spark, root), 200_000
    for _ in range(2):  # packing again replaces the rows
        pack_archive(table, f"{scratch}/packed", size)
    packed = PackedArchive(spark, f"{scratch}/packed")
    assert rows(packed.files()) == rows(table.files().select("path", "modified", "length"))
    for kind in ("hea", "dat"):
        content = F.sha2("content", 256)
        assert rows(packed.contents(kind).select("path", content)) == rows(table.contents(kind).select("path", content))
    assert rows(sg.pair_orphans(packed.files())) == rows(sg.pair_orphans(table.files()))
    segment = F.coalesce("header_length", F.lit(0)) + F.coalesce("data_length", F.lit(0))
    files = packed.segments().groupBy("batch", F.input_file_name()).agg(
        F.sum(segment).alias("total"), F.max(segment).alias("largest")).collect()
    assert all(f.total <= size + f.largest for f in files)
    for batch in {f.batch for f in files}:
        mine = [f.total for f in files if f.batch == batch]
        assert len(mine) <= 1 + sum(mine) / size


def test_packed_segments_are_decoded_where_they_lie(spark, root, scratch, monkeypatch):
    pack_archive(ArchiveTable(spark, root), f"{scratch}/packed")
    want = rows(ex.rate_inputs(spark, root, (0, 6))[2])
    monkeypatch.setattr(ar, "join_segment_bytes", None)
    packed = PackedArchive(spark, f"{scratch}/packed")
    found = rt.detect_rate_runs(ar.segment_inputs(packed, None))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    _, _, runs = ex.archive_rates(packed, (0, 6))
    assert rows(runs) == want
    assert decode_waveforms(ar.segment_inputs(packed, None), channel=0).count() == found.count()


@pytest.mark.parametrize("since", [datetime(2026, 2, 15), datetime(1990, 1, 1), datetime(2090, 1, 1)])
def test_refreshed_features_equal_a_whole_extraction(spark, root, whole, since):
    found = upkeep.refresh_changed_patients(spark, root, since)
    files = sg.segment_files(ArchiveTable(spark, root).files(upkeep.COHORTS)).where(F.col("modified") >= F.lit(since))
    late = {r.patient_id for r in files.select("patient_id").distinct().collect()}
    assert numbers(found) == whole
    assert {r.patient_id for r in found.where("refreshed").collect()} == late & {k[1] for k in whole}


def test_unchanged_patients_are_not_decoded(spark, root):
    archive = ArchiveTable(spark, root)
    one = archive.files((6,)).select(ar.sg.key_patient(F.col("path")).alias("patient_id")).limit(1).collect()
    only = replace(archive, patients=spark.createDataFrame(one, "patient_id int"))
    _, timeline, runs = ex.archive_rates(only, upkeep.COHORTS)
    assert {r.patient_id for r in timeline.collect()} | {r.patient_id for r in runs.collect()} <= {one[0][0]}


def test_rate_store_does_not_depend_on_loads(spark, root, scratch):
    found = upkeep.update_rate_store(spark, root, f"{scratch}/store")
    kept = ["batch", "patient_id", "segment", "sig_len", "offset"]
    assert rows(found.select(*kept)) == rows(ar.concat_segments(spark, root).select(*kept))
    before, means = rows(found.select(*kept)), found.agg(F.sum("mean_rate")).first()
    loads = [r.loaded for r in found.select("loaded").distinct().orderBy("loaded").collect()]
    start = datetime.combine(loads[0], datetime.min.time())
    end = datetime.combine(loads[1], datetime.min.time())
    upkeep.store_new_rates(ArchiveTable(spark, root), f"{scratch}/store", start, end)
    again = upkeep.stored_rates(spark, f"{scratch}/store")
    assert rows(again.select(*kept)) == before and means[0] > 0
    runs = rt.timeline_runs(again.drop("offset"), again)
    assert rows(runs) == rows(ex.archive_heart_rate_series(spark, root))


def test_no_outcome_record_is_lost(spark, scratch):
    # A made-up export with broken records.
    lines = ['"Expire_Flag",SUBJECT_ID,GENDER,ROW_ID', "1,10,F,1", ',11," ""M"", old",2', "x,12,F,3", "0,,F,4", "1,14", "0,15,M,6,more",
             "1,10,F,1", "0,12.5,M,8"]
    with open(f"{scratch}/outcomes.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    found = import_outcomes(spark, f"{scratch}/outcomes.csv", f"{scratch}/quarantine")
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == sorted([(1, 10, 1, None), (1, 10, 1, None), (2, 11, None, None), (3, None, None, "expire_flag"),
                          (4, None, None, "subject_id"), (None, None, None, "fields"), (6, None, None, "fields"),
                          (8, None, None, "subject_id")], key=repr)
    kept = spark.read.parquet(f"{scratch}/quarantine")
    assert {r.record for r in kept.collect()} == {lines[i] for i in (3, 4, 5, 6, 8)}


def test_a_stopped_extraction_shows_only_finished_patients(spark, root, whole, scratch):
    written = []

    def stop(*batch):
        written.append(batch)
        if batch == ("score", 6):
            raise ex.ExtractionStopped

    with pytest.raises(ex.ExtractionStopped):
        ex.run_feature_extraction(spark, root, scratch, on_written=stop)
    assert not ex.ff.read_score_features(spark, f"{scratch}/score").isEmpty()
    assert numbers(ex.finished_features(spark, scratch)) == {k: v for k, v in whole.items() if k[0] == "train"}
    ex.run_feature_extraction(spark, root, scratch, on_written=lambda *batch: written.append(batch))
    assert written.count(("train", 2)) == 1 and written.count(("score", 6)) == 2
    assert numbers(ex.finished_features(spark, scratch)) == whole
