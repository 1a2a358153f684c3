"""Jobs that keep features, rates and the archive itself up to date as files arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.functions.expressions import key_batch, key_patient
from icuwave.operators import cohorts as co
from icuwave.operators import headers as hd
from icuwave.operators import segments as sg
from icuwave.operators import timeline as tl
from icuwave.operators.rates import detect_rate_runs
from icuwave.plans import extraction as ex
from icuwave.plans.archive import Archive, segment_inputs
from icuwave.session import cut_lineage, new_work_dir
from icuwave.sources import feature_files as ff
from icuwave.sources.archive import (ArchiveFolder, ArchiveTable, PackedArchive, pack_archive,
                                     read_outcomes)
from icuwave.sources.outcomes_csv import import_outcomes

COHORTS = ex.TRAINING + ex.SCORING


# --- feature sets -----------------------------------------------------------------------------

def write_features(archive: Archive, outcomes: DataFrame, out: str) -> None:
    """Writes the training and scoring features of an archive, and what could not be used with the
    reason, to ``train``, ``score`` and ``quarantine`` under ``out``."""
    labels = co.outcome_labels(outcomes)
    catalog, timeline, runs = ex.archive_rates(archive, COHORTS)
    ex.quarantine(archive, catalog, COHORTS).write.mode("overwrite").parquet(f"{out}/quarantine")
    train, score = (F.col("batch").isin(*b) for b in (ex.TRAINING, ex.SCORING))
    ff.write_train_features(ex.training_rows(runs.where(train), timeline.where(train), labels), f"{out}/train")
    ff.write_score_features(ex.scoring_rows(runs.where(score), timeline.where(score), labels), f"{out}/score")


def extract_features_from_files(spark: SparkSession, folder: str, outcomes_csv: str, out: str) -> DataFrame:
    """Features straight from an archive's files and the outcome export where they lie: ``cohort,
    patient_id, hour, min .. kurtosis, label``, as written under ``out``.

    Outcomes that cannot be used are set aside in ``out/outcomes_quarantine``.
    """
    outcomes = import_outcomes(spark, outcomes_csv, f"{out}/outcomes_quarantine").where("reason is null")
    write_features(ArchiveFolder(spark, folder), outcomes.select(
        F.col("patient_id").alias("subject_id"), F.col("label").alias("expire_flag")), out)
    return ex.written_features(spark, out)


def refresh_features(archive: ArchiveTable, outcomes: DataFrame, out: str, since: datetime) -> DataFrame:
    """Brings the features under ``out`` up to date with files uploaded at or after ``since``.

    Only patients with such a file are decoded, from all of their files, and their rows replace the
    old ones.  Returns those patients: ``batch, patient_id``.

    Training folders hold a batch each, so a batch with a changed patient is written again with the
    other patients' rows as they were.  A patient or batch that no longer yields rows gets a
    placeholder row (patient 0), which readers leave out.
    """
    spark = archive.spark
    late = archive.files(COHORTS).where(F.col("modified") >= F.lit(since).cast("timestamp_ntz"))
    changed = cut_lineage(late.select(key_batch(F.col("path")).alias("batch"),
                                      key_patient(F.col("path")).alias("patient_id")).distinct())
    labels = co.outcome_labels(outcomes)
    _, timeline, runs = ex.archive_rates(replace(archive, patients=changed), COHORTS)
    train, score = (F.col("batch").isin(*b) for b in (ex.TRAINING, ex.SCORING))

    touched = changed.where(train).select("batch").distinct()
    fresh = ex.training_rows(runs.where(train), timeline.where(train), labels)
    others = (ff.read_train_features(spark, f"{out}/train").join(touched, "batch", "left_semi")
              .join(changed.select(F.col("patient_id").cast("long")), "patient_id", "left_anti"))
    rows = cut_lineage(others.unionByName(fresh.select(*others.columns)))
    none = touched.join(rows, "batch", "left_anti").withColumn("patient_id", F.lit(0))
    ff.write_train_features(rows.unionByName(none, allowMissingColumns=True), f"{out}/train",
                            partition_overwrite="dynamic")

    fresh = cut_lineage(ex.scoring_rows(runs.where(score), timeline.where(score), labels))
    gone = (ff.read_score_features(spark, f"{out}/score").select(F.col("patient_id").cast("int")).distinct()
            .join(changed, "patient_id", "left_semi").join(fresh, "patient_id", "left_anti")
            .select(F.col("patient_id").alias(ff.PATIENT_FOLDER), F.lit(0).alias("patient_id")))
    ff.write_score_features(
        fresh.withColumn(ff.PATIENT_FOLDER, F.col("patient_id")).unionByName(cut_lineage(gone), allowMissingColumns=True),
        f"{out}/score", partition_overwrite="dynamic")
    return changed


def refresh_changed_patients(spark: SparkSession, root: str, since: datetime = datetime(2026, 2, 15),
                             out_dir: str | None = None) -> DataFrame:
    """Writes the features of all files uploaded before ``since``, then refreshes them with the later
    ones: ``cohort, patient_id, hour, min .. kurtosis, label, refreshed`` (the patient's files changed)."""
    out = out_dir or new_work_dir(spark, "refreshed")
    archive, outcomes = ArchiveTable(spark, root), read_outcomes(spark, root)
    write_features(replace(archive, before=since), outcomes, out)
    changed = refresh_features(archive, outcomes, out, since).select("patient_id", F.lit(True).alias("refreshed"))
    return (ex.written_features(spark, out).join(changed, "patient_id", "left")
            .select("cohort", "patient_id", "hour", *ex.st.FEATURES, "label",
                    F.coalesce("refreshed", F.lit(False)).alias("refreshed")))


# --- stored heart rates -----------------------------------------------------------------------

RATE_STORE = ("batch int, patient_id int, segment string, sig_len bigint, "
              "runs array<struct<pos:bigint,n:bigint,hr:float>>, loaded date")


def store_new_rates(archive: ArchiveTable, store: str, start: datetime, end: datetime) -> None:
    """Adds the heart rates of segments whose later file was uploaded from ``start`` until before
    ``end``.

    Only these segments are opened; files without a partner wait for a later load.  A load replaces
    what it wrote before, so it can be repeated after a stop.
    """
    archive = replace(archive, before=end)
    pairs = sg.pair_segments(archive.files()).where(
        F.greatest("hea_modified", "dat_modified") >= F.lit(start).cast("timestamp_ntz"))
    new = cut_lineage(tl.usable_segments(hd.with_decode_status(
        hd.parse_segment_headers(pairs, archive.contents("hea")))))
    rates = detect_rate_runs(segment_inputs(archive, new)).join(
        new.select("patient_id", "segment", "sig_len"), ["patient_id", "segment"])
    (rates.withColumn("loaded", F.lit(start.date())).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("loaded").parquet(store))


def stored_rates(spark: SparkSession, store: str) -> DataFrame:
    """All stored segments with their places on the patients' timelines (``offset``).

    Places follow from lengths alone, so a late segment moves later ones without decoding them."""
    return tl.concat_segments(spark.read.schema(RATE_STORE).parquet(store))


def update_rate_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Loads the archive's uploads month by month into a store of heart rates: ``batch, patient_id,
    segment, sig_len, offset, loaded`` (first day of the month), ``mean_rate``."""
    store = store or new_work_dir(spark, "rate-store")
    archive = ArchiveTable(spark, root)
    month = F.date_trunc("month", "modified")
    months = archive.files().select(month.alias("start"), F.add_months(month, 1).cast("timestamp").alias("end"))
    for start, end in months.distinct().orderBy("start").collect():
        store_new_rates(archive, store, start, end)
    total = F.aggregate("runs", F.lit(0.0), lambda sum_, run: sum_ + run["n"] * run["hr"].cast("double"))
    return stored_rates(spark, store).select("batch", "patient_id", "segment", "sig_len", "offset", "loaded",
                                             (total / F.col("sig_len")).alias("mean_rate"))


# --- the archive itself -----------------------------------------------------------------------

def packed_segments(spark: SparkSession, root: str, folder: str | None = None,
                    file_size: int = 128 << 20) -> DataFrame:
    """Packs the archive's segment files into files of about ``file_size`` bytes and reads them back:
    ``batch, patient_id, segment, header, data, header_modified, data_modified``."""
    folder = folder or new_work_dir(spark, "packed")
    pack_archive(ArchiveTable(spark, root), folder, file_size)
    return PackedArchive(spark, folder).segments().select(
        "batch", "patient_id", "segment", "header", "data", "header_modified", "data_modified")
