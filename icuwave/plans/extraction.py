"""Feature extraction from the waveform archive: training (whole stay) and scoring (hourly) sets.

One lazy plan covers all batches of a cohort: segment catalog from headers, timeline offsets and
the 15-hour scoring cap (before any data is decoded), beat detection on the data bytes of the
remaining segments, rate runs, histograms and statistics.  The catalog and the rate runs feed
several outputs, so each is checkpointed once into the shared folder (``spark.checkpoint.dir``):
a lost executor then recomputes a partition of a checkpoint, not the whole archive scan.

Outputs are headerless CSV feature folders (one per batch for training, one per patient for
scoring) plus a quarantine table listing orphan files and undecodable segments with a reason.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave.operators import cohorts as co
from icuwave.operators import features as ft
from icuwave.operators import segments as sg
from icuwave.operators import stats as st
from icuwave.operators import timeline as tl
from icuwave.operators.rates import detect_rate_runs, timeline_runs
from icuwave.functions.expressions import is_segment_file
from icuwave.plans.archive import (Archive, archive_catalog, catalog_from_files, join_segment_bytes,
                                   segment_inputs)
from icuwave.session import cut_lineage, new_work_dir, read_if_written
from icuwave.sources import feature_files as ff
from icuwave.sources.archive import ArchiveTable, read_outcomes, read_record_files

TRAINING = tl.TRAINING_BATCHES
SCORING = tl.SCORING_BATCHES


def archive_rates(archive: Archive, batches: Iterable[int], capped: bool = True):
    """``(catalog, timeline, runs)`` of an archive for the given batches.

    ``timeline``: usable segments with offsets, scoring batches capped unless ``capped`` is false.
    ``runs``: rate runs on each patient's timeline, undefined rates as 0 (``batch, patient_id,
    segment, pos, n, hr``).  Catalog and runs are stored, as several outputs use them; each segment
    is decoded once and yields its runs in the same pass.
    """
    batches = list(batches)
    catalog = cut_lineage(archive_catalog(archive, batches))
    timeline = tl.concat_segments(tl.usable_segments(catalog))
    if capped:
        timeline = tl.cap_observation(timeline)
    found = detect_rate_runs(segment_inputs(archive, timeline, batches))
    return catalog, timeline, cut_lineage(timeline_runs(found, timeline))


def rate_inputs(spark: SparkSession, root: str, batches: Iterable[int], capped: bool = True):
    """:func:`archive_rates` of the archive table under ``root``."""
    return archive_rates(ArchiveTable(spark, root), batches, capped)


def timeline_from_files(files: DataFrame) -> DataFrame:
    """Capped timeline of usable segments from a DataFrame of archive files (``path, modified, length,
    content``), of which only headers need content."""
    headers = files.where(is_segment_file(F.col("path")) & F.col("path").endswith(".hea"))
    catalog = cut_lineage(catalog_from_files(files.select("path", "modified", "length"),
                                             headers.select("path", "content")))
    return tl.cap_observation(tl.concat_segments(tl.usable_segments(catalog)))


def quarantine(archive: Archive, catalog: DataFrame, batches: Iterable[int]) -> DataFrame:
    """Orphan files and undecodable segments: ``batch, patient_id, segment, path, reason``.

    Orphans carry reason 'missing_hea' or 'missing_dat'; segments the decoder cannot read carry
    'header', 'format' or 'short_data'.
    """
    orphans = sg.pair_orphans(archive.files(list(batches))).select(
        "batch", "patient_id", "segment", "path",
        F.concat(F.lit("missing_"), F.col("missing")).alias("reason"))
    errors = catalog.where(F.col("reason").isNotNull()).select(
        "batch", "patient_id", "segment", F.col("dat_path").alias("path"), "reason")
    return orphans.unionByName(errors)


def _batches_of(timeline: DataFrame) -> DataFrame:
    return timeline.select("patient_id", "batch").distinct()


def training_rows(runs: DataFrame, timeline: DataFrame, labels: DataFrame,
                  min_samples: int = st.MIN_SAMPLES) -> DataFrame:
    """Labelled whole-stay rows: ``min .. kurtosis, label, patient_id, batch``."""
    return ft.stay_features(runs, labels, _batches_of(timeline), min_samples)


def scoring_rows(runs: DataFrame, timeline: DataFrame, labels: DataFrame,
                 period: int = st.PERIOD, min_samples: int = st.MIN_SAMPLES) -> DataFrame:
    """Twelve rows per eligible patient: ``patient_id, hour, min .. kurtosis, label, batch,
    complete`` (incomplete hours hold -1)."""
    return ft.hourly_features(runs, labels, _batches_of(timeline), period=period,
                              min_samples=min_samples, padded=True)


def _labels(spark, root):
    return co.outcome_labels(read_outcomes(spark, root))


def _write_quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def extract_training_features(spark: SparkSession, root: str, out_dir: str | None = None,
                              batches: Iterable[int] = TRAINING) -> DataFrame:
    """Writes the training set (CSV by batch) and the quarantine table under ``out_dir``, and
    returns the written rows read back: ``min .. kurtosis, label, patient_id, batch``."""
    out = out_dir or new_work_dir(spark, "training")
    catalog, timeline, runs = rate_inputs(spark, root, batches)
    _write_quarantine(quarantine(ArchiveTable(spark, root), catalog, batches), f"{out}/quarantine")
    ff.write_train_features(training_rows(runs, timeline, _labels(spark, root)), f"{out}/train")
    back = ff.read_train_features(spark, f"{out}/train")
    return back.withColumn("patient_id", F.col("patient_id").cast("int"))


def extract_scoring_features(spark: SparkSession, root: str, out_dir: str | None = None,
                             batches: Iterable[int] = SCORING) -> DataFrame:
    """Writes the hourly scoring set (CSV by patient) and the quarantine table under
    ``out_dir``, and returns the written rows read back."""
    out = out_dir or new_work_dir(spark, "scoring")
    catalog, timeline, runs = rate_inputs(spark, root, batches)
    _write_quarantine(quarantine(ArchiveTable(spark, root), catalog, batches), f"{out}/quarantine")
    ff.write_score_features(scoring_rows(runs, timeline, _labels(spark, root)), f"{out}/score")
    return _scoring_back(spark, f"{out}/score")


def _scoring_back(spark, path):
    back = ff.read_score_features(spark, path)
    return back.select(F.col("patient_id").cast("int").alias("patient_id"), "hour", "complete",
                       *st.FEATURES, "label", "batch")


QUARANTINE = T.StructType([
    T.StructField("patient_id", T.IntegerType()), T.StructField("segment", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("cohort", T.StringType()), T.StructField("batch", T.IntegerType())])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("cohort", T.StringType()), T.StructField("batch", T.IntegerType()),
    T.StructField("patient_id", T.IntegerType())])


def _progress(spark: SparkSession, out: str) -> DataFrame:
    """Finished batches (``patient_id`` NULL) and the patients with rows in them."""
    return read_if_written(spark, f"{out}/progress", PROGRESS_SCHEMA)


def _mark_done(spark: SparkSession, out: str, cohort: str, batch: int, rows: DataFrame) -> None:
    """Records a batch and its patients in one file, so either all of them count or none."""
    done = rows.select("patient_id").distinct().union(spark.createDataFrame([(None,)], "patient_id int"))
    (done.select(F.lit(cohort).alias("cohort"), F.lit(batch).alias("batch"), F.col("patient_id").cast("int"))
     .coalesce(1).write.mode("append").parquet(f"{out}/progress"))


def run_feature_extraction(spark: SparkSession, root: str, out: str,
                           train: Iterable[int] = TRAINING, score: Iterable[int] = SCORING,
                           resume: bool = True,
                           on_written: Callable[[str, int], None] = lambda cohort, batch: None) -> None:
    """Extracts and writes both feature sets under ``out``, committing batch by batch.

    Each batch's folders are replaced in one job (dynamic partition overwrite) and then recorded
    in ``out/progress`` with their patients; ``on_written(cohort, batch)`` is called in between.
    With ``resume`` a restart skips the recorded batches, so an interrupted run finishes with every
    row exactly once.  :func:`finished_features` reads recorded patients only.
    """
    done = {(r.cohort, r.batch) for r in _progress(spark, out).where("patient_id is null").collect()} if resume else set()
    todo = {"train": [b for b in train if ("train", b) not in done],
            "score": [b for b in score if ("score", b) not in done]}
    labels = _labels(spark, root)
    for cohort, batches in todo.items():
        if not batches:
            continue
        catalog, timeline, runs = rate_inputs(spark, root, batches)
        (quarantine(ArchiveTable(spark, root), catalog, batches).withColumn("cohort", F.lit(cohort))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("cohort", "batch").parquet(f"{out}/quarantine"))
        make, write = ((training_rows, ff.write_train_features) if cohort == "train"
                       else (scoring_rows, ff.write_score_features))
        rows = cut_lineage(make(runs, timeline, labels))
        for b in batches:
            part = rows.where(F.col("batch") == b)
            write(part, f"{out}/{cohort}", partition_overwrite="dynamic")
            on_written(cohort, b)
            _mark_done(spark, out, cohort, b, part)


def feature_extraction_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs extraction over batches 0-7 and reports per batch what it wrote:
    ``batch, cohort, n_patients, n_written, n_rows, n_orphans, n_decode_errors``."""
    out = out_dir or new_work_dir(spark, "extraction")
    run_feature_extraction(spark, root, out)
    return extraction_summary(spark, root, out)


def extraction_summary(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Per-batch counts of patients, written rows, orphans and decode errors of a run in ``out``."""
    files = read_record_files(spark, root, ("path",), TRAINING + SCORING)
    patients = (co.split_cohorts(sg.list_patients(files))
                .groupBy("batch", "cohort").agg(F.count(F.lit(1)).alias("n_patients")))
    train = ff.read_train_features(spark, f"{out}/train").select("batch", "patient_id")
    score = ff.read_score_features(spark, f"{out}/score").select("batch", "patient_id")
    written = (train.unionByName(score).groupBy("batch")
               .agg(F.count_distinct("patient_id").alias("n_written"),
                    F.count(F.lit(1)).alias("n_rows")))
    q = spark.read.schema(QUARANTINE).parquet(f"{out}/quarantine")
    issues = q.groupBy("batch").agg(
        F.count_if(F.col("reason").startswith("missing_")).alias("n_orphans"),
        F.count_if(~F.col("reason").startswith("missing_")).alias("n_decode_errors"))
    return (patients.join(written, "batch", "left").join(issues, "batch", "left")
            .select("batch", "cohort", F.col("n_patients").cast("long"),
                    F.coalesce("n_written", F.lit(0)).cast("long").alias("n_written"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_orphans", F.lit(0)).cast("long").alias("n_orphans"),
                    F.coalesce("n_decode_errors", F.lit(0)).cast("long").alias("n_decode_errors")))


def written_features(spark: SparkSession, out: str) -> DataFrame:
    """Both written sets together: ``cohort, patient_id, hour, min .. kurtosis, label``
    (training rows have a NULL hour)."""
    train = ff.read_train_features(spark, out + "/train").select(
        F.lit("train").alias("cohort"), F.col("patient_id").cast("int").alias("patient_id"),
        F.lit(None).cast("int").alias("hour"), *st.FEATURES, "label")
    score = ff.read_score_features(spark, out + "/score").select(
        F.lit("score").alias("cohort"), F.col("patient_id").cast("int").alias("patient_id"),
        "hour", *st.FEATURES, "label")
    return ft.drop_placeholder_rows(train.unionByName(score))


def finished_features(spark: SparkSession, out: str) -> DataFrame:
    """:func:`written_features` of the patients that a run has recorded as finished; what a stopped run
    left behind stays invisible."""
    done = _progress(spark, out).select("cohort", "patient_id").distinct()
    return written_features(spark, out).join(done, ["cohort", "patient_id"], "left_semi")


class ExtractionStopped(Exception):
    """Ends an extraction on purpose."""


def resume_feature_extraction(spark: SparkSession, root: str, out_dir: str | None = None,
                              stop_at: tuple[str, int] = ("score", 6)) -> DataFrame:
    """Stops an extraction after it has written the files of batch ``stop_at`` and before it records
    them, then starts it again.  Returns the finished output, which equals that of one
    uninterrupted run."""
    out = out_dir or new_work_dir(spark, "resumable")

    def stop(cohort: str, batch: int) -> None:
        if (cohort, batch) == stop_at:
            raise ExtractionStopped(f"{cohort} batch {batch}")

    try:
        run_feature_extraction(spark, root, out, on_written=stop)
    except ExtractionStopped:
        run_feature_extraction(spark, root, out)
    return finished_features(spark, out)


def archive_heart_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample heart rate of every usable segment, as runs on the patient timeline:
    ``batch, patient_id, segment, pos, n, hr``."""
    _, _, runs = rate_inputs(spark, root, TRAINING + SCORING + (8, 9), capped=False)
    return runs.select("batch", "patient_id", "segment", "pos", "n", "hr")
