"""Streaming jobs over newly uploaded archive files.

The input is a streaming DataFrame of archive objects ``path, modified, length, content`` (for
example ``spark.readStream.schema(RECORD_FILES).parquet(landing)``), arriving in upload order.

* :func:`ingest_record_files` keeps a keyed table of parsed keys and quarantines keys that do not
  fit the layout.
* :func:`pair_archive_stream` joins the streams of header and data files on folder and segment; a
  file waits in the join's state until 30 days of event time have passed.
* :func:`track_segment_files` logs arrivals, from which :func:`unpaired_files` lists the files that
  wait for a partner or have waited too long.
* :func:`track_archive_inventory` and :func:`score_hours_stream` land each micro-batch's files and
  recompute only the patients those files touch, from everything landed so far, so that a late
  earlier segment still shifts later offsets exactly as the batch jobs would.

All sinks are :class:`EpochTable` logs written by ``foreachBatch``, so replayed micro-batches
replace their own output and restarts never duplicate rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave import schemas
from icuwave.functions.expressions import key_batch, key_patient, is_segment_file
from icuwave.operators import model as md
from icuwave.operators import segments as sg
from icuwave.operators import timeline as tl
from icuwave.operators.rates import detect_rate_runs, timeline_runs
from icuwave.plans import extraction as ex
from icuwave.plans.archive import join_segment_bytes
from icuwave.session import cut_lineage
from icuwave.streaming.epochs import EpochTable, run_stream

# How long a file waits for its partner, and how far uploads may arrive out of order.
MAX_WAIT = timedelta(days=30)
UPLOAD_DISORDER = "1 day"

INGESTED = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("batch", T.IntegerType()),
    T.StructField("patient_id", T.IntegerType()), T.StructField("file_name", T.StringType()),
    T.StructField("record_name", T.StringType()), T.StructField("ext", T.StringType()),
    T.StructField("length", T.LongType()), T.StructField("modified", T.TimestampNTZType()),
])
QUARANTINED = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampNTZType()),
])


def ingest_record_files(stream: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True):
    """Upserts parsed keys into ``out/ingested`` (one row per path) and sends keys that do not fit
    ``1.0/p0<B>/p<NNNNNN>/<file>`` to ``out/quarantine`` with their raw path."""
    ingested = EpochTable(f"{out}/ingested", INGESTED)
    quarantined = EpochTable(f"{out}/quarantine", QUARANTINED)

    def handle(df: DataFrame, epoch: int) -> None:
        parsed = sg.parse_record_keys(df.select("path", "length", "modified"))
        ingested.write(parsed.where(F.col("patient_id").isNotNull()), epoch)
        quarantined.write(parsed.where(F.col("patient_id").isNull()), epoch)

    return run_stream(stream.select("path", "length", "modified"), handle, checkpoint, available_now)


def ingested_table(spark, out: str) -> DataFrame:
    """The ingested keys, each path once (its latest upload)."""
    return EpochTable(f"{out}/ingested", INGESTED).latest(spark, ["path"])


def quarantined_keys(spark, out: str) -> DataFrame:
    return EpochTable(f"{out}/quarantine", QUARANTINED).latest(spark, ["path"])


PAIR_OUT = T.StructType([
    T.StructField("batch", T.IntegerType()), T.StructField("patient_id", T.IntegerType()),
    T.StructField("segment", T.StringType()), T.StructField("hea_length", T.LongType()),
    T.StructField("dat_length", T.LongType()),
])


def pair_archive_stream(stream: DataFrame, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """Streaming pairs ``batch, patient_id, segment, hea_length, dat_length``, each emitted when its
    second file arrives, at most ``max_wait`` after the first."""
    files = (sg.segment_files(stream.select("path", "length", "modified"))
             .where(F.col("patient_id").isNotNull())
             .withColumn("uploaded", F.col("modified").cast("timestamp")))

    def half(ext: str) -> DataFrame:
        return (files.where(F.col("ext") == ext)
                .select(*[F.col(c).alias(f"{ext}_{c}") for c in
                          ("dir", "batch", "patient_id", "segment", "length", "uploaded")])
                .withWatermark(f"{ext}_uploaded", UPLOAD_DISORDER))

    hea, dat = F.col("hea_uploaded"), F.col("dat_uploaded")
    return (half("hea").join(half("dat"), (F.col("hea_dir") == F.col("dat_dir"))
                             & (F.col("hea_segment") == F.col("dat_segment"))
                             & (hea >= dat - F.lit(max_wait)) & (hea <= dat + F.lit(max_wait)))
            .select(F.col("hea_batch").alias("batch"), F.col("hea_patient_id").alias("patient_id"),
                    F.col("hea_segment").alias("segment"), "hea_length", "dat_length"))


def pair_archive_files(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Runs :func:`pair_archive_stream` into the append log ``out/pairs``."""
    pairs = EpochTable(f"{out}/pairs", PAIR_OUT)
    return run_stream(pair_archive_stream(stream), lambda df, e: pairs.write(df, e), checkpoint,
                      available_now)


def archive_pairs(spark, out: str) -> DataFrame:
    """The pairs found so far; a file that was uploaded again replaces its earlier pair."""
    return EpochTable(f"{out}/pairs", PAIR_OUT).latest(spark, ["patient_id", "segment"])


ARRIVALS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("dir", T.StringType()),
    T.StructField("patient_id", T.IntegerType()), T.StructField("segment", T.StringType()),
    T.StructField("ext", T.StringType()), T.StructField("modified", T.TimestampNTZType()),
])
CLOCK = T.StructType([T.StructField("modified", T.TimestampNTZType())])


def track_segment_files(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Logs the keys of arriving segment files in ``out/arrivals`` and each micro-batch's latest
    upload time, of any file, in ``out/clock``."""
    arrivals = EpochTable(f"{out}/arrivals", ARRIVALS)
    clock = EpochTable(f"{out}/clock", CLOCK)

    def handle(df: DataFrame, epoch: int) -> None:
        arrivals.write(sg.segment_files(df), epoch)
        clock.write(df.agg(F.max("modified").alias("modified")), epoch)

    return run_stream(stream.select("path", "modified"), handle, checkpoint, available_now)


def unpaired_files(spark, out: str, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """Logged segment files without a partner that was uploaded within ``max_wait`` of them:
    ``path, patient_id, segment, missing, modified, expired``.

    ``expired`` tells files that have waited longer than ``max_wait`` from those that still wait.
    """
    now = EpochTable(f"{out}/clock", CLOCK).read(spark).agg(F.max("modified")).first()[0]
    files = EpochTable(f"{out}/arrivals", ARRIVALS).latest(spark, ["path"])
    halves = files.groupBy("dir", "segment").agg(
        F.max(F.when(F.col("ext") == "hea", F.col("modified"))).alias("hea"),
        F.max(F.when(F.col("ext") == "dat", F.col("modified"))).alias("dat"),
        F.collect_list(F.struct("path", "patient_id", "ext", "modified")).alias("files"))
    wait = F.lit(max_wait)
    paired = (F.col("hea") <= F.col("dat") + wait) & (F.col("dat") <= F.col("hea") + wait)
    return (halves.where(~F.coalesce(paired, F.lit(False)))
            .select("segment", F.explode("files").alias("file")).select("segment", "file.*")
            .select("path", "patient_id", "segment",
                    F.when(F.col("ext") == "hea", "dat").otherwise("hea").alias("missing"), "modified",
                    (F.lit(now).cast("timestamp_ntz") > F.col("modified") + wait).alias("expired")))


LANDED = T.StructType(schemas.RECORD_FILES.fields + [T.StructField("batch", T.IntegerType()),
                                                      T.StructField("patient_id", T.IntegerType())])
INVENTORY = T.StructType([
    T.StructField("batch", T.IntegerType()), T.StructField("patient_id", T.IntegerType()),
    T.StructField("total_samples", T.LongType()), T.StructField("complete_hours", T.IntegerType()),
])


def _land(df: DataFrame, keep_data: bool) -> DataFrame:
    """Files to keep for recomputation: metadata of all, header bytes, data bytes if asked."""
    p = F.col("path")
    keep = is_segment_file(p) & (p.endswith(".hea") | (p.endswith(".dat") & F.lit(keep_data)))
    return (df.select("path", "modified", "length",
                      F.when(keep, F.col("content")).alias("content"),
                      key_batch(p).alias("batch"), key_patient(p).alias("patient_id"))
            .where(F.col("patient_id").isNotNull()))


def _touched(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Landed files of the patients ``fresh`` touches.  ``landed`` is partitioned by patient, so
    the semi join prunes the folders of other patients (dynamic partition pruning)."""
    ids = (fresh.select(key_patient(F.col("path")).alias("patient_id"))
           .where(F.col("patient_id").isNotNull()).distinct())
    return landed.join(ids, "patient_id", "left_semi")


def track_archive_inventory(stream: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True):
    """Keeps ``out/inventory`` (per patient: samples on the timeline, completed hours) up to
    date; each micro-batch recomputes the patients its files belong to."""
    landed = EpochTable(f"{out}/landed", LANDED, partition_by=["patient_id"])
    inventory = EpochTable(f"{out}/inventory", INVENTORY)

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        if df.isEmpty():
            return
        landed.write(_land(df, keep_data=False), epoch)
        files = _touched(landed.read(spark, before=epoch + 1), df)
        timeline = ex.timeline_from_files(files.drop("epoch", "batch", "patient_id"))
        inventory.write(tl.observed_hours(tl.series_lengths(timeline)), epoch)

    return run_stream(stream, handle, checkpoint, available_now)


def archive_inventory(spark, out: str) -> DataFrame:
    return EpochTable(f"{out}/inventory", INVENTORY).latest(spark, ["patient_id"])


RISK = T.StructType([
    T.StructField("patient_id", T.IntegerType()), T.StructField("hour", T.IntegerType()),
    T.StructField("risk", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
])


SEGMENT_RATES = T.StructType([
    T.StructField("batch", T.IntegerType()), T.StructField("patient_id", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("runs", T.ArrayType(T.StructType([
        T.StructField("pos", T.LongType()), T.StructField("n", T.LongType()), T.StructField("hr", T.FloatType())])))])


def score_hours_stream(stream: DataFrame, model: PipelineModel, labels: DataFrame, out: str,
                       checkpoint: str, scoring_batches=tl.SCORING_BATCHES,
                       available_now: bool = True):
    """Scores scoring-cohort patient-hours as files arrive; ``out/risk`` holds, per patient-hour,
    its latest score (incomplete hours NULL until they complete).

    A segment is decoded in the micro-batch that completes its pair of files, and its heart rate is
    kept in ``out/rates``; later micro-batches only place it on the patient's timeline.  Hours whose
    score has not changed are not written again.
    """
    landed = EpochTable(f"{out}/landed", LANDED, partition_by=["patient_id"])
    rates = EpochTable(f"{out}/rates", SEGMENT_RATES, partition_by=["patient_id"])
    risk = EpochTable(f"{out}/risk", RISK)
    in_scope = stream.where(key_batch(F.col("path")).isin(*list(scoring_batches)))

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        if df.isEmpty():
            return
        landed.write(_land(df, keep_data=True), epoch)
        files = _touched(landed.read(spark, before=epoch + 1), df)
        timeline = ex.timeline_from_files(files.drop("epoch", "batch", "patient_id"))
        arrived = df.select(F.substring_index("path", ".", 1).alias("stem")).distinct()
        new = timeline.join(arrived, F.substring_index("dat_path", ".", 1) == F.col("stem"), "left_semi")
        data = files.where(F.col("path").endswith(".dat")).select("path", "content")
        rates.write(detect_rate_runs(join_segment_bytes(data, new)), epoch)
        known = _touched(rates.read(spark, before=epoch + 1), df)
        last = known.groupBy("patient_id", "segment").agg(F.max("epoch").alias("epoch"))
        runs = cut_lineage(timeline_runs(known.join(last, ["patient_id", "segment", "epoch"]), timeline))
        scored = md.score_hourly_risk(model, ex.scoring_rows(runs, timeline, labels))
        # Compared before this micro-batch, so a replay writes the same rows.
        before = risk.latest(spark, ["patient_id", "hour"], before=epoch).select(
            "patient_id", "hour", F.struct("risk", "prediction").alias("earlier"))
        changed = scored.join(before, ["patient_id", "hour"], "left").where(
            F.col("earlier").isNull() | ~F.col("earlier").eqNullSafe(F.struct("risk", "prediction")))
        risk.write(changed, epoch)

    return run_stream(in_scope, handle, checkpoint, available_now)


def scored_hours(spark, out: str) -> DataFrame:
    return EpochTable(f"{out}/risk", RISK).latest(spark, ["patient_id", "hour"])
