"""Evaluation jobs: the risk model on stays with known outcomes, and the beat detector on
recordings with hand-marked beats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave import schemas
from icuwave.functions.expressions import rate_float
from icuwave.operators import features as ft
from icuwave.operators import model as md
from icuwave.operators import risk_quality as rq
from icuwave.operators import stats as st
from icuwave.operators import timeline as tl
from icuwave.operators.beats import detect_beats
from icuwave.plans.archive import decode_inputs, segment_catalog
from icuwave.session import cut_lineage, table_path

# Rate trends hold one rate per minute.
MINUTES_PER_HOUR = 60


def trend_stays(spark: SparkSession, root: str, batches: Iterable[int]) -> tuple[DataFrame, DataFrame]:
    """``(runs, labels)`` of the stays in ``rate_trends`` that have a known outcome.

    Missing rates count as 0.  A stay that is listed repeatedly counts once, with its largest row.
    """
    stays = (spark.read.schema(schemas.RATE_TRENDS).parquet(table_path(root, "rate_trends"))
             .where(F.col("expire_flag").isin(0, 1) & F.col("batch").isin(*list(batches)))
             .groupBy(F.col("stay_id").alias("patient_id"))
             .agg(F.max(F.struct("expire_flag", "rates")).alias("stay"))
             .where(F.col("patient_id").isNotNull()))
    runs = st.as_runs(stays.select("patient_id", F.posexplode("stay.rates").alias("pos", "hr"))
                      .select("patient_id", F.col("pos").cast("long").alias("pos"),
                              rate_float(F.col("hr")).alias("hr")))
    return runs, stays.select("patient_id", F.col("stay.expire_flag").alias("label"))


def risk_model_evaluation(spark: SparkSession, root: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Separation and calibration of hourly risks on held-out stays: ``hour, n_patients, n_deaths,
    auc, calibration``.

    The forest is fitted on whole stays of the training batches and scores the complete hours of
    the scoring batches.  Every hour from 1 to 12 has a row, also if no stay reaches it.
    """
    model = md.train_risk_model(ft.stay_features(*trend_stays(spark, root, tl.TRAINING_BATCHES),
                                                 min_samples=1), seed)
    runs, labels = trend_stays(spark, root, tl.SCORING_BATCHES)
    hourly = ft.hourly_features(runs, labels, period=MINUTES_PER_HOUR, min_samples=1, padded=False)
    scored = md.score_hourly_risk(model, hourly.withColumn("complete", F.lit(True)))
    scored = cut_lineage(scored.join(labels, "patient_id").select("hour", "risk", "label"))
    hours = spark.range(1, st.HOURS + 1).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(rq.separation(scored, ["hour"]), "hour", "left")
            .join(rq.calibration(scored, ["hour"]), "hour", "left")
            .select("hour", F.coalesce("n_patients", F.lit(0)).alias("n_patients"),
                    F.coalesce("n_deaths", F.lit(0)).alias("n_deaths"), "auc",
                    F.coalesce("calibration", F.array().cast(rq.CALIBRATION)).alias("calibration")))


def tune_risk_model(spark: SparkSession, root: str, num_trees: Sequence[int] = (20, 100),
                    max_depth: Sequence[int] = (3, 5, 10), folds: int = 3,
                    seed: int = md.DEFAULT_SEED, parallel_fits: int = 4) -> DataFrame:
    """Cross-validates the forest's size and depth on the training batches: ``num_trees, max_depth,
    auc, best``.

    A stay's fold follows from its id, so it is the same for all combinations.  ``best`` marks the
    highest ``auc``; on ties the fewest trees, then the smallest depth.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "patient_id"), F.lit(folds))
    rows = cut_lineage(ft.stay_features(*trend_stays(spark, root, tl.TRAINING_BATCHES), min_samples=1)
                       .withColumn("fold", fold))

    def judge(choice: tuple[int, int, int]) -> DataFrame:
        trees, depth, k = choice
        model = md.fit_forest(rows.where(F.col("fold") != k), seed, num_trees=trees, max_depth=depth)
        return model.transform(rows.where(F.col("fold") == k)).select(
            F.lit(trees).alias("num_trees"), F.lit(depth).alias("max_depth"), "label",
            md.class_probability(F.col("probability")).alias("risk"))

    with ThreadPoolExecutor(parallel_fits) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(judge, product(num_trees, max_depth, range(folds))))
    # One row per combination, so a single window partition is small.
    rank = Window.orderBy(F.desc("auc"), "num_trees", "max_depth")
    return (rq.separation(scored, ["num_trees", "max_depth"])
            .select("num_trees", "max_depth", "auc", (F.row_number().over(rank) == 1).alias("best")))


def matched_beats(marks: Sequence[int], beats: Sequence[int], reach: float) -> int:
    """Largest number of (mark, beat) pairs at most ``reach`` samples apart, each used once.

    Both lists ascend.  As all pairs have the same reach, taking the first possible pair is optimal.
    """
    i = j = found = 0
    while i < len(marks) and j < len(beats):
        gap = beats[j] - marks[i]
        if abs(gap) <= reach:
            i, j, found = i + 1, j + 1, found + 1
        elif gap < 0:
            j += 1
        else:
            i += 1
    return found


@F.pandas_udf(T.LongType())
def _matched(marks: pd.Series, beats: pd.Series, reach: pd.Series) -> pd.Series:
    return pd.Series([matched_beats(m.tolist(), b.tolist(), r) for m, b, r in zip(marks, beats, reach)],
                     dtype="int64")


def beat_detection_accuracy(spark: SparkSession, root: str, tolerance: float = 0.15) -> DataFrame:
    """Detected against hand-marked beats for every usable segment that has marks: ``batch,
    patient_id, segment, n_annotated, n_detected, n_matched, sensitivity, ppv``.

    A detected beat matches a mark at most ``tolerance`` seconds away.  Repeated marks count once,
    marks outside the segment not at all.  Only segments with marks are decoded.
    """
    segments = cut_lineage(tl.usable_segments(segment_catalog(spark, root)))
    marks = (spark.read.schema(schemas.BEAT_ANNOTATIONS).parquet(table_path(root, "beat_annotations"))
             .join(segments.select(F.col("dat_path").alias("path"), "sig_len"), "path")
             .where((F.col("sample") >= 0) & (F.col("sample") < F.col("sig_len")))
             .groupBy("path").agg(F.array_sort(F.collect_set("sample")).alias("marks")))
    marked = cut_lineage(segments.join(marks.withColumnRenamed("path", "dat_path"), "dat_path"))
    beats = (detect_beats(decode_inputs(spark, root, marked.drop("marks")))
             .groupBy("patient_id", "segment")
             .agg(F.array_sort(F.collect_set("sample_idx")).alias("beats")))
    both = (marked.join(beats, ["patient_id", "segment"], "left")
            .withColumn("beats", F.coalesce("beats", F.array().cast("array<bigint>")))
            .withColumn("n_matched", _matched("marks", "beats", F.col("fs") * F.lit(tolerance))))
    annotated, detected = F.size("marks").cast("long"), F.size("beats").cast("long")
    return both.select("batch", "patient_id", "segment", annotated.alias("n_annotated"),
                       detected.alias("n_detected"), "n_matched",
                       (F.col("n_matched") / annotated).alias("sensitivity"),
                       F.when(detected > 0, F.col("n_matched") / detected).alias("ppv"))
