"""Streaming whole-stay and hourly features over arriving heart-rate samples.

Input: a streaming DataFrame of samples ``patient_id, hr`` plus the columns that order a patient's
samples on its timeline.  A sample may arrive late and belong before samples already seen, which
shifts every later position, so each micro-batch lands its samples and recomputes the features of
the patients it touches from all their landed samples, with the same operators as the batch jobs.
Outputs are :class:`EpochTable` logs; the current features are the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuwave.operators import features as ft
from icuwave.operators import stats as st
from icuwave.streaming.epochs import EpochTable, run_stream

STAY = T.StructType([T.StructField(c, T.DoubleType()) for c in st.FEATURES]
                    + [T.StructField("label", T.IntegerType()),
                       T.StructField("patient_id", T.LongType()),
                       T.StructField("batch", T.IntegerType())])
HOURLY = T.StructType([T.StructField("patient_id", T.LongType()),
                       T.StructField("hour", T.IntegerType())]
                      + [T.StructField(c, T.DoubleType()) for c in st.FEATURES]
                      + [T.StructField("label", T.IntegerType()),
                         T.StructField("batch", T.IntegerType()),
                         T.StructField("complete", T.BooleanType())])


def positioned(samples: DataFrame, order: Sequence[str]) -> DataFrame:
    """Samples with ``pos``: 0-based rank within the patient by ``order`` (nulls first)."""
    w = Window.partitionBy("patient_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return samples.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))


def stream_rate_features(stream: DataFrame, order: Sequence[str], labels: DataFrame,
                         batch_of: Column, out: str, checkpoint: str, kind: str = "stay",
                         period: int = st.PERIOD, min_samples: int = st.MIN_SAMPLES,
                         available_now: bool = True):
    """Maintains ``out/features``: whole-stay rows (``kind='stay'``) or twelve padded hourly rows
    per eligible patient (``kind='hourly'``)."""
    cols = ["patient_id", "hr", *order]
    sample_schema = stream.select(*cols).schema
    landed = EpochTable(f"{out}/samples", sample_schema)
    table = EpochTable(f"{out}/features", STAY if kind == "stay" else HOURLY)

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        landed.write(df.select(*cols), epoch)
        touched = df.select("patient_id").distinct()
        samples = (landed.read(spark, before=epoch + 1).drop("epoch")
                   .join(touched, "patient_id", "left_semi"))
        runs = st.as_runs(positioned(samples, order))
        batches = touched.select("patient_id", batch_of.cast("int").alias("batch"))
        if kind == "stay":
            rows = ft.stay_features(runs, labels, batches, min_samples)
        else:
            rows = ft.hourly_features(runs, labels, batches, period=period,
                                      min_samples=min_samples, padded=True)
        table.write(rows, epoch)

    return run_stream(stream.select(*cols), handle, checkpoint, available_now)


def current_features(spark, out: str, kind: str = "stay") -> DataFrame:
    keys = ["patient_id"] if kind == "stay" else ["patient_id", "hour"]
    return EpochTable(f"{out}/features", STAY if kind == "stay" else HOURLY).latest(spark, keys)
