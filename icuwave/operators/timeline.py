"""Patient timelines: usable segments laid end to end, the scoring cap and series lengths.

Offsets are running sums of ``sig_len`` in segment-name order.  A patient may own a large share of
all segments, so the running sum is taken in two levels: per (patient, record) over its segments,
and per patient over record totals.  No single window partition then holds all of a patient's
segments unless they all belong to one record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuwave.operators.headers import MIN_SEGMENT_LENGTH
from icuwave.operators.stats import HOURS, MIN_SAMPLES, PERIOD

SCORING_BATCHES = (6, 7)
TRAINING_BATCHES = (0, 1, 2, 3, 4, 5)
CAP_HOURS = 15


def usable_segments(catalog: DataFrame, min_len: int = MIN_SEGMENT_LENGTH) -> DataFrame:
    """Segments that decode (header parses, supported format, complete data) and have at least
    ``min_len`` samples."""
    return catalog.where(F.col("reason").isNull() & (F.col("sig_len") >= min_len))


def concat_segments(segments: DataFrame) -> DataFrame:
    """Adds ``offset``: the samples of the patient's earlier segments (by segment name)."""
    base = segments.withColumn("record", F.substring_index(F.col("segment"), "_", 1))
    within = (Window.partitionBy("patient_id", "record").orderBy("segment")
              .rowsBetween(Window.unboundedPreceding, -1))
    seg = base.withColumn("in_record", F.coalesce(F.sum("sig_len").over(within), F.lit(0)))
    records = base.groupBy("patient_id", "record").agg(F.sum("sig_len").alias("record_len"))
    before = (Window.partitionBy("patient_id").orderBy("record")
              .rowsBetween(Window.unboundedPreceding, -1))
    records = records.select("patient_id", "record", F.coalesce(
        F.sum("record_len").over(before), F.lit(0)).alias("record_offset"))
    return (seg.join(records, ["patient_id", "record"])
            .withColumn("offset", (F.col("record_offset") + F.col("in_record")).cast("long"))
            .drop("record", "in_record", "record_offset"))


def cap_observation(timeline: DataFrame, period: int = PERIOD, cap_hours: int = CAP_HOURS,
                    batches: Iterable[int] = SCORING_BATCHES) -> DataFrame:
    """For patients of ``batches``: keep segments starting at or before ``cap_hours * period``
    samples; the segment that crosses the cap is kept, later ones are not.  Other batches pass."""
    in_scope = F.col("batch").isin(*list(batches))
    return timeline.where(~in_scope | (F.col("offset") <= F.lit(cap_hours * period)))


def series_lengths(timeline: DataFrame) -> DataFrame:
    """``batch, patient_id, total_samples`` over the segments of a timeline."""
    return timeline.groupBy("batch", "patient_id").agg(
        F.sum("sig_len").cast("long").alias("total_samples"))


def require_min_samples(lengths: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Patients whose series is strictly longer than ``min_samples``."""
    return lengths.where(F.col("total_samples") > min_samples)


def complete_hours(total, period: int = PERIOD, hours: int = HOURS):
    """Number of ``h`` in ``1..hours`` with ``total > period * h``."""
    return F.least(F.greatest(F.floor((total - 1) / F.lit(period)), F.lit(0)),
                   F.lit(hours)).cast("int")


def observed_hours(lengths: DataFrame, period: int = PERIOD, hours: int = HOURS) -> DataFrame:
    """Series length and completed scoring hours per patient."""
    return lengths.select("batch", "patient_id", "total_samples",
                          complete_hours(F.col("total_samples"), period, hours).alias("complete_hours"))
