"""Feature sets: labelled whole-stay rows, padded hourly rows, and set-level operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.operators import stats as st

FEATURES = st.FEATURES


def stay_features(runs: DataFrame, labels: DataFrame, batches: DataFrame | None = None,
                  min_samples: int = st.MIN_SAMPLES) -> DataFrame:
    """One training row per patient: ``min .. kurtosis, label, patient_id[, batch]``.

    Only patients with more than ``min_samples`` samples and a non-null label are kept.
    ``labels`` holds ``patient_id, label``; ``batches`` (optional) ``patient_id, batch``.
    """
    stats = st.whole_stay_statistics(runs, min_samples)
    j = stats.join(labels.where(F.col("label").isNotNull()), "patient_id")
    cols = [*FEATURES, "label", "patient_id"]
    if batches is not None:
        j = j.join(batches, "patient_id")
        cols.append("batch")
    return j.select(*cols)


def hourly_features(runs: DataFrame, labels: DataFrame, batches: DataFrame | None = None,
                    period: int = st.PERIOD, hours: int = st.HOURS,
                    min_samples: int = st.MIN_SAMPLES, padded: bool = True) -> DataFrame:
    """Scoring rows per patient and hour: ``patient_id, hour, min .. kurtosis, label[, batch]
    [, complete]``.

    With ``padded`` every eligible patient gets ``hours`` rows, incomplete ones holding -1;
    otherwise only complete hours are returned.  The label is NULL for unknown patients.
    """
    if padded:
        rows = st.padded_hourly_statistics(runs, period, hours, min_samples)
        extra = ["complete"]
    else:
        rows = st.hourly_statistics(runs, period, hours, min_samples).drop("total_samples")
        extra = []
    j = rows.join(labels, "patient_id", "left")
    cols = ["patient_id", "hour", *FEATURES, "label"]
    if batches is not None:
        j = j.join(batches, "patient_id", "left")
        cols.append("batch")
    return j.select(*cols, *extra)


def union_features(parts: Iterable[DataFrame]) -> DataFrame:
    """All rows of separately produced feature sets, matched by column name."""
    return reduce(lambda a, b: a.unionByName(b), list(parts))


def drop_placeholder_rows(features: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows with a positive id; placeholder rows (id 0) and rows without an id are removed."""
    return features.where(F.col(key) > 0)


def assemble_features(features: DataFrame, keep: Sequence[str] = ("patient_id", "label")) -> DataFrame:
    """``keep`` columns plus ``features``, the 7-element vector in the fixed order.

    A NULL feature value fails the job (the assembler's default ``handleInvalid='error'``).
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    return assembler.transform(features).select(*keep, "features")
