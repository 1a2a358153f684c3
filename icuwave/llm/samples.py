"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.llm.shared import stored


def balanced_sample(rows: DataFrame, label: str, per_class: int, *key: str) -> DataFrame:
    """About ``per_class`` rows of each non-null value of ``label``, or all if it has fewer.

    Rows are chosen by a hash of the ``key`` columns, so the same table gives the same sample and
    no class, however frequent, passes through a single task.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = stored(rows.groupBy(F.col(label).alias("_class")).agg(F.count("*").alias("_n")), "classes")
    share = F.pmod(F.xxhash64(F.lit(41), *key), F.lit(1 << 30)) / (1 << 30)
    return (rows.join(F.broadcast(sizes), F.col(label) == F.col("_class"))
            .where(share * F.col("_n") < per_class).drop("_class", "_n"))
