"""Running totals in groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_below(counts: DataFrame, keys: Sequence[str], value: str, bucket: Column,
                     weight: str, name: str) -> DataFrame:
    """Adds ``name``: the total ``weight`` of the rows of the same ``keys`` with a smaller ``value``.

    ``counts`` has one row per ``keys`` and ``value``, none of them NULL.  ``bucket`` must not fall
    as ``value`` rises.  Sums run within each bucket and then over the bucket totals, so no task
    sorts a whole group.
    """
    k = list(keys)
    earlier = (Window.unboundedPreceding, -1)
    within = Window.partitionBy(*k, "_bucket").orderBy(value).rowsBetween(*earlier)
    before = Window.partitionBy(*k).orderBy("_bucket").rowsBetween(*earlier)
    rows = counts.withColumn("_bucket", bucket)
    buckets = (rows.groupBy(*k, "_bucket").agg(F.sum(weight).alias("_all"))
               .select(*k, "_bucket", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before")))
    return (rows.withColumn("_within", F.coalesce(F.sum(weight).over(within), F.lit(0)))
            .join(buckets, [*k, "_bucket"])
            .withColumn(name, F.col("_within") + F.col("_before"))
            .drop("_bucket", "_within", "_before"))
