"""How well risk scores separate deaths from survivors, and how well they are calibrated.

Input rows hold a grouping key, ``risk`` (0 to 1) and ``label`` (1 = death, 0 = survivor).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuwave.operators.ranks import with_total_below

CALIBRATION = "array<struct<bin:int,n:bigint,mean_risk:double,death_rate:double>>"


def separation(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, n_patients, n_deaths, auc`` per group.

    ``auc`` is the share of (death, survivor) pairs in which the death has the higher risk, ties
    counting half; NULL without such pairs.  Pairs are counted from ranks and never formed.
    """
    k = list(keys)
    counts = scored.groupBy(*k, "risk").agg(
        F.count_if(F.col("label") == 1).alias("deaths"),
        F.count_if(F.col("label") == 0).alias("survivors"))
    ranked = with_total_below(counts, k, "risk", F.floor(F.col("risk") * 1024), "survivors", "below")
    totals = ranked.groupBy(*k).agg(
        F.sum("deaths").alias("n_deaths"), F.sum("survivors").alias("n_alive"),
        F.sum(F.col("deaths") * (2 * F.col("below") + F.col("survivors"))).alias("half_wins"))
    pairs = F.col("n_deaths") * F.col("n_alive")
    return totals.select(*k, (F.col("n_deaths") + F.col("n_alive")).alias("n_patients"), "n_deaths",
                         F.when(pairs > 0, F.col("half_wins") / (2 * pairs)).alias("auc"))


def calibration(scored: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """``keys, calibration``: per group the non-empty risk bins in ascending order, each with its
    size, mean risk and share of deaths.  Risks are summed as decimals, in which order is no matter."""
    k = list(keys)
    at = F.least(F.floor(F.col("risk") * bins), F.lit(bins - 1)).cast("int")
    per_bin = scored.groupBy(*k, at.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("risk").cast("decimal(20,18)")).alias("total"),
        F.count_if(F.col("label") == 1).alias("deaths"))
    row = F.struct("bin", "n", (F.col("total").cast("double") / F.col("n")).alias("mean_risk"),
                   (F.col("deaths") / F.col("n")).alias("death_rate"))
    return per_bin.groupBy(*k).agg(F.array_sort(F.collect_list(row)).cast(CALIBRATION)
                                   .alias("calibration"))
