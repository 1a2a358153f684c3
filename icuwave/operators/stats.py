"""Heart-rate statistics per patient, over the whole stay and over cumulative hours.

A heart-rate series is stored as runs ``(patient_id, pos, n, hr)``: ``n`` consecutive samples from
timeline position ``pos`` share the rate ``hr`` (a float, undefined rates already zero).  A plain
per-sample series is the case ``n = 1``.  Runs are never exploded into samples: every statistic is
computed from a weighted histogram ``(patient, [hour,] hr, w)``, which is compact because rates come
from whole-sample beat intervals.  With ``n = sum(w)``, ``mean = sum(w x) / n`` and
``Mk = sum(w (x - mean)^k)``:

* ``std`` is the sample standard deviation ``sqrt(M2 / (n - 1))`` (NULL for one sample);
* ``kurtosis`` is the population excess kurtosis ``n M4 / M2^2 - 3``, 0 when all samples are equal;
* ``median`` is the smallest value whose cumulative weight reaches ``n / 2`` (an observed value);
* ``mode`` is the value with the largest weight, the smallest value on ties.

min, max, mean, median, mode and std are rounded by :func:`round2`; kurtosis is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuwave.functions.expressions import round2

FEATURES = ["min", "max", "mean", "median", "mode", "std", "kurtosis"]
# Samples per scoring hour at 125 Hz, the number of scoring hours and the minimum series length.
PERIOD = 450_000
HOURS = 12
MIN_SAMPLES = 200


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def as_runs(samples: DataFrame) -> DataFrame:
    """A per-sample series ``(..., pos, hr)`` as runs of length one."""
    return samples.withColumn("n", F.lit(1).cast("long"))


def rate_histogram(runs: DataFrame, keys: str | Sequence[str] = "patient_id") -> DataFrame:
    """Samples per distinct rate over the whole series: ``keys, hr, count``.

    Grouping normalises -0.0 to 0.0, so both count as one rate.  Partial aggregation happens
    before the shuffle, so the exchange carries at most one row per rate per task.
    """
    k = _keys(keys)
    return runs.groupBy(*k, "hr").agg(F.sum("n").alias("count"))


def hourly_rate_histogram(runs: DataFrame, period: int = PERIOD, max_hour: int | None = None,
                          keys: str | Sequence[str] = "patient_id", rest: bool = False) -> DataFrame:
    """Samples per (patient, hour of the timeline, rate): ``keys, hour, hr, w``.

    Hour ``h`` holds positions ``[(h-1) period, h period)``.  A run crossing hour boundaries is
    split; with ``max_hour`` only hours up to it are produced.  With ``rest`` all later samples
    follow as hour ``max_hour + 1`` with rate 0, so that the weights add up to the series length.
    """
    k = _keys(keys)
    first = (F.col("pos") / F.lit(period)).cast("long") + 1
    last = ((F.col("pos") + F.col("n") - 1) / F.lit(period)).cast("long") + 1
    src = runs.where(F.col("n") > 0)
    if rest:
        first, last = (F.least(h, F.lit(max_hour + 1).cast("long")) for h in (first, last))
    elif max_hour is not None:
        # Runs starting beyond the last hour are dropped first: sequence() would count down.
        src = src.where(F.col("pos") < F.lit(max_hour * period))
        last = F.least(last, F.lit(max_hour).cast("long"))
    pieces = src.select(*k, "pos", "n", "hr", F.explode(F.sequence(first, last)).alias("hour"))
    start = F.greatest(F.col("pos"), (F.col("hour") - 1) * period)
    end = F.least(F.col("pos") + F.col("n"), F.col("hour") * period)
    rate = F.col("hr")
    if rest:
        later = F.col("hour") > max_hour
        end = F.when(later, F.col("pos") + F.col("n")).otherwise(end)
        rate = F.when(~later, rate).otherwise(F.lit(0.0).cast("float"))
    return (pieces.select(*k, F.col("hour").cast("int").alias("hour"), rate.alias("hr"),
                          (end - start).alias("w"))
            .groupBy(*k, "hour", "hr").agg(F.sum("w").alias("w")))


def expand_horizons(samples: DataFrame, period: int = PERIOD, hours: int = HOURS) -> DataFrame:
    """Each sample ``(patient_id, pos, hr)`` once per cumulative hour that contains it:
    hours ``pos div period + 1`` to ``hours``; samples at ``pos >= hours * period`` give none."""
    first = (F.col("pos") / F.lit(period)).cast("int") + 1
    return (samples.where(F.col("pos") < hours * period)
            .select("patient_id", "pos", F.explode(F.sequence(first, F.lit(hours))).alias("hour"),
                    "hr"))


def summarize_histogram(hist: DataFrame, keys: str | Sequence[str] = "patient_id",
                        weight: str = "w") -> DataFrame:
    """The seven statistics per group of a weighted rate histogram ``keys, hr, weight``.

    Returns ``keys, n, min, max, mean, median, mode, std, kurtosis``.  One exchange on the keys:
    the windows and the final aggregate share its partitioning.
    """
    k = _keys(keys)
    group = Window.partitionBy(*k)
    upto = group.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (hist.select(*k, F.col("hr").cast("double").alias("x"),
                     F.col(weight).cast("long").alias("w"))
         .where(F.col("w") > 0)
         .withColumn("n_all", F.sum("w").over(group))
         .withColumn("mu", F.sum(F.col("w") * F.col("x")).over(group) / F.col("n_all"))
         .withColumn("cum", F.sum("w").over(upto)))
    d = F.col("x") - F.col("mu")
    agg = h.groupBy(*k).agg(
        F.first("n_all").alias("n"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.first("mu").alias("mu"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n_all"), F.col("x"))).alias("med"),
        F.min_by("x", F.struct(-F.col("w"), F.col("x"))).alias("mo"),
        F.sum(F.col("w") * d * d).alias("m2"),
        F.sum(F.col("w") * d * d * d * d).alias("m4"),
    )
    return agg.select(*k, "n", *_features())


def _features() -> list:
    """The seven statistics from ``n, lo, hi, mu, med, mo, m2, m4``."""
    n = F.col("n").cast("double")
    std = F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (n - 1)))
    kurt = F.when((F.col("lo") == F.col("hi")) | (F.col("m2") == 0), F.lit(0.0)).otherwise(
        n * F.col("m4") / (F.col("m2") * F.col("m2")) - 3.0)
    return [round2(F.col("lo")).alias("min"),
            round2(F.col("hi")).alias("max"),
            round2(F.col("mu")).alias("mean"),
            round2(F.col("med")).alias("median"),
            round2(F.col("mo")).alias("mode"),
            round2(std).alias("std"),
            kurt.alias("kurtosis")]


def whole_stay_statistics(runs: DataFrame, min_samples: int = MIN_SAMPLES,
                          keys: str | Sequence[str] = "patient_id") -> DataFrame:
    """The seven statistics over each patient's whole series, for series longer than
    ``min_samples``: ``keys, n, min .. kurtosis``."""
    stats = summarize_histogram(rate_histogram(runs, keys), keys, weight="count")
    return stats.where(F.col("n") > min_samples)


def _statistics_by_hour(runs: DataFrame, period: int, hours: int, min_samples: int,
                        keys: list[str]) -> DataFrame:
    """``keys, hour, total_samples, complete, min .. kurtosis`` for every hour ``1..hours`` of the
    series longer than ``min_samples``; statistics of incomplete hours are NULL.

    A series' hourly histogram is one array, sorted by rate, and each cumulative hour is a pass
    over the part of it that counts.  So the rows of a histogram are never repeated for later
    hours, and a task holds little more than its runs.
    """
    rate = F.struct(F.col("hr").cast("double").alias("x"), "hour", "w")
    series = (hourly_rate_histogram(runs.dropna(subset=keys), period, hours, keys, rest=True)
              .groupBy(*keys).agg(
                  F.sum("w").alias("total_samples"),
                  F.sort_array(F.collect_list(F.when(F.col("hour") <= hours, rate))).alias("rates"))
              .where(F.col("total_samples") > min_samples))
    complete = F.col("total_samples") > F.col("hour") * F.lit(period)
    reached = (series.select("*", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("hour"))
               .select(*keys, "hour", "total_samples", complete.alias("complete"), F.when(
                   complete, F.filter("rates", lambda r: r["hour"] <= F.col("hour"))).alias("rates")))
    sums = F.aggregate("rates", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s")),
                       lambda a, r: F.struct((a["n"] + r["w"]).alias("n"), (a["s"] + r["w"] * r["x"]).alias("s")))

    def add(a: Column, r: Column) -> Column:
        d = r["x"] - a["mu"]
        upto = a["upto"] + r["w"]
        # One rate may come from several hours; its entries are neighbours.
        same = F.when(r["x"] == a["x"], a["same"]).otherwise(0) + r["w"]
        return F.struct(
            a["n"].alias("n"), a["mu"].alias("mu"), r["x"].alias("x"), upto.alias("upto"), same.alias("same"),
            F.greatest(a["most"], same).alias("most"),
            F.when(same > a["most"], r["x"]).otherwise(a["mo"]).alias("mo"),
            F.coalesce(a["med"], F.when(upto * 2 >= a["n"], r["x"])).alias("med"),
            (a["m2"] + r["w"] * d * d).alias("m2"), (a["m4"] + r["w"] * d * d * d * d).alias("m4"))

    none, zero = F.lit(None).cast("double"), F.lit(0).cast("long")
    start = F.struct(
        F.col("sums.n").alias("n"), (F.col("sums.s") / F.col("sums.n")).alias("mu"), none.alias("x"),
        zero.alias("upto"), zero.alias("same"), zero.alias("most"), none.alias("mo"), none.alias("med"),
        F.lit(0.0).alias("m2"), F.lit(0.0).alias("m4"))
    kept = [*keys, "hour", "total_samples", "complete"]
    return (reached.withColumn("sums", sums)
            .select(*kept, F.get("rates", F.lit(0))["x"].alias("lo"), F.try_element_at("rates", F.lit(-1))["x"].alias("hi"),
                    F.aggregate("rates", start, add).alias("all"))
            .select(*kept, "lo", "hi", "all.n", "all.mu", "all.med", "all.mo", "all.m2", "all.m4")
            .select(*kept, *_features()))


def hourly_statistics(runs: DataFrame, period: int = PERIOD, hours: int = HOURS,
                      min_samples: int = MIN_SAMPLES,
                      keys: str | Sequence[str] = "patient_id") -> DataFrame:
    """Statistics over the first ``h`` hours, ``h = 1..hours``, for complete hours only.

    Hour ``h`` is complete when the whole series has strictly more than ``period * h`` samples,
    and the patient's series is longer than ``min_samples``.
    Returns ``keys, hour, total_samples, min .. kurtosis``.
    """
    k = _keys(keys)
    return (_statistics_by_hour(runs, period, hours, min_samples, k).where("complete")
            .select(*k, "hour", "total_samples", *FEATURES))


def padded_hourly_statistics(runs: DataFrame, period: int = PERIOD, hours: int = HOURS,
                             min_samples: int = MIN_SAMPLES,
                             keys: str | Sequence[str] = "patient_id") -> DataFrame:
    """Exactly ``hours`` rows per patient with more than ``min_samples`` samples.

    Complete hours carry the statistics of :func:`hourly_statistics` and ``complete = true``;
    hours the series does not reach carry -1 in all seven features and ``complete = false``.
    """
    k = _keys(keys)
    return _statistics_by_hour(runs, period, hours, min_samples, k).select(
        *k, "hour", *[F.when(F.col("complete"), F.col(c)).otherwise(F.lit(-1.0)).alias(c) for c in FEATURES],
        "complete")


def approx_median(samples: DataFrame, relative_error: float = 0.002,
                  keys: str | Sequence[str] = "patient_id") -> DataFrame:
    """Median per patient by a quantile sketch, for series too long to rank exactly.

    The result is an observed value whose rank is within ``relative_error * n`` of the middle,
    rounded by :func:`round2`.  The sketch is merged map-side, so memory stays bounded per group.
    """
    k = _keys(keys)
    accuracy = int(round(1.0 / relative_error))
    return samples.groupBy(*k).agg(
        round2(F.percentile_approx(F.col("hr").cast("double"), 0.5, accuracy)).alias("hr_median"))
